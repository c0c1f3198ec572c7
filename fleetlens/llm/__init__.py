"""Operators for preparing language-model training text: filtering, duplicates, mixing, tokens, search."""
