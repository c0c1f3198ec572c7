"""Text normalisation and tokenisation as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters and digits of the lower-cased text.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"

# The six vehicle types of the fleet documents, in their canonical spelling.
VEHICLE_TYPES = ["Легковой", "Грузовой фургон", "Микроавтобус", "Тягач", "Самосвал", "Рефрижератор"]

# Plate letters: the twelve Cyrillic letters that look like Latin ones.
PLATE_LETTERS = "АВЕКМНОРСТУХ"
# Latin look-alikes of those letters, position by position.
PLATE_LATIN_LOOKALIKES = "ABEKMHOPCTYX"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: Column | str) -> Column:
    """Lower-cased runs of letters and digits, in order; an empty array for null text."""
    return F.coalesce(
        F.regexp_extract_all(F.lower(_col(text)), F.lit(TOKEN_PATTERN), 0),
        F.array().cast("array<string>"),
    )


def token_text(text: Column | str) -> Column:
    """The text's tokens joined by single spaces, with a space before and after.

    ' term ' occurs in it exactly where a token equals ``term``, and ' a b ' exactly where
    tokens a and b are consecutive, so term and phrase tests are single string scans.
    """
    body = F.regexp_replace(F.lower(_col(text)), r"[^\p{L}\p{N}]+", " ")
    return F.concat(F.lit(" "), F.coalesce(body, F.lit("")), F.lit(" "))


def count_matches(text: Column, pattern: str) -> Column:
    """Number of (possibly overlapping) places where ``pattern`` starts in ``text``."""
    return F.size(F.regexp_extract_all(text, F.lit(f"(?=({pattern}))"), 1)).cast("bigint")


def squeeze_spaces(text: Column | str) -> Column:
    """Trim and collapse every run of white space to one space."""
    return F.trim(F.regexp_replace(_col(text), r"\s+", " "))


def canonical_vehicle_type(raw: Column | str) -> Column:
    """Map a type written with any case or spacing to its canonical spelling, else null."""
    key = F.lower(squeeze_spaces(raw))
    expr = None
    for name in VEHICLE_TYPES:
        cond = key == F.lit(name.lower())
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def normalize_plate(raw: Column | str) -> Column:
    """Upper-case, map Latin look-alike letters to Cyrillic, trim and collapse spaces."""
    return squeeze_spaces(F.translate(F.upper(_col(raw)), PLATE_LATIN_LOOKALIKES, PLATE_LETTERS))


def plate_is_wellformed(raw: Column | str) -> Column:
    """True when the plate is letter, three digits, two letters, a space and 10..199, exactly."""
    letters = f"[{PLATE_LETTERS}]"
    return _col(raw).rlike(f"^{letters}[0-9]{{3}}{letters}{{2}} (1[0-9]{{2}}|[1-9][0-9])\\z")


def normalize_name(raw: Column | str) -> Column:
    """Trim, collapse spaces, lower-case and read ё as е."""
    return F.translate(F.lower(squeeze_spaces(raw)), "ё", "е")
