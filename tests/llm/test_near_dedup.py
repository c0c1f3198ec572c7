"""Near duplicates against all pairs of shingle sets, on made-up texts."""

from __future__ import annotations

import random
import re
from fractions import Fraction
from math import comb

from fleetlens.llm import near_dedup

SCHEMA = "doc_id long, text string, id string, component_id long"


def texts():
    draw = random.Random(11)
    words = [f"w{i}" for i in range(4000)]

    def edited(text, n):
        parts = text.split(" ")
        for _ in range(n):
            parts[draw.randrange(len(parts))] = draw.choice(words)
        return " ".join(parts)

    out = []
    for _ in range(12):  # families of copies with more and more edits, some of them chains
        last = base = " ".join(draw.choices(words, k=draw.choice([30, 120, 300])))
        for i in range(14):
            last = edited(last, len(base) // 500 + 1)
            out += [last, edited(base, i), base.upper() if i % 5 == 0 else edited(base, 1)]
    passage = " ".join(draw.choices(words, k=150))
    out += [f"{passage} {' '.join(draw.choices(words, k=60))}" for _ in range(25)]
    out += [None, "", " \t", "one two", "One  TWO", "one two three", "É x", "é x", "a b c d e", "A b\nc d e", "long " * 60_000]
    draw.shuffle(out)
    return out


def shingles(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_components_equal_those_of_all_pairs(spark):
    rows = [(i * 3 + 1, t, "x", None) for i, t in enumerate(texts())]
    sets = {i: shingles(t) for i, t, *_ in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    docs = spark.createDataFrame(rows, SCHEMA)
    got = near_dedup.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(sets[i]), root(i), root(i) == i) for i in ids}
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.schema == docs.schema
    assert sorted(r.doc_id for r in kept.collect()) == [i for i in ids if root(i) == i]


def test_rows_without_or_with_repeated_id(spark):
    rows = [(None, "a b c d e f", "x", None), (None, "a b c d e f", "x", None), (5, "a b c d e f", "x", None), (5, "a b c d e f", "x", None), (6, "A b c d e f", "x", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = sorted(((r.doc_id, r.component_id, r.kept) for r in near_dedup.near_duplicates(docs).collect()), key=str)
    assert got == [(5, 5, True), (5, 5, True), (6, 5, False), (None, None, True), (None, None, True)]
    assert near_dedup.near_duplicates(docs.where("false")).collect() == []


def test_further_symbols_hardly_ever_refuse_a_pair_at_the_threshold():
    # Symbols of one bit differ for half of the share in which the sets differ: an eighth at a similarity of 3/4.
    def refused(n, most):
        return Fraction(sum(comb(n, i) * 7 ** (n - i) for i in range(most + 1, n + 1)), 8**n)

    assert refused(near_dedup.CHECK_BITS, near_dedup.MOST_DIFFERENT) + refused(near_dedup.FIRST_BITS, near_dedup.FIRST_DIFFERENT) < 1e-6
