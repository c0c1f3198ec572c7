"""Fill-in-the-middle examples: a text is cut twice at unit boundaries and its parts are put in another order.

A model trained on such examples learns to write what belongs between two given parts.  The boundaries of a text's units
(its lines, by default) are kept as a compressed set in the manner of Roaring bitmaps: values that share their upper 16 bits form a
container, which is stored as a sorted array, as a bitmap or as runs, whichever is smallest.  The containers' cumulative
cardinalities show which one holds the n-th boundary, and a search within that container gives its offset.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.text import text_of

LINES = r"[^\n]*\n|[^\n]+"
# What marks the beginning of prefix, suffix and middle.
MARKERS = ("<P>", "<S>", "<M>")

CONTAINER_BITS = 16
BITMAP_BYTES = (1 << CONTAINER_BITS) // 8


class ArrayContainer:
    """Sorted 16-bit values."""

    def __init__(self, values: np.ndarray) -> None:
        self.values = values

    def select(self, n: int) -> int:
        return int(self.values[n])


class BitmapContainer:
    """One bit for each of the 65,536 values, in words of 64, and how many bits are set before each word."""

    def __init__(self, values: np.ndarray) -> None:
        bits = np.zeros(1 << CONTAINER_BITS, np.uint8)
        bits[values] = 1
        self.words = np.packbits(bits, bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def select(self, n: int) -> int:
        word = int(np.searchsorted(self.before, n, "right")) - 1
        bits = np.unpackbits(self.words[word : word + 1].view(np.uint8), bitorder="little")
        return word * 64 + int(np.flatnonzero(bits)[n - self.before[word]])


class RunContainer:
    """First value of each run of successive values, and how many values lie before it."""

    def __init__(self, values: np.ndarray, firsts: np.ndarray) -> None:
        self.starts, self.before = values[firsts], firsts

    def select(self, n: int) -> int:
        run = int(np.searchsorted(self.before, n, "right")) - 1
        return int(self.starts[run]) + n - int(self.before[run])


def _container(values: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
    firsts = np.flatnonzero(np.concatenate([[True], np.diff(values) != 1]))
    sizes = {ArrayContainer: 2 * len(values), BitmapContainer: BITMAP_BYTES, RunContainer: 4 * len(firsts)}
    smallest = min(sizes, key=sizes.get)
    return RunContainer(values, firsts) if smallest is RunContainer else smallest(values)


class BoundarySet:
    """A compressed set of offsets that finds its n-th member without being unpacked."""

    def __init__(self, offsets: np.ndarray) -> None:
        """``offsets``: distinct, ascending and not negative."""
        upper = offsets >> CONTAINER_BITS
        edges = np.flatnonzero(np.concatenate([[True], np.diff(upper) != 0, [True]])) if len(offsets) else np.zeros(1, np.int64)
        self.before = edges  # members before each container; the last value counts them all
        self.upper = upper[edges[:-1]]
        lower = offsets & ((1 << CONTAINER_BITS) - 1)
        self.containers = [_container(lower[a:b]) for a, b in zip(edges[:-1], edges[1:])]

    def __len__(self) -> int:
        return int(self.before[-1])

    def select(self, n: int) -> int:
        """The member that has ``n`` smaller ones."""
        if not 0 <= n < len(self):
            raise IndexError(n)
        at = int(np.searchsorted(self.before, n, "right")) - 1
        return (int(self.upper[at]) << CONTAINER_BITS) + self.containers[at].select(n - int(self.before[at]))


def boundaries(text: str, unit: str = LINES) -> BoundarySet:
    """Where the units of ``text`` end, in code points, and its start."""
    ends = np.fromiter((m.end() for m in re.finditer(unit, text)), np.int64)
    return BoundarySet(np.concatenate([np.zeros(1, np.int64), ends]))


def cuts(text: Column, draw: Column, other_draw: Column, unit: str = LINES) -> Column:
    """Number of units, and the offsets of two boundaries, the smaller first, that the two draws (long) choose evenly."""

    @F.arrow_udf("struct<n: long, first: long, second: long>")
    def chosen(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, *draws in batches:
            rows = []
            for text, one, two in zip(texts, *(d.to_pylist() for d in draws), strict=True):
                found = boundaries(text.as_py(), unit)
                first, second = sorted((one % len(found), two % len(found)))
                rows.append((len(found) - 1, found.select(first), found.select(second)))
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 3
            yield pa.StructArray.from_arrays(columns, ["n", "first", "second"])

    return chosen(text, draw, other_draw)


def infilling_examples(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, seed: int = 7, percent: int = 100, suffix_first_percent: int = 50,
    markers: tuple[str, str, str] = MARKERS, unit: str = LINES,
) -> DataFrame:
    """One row per row of ``docs``: its id, n (units), form, prefix_chars, middle_chars and output.

    Form ``psm`` gives prefix, suffix and middle, each behind its marker; ``spm`` gives the suffix first.  ``percent`` of the texts are cut,
    and ``suffix_first_percent`` of these have the form ``spm``.  The others are ``plain``: output is the text and the two
    lengths are null.  So are empty texts and texts that contain a marker.  All draws depend on seed and id alone, so equal ids get equal
    draws; a null id draws like an empty one.  A null text counts as empty, an empty table gives an empty result, and further
    columns of ``docs`` are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring("digest", 1 + 8 * i, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]
    rows = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"), digest.alias("digest")).select("id", "text", *draws)
    rows = rows.withColumn("cut", cuts(F.col("text"), F.col("draw0"), F.col("draw1"), unit))
    text, first, second = F.col("text"), F.col("cut.first"), F.col("cut.second")
    plain = (text == "") | (F.col("draw2") % 100 >= percent)
    for marker in markers:
        plain = plain | F.contains(text, F.lit(marker))
    form = F.when(plain, "plain").when(F.col("draw3") % 100 < suffix_first_percent, "spm").otherwise("psm")
    prefix = F.concat(F.lit(markers[0]), F.substring(text, F.lit(1), first.cast("int")))
    suffix = F.concat(F.lit(markers[1]), F.substring(text, (second + 1).cast("int"), F.length(text)))
    middle = F.concat(F.lit(markers[2]), F.substring(text, (first + 1).cast("int"), (second - first).cast("int")))
    rows = rows.withColumn("form", form)
    output = F.when(F.col("form") == "plain", text).when(F.col("form") == "psm", F.concat(prefix, suffix, middle)).otherwise(F.concat(suffix, prefix, middle))
    is_cut = F.col("form") != "plain"
    return rows.select(
        F.col("id").alias(id_col), F.col("cut.n").alias("n"), "form",
        F.when(is_cut, first).alias("prefix_chars"), F.when(is_cut, second - first).alias("middle_chars"), output.alias("output"),
    )


def original_text(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that an example was made from."""
    parts = F.split(output, "|".join(re.escape(m) for m in markers), -1)  # an empty part comes before the first marker
    ordered = F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(F.concat(parts[2], parts[3], parts[1]))
    return F.when(form == "plain", output).otherwise(ordered)
