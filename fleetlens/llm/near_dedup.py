"""Near duplicates: documents whose sets of five-word shingles are similar, found by a multi-index Hamming join.

Every set gets a MinHash signature of 32 symbols of 16 bits.  Signatures are cut into 8 chunks of 4 symbols.  By the
pigeonhole principle, two signatures that differ in at most 15 symbols have a chunk with at most one difference, so they agree in
that chunk once one of its symbols is left out.  Each signature therefore has 32 keys, one for each chunk and left-out symbol,
and all such pairs share a key.  Pairs at the similarity threshold differ in 8 symbols on average; beyond the guarantee, they still
share a key with a probability of 0.99998.

All pairs that share a key would be too many where thousands of documents resemble each other.  Equal sets are therefore
joined first, and each key then links its documents to a few of them, in several rounds with changing choices.  Every link is
confirmed on the full sets.  Keys whose documents are all connected by then need no further work; in the others, every pair that
is not connected yet is confirmed, at the first key that it shares, unless the sizes of its sets or 2,048 further symbols of one bit
show that it is below the threshold.  Only the documents left by then need those symbols.  The components are thus the same
as with all pairs, but for the few pairs at the threshold that share no key (2 in 100,000) or that these symbols refuse (2 in 10 million).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.text import text_of, with_row_key, written
from fleetlens.operators.graph import connected_components
from fleetlens.session import ensure_checkpoint_dir

WORDS = 5
SIMILARITY_PERCENT = 75
SYMBOLS, CHUNK = 32, 4
# To how many of its documents each key links the others, round by round, before the remaining pairs are listed.
HUBS = (1, 2, 4)
# Further symbols, of one bit.  Pairs at the threshold differ in 256 of them on average, and in more than
# these, or than those of the first half below, about twice in 10 million cases.
CHECK_BITS, MOST_DIFFERENT = 2_048, 335
# The same for the first half of them.  They are compared first, in few instructions, as most pairs differ in too many.
FIRST_BITS, FIRST_DIFFERENT = 1_024, 187

_MIX = np.random.default_rng(20_260_101)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_FACTORS = _MIX.integers(1, 1 << 63, WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
_MASKS = _MIX.integers(0, 1 << 63, SYMBOLS + CHECK_BITS, np.uint64)
_FACTORS = _MIX.integers(1, 1 << 63, SYMBOLS + CHECK_BITS, np.uint64) * np.uint64(2) + np.uint64(1)

_FLIPS = [int(x) for x in _MIX.integers(0, 1 << 62, sum(HUBS))]


def _scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2^64."""
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    return tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(n - 1, b)]), dtype=np.uint64) for b in (_BASE, inverse))


def shingle_hashes(text: str, powers: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Distinct 64-bit hashes of the text's five-word shingles, sorted.  ``powers`` must be longer than the text's bytes."""
    raw = np.frombuffer(text.encode("utf-8"), np.uint8)
    inside = np.concatenate([[False], (raw != 32) & ((raw < 9) | (raw > 13)), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    low = np.where((raw >= 65) & (raw <= 90), raw + np.uint8(32), raw).astype(np.uint64) + np.uint64(1)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(low * powers[0][: len(raw)], dtype=np.uint64)])
    words = _scramble((sums[ends] - sums[starts]) * powers[1][starts] + (ends - starts).astype(np.uint64))
    if len(words) < WORDS:
        return _scramble((words * _WORD_FACTORS[: len(words)]).sum(keepdims=True) + np.uint64(len(words)))
    n = len(words) - WORDS + 1
    total = np.zeros(n, np.uint64)
    for i, factor in enumerate(_WORD_FACTORS):
        total += words[i : i + n] * factor
    return np.unique(_scramble(total))


def min_hashes(hashes: np.ndarray, which: slice) -> np.ndarray:
    """For each of the chosen hash functions, the scrambled least value over the set."""
    masks, factors = _MASKS[which], _FACTORS[which]
    least = np.full(len(masks), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(hashes), 512):
        part = hashes[start : start + 512, None]
        least = np.minimum(least, ((part ^ masks) * factors).min(axis=0))
    return _scramble(least)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The MinHash symbols of 16 bits."""
    return (min_hashes(hashes, slice(SYMBOLS)) & np.uint64(0xFFFF)).astype(np.int32)


def _each_text(batches: Iterator[pa.Array]) -> Iterator[list[np.ndarray]]:
    """The shingle hashes of the texts, for up to 1,000 texts at a time."""
    powers = _powers(1 << 16)
    for batch in batches:
        for start in range(0, len(batch), 1_000):
            texts = batch.slice(start, 1_000).to_pylist()
            longest = max((len(t or "") for t in texts), default=0) * 4 + 1
            if longest > len(powers[0]):
                powers = _powers(longest)
            yield [shingle_hashes(t or "", powers) for t in texts]


def sketch(text: Column) -> Column:
    """Number of shingles, a digest of the set and its signature."""

    @F.arrow_udf("struct<n: long, content: binary, symbols: array<int>>")
    def sketches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from hashlib import blake2b

        for sets in _each_text(batches):
            yield pa.StructArray.from_arrays(
                [
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.array([signature(s) for s in sets], pa.list_(pa.int32())),
                ],
                ["n", "content", "symbols"],
            )

    return sketches(text)


def shingle_set(text: Column) -> Column:
    """The hashes of a text's shingles (array of long)."""

    @F.arrow_udf("array<long>")
    def hashes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for sets in _each_text(batches):
            yield pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))

    return hashes(text)


def index_keys(symbols: Column) -> Column:
    """One key for each chunk and each symbol of it that is left out."""
    keys = []
    for chunk in range(0, SYMBOLS, CHUNK):
        for out in range(chunk, chunk + CHUNK):
            key = F.lit(out).cast("long")
            for i in range(chunk, chunk + CHUNK):
                if i != out:
                    key = F.shiftleft(key, 16).bitwiseOR(symbols[i].cast("long"))
            keys.append(key)
    return F.array(*keys)


def check_bits(hashes: Column) -> Column:
    """The further symbols of a set of shingle hashes, 64 to a number."""

    @F.arrow_udf("array<long>")
    def bits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sets = (np.asarray(s.values).view(np.uint64) for s in batch)
            ones = (min_hashes(s, slice(SYMBOLS, None)) & np.uint64(1) for s in sets)
            yield pa.array([np.packbits(x.astype(np.uint8)).view(np.int64) for x in ones], pa.list_(pa.int64()))

    return bits(hashes)


def maybe_similar(a: Column, b: Column) -> Column:
    """Whether the sizes and further symbols of two sets (structs of n, bits) allow that they are similar enough."""
    first = sum((F.bit_count(a.bits[i].bitwiseXOR(b.bits[i])) for i in range(FIRST_BITS // 64)), F.lit(0))
    all_bits = F.aggregate(F.zip_with(a.bits, b.bits, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)
    sizes = F.least(a.n, b.n) * 100 >= F.greatest(a.n, b.n) * SIMILARITY_PERCENT
    return sizes & (first <= FIRST_DIFFERENT) & (all_bits <= MOST_DIFFERENT)


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The (src, dst) pairs whose full shingle sets are similar enough."""
    left = sets.select(F.col("id").alias("src"), F.col("hashes").alias("a"))
    right = sets.select(F.col("id").alias("dst"), F.col("hashes").alias("b"))
    both = F.size(F.array_intersect("a", "b"))
    similar = both * 100 >= (F.size("a") + F.size("b") - both) * SIMILARITY_PERCENT
    return pairs.join(left, "src").join(right, "dst").where(similar).select("src", "dst")


def _labelled(rows: DataFrame, links: DataFrame) -> DataFrame:
    """``rows`` (key, id) with the component of each id by the links so far."""
    found = connected_components(links.select(F.explode(F.array("src", "dst")).alias("id")), links)
    found = written(found, "near-labels")
    return rows.join(found, F.col("id") == F.col("vertex"), "left").select("key", "id", F.coalesce("component", "id").alias("label"))


def similar_links(rows: DataFrame, symbols: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (src, dst) that connect all similar documents among those that share a key in ``rows`` (key, id)."""
    links, flips = None, iter(_FLIPS)
    rows = rows.withColumn("label", F.col("id"))
    for hubs in (*HUBS, 0):
        # The document whose id comes first after flipping some bits is another one for each flip.
        first = [F.col("id").bitwiseXOR(F.lit(next(flips))) for _ in range(hubs)]
        chosen = [F.struct(F.min_by("id", x).alias("id"), F.min_by("label", x).alias("label")) for x in first]
        keys = rows.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.array_distinct(F.array(*chosen)).alias("hubs"))
        open_keys = written(keys.where("low < high").select(F.col("key").alias("open"), "hubs"), "near-keys")
        rows = rows.join(open_keys, F.col("key") == F.col("open"))
        if hubs:
            rows = written(rows.select("key", "id", "label", "hubs"), "near-rows")
            pairs = rows.select("id", "label", F.explode("hubs").alias("hub")).where("label != hub.label").select(F.col("hub.id").alias("src"), F.col("id").alias("dst"))
        else:
            rows = written(rows.select("key", "id", "label"), "near-rows")
            rest = sets.join(rows.select("id").distinct().hint("shuffle_hash"), "id", "left_semi")
            rest = rest.select("id", F.struct(F.size("hashes").alias("n"), check_bits(F.col("hashes")).alias("bits")).alias("about"))
            rest = written(rest.join(symbols.select(F.col("first").alias("id"), index_keys(F.col("symbols")).alias("keys")), "id"), "near-rest")
            left = written(rows.join(rest, "id"), "near-compared")
            right = left.select(*[F.col(c).alias(f"other_{c}") for c in left.columns])
            # A pair that shares several keys is taken at the smallest.  Where that key was left out above, the pair is connected.
            first_key = F.array_min(F.array_intersect("keys", "other_keys")) == F.col("key")
            close = maybe_similar(F.col("about"), F.col("other_about")) & first_key
            pairs = left.join(right, (F.col("key") == F.col("other_key")) & (F.col("label") < F.col("other_label")) & close)
            pairs = pairs.select(F.col("id").alias("src"), F.col("other_id").alias("dst"))
        fresh = written(confirmed(pairs.distinct(), sets), "near-links")
        links = fresh if links is None else links.unionByName(fresh)
        if hubs:
            if rows.isEmpty():
                break
            rows = _labelled(rows.select("key", "id"), links)
    return links


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, n_shingles, component_id (the smallest linked id) and kept.

    Words are split at white space and compared without regard to the case of A-Z.  A text of fewer than five words has
    one shingle, the whole of it.  A text without words, or null, is linked with nothing.  Rows that share an id
    count as linked.  A row without an id has no component and is kept.  An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), text_of(text_col).alias("text"))
    rows = texts.select("id", sketch(F.col("text")).alias("sketch")).select("id", "sketch.*")
    rows = written(rows, "near-sketches")
    # Equal sets are one class, named by its smallest id.
    classes = rows.where("n > 0 AND id IS NOT NULL").groupBy("content").agg(F.min("id").alias("first"), F.first("symbols").alias("symbols"))
    classes = written(classes, "near-classes")
    keyed = classes.select(F.col("first").alias("id"), F.explode(index_keys(F.col("symbols"))).alias("key"))
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(F.col("key").alias("shared"))
    keyed = written(keyed.join(written(shared, "near-shared"), F.col("key") == F.col("shared")).select("key", "id"), "near-keyed")
    involved = keyed.select("id").distinct().hint("shuffle_hash")
    sets = written(texts.join(involved, "id", "left_semi").select("id", shingle_set(F.col("text")).alias("hashes")), "near-sets")
    links = similar_links(keyed, classes.select("first", "symbols"), sets)
    found = connected_components(links.select(F.explode(F.array("src", "dst")).alias("id")), links)
    found = classes.join(found, F.col("first") == F.col("vertex"), "left").select("content", F.coalesce("component", "first").alias("component"))
    found = written(found.withColumnRenamed("content", "class"), "near-components")
    linked = rows.join(found, F.col("content") == F.col("class"), "left")
    component = F.when((F.col("n") > 0) & F.col("id").isNotNull(), F.col("component")).otherwise(F.col("id"))
    return linked.select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest id, or any if none has an id."""
    rows, key = with_row_key(docs, "near-rows-in")
    groups = near_duplicates(rows, key, text_col).select(key, "component_id")
    ids = rows.select(key, F.struct(F.col(id_col).isNull().alias("last"), F.col(id_col).alias("id"), F.col(key).alias("row")).alias("order"))
    kept = groups.join(ids, key).groupBy("component_id").agg(F.min("order").alias("order")).select(F.col("order.row").alias(key))
    return rows.join(kept.hint("shuffle_hash"), key, "left_semi").select(docs.columns)
