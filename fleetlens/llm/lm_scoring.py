"""Language-model scores of texts by stupid backoff, from counts over all documents.

Each word is scored by how often it follows the word before it; where that pair is too rare, by the word's own share of all
words, times a factor.  Words and pairs are known by 64-bit hashes.

The documents are put into blocks of about a million words.  Each block lists its distinct words and pairs with their counts, cut by
hash range.  The lists of one range from all blocks make the count table of that range, which is joined back to each
of the lists.  The counts return to their block, where the scores are summed per document.  Lists travel as packed binary
values, not as a row per pair, which takes a fraction of the space.  However frequent a pair is, each block sends it once, so no range
grows with a frequent pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.text import SPACES, text_of, written

BACKOFF = 0.4
# A pair that occurs less often is backed off from: a pair seen once is known from the scored text alone.
LEAST_PAIRS = 2
# Words in a block; a longer document has one of its own.
BLOCK_WORDS = 1_000_000
# Words of the corpus for each hash range.
RANGE_WORDS = 2_000_000

_BEFORE = np.uint64(0x9E3779B97F4A7C15)


def _packed(numbers: np.ndarray) -> bytes:
    """The lowest bytes of all numbers, then their second bytes and so on, as far as any is not zero; before them, how many there are."""
    used = max(1, -(-int(numbers.max(initial=0)).bit_length() // 8))
    return bytes([used]) + numbers.view(np.uint8).reshape(-1, numbers.itemsize)[:, :used].T.tobytes()


def _unpacked(data: pa.Scalar, kind: type) -> np.ndarray:
    raw = np.frombuffer(data.as_buffer(), np.uint8)
    used = int(raw[0])
    numbers = np.zeros(((len(raw) - 1) // used, np.dtype(kind).itemsize), np.uint8)
    numbers[:, :used] = raw[1:].reshape(used, -1).T
    return numbers.view(kind).ravel()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of whole documents from rows of (id, words)."""
    number = TaskContext.get().partitionId() << 33
    ids, sizes, words, size = [], [], [], 0

    def block() -> pa.RecordBatch:
        lengths, flat = np.concatenate(sizes).astype(np.int32), np.concatenate(words).view(np.uint64)
        vocabulary, codes = np.unique(flat, return_inverse=True)
        values = pa.concat_arrays(ids)
        return pa.RecordBatch.from_arrays(
            [
                pa.array([number], pa.int64()),
                pa.array([len(flat)], pa.int64()),
                pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values),
                *[pa.array([_packed(x)], pa.binary()) for x in (lengths, vocabulary, codes.astype(np.int32))],
            ],
            ["block", "n_words", "ids", "lengths", "vocabulary", "codes"],
        )

    for batch in batches:
        ends = np.cumsum(batch.column(1).value_lengths().to_numpy())
        start = 0
        while start < len(batch):
            done = int(ends[start - 1]) if start else 0
            stop = min(len(batch), int(np.searchsorted(ends, done + BLOCK_WORDS - size)) + 1)
            part = batch.slice(start, stop - start)
            # Copies, so that a block does not keep whole batches in memory.
            ids.append(part.column(0).take(pa.array(range(len(part)))))
            sizes.append(part.column(1).value_lengths().to_numpy().copy())
            words.append(part.column(1).flatten().to_numpy().copy())
            size += int(ends[stop - 1]) - done
            start = stop
            if size >= BLOCK_WORDS:
                yield block()
                number, ids, sizes, words, size = number + 1, [], [], [], 0
    if ids:
        yield block()


def _grams(lengths: np.ndarray, vocabulary: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct hashes of a block's words and pairs, the place of each word and pair among them, and which words end a pair."""
    words = vocabulary[codes]
    follows = np.ones(len(words), bool)
    starts = np.cumsum(lengths) - lengths
    follows[starts[lengths > 0]] = False
    ends = np.flatnonzero(follows)
    distinct, places = np.unique(np.concatenate([words, words[ends - 1] * _BEFORE + words[ends]]), return_inverse=True)
    return distinct, places, ends


def _columns(block: pa.RecordBatch | pa.Table, row: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return tuple(_unpacked(block[name][row], kind) for name, kind in (("lengths", np.int32), ("vocabulary", np.uint64), ("codes", np.int32)))


def _lists(ranges: int):
    """A function that lists each block's distinct words and pairs with their counts, one row for each hash range."""

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                distinct, places, _ = _grams(*_columns(batch, row))
                counts = np.bincount(places, minlength=len(distinct)).astype(np.int64)
                of = ((distinct >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
                cuts = np.flatnonzero(np.diff(of, prepend=np.uint64(ranges)))
                spans = list(zip(cuts, [*cuts[1:], len(of)], strict=True))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(of[cuts].astype(np.int64)),
                        pa.array([batch["block"][row].as_py()] * len(cuts), pa.int64()),
                        pa.array([_packed(np.diff(distinct[a:b], prepend=np.uint64(0))) for a, b in spans], pa.binary()),
                        pa.array([_packed(counts[a:b]) for a, b in spans], pa.binary()),
                    ],
                    ["range", "block", "steps", "counts"],
                )

    return lists


def _counted(lists: pa.Table) -> pa.Table:
    """The count table of one hash range, joined to each list of that range."""
    hashes = [np.cumsum(_unpacked(x, np.uint64), dtype=np.uint64) for x in lists["steps"]]
    _, places = np.unique(np.concatenate(hashes), return_inverse=True)
    totals = np.bincount(places, np.concatenate([_unpacked(x, np.int64) for x in lists["counts"]])).astype(np.int64)
    found = np.split(totals[places], np.cumsum([len(h) for h in hashes])[:-1])
    return pa.table({"range": lists["range"], "block": lists["block"], "totals": pa.array([_packed(x) for x in found], pa.binary())})


def _scored(all_words: int):
    """A function that sums the scores of a block's documents, given the counts of its words and pairs."""

    def scored(block: pa.Table, counted: pa.Table) -> pa.Table:
        lengths, vocabulary, codes = _columns(block, 0)
        _, places, ends = _grams(lengths, vocabulary, codes)
        totals = np.concatenate([np.zeros(0, np.int64), *[_unpacked(x, np.int64) for x in counted.sort_by("range")["totals"]]])
        single, pair = totals[places[: len(codes)]], totals[places[len(codes) :]]
        score = np.log(single / all_words)
        score[ends] = np.where(pair >= LEAST_PAIRS, np.log(pair / single[ends - 1]), score[ends] + np.log(BACKOFF))
        sums = np.bincount(np.repeat(np.arange(len(lengths)), lengths), score, len(lengths))
        means = pa.array(sums / np.maximum(lengths, 1), mask=lengths == 0)
        return pa.table({"id": block["ids"].combine_chunks().flatten(), "n_words": pa.array(lengths.astype(np.int64)), "log_score": means})

    return scored


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, n_words and log_score, the mean natural logarithm of its words' scores.

    Words are split at white space and lower-cased.  A text without words, or null, has a null score.  Repeated rows each get a row.  An
    empty table gives an empty result.
    """
    words = F.filter(F.split(F.lower(text_of(text_col)), SPACES), lambda w: w != "")
    rows = docs.select(F.col(id_col).alias("id"), F.transform(words, lambda w: F.xxhash64(w)).alias("words"))
    kind = docs.schema[id_col].dataType.simpleString()
    columns = f"block long, n_words long, ids array<{kind}>, lengths binary, vocabulary binary, codes binary"
    blocks = written(rows.mapInArrow(_blocks, columns), "lm-blocks")
    all_words = blocks.agg(F.sum("n_words")).first()[0] or 0
    lists = blocks.mapInArrow(_lists(all_words // RANGE_WORDS + 1), "range long, block long, steps binary, counts binary")
    counted = lists.groupBy("range").applyInArrow(_counted, "range long, block long, totals binary")
    scores = blocks.groupBy("block").cogroup(counted.groupBy("block")).applyInArrow(_scored(all_words), f"id {kind}, n_words long, log_score double")
    return scores.withColumnRenamed("id", id_col)
