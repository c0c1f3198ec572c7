"""Toxicity scores from the nearest labelled examples by TF-IDF cosine.

Terms are words and their first letters, since endings vary.  Of all terms, those that go with the label among the
examples make up the vocabulary; their document frequencies are counted over all documents.  An inverted index of the
examples is split into blocks, each with the highest weight that every term reaches in it.  A text's blocks are searched in
the order of the highest cosine that they allow, until that falls below the k-th best found: the result is exact.  The
neighbours vote by similarity, and they are the evidence for the score.  An example never votes for itself.  How often examples with
a given share of votes are toxic, each judged by the others, turns that share into a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from fleetlens.session import ensure_checkpoint_dir

# Labelled documents that serve as examples at most; of more, those with the smallest hashes.
MAX_EXAMPLES = 10_000
# Terms in the vocabulary at most, by strength of association with the label (chi-square), and what each must reach:
# that strength, toxic examples, and how much more frequent it is among toxic examples than among the others.
MAX_TERMS = 4_096
LEAST_STRENGTH, LEAST_HITS, LEAST_RATIO = 20.0, 3, 20.0
STEM_LENGTHS = (4, 5)
NEIGHBOURS = 15
BLOCK_ROWS = 128
# A neighbour votes with this power of its cosine, against one vote for the toxic share of texts without any term.
CLOSENESS = 3

VECTOR = "struct<terms: array<int>, counts: array<int>>"


def _terms_of(word: str) -> list[str]:
    return [word] + [f"{word[:n]}~" for n in STEM_LENGTHS if len(word) >= n]


def distinct_terms(text: Column) -> Column:
    """The distinct terms of a text (array of string)."""

    @F.arrow_udf("array<string>")
    def terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import re

        words = re.compile(r"[^\W\d_]+")
        for batch in batches:
            yield pa.array([{t for w in set(words.findall((x.as_py() or "").lower())) for t in _terms_of(w)} for x in batch], pa.list_(pa.string()))

    return terms(text)


def term_counts(text: Column, vocabulary: list[str]) -> Column:
    """How often a text holds each term of ``vocabulary``: positions in it, and counts."""

    @F.arrow_udf(VECTOR)
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import re

        words = re.compile(r"[^\W\d_]+")
        place = {term: i for i, term in enumerate(vocabulary)}
        schema = pa.struct([("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))])
        known: dict[str, tuple[int, ...]] = {}
        for batch in batches:
            rows = []
            for value in batch:
                found: dict[int, int] = {}
                for word, n in Counter(words.findall((value.as_py() or "").lower())).items():
                    if (at := known.get(word)) is None:
                        at = known[word] = tuple(place[t] for t in _terms_of(word) if t in place)
                    for i in at:
                        found[i] = found.get(i, 0) + n
                rows.append({"terms": sorted(found), "counts": [found[i] for i in sorted(found)]})
            if len(known) > 300_000:
                known.clear()
            yield pa.array(rows, schema)

    return counts(text)


def telling_terms(examples: DataFrame) -> list[str]:
    """The terms most associated with the label of ``examples`` (columns text and toxic), strongest first."""
    rows = examples.select("toxic", distinct_terms(F.col("text")).alias("terms")).checkpoint()
    size = rows.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    n, toxic = float(size.n), float(size.toxic)
    if not 0 < toxic < n:
        return []
    with_term = rows.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("all"), F.sum("toxic").alias("hits"))
    rows_with, hits = F.col("all"), F.col("hits")
    surplus = hits * n - rows_with * toxic
    strength = surplus * surplus * n / (rows_with * (n - rows_with) * toxic * (n - toxic))
    telling = (hits >= LEAST_HITS) & (hits / toxic >= LEAST_RATIO * (rows_with - hits + 0.5) / (n - toxic))
    ranked = with_term.where((rows_with < n) & telling).withColumn("strength", strength).where(F.col("strength") >= LEAST_STRENGTH)
    return [r.term for r in ranked.orderBy(F.desc("strength"), "term").limit(MAX_TERMS).collect()]


class ExampleIndex:
    """Inverted index of the examples' unit TF-IDF vectors, with each term's highest weight per block of examples."""

    def __init__(self, ids: list, labels: list[int], vectors: list[tuple[list[int], list[int]]], idf: np.ndarray):
        self.idf, self.ids, self.labels = idf, ids, np.array(labels, float)
        self.slope, self.offset = 1.0, 0.0
        self.rows_of: dict = {}
        for row, example in enumerate(ids):
            self.rows_of.setdefault(example, []).append(row)
        empty = self.labels[[not terms for terms, _ in vectors]] if ids else self.labels
        self.share_without_terms = float(empty.mean()) if len(empty) else 0.0
        blocks = -(-len(ids) // BLOCK_ROWS)
        self.highest = np.zeros((len(idf), max(blocks, 1)))
        self.postings: dict[tuple[int, int], tuple[list[int], list[float]]] = {}
        for row, (terms, counts) in enumerate(vectors):
            for term, weight in zip(terms, self.weights(terms, counts), strict=True):
                block = row // BLOCK_ROWS
                self.highest[term, block] = max(self.highest[term, block], weight)
                rows, weights = self.postings.setdefault((term, block), ([], []))
                rows.append(row % BLOCK_ROWS)
                weights.append(float(weight))
        self.postings = {key: (np.array(rows), np.array(weights)) for key, (rows, weights) in self.postings.items()}

    def weights(self, terms: list[int], counts: list[int]) -> np.ndarray:
        raw = (1 + np.log(np.asarray(counts, float))) * self.idf[np.asarray(terms, int)]
        return raw / (np.sqrt((raw * raw).sum()) or 1.0)

    def nearest(self, terms: list[int], counts: list[int], k: int, own: object = None) -> tuple[np.ndarray, np.ndarray]:
        """(rows, cosines) of the k most similar examples with a cosine above 0 and another id than ``own``, ties to the first rows."""
        left_out = self.rows_of.get(own, [])
        weights = self.weights(terms, counts)
        bounds = weights @ self.highest[terms]
        rows, best = np.zeros(0, int), np.zeros(0)
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(best) == k and bounds[block] < best[-1] - 1e-9:
                break
            scores = np.zeros(BLOCK_ROWS)
            for term, weight in zip(terms, weights, strict=True):
                if posting := self.postings.get((term, int(block))):
                    scores[posting[0]] += weight * posting[1]
            scores[[row % BLOCK_ROWS for row in left_out if row // BLOCK_ROWS == block]] = 0
            hits = np.flatnonzero(scores > (best[-1] - 1e-9 if len(best) == k else 0))
            rows, best = np.concatenate([rows, hits + block * BLOCK_ROWS]), np.concatenate([best, scores[hits]])
            order = np.lexsort((rows, -np.round(best, 9)))[:k]
            rows, best = rows[order], best[order]
        return rows, best

    def votes(self, terms: list[int], counts: list[int], own: object = None) -> tuple[float, list[dict]]:
        """Toxic share of the neighbours' votes, and the neighbours."""
        if not terms:
            return self.share_without_terms, []
        rows, cosines = self.nearest(terms, counts, NEIGHBOURS, own)
        votes = cosines**CLOSENESS
        share = (float(votes @ self.labels[rows]) + self.share_without_terms) / (float(votes.sum()) + 1)
        return share, [{"id": self.ids[r], "cosine": float(c), "toxic": int(self.labels[r])} for r, c in zip(rows, cosines, strict=True)]

    def calibrate(self, vectors: list[tuple[list[int], list[int]]]) -> None:
        """Fit the curve from vote shares to probabilities on the examples, each judged by the others."""
        if 0 < self.labels.sum() < len(self.labels):
            shares = [self.votes(*vector, own=example)[0] for example, vector in zip(self.ids, vectors, strict=True)]
            self.slope, self.offset = logistic_curve(log_odds(np.array(shares)), self.labels)

    def score(self, terms: list[int], counts: list[int], own: object = None) -> tuple[float, list[dict]]:
        """Probability that a text is toxic, and its neighbours among the examples other than ``own``."""
        share, neighbours = self.votes(terms, counts, own)
        if (self.slope, self.offset) == (1.0, 0.0):
            return share, neighbours
        return float(1 / (1 + np.exp(-self.slope * log_odds(share) - self.offset))), neighbours


def log_odds(share: np.ndarray | float) -> np.ndarray | float:
    kept = np.clip(share, 0.001, 0.999)
    return np.log(kept / (1 - kept))


def logistic_curve(x: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """(slope, offset) of the logistic curve that fits ``labels`` best; few labels leave it close to slope 1 and offset 0."""
    columns, start = np.stack([x, np.ones_like(x)], axis=1), np.array([1.0, 0.0])

    def loss(at: np.ndarray) -> float:
        return float(np.logaddexp(0, columns @ at).sum() - labels @ (columns @ at) + ((at - start) ** 2).sum() / 2)

    at = start
    for _ in range(50):
        p = 1 / (1 + np.exp(-columns @ at))
        slope = columns.T @ (p - labels) + at - start
        step = np.linalg.solve((columns * (p * (1 - p))[:, None]).T @ columns + np.eye(2), slope)
        size = 1.0
        while size > 1e-6 and loss(at - size * step) > loss(at):
            size /= 2
        at = at - size * step
        if np.abs(size * step).max() < 1e-9:
            break
    return float(at[0]), float(at[1])


def score_texts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", carried: tuple[str, ...] = ()) -> DataFrame:
    """One row per row of ``docs``: its id, the ``carried`` columns, score (0 to 1) and evidence, the examples that voted.

    ``labels`` has the columns id and toxic (0 or 1) for some of the documents; rows with a null are left out.  A null
    text is empty.  Texts without any term of the vocabulary get the toxic share of such examples.  Without labels every
    score is 0.  Repeated rows each get a row, and an empty table gives none.  A document with several labels is toxic if one says so.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *carried)
    drawn = labels.select("id", F.col("toxic").cast("int").alias("toxic")).where("id IS NOT NULL AND toxic IN (0, 1)")
    drawn = F.broadcast(drawn.groupBy("id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("id"), "id").limit(MAX_EXAMPLES).checkpoint())
    vocabulary = telling_terms(rows.join(drawn, "id"))
    vectors = rows.select("id", term_counts(F.col("text"), vocabulary).alias("vector"), *carried).checkpoint()
    spread = vectors.select(F.explode("vector.terms").alias("term")).groupBy("term").count().collect()
    frequency = np.zeros(len(vocabulary))
    for r in spread:
        frequency[r.term] = r["count"]
    idf = np.log((1 + vectors.count()) / (1 + frequency)) + 1
    examples = vectors.join(drawn, "id").orderBy("id").limit(MAX_EXAMPLES).collect()  # repeated ids may give more rows
    known = [(list(r.vector.terms), list(r.vector.counts)) for r in examples]
    index = ExampleIndex([r.id for r in examples], [r.toxic for r in examples], known, idf)
    index.calibrate(known)
    shared = docs.sparkSession.sparkContext.broadcast(index)

    id_type = vectors.schema["id"].dataType

    @F.arrow_udf(f"struct<score: double, evidence: array<struct<id: {id_type.simpleString()}, cosine: double, toxic: int>>>")
    def judge(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        examples = shared.value
        neighbour = pa.struct([("id", to_arrow_type(id_type)), ("cosine", pa.float64()), ("toxic", pa.int32())])
        for ids, batch in batches:
            found = [examples.score(v["terms"], v["counts"], own) for own, v in zip(ids.to_pylist(), batch.to_pylist(), strict=True)]
            yield pa.array([{"score": s, "evidence": e} for s, e in found], pa.struct([("score", pa.float64()), ("evidence", pa.list_(neighbour))]))

    return vectors.withColumn("judged", judge("id", "vector")).select(F.col("id").alias(id_col), *carried, "judged.score", "judged.evidence")
