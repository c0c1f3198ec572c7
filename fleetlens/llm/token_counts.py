"""Token counts of texts, kept in a cache so that no text is encoded twice.

The cache is a Parquet folder with one row per text and tokenizer: the SHA-256 of the text, the SHA-256 of the
tokenizer file and the number of tokens.  Texts that it lacks are reduced to one of each, encoded and appended.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.text import text_of, written
from fleetlens.session import ensure_checkpoint_dir

CACHE_SCHEMA = "content binary, n_tokens long, tokenizer string"

# Characters encoded at a time: a token in work takes many times its own bytes.
CHARACTERS_AT_ONCE = 1_000_000

# A single space between two words: byte-level tokenizers always begin a new word there.
WORD_START = re.compile(r"(?<!\s)(?= \S)")
# Words whose number of tokens a task remembers at most.
MOST_WORDS = 500_000


def begins_words_at_spaces(tokenizer: str) -> bool:
    """Whether the tokenizer encodes texts word by word, each with the space before it."""
    parts = json.loads(tokenizer)
    words = parts["pre_tokenizer"] or {}
    return not parts["normalizer"] and words.get("type") == "ByteLevel" and words.get("use_regex", True) and not words["add_prefix_space"]


def remembering(lengths: Callable[[list[str]], list[int]], added: list[str]) -> Callable[[list[str]], list[int]]:
    """``lengths`` (tokens of each text), but words that recur are encoded once.

    The other words of a text are encoded together, in their order.  Texts with one of the ``added`` tokens are encoded whole.
    """
    known: dict[str, int] = {}

    def counts(texts: list[str]) -> list[int]:
        words = [[text] if any(token in text for token in added) else WORD_START.split(text) for text in texts]
        seen: Counter[str] = Counter()
        for text in words:
            seen.update(text)
        recurring = [word for word, n in seen.items() if n > 1 and word not in known]
        if len(known) + len(recurring) > MOST_WORDS:
            known.clear()
            recurring = [word for word, n in seen.items() if n > 1]
        known.update(zip(recurring, lengths(recurring)))
        rest = lengths(["".join([word for word in text if word not in known]) for text in words])
        return [n + sum([known[word] for word in text if word in known]) for n, text in zip(rest, words)]

    return counts


def token_count(text: Column, tokenizer: str) -> Column:
    """Tokens of ``text`` by a tokenizer given as JSON, without added special tokens, truncation or padding."""

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each task one core
        from tokenizers import Tokenizer

        encoder = Tokenizer.from_str(tokenizer)
        encoder.no_truncation()
        encoder.no_padding()

        def lengths(texts: list[str]) -> list[int]:
            return [len(x) for x in encoder.encode_batch_fast(texts, add_special_tokens=False)]

        if begins_words_at_spaces(tokenizer):
            lengths = remembering(lengths, [token.content for token in encoder.get_added_tokens_decoder().values()])

        for batch in batches:
            counts, waiting, size = [], [], 0
            for value in batch:
                waiting.append(value.as_py() or "")
                size += len(waiting[-1])
                if size > CHARACTERS_AT_ONCE:
                    counts += lengths(waiting)
                    waiting, size = [], 0
            yield pa.array(counts + lengths(waiting), pa.int64())

    return count(text)


def stored_counts(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """(content, n_tokens) that the cache folder holds for one tokenizer; none if there is no such folder yet."""
    try:
        rows = spark.read.schema(CACHE_SCHEMA).parquet(cache)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = spark.createDataFrame([], CACHE_SCHEMA)
    return rows.where(F.col("tokenizer") == version).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer_file: str, cache: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, n_bytes (UTF-8) and n_tokens.

    A null text counts as empty.  Repeated rows each get a row.  An empty table gives an empty result.  The cache
    folder is made when it is missing; runs that append at the same time at worst encode a text twice.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    version = hashlib.sha256(tokenizer.encode()).hexdigest()
    texts = docs.select(F.col(id_col), text_of(text_col).alias("text")).withColumn("content", F.unhex(F.sha2("text", 256)))
    rows = texts.select(id_col, "content", F.octet_length("text").cast("long").alias("n_bytes")).checkpoint()

    missing = texts.select("content", "text").join(stored_counts(spark, cache, version), "content", "left_anti")
    one_each = missing.dropDuplicates(["content"])
    counted = one_each.select("content", token_count(F.col("text"), tokenizer).alias("n_tokens"))
    counted.withColumn("tokenizer", F.lit(version)).write.mode("append").partitionBy("tokenizer").parquet(cache)

    needed = stored_counts(spark, cache, version).join(rows.select("content"), "content", "left_semi")
    return rows.join(written(needed, "token-counts"), "content").select(id_col, "n_bytes", "n_tokens")
