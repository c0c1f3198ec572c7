"""Named jobs over the tables of a data folder, each ``job(spark, data_dir) -> DataFrame``.

Jobs that need a public tokenizer take the folder of its file, by default the one that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import byte_bpe, collocations, exact_dedup, infilling, lm_scoring, mixing, near_dedup, secrets, token_counts, toxicity, url_filter, vector_search, web_archives
from fleetlens.session import scratch_path
from fleetlens.sources.tables import read_table

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
ENGLISH_TOKENIZER = "byte_bpe_50k.json"
# Tokens that fit the context of the model to be trained.
CONTEXT_TOKENS = 1024
TOXIC_SCORE = 0.3


def _tokenizer(file: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file)


def judged_pages(spark: SparkSession, data_dir: str, labelled: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Whether to allow or block every page, by its URL alone; ``labelled`` (url, blocked) trains the filter."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), labelled, rules)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: how many of each kind, all spans, and a digest of those that the patterns find."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents"))
    names = F.array(*[F.lit(kind) for kind in secrets.KINDS])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s.kind], s.start, s.end)), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")

    base = F.filter("spans", lambda s: s.kind < 3)
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )


def document_language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well every document's words follow each other, judged by the whole corpus."""
    return lm_scoring.score_texts(read_table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, cache: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context.  Without ``cache`` the cache starts empty."""
    counts = token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), _tokenizer(ENGLISH_TOKENIZER, tokenizer_dir), cache or scratch_path(spark, "token-cache")
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near duplicates and whether it is the one of the group to keep."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the document that stands for its text, the number of copies and the text's digest."""
    return exact_dedup.mark_copies(read_table(spark, data_dir, "documents"))


def document_token_ids(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to, to compare stored token files with."""
    tokens = byte_bpe.read_ranks(_tokenizer(MULTILINGUAL_RANKS, tokenizer_dir))
    coded = read_table(spark, data_dir, "documents").select("doc_id", byte_bpe.encode(F.col("text"), tokens).alias("ids"))
    return coded.select("doc_id", "ids", byte_bpe.decode(F.col("ids"), tokens).alias("raw")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("raw", 256).alias("decoded_sha256"),
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources takes, with the source's size and target."""
    mix = mixing.mix_sources(read_table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best inner products for every hundredth embedding, over components in steps of 1/1024."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    vectors = read_table(spark, data_dir, "embeddings").where(finite).select(F.col("vec_id").alias("id"), steps.alias("vector"))
    return vector_search.top_k(vectors.where("id % 100 = 0"), vectors)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document.  A quarter of the labels is held out, to measure the scores with."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = read_table(spark, data_dir, "labels").where(~held_out).select(F.col("doc_id").alias("id"), "toxic")
    scores = toxicity.score_texts(read_table(spark, data_dir, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"), "evidence")


def document_infilling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example: where it was cut, and digests of the example and of the text read back from it."""
    made = infilling.infilling_examples(read_table(spark, data_dir, "documents"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infilling.original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def archived_pages(spark: SparkSession, arc_folder: str, out_dir: str | None = None, page_header: str = "X-Page-ID") -> DataFrame:
    """Convert legacy archives of numbered pages to WARC; returns what the new archives hold for each page."""
    found = web_archives.convert_archives(spark, arc_folder, out_dir or scratch_path(spark, "warc"), page_header)
    whole = F.col("type") == "response"
    return found.where(F.col("type").isin("response", "revisit")).select(
        F.col("source_id").cast("long").alias("page_id"),
        F.when(whole, F.octet_length("payload")).otherwise(F.col("payload_length")).cast("long").alias("payload_bytes"),
        F.when(whole, F.sha2("payload", 256)).otherwise(F.regexp_replace("payload_digest", "^sha256:", "")).alias("payload_digest"),
        F.col("type").alias("record_type"),
        F.col("refers_to_source_id").cast("long").alias("refers_to"),
    )


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most closely."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))
