"""Word vectors from factorised co-occurrence counts, for searches by meaning.

A word is described by how much more often it stands near each of the corpus's most frequent words than chance would have it (positive pointwise
mutual information); the principal components of these descriptions are its vector.  Words used alike get similar vectors.  Only the
frequent words that describe are limited in number: every word of the corpus is described, however rare.
"""

from __future__ import annotations

from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import tokens
from fleetlens.session import broadcast_if_small, dealt_texts, scratch_path
from fleetlens.sources.tables import write_table

# Frequent words that describe the others, and how far they may stand away.
CONTEXTS, REACH = 256, 4


def learn_word_vectors(texts: DataFrame, text_col: str, dim: int = 32, contexts: int = CONTEXTS, reach: int = REACH) -> DataFrame:
    """(word, vector) for every word of the corpus; a word that stands near no frequent word has a vector of zeros."""
    spark = texts.sparkSession
    words = texts.select(tokens(text_col).alias("words"))
    counts = words.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counts = write_table(counts, scratch_path(spark, "word_counts"))
    total = counts.agg(F.sum("n")).first()[0]
    if not total:
        return counts.select("word", F.array(F.lit(0.0)).alias("vector"))
    frequent = counts.orderBy(F.col("n").desc(), "word").limit(contexts).collect()
    frequent = F.broadcast(spark.createDataFrame([(r.word, i, r.n) for i, r in enumerate(frequent)], "near string, place int, near_n long"))

    before = F.slice("words", F.greatest(F.col("at") + 1 - reach, F.lit(1)), F.least("at", F.lit(reach)))
    around = F.concat(before, F.slice("words", F.col("at") + 2, F.lit(reach)))
    pairs = words.select("words", F.posexplode("words").alias("at", "word")).select("word", F.explode(around).alias("near"))
    pairs = pairs.join(frequent, "near").groupBy("word", "place", "near_n").agg(F.count(F.lit(1)).alias("both"))
    chance = F.col("n") * F.col("near_n") * 2 * reach / F.lit(total)
    excess = F.greatest(F.log(F.col("both") / chance), F.lit(0.0))
    described = pairs.join(counts, "word").groupBy("word").agg(F.map_from_entries(F.collect_list(F.struct("place", excess.alias("excess")))).alias("near"))
    row = F.transform(F.sequence(F.lit(0), F.lit(max(contexts, dim) - 1)), lambda i: F.coalesce(F.element_at("near", i), F.lit(0.0)))
    described = write_table(described.select("word", row.alias("row")), scratch_path(spark, "word_contexts"))
    zeros = F.array_repeat(F.lit(0.0), dim)
    if described.isEmpty():  # no two words stand together anywhere
        return counts.select("word", zeros.alias("vector"))
    rows = described.select("word", array_to_vector("row").alias("row"))
    # Fitted on every row twice, as components need two rows; this changes none of them.
    components = PCA(k=dim, inputCol="row", outputCol="components").fit(rows.unionByName(rows))
    found = components.transform(rows).select("word", vector_to_array("components").alias("vector"))
    return counts.select("word").join(found, "word", "left").select("word", F.coalesce("vector", zeros).alias("vector"))


def embed_texts(texts: DataFrame, id_col: str, text_col: str, model: DataFrame, dim: int = 32) -> DataFrame:
    """(id, vector): the mean vector of each text's known words, repeats counted, scaled to unit length.  Texts without known words are left out."""
    stored = write_table(texts.select(F.col(id_col), tokens(text_col).alias("words")), scratch_path(texts.sparkSession, "text_words"))
    words = dealt_texts(stored, id_col).select(id_col, F.explode("words").alias("word"))
    known = words.join(broadcast_if_small(model.select("word", "vector"), 500_000), "word")
    means = known.groupBy(id_col).agg(*[F.avg(F.element_at("vector", i + 1)).alias(f"_{i}") for i in range(dim)])
    vector = means.select(id_col, F.array(*[f"_{i}" for i in range(dim)]).alias("mean"))
    length = F.sqrt(F.aggregate("mean", F.lit(0.0), lambda total, x: total + x * x))
    return vector.withColumn("length", length).select(id_col, F.when(F.col("length") > 0, F.transform("mean", lambda x: x / F.col("length"))).otherwise(F.col("mean")).alias("vector"))
