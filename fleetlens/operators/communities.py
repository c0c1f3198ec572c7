"""Community detection: groups of vertices that share more edges than their numbers of edges would suggest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.session import scratch_path
from fleetlens.sources.tables import write_table

# Mergers that would raise the modularity by no more than this are not made.
LEAST_GAIN = 1e-10


def _mergers(links: DataFrame, sizes: DataFrame, edges: int, turn: int) -> DataFrame:
    """(community, target): communities that join others at the same time, so that the modularity rises.

    By a draw of this turn half of the communities stay and the others may join one of them.  Those that join the same target also get
    edges counted against each other: each must outweigh its part of that, or else only the best one joins.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"), "weight", F.col("size_b").alias("size_a"), F.col("size_a").alias("size_b")))
    joins = F.pmod(F.xxhash64("a", F.lit(turn)), F.lit(2)) == 1
    stays = F.pmod(F.xxhash64("b", F.lit(turn)), F.lit(2)) == 0
    gain = F.col("weight") / edges - F.col("size_a") * F.col("size_b") / (2.0 * edges * edges)
    offers = both.where(joins & stays).withColumn("gain", gain).where(F.col("gain") > LEAST_GAIN)
    wishes = offers.groupBy(F.col("a").alias("community")).agg(F.max(F.struct("gain", F.col("b").alias("target"), F.col("size_a").alias("size"))).alias("best"))
    wishes = write_table(wishes.select("community", "best.*"), scratch_path(sizes.sparkSession, "community-wishes"))
    crowd = wishes.groupBy("target").agg(F.sum("size").alias("crowd"), F.max(F.struct("gain", "community")).alias("first"))
    judged = wishes.join(crowd, "target").withColumn("fits", F.col("gain") > F.col("size") * F.col("crowd") / (4.0 * edges * edges))
    fitting = judged.groupBy("target").agg(F.max("fits").alias("any_fits"))
    chosen = judged.join(fitting, "target").where(F.col("fits") | (~F.col("any_fits") & (F.col("community") == F.col("first.community"))))
    return chosen.select("community", "target")


def merged_communities(members: DataFrame, edges: DataFrame) -> DataFrame:
    """(vertex, community) after merging communities until no merger of two raises the modularity.

    ``members`` gives every vertex its first community (vertex, community) and ``edges`` has (src, dst, weight), direction ignored.
    Communities are only merged along edges, so connected ones stay connected.  Each is named by its smallest vertex.  Every turn's
    tables are written to the shared folder.
    """
    spark = edges.sparkSession
    members = write_table(members.select("vertex", "community"), scratch_path(spark, "communities"))
    edges = write_table(edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight")), scratch_path(spark, "community-edges"))
    total = edges.agg(F.sum("weight")).first()[0] or 0
    ends = edges.select(F.col("src").alias("vertex"), "weight").unionByName(edges.select(F.col("dst").alias("vertex"), "weight"))
    sizes = ends.groupBy("vertex").agg(F.sum("weight").alias("size")).join(members, "vertex").groupBy("community").agg(F.sum("size").alias("size"))
    source, target = (members.select(F.col("vertex").alias(end), F.col("community").alias(name)) for end, name in (("src", "a"), ("dst", "b")))
    links = edges.join(source, "src").join(target, "dst").select("a", "b", "weight")
    turn = 0
    while True:
        sizes = write_table(sizes, scratch_path(spark, "community-sizes"))
        a, b = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        between = links.where("a != b").groupBy(a, b).agg(F.sum("weight").alias("weight"))
        for end in ("a", "b"):
            between = between.join(sizes.select(F.col("community").alias(end), F.col("size").alias(f"size_{end}")), end)
        links = write_table(between, scratch_path(spark, "community-links"))
        if links.where(F.col("weight") / total - F.col("size_a") * F.col("size_b") / (2.0 * total * total) > LEAST_GAIN).isEmpty():
            break
        moves = write_table(_mergers(links, sizes, total, turn), scratch_path(spark, "community-moves"))
        turn += 1

        def moved(df: DataFrame, column: str, moves: DataFrame = moves) -> DataFrame:
            to = moves.select(F.col("community").alias(column), F.col("target").alias("_to"))
            return df.join(to, column, "left").withColumn(column, F.coalesce("_to", column)).drop("_to")

        members = write_table(moved(members, "community"), scratch_path(spark, "communities"))
        sizes = moved(sizes, "community").groupBy("community").agg(F.sum("size").alias("size"))
        links = moved(moved(links.select("a", "b", "weight"), "a"), "b")
    names = members.groupBy("community").agg(F.min("vertex").alias("name"))
    return members.join(names, "community").select("vertex", F.col("name").alias("community"))
