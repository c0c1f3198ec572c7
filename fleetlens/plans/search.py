"""Full-text jobs over inspection reports, waybills and the shared document corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.numeric import exact_mean
from fleetlens.functions.parsing import waybill_cargo, waybill_route
from fleetlens.functions.text import canonical_vehicle_type, tokens
from fleetlens.operators.aggregations import agg_facets
from fleetlens.operators.index_updates import apply_delivery, current_entries
from fleetlens.operators.search import (
    QUERY_TOKEN_PATTERN,
    bm25_rank,
    build_text_index,
    match_terms,
    phrase_occurrences,
    request_index,
    run_search_requests,
)
from fleetlens.operators.spelling import similar_words
from fleetlens.operators.standing import file_requests, matching_requests
from fleetlens.operators.versions import latest_versions
from fleetlens.plans.fleet import current_trip_frame, current_vehicle_frame
from fleetlens.session import ensure_checkpoint_dir, scratch_path, spread
from fleetlens.sources.tables import read_table, write_table


def _write_index(spark: SparkSession, postings: DataFrame, lengths: DataFrame, id_col: str, name: str,
                 out_dir: str | None) -> DataFrame:
    """Write postings range-partitioned and sorted by (term, id), and the document lengths.

    A term lookup then reads only the files and row groups whose term range holds it, while a
    term found in every document still spans several files.  The postings are cached for the
    write, since range partitioning samples its input before writing it.
    """
    root = out_dir or scratch_path(spark, name)
    write_table(lengths, f"{root}/lengths")
    cached = postings.persist()
    try:
        ordered = cached.repartitionByRange("term", id_col).sortWithinPartitions("term", id_col)
        return write_table(ordered, f"{root}/postings")
    finally:
        cached.unpersist()


def index_inspection_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Positional index of the current vehicles' inspection reports; returns the postings."""
    vehicles = current_vehicle_frame(spark, data_dir, ["inspection_report"])
    postings, lengths = build_text_index(vehicles, "vehicle_id", "inspection_report")
    return _write_index(spark, postings, lengths, "vehicle_id", "report_index", out_dir)


def index_waybills(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Positional index of the current trips' waybills; returns the postings."""
    trips = current_trip_frame(spark, data_dir, ["waybill"])
    postings, lengths = build_text_index(trips, "trip_id", "waybill")
    return _write_index(spark, postings, lengths, "trip_id", "waybill_index", out_dir)


def search_reports_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tractor units whose report mentions the engine ('двигател*') but no vibration ('вибрац*')."""
    vehicles = current_vehicle_frame(spark, data_dir, ["vehicle_type", "inspection_report"])
    hit = (canonical_vehicle_type("vehicle_type") == "Тягач") & match_terms(
        "inspection_report", all_of=["двигател*"], none_of=["вибрац*"]
    )
    return vehicles.where(hit).select("vehicle_id")


def search_reports_phrase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles whose report says 'замена масла', with the number of occurrences."""
    vehicles = current_vehicle_frame(spark, data_dir, ["inspection_report"])
    occ = vehicles.select("vehicle_id", phrase_occurrences("inspection_report", "замена масла").alias("occurrences"))
    return occ.where(F.col("occurrences") > 0)


def search_waybills_phrase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose waybill records 'пробка на МКАД', with the number of occurrences."""
    trips = current_trip_frame(spark, data_dir, ["waybill"])
    occ = trips.select("trip_id", phrase_occurrences("waybill", "пробка на МКАД").alias("occurrences"))
    return occ.where(F.col("occurrences") > 0)


def rank_reports_bm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 inspection reports most relevant to 'вибрация двигателя' by BM25."""
    vehicles = current_vehicle_frame(spark, data_dir, ["inspection_report"])
    return bm25_rank(vehicles, "vehicle_id", "inspection_report", "вибрация двигателя", 20)


def rank_waybills_bm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 waybills most relevant to 'медикаменты туманск' by BM25."""
    trips = current_trip_frame(spark, data_dir, ["waybill"])
    return bm25_rank(trips, "trip_id", "waybill", "медикаменты туманск", 10)


def documents_term_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared-corpus documents holding the word 'thon' or 'erin', and which of them."""
    docs = spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    flags = docs.select(
        "doc_id", match_terms("text", all_of=["thon"]).alias("has_thon"), match_terms("text", all_of=["erin"]).alias("has_erin")
    )
    return flags.where(F.col("has_thon") | F.col("has_erin"))


def documents_phrase_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared-corpus documents containing 'of the', with the number of occurrences."""
    docs = spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    occ = docs.select("doc_id", phrase_occurrences("text", "of the").alias("occurrences"))
    return occ.where(F.col("occurrences") > 0)


def documents_bm25_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 shared-corpus documents most relevant to 'thon erin' by BM25."""
    docs = spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return bm25_rank(docs, "doc_id", "text", "thon erin", 10)


def batch_search_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every stored search request (terms, phrase or ranked) against reports or waybills."""
    ensure_checkpoint_dir(spark)
    requests = read_table(spark, data_dir, "search_queries")
    vehicles = current_vehicle_frame(spark, data_dir, ["inspection_report"])
    trips = current_trip_frame(spark, data_dir, ["waybill"])
    out = None
    for target, corpus, id_col, text_col in (
        ("cars", vehicles, "vehicle_id", "inspection_report"),
        ("drivers", trips, "trip_id", "waybill"),
    ):
        mine = requests.where(F.col("target") == target)
        postings, lengths = request_index(corpus, id_col, text_col, mine)
        # every request mode reads the index: build it once and cut the lineage
        postings, lengths = postings.checkpoint(), lengths.checkpoint()
        found = run_search_requests(mine, postings, lengths, id_col)
        out = found if out is None else out.unionByName(found)
    return out


def waybill_search_facets(spark: SparkSession, data_dir: str, cities: int = 5) -> DataFrame:
    """For every stored waybill request, the most frequent destination cities among its hits, broken down by cargo.

    One pass over the current trips finds the hits of all requests; a ranked request hits every waybill that shares a word with it.
    """
    requests = file_requests(read_table(spark, data_dir, "search_queries").where(F.col("target") == "drivers"))
    trips = current_trip_frame(spark, data_dir, ["waybill", "driver_id", "duration"]).select(
        "trip_id", "driver_id", "duration", "waybill", F.lower(waybill_route("waybill")["dest_city"]).alias("city"), waybill_cargo("waybill").alias("cargo"), F.lit("drivers").alias("target")
    )
    hits = matching_requests(trips, "waybill", requests).select("query_id", "trip_id", "driver_id", "duration", "city", "cargo").dropDuplicates(["query_id", "trip_id"])
    facets = agg_facets(hits, "query_id", "city", "cargo", cities, {"drivers": F.count_distinct("driver_id"), "mean_hours": exact_mean("duration")},
                        outer_count_as="city_trips", count_as="trips", rank_as="city_rank")
    return facets.select("query_id", "city_rank", "city", "city_trips", "cargo", "trips", "drivers", "mean_hours")


def suggest_query_words(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """For every whole word of a stored request, the closest other spellings in the texts that it searches."""
    requests = read_table(spark, data_dir, "search_queries")
    words = F.array_distinct(F.regexp_extract_all(F.lower("query_text"), F.lit(QUERY_TOKEN_PATTERN), 0))
    asked = requests.select("query_id", F.col("target").alias("group"), F.explode(words).alias("word")).where(~F.col("word").endswith("*"))
    reports = current_vehicle_frame(spark, data_dir, ["inspection_report"]).select(F.lit("cars").alias("group"), F.col("inspection_report").alias("text"))
    waybills = current_trip_frame(spark, data_dir, ["waybill"]).select(F.lit("drivers").alias("group"), F.col("waybill").alias("text"))
    held = reports.unionByName(waybills).select("group", F.explode(F.array_distinct(tokens("text"))).alias("word"))
    vocabulary = write_table(held.groupBy("group", "word").agg(F.count(F.lit(1)).alias("documents")), scratch_path(spark, "vocabulary"))
    found = similar_words(asked.select("group", "word").distinct(), vocabulary, k)
    own = vocabulary.withColumnRenamed("documents", "word_documents")
    return asked.join(found, ["group", "word"]).join(own, ["group", "word"], "left").select(
        "query_id", "word", "rank", F.coalesce("word_documents", F.lit(0)).cast("bigint").alias("word_documents"), "suggestion", "distance", "documents"
    )


def update_search_index(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Index reports and waybills delivery by delivery, one for each calendar month of loading; returns the index after the last."""
    root = out_dir or scratch_path(spark, "search_index")
    texts = (("cars", "vehicle_docs", "inspection_report"), ("drivers", "trip_docs", "waybill"))
    tables = [(index, read_table(spark, data_dir, table), field) for index, table, field in texts]
    month = F.trunc("loaded_at", "month").alias("month")
    loaded = tables[0][1].select(month).unionByName(tables[1][1].select(month)).distinct()
    for (first,) in loaded.orderBy("month").collect():
        day = F.lit(first).cast("timestamp_ntz")
        in_month = (F.col("loaded_at") >= day) & (F.col("loaded_at") < F.add_months(F.lit(first), 1).cast("timestamp_ntz"))
        parts = [latest_versions(docs.where(in_month), [field]).select(F.lit(index).alias("index"), "id", F.col(field).alias("text")) for index, docs, field in tables]
        apply_delivery(parts[0].unionByName(parts[1]), root, first.isoformat())
    return current_entries(spark, root)
