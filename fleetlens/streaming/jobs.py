"""Streaming fleet jobs.

Each job reads a table as a stream of files, keeps its progress (and operator state) in a
checkpoint folder under ``out_dir``, and can be stopped and restarted at any point: a restart
resumes after the last committed micro-batch.  Sinks are idempotent per micro-batch, so a batch
replayed after a failure changes nothing.  ``run_*`` helpers drain what is available and return.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.standing import file_requests, matching_requests
from fleetlens.operators.versions import current_snapshot, upsert_latest
from fleetlens.session import scratch_path
from fleetlens.sources.documents import TRIPS, VEHICLES, line_verdicts, load_lines
from fleetlens.sources.tables import existing_table, read_table, stream_table

# Hours are carried as integer billionths so retractions cancel exactly.
_HOUR_SCALE = 1_000_000_000


def _run(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries that start within keep their state in RocksDB, which may outgrow an executor's memory."""
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(key, before) if before else spark.conf.unset(key)


def _append(rows: DataFrame, root: str, name: str):
    """Append a stream's rows to the table ``name``, each exactly once, as far as input is available."""
    return (
        rows.writeStream.format("parquet").option("path", f"{root}/{name}").option("checkpointLocation", f"{root}/_checkpoint_{name}")
        .trigger(availableNow=True).start()
    )


# ----------------------------------------------------------------------------- documents


def _ingest_batch(root: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        for collection in (VEHICLES, TRIPS):
            accepted, _ = load_lines(batch, collection)
            rows = accepted.select("id", *collection.columns, "received_at", "line_id")
            if not rows.isEmpty():
                upsert_latest(rows, f"{root}/{collection.index}", "id", ["received_at", "line_id"])
        batch.unpersist()

    return handle


def stream_fleet_documents(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest raw document lines continuously: upsert both collections by id and quarantine bad lines.

    Two queries read the lines, one for each purpose, and each keeps its own progress.  Merging a batch again changes nothing.

    Returns, once the available lines are processed, the winning line of every accepted document:
    (index, id, line_id, received_at).
    """
    root = out_dir or scratch_path(spark, "fleet_documents_stream")
    lines = stream_table(spark, data_dir, "fleet_doc_lines", max_files_per_trigger)
    query = (
        lines.writeStream.foreachBatch(_ingest_batch(root))
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    refused = line_verdicts(lines).where(F.col("reason").isNotNull())
    quarantine = _append(refused.select("line_id", "file", "received_at", "line", "reason"), root, "quarantine")
    _run(query)
    _run(quarantine)
    out = None
    for name in ("cars", "drivers"):
        snap = current_snapshot(spark, f"{root}/{name}")
        if snap is None:
            continue
        part = snap.select(F.lit(name).alias("index"), "id", "line_id", "received_at")
        out = part if out is None else out.unionByName(part)
    return out if out is not None else spark.createDataFrame([], "index string, id bigint, line_id bigint, received_at timestamp_ntz")


# ----------------------------------------------------------------------------- trips per day


def streaming_trips_per_day(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct on-time trips per trip date, with late rows (7+ days after the trip day) set aside.

    On-time rows are de-duplicated on (trip_date, id) and counted by a streaming aggregation.  That state never
    expires, as a trip may be sent again at any time; use a state store on disk for long runs.  Late rows go to a Parquet side table through an exactly-once file sink.
    """
    root = out_dir or scratch_path(spark, "trips_per_day_stream")
    docs = stream_table(spark, data_dir, "trip_docs", max_files_per_trigger)
    rows = docs.where(F.col("body").isNotNull() & F.col("body.trip_date").isNotNull()).select(
        "id", F.col("loaded_at").cast("timestamp").alias("loaded_at"), F.col("body.trip_date").alias("trip_date")
    )
    deadline = F.date_add("trip_date", 8).cast("timestamp")
    on_time = rows.where(F.col("loaded_at") < deadline)
    late = rows.where(~(F.col("loaded_at") < deadline))
    late_q = (
        late.select("id", F.col("loaded_at").cast("timestamp_ntz").alias("loaded_at"), "trip_date")
        .writeStream.format("parquet").option("path", f"{root}/late_rows")
        .option("checkpointLocation", f"{root}/_checkpoint_late").trigger(availableNow=True).start()
    )
    counts = (
        on_time.dropDuplicates(["trip_date", "id"])
        .groupBy("trip_date").agg(F.count(F.lit(1)).alias("trips"))
    )

    def merge_counts(batch: DataFrame, batch_id: int) -> None:
        upsert_latest(batch.withColumn("_batch", F.lit(batch_id)), f"{root}/daily_counts", "trip_date", ["_batch"])

    count_q = (
        counts.writeStream.outputMode("update").foreachBatch(merge_counts)
        .option("checkpointLocation", f"{root}/_checkpoint_counts").trigger(availableNow=True).start()
    )
    _run(late_q)
    _run(count_q)
    daily = current_snapshot(spark, f"{root}/daily_counts")
    if daily is None:
        daily = spark.createDataFrame([], "trip_date date, trips bigint")
    late_rows = existing_table(spark, f"{root}/late_rows")
    if late_rows is None:
        late_rows = spark.createDataFrame([], "id bigint, loaded_at timestamp_ntz, trip_date date")
    late_counts = late_rows.groupBy("trip_date").agg(F.count(F.lit(1)).alias("late_rows"))
    return daily.select("trip_date", "trips").join(late_counts, "trip_date", "full_outer").select(
        "trip_date", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"),
        F.coalesce("late_rows", F.lit(0)).cast("bigint").alias("late_rows"),
    )


# ----------------------------------------------------------------------------- hours per vehicle


def streaming_hours_per_vehicle(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Running trips and hours per vehicle where a corrected re-send replaces the trip's earlier version.

    Every micro-batch merges its trips into the table counted_trips, which keeps each trip's latest version, and then updates
    the totals of the vehicles in the table vehicle_totals.  Both merges give the same tables when a batch is replayed.  As a merge rewrites
    its table, few large micro-batches are faster than many small ones.
    """
    root = out_dir or scratch_path(spark, "hours_per_vehicle_stream")
    docs = stream_table(spark, data_dir, "trip_docs", max_files_per_trigger)
    versions = docs.select(
        "id", "loaded_at", F.col("body.vehicle_id").cast("bigint").alias("vehicle_id"),
        F.coalesce(F.round(F.col("body.duration").cast("decimal(38,9)") * _HOUR_SCALE).cast("bigint"), F.lit(0)).alias("ticks"),
    )

    def merge_trips(batch: DataFrame, batch_id: int) -> None:
        trips = upsert_latest(batch, f"{root}/counted_trips", "id", ["loaded_at"])
        counted = trips.select("vehicle_id", F.lit(1).alias("trips"), "ticks")
        known = current_snapshot(trips.sparkSession, f"{root}/vehicle_totals")
        if known is not None:  # a vehicle may have lost all its trips
            counted = counted.unionByName(known.select("vehicle_id", F.lit(0).alias("trips"), F.lit(0).cast("bigint").alias("ticks")))
        totals = counted.groupBy("vehicle_id").agg(F.sum("trips").alias("trips"), F.sum("ticks").alias("ticks"))
        upsert_latest(totals.withColumn("_batch", F.lit(batch_id)), f"{root}/vehicle_totals", "vehicle_id", ["_batch"])

    query = (
        versions.writeStream.foreachBatch(merge_trips)
        .option("checkpointLocation", f"{root}/_checkpoint_trips").trigger(availableNow=True).start()
    )
    _run(query)
    snap = current_snapshot(spark, f"{root}/vehicle_totals")
    if snap is None:
        return spark.createDataFrame([], "vehicle_id bigint, trips bigint, hours double")
    return snap.where(F.col("vehicle_id").isNotNull() & (F.col("trips") > 0)).select(
        "vehicle_id", F.col("trips").cast("bigint"), (F.col("ticks").cast("decimal(38,0)") / _HOUR_SCALE).cast("double").alias("hours")
    )


# ----------------------------------------------------------------------------- ingest monitor


def ingest_monitor_hourly(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines received, accepted and rejected per file in hourly windows of arrival time.

    Every window stays in the stream's state, as hours are few, so files may land in any order.  A micro-batch
    updates the windows that it changes in the table of windows.  A window is complete once a later one exists; it is then written to the
    table complete_windows, once, and again with the corrected counts only if an older line still arrives.
    """
    root = out_dir or scratch_path(spark, "ingest_monitor")
    lines = line_verdicts(stream_table(spark, data_dir, "fleet_doc_lines", max_files_per_trigger))
    windows = lines.groupBy("file", F.window("received_at", "1 hour").alias("hour")).agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(F.col("reason").isNull(), 1)).alias("accepted")
    )

    def merge_windows(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select(F.struct("file", F.col("hour.start").alias("window_start")).alias("slot"), "lines", "accepted", F.lit(batch_id).alias("_batch"))
        table = upsert_latest(changed, f"{root}/windows", "slot", ["_batch"]).select("slot", "lines", "accepted")
        latest = table.agg(F.max("slot.window_start")).first()[0]
        complete = table.where(F.col("slot.window_start") < F.lit(latest))
        known = existing_table(table.sparkSession, f"{root}/complete_windows")
        if known is not None:
            complete = complete.join(known.select("slot", "lines", "accepted"), ["slot", "lines", "accepted"], "left_anti")
        complete.withColumn("batch", F.lit(batch_id)).write.mode("append").parquet(f"{root}/complete_windows")

    query = (
        windows.writeStream.outputMode("update").foreachBatch(merge_windows)
        .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start()
    )
    _run(query)
    found = current_snapshot(spark, f"{root}/windows")
    if found is None:
        return spark.createDataFrame([], "file string, window_start timestamp_ntz, lines bigint, accepted bigint, rejected bigint")
    return found.select("slot.file", "slot.window_start", "lines", "accepted", (F.col("lines") - F.col("accepted")).alias("rejected"))


# ----------------------------------------------------------------------------- standing searches


def stream_search_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Watch arriving vehicle and trip documents for the stored term and phrase requests.

    Three tables grow under ``out_dir``: versions (when each document arrived), matches (every version that matches a request) and
    alerts (one row per request and document, written when it first matches).  Only the alerts need state.  Returns, once the available documents
    are processed, (query_id, doc_id, first_match_at, active); active tells whether the latest version still matches.
    """
    root = out_dir or scratch_path(spark, "search_alerts_stream")
    requests = read_table(spark, data_dir, "search_queries")
    filed = file_requests(requests.where(F.col("mode").isin("terms", "phrase")))
    arriving = [
        stream_table(spark, data_dir, table, max_files_per_trigger).select(F.lit(target).alias("target"), F.col("id").alias("doc_id"), "loaded_at", F.col(f"body.{text}").alias("text"))
        for target, table, text in (("cars", "vehicle_docs", "inspection_report"), ("drivers", "trip_docs", "waybill"))
    ]
    docs = arriving[0].unionByName(arriving[1])
    watched = _append(docs.select("target", "doc_id", "loaded_at"), root, "versions")
    matched = _append(matching_requests(docs, "text", filed).select("query_id", "target", "doc_id", "loaded_at"), root, "matches")
    _run(watched)
    _run(matched)
    matches, versions = existing_table(spark, f"{root}/matches"), existing_table(spark, f"{root}/versions")
    if matches is None or versions is None:
        return spark.createDataFrame([], "query_id bigint, doc_id bigint, first_match_at timestamp_ntz, active boolean")
    with _state_on_disk(spark):
        first = spark.readStream.schema(matches.schema).parquet(f"{root}/matches").dropDuplicates(["query_id", "doc_id"])
        _run(_append(first, root, "alerts"))
    latest = versions.groupBy("target", "doc_id").agg(F.max("loaded_at").alias("latest"))
    spans = matches.groupBy("query_id", "target", "doc_id").agg(F.min("loaded_at").alias("first_match_at"), F.max("loaded_at").alias("last"))
    return spans.join(latest, ["target", "doc_id"]).select("query_id", "doc_id", "first_match_at", (F.col("last") == F.col("latest")).alias("active"))
