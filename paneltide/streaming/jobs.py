"""Structured Streaming jobs over the emissions topic.

Every job reads the topic from the earliest offset with a checkpoint, so a
restart resumes exactly where the last committed micro-batch ended.  Sinks
write each micro-batch into its own ``batch_id`` partition with dynamic
overwrite, so a retried batch replaces its earlier output instead of adding
to it.  Stateful jobs keep their running aggregates in Spark's state store
(checkpointed with the stream) and append each batch's changed rows; the
current table is the latest version of every key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paneltide.operators.asof import latest_before
from paneltide.operators.clean import clean_panel
from paneltide.operators.profiles import complete_profiles, min_support, profile_aggregates
from paneltide.operators.tier_model import TierModel
from paneltide.sources.messages import decode_messages
from paneltide.sources.results import ParquetResultStore
from paneltide.spec import DEFAULT_SPEC, MEASURES, PROFILE_COLUMNS, PanelSpec
from paneltide.streaming.batch import ClusteringJob, quarantine_job


def run_stream(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
               trigger: str | None = None, output_mode: str = "append", name: str | None = None) -> StreamingQuery:
    """Start ``handler`` as the ``foreachBatch`` sink of ``stream``.

    ``trigger`` is a processing-time interval such as ``"15 seconds"``;
    ``None`` processes everything available now and stops (backfills, tests).
    """
    writer = (
        stream.writeStream.foreachBatch(handler)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(processingTime=trigger) if trigger else writer.trigger(availableNow=True)
    return writer.start()


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` stream to finish, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


def clustering_stream(records: DataFrame, store: ParquetResultStore, checkpoint: str,
                      trigger: str | None = None, spec: PanelSpec = DEFAULT_SPEC,
                      on_error: str = "log") -> StreamingQuery:
    """The main job: each micro-batch is decoded, profiled, clustered and stored on its own."""
    return run_stream(records, ClusteringJob(store, spec, on_error), checkpoint, trigger)


def tier_tagging_stream(records: DataFrame, assignments: DataFrame, store: ParquetResultStore, checkpoint: str,
                        trigger: str | None = None) -> StreamingQuery:
    """Store every decoded record with the tier its country was last stored under when it was published.

    ``assignments`` is the table of stored tiers, whose write times are UTC.
    A record's answer depends on its own time alone, not on its micro-batch.
    """
    written = F.to_timestamp(F.concat(F.col("processing_time").cast("string"), F.lit("Z")))

    def tag(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_messages(batch, keep=("partition", "offset", "timestamp")).drop("population", "gdp", "co2_per_capita")
        tagged = latest_before(
            decoded, assignments.withColumn("_written", written), ["country", "iso_code"], "timestamp", "_written", ["batch_id", "id"],
            {"cluster": "cluster", "stored_batch_id": "batch_id", "stored_at": "processing_time"})
        store.write_batch("tagged", int(batch_id), tagged)

    return run_stream(records, tag, checkpoint, trigger)


def ingest_stream(records: DataFrame, store: ParquetResultStore, checkpoint: str,
                  trigger: str | None = None) -> StreamingQuery:
    """Append decoded records to ``panel`` and dropped ones to ``quarantine``, exactly once."""
    return run_stream(records, quarantine_job(store), checkpoint, trigger)


def _changed_rows_sink(store: ParquetResultStore, table: str):
    def handle(changed: DataFrame, batch_id: int) -> None:
        store.write_batch(table, int(batch_id), changed)

    return handle


def current_rows(log: DataFrame, keys: list[str]) -> DataFrame:
    """The latest version of every key from a log of per-batch changed rows.

    A partial-then-final ``max_by`` per key, so a key changed in many batches
    is reduced map-side before the shuffle.
    """
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def _snapshot_table(table: str) -> str:
    return f"{table}_snapshot"


def compact(spark: SparkSession, store: ParquetResultStore, table: str, keys: list[str]) -> int | None:
    """Write the current rows of a changed-rows log as a new snapshot version.

    The snapshot goes to ``<table>_snapshot/upto=<last batch>``; readers take
    the newest snapshot plus the log's later batches, so reading no longer
    scans every batch ever written.  Earlier versions stay in place, so a
    reader that started before the compaction is unaffected.  Returns the
    last batch id covered, or ``None`` for an empty log.
    """
    log = _log_since_snapshot(spark, store, table)
    upto = log.agg(F.max("batch_id").alias("b")).first()["b"]
    if upto is None:
        return None
    current = current_rows(log, keys)
    current.write.mode("overwrite").parquet(f"{store.path(_snapshot_table(table))}/upto={int(upto)}")
    return int(upto)


def _log_since_snapshot(spark: SparkSession, store: ParquetResultStore, table: str) -> DataFrame:
    """Newest snapshot rows (as batch ``upto``) together with the log's later batches."""
    log = store.read(spark, table)
    snap_table = _snapshot_table(table)
    if not store.exists(spark, snap_table):
        return log
    snaps = spark.read.parquet(store.path(snap_table))
    upto = snaps.agg(F.max("upto").alias("u")).first()["u"]
    latest = snaps.where(F.col("upto") == upto).withColumnRenamed("upto", "batch_id")
    latest = latest.withColumn("batch_id", F.col("batch_id").cast("int")).select(*log.columns)
    return latest.unionByName(log.where(F.col("batch_id") > upto))


def read_current(spark: SparkSession, store: ParquetResultStore, table: str, keys: list[str]) -> DataFrame:
    """The latest version of every key of a changed-rows table, starting from its newest snapshot."""
    return current_rows(_log_since_snapshot(spark, store, table), keys)


def upsert_stream(records: DataFrame, store: ParquetResultStore, checkpoint: str,
                  trigger: str | None = None) -> StreamingQuery:
    """Keep one current row per (country, year): the record with the newest timestamp wins.

    The winner is the maximum of (timestamp, partition, offset, values) in a
    streaming aggregate, so a late record never replaces a newer one,
    whatever order batches arrive in.
    """
    decoded = decode_messages(records, keep=("partition", "offset", "timestamp"))
    winner = F.struct(
        "timestamp", "partition", "offset", "iso_code", *MEASURES
    )
    state = decoded.groupBy("country", "year").agg(
        F.max(winner).alias("w"), F.count(F.lit(1)).alias("records")
    )
    return run_stream(state, _changed_rows_sink(store, "upserts"), checkpoint, trigger, output_mode="update")


def read_upserted_panel(spark: SparkSession, store: ParquetResultStore) -> DataFrame:
    """The current panel of ``upsert_stream``: one row per (country, year)."""
    rows = read_current(spark, store, "upserts", ["country", "year"])
    return rows.select(
        "country", "year", "w.iso_code", *[f"w.{m}" for m in MEASURES],
        "w.partition", "w.offset", "w.timestamp", "records",
    )


def running_profiles_stream(records: DataFrame, store: ParquetResultStore, checkpoint: str,
                            trigger: str | None = None, spec: PanelSpec = DEFAULT_SPEC) -> StreamingQuery:
    """Each entity's profile over every cleaned record received so far, as state."""
    clean = clean_panel(decode_messages(records, keep=()), spec)
    state = clean.groupBy(*spec.entity).agg(*profile_aggregates(spec))
    return run_stream(state, _changed_rows_sink(store, "profiles"), checkpoint, trigger, output_mode="update")


def tiered_profiles_stream(records: DataFrame, model: TierModel, store: ParquetResultStore, checkpoint: str,
                           trigger: str | None = None, spec: PanelSpec = DEFAULT_SPEC) -> StreamingQuery:
    """Running profiles, each with the tier that a saved model gives it at that moment.

    Nothing is refitted, so a profile's tier changes only when the profile
    itself does.
    """
    clean = clean_panel(decode_messages(records, keep=()), spec)
    state = clean.groupBy(*spec.entity).agg(*profile_aggregates(spec)).withColumn("cluster", model.tier())
    return run_stream(state, _changed_rows_sink(store, "tiered_profiles"), checkpoint, trigger, output_mode="update")


def read_tiered_profiles(spark: SparkSession, store: ParquetResultStore, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The current complete profiles of ``tiered_profiles_stream`` with their tier."""
    current = read_current(spark, store, "tiered_profiles", list(spec.entity))
    return complete_profiles(min_support(current, spec)).select(*PROFILE_COLUMNS, "cluster")


def read_running_profiles(spark: SparkSession, store: ParquetResultStore,
                          spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Current running profiles after the minimum-support rule."""
    return min_support(read_current(spark, store, "profiles", list(spec.entity)), spec).select(*PROFILE_COLUMNS)


def utc_day_batch(ts: Column, origin_day: int) -> Column:
    """Days since ``origin_day`` (days since 1970-01-01, UTC) of a timestamp, independent of session time zone."""
    return (F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)) - F.lit(origin_day)).cast("int")
