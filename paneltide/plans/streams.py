"""Streaming queries over the emissions topic, and batch replays of the stream.

The topic is read from the folder holding ``emission_messages.parquet``,
whose rows carry the Kafka source's record columns.  Each query runs its
stream until everything available is processed (an ``availableNow``
trigger), with its checkpoint and output under the session's checkpoint
folder, and returns the table it wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paneltide.functions.missing import valid_code
from paneltide.operators.clean import clean_panel
from paneltide.operators.cluster import cluster_entities, cluster_profiles, empty_assignments
from paneltide.operators.grouped_kmeans import kmeans_by_group
from paneltide.operators.profiles import complete_profiles, min_support, profile_aggregates, supported_profiles
from paneltide.operators.ranking import previous_in_group
from paneltide.operators.stored import register_report_views, silhouette_by_batch
from paneltide.operators.tier_model import TierModel, learn_tiers
from paneltide.plans.raw import RAW, run_reduction
from paneltide.session import checkpoint_root, read_table, scratch_path
from paneltide.sources.messages import classify_records, decode_messages, json_encode, topic_publish, topic_scan
from paneltide.sources.raw import raw_scan, reduce_raw
from paneltide.sources.results import STORED_ASSIGNMENTS, ParquetResultStore
from paneltide.spec import DEFAULT_SPEC, DEFAULT_TOPIC, MEASURES, PROFILE_COLUMNS
from paneltide.streaming.batch import gate_status, profile_is_complete
from paneltide.streaming.jobs import (
    clustering_stream,
    ingest_stream,
    read_running_profiles,
    read_tiered_profiles,
    read_upserted_panel,
    run_to_completion,
    running_profiles_stream,
    tier_tagging_stream,
    tiered_profiles_stream,
    upsert_stream,
    utc_day_batch,
)

# As a pattern the path may be one file or a folder of part files.
MESSAGES_PATH = "emission_messages.parque[t]"
# Day 0 of the daily replay: 2026-03-02 (UTC), as days since 1970-01-01.
REPLAY_ORIGIN_DAY = (dt.date(2026, 3, 2) - dt.date(1970, 1, 1)).days


def _records_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic_scan(spark, folder=f"{data_dir.rstrip('/')}/{MESSAGES_PATH}")


def _run(spark: SparkSession, name: str, start) -> ParquetResultStore:
    work = scratch_path(spark, name)
    store = ParquetResultStore(f"{work}/tables")
    run_to_completion(start(store, f"{work}/checkpoint"))
    return store


def _run_clustering(spark: SparkSession, name: str, data_dir: str) -> ParquetResultStore:
    """Run the main job; raise if a batch failed, since the stored tables then lack its rows."""
    store = _run(spark, name, lambda st, cp: clustering_stream(_records_stream(spark, data_dir), st, cp))
    if store.exists(spark, "batch_log"):
        raise_failed_batches(store.read(spark, "batch_log"))
    return store


def raise_failed_batches(batch_log: DataFrame) -> None:
    """Raise with the count of failed batches in a job's log and the first one's error."""
    failed = batch_log.where(F.col("status") == "failed").agg(
        F.count(F.lit(1)).alias("n"), F.min_by("error", "batch_id").alias("error")).first()
    if failed["n"]:
        raise RuntimeError(f"{failed['n']} batches failed, the first with: {failed['error']}")


def stream_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main job: stream the topic, cluster each micro-batch into three CO2 tiers, store results."""
    store = _run_clustering(spark, "stream-clustering", data_dir)
    if not store.exists(spark, "assignments"):
        return _empty_stream_assignments(spark)
    return store.read(spark, "assignments", ["batch_id", *PROFILE_COLUMNS, "cluster"])


def _empty_stream_assignments(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [],
        "batch_id int, country string, iso_code string, avg_co2 double, avg_co2_per_capita double, "
        "avg_gdp double, avg_population double, data_points bigint, first_year int, last_year int, "
        "avg_co2_recent double, cluster int",
    )


def stream_cluster_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-cluster statistics the main job stores, with the batch silhouette."""
    store = _run_clustering(spark, "stream-cluster-stats", data_dir)
    cols = ["batch_id", "cluster", "num_countries", "avg_co2_cluster", "avg_co2_per_capita_cluster",
            "avg_gdp_cluster", "silhouette_score"]
    if not store.exists(spark, "statistics"):
        return spark.createDataFrame(
            [], "batch_id int, cluster int, num_countries bigint, avg_co2_cluster double, "
                "avg_co2_per_capita_cluster double, avg_gdp_cluster double, silhouette_score double")
    return store.read(spark, "statistics", cols)


def stream_batch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main job's log: one row per micro-batch with its counts, status, silhouette and timing."""
    store = _run(spark, "stream-batch-log",
                 lambda st, cp: clustering_stream(_records_stream(spark, data_dir), st, cp))
    return store.read(spark, "batch_log")


def ingest_stream_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream decoded topic records into a panel table exactly once; dropped records go to quarantine."""
    store = _run(spark, "ingest", lambda st, cp: ingest_stream(_records_stream(spark, data_dir), st, cp))
    return store.read(spark, "panel").drop("batch_id")


def upsert_panel_from_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per country and year from the resent stream, the newest record winning."""
    store = _run(spark, "upsert", lambda st, cp: upsert_stream(_records_stream(spark, data_dir), st, cp))
    return read_upserted_panel(spark, store)


def running_entity_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each entity's profile over every cleaned record streamed so far."""
    store = _run(spark, "running-profiles",
                 lambda st, cp: running_profiles_stream(_records_stream(spark, data_dir), st, cp))
    return read_running_profiles(spark, store)


def tag_stream_with_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every decoded record of the topic with the tier its country was last stored under at that time."""
    assignments = read_table(spark, data_dir, "co2_clusters")
    store = _run(spark, "tagged-records", lambda st, cp: tier_tagging_stream(_records_stream(spark, data_dir), assignments, st, cp))
    return store.read(spark, "tagged").select(
        "partition", "offset", "timestamp", "country", "year", "iso_code", "co2", "cluster", F.col("stored_batch_id").alias("batch_id"), "stored_at")


def panel_tiers_for_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic's entities in tiers learnt once from the whole panel.

    The learned tiers are saved, read back and applied to the stream's running
    profiles without refitting, so a tier means the same in every run and for
    every entity, whoever else is in the topic.
    """
    spec = DEFAULT_SPEC
    checkpoint_root(spark)
    # Clustering reads the profiles several times, the panel only once.
    panel = complete_profiles(supported_profiles(clean_panel(read_table(spark, data_dir, "emission_panel")))).checkpoint(eager=True)
    saved = scratch_path(spark, "tier-model")
    learn_tiers(panel, spec).save(spark, saved)
    model = TierModel.load(spark, saved)
    store = _run(spark, "panel-tiers", lambda st, cp: tiered_profiles_stream(_records_stream(spark, data_dir), model, st, cp))
    return read_tiered_profiles(spark, store).where(F.col("cluster").isNotNull()).select(
        *spec.entity, *spec.features, "cluster", *[model.tier_mean(c).alias(f"tier_{c}") for c in spec.features])


def raw_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The project end to end: from the raw file through topic, stream and store to the report.

    The reduced panel is written, each of its rows published as one message,
    the published topic read back as a stream and clustered as one
    micro-batch.  Assignments and statistics go to the result tables, entities
    whose text does not fit to quarantine, and both reports are served as
    views over the rows this run stored.
    """
    work = scratch_path(spark, "raw-to-reports")
    reduced, _ = run_reduction(spark, f"{data_dir.rstrip('/')}/{RAW}.parquet", f"{work}/reduced")
    topic_publish(json_encode(reduced), folder=f"{work}/topic")
    store = ParquetResultStore(f"{work}/tables")
    published = topic_scan(spark, folder=f"{work}/topic/topic={DEFAULT_TOPIC}")
    run_to_completion(clustering_stream(published, store, f"{work}/checkpoint", on_error="raise"))
    register_report_views(
        store.read(spark, "co2_clusters") if store.exists(spark, "co2_clusters") else spark.createDataFrame([], STORED_ASSIGNMENTS))
    return spark.table("top_emitters_by_cluster")


def _daily_profile_groups(records: DataFrame) -> DataFrame:
    """Per UTC day and entity: decoded-row counts and the profile, from one parse of the records."""
    spec = DEFAULT_SPEC
    rec = classify_records(records)
    ok = F.col("_reason").isNull()
    rows = rec.select(
        utc_day_batch(F.col("timestamp"), REPLAY_ORIGIN_DAY).alias("batch_id"),
        ok.alias("_ok"),
        F.when(ok, F.col("_row.country")).alias("country"),
        F.when(ok, F.col("_row.iso_code")).alias("iso_code"),
        F.when(ok, F.col("_row.year")).alias("year"),
        *[F.when(ok & ~F.isnan(F.col(f"_row.{m}")) & (F.abs(F.col(f"_row.{m}")) != F.lit(float("inf"))),
                 F.col(f"_row.{m}")).alias(m) for m in MEASURES],
    )
    return rows.groupBy("batch_id", *spec.entity).agg(
        F.count_if("_ok").alias("_decoded"), *profile_aggregates(spec)
    )


def _gates(groups: DataFrame) -> DataFrame:
    spec = DEFAULT_SPEC
    valid = F.col("_decoded") > 0
    valid = valid & valid_code(spec.code, spec.invalid_codes)
    supported = (
        valid & F.col("avg_co2").isNotNull() & F.col("avg_co2_per_capita").isNotNull()
        & (F.col("data_points") >= spec.min_points)
    )
    per_batch = groups.groupBy("batch_id").agg(
        F.sum("_decoded").cast("long").alias("input_rows"),
        F.coalesce(F.sum(F.when(valid, F.col("_decoded"))), F.lit(0)).cast("long").alias("clean_rows"),
        F.count_if(supported).alias("profiles"),
        F.count_if(supported & profile_is_complete()).alias("complete"),
    )
    status = gate_status(F.col("input_rows"), F.col("clean_rows"), F.col("profiles"), F.col("complete"), spec.k)
    return per_batch.withColumn("status", status).orderBy("batch_id")


def daily_batch_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic one UTC publish day per batch; per batch, the counts that gate clustering."""
    return _gates(_daily_profile_groups(read_table(spark, data_dir, "emission_messages")))


def daily_batch_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each UTC publish day's batch on its own, as the stream would.

    Every day is its own k-means problem (deviations, centres and cluster
    order all within the day), but all days are solved together: the
    per-day profiles come from one parse and one aggregate, and each Lloyd
    pass is one grouped aggregate over every day at once.  A day is
    clustered exactly when its gates say so: at least k complete profiles.
    """
    spec = DEFAULT_SPEC
    # The per-day profile table is small and is materialised before it is
    # filtered: otherwise the optimizer pushes the code and support filters
    # down to the raw records, where they would parse each record again.
    checkpoint_root(spark)
    groups = _daily_profile_groups(read_table(spark, data_dir, "emission_messages")).checkpoint(eager=True)
    profiles = min_support(groups.where((F.col("_decoded") > 0) & valid_code(spec.code, spec.invalid_codes)), spec)
    complete = profiles.where(profile_is_complete()).select("batch_id", *PROFILE_COLUMNS)
    result = kmeans_by_group(complete, "batch_id", list(spec.features), spec.k, "avg_co2")
    return result.assignments.select(F.col("batch_id").cast("int"), *PROFILE_COLUMNS, "cluster")


def daily_vs_overall_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each entity's tier per replayed day beside its tier when all records are clustered together.

    Entities without a tier on any day have one row without a day.
    ``agreement_pct`` says how far a day's tiers can be trusted.
    """
    entity = list(DEFAULT_SPEC.entity)
    days = daily_batch_clustering(spark, data_dir).select("batch_id", *entity, F.col("cluster").alias("day_cluster"))
    everything = complete_profiles(supported_profiles(clean_panel(decode_messages(read_table(spark, data_dir, "emission_messages"))))).checkpoint(eager=True)
    overall = cluster_entities(everything).select(*entity, F.col("cluster").alias("overall_cluster"))
    both = overall.join(days, entity, "left").withColumn("agrees", F.col("day_cluster") == F.col("overall_cluster"))
    shares = both.where("batch_id IS NOT NULL").groupBy("batch_id").agg((100.0 * F.count_if("agrees") / F.count(F.lit(1))).alias("agreement_pct"))
    return both.join(shares, "batch_id", "left").select("batch_id", *entity, "day_cluster", "overall_cluster", "agrees", "agreement_pct")


def daily_batch_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clustered day of the replay: entities, clusters, smallest and largest cluster, silhouette.

    The replay's counterpart of the stream's stored batch statistics, to see
    how well separated each day's tiers are.  The silhouette uses squared
    Euclidean distance on the features scaled within the day, as the
    clustering does, from per-cluster sums; it is NULL for a day with one
    cluster.
    """
    features = list(DEFAULT_SPEC.features)
    clustered = daily_batch_clustering(spark, data_dir)
    scores = silhouette_by_batch(clustered.select("batch_id", "cluster", *features), features)
    sizes = (
        clustered.groupBy("batch_id", "cluster").agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("batch_id").agg(F.min("_n").alias("min_cluster_size"), F.max("_n").alias("max_cluster_size"))
    )
    return (
        scores.join(sizes, "batch_id")
        .select("batch_id", F.col("rows").alias("entities"), "clusters", "min_cluster_size", "max_cluster_size",
                "silhouette")
        .orderBy("batch_id")
    )


def daily_tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of an entity's tier between consecutive replayed days that contain it.

    Tiers are relative to each day's own clustering, so a row says that the
    entity moved up or down among that day's entities.  Neighbouring days of
    an entity come from global ranks joined to the rank one lower, so an
    entity present on every day is spread over all tasks.
    """
    clustered = daily_batch_clustering(spark, data_dir).select("country", "iso_code", "batch_id", "cluster")
    pairs = previous_in_group(clustered, ["country", "iso_code"], ["batch_id"], ["batch_id", "cluster"])
    return pairs.where(F.col("cluster") != F.col("prev_cluster")).select(
        "country",
        "iso_code",
        F.col("prev_batch_id").alias("from_batch"),
        F.col("batch_id").alias("to_batch"),
        F.col("prev_cluster").alias("from_cluster"),
        F.col("cluster").alias("to_cluster"),
    )


def raw_to_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole batch job from the raw file: reduce, clean, profile and cluster all entities."""
    reduced = reduce_raw(raw_scan(spark, f"{data_dir.rstrip('/')}/{RAW}.parquet"))
    checkpoint_root(spark)
    # Clustering reads the profiles several times, the raw file only once.
    profiles = complete_profiles(supported_profiles(clean_panel(reduced))).checkpoint(eager=True)
    result = cluster_profiles(profiles)
    if result is None:
        return empty_assignments(profiles)
    return result.assignments.select(*PROFILE_COLUMNS, "cluster")
