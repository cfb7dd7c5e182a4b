"""Reports over the stored result tables: tier assignments and cluster statistics.

The stored tables are append-only.  A retried batch is stored again with a
later write time, and a restarted stream reuses batch ids, so most reports
first keep only the latest write of each batch id (``latest_writes``).
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paneltide.functions.numeric import round_half_up
from paneltide.operators.ranking import previous_in_group

ASSIGNMENT_MEASURES = ("avg_co2", "avg_co2_per_capita", "avg_gdp", "avg_population")


def results_scan(df: DataFrame, country: str | None = None, cluster: int | None = None,
                 batch_id: int | None = None) -> DataFrame:
    """Stored rows, optionally for one country, cluster or batch (predicates reach the scan)."""
    if country is not None:
        df = df.where(F.col("country") == F.lit(country))
    if cluster is not None:
        df = df.where(F.col("cluster") == F.lit(cluster))
    if batch_id is not None:
        df = df.where(F.col("batch_id") == F.lit(batch_id))
    return df


def latest_writes(df: DataFrame, batch: str = "batch_id", written: str = "processing_time") -> DataFrame:
    """Keep, for each batch id, only the rows of its latest write; unkeyed rows are dropped.

    The latest write time per batch is a partial-then-final aggregate (one
    row per batch), joined back with a left semi join, so a batch with many
    rows never lands in a single window task.  Applying it twice changes
    nothing.
    """
    keyed = df.where(F.col(batch).isNotNull() & F.col(written).isNotNull())
    latest = keyed.groupBy(F.col(batch).alias("_batch")).agg(F.max(written).alias("_latest"))
    cond = (F.col(batch) == F.col("_batch")) & (F.col(written) == F.col("_latest"))
    return keyed.join(latest, cond, "left_semi")


def _exact_mean(c: str) -> Column:
    # sum / count on decimals keeps 17 places, so rounding to 2 afterwards is exact in practice.
    return F.sum(c) / F.count(c).cast("decimal(20,0)")


def cluster_analysis(assignments: DataFrame) -> DataFrame:
    """Per stored cluster: rows (not distinct countries) and four means rounded to 2 places."""
    return (
        assignments.groupBy("cluster")
        .agg(
            F.count(F.lit(1)).alias("country_count"),
            *[round_half_up(_exact_mean(m), 2).alias(m) for m in ASSIGNMENT_MEASURES],
        )
        .orderBy(F.col("cluster").asc_nulls_last())
    )


def _top_rows(assignments: DataFrame, n: int, ties: tuple[str, ...]) -> DataFrame:
    # Tables written by the clustering stream have no surrogate id.
    ties = tuple(t for t in ties if t in assignments.columns)
    w = Window.partitionBy("cluster").orderBy(F.col("avg_co2").desc_nulls_first(), *ties)
    ranked = assignments.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    return ranked.orderBy(F.col("cluster").asc_nulls_last(), "_rn").select(
        "cluster",
        "country",
        round_half_up(F.col("avg_co2"), 2).alias("avg_co2"),
        round_half_up(F.col("avg_co2_per_capita"), 2).alias("co2_per_capita"),
        round_half_up(F.col("avg_gdp"), 2).alias("gdp"),
    )


def top_emitters_by_cluster(assignments: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` stored rows with the highest mean CO2 per cluster, over all batches.

    Ranking is a row_number filter, which Spark runs as a group limit before
    the shuffle, so each task sends at most ``n`` rows per cluster.  Values
    are rounded after ranking.
    """
    # Rows without a surrogate id are one per entity and batch, so the code settles their ties.
    return _top_rows(assignments, n, ("country", "batch_id", "id" if "id" in assignments.columns else "iso_code"))


def register_report_views(assignments: DataFrame) -> None:
    """Serve both reports to SQL as the views ``cluster_analysis`` and ``top_emitters_by_cluster``."""
    cluster_analysis(assignments).createOrReplaceTempView("cluster_analysis")
    top_emitters_by_cluster(assignments).createOrReplaceTempView("top_emitters_by_cluster")


def latest_batch(assignments: DataFrame) -> DataFrame:
    """Rows of the most recently stored batch (greatest write time, then greatest batch id)."""
    deduped = latest_writes(assignments)
    row = deduped.agg(
        F.max_by("batch_id", F.struct("processing_time", "batch_id")).alias("b")
    ).first()
    if row is None or row["b"] is None:
        return deduped.limit(0)
    return deduped.where(F.col("batch_id") == F.lit(row["b"]))


def top_emitters_latest_batch(assignments: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` emitters per cluster within the most recently stored batch only."""
    return _top_rows(latest_batch(assignments), n, ("country", "id"))


def batch_quality_history(stats: DataFrame) -> DataFrame:
    """One line per stored statistics batch: clusters, entities, size range, silhouette, write time."""
    return (
        latest_writes(stats)
        .groupBy("batch_id")
        .agg(
            F.count(F.lit(1)).alias("clusters"),
            F.sum("num_countries").cast("long").alias("countries"),
            F.min("num_countries").alias("min_cluster_size"),
            F.max("num_countries").alias("max_cluster_size"),
            F.max("silhouette_score").alias("silhouette"),
            F.max("processing_time").alias("processing_time"),
        )
        .orderBy("batch_id")
    )


def stored_cluster_legend(stats: DataFrame, names: tuple[str, ...] = ("Low", "Mid", "High")) -> DataFrame:
    """Per stored batch and cluster (latest write): tier name, size and mean CO2."""
    tier_names = F.array(*[F.lit(n) for n in names])
    tier = F.coalesce(
        F.try_element_at(tier_names, F.col("cluster") + 1),
        F.concat(F.lit("tier_"), F.col("cluster").cast("string")),
    )
    return (
        latest_writes(stats)
        .where(F.col("cluster").isNotNull())
        .select("batch_id", "cluster", tier.alias("tier"), "num_countries", "avg_co2_cluster", "processing_time")
        .orderBy("batch_id", "cluster")
    )


def _with_id(assignments: DataFrame) -> DataFrame:
    """Stored rows with an ``id``; tables written by the clustering stream have none, and one row per entity and batch."""
    return assignments if "id" in assignments.columns else assignments.withColumn("id", F.lit(0).cast("long"))


def country_tier_history(assignments: DataFrame) -> DataFrame:
    """Per country and code: batches seen, rows per tier, latest tier and first/last write.

    Two-level aggregation (per country and batch, then per country), so the
    country found in half of all batches is combined map-side at both levels.
    """
    rows = _with_id(latest_writes(assignments))
    order = F.struct("processing_time", "batch_id", "id")
    per_batch = rows.groupBy("country", "iso_code", "batch_id").agg(
        F.count_if(F.col("cluster") == 0).alias("low"),
        F.count_if(F.col("cluster") == 1).alias("mid"),
        F.count_if(F.col("cluster") == 2).alias("high"),
        F.max_by(F.struct(order.alias("o"), F.col("cluster").alias("c")), order).alias("last"),
        F.min("processing_time").alias("first_seen"),
        F.max("processing_time").alias("last_seen"),
    )
    return per_batch.groupBy("country", "iso_code").agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum("low").cast("long").alias("in_low"),
        F.sum("mid").cast("long").alias("in_mid"),
        F.sum("high").cast("long").alias("in_high"),
        F.max_by(F.col("last.c"), F.col("last.o")).alias("latest_cluster"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def tier_transitions(assignments: DataFrame) -> DataFrame:
    """Every change of a country's tier between consecutive stored batches that contain it.

    Neighbours come from global ranks over (country, code, write time, batch,
    id) joined to the rank one lower, so a country present in most batches
    is spread over all tasks instead of one window partition.
    """
    rows = _with_id(latest_writes(assignments)).where(F.col("country").isNotNull() & F.col("cluster").isNotNull())
    rows = rows.select("country", "iso_code", "processing_time", "batch_id", "id", "cluster")
    pairs = previous_in_group(
        rows, ["country", "iso_code"], ["processing_time", "batch_id", "id"], ["batch_id", "cluster"]
    )
    return pairs.where(F.col("cluster") != F.col("prev_cluster")).select(
        "country",
        "iso_code",
        F.col("prev_batch_id").alias("from_batch"),
        F.col("batch_id").alias("to_batch"),
        F.col("prev_cluster").alias("from_cluster"),
        F.col("cluster").alias("to_cluster"),
        F.col("processing_time").alias("changed_at"),
    )


def unpaired_batches(assignments: DataFrame, stats: DataFrame) -> DataFrame:
    """Batch ids stored in only one of the two result tables, with the row count where present."""
    a = assignments.where(F.col("batch_id").isNotNull()).groupBy("batch_id").agg(F.count(F.lit(1)).alias("a_rows"))
    s = stats.where(F.col("batch_id").isNotNull()).groupBy("batch_id").agg(F.count(F.lit(1)).alias("s_rows"))
    both = a.join(s, "batch_id", "full_outer")
    return both.where(F.col("a_rows").isNull() | F.col("s_rows").isNull()).select(
        "batch_id",
        F.when(F.col("s_rows").isNull(), F.lit("cluster_stats")).otherwise(F.lit("co2_clusters")).alias("missing_from"),
        F.coalesce("a_rows", "s_rows").alias("rows"),
    )


def stats_count_mismatch(assignments: DataFrame, stats: DataFrame) -> DataFrame:
    """(batch, cluster) pairs whose stated size differs from the stored assignment rows.

    Both tables are first reduced to the latest write of each batch.
    """
    a = (
        latest_writes(assignments).where(F.col("cluster").isNotNull())
        .groupBy("batch_id", "cluster").agg(F.count(F.lit(1)).alias("assigned"))
    )
    s = (
        latest_writes(stats).where(F.col("cluster").isNotNull())
        .groupBy("batch_id", "cluster").agg(F.max("num_countries").alias("stated"))
    )
    pairs = a.join(s, ["batch_id", "cluster"], "full_outer").withColumn(
        "assigned", F.coalesce(F.col("assigned"), F.lit(0)).cast("long")
    )
    return pairs.where(F.col("stated").isNull() | (F.col("assigned") != F.col("stated"))).select(
        "batch_id", "cluster", "assigned", "stated"
    )


def silhouette_score(arr: Column, cols: list[str]) -> Column:
    """Silhouette of the row's point from its batch's array of cluster statistics."""
    norm2 = reduce(add, [F.col(c) * F.col(c) for c in cols])

    def mean_dist(s: Column) -> Column:
        dot = reduce(add, [F.col(c) * s[f"m{j}"] for j, c in enumerate(cols)])
        return norm2 + s["q"] - F.lit(2.0) * dot

    own = F.filter(arr, lambda s: s["cluster"] == F.col("cluster"))[0]
    a = mean_dist(own) * own["n"] / (own["n"] - 1)
    b = F.array_min(F.transform(F.filter(arr, lambda s: s["cluster"] != F.col("cluster")), mean_dist))
    m = F.greatest(a, b)
    return F.when(own["n"] <= 1, F.lit(0.0)).when(m == 0, F.lit(0.0)).otherwise((b - a) / m)


def silhouette_by_batch(points: DataFrame, features: list[str], batch: str = "batch_id") -> DataFrame:
    """Mean silhouette per batch on features scaled by their in-batch sample deviation.

    Squared Euclidean distance; the mean distance from a point to a cluster
    is ``|x|^2 + mean|y|^2 - 2 x . mean(y)``, so only per-cluster sums are
    needed, never pairs of points.  Per-batch statistics are joined back on
    the batch id (small, one row per batch).
    """
    devs = points.groupBy(batch).agg(*[F.stddev_samp(c).alias(f"_sd{j}") for j, c in enumerate(features)])
    fcols = [f"_f{j}" for j in range(len(features))]
    scaled = points.join(devs, batch).select(
        batch,
        "cluster",
        *[
            F.when(F.col(f"_sd{j}") > 0, F.col(c) / F.col(f"_sd{j}")).otherwise(F.lit(0.0)).alias(fcols[j])
            for j, c in enumerate(features)
        ],
    )
    norm2 = reduce(add, [F.col(c) * F.col(c) for c in fcols])
    per_cluster = scaled.groupBy(batch, "cluster").agg(
        F.count(F.lit(1)).alias("n"), F.avg(norm2).alias("q"), *[F.avg(c).alias(f"m{j}") for j, c in enumerate(fcols)]
    )
    arrays = per_cluster.groupBy(batch).agg(
        F.collect_list(F.struct("cluster", "n", "q", *[f"m{j}" for j in range(len(fcols))])).alias("_cl")
    )
    scored = scaled.join(arrays, batch).withColumn("_s", silhouette_score(F.col("_cl"), fcols))
    return scored.groupBy(batch).agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(F.size("_cl")).cast("long").alias("clusters"),
        F.avg("_s").alias("silhouette"),
    )


def stored_batch_silhouette(assignments: DataFrame) -> DataFrame:
    """Recompute each stored batch's silhouette from its stored features."""
    features = ["avg_co2", "avg_co2_per_capita", "avg_population"]
    rows = _with_id(latest_writes(assignments))
    for c in ["cluster", *features]:
        rows = rows.where(F.col(c).isNotNull())
    points = rows.select("batch_id", "cluster", *[F.col(c).cast("double").alias(c) for c in features])
    out = silhouette_by_batch(points, features)
    return out.where((F.col("rows") >= 2) & (F.col("clusters") >= 2)).select("batch_id", "rows", "clusters", "silhouette")


def rebuild_cluster_stats(assignments: DataFrame) -> DataFrame:
    """The statistics of every batch, computed again from its latest stored assignments.

    Means are exact means of the stored decimals, rounded to their stored
    places; the silhouette is not rounded.  ``processing_time`` is the write
    time of the assignments, so both tables then agree on the latest write.
    """
    rows = latest_writes(assignments).where(F.col("cluster").isNotNull())
    means = (("avg_co2", "decimal(15,4)"), ("avg_co2_per_capita", "decimal(15,4)"), ("avg_gdp", "decimal(20,4)"))
    stats = rows.groupBy("batch_id", "cluster").agg(
        F.count(F.lit(1)).cast("int").alias("num_countries"),
        *[round_half_up(_exact_mean(m), 4).cast(t).alias(f"{m}_cluster") for m, t in means],
        F.max("processing_time").alias("processing_time"),
    )
    scores = stored_batch_silhouette(assignments).select("batch_id", F.col("silhouette").alias("silhouette_score"))
    return stats.join(scores, "batch_id", "left")


def without_assignments(stats: DataFrame, assignments: DataFrame) -> DataFrame:
    """Stored statistics whose batch has no assignments left to rebuild them from."""
    kept = latest_writes(assignments).where(F.col("cluster").isNotNull()).select("batch_id").distinct()
    return stats.join(kept, "batch_id", "left_anti").select(*stats.columns)
