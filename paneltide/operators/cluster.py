"""K-means tiers over entity profiles.

The pipeline: complete profiles -> features divided by their sample
standard deviation (not centred) -> MLlib k-means -> a few Lloyd passes so
that every point is nearest to its own cluster's mean -> clusters renumbered
0, 1, 2 by ascending mean CO2.  Only k-row aggregates and the feature
deviations reach the driver; the final assignment is a column expression
over literal centres, so the result is a plain lazy DataFrame.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from paneltide.session import shuffle_partitions
from paneltide.spec import DEFAULT_SPEC, PROFILE_COLUMNS, PanelSpec


def feature_name(column: str) -> str:
    """Name of the scaled feature made from a profile column: avg_co2 -> f_co2."""
    return "f_" + column.removeprefix("avg_")


def feature_deviations(profiles: DataFrame, features: tuple[str, ...]) -> dict[str, float]:
    """Row count (as ``_rows``) and the sample standard deviation of each feature, in one aggregate."""
    row = profiles.agg(F.count(F.lit(1)).alias("_rows"), *[F.stddev_samp(c).alias(c) for c in features]).first()
    return {"_rows": row["_rows"], **{c: row[c] for c in features}}


def scale_features(profiles: DataFrame, spec: PanelSpec = DEFAULT_SPEC,
                   devs: dict[str, float] | None = None) -> DataFrame:
    """Add ``f_<feature>``: each feature divided by its sample deviation, without centring.

    A feature whose deviation is 0, or undefined for a single row, is 0 on
    every row.  Zero stays zero and signs are kept.
    """
    devs = devs or feature_deviations(profiles, spec.features)
    cols = {}
    for c in spec.features:
        s = devs[c]
        if s is None or not math.isfinite(s) or s == 0:
            cols[feature_name(c)] = F.lit(0.0)
        else:
            cols[feature_name(c)] = F.col(c) / F.lit(float(s))
    return profiles.withColumns(cols)


def squared_distance(cols: list[str], center: list[float]) -> Column:
    """Squared Euclidean distance from the row's point to a literal centre."""
    return reduce(add, [(F.col(c) - F.lit(float(v))) * (F.col(c) - F.lit(float(v))) for c, v in zip(cols, center)])


def nearest_center(cols: list[str], centers: list[list[float]]) -> Column:
    """Index of the nearest centre; ties go to the lower index."""
    items = [F.struct(squared_distance(cols, c).alias("d"), F.lit(i).alias("i")) for i, c in enumerate(centers)]
    return F.array_min(F.array(*items))["i"]


@dataclass
class ClusterStat:
    """Size and means of one cluster under the final assignment."""

    index: int
    size: int
    center: list[float]
    mean_norm2: float
    mean_order: float


def _assignment_pass(points, cols, centers, order_col):
    """Sizes and means of the clusters made by the nearest of ``centers``, as one global aggregate row.

    Conditional aggregates (k times a few columns) avoid a grouped shuffle:
    each task folds its rows into one partial row.
    """
    norm2 = reduce(add, [F.col(c) * F.col(c) for c in cols])
    with_a = points.withColumn("_a", nearest_center(cols, centers))
    aggs = []
    for i in range(len(centers)):
        mine = F.col("_a") == i
        aggs += [
            F.count_if(mine).alias(f"n{i}"),
            F.avg(F.when(mine, norm2)).alias(f"q{i}"),
            F.avg(F.when(mine, F.col(order_col))).alias(f"o{i}"),
            *[F.avg(F.when(mine, F.col(c))).alias(f"m{i}_{j}") for j, c in enumerate(cols)],
        ]
    row = with_a.agg(*aggs).first()
    return {
        i: ClusterStat(i, row[f"n{i}"], [row[f"m{i}_{j}"] for j in range(len(cols))], row[f"q{i}"], row[f"o{i}"])
        for i in range(len(centers))
        if row[f"n{i}"]
    }


def _same_point(a: list[float], b: list[float], rel: float = 1e-9) -> bool:
    return all(abs(x - y) <= rel * max(1.0, abs(x), abs(y)) for x, y in zip(a, b))


def _farthest_point(points, cols, centers):
    dist = F.array_min(F.array(*[squared_distance(cols, c) for c in centers]))
    row = points.agg(F.max_by(F.array(*[F.col(c) for c in cols]), dist).alias("p")).first()
    return [float(v) for v in row["p"]]


def lloyd_refine(points: DataFrame, cols: list[str], centers: list[list[float]], k: int, order_col: str,
                 max_iter: int = 1000) -> list[ClusterStat]:
    """Lloyd passes from ``centers`` until each centre is the mean of the points nearest to it.

    That is the fixed point: every point is nearest to its own cluster's
    mean.  After MLlib's fit one pass usually confirms it.  An empty cluster
    is reseeded with the point farthest from its centre while at least ``k``
    distinct points exist, so k non-empty clusters come out whenever the
    data allows, also from fewer starting centres.  Each pass is one aggregate
    returning a single row.  Raises if ``max_iter`` passes don't settle it.
    """
    current = [list(map(float, c)) for c in centers]
    enough_points = None
    stats: dict[int, ClusterStat] = {}
    for _ in range(max_iter):
        stats = _assignment_pass(points, cols, current, order_col)
        if len(stats) < k and enough_points is None:
            enough_points = points.select(*cols).distinct().limit(k).count() >= k
        if len(stats) < len(current) or (len(stats) < k and enough_points):
            present = [stats[i].center for i in sorted(stats)]
            if enough_points:
                while len(present) < k:
                    present.append(_farthest_point(points, cols, present))
            current = present
            continue
        means = [stats[i].center for i in range(len(current))]
        if all(_same_point(m, c) for m, c in zip(means, current)):
            break
        current = means
    else:
        raise RuntimeError(f"the clusters are still moving after {max_iter} passes")
    # Centres are the ones the final assignment was made with, equal to its
    # means; sizes and norms come from the same pass.
    return [ClusterStat(i, st.size, current[i], st.mean_norm2, st.mean_order) for i, st in sorted(stats.items())]


@dataclass
class Clustering:
    """The result of clustering one batch of profiles."""

    assignments: DataFrame
    stats: list[ClusterStat]
    feature_cols: list[str]
    rank_of: dict[int, int]

    @property
    def rows(self) -> int:
        return sum(s.size for s in self.stats)

    @property
    def clusters(self) -> int:
        return len(self.stats)

    def silhouette(self) -> float | None:
        """Mean silhouette over the clustered points with squared Euclidean distance."""
        if len(self.stats) < 2:
            return None
        row = self.assignments.agg(F.avg(silhouette_score_expr(self)).alias("s")).first()
        return row["s"]


def silhouette_score_expr(result: Clustering) -> Column:
    """Per-point silhouette from the literal cluster statistics.

    The mean squared distance from x to cluster c is
    ``|x|^2 + mean|y|^2 - 2 x . mean(y)``; for the point's own cluster it is
    scaled by n / (n - 1) to leave the point itself out.  A point alone in
    its cluster scores 0.
    """
    cols = result.feature_cols
    norm2 = reduce(add, [F.col(c) * F.col(c) for c in cols])

    def mean_dist(s: ClusterStat) -> Column:
        dot = reduce(add, [F.col(c) * F.lit(float(m)) for c, m in zip(cols, s.center)])
        return norm2 + F.lit(float(s.mean_norm2)) - F.lit(2.0) * dot

    score = F.lit(None).cast("double")
    for s in result.stats:
        own = result.rank_of[s.index]
        if s.size <= 1:
            branch = F.lit(0.0)
        else:
            a = mean_dist(s) * F.lit(s.size / (s.size - 1))
            others = [mean_dist(o) for o in result.stats if o.index != s.index]
            b = others[0] if len(others) == 1 else F.least(*others)
            m = F.greatest(a, b)
            branch = F.when(m == 0, F.lit(0.0)).otherwise((b - a) / m)
        score = F.when(F.col("cluster") == own, branch).otherwise(score)
    return score


ROWS_PER_FIT_PARTITION = 200_000


def assemble_features(df: DataFrame, cols: list[str], out: str = "_features") -> DataFrame:
    """Add the feature vector MLlib fits on, built from ``cols`` in order."""
    return VectorAssembler(inputCols=cols, outputCol=out).transform(df)


def order_clusters(stats: list[ClusterStat]) -> dict[int, int]:
    """Number the non-empty clusters from 0 by ascending mean of the ordering column (ties by raw id)."""
    ordered = sorted(stats, key=lambda s: (s.mean_order, s.index))
    return {s.index: rank for rank, s in enumerate(ordered)}


def kmeans_assign(points: DataFrame, cols: list[str], spec: PanelSpec = DEFAULT_SPEC,
                  order_col: str = "avg_co2", rows: int | None = None) -> Clustering:
    """Fit k-means on the feature columns and label every row with an ordered ``cluster``.

    MLlib's k-means (seed and iteration limit from ``spec``) gives the
    starting centres; Lloyd passes then settle the assignment.  Clusters are
    numbered from 0 by ascending mean of ``order_col``.  Rows are
    hash-partitioned by entity and sorted before the fit, so the fit does
    not depend on how the input happened to be split.
    """
    spark = points.sparkSession
    if rows is None:
        rows = points.count()
    # About ROWS_PER_FIT_PARTITION points per task: small batches avoid
    # per-task overhead in every iteration, large tables still spread out.
    parts = max(1, min(shuffle_partitions(spark), -(-rows // ROWS_PER_FIT_PARTITION)))
    fit_input = assemble_features(
        points.repartition(parts, *DEFAULT_SPEC.entity).sortWithinPartitions(*DEFAULT_SPEC.entity), cols
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = KMeans(
            k=spec.k, seed=spec.seed, maxIter=spec.max_iter, featuresCol="_features",
            predictionCol="_raw_cluster",
        ).fit(fit_input)
        centers = [list(map(float, c)) for c in model.clusterCenters()]
        stats = lloyd_refine(fit_input, cols, centers, spec.k, order_col)
    finally:
        fit_input.unpersist()
    rank_of = order_clusters(stats)
    final_centers = {s.index: s.center for s in stats}
    idx = sorted(final_centers)
    raw = nearest_center(cols, [final_centers[i] for i in idx])
    # The nearest centre is computed once; its position maps to the ordered id.
    label = F.element_at(F.array(*[F.lit(rank_of[i]) for i in idx]), raw + 1)
    assignments = points.withColumn("cluster", label.cast("int"))
    return Clustering(assignments, stats, cols, rank_of)


def cluster_profiles(complete: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> Clustering | None:
    """Cluster complete profiles into ``spec.k`` tiers; ``None`` when fewer than k profiles exist."""
    devs = feature_deviations(complete, spec.features)
    if devs["_rows"] < spec.k:
        return None
    scaled = scale_features(complete, spec, devs)
    cols = [feature_name(c) for c in spec.features]
    return kmeans_assign(scaled, cols, spec, rows=devs["_rows"])


def empty_assignments(complete: DataFrame) -> DataFrame:
    """The assignment schema with no rows, for batches too small to cluster."""
    return complete.select(*PROFILE_COLUMNS).withColumn("cluster", F.lit(None).cast("int")).limit(0)


def cluster_entities(complete: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Complete profiles with their ordered ``cluster``; empty below k profiles."""
    result = cluster_profiles(complete, spec)
    if result is None:
        return empty_assignments(complete)
    return result.assignments.select(*PROFILE_COLUMNS, "cluster")


def cluster_stats(clustered: DataFrame) -> DataFrame:
    """Per cluster: member count and unweighted means of the members' means."""
    return (
        clustered.groupBy("cluster")
        .agg(
            F.count(F.lit(1)).alias("num_countries"),
            F.avg("avg_co2").alias("avg_co2_cluster"),
            F.avg("avg_co2_per_capita").alias("avg_co2_per_capita_cluster"),
            F.avg("avg_gdp").alias("avg_gdp_cluster"),
        )
    )


def cluster_summary(clustered: DataFrame) -> DataFrame:
    """Per cluster, in order: member count and mean CO2."""
    return (
        clustered.groupBy("cluster")
        .agg(F.count(F.lit(1)).alias("countries"), F.avg("avg_co2").alias("avg_co2"))
        .orderBy("cluster")
    )


def tier_legend(clustered: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per cluster: its tier name (Low, Mid, High, else tier_<n>), size and mean CO2."""
    names = F.array(*[F.lit(n) for n in spec.tier_names])
    name = F.coalesce(
        F.try_element_at(names, F.col("cluster") + 1),
        F.concat(F.lit("tier_"), F.col("cluster").cast("string")),
    )
    return (
        cluster_summary(clustered)
        .select("cluster", name.alias("tier"), "countries", "avg_co2")
        .orderBy("cluster")
    )


def top_members(clustered: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` members with the highest mean CO2 in each cluster, ties by name then code."""
    from pyspark.sql import Window

    w = Window.partitionBy("cluster").orderBy(F.desc("avg_co2"), "country", "iso_code")
    return (
        clustered.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("cluster", "rank", "country", "iso_code", "avg_co2", "avg_co2_per_capita", "avg_gdp")
        .orderBy("cluster", "rank")
    )
