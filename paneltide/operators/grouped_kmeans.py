"""K-means run separately inside each group of rows, for all groups at once.

Each group (one micro-batch of a replay, say) is clustered on its own:
features are scaled by the group's own deviations and centres never mix
groups.  The work, though, is one set of distributed passes over every
group together.  The centres live in a table with one row per group, joined
to the points on the group key, and each Lloyd pass is a single grouped
aggregate of k conditional means per feature, combined map-side, so a group
holding a large share of the rows is folded by many tasks.  The number of
jobs depends on the passes needed, not on the number of groups, and no
group's points are ever gathered into one task or the driver.

Seeding is farthest-first over each group's distinct points: the smallest
point (in feature order), then repeatedly the point farthest from the
centres chosen so far.  That gives k distinct seeds whenever a group has k
distinct points.  Passes continue until no group's centres move; at that
point every point is nearest to its own cluster's mean.

Expressions are written as SQL text: a pass has a few hundred of them, and
building each as a Python ``Column`` would cost more than running the pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from paneltide.session import checkpoint_root

# Largest number of groups whose centre table (k * features doubles per
# group) is broadcast to the points.  Up to it the table passes through the
# driver anyway, so each pass collects it and starts the next from a local
# table; above it the table stays distributed, is checkpointed each pass and
# is joined with a shuffle on the group key.
BROADCAST_GROUPS = 100_000
# Relative change below which a centre counts as unmoved.
CENTER_TOLERANCE = 1e-12

INF = "CAST('Infinity' AS DOUBLE)"


def _center(j: int, i: int) -> str:
    return f"_c{j}_{i}"


def _centers(k: int, d: int) -> list[str]:
    return [_center(j, i) for j in range(k) for i in range(d)]


def _any(terms: list[str]) -> str:
    return "(" + " OR ".join(terms) + ")" if terms else "false"


def _distance(cols: list[str], j: int) -> str:
    """Squared distance to centre ``j``; an absent centre is infinitely far."""
    terms = " + ".join(f"({c} - {_center(j, i)}) * ({c} - {_center(j, i)})" for i, c in enumerate(cols))
    return f"coalesce({terms}, {INF})"


def _nearest(cols: list[str], k: int) -> str:
    """Struct (d, j) of the nearest centre and its squared distance; ties go to the lower index."""
    items = ", ".join(f"named_struct('d', {_distance(cols, j)}, 'j', {j})" for j in range(k))
    return f"array_min(array({items}))"


def _point(cols: list[str], first: str | None = None) -> str:
    """A struct of the feature columns, led by ``d`` when ``first`` is given (so max picks the largest d)."""
    head = f"'d', {first}, " if first else ""
    return "named_struct(" + head + ", ".join(f"'{c}', {c}" for c in cols) + ")"


class _Table:
    """The one-row-per-group table joined to the points: broadcast while small, else shuffled."""

    def __init__(self, groups: int):
        self.small = groups <= BROADCAST_GROUPS

    def attach(self, points: DataFrame, table: DataFrame, key: str) -> DataFrame:
        return points.join(F.broadcast(table) if self.small else table, key)

    def settle(self, table: DataFrame, flag: str | None = None) -> tuple[DataFrame, int]:
        """Materialise a pass's table and cut its lineage; also count the rows where ``flag`` holds."""
        if self.small:
            rows = table.toArrow()  # comes back as a local table, without another job
            flagged = rows.column(flag).to_pylist().count(True) if flag else 0
            return table.sparkSession.createDataFrame(rows, table.schema), flagged
        table = table.checkpoint(eager=True)
        return table, (table.where(F.col(flag)).count() if flag else 0)


def scale_by_group(points: DataFrame, key: str, features: list[str], names: list[str],
                   min_rows: int = 1) -> tuple[DataFrame, int]:
    """Add each feature divided by its sample deviation within the group, without centring.

    A zero or undefined deviation (a single row) makes the feature 0 in that
    group.  Groups with fewer than ``min_rows`` rows are dropped.  Returns
    the scaled points and the number of groups kept.
    """
    devs = (
        points.groupBy(key)
        .agg(F.expr("count(1) AS _rows"), *[F.expr(f"stddev_samp({c}) AS _s{i}") for i, c in enumerate(features)])
        .where(F.col("_rows") >= min_rows)
        .drop("_rows")
    )
    # One row per group: collected when there are few groups (it is
    # broadcast then anyway), else checkpointed and counted.
    first = devs.limit(BROADCAST_GROUPS + 1).toArrow()
    if first.num_rows <= BROADCAST_GROUPS:
        groups = first.num_rows
        devs = points.sparkSession.createDataFrame(first, devs.schema)
    else:
        devs = devs.checkpoint(eager=True)
        groups = devs.count()
    scaled = _Table(groups).attach(points, devs, key).selectExpr(
        *points.columns,
        *[f"CASE WHEN _s{i} IS NULL OR isnan(_s{i}) OR _s{i} = 0 THEN 0D ELSE {c} / _s{i} END AS {n}"
          for i, (c, n) in enumerate(zip(features, names))],
    )
    return scaled, groups


def _seed(points: DataFrame, key: str, cols: list[str], k: int, table: _Table) -> DataFrame:
    """Farthest-first seeds: one row per group with k centres, absent ones NULL."""
    d = len(cols)
    distinct = points.select(key, *cols).distinct()
    distinct = distinct.persist(StorageLevel.MEMORY_AND_DISK) if table.small else distinct.checkpoint(eager=True)
    centers, _ = table.settle(
        distinct.groupBy(key)
        .agg(F.expr(f"min({_point(cols)}) AS _p"))
        .selectExpr(key, *[f"_p.{c} AS {_center(0, i)}" for i, c in enumerate(cols)],
                    *[f"CAST(NULL AS DOUBLE) AS {_center(j, i)}" for j in range(1, k) for i in range(d)])
    )
    for j in range(1, k):
        gap = f"least({', '.join(_distance(cols, m) for m in range(j))})" if j > 1 else _distance(cols, 0)
        # The chosen centres ride along in the aggregate; a group whose every
        # point is already a centre gets no new one.
        kept = [_center(m, i) for m in range(k) if m != j for i in range(d)]
        centers, _ = table.settle(
            table.attach(distinct, centers, key)
            .selectExpr("*", f"{gap} AS _gap")
            .groupBy(key)
            .agg(*[F.expr(f"max({c}) AS {c}") for c in kept],
                 F.expr(f"max(CASE WHEN _gap > 0 THEN {_point(cols, '_gap')} END) AS _p"))
            .selectExpr(key, *[(f"_p.{cols[i]}" if m == j else _center(m, i)) + f" AS {_center(m, i)}"
                               for m in range(k) for i in range(d)])
        )
    # The seeds no longer depend on the cached points once collected.
    distinct.unpersist()
    return centers


def _lloyd_pass(points: DataFrame, centers: DataFrame, key: str, cols: list[str], k: int, order_col: str,
                table: _Table) -> DataFrame:
    """One pass: assign points to the nearest centre, take the means, reseed one empty cluster.

    The result has one row per group: the new centres, the sizes and order
    means of the clusters the pass made, and ``_moved`` when a centre changed.
    """
    d = len(cols)
    assigned = table.attach(points, centers.select(key, *_centers(k, d)), key).selectExpr(
        key, *cols, order_col, *_centers(k, d), f"{_nearest(cols, k)} AS _a")
    # The old centres are constant within a group, so they ride along in the
    # same aggregate instead of being joined back afterwards.
    stats = assigned.groupBy(key).agg(
        *[F.expr(f"max({c}) AS {c}") for c in _centers(k, d)],
        *[F.expr(f"count_if(_a.j = {j}) AS _n{j}") for j in range(k)],
        *[F.expr(f"avg(CASE WHEN _a.j = {j} THEN {c} END) AS _m{j}_{i}") for j in range(k) for i, c in enumerate(cols)],
        *[F.expr(f"avg(CASE WHEN _a.j = {j} THEN {order_col} END) AS _o{j}") for j in range(k)],
        F.expr(f"max({_point(cols, '_a.d')}) AS _far"),
    )
    # Only the first empty cluster is reseeded in a pass, with the point
    # farthest from its centre, and only if such a point lies off every centre.
    reseed = [f"(_n{j} = 0 AND _far.d > 0 AND NOT {_any([f'_n{m} = 0' for m in range(j)])})" for j in range(k)]
    new, moved = [], []
    for j in range(k):
        for i, c in enumerate(cols):
            old, mean = _center(j, i), f"_m{j}_{i}"
            new.append(f"CASE WHEN {reseed[j]} THEN _far.{c} WHEN _n{j} = 0 THEN {old} ELSE {mean} END AS {old}")
            moved.append(f"coalesce(_n{j} > 0 AND abs({mean} - {old}) > {CENTER_TOLERANCE!r} * greatest(1D, abs({old})),"
                         " false)")
        moved.append(reseed[j])
    return stats.selectExpr(key, *new, *[f"_n{j}" for j in range(k)], *[f"_o{j}" for j in range(k)],
                            f"{_any(moved)} AS _moved")


def _ranks(k: int) -> list[str]:
    """Rank of each non-empty cluster by ascending order mean, ties by index; NULL for empty ones."""
    out = []
    for j in range(k):
        before = [f"CASE WHEN _n{m} > 0 AND (_o{m} < _o{j}{f' OR _o{m} = _o{j}' if m < j else ''}) THEN 1 ELSE 0 END"
                  for m in range(k) if m != j]
        out.append(f"CASE WHEN _n{j} > 0 THEN {' + '.join(before) or '0'} END AS _r{j}")
    return out


@dataclass
class GroupedClustering:
    """Clusters of every group: the labelled points and one row of centres per group."""

    assignments: DataFrame
    centers: DataFrame
    passes: int


def kmeans_by_group(points: DataFrame, key: str, features: list[str], k: int, order_col: str,
                    max_iter: int = 1000, min_rows: int | None = None) -> GroupedClustering:
    """Cluster the rows of each ``key`` group into ``k`` clusters of the scaled ``features``.

    Rows whose key or any feature is NULL are left out (they belong to no
    group or have no point), then groups with fewer than ``min_rows`` rows
    (default k).
    ``assignments`` holds the input columns, the scaled features ``f_*``
    named by ``scaled_names`` and ``cluster``: clusters numbered from 0 by
    ascending mean of ``order_col`` within the group.  Raises if some group is
    still moving after ``max_iter`` passes.
    """
    spark = points.sparkSession
    checkpoint_root(spark)
    min_rows = k if min_rows is None else min_rows
    names = scaled_names(features)
    # The input is read by the deviation aggregate, every pass and the final
    # labelling, so it is materialised once.
    points = points.where(F.col(key).isNotNull())
    for c in features:
        points = points.where(F.col(c).isNotNull())
    points = points.checkpoint(eager=True)
    scaled, groups = scale_by_group(points, key, features, names, min_rows)
    if groups == 0:
        empty = scaled.withColumn("cluster", F.lit(None).cast("int")).limit(0)
        return GroupedClustering(empty, spark.createDataFrame([], f"{key} int"), 0)
    table = _Table(groups)
    # Every pass reads the scaled points; scaling them again each time would cost another join.
    work = scaled.select(key, *names, order_col).persist(StorageLevel.MEMORY_AND_DISK)
    passes, unsettled = 0, 0
    try:
        centers = _seed(work, key, names, k, table)
        for _ in range(max_iter):
            centers, unsettled = table.settle(_lloyd_pass(work, centers, key, names, k, order_col, table), "_moved")
            passes += 1
            if unsettled == 0:
                break
    finally:
        work.unpersist()
    if unsettled:
        raise RuntimeError(f"k-means: {unsettled} groups still moving after {passes} passes")
    final = centers.selectExpr(key, *_centers(k, len(names)), *_ranks(k))
    label = f"element_at(array({', '.join(f'_r{j}' for j in range(k))}), _a.j + 1)"
    assignments = (
        table.attach(scaled, final, key)
        .selectExpr("*", f"{_nearest(names, k)} AS _a")
        .selectExpr(*scaled.columns, f"CAST({label} AS INT) AS cluster")
    )
    return GroupedClustering(assignments, centers, passes)


def scaled_names(features: list[str]) -> list[str]:
    """Names of the scaled features: avg_co2 -> f_co2."""
    return ["f_" + c.removeprefix("avg_") for c in features]
