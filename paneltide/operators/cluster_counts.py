"""How many clusters? K-means for several numbers of clusters in the same passes.

Every number k has a few candidate clusterings, from different starting
centres.  A pass reads the points once and gives each candidate's clusters their
size and means, in one grouped aggregate with a row per candidate and cluster;
candidates that have settled leave the passes.  The cheapest candidate of each k
stays.  Should it cost more than the clustering with one cluster less, that one
is continued with the point farthest from its centres, which cannot cost more.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paneltide.operators.cluster import ClusterStat, feature_deviations, feature_name, order_clusters, scale_features
from paneltide.operators.stored import silhouette_score
from paneltide.spec import DEFAULT_SPEC, PanelSpec

#: Relative movement below which a centre stands still.
TOLERANCE = 1e-9


def _rows(names: list[str], rows: list[tuple]) -> str:
    """SQL for a constant array of structs."""
    number = lambda v: f"{v!r}D" if isinstance(v, float) else str(v)
    return "array(" + ", ".join("struct(" + ", ".join(f"{number(v)} AS {n}" for n, v in zip(names, row)) + ")" for row in rows) + ")"


def _nearest(cols: list[str], centers: str, label: str) -> str:
    """SQL for the struct (d, ``label``) of the nearest of an array of ``centers``; ties go to the lower label."""
    distance = " + ".join(f"({c} - c.m{i}) * ({c} - c.m{i})" for i, c in enumerate(cols))
    return f"array_min(transform({centers}, c -> struct({distance} AS d, c.{label} AS {label})))"


@dataclass
class Candidate:
    """One clustering in progress: its centres and, after a pass, their clusters' figures."""

    k: int
    centers: list[list[float]]
    stats: list[ClusterStat] = field(default_factory=list)
    cost: float = float("inf")
    farthest: list[float] | None = None
    settled: bool = False

    def move(self, rows: dict[int, dict], cols: list[str]) -> None:
        """Take the figures of a pass: settle, or go on from the clusters' means."""
        self.stats = [ClusterStat(j, r["n"], [r[c] for c in cols], r["norm2"], r["rank_by"]) for j, r in sorted(rows.items())]
        self.cost = sum(r["cost"] for r in rows.values())
        far = max(rows.values(), key=lambda r: r["far"]["d"])["far"]
        # The mean of equal points may be off by a rounding error, which is no distance.
        self.farthest = [far[c] for c in cols] if far["d"] > 1e-24 * max(1.0, sum(far[c] ** 2 for c in cols)) else None
        means = [s.center for s in self.stats]
        still = len(means) == len(self.centers) and all(
            abs(m - c) <= TOLERANCE * max(1.0, abs(c)) for mean, center in zip(means, self.centers) for m, c in zip(mean, center))
        missing = len(means) < self.k and self.farthest is not None
        self.settled = still and not missing
        if not self.settled:
            self.centers = means + [self.farthest] if missing else means


def settle(points: DataFrame, cols: list[str], order_col: str, candidates: list[Candidate], max_passes: int = 300) -> None:
    """Run passes over ``points`` until every candidate's centres are the means of the points nearest to them."""
    norm2 = " + ".join(f"{c} * {c}" for c in cols)
    names = ["j", *(f"m{i}" for i in range(len(cols)))]
    for _ in range(max_passes):
        moving = [c for c in candidates if not c.settled]
        if not moving:
            return
        centers = ", ".join(f"struct({i} AS i, {_rows(names, [(j, *center) for j, center in enumerate(c.centers)])} AS centers)" for i, c in enumerate(moving))
        rows = (
            points.selectExpr(*cols, f"{order_col} AS rank_by", f"inline(array({centers}))")
            .selectExpr(*cols, "rank_by", "i", f"{_nearest(cols, 'centers', 'j')} AS a")
            .groupBy("i", F.col("a.j").alias("j"))
            .agg(F.count("*").alias("n"), F.sum("a.d").alias("cost"), F.expr(f"avg({norm2}) AS norm2"), F.avg("rank_by").alias("rank_by"),
                 F.max(F.struct(F.col("a.d").alias("d"), *cols)).alias("far"), *[F.avg(c).alias(c) for c in cols])
            .collect()  # a row per candidate and cluster
        )
        for i, candidate in enumerate(moving):
            candidate.move({r["j"]: r for r in rows if r["i"] == i}, cols)
    raise RuntimeError(f"clusters are still moving after {max_passes} passes")


def compare_cluster_counts(complete: DataFrame, counts: tuple[int, ...] = (2, 3, 4, 5, 6), spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Complete profiles grouped into each number of clusters that ``counts`` names.

    Returns ``k``, the entity, its ``cluster`` (numbered by ascending mean
    ``avg_co2``), and for each k the ``cost`` (squared distances to the
    clusters' means), the ``silhouette`` (NULL for one cluster) and ``best``,
    true for the k with the greatest silhouette.  Numbers above the count of
    profiles are left out; the cost never rises with k.
    """
    deviations = feature_deviations(complete, spec.features)
    counts = tuple(k for k in sorted(set(counts)) if k <= deviations["_rows"])
    cols = [feature_name(c) for c in spec.features]
    points = scale_features(complete, spec, deviations)
    schema = "k int, country string, iso_code string, cluster int, cost double, silhouette double, best boolean"
    if not counts:
        return complete.sparkSession.createDataFrame([], schema)
    # Starts: one point, to which the farthest ones are added, and two sets of points in hash order.
    drawn = [list(r) for r in points.select(*cols).distinct().orderBy(F.xxhash64(*cols), *cols).limit(2 * max(counts)).collect()]
    candidates = [Candidate(k, start) for k in counts for start in (drawn[:1], drawn[:k], drawn[-k:])]
    settle(points, cols, "avg_co2", candidates)
    chosen: list[Candidate] = []
    for k in counts:
        best = min((c for c in candidates if c.k == k), key=lambda c: c.cost)
        if chosen and best.cost > chosen[-1].cost:
            before = chosen[-1]
            best = Candidate(k, before.centers + ([before.farthest] if before.farthest else []))
            settle(points, cols, "avg_co2", [best])
            best.cost = min(best.cost, before.cost)  # equal clusterings may differ by rounding
        chosen.append(best)

    names = ["cluster", "n", "q", *(f"m{i}" for i in range(len(cols)))]
    found = []
    for c in chosen:
        rank = order_clusters(c.stats)
        found.append(f"struct({c.k} AS k, {_rows(names, [(rank[t.index], t.size, t.mean_norm2, *t.center) for t in c.stats])} AS clusters)")
    labelled = points.selectExpr(*spec.entity, *cols, f"inline(array({', '.join(found)}))").selectExpr("*", f"{_nearest(cols, 'clusters', 'cluster')}.cluster AS cluster")
    silhouettes = {r["k"]: r["s"] for r in labelled.where("size(clusters) > 1").groupBy("k").agg(F.avg(silhouette_score(F.col("clusters"), cols)).alias("s")).collect()}
    known = [k for k in counts if silhouettes.get(k) is not None]
    winner = max(known, key=lambda k: (silhouettes[k], -k)) if known else None
    figures = complete.sparkSession.createDataFrame(
        [(c.k, c.cost, silhouettes.get(c.k), c.k == winner) for c in chosen], "k int, cost double, silhouette double, best boolean")
    return labelled.join(F.broadcast(figures), "k").select("k", *spec.entity, "cluster", "cost", "silhouette", "best")
