"""Tiers that keep their meaning: learnt once, saved, and applied without refitting.

A clustering numbers its tiers within the entities it was given, so the same
entity can change tier because others were added.  A tier model keeps what the
tiers looked like in one clustering.  Applied to any profile, it gives the tier
whose kept means are nearest, which depends on nothing but that profile.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paneltide.operators.cluster import cluster_entities, feature_deviations
from paneltide.spec import DEFAULT_SPEC, PanelSpec


@dataclass(frozen=True)
class TierModel:
    """Per tier the mean of each feature, in the data's own units, and the features' deviations over all profiles."""

    means: dict[int, dict[str, float]]
    deviations: dict[str, float | None]

    def _distance(self, tier: int) -> Column:
        """Squared distance to a tier's means; a feature without a spread says nothing and is left out."""
        terms = [
            F.pow((F.col(c) - F.lit(mean)) / F.lit(self.deviations[c]), F.lit(2.0))
            for c, mean in self.means[tier].items()
            if self.deviations[c] is not None and math.isfinite(self.deviations[c]) and self.deviations[c] > 0
        ]
        return reduce(add, terms, F.lit(0.0))

    def tier(self) -> Column:
        """The tier nearest to a profile, the lower one on a tie; NULL if the profile lacks a feature or there are no tiers."""
        if not self.means:
            return F.lit(None).cast("int")
        known = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in self.deviations])
        nearest = F.array_min(F.array(*[F.struct(self._distance(t).alias("d"), F.lit(t).alias("tier")) for t in sorted(self.means)]))
        return F.when(known, nearest["tier"]).cast("int")

    def tier_mean(self, feature: str, tier: str = "cluster") -> Column:
        """The kept mean of ``feature`` in the tier that column ``tier`` names."""
        value = F.lit(None).cast("double")
        for number, means in self.means.items():
            value = F.when(F.col(tier) == number, F.lit(means[feature])).otherwise(value)
        return value

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a table with one row per tier and feature."""
        rows = [(tier, c, mean, self.deviations[c]) for tier, means in self.means.items() for c, mean in means.items()]
        rows += [(None, c, None, deviation) for c, deviation in self.deviations.items()]
        spark.createDataFrame(rows, "cluster int, feature string, mean double, deviation double").coalesce(1).write.parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> TierModel:
        """Read a saved model; its few rows go to the driver."""
        means: dict[int, dict[str, float]] = {}
        deviations: dict[str, float | None] = {}
        for row in spark.read.parquet(path).orderBy("cluster", "feature").collect():
            deviations[row["feature"]] = row["deviation"]
            if row["cluster"] is not None:
                means.setdefault(row["cluster"], {})[row["feature"]] = row["mean"]
        return TierModel(means, deviations)


def learn_tiers(complete: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> TierModel:
    """Cluster complete profiles and keep each tier's means; no tiers when there are fewer than ``spec.k`` profiles."""
    deviations = feature_deviations(complete, spec.features)
    rows = cluster_entities(complete, spec).groupBy("cluster").agg(*[F.avg(c).alias(c) for c in spec.features]).collect()
    return TierModel({r["cluster"]: {c: r[c] for c in spec.features} for r in rows}, {c: deviations[c] for c in spec.features})
