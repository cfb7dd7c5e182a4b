"""Exact quantiles by selection: no sort of the data, no stored copy of it.

A first pass over the values finds, for each wanted quantile, a narrow range that
must hold its order statistics, from approximate quantiles whose error is bounded.
A second pass counts the values: those outside every range only as numbers between
the ranges, those inside one by one value.  Running totals over these few counts
then tell which value stands at which rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: One over this is the largest error, as a share of a group's rows, of the approximate ranks.
ACCURACY = 10_000


def exact_quantiles(values: DataFrame, keys: list[str], quantiles: dict[str, float], value: str = "value",
                    accuracy: int = ACCURACY) -> DataFrame:
    """Per group its quantiles, interpolated at position ``p * (n - 1)`` between the sorted values.

    ``values`` has the group columns ``keys``, none of them NULL, and
    ``value``; NULL values are left out.  ``quantiles`` maps the result's
    column names to shares p.  The groups' ranges are a small table; of the
    values only counts are shuffled, one for each distinct value within the
    ranges, which hold about ``8 / accuracy`` of the rows per quantile.
    """
    values = values.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_value"))
    margin = 4 / accuracy
    ends = [e for p in quantiles.values() for e in (max(p - margin, 0.0), min(p + margin, 1.0))]
    ranges = values.groupBy(*keys).agg(F.percentile_approx("_value", ends, accuracy).alias("_ends"), F.count("*").alias("_n"))
    # In a small group a range may miss the neighbour of a value between ranks, so whole groups are counted there.
    inside = [f"(_value BETWEEN _ends[{2 * i}] AND _ends[{2 * i + 1}])" for i in range(len(quantiles))]
    part = " + ".join(f"CAST(_value >= _ends[{2 * i}] AS INT) + CAST(_value > _ends[{2 * i + 1}] AS INT)" for i in range(len(quantiles)))
    small = f"_n <= {accuracy}"
    counts = (
        values.join(ranges, keys)
        .selectExpr(*keys, "_n", f"CASE WHEN {small} THEN 0 ELSE {part} END AS _part", f"CASE WHEN {small} OR {' OR '.join(inside)} THEN _value END AS _value")
        .groupBy(*keys, "_n", "_part", "_value").agg(F.count("*").alias("_rows"))
    )
    upto = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_part", "_value"))
    placed = counts.withColumn("_upto", upto)
    found, columns = [], []
    for i, (name, p) in enumerate(quantiles.items()):
        place = f"({p!r}D * (_n - 1))"
        for end, rank in (("lo", f"floor{place}"), ("hi", f"least(floor{place} + 1, _n - 1)")):
            at = f"_upto - _rows <= {rank} AND {rank} < _upto"
            missed = "raise_error('the approximate ranks are further off than their bound')"
            found.append(F.expr(f"max(CASE WHEN {at} THEN coalesce(_value, CAST({missed} AS DOUBLE)) END)").alias(f"_{end}{i}"))
        share = f"({place} - floor{place})"
        columns.append(F.expr(f"CASE WHEN {share} = 0 THEN _lo{i} ELSE _lo{i} + (_hi{i} - _lo{i}) * {share} END").alias(name))
    return placed.groupBy(*keys, "_n").agg(*found).select(*keys, *columns)
