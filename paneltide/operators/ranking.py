"""Global row positions without a single-partition window.

A window ordered over a whole table (``row_number() OVER (ORDER BY ...)``,
``ntile``) moves every row into one task.  ``with_global_rank`` instead
range-partitions on the sort key, sorts within partitions, numbers rows
locally with ``monotonically_increasing_id`` and adds each partition's
offset from a table of per-partition counts, whose size is bounded by the
partition count.  The ranges also go by a number of each row, so a value
that many rows share is split across partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paneltide.session import checkpoint_root, shuffle_partitions

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_global_rank(df: DataFrame, order: list[str | Column], rank_col: str = "_rank",
                     num_partitions: int | None = None) -> DataFrame:
    """Add ``rank_col``: the 0-based position of each row in the total order ``order``.

    ``order`` should be a total order (end it with a unique key) so that
    ranks do not depend on the input split.  The sorted, numbered data is
    checkpointed to the shared checkpoint folder, which fixes the split
    between the count job and the final job and cuts the lineage.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = num_partitions or shuffle_partitions(spark)
    numbered = (
        df.withColumn("_tie", F.monotonically_increasing_id())
        .repartitionByRange(parts, *order, "_tie")
        .sortWithinPartitions(*order, "_tie")
        .drop("_tie")
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    pid = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    counts = numbered.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n")).collect()
    offsets, total = [], 0
    for row in sorted(counts, key=lambda r: r["_pid"]):
        offsets.append((int(row["_pid"]), total))
        total += int(row["_n"])
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_pid long, _off long")
    local = F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1)
    return (
        numbered.join(F.broadcast(offset_df), pid == F.col("_pid"))
        .withColumn(rank_col, F.col("_off") + local)
        .drop("_mid", "_pid", "_off")
    )


def equal_groups(rank: Column, n: int, groups: int) -> Column:
    """Group number 1..groups for a 0-based rank, sizes differing by at most one, earlier groups larger."""
    base, extra = divmod(n, groups)
    big = extra * (base + 1)
    if base == 0:
        return (rank + 1).cast("int")
    return F.when(rank < big, F.floor(rank / (base + 1)) + 1).otherwise(
        F.floor((rank - big) / base) + extra + 1
    ).cast("int")


def previous_in_group(df: DataFrame, group: list[str], order: list[str], carry: list[str]) -> DataFrame:
    """Pair each row with the row just before it in its group, by ``order``.

    Rows get global ranks over ``group + order``; each row is joined to the
    row ranked one lower, an equi-join on unique ranks that spreads evenly
    however large one group is.  The earlier row's ``carry`` columns come
    back as ``prev_<name>``; the first row of a group gets no partner and is
    left out.
    """
    ranked = with_global_rank(df, [*group, *order])
    prev = ranked.select(
        (F.col("_rank") + 1).alias("_next"),
        *[F.col(g).alias(f"_g_{g}") for g in group],
        *[F.col(c).alias(f"prev_{c}") for c in carry],
    )
    same = F.lit(True)
    for g in group:
        same = same & F.col(g).eqNullSafe(F.col(f"_g_{g}"))
    return (
        ranked.join(prev, F.col("_rank") == F.col("_next"))
        .where(same)
        .drop("_next", *[f"_g_{g}" for g in group])
    )
