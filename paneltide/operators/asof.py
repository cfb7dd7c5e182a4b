"""As-of join: to each row, the latest earlier row of a history with the same key.

Both tables are put into one order by key and time and cut into ranges, so a key
with a large share of the rows is spread over many tasks.  Within a range a running
"last history row" gives the answer.  A range that begins in the middle of a key also
needs the last history row of the ranges before it; at most one key crosses each
boundary, so these rows make a table no longer than twice the number of ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paneltide.session import checkpoint_root, shuffle_partitions


def latest_before(rows: DataFrame, history: DataFrame, keys: list[str], at: str, since: str, ties: list[str],
                  carry: dict[str, str], num_partitions: int | None = None) -> DataFrame:
    """Every row of ``rows`` with columns of the latest ``history`` row whose ``since`` is no later than its ``at``.

    ``keys`` are compared exactly; NULL matches nothing, and neither does a
    NULL time.  Of rows with the same ``since`` the greatest by ``ties``
    counts, NULL lowest.  ``carry`` maps new column names to history columns;
    they are NULL where no row matches.  Repeated rows are each answered.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    past = F.struct(*[F.col(c).alias(f"t{i}") for i, c in enumerate(ties)], *[F.col(c).alias(f"v{i}") for i, c in enumerate(carry.values())])
    events = history.where(F.col(since).isNotNull())
    for key in keys:
        events = events.where(F.col(key).isNotNull())
    events = events.select(*keys, F.col(since).alias("_at"), past.alias("_past"))
    asked = rows.select(*keys, F.col(at).alias("_at"), F.struct(*rows.columns).alias("_row"))
    order = ["_at", "_asked", "_past"]
    placed = (
        events.withColumn("_row", F.lit(None).cast(asked.schema["_row"].dataType)).withColumn("_asked", F.lit(1))
        .unionByName(asked.withColumn("_past", F.lit(None).cast(events.schema["_past"].dataType)).withColumn("_asked", F.when(F.col("_at").isNull(), 0).otherwise(2)))
        .withColumn("_tie", F.monotonically_increasing_id())
        .repartitionByRange(num_partitions or shuffle_partitions(spark), *keys, *order, "_tie").drop("_tie")
        .withColumn("_range", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    crossing = placed.groupBy(*keys).agg(F.min("_range").alias("_a"), F.max("_range").alias("_b")).where("_a < _b")
    last = placed.where("_asked = 1").groupBy(*keys, F.col("_range").alias("_from")).agg(F.max(F.struct("_at", "_past")).alias("_last"))
    later = crossing.select(*keys, F.explode(F.sequence(F.col("_a") + 1, F.col("_b"))).alias("_range"))
    # At most two rows per range.
    before = later.join(last.join(crossing.select(*keys), keys, "left_semi"), keys).where("_from < _range").groupBy(*keys, "_range").agg(F.max("_last").alias("_last"))
    within = Window.partitionBy("_range", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    found = placed.withColumn("_here", F.last("_past", ignorenulls=True).over(within)).where("_asked <> 1").join(F.broadcast(before), [*keys, "_range"], "left")
    answer = F.coalesce("_here", F.when(F.col("_at").isNotNull(), F.col("_last._past")))
    return found.withColumn("_answer", answer).select("_row.*", *[F.col(f"_answer.v{i}").alias(name) for i, name in enumerate(carry)])
