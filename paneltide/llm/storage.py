"""Intermediate tables in the shared checkpoint folder, and input splits for CPU-heavy tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame

from paneltide.session import scratch_path
from paneltide.session import spread as spread_splits

#: Rows that reach a Python task at once; Spark's own default suits short rows, not whole texts.
BATCH_ROWS, DEFAULT_ROWS = "1000", "10000"


def spread(df: DataFrame) -> DataFrame:
    """Deal out inputs with few splits, for CPU-heavy tasks, and have their rows come in small batches.

    A batch size that the session has set to other than Spark's default stays.
    """
    conf, key = df.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if conf.get(key, DEFAULT_ROWS) == DEFAULT_ROWS:
        conf.set(key, BATCH_ROWS)
    return spread_splits(df)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under ``spark.checkpoint.dir`` and return the stored table.

    Later steps read the files, so nothing is computed twice and a lost
    executor costs no earlier work.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
