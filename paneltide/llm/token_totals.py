"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

Totals are sums, so a batch of inserted, deleted and recounted documents is
stored as one signed row for each group.  Every commit writes a folder of its own
and, once that is complete, a line in the list of commits.  Of each batch the last
commit counts, so a repeated one counts once and a failed one not at all.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paneltide.llm.storage import spread
from paneltide.llm.tokens import rank_encoding, token_ids

GROUP = ["source", "lang", "tokenizer"]


def count_tokens(docs: DataFrame, tokenizer: str, rank_file: str | None = None) -> DataFrame:
    """``doc_id``, ``source``, ``lang``, ``tokenizer`` (the given version name) and ``tokens`` of every whole text.

    A null text has no tokens.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = rank_encoding(rank_file)
        for batch in batches:
            counts = pa.array([len(token_ids(encoding, text.as_py())) for text in batch.column(3)], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], counts], ["doc_id", "source", "lang", "tokens"])

    columns = [F.col("doc_id").cast("long").alias("doc_id"), *(F.col(c).cast("string").alias(c) for c in ("source", "lang", "text"))]
    return spread(docs.select(*columns)).mapInArrow(count, "doc_id long, source string, lang string, tokens long").withColumn(
        "tokenizer", F.lit(tokenizer))


class TokenTotals:
    """Totals in a folder, changed by batches."""

    CHANGES = "source string, lang string, tokenizer string, documents long, tokens long, folder string"
    COMMITS = "batch long, folder string, at long"

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def commit(self, batch: int, inserted: DataFrame | None = None, deleted: DataFrame | None = None, revised: DataFrame | None = None) -> None:
        """Apply a batch of changes; the same ``batch`` number replaces what it stored before, once all is written.

        All tables have the ``GROUP`` columns and ``tokens``; ``revised`` also
        has ``old_tokens``.  A null count is 0, and a null group is a group.
        """
        tokens = F.coalesce("tokens", F.lit(0))
        changes = [
            rows.select(*GROUP, F.lit(documents).alias("documents"), change.alias("tokens"))
            for rows, documents, change in (
                (inserted, 1, tokens), (deleted, -1, -tokens), (revised, 0, tokens - F.coalesce(F.col("old_tokens"), F.lit(0))))
            if rows is not None
        ]
        if not changes:
            raise ValueError("a batch needs inserted, deleted or revised rows")
        rows = changes[0]
        for more in changes[1:]:
            rows = rows.unionByName(more)
        rows = rows.groupBy(*GROUP).agg(F.sum("documents").cast("long").alias("documents"), F.sum("tokens").cast("long").alias("tokens"))
        folder, at = uuid.uuid4().hex, time.time_ns()
        rows.write.parquet(f"{self.path}/changes/folder={folder}")
        self.spark.createDataFrame([(int(batch), folder, at)], self.COMMITS).coalesce(1).write.mode("append").parquet(f"{self.path}/commits")

    def totals(self) -> DataFrame:
        """Documents and tokens of each group that has any; none before the first commit."""
        commits = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/commits")
        if not commits.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(commits):
            return self.spark.createDataFrame([], self.CHANGES).drop("folder")
        last = self.spark.read.schema(self.COMMITS).parquet(f"{self.path}/commits").groupBy("batch").agg(F.max_by("folder", "at").alias("folder"))
        rows = self.spark.read.schema(self.CHANGES).parquet(f"{self.path}/changes").join(last, "folder", "left_semi")
        return rows.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents <> 0 OR tokens <> 0")
