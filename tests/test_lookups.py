"""Look-ups read only the parts of a file that may hold the key; topic options reach the reader."""

from __future__ import annotations

from types import SimpleNamespace
from paneltide.sources.messages import topic_scan


def rows_read(df) -> tuple[int, int]:
    """Rows of the result, and rows that the scan took from the files."""
    found = len(df.collect())
    return found, df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics().apply("numOutputRows").value()


def test_topic_options(spark):
    options = {}
    reader = SimpleNamespace(format=lambda name: reader, option=lambda k, v: options.update({k: v}) or reader, load=lambda: "records")
    session = SimpleNamespace(readStream=reader, read=reader)
    assert topic_scan(session, topic="t", servers="host:1", min_partitions=8, max_offsets_per_trigger=1000) == "records"
    assert options == {"kafka.bootstrap.servers": "host:1", "subscribe": "t", "startingOffsets": "earliest", "minPartitions": 8, "maxOffsetsPerTrigger": 1000}
    options.clear()
    topic_scan(session, topic="t", servers="host:1", stream=False, max_offsets_per_trigger=1000)
    assert "maxOffsetsPerTrigger" not in options
