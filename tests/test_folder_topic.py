"""Streams over a topic table stored as part files, reports over their output, and values too large to store."""

import pytest

from paneltide.__main__ import main
from paneltide.operators.cluster import lloyd_refine
from paneltide.plans import streams


def test_fewer_starting_centres_still_give_k_clusters(spark):
    points = spark.createDataFrame([(float(i), float(i * i)) for i in range(6)], "x double, y double")
    assert len(lloyd_refine(points, ["x", "y"], [[0.0, 0.0], [5.0, 25.0]], 3, "x")) == 3
    assert len(lloyd_refine(points.limit(2), ["x", "y"], [[0.0, 0.0], [1.0, 1.0]], 3, "x")) == 2


def test_streams_over_a_topic_without_records_give_empty_tables(spark, sf0001, tmp_path):
    spark.read.parquet(f"{sf0001}/emission_messages.parquet").limit(0).write.parquet(str(tmp_path / "emission_messages.parquet"))
    for query in (streams.stream_clustering, streams.stream_cluster_stats, streams.ingest_stream_to_table,
                  streams.upsert_panel_from_stream, streams.running_entity_profiles):
        assert query(spark, str(tmp_path)).count() == 0


def test_failed_batches_raise(spark):
    """An invented batch log."""
    log = spark.createDataFrame([(0, "clustered", None), (1, "failed", "no space left")], "batch_id int, status string, error string")
    streams.raise_failed_batches(log.where("batch_id = 0"))
    with pytest.raises(RuntimeError, match="1 batches failed, the first with: no space left"):
        streams.raise_failed_batches(log)


def test_publish_command_sends_every_row(spark, sf0001, tmp_path):
    main(["publish", f"{sf0001}/emission_panel.parquet", "--folder", str(tmp_path / "topic")])
    sent = spark.read.parquet(str(tmp_path / "topic"))
    assert sent.count() == spark.read.parquet(f"{sf0001}/emission_panel.parquet").count()
