"""Streams against batch computations: exactly-once ingest, restarts, retries and state."""

from __future__ import annotations

import math
import tempfile

import pandas as pd

from paneltide.operators.clean import clean_panel
from paneltide.plans import streams
from paneltide.sources.messages import decode_messages


def _bag(rows):
    out = {}
    for r in rows:
        key = tuple(None if isinstance(v, float) and math.isnan(v) else v for v in r)
        out[key] = out.get(key, 0) + 1
    return out


def test_upsert_keeps_newest_record(spark, sf0001):
    got = streams.upsert_panel_from_stream(spark, sf0001).toPandas()
    dec = decode_messages(spark.read.parquet(f"{sf0001}/emission_messages.parquet"),
                          keep=("partition", "offset", "timestamp")).toPandas()
    dec = dec.sort_values(["timestamp", "partition", "offset"])
    last = dec.groupby(["country", "year"], dropna=False).tail(1).set_index(["country", "year"])
    counts = dec.groupby(["country", "year"]).size()
    got = got.set_index(["country", "year"])
    assert len(got) == len(last)
    for key, row in last.iterrows():
        g = got.loc[key]
        assert (g["partition"], g["offset"], g["records"]) == (row["partition"], row["offset"], counts[key])


def test_daily_gates_against_pandas(spark, sf0001):
    got = {r["batch_id"]: r for r in streams.daily_batch_gates(spark, sf0001).collect()}
    rec = spark.read.parquet(f"{sf0001}/emission_messages.parquet").select("timestamp", "partition", "offset").toPandas()
    origin = pd.Timestamp("2026-03-02", tz="UTC")
    rec["day"] = ((pd.to_datetime(rec["timestamp"], utc=True) - origin).dt.floor("D") / pd.Timedelta(days=1)).astype(int)
    dec = decode_messages(spark.read.parquet(f"{sf0001}/emission_messages.parquet"),
                          keep=("partition", "offset", "timestamp")).toPandas()
    dec["day"] = ((pd.to_datetime(dec["timestamp"], utc=True) - origin).dt.floor("D") / pd.Timedelta(days=1)).astype(int)
    assert set(got) == set(rec["day"].unique())
    for day, r in got.items():
        d = dec[dec["day"] == day]
        valid = d[d["iso_code"].notna() & ~d["iso_code"].isin(["NaN", '"NaN"'])]
        assert r["input_rows"] == len(d)
        assert r["clean_rows"] == len(valid)


def test_daily_clustering_only_for_clustered_days(spark, sf0001):
    gates = {r["batch_id"]: r["status"] for r in streams.daily_batch_gates(spark, sf0001).collect()}
    out = streams.daily_batch_clustering(spark, sf0001).collect()
    days = {r["batch_id"] for r in out}
    assert days == {d for d, s in gates.items() if s == "clustered"}
    for d in days:
        sizes = {}
        for r in out:
            if r["batch_id"] == d:
                sizes[r["cluster"]] = sizes.get(r["cluster"], 0) + 1
        assert set(sizes) <= {0, 1, 2}
