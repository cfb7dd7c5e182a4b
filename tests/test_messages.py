"""Decoding topic records: edge cases, quarantine reasons and the publish round trip.

The message values below are made up for the tests, including the
deliberately broken ones.
"""

from __future__ import annotations

import math
from paneltide.sources.messages import decode_messages, json_encode, quarantine_records

RECORDS = "value binary, partition int, offset bigint, timestamp timestamp"


def records(spark, values):
    import datetime as dt

    ts = dt.datetime(2026, 3, 2, 12, 0, 0)
    return spark.createDataFrame([(v, 0, i, ts) for i, v in enumerate(values)], RECORDS)


def test_decode_edge_cases(spark):
    values = [
        b'{"country": "A", "year": 1950, "iso_code": NaN, "population": 1.5, "gdp": NaN, "co2": "NaN", "co2_per_capita": 2.5}',
        b'{"country": "B", "year": 1950, "iso_code": "BB", "extra": [1, 2], "gdp": "abc"}',
        b'{"country": "C", "year": 1950.0}',
        b'{"country": "D", "year": "1950"}',
        b'{"country": "E", "year": 2147483648}',
        b'{"country": 12, "year": 1950}',
        b'{"year": 1950}',
        b'{"country": null, "year": 1950}',
        b'{"country": "F", "year": 19',
        b"",
        b"   ",
        None,
        b"null",
        b"[]",
        b"{}",
        b"plain text",
        b'{"country": "G\xff", "year": 1951, "iso_code": null}',
    ]
    df = records(spark, values)
    kept = {r["offset"]: r for r in decode_messages(df).collect()}
    dropped = {r["offset"]: r["reason"] for r in quarantine_records(df).collect()}
    assert set(kept) | set(dropped) == set(range(len(values)))
    assert not set(kept) & set(dropped)
    assert kept[0]["iso_code"] == '"NaN"' and kept[0]["gdp"] is None and kept[0]["co2"] is None
    assert kept[0]["population"] == 1.5 and kept[0]["co2_per_capita"] == 2.5
    assert kept[1]["iso_code"] == "BB" and kept[1]["gdp"] is None
    assert kept[16]["country"] == "G�" and kept[16]["iso_code"] is None
    assert dropped == {
        2: "bad_year", 3: "bad_year", 4: "bad_year", 5: "no_country", 6: "no_country", 7: "no_country",
        8: "not_object", 9: "empty", 10: "empty", 11: "empty", 12: "not_object", 13: "not_object",
        14: "no_country", 15: "not_object",
    }


def test_only_one_complete_object_with_a_text_country_is_kept(spark):
    values = [
        b'\n\t{"country": "A", "year": 1950}\n', b'{"country": "A", "year": 1950} trailing',
        b'{"country": "A", "year": 1950}{"country": "B", "year": 1950}', b'{"country": "A", "year": 1950},{"country": "B", "year": 1950}',
        b'{"country": 12, "year": 1950, "src": {"country": "X"}}',
    ]
    df = records(spark, values)
    assert [r["offset"] for r in decode_messages(df).collect()] == [0]
    dropped = {r["offset"]: r["reason"] for r in quarantine_records(df).collect()}
    assert dropped == {1: "not_object", 2: "not_object", 3: "not_object", 4: "no_country"}


def _multiset(rows):
    out = {}
    for r in rows:
        key = tuple(None if isinstance(v, float) and math.isnan(v) else v for v in r)
        out[key] = out.get(key, 0) + 1
    return out


def test_json_encode_writes_every_key(spark):
    df = spark.createDataFrame(
        [("Ünï, \"q\"", 2000, None, float("nan"), None, 0.1, 1e300)],
        "country string, year int, iso_code string, population double, gdp double, co2 double, co2_per_capita double",
    )
    text = json_encode(df).first()["value"].decode("utf-8")
    for key in ("country", "year", "iso_code", "population", "gdp", "co2", "co2_per_capita"):
        assert f'"{key}":' in text
    back = decode_messages(json_encode(df).selectExpr("value", "0 AS partition", "0L AS offset")).first()
    assert back["country"] == "Ünï, \"q\"" and back["population"] is None and back["co2_per_capita"] == 1e300
