"""The as-of join against a plain search, with one key in most rows."""

from __future__ import annotations

import random

import pytest

from paneltide.operators.asof import latest_before


@pytest.mark.parametrize("ranges", [1, 7, 40])
def test_latest_row_equals_a_plain_search(spark, ranges):
    draw = random.Random(ranges)
    key = lambda: draw.choice(["hot"] * 6 + ["a", "A", "b ", None])
    time = lambda: draw.choice([None, *range(60)])
    history = [(key(), draw.choice("xy"), time(), draw.choice([None, 1, 2]), i, draw.choice([None, i])) for i in range(400)]
    rows = [(key(), draw.choice("xyz"), time(), i // 2) for i in range(900)]
    found = latest_before(
        spark.createDataFrame(rows, "k string, c string, t int, n int").repartition(3),
        spark.createDataFrame(history, "k string, c string, s int, batch int, id int, value int"),
        ["k", "c"], "t", "s", ["batch", "id"], {"value": "value", "since": "s"}, ranges).collect()
    want = []
    for k, c, t, n in rows:
        past = [h for h in history if t is not None and k is not None and h[0] == k and h[1] == c and h[2] is not None and h[2] <= t]
        best = max(past, key=lambda h: (h[2], -1 if h[3] is None else h[3], h[4]), default=None)
        want.append((k, c, t, n, best and best[5], best and best[2]))
    order = lambda row: tuple((v is not None, str(v)) for v in row)
    assert sorted(map(tuple, found), key=order) == sorted(want, key=order)
