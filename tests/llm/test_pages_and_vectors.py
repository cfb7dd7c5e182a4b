"""Archives and vector links on small tables made up for the tests."""

import hashlib

import numpy as np

from paneltide.llm import vector_links, warc


def test_archives_return_every_page(spark, tmp_path):
    big = "<p>" + "text " * 300
    pages = [(i, f"http://example.org/{i}\r\nX: y", big + str(i % 4), "clash") for i in range(40)]
    pages += [(40, None, None, "x"), (41, "u", "", "x"), (42, "u", "short", "x"), (43, "u", "short", "x"), (44, "é", "é" * 200_000, "x")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, payload string").repartition(4)
    got = {r["page_id"]: r for r in warc.archive_pages(table, str(tmp_path / "archive")).collect()}
    assert len(got) == len(pages)
    for page_id, _, html, _ in pages:
        payload, r = (html or "").encode(), got[page_id]
        last = 36 + page_id % 4 if page_id < 40 else page_id
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r["record_type"], r["refers_to"]) == (("response", None) if last == page_id else ("revisit", last))
        assert r["payload"] == (payload if last == page_id else None)
    assert warc.archive_pages(table.limit(0), str(tmp_path / "empty")).count() == 0


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 16))
    x = np.concatenate([centres[rng.integers(0, 30, 200)] + rng.normal(size=(200, 16)) * 0.2, rng.normal(size=(100, 16)), centres[:2], centres[:2] * 3])
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0, None] * 8), (904, [1.0]), (905, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    group = np.arange(len(x))
    for _ in range(len(x)):
        group = np.where(near, group[None, :], len(x)).min(axis=1)
    for chunk in (1024, 7):  # with small chunks, groups are split
        got = {r["vec_id"]: r for r in vector_links.near_vectors(table, chunk_rows=chunk).collect()}
        assert [got[i]["n_links"] for i in range(len(x))] == (near.sum(axis=1) - 1).tolist()
        assert [got[i]["component_id"] for i in range(len(x))] == group.tolist()
        assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i, _ in odd)
    assert vector_links.near_vectors(table.limit(0)).count() == 0
