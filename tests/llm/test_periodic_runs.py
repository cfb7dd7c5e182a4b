"""Periodic runs against a plain search over all periods."""

from __future__ import annotations

import random

from paneltide.llm import periodic_runs as pr


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = []
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            if words[i] != words[i + q]:
                i += 1
                continue
            end = i
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end - i + q
            smallest = all(any(words[j] != words[j + p] for j in range(i, i + length - p)) for p in range(1, q))
            if length >= max(24, 3 * q) and smallest:
                found.append((i, length, q))
            i = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_texts() -> list[str]:
    """Random words of small vocabularies with repeated blocks, made up for the test."""
    draw, texts = random.Random(5), []
    for n in range(160):
        letters, words = "abcdefgh"[: draw.randint(1, 8)], []
        for _ in range(draw.randint(1, 5)):
            words += draw.choices(letters + "xyz", k=draw.randint(0, 12))
            block = draw.choices(letters, k=draw.randint(1, 20))
            words += (block * draw.randint(1, 12))[: draw.randint(5, 90)]
        texts.append(draw.choice([" ", "\n", " \t "]).join(words))
    return [*texts, "", " \n ", "one", "a " * 23, "a " * 24, "a b c " * 2000, "  x\u0085 " * 30]


def test_runs_equal_a_plain_search():
    texts = made_texts()
    words = [pr.split_words(t) for t in texts]
    together = pr.find_runs(words)
    for listed, got, alone in zip(words, together, (pr.find_runs([w])[0] for w in words)):
        want = plain_runs(listed) if len(listed) < 1000 else [(0, len(listed), 3)]
        assert [tuple(r) for r in got.tolist()] == want
        assert got.tolist() == alone.tolist()


def test_collapsed_text_and_report(spark):
    rows = [(1, "start " + "a b c " * 10 + "end"), (2, None), (3, ""), (4, "only a few words"), (4, "only a few words"),
            (None, "z " * 30), (5, "a " * 24 + "x " + "b c " * 12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("doc_id", "text", "'x' AS runs", "1 AS n_words")
    found = pr.periodic_runs(docs).collect()
    texts = sorted(((r["doc_id"] or 0, r["collapsed"], len(r["runs"])) for r in found))
    assert texts == [(0, "z", 1), (1, "start a b c end", 1), (2, "", 0), (3, "", 0), (4, "only a few words", 0),
                     (4, "only a few words", 0), (5, "a x b c", 2)]
    report = {r["doc_id"]: r for r in pr.run_report(pr.periodic_runs(docs)).collect()}
    assert (report[1]["start"], report[1]["length"], report[1]["period"], report[1]["exponent_milli"]) == (1, 30, 3, 10000)
    assert report[5]["start"] == 0 and report[5]["exponent_milli"] == 24000
    assert report[2]["start"] is None and report[2]["n_runs"] == 0
    assert pr.run_report(pr.periodic_runs(docs.limit(0))).count() == 0
