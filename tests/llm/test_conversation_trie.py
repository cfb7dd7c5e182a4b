"""The conversation trie against one built from plain tuples."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa

from paneltide.llm import conversation_trie as ct


def plain_trie(convs: dict[int, list[tuple[str, str]]]) -> dict[tuple[int, int], tuple]:
    """(conv_id, depth) -> the other columns, by listing every prefix."""
    nodes: dict[tuple, list[int]] = {}
    for conv_id, turns in convs.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(conv_id)
    children: dict[tuple, int] = {}
    for p in nodes:
        if p:
            children[p[:-1]] = children.get(p[:-1], 0) + 1
    leaves, saved = dict.fromkeys(nodes, 0), dict.fromkeys(nodes, 0)
    for p, members in nodes.items():
        for d in range(len(p) + 1):
            leaves[p[:d]] += p not in children
            saved[p[:d]] += (len(members) - 1) * len(p[-1][1]) if p else 0
    return {
        (min(m), len(p)): (min(nodes[p[:-1]]) if p else None, len(m), children.get(p, 0), leaves[p], saved[p],
                           hashlib.sha256(",".join(str(c) for c in sorted(m) if len(convs[c]) == len(p)).encode()).hexdigest())
        for p, m in nodes.items()
    }


def made_conversations() -> dict[int, list[tuple[str, str]]]:
    """Conversations with shared openings, made up for the test."""
    draw = random.Random(3)
    turn = lambda: (draw.choice(["user", "assistant", ""]), draw.choice(["hi", "é", "", "12:x"]))
    convs = {i: [turn() for _ in range(draw.randint(0, 6))] for i in range(120)}
    long = [turn() for _ in range(90)]
    for i in range(120, 200):  # one long conversation, left at many depths
        convs[i] = long[: draw.randint(0, 90)] + [turn() for _ in range(draw.randint(0, 3))]
    return convs | {i: long[:40] for i in range(200, 260)}


def rows_of(report) -> dict:
    return {(r["conv_id"], r["depth"]): tuple(r)[2:] for r in report.collect()}


def test_nodes_equal_a_plain_trie(spark):
    convs = made_conversations()
    rows = [(c, i, r or None, t or None, "x") for c, turns in convs.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string")
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    assert rows_of(ct.node_report(*ct.prefix_trie(turns, ids))) == plain_trie(convs)


def test_small_batches_make_the_same_nodes():
    convs = made_conversations()

    def inserted(size):
        found = {}
        listed = sorted({tuple(hashlib.md5(repr(t).encode()).digest() for t in turns) for turns in convs.values()})
        for at in range(0, len(listed), size):
            part = listed[at : at + size]
            batch = pa.RecordBatch.from_arrays([
                pa.array(range(at, at + len(part))), pa.array(range(len(part))), pa.array([1] * len(part)), pa.array([b"s"] * len(part)),
                pa.array([list(p) for p in part], pa.list_(pa.binary())), pa.array([[1] * len(p) for p in part], pa.list_(pa.int64()))],
                ["rank", "conv_id", "copies", "sequence", "digests", "sizes"])
            for rows in ct._batch_tries(iter([batch])):
                for r in rows.to_pylist():
                    key = (r["node"], r["parent"], r["depth"])
                    count, first, last = found.get(key, (0, r["first"], r["last"]))
                    found[key] = (count + r["n_convs"], min(first, r["first"]), max(last, r["last"]))
        return found

    assert inserted(7) == inserted(10**6)


def test_odd_conversations(spark):
    schema = "conv_id long, turn long, role string, text string"
    none = spark.createDataFrame([], schema)
    assert ct.node_report(*ct.prefix_trie(none)).count() == 0
    alone = ct.node_report(*ct.prefix_trie(none, spark.createDataFrame([(4,), (4,), (3,)], "conv_id long"))).collect()
    assert [tuple(r)[:7] for r in alone] == [(3, 0, None, 2, 0, 1, 0)]
    rows = [(1, None, "user", None), (1, 2, None, "b"), (1, 2, None, "b"), (2, 0, "user", ""), (None, 1, "user", "x")]
    got = rows_of(ct.node_report(*ct.prefix_trie(spark.createDataFrame(rows, schema))))
    assert got == plain_trie({1: [("user", ""), ("", "b"), ("", "b")], 2: [("user", "")]})
