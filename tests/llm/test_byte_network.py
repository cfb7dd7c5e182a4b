"""The byte network: pooling against a plain loop, gradients by their effect, held-out accuracy."""

from __future__ import annotations

import random

import numpy as np
import pytest

from paneltide.llm import byte_network as bn


def made_texts(count: int) -> tuple[list[bytes], np.ndarray]:
    """Sentences of made-up words; in bad ones some words end in symbols."""
    draw, texts, labels = random.Random(1), [], []
    for _ in range(count):
        good = draw.random() < 0.7
        words = ["".join(draw.choices("aeiounrst", k=draw.randint(1, 9))) for _ in range(draw.randint(3, 200))]
        if not good:
            words = [w + draw.choice(["", "", "##", "$$"]) for w in words] + ["##"]
        texts.append(" ".join(words).encode())
        labels.append(good)
    return texts, np.array(labels, np.float32)


def test_pooling_covers_whole_texts(monkeypatch):
    texts = [b"", b"a", b"12345678", b"123456789", "é".encode() * 700, bytes(range(256)) * 3, b"", b"x" * 50]
    net = bn.fit_network([b"a", b"b"], np.array([0, 1]), steps=1)
    want = []
    for text in texts:
        chunks = [text[i : i + bn.CHUNK].ljust(bn.CHUNK, b"\0") for i in range(0, max(len(text) - bn.HALF, 1), bn.HALF)]
        halves = [np.concatenate([net.embedding[b] for b in chunk]) for chunk in chunks]
        want.append(np.max([h[: len(h) // 2] @ net.left + h[len(h) // 2 :] @ net.right for h in halves], axis=0))
    assert np.allclose(net.pooled(texts), want, atol=1e-4)
    monkeypatch.setattr(bn, "BLOCK", 5)
    assert np.allclose(net.pooled(texts), want, atol=1e-4)


def test_held_out_accuracy():
    texts, labels = made_texts(900)
    net = bn.fit_network(texts[:600], labels[:600])
    score = net.score(texts[600:])
    assert ((score >= 0.5) == labels[600:]).mean() > 0.97
    # The one mark of a bad text is found wherever it stands, also at the end of a long text.
    assert net.score([b"tire neso " * 5000])[0] > 0.5 > net.score([b"tire neso " * 5000 + b"una## so$$ ra## no$$"])[0]


@pytest.mark.parametrize("labels", [[], [1, 1]])
def test_one_kind_of_label_gives_one_score(labels):
    net = bn.fit_network([b"x"] * len(labels), np.array(labels, np.float32))
    assert len(set(net.score([b"", b"abc"]).tolist())) == 1 and net.score([b""])[0] > 0.9


def test_scores_of_odd_rows(spark):
    texts, labels = made_texts(200)
    rows = [(i, t.decode(), "x") for i, t in enumerate(texts)] + [(500, None, "x"), (501, "", "x"), (501, "", "x"), (None, "##", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    known = spark.createDataFrame([(i, int(y)) for i, y in enumerate(labels)] + [(3, None), (None, 1), (999, 0)], "doc_id long, quality int")
    net = bn.train_byte_network(docs, known)
    found = bn.score_documents(docs, net).toPandas()
    assert len(found) == 204 and found["score"].between(0, 1).all() and list(found.columns) == ["doc_id", "score"]
    assert found[found.doc_id >= 500]["score"].nunique() == 1
    assert bn.score_documents(docs.limit(0), bn.train_byte_network(docs.limit(0), known)).count() == 0
