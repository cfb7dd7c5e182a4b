"""Interpolated scores against a plain-Python model with the same weights."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from paneltide.llm import language_model

TEXTS = ["The cat sat on the mat", "the dog  sat\non a log", "A cat", None, "", "the the the the", "unseen words only here", "the cat sat", "Ä ä"]


@pytest.mark.parametrize("entries", [4, 1_000_000])
def test_scores_equal_a_plain_model(spark, monkeypatch, entries):
    monkeypatch.setattr(language_model, "SHARD_ENTRIES", entries)  # many small shards, or one
    weights = np.tile([0.0, 0.9, 0.1], (65, 1))
    weights[1:] = [[0.6, 0.3, 0.1] if b % 2 else [0.2, 0.7, 0.1] for b in range(1, 65)]
    monkeypatch.setattr(language_model, "learn_weights", lambda table: weights)
    docs = spark.createDataFrame(list(enumerate(TEXTS * 3)), "doc_id long, text string")
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    tokens = {i: [*(t or "").translate(lower).split(), None] for i, t in enumerate(TEXTS * 3)}  # None ends a text
    training = [t for i, t in tokens.items() if i % 4 != 1]
    words = Counter(w for t in training for w in t)
    pairs = Counter(p for t in training for p in zip([None, *t], t))
    total = sum(words.values())

    def probability(before, word):
        context = words[before]
        w = weights[1 + int(math.log2(context)) if context else 0]
        return w[0] * (pairs[before, word] / context if context else 0) + w[1] * words[word] / total + w[2] / (len(words) + 1)

    found = language_model.interpolated_scores(docs, F.col("doc_id") % 4 == 1).collect()
    assert len(found) == len(tokens)
    for row in found:
        text = tokens[row["doc_id"]]
        assert row["score"] == pytest.approx(sum(math.log10(probability(b, w)) for b, w in zip([None, *text], text)))
        assert row["base_score"] == pytest.approx(sum(math.log10((words[w] + 0.5) / (total + 0.5 * (len(words) + 1))) for w in text))
