"""Text quality from bytes: a small convolutional network in numpy.

A text's UTF-8 bytes are read in chunks of ``CHUNK`` that overlap by half and
cover the whole text.  Learned filters answer to each chunk, the strongest answer
of each filter stands for the text, and a logistic unit combines these into the
probability of good quality.  Only the strongest chunks carry a gradient back, so
training costs little more than scoring.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paneltide.llm.storage import spread

CHUNK = 8
HALF = CHUNK // 2
#: Halves of chunks whose filter answers are held at once.
BLOCK = 1 << 15


def lay_out(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as rows of half a chunk, padded with zeros, and the first row of each text.

    A chunk is a row and the next one; the last row of a text begins no chunk.
    """
    rows = np.array([max(1, -(-len(t) // HALF) - 1) + 1 for t in texts], np.int64)
    padded = b"".join(t.ljust(HALF * n, b"\0") for t, n in zip(texts, rows.tolist()))
    return np.frombuffer(padded, np.uint8).reshape(-1, HALF), np.concatenate(([0], np.cumsum(rows)))


@dataclass
class ByteNetwork:
    """``embedding`` of each byte value, ``left`` and ``right`` half of the filters, and the logistic unit on the pooled answers."""

    embedding: np.ndarray
    left: np.ndarray
    right: np.ndarray
    offset: np.ndarray
    weight: np.ndarray
    bias: np.ndarray

    def parameters(self) -> list[np.ndarray]:
        return [self.embedding, self.left, self.right, self.offset, self.weight, self.bias]

    def answers(self, rows: np.ndarray) -> np.ndarray:
        """Every filter's answer to each chunk of consecutive ``rows``."""
        read = self.embedding[rows].reshape(len(rows), -1)
        found = read[:-1] @ self.left
        found += read[1:] @ self.right
        return found

    def pooled(self, texts: list[bytes]) -> np.ndarray:
        """Every filter's strongest answer in each text, computed block by block."""
        rows, starts = lay_out(texts)
        best = np.full((len(texts), self.left.shape[1]), -np.inf, np.float32)
        for a in range(0, len(rows) - 1, BLOCK):
            found = self.answers(rows[a : a + BLOCK + 1])
            first, last = np.searchsorted(starts, [a, a + len(found) - 1], side="right") - 1
            for i in range(first, last + 1):
                chunks = found[max(starts[i] - a, 0) : starts[i + 1] - 1 - a]
                if len(chunks):
                    np.maximum(best[i], chunks.max(axis=0), out=best[i])
        return best

    def score(self, texts: list[bytes]) -> np.ndarray:
        """The probability of good quality of each text."""
        if not texts:
            return np.empty(0)
        signal = np.tanh(self.pooled(texts) + self.offset) @ self.weight + self.bias
        return 1 / (1 + np.exp(-np.clip(signal.astype(np.float64), -30, 30)))


def fit_network(texts: list[bytes], labels: np.ndarray, filters: int = 32, width: int = 4, steps: int = 1200,
                batch: int = 32, rate: float = 0.01, seed: int = 0) -> ByteNetwork:
    """Fit the network to texts labelled 1 (good) or 0 by stochastic gradient descent with Adam's step sizes.

    With labels of one kind, or none, the score is the same for every text.
    """
    draw = np.random.default_rng(seed)
    normal = lambda *shape: draw.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
    mean = float(np.clip(np.mean(labels), 0.01, 0.99)) if len(labels) else 1.0
    net = ByteNetwork(draw.normal(0, 1, (256, width)).astype(np.float32), normal(HALF * width, filters), normal(HALF * width, filters),
                      np.full(filters, -2, np.float32), np.zeros(filters, np.float32), np.array([np.log(mean / (1.0001 - mean))], np.float32))
    if len(np.unique(labels)) < 2:
        return net
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in net.parameters()]
    order, at = draw.permutation(len(texts)), 0
    for step in range(1, steps + 1):
        if at >= len(texts):
            order, at = draw.permutation(len(texts)), 0
        chosen, at = order[at : at + batch], at + batch
        rows, starts = lay_out([texts[i] for i in chosen])
        found = net.answers(rows)
        place = np.stack([a + found[a : b - 1].argmax(axis=0) for a, b in zip(starts, starts[1:])])  # text, filter -> row
        pooled = np.tanh(np.take_along_axis(found, place, axis=0) + net.offset)
        error = ((1 / (1 + np.exp(-(pooled @ net.weight + net.bias))) - labels[chosen]) / len(chosen)).astype(np.float32)
        inner = error[:, None] * net.weight * (1 - pooled**2)
        left, right = (net.embedding[rows[place + i]].reshape(*place.shape, -1) for i in (0, 1))
        embedding = np.zeros_like(net.embedding)
        for i, half in ((0, net.left), (1, net.right)):
            np.add.at(embedding, rows[place + i], (inner[..., None] * half.T).reshape(*place.shape, HALF, width))
        gradients = [embedding, np.einsum("tf,tfi->if", inner, left), np.einsum("tf,tfi->if", inner, right),
                     inner.sum(axis=0), error @ pooled + 1e-4 * net.weight, error.sum(keepdims=True)]
        pace = rate * (1 - (step - 1) / steps)
        for p, g, (m, v) in zip(net.parameters(), gradients, moments):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= pace * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def train_byte_network(docs: DataFrame, labels: DataFrame, max_rows: int = 4000, max_bytes: int = 20_000) -> ByteNetwork:
    """Fit the network to labelled documents.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``quality`` (1 good, 0 bad; null rows are left out).  At most ``max_rows``
    labelled rows are used, those with the smallest hash of ``doc_id``, and of
    them whole texts of up to ``max_bytes``; this bounds what reaches the driver.
    """
    chosen = (
        labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where("doc_id IS NOT NULL AND quality IN (0, 1)")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_rows)
    )
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text")
    rows = docs.select("doc_id", text).where(F.octet_length("text") <= max_bytes).join(F.broadcast(chosen), "doc_id").select("text", "quality")
    table = rows.toPandas().sort_values(["text", "quality"])  # the fit doesn't depend on the order in which rows arrive
    return fit_network(table["text"].map(bytes).to_list(), table["quality"].to_numpy(np.float32))


def score_documents(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """``doc_id`` and ``score``, the probability of good quality, of every whole text.

    Null and empty texts are scored as a chunk of zeros; repeated rows are each
    scored; other columns are not read.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                texts = [t or b"" for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(network.score(texts))], ["doc_id", "score"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"))
    return spread(texts).mapInArrow(score, "doc_id long, score double")
