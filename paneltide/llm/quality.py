"""Quality rules: boosted trees over document statistics.

``document_statistics`` measures whole texts.  ``train_quality_model`` fits
gradient-boosted trees to labelled documents with the logistic loss; on
chosen statistics the predicted quality can only fall as the value rises.
The trees are flattened into numpy node arrays, so a batch of documents is
scored by a few array lookups per tree level.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paneltide.llm.storage import spread
from paneltide.llm.words import SPACES

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FEATURES = (
    "log_words", "word_length", "symbols_per_word", "dup_line_share", "repeat_share", "distinct_share",
    "digit_share", "upper_share", "punctuation_share", "wide_share", "words_per_line", "longest_word",
)
#: Statistics whose rise can only lower the predicted quality.
FALLING = ("symbols_per_word", "dup_line_share", "repeat_share")
WINDOW = 8


def _repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of eight words which occurs at least twice in the text."""
    count = len(words) - WINDOW + 1
    if count < 2:
        return 0
    # The comparison stays within one text, so the process's own string hash will do.
    windows = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    for step in (1, 2, 4):
        windows = windows[:-step] * np.uint64(0x9E3779B97F4A7C15) + windows[step:]
        windows ^= windows >> np.uint64(31)
    order = np.argsort(windows, kind="stable")
    ranked = windows[order]
    same = ranked[1:] == ranked[:-1]
    if not same.any():
        return 0
    repeated = np.zeros(count, bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:count] += repeated
    edges[WINDOW:] -= repeated
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def _measure(text: str | None) -> tuple[tuple[int, ...], tuple[float, ...]]:
    """The counts and the model's features of one text; a null text counts as empty."""
    text = text or ""
    raw = text.encode("utf-8")
    words = raw.split()
    without = lambda chars: len(raw) - len(raw.translate(None, chars))
    word_chars = len(text) - without(SPACES)
    symbols = without(b"#*$%&|<>")
    lines = [line for line in raw.split(b"\n") if line.strip()]
    dup_lines = len(lines) - len(set(lines))
    n, chars = max(len(words), 1), max(word_chars, 1)
    repeats = _repeated_words(words)
    return (len(words), word_chars, symbols, dup_lines, repeats), (
        float(np.log1p(len(words))), word_chars / n, symbols / n, dup_lines / max(len(lines), 1), repeats / n,
        len(set(words)) / n, without(b"0123456789") / chars, without(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ") / chars,
        without(b".,;:!?\"'()-") / chars, (len(raw) - len(text)) / chars, n / max(len(lines), 1),
        float(max(map(len, words), default=0)),
    )


def document_statistics(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Counts (a row per text, columns ``COUNTS``) and features (columns ``FEATURES``)."""
    rows = [_measure(t) for t in texts]
    return (
        np.array([r[0] for r in rows], np.int64).reshape(-1, len(COUNTS)),
        np.array([r[1] for r in rows], np.float64).reshape(-1, len(FEATURES)),
    )


@dataclass(frozen=True)
class TreeEnsemble:
    """Regression trees as flat node arrays; a leaf points to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    start: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        """The predicted probability of good quality for each row of ``x``."""
        node = np.broadcast_to(self.roots, (len(x), len(self.roots)))
        rows = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            low = x[rows, self.feature[node]] <= self.threshold[node]
            node = np.where(low, self.left[node], self.right[node])
        return 1 / (1 + np.exp(-(self.start + self.value[node].sum(axis=1))))


def fit_trees(
    x: np.ndarray, y: np.ndarray, falling: tuple[int, ...] = (), trees: int = 60, depth: int = 3,
    rate: float = 0.2, bins: int = 48, min_rows: int = 20,
) -> TreeEnsemble:
    """Boost trees on rows ``x`` and labels ``y`` (0 or 1).

    ``falling`` names the columns on which the prediction may not rise.  A
    split that would break this is rejected, and both children keep their
    values on their side of the split's middle, so later splits can't break
    it either.  With a single class or no rows the result is a constant.
    """
    mean = float(np.clip(y.mean() if len(y) else 1.0, 1e-6, 1 - 1e-6))
    start = float(np.log(mean / (1 - mean)))
    feature, threshold, left, right, value, roots = [], [], [], [], [], []

    def new_node() -> int:
        at = len(feature)
        feature.append(0), threshold.append(np.inf), left.append(at), right.append(at), value.append(0.0)
        return at

    if len(np.unique(y)) < 2:
        roots.append(new_node())
        trees = 0
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(x.shape[1])] if trees else []
    binned = np.stack([np.searchsorted(c, x[:, f], side="left") for f, c in enumerate(cuts)], axis=1) if trees else None
    score = np.full(len(y), start)
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        gradient, weight = y - p, np.maximum(p * (1 - p), 1e-6)
        root = new_node()
        roots.append(root)
        open_nodes = [(root, np.arange(len(y)), -np.inf, np.inf, 0)]
        while open_nodes:
            node, rows, low, high, level = open_nodes.pop()
            g, w = gradient[rows].sum(), weight[rows].sum()
            value[node] = float(np.clip(g / (w + 1), low, high))
            best = (1e-6, None)
            for f, cut in enumerate(cuts) if level < depth and len(rows) >= 2 * min_rows else ():
                if not len(cut):
                    continue
                b = binned[rows, f]
                gl = np.cumsum(np.bincount(b, gradient[rows], len(cut) + 1))[:-1]
                wl = np.cumsum(np.bincount(b, weight[rows], len(cut) + 1))[:-1]
                nl = np.cumsum(np.bincount(b, minlength=len(cut) + 1))[:-1]
                vl, vr = np.clip(gl / (wl + 1), low, high), np.clip((g - gl) / (w - wl + 1), low, high)
                gain = gl * gl / (wl + 1) + (g - gl) ** 2 / (w - wl + 1) - g * g / (w + 1)
                gain[(nl < min_rows) | (len(rows) - nl < min_rows)] = 0
                if f in falling:
                    gain[vl < vr] = 0
                at = int(np.argmax(gain))
                if gain[at] > best[0]:
                    best = (gain[at], (f, at, (vl[at] + vr[at]) / 2))
            if best[1] is None:
                score[rows] += rate * value[node]
                continue
            f, at, middle = best[1]
            feature[node], threshold[node] = f, float(cuts[f][at])
            left[node], right[node] = new_node(), new_node()
            is_low = binned[rows, f] <= at
            bound = f in falling
            open_nodes.append((left[node], rows[is_low], max(low, middle) if bound else low, high, level + 1))
            open_nodes.append((right[node], rows[~is_low], low, min(high, middle) if bound else high, level + 1))
    return TreeEnsemble(
        np.array(feature), np.array(threshold), np.array(left), np.array(right), rate * np.array(value),
        np.array(roots), depth, start,
    )


def train_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> TreeEnsemble:
    """Fit the quality trees on labelled documents.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``quality`` (1 good, 0 bad; null rows are left out).  The trees are fitted
    on at most ``max_rows`` labelled rows, those with the smallest hash of
    ``doc_id``; this bounds what reaches the driver.  Without labels every
    document counts as good.
    """
    chosen = (
        labels.select("doc_id", F.col("quality").cast("int").alias("quality"))
        .where("doc_id IS NOT NULL AND quality IN (0, 1)")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_rows)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most max_rows short rows

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = document_statistics(batch.column(0).to_pylist())[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), *(pa.array(x[:, i]) for i in range(len(FEATURES)))], ["quality", *FEATURES])

    table = rows.select("text", "quality").mapInArrow(
        measure, "quality int, " + ", ".join(f"{f} double" for f in FEATURES)).toPandas()
    table = table.sort_values(list(table.columns))  # the fit doesn't depend on the order in which rows arrive
    return fit_trees(
        table[list(FEATURES)].to_numpy(float), table["quality"].to_numpy(float), tuple(FEATURES.index(f) for f in FALLING))


def _verdicts(texts: list[str | None], model: TreeEnsemble, min_score: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    counts, x = document_statistics(texts)
    n, repeats = counts[:, 0], counts[:, 4]
    failed = (n < 20) | (100 * repeats > 30 * n)
    score = model.probability(x)
    return counts, failed, score, ~failed & (score >= min_score)


def quality_report(docs: DataFrame, model: TreeEnsemble, min_score: float = 0.5) -> DataFrame:
    """Counts, score and verdict of every document.

    Returns ``doc_id``, the ``COUNTS``, ``base_failed`` (under 20 words, or
    over 30% of the words in repeated eight-word windows), ``kept`` and
    ``score``.  A null text counts as empty and fails; repeated rows are each
    reported; other columns of ``docs`` are not read.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, failed, score, kept = _verdicts(batch.column(1).to_pylist(), model, min_score)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(counts[:, i]) for i in range(len(COUNTS))), pa.array(failed), pa.array(kept), pa.array(score)],
                ["doc_id", *COUNTS, "base_failed", "kept", "score"])

    columns = ", ".join(f"{c} long" for c in COUNTS)
    return spread(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))).mapInArrow(
        report, f"doc_id long, {columns}, base_failed boolean, kept boolean, score double")


def keep_good_documents(docs: DataFrame, model: TreeEnsemble, min_score: float = 0.5) -> DataFrame:
    """The documents that pass the base rules and the trees, with all their columns."""
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_verdicts(batch.column(at).to_pylist(), model, min_score)[3]))

    return spread(docs).mapInArrow(keep, docs.schema)
