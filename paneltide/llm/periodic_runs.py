"""Periodic runs: stretches of words that repeat with a fixed period, and texts without the repeats.

A run repeats at least three times, so each of its words occurs at least three
times in it.  A word that occurs less often within its segment is in no run and
splits the segment there.  The parts are counted again until no word splits
them; most text is gone by then.  A lag scan finds the runs of the segments that
are left: windows of 1, 2, 4, ... words are numbered by content, and wherever
neighbouring windows occur again at the same distance, that lag is a period.
Each doubling looks only at windows whose halves occur again, so the work grows
with the text times the logarithm of its longest period.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paneltide.llm.storage import spread
from paneltide.llm.words import split_words

REPEATS = 3
MIN_WORDS = 24
#: Words that are searched at once; a longer text is searched alone.
BATCH_WORDS = 500_000

RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def frequent_segments(words: np.ndarray, segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split segments at words too rare for a run until none is left.

    ``words`` and ``segments`` number each position's word and segment; the
    positions of a segment are consecutive.  Returns the positions that are
    left and their new segments.  A segment without a rare word is final and
    isn't counted again.
    """
    at, done_at, done_segments, last = np.arange(len(words)), [], [], 0
    while len(at):
        # Segments are numbered anew: a gap in the positions or another segment starts one.
        breaks = np.concatenate(([True], (at[1:] != at[:-1] + 1) | (segments[1:] != segments[:-1])))
        segments = np.cumsum(breaks) - 1
        long = np.bincount(segments) >= MIN_WORDS
        at, segments = at[long[segments]], segments[long[segments]]
        if not len(at):
            break
        keys = segments * (int(words.max()) + 1) + words[at]
        _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
        rare = counts[which] < REPEATS
        open_segments = np.zeros(int(segments[-1]) + 1, bool)
        open_segments[segments[rare]] = True
        final = ~open_segments[segments]
        done_at.append(at[final])
        done_segments.append(segments[final] + last)
        last += int(segments[-1]) + 1
        at, segments = at[~final & ~rare], segments[~final & ~rare]
    if not done_at:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    at, segments = np.concatenate(done_at), np.concatenate(done_segments)
    order = np.argsort(at, kind="stable")
    return at[order], segments[order]


def scan_lags(words: np.ndarray, at: np.ndarray, segments: np.ndarray) -> np.ndarray:
    """The runs within segments, as rows of start, length and period.

    Windows of ``size`` words find the periods above ``size / 2`` up to
    ``size``: within a run such a window next occurs exactly one period later,
    and the first and last window of a stretch with this lag mark its ends.
    """
    numbers = np.full(len(words), -1)
    numbers[at] = np.unique(segments * (int(words.max()) + 1) + words[at], return_inverse=True)[1]
    runs, size = [], 1
    while len(at):
        order = np.argsort(numbers[at], kind="stable")
        place, ranked = at[order], numbers[at][order]
        again = ranked[1:] == ranked[:-1]
        lag = np.zeros(len(words), np.int64)
        lag[place[:-1][again]] = np.diff(place)[again]
        lag = lag[at]
        edge = np.concatenate(([True], (at[1:] != at[:-1] + 1) | (lag[1:] != lag[:-1])))
        first = np.flatnonzero(edge)
        count, period = np.diff(np.append(first, len(at))), lag[first]
        length = count - 1 + period + size
        found = (2 * period > size) & (period <= size) & (length >= np.maximum(MIN_WORDS, REPEATS * period))
        runs.append(np.stack([at[first], length, period], axis=1)[found])
        # A window of twice the size needs two halves that both occur again.
        repeated = np.zeros(len(words) + size, bool)
        repeated[place[1:][again]] = repeated[place[:-1][again]] = True
        at = at[repeated[at] & repeated[at + size]]
        longer = np.full(len(words), -1)
        longer[at] = np.unique(numbers[at] * (int(numbers.max(initial=0)) + 1) + numbers[at + size], return_inverse=True)[1]
        numbers, size = longer, 2 * size
    found = np.concatenate(runs) if runs else np.empty((0, 3), np.int64)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def find_runs(texts: list[list[bytes]]) -> list[np.ndarray]:
    """For each word list its runs, as rows of start, length and period, by start and period."""
    ids: defaultdict[bytes, int] = defaultdict()
    ids.default_factory = ids.__len__
    sizes = np.array([len(words) for words in texts], np.int64)
    numbers = np.fromiter((ids[word] for words in texts for word in words), np.int64, int(sizes.sum()))
    starts = np.cumsum(sizes) - sizes
    if not len(numbers):
        return [np.empty((0, 3), np.int64)] * len(texts)
    runs = scan_lags(numbers, *frequent_segments(numbers, np.repeat(np.arange(len(texts)), sizes)))
    text = np.searchsorted(starts, runs[:, 0], side="right") - 1
    runs[:, 0] -= starts[text]
    return np.split(runs, np.searchsorted(text, np.arange(1, len(texts)))) if texts else []


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by single spaces, without those that a run holds after its first period."""
    if len(runs):
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
    return b" ".join(words)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Every document's periodic runs and its text without their repeats.

    ``docs`` has ``doc_id`` and ``text``.  Returns ``doc_id``, ``n_words``,
    ``runs`` (``start``, ``length`` and ``period`` in words, by start, then
    period) and ``collapsed``.  A run is at least 24 words and three periods
    long; no neighbouring word extends it, and its period is its smallest.
    Null, empty and blank texts have no runs and collapse to the empty text.
    Each row gives one row, repeated ones too; other columns are not read.
    """

    def search(rows: list[tuple]) -> pa.RecordBatch:
        found = find_runs([words for _, words in rows])
        return pa.RecordBatch.from_arrays([
            pa.array([doc_id for doc_id, _ in rows], pa.int64()), pa.array([len(words) for _, words in rows], pa.int64()),
            pa.array([[{"start": s, "length": n, "period": q} for s, n, q in runs.tolist()] for runs in found], RUN_TYPE),
            pa.array([collapse(words, runs).decode("utf-8") for (_, words), runs in zip(rows, found)], pa.string())],
            ["doc_id", "n_words", "runs", "collapsed"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, size = [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = split_words(text.as_py())
                if rows and size + len(words) > BATCH_WORDS:
                    yield search(rows)
                    rows, size = [], 0
                rows.append((doc_id, words))
                size += len(words)
            if rows:
                yield search(rows)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return spread(texts).mapInArrow(
        read, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_report(found: DataFrame) -> DataFrame:
    """One line per document of ``periodic_runs``: its strongest run and digests of all runs and of the collapsed text.

    The strongest run has the greatest length per period, compared exactly;
    ties go to the smallest start, then period.
    """
    strongest = F.expr("""
        array_sort(runs, (a, b) -> CASE
            WHEN a.length * b.period > b.length * a.period THEN -1 WHEN a.length * b.period < b.length * a.period THEN 1
            WHEN a.start < b.start THEN -1 WHEN a.start > b.start THEN 1
            WHEN a.period < b.period THEN -1 WHEN a.period > b.period THEN 1 ELSE 0 END)""")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    best = F.col("best")
    return found.withColumn("best", F.get(strongest, F.lit(0))).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        best["start"].alias("start"), best["length"].alias("length"), best["period"].alias("period"),
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
