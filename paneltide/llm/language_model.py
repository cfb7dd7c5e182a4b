"""Language-model scores by deleted interpolation.

The model mixes maximum-likelihood estimates of word pairs and single words
with a uniform one.  The mixture weights depend on how often the word before
was seen.  Expectation-maximisation learns them on a part of the training
documents, the tuning documents, with counts of the other training documents.
The scores then use the counts of all training documents, and held-out texts
have no influence on the model.

Documents are read once and kept as blocks of word numbers.  Each block asks
for the corpus counts of its distinct words and word pairs; the questions are
dealt by hash over the cluster, where the training counts are summed, and the
answers go back to the blocks.  A frequent word is one entry in each block, so
no task gets more than a share of the questions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paneltide.llm.storage import spread, stored
from paneltide.llm.words import hash_words, mix, split_lower

#: Stands for the end of a text, and before its first word for the beginning.
END = np.uint64(0x5EED0FE0D0C0FFEE)
#: Tokens that a block holds, and entries that one task counts at once; both bound a task's memory.
BLOCK_TOKENS = 600_000
SHARD_ENTRIES = 1_000_000
#: Steps for each doubling in the table of held-out likelihoods.
STEPS = 4
#: One in so many training texts, by hash, is a tuning document; copies of a text fall on the same side.
TUNING_SHARE = 5
NEVER = -1000


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers with their first bytes together, then the second ones and so on, so that unused high bytes compress away."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes()


def _unpack(data: bytes, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).reshape(-1)


def _pack_sorted(values: np.ndarray) -> bytes:
    """Rising hashes as the steps between them, whose high bytes are unused."""
    return _pack(np.diff(values, prepend=np.uint64(0)))


def _unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(_unpack(data, "<u8"), dtype=np.uint64)


def _token_blocks(docs: DataFrame, held_out: Column) -> DataFrame:
    """Blocks of documents as numbers into a list of the block's distinct word hashes."""

    def block(held: bool, tuning: bool, ids: list, parts: list[np.ndarray]) -> dict:
        vocabulary, tokens = np.unique(np.concatenate(parts), return_inverse=True)
        return {"held_out": held, "tuning": tuning, "doc_ids": ids, "ends": np.cumsum([len(p) for p in parts]).tolist(),
                "vocabulary": _pack_sorted(vocabulary), "tokens": _pack(tokens.astype("<u4"))}

    schema = pa.schema([("held_out", pa.bool_()), ("tuning", pa.bool_()), ("doc_ids", pa.list_(pa.int64())),
                        ("ends", pa.list_(pa.int64())), ("vocabulary", pa.binary()), ("tokens", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [(False, False), (False, True), (True, False)]
        waiting: dict[tuple[bool, bool], tuple[list, list]] = {kind: ([], []) for kind in kinds}
        sizes = dict.fromkeys(kinds, 0)
        for batch in batches:
            for doc_id, text, *flags in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                kind = tuple(flags)
                hashes = np.append(hash_words(split_lower(text.as_py())), END)
                waiting[kind][0].append(doc_id)
                waiting[kind][1].append(hashes)
                sizes[kind] += len(hashes)
                if sizes[kind] >= BLOCK_TOKENS:
                    yield pa.RecordBatch.from_pylist([block(*kind, *waiting[kind])], schema)
                    waiting[kind], sizes[kind] = ([], []), 0
        for kind, (ids, parts) in waiting.items():
            if ids:
                yield pa.RecordBatch.from_pylist([block(*kind, ids, parts)], schema)

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"))
    texts = texts.withColumn("tuning", ~F.col("held_out") & (F.pmod(F.xxhash64("text"), F.lit(TUNING_SHARE)) == 0))
    blocks = spread(texts).mapInArrow(read, "held_out boolean, tuning boolean, doc_ids array<long>, ends array<long>, vocabulary binary, tokens binary")
    return stored(blocks.withColumn("block", F.monotonically_increasing_id()), "token-blocks")


class BlockPairs:
    """The words and the distinct word pairs of a block, in the order of their hashes."""

    def __init__(self, ends: np.ndarray, vocabulary: bytes, tokens: bytes):
        self.words = _unpack_sorted(vocabulary)
        self.tokens = _unpack(tokens, "<u4").astype(np.int64)
        self.ends = np.asarray(ends, np.int64)
        before = np.empty_like(self.tokens)
        before[1:] = self.tokens[:-1]
        before[0] = np.searchsorted(self.words, END)  # later texts follow the end of the one before
        pairs, self.pair_of, self.pair_counts = np.unique(
            before * len(self.words) + self.tokens, return_inverse=True, return_counts=True)
        self.context, self.word = pairs // len(self.words), pairs % len(self.words)
        hashes = mix(self.words[self.context] * np.uint64(0xC2B2AE3D27D4EB4F) + self.words[self.word])
        self.order = np.argsort(hashes)
        self.pairs = hashes[self.order]


def _sum_by_hash(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry the sums of the columns of ``counts`` over equal hashes, and the sums themselves."""
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    first = np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1]))) if len(ranked) else np.empty(0, np.int64)
    sums = np.add.reduceat(counts[order], first) if len(first) else np.empty((0, counts.shape[1]), np.int64)
    out = np.empty(counts.shape, np.int64)
    out[order] = np.repeat(sums, np.diff(np.append(first, len(hashes))), axis=0)
    return out, sums


def _corpus_counts(blocks: DataFrame) -> DataFrame:
    """Answer every block with the training counts of its words and pairs, in parts by hash range.

    Tuning blocks also get the counts without tuning documents (``rest_``).
    The rows with block -1 hold the training tokens and distinct words of a
    part, with and without tuning documents.
    """
    entries = blocks.agg(F.sum(F.octet_length("tokens") / 4)).first()[0] or 0
    shards = int(entries // SHARD_ENTRIES) + 1
    edges = np.array([(k << 64) // shards for k in range(1, shards)], np.uint64)
    asked = "shard int, block long, tuning boolean, words binary, word_counts binary, pairs binary, pair_counts binary"

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = BlockPairs(row["ends"], row["vocabulary"], row["tokens"])
                seen = np.uint32(0 if row["held_out"] else 1)
                counts = (np.bincount(block.tokens, minlength=len(block.words)).astype("<u4") * seen, block.pair_counts[block.order].astype("<u4") * seen)
                parts = [np.array([0, *np.searchsorted(h, edges), len(h)]) for h in (block.words, block.pairs)]
                # Only shards that the block asks get a row, so there are never more rows than words and pairs.
                asked_shards = np.flatnonzero((np.diff(parts[0]) > 0) | (np.diff(parts[1]) > 0))
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array(asked_shards, pa.int32()), "block": pa.array([row["block"]] * len(asked_shards), pa.int64()),
                    "tuning": pa.array([row["tuning"]] * len(asked_shards)),
                    **{name: pa.array([pack(values[cut[i] : cut[i + 1]]) for i in asked_shards], pa.binary())
                       for name, pack, values, cut in (
                           ("words", _pack_sorted, block.words, parts[0]), ("word_counts", _pack, counts[0], parts[0]),
                           ("pairs", _pack_sorted, block.pairs, parts[1]), ("pair_counts", _pack, counts[1], parts[1]))}})

    def answer(table: pa.Table) -> pa.Table:
        rows = {name: table.column(name).to_pylist() for name in table.column_names}
        answers, total, distinct = {}, [0, 0], [0, 0]
        for name, counted in (("words", "word_counts"), ("pairs", "pair_counts")):
            hashes = np.concatenate([_unpack_sorted(h) for h in rows[name]])
            counts = np.concatenate([_unpack(c, "<u4") for c in rows[counted]]).astype(np.int64)
            ends = np.cumsum([0, *(len(h) // 8 for h in rows[name])])
            rest = counts * ~np.repeat(np.array(rows["tuning"], bool), np.diff(ends))
            each, sums = _sum_by_hash(hashes, np.stack([counts, rest], axis=1))
            if name == "words":
                total, distinct = sums.sum(axis=0).tolist(), np.count_nonzero(sums, axis=0).tolist()
            parts = list(zip(ends, ends[1:], rows["tuning"]))
            answers[name] = [_pack(each[a:b, 0].astype("<u4")) for a, b, _ in parts] + [b""]
            answers[f"rest_{name}"] = [_pack(each[a:b, 1].astype("<u4")) if tuning else b"" for a, b, tuning in parts] + [b""]
        n = len(rows["block"])
        sizes = {"total": total[0], "distinct_words": distinct[0], "rest_total": total[1], "rest_distinct_words": distinct[1]}
        return pa.table({
            "shard": pa.array([*rows["shard"], rows["shard"][0]], pa.int32()), "block": pa.array([*rows["block"], -1], pa.int64()),
            **{name: pa.array(answers[name], pa.binary()) for name in ("words", "pairs", "rest_words", "rest_pairs")},
            **{name: pa.array([0] * n + [size], pa.int64()) for name, size in sizes.items()}})

    answers = blocks.select("block", "held_out", "tuning", "ends", "vocabulary", "tokens").mapInArrow(ask, asked).groupBy("shard").applyInArrow(
        answer, "shard int, block long, words binary, pairs binary, rest_words binary, rest_pairs binary, "
        "total long, distinct_words long, rest_total long, rest_distinct_words long")
    return stored(answers, "corpus-counts")


class Likelihoods:
    """The three estimates of each distinct pair of a block, and the bucket of its context's frequency."""

    def __init__(self, row: dict, answers: pa.Table, total: int, distinct: int):
        self.block = block = BlockPairs(row["ends"], row["vocabulary"], row["tokens"])
        answers = answers.sort_by("shard")
        self.words = np.concatenate([_unpack(c, "<u4") for c in answers.column("words").to_pylist()]).astype(np.float64)
        pairs = np.empty(len(block.order))
        pairs[block.order] = np.concatenate([_unpack(c, "<u4") for c in answers.column("pairs").to_pylist()])
        context = self.words[block.context]
        self.pair = pairs / np.maximum(context, 1)
        self.word = self.words[block.word] / max(total, 1)
        self.uniform = 1 / (distinct + 1)
        self.bucket = np.where(context > 0, 1 + np.log2(np.maximum(context, 1)).astype(np.int64), 0)


def learn_weights(table: pd.DataFrame, passes: int = 50) -> np.ndarray:
    """Mixture weights by bucket (pair, word, uniform) from the tokens of tuning documents.

    ``table`` has ``bucket``, ``count`` and the steps by which the pair's and
    the word's likelihood exceed the uniform one.  Buckets without such
    tokens get the weights of the nearest lower bucket.
    """
    weights = np.tile([0.0, 0.9, 0.1], (65, 1))
    for bucket in range(65):
        rows = table[table["bucket"] == bucket]
        if not len(rows):
            weights[bucket] = weights[max(bucket - 1, 0)]
            continue
        ratio = np.stack([
            np.where(rows[c] == NEVER, 0.0, 2.0 ** (rows[c] / STEPS)) for c in ("pair_step", "word_step")] + [np.ones(len(rows))], axis=1)
        count, w = rows["count"].to_numpy(float), np.array([0.4, 0.5, 0.1] if bucket else [0.0, 0.9, 0.1])
        for _ in range(passes):
            share = ratio * w
            share /= share.sum(axis=1, keepdims=True)
            w = (share * count[:, None]).sum(axis=0) + [0, 0, 1e-3]  # something is left for unseen words
            w /= w.sum()
        weights[bucket] = w
    return weights


def interpolated_scores(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every document with a model of those for which ``held_out`` is false.

    The others are its training documents.  Words are in lower case for A-Z; each text ends in an end token.  Returns
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability by single
    words, each count raised by a half) and ``score`` (by the mixture).  Null
    and empty texts have the end token alone.
    """
    blocks = _token_blocks(docs, held_out)
    counts = _corpus_counts(blocks)
    sizes = counts.where("block = -1").agg(*(F.sum(c) for c in ("total", "distinct_words", "rest_total", "rest_distinct_words"))).first()
    total, distinct, rest_total, rest_distinct = (size or 0 for size in sizes)
    answers = counts.where("block >= 0").select("block", "shard", "words", "pairs")
    rest = counts.where("block >= 0").select("block", "shard", F.col("rest_words").alias("words"), F.col("rest_pairs").alias("pairs"))

    def tally(rows: pa.Table, answers: pa.Table) -> pa.Table:
        p = Likelihoods(rows.to_pylist()[0], answers, rest_total, rest_distinct)
        step = lambda x: np.where(x > 0, np.rint(STEPS * np.log2(np.maximum(x, 1e-300) / p.uniform)), NEVER).astype(np.int64)
        found = pd.DataFrame({"bucket": p.bucket, "pair_step": step(p.pair), "word_step": step(p.word), "count": p.block.pair_counts})
        return pa.Table.from_pandas(found.groupby(["bucket", "pair_step", "word_step"], as_index=False).sum(), preserve_index=False)

    columns = ["block", "held_out", "doc_ids", "ends", "vocabulary", "tokens"]
    tuning = blocks.where("tuning").select(columns)
    tallied = (
        tuning.groupBy("block").cogroup(rest.join(tuning.select("block"), "block", "left_semi").groupBy("block"))
        .applyInArrow(tally, "bucket long, pair_step long, word_step long, count long")
        .groupBy("bucket", "pair_step", "word_step").agg(F.sum("count").alias("count")).toPandas()
    )
    weights = learn_weights(tallied.sort_values(list(tallied.columns)))

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        row = rows.to_pylist()[0]
        p = Likelihoods(row, answers, total, distinct)
        w = weights[p.bucket]
        mixed = np.log10(w[:, 0] * p.pair + w[:, 1] * p.word + w[:, 2] * p.uniform)[p.block.pair_of]
        base = np.log10((p.words + 0.5) / (total + 0.5 * (distinct + 1)))[p.block.tokens]
        known = (p.words > 0)[p.block.tokens].astype(np.int64)
        starts = np.concatenate(([0], p.block.ends[:-1]))
        n = len(starts)
        return pa.table({
            "doc_id": pa.array(row["doc_ids"], pa.int64()), "held_out": pa.array([row["held_out"]] * n),
            "n_tokens": np.diff(np.append(starts, p.block.ends[-1])), "n_known": np.add.reduceat(known, starts),
            "train_tokens": pa.array([total] * n, pa.int64()), "base_score": np.add.reduceat(base, starts), "score": np.add.reduceat(mixed, starts)})

    return blocks.select(columns).groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
