"""The document operators against brute force on small tables made up for the tests."""

import hashlib
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paneltide.llm import language_model, packing, pieces, quality, sharding, shingle_join, token_totals

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score string"


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdeilnorst") for _ in range(rng.randint(2, 8))) for _ in range(count)]


def texts() -> list[str | None]:
    """Invented texts: near copies, equal texts, a shared passage, odd spaces, and none at all."""
    base = [words(i, 60 + 40 * i) for i in range(8)]
    out = [" ".join(b) for b in base]
    for i, b in enumerate(base):
        near = list(b)
        near[3] = "changed"
        out.append(" ".join(near))
        out.append(" ".join(b[: len(b) // 2]))
    shared = words(99, 90)
    out += [" ".join(words(50, 40) + shared + words(51, 30)), " ".join(words(52, 20) + shared + words(53, 60))]
    return out + [out[0].upper(), out[0], None, "", "  \n\t ", "one two", "ONE  two", "é漢字👍  x\n\n y ", "a" * 3000, "ab. " * 3000, "end<|endoftext|>more <|endoftext|>"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 7 == 0 else "en", f"s{i % 3}", None, "clash") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def rows(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def shingles(text):
    w = (text or "").encode().lower().split()
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_similar_documents_equal_brute_force(docs, no_docs):
    sets = [shingles(t) for t in texts()]
    group = list(range(len(sets)))
    for _ in group:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = rows(shingle_join.similar_documents(docs))
    assert [got[i]["component_id"] for i in range(len(sets))] == group
    assert [got[i]["n_shingles"] for i in range(len(sets))] == [len(s) for s in sets]
    assert shingle_join.similar_documents(no_docs).count() == 0
    kept = shingle_join.one_of_each_group(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == set(group)


def test_one_row_of_a_group_stays_whatever_its_ids(spark):
    """Made-up rows: four copies whose ids repeat or are null, two rows without an id, and texts without words."""
    text = " ".join(words(7, 50))
    rows = [(1, text, "a"), (1, text, "b"), (None, text, "c"), (2, text + " end", "d"), (None, "other words", "e"), (None, None, "f"), (3, "", "g")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string")
    kept = shingle_join.one_of_each_group(docs)
    assert kept.columns == docs.columns
    found = sorted(r["row"] for r in kept.collect())
    assert found[0] in "ab" and found[1:] == ["e", "f", "g"]


def test_linked_sets_share_a_block_key():
    rng = np.random.default_rng(3)
    bound = shingle_join.SimilarityBound(80)
    for size in [1, 2, 4, 5, 9, 13, 31, 63, 64, 100, 500, 3000]:
        for _ in range(10):
            a = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
            gone = int(rng.integers(0, size // 9 + 1))
            b = np.unique(np.concatenate((a[gone:], rng.integers(0, 2**63, gone, dtype=np.uint64))))
            if 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b)):
                assert len(np.intersect1d(shingle_join.block_keys(a, bound), shingle_join.block_keys(b, bound)))


def test_piece_ids_equal_the_library(docs):
    sp = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    got = rows(pieces.encode_documents(docs))
    for i, text in enumerate(texts()):
        ids = sp.encode(text or "", add_bos=True, add_eos=True)
        assert got[i]["n_tokens"] == len(ids)
        assert got[i]["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert got[i]["decoded_sha256"] == hashlib.sha256(sp.decode(ids).encode()).hexdigest()


def test_piece_ids_of_random_texts():
    encoder = pieces.piece_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rng = random.Random(5)
    for _ in range(3000):
        text = "".join(rng.choice("aehinorst  TE▁\n01.,👍漢　\t") for _ in range(rng.randint(0, 40)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == encoder.library.encode(text), repr(text)


def test_packing_keeps_every_token(docs, no_docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = packing.pack_documents(docs, capacity=256).collect()
    sequences, documents = {}, {}
    for r in got:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        documents.setdefault(r["doc_id"], []).append(r)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
    for i, text in enumerate(texts()):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        parts = sorted(documents[i], key=lambda r: r["piece"])
        assert sum(r["length"] for r in parts) == len(ids) and all(r["length"] == 256 for r in parts[1:])
        for r in parts:
            assert r["ids_crc32"] == zlib.crc32(ids[r["start"] : r["start"] + r["length"]].tobytes())
    total = sum(r["length"] for r in got)
    assert len(sequences) <= math.ceil(total / 256) + 2
    assert packing.pack_documents(no_docs).count() == 0


def test_shards_have_equal_bytes_and_gapless_slots(docs, no_docs):
    dimensions = {"source": F.col("source"), "size": F.octet_length("text")}
    some = docs.where("length(text) < 2000 OR text IS NULL")
    many = some.crossJoin(some.sparkSession.range(40)).withColumn("doc_id", F.col("doc_id") * 40 + F.col("id"))
    got = sharding.shard_by_kd_tree(many, dimensions, shards=5).collect()
    sizes = Counter()
    slots: dict[int, list[int]] = {}
    for r in got:
        sizes[r["shard"]] += r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert len(got) == many.count() and set(sizes) == set(range(5))
    assert max(sizes.values()) - min(sizes.values()) <= 4 * max(r["size"] for r in got)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_by_kd_tree(no_docs, dimensions, shards=8).count() == 0


def test_shards_follow_whole_names_and_keep_copies_together(spark):
    """Made-up rows: names that differ only at their end, and texts with copies, one of them in a third of all rows."""
    rows = [(i, "hot" if i % 3 == 0 else f"text {i // 12}", f"source_{'ab'[i % 2]}", None) for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, empty string")
    by_source = sharding.shard_by_kd_tree(docs, {"source": F.col("source"), "empty": F.col("empty")}, shards=2).collect()
    assert {(r["shard"], r["doc_id"] % 2) for r in by_source} == {(0, 0), (1, 1)}
    shards, sizes = {}, Counter()
    for r in sharding.shard_by_kd_tree(docs, {"empty": F.col("empty")}, shards=4).collect():
        shards.setdefault(rows[r["doc_id"]][1], set()).add(r["shard"])
        sizes[r["shard"]] += r["size"]
    assert sum(len(s) > 1 for s in shards.values()) <= 4 and max(sizes.values()) < 1.1 * min(sizes.values())


def test_language_model_counts_and_gain(docs, no_docs):
    got = rows(language_model.interpolated_scores(docs, F.col("doc_id") % 3 == 1))
    tokens = [[*(t or "").encode().lower().split(), None] for t in texts()]
    seen = Counter(t for i, x in enumerate(tokens) if i % 3 != 1 for t in x)
    total = sum(seen.values())
    for i, x in enumerate(tokens):
        base = sum(math.log10((seen[t] + 0.5) / (total + 0.5 * (len(seen) + 1))) for t in x)
        assert got[i]["base_score"] == pytest.approx(base) and got[i]["train_tokens"] == total
        assert (got[i]["n_tokens"], got[i]["n_known"]) == (len(x), sum(seen[t] > 0 for t in x))
    held = [r for r in got.values() if r["held_out"]]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)
    assert language_model.interpolated_scores(no_docs, F.lit(False)).count() == 0


def test_held_out_texts_leave_the_language_model_alone(docs):
    held = F.col("doc_id") % 3 == 1
    other = docs.withColumn("text", F.when(held & (F.col("doc_id") > 1), F.lit("one two one two")).otherwise(F.col("text")))
    before, after = (rows(language_model.interpolated_scores(d, held)) for d in (docs, other))
    same = [i for i in before if i % 3 != 1 or i == 1]
    assert [after[i]["score"] for i in same] == pytest.approx([before[i]["score"] for i in same], rel=1e-12)


def test_quality_counts(docs, no_docs, spark):
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 0)], "doc_id long, quality int")
    model = quality.train_quality_model(docs, labels)
    got = rows(quality.quality_report(docs, model))
    for i, text in enumerate(texts()):
        w = (text or "").encode().split()
        windows = Counter(tuple(w[k : k + 8]) for k in range(len(w) - 7))
        repeated = {k + j for k in range(len(w) - 7) if windows[tuple(w[k : k + 8])] > 1 for j in range(8)}
        assert (got[i]["n_words"], got[i]["n_repeat_words"]) == (len(w), len(repeated))
        assert got[i]["word_chars"] == sum(len(x.decode()) for x in w)
        assert got[i]["kept"] == (not (len(w) < 20 or 100 * len(repeated) > 30 * len(w)))
    assert quality.keep_good_documents(docs, model).columns == docs.columns
    assert quality.quality_report(no_docs, model).count() == 0


def test_trees_learn_and_keep_their_direction():
    rng = np.random.default_rng(1)
    x = rng.uniform(size=(4000, 3))
    y = (x[:, 0] + 0.3 * np.sin(9 * x[:, 1]) < 0.6).astype(float)
    model = quality.fit_trees(x[:3000], y[:3000], falling=(0,))
    assert ((model.probability(x[3000:]) > 0.5) == y[3000:]).mean() > 0.93
    line = np.tile(rng.uniform(size=3), (200, 1))
    line[:, 0] = np.linspace(0, 1, 200)
    assert (np.diff(model.probability(line)) <= 1e-12).all()


def test_token_totals_follow_changes(docs, spark, tmp_path):
    totals = token_totals.TokenTotals(spark, str(tmp_path / "totals"))
    counted = token_totals.count_tokens(docs, "v1")
    for _ in range(2):  # a repeated commit counts once
        totals.commit(0, inserted=counted)
    first = counted.where("doc_id = 1")
    totals.commit(1, deleted=first, revised=counted.where("doc_id = 2").selectExpr("source", "lang", "tokenizer", "tokens AS old_tokens", "tokens + 5 AS tokens"))
    sums = totals.totals().agg(F.sum("documents"), F.sum("tokens")).first()
    whole = counted.agg(F.count("*"), F.sum("tokens")).first()
    assert tuple(sums) == (whole[0] - 1, whole[1] - first.first()["tokens"] + 5)
    broken = counted.withColumn("tokens", F.when(F.col("doc_id") == 3, F.raise_error(F.lit("lost"))).otherwise(F.col("tokens")).cast("long"))
    with pytest.raises(Exception, match="lost"):
        totals.commit(0, inserted=broken)
    assert tuple(totals.totals().agg(F.sum("documents"), F.sum("tokens")).first()) == tuple(sums)


def test_no_totals_before_the_first_commit(spark, tmp_path):
    totals = token_totals.TokenTotals(spark, str(tmp_path / "none"))
    assert totals.totals().count() == 0 and totals.totals().columns == [*token_totals.GROUP, "documents", "tokens"]
