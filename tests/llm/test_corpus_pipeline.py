"""The corpus pipeline on small made-up tables: its stages' decisions take effect, and odd rows pass through."""

from __future__ import annotations

import random

import corpus_pipeline
from paneltide.session import scratch_path

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def made_tables(spark, rows: list[tuple]) -> str:
    """Write ``documents`` and ``labels`` and return their folder."""
    folder = scratch_path(spark, "corpus")
    spark.createDataFrame([(i, t, None, "s", len(t or "")) for i, t in rows], DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1) for i, _ in rows if i], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_take_effect(spark):
    draw = random.Random(9)
    prose = lambda n: " ".join("".join(draw.choices("aeinorst", k=draw.randint(3, 9))) for _ in range(n))
    own, passage, copied = [prose(150) for _ in range(6)], prose(80), prose(120)
    rows = [*enumerate(own), (10, copied), (11, copied), (11, copied), (None, copied + " more"), (12, own[0] + " " + passage + " " + prose(90)),
            (13, prose(70) + " " + passage), (14, "too short"), (15, None), (16, ""), (17, "again and " * 60)]
    data_dir = made_tables(spark, rows)
    docs, kept = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, data_dir)
        assert docs.columns == [c.split()[0] for c in DOCUMENTS.split(", ")], name
        kept.append({r["doc_id"]: r["text"] for r in docs.collect()})
        if name == "near copies":
            assert sum((r["text"] or "").startswith(copied) for r in docs.collect()) == 1
    assert not {14, 15, 16, 17} & set(kept[0])
    texts = " ".join(kept[2].values())
    assert texts.count(passage) == 1 and all(text in texts for text in own[1:])
    packed = corpus_pipeline.run(spark, data_dir).collect()
    assert {r["doc_id"] for r in packed} == set(kept[2])


def test_empty_tables_give_no_rows(spark):
    assert corpus_pipeline.run(spark, made_tables(spark, [])).count() == 0
