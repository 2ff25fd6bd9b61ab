"""The corpus pipeline and its stages, on documents made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from busflow.session import run_dir

WORDS = [a + b for a in "ba ce di fo gu ha je ki lo mu".split() for b in "ran sel tin vok zur".split()]


def _corpus(spark):
    rnd = random.Random(1)
    half = {"aa": WORDS[:25], "bb": WORDS[25:]}
    rows = [(i, " ".join(rnd.choices(half[lang], k=80)), lang, "s" if i % 3 else None, 7) for i, lang in enumerate(["aa", "bb"] * 60)]
    passage = " ".join(rnd.choices(half["aa"], k=30))
    rows += [(200, rows[0][1] + " " + WORDS[1], "aa", "s", 7), (201, rows[2][1], "aa", "s", 7), rows[4], rows[4],  # copies of 0, 2 and 4
             (202, rows[6][1][:200] + " " + passage + " " + rows[8][1][:200], "aa", "s", 7),
             (203, None, "aa", "s", 7), (204, "", None, "s", 7), (205, "12 !", "aa", "s", None), (None, rows[1][1], "bb", None, 7)]
    folder = run_dir(spark, "test-corpus")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, shard int").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_keep_clean_documents_and_drop_the_rest(spark):
    folder = _corpus(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    known = stages["language identification"](spark, docs, folder)
    assert known.columns == docs.columns
    left = [r.doc_id for r in known.collect()]
    assert not {203, 204, 205} & set(left) and len(left) >= docs.count() - 6
    single = stages["near-duplicate removal"](spark, docs, folder)
    texts = [r.text for r in single.collect()]
    assert single.columns == docs.columns and len(texts) == docs.count() - 5  # of 0, 2 and 4 and of the null id's text one stays
    clean = stages["benchmark decontamination"](spark, docs, folder)
    assert clean.columns == docs.columns and {r.doc_id for r in docs.subtract(clean).collect()} == {202}
    sharded = stages["sharding"](spark, docs, folder)
    assert sharded.columns == ["doc_id", "text", "lang", "source", "shard", "slot"] and sharded.count() == docs.count()


def test_pipeline_runs_from_end_to_end(spark):
    folder = _corpus(spark)
    out = corpus_pipeline.run(spark, folder)
    rows = out.collect()
    assert len({r.doc_id for r in rows}) > 50 and not {202, 203, 204, 205} & {r.doc_id for r in rows}
    assert {r.shard for r in rows} == set(range(8))
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows))) for s in range(8))
