"""The corpus pipeline over a small folder of tables."""

import os

import corpus_pipeline
from pyspark.sql import functions as F

from roundhouse.llm.jobs import table


def test_every_stage_decides_and_keeps_columns(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = table(spark, folder, "documents")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        after = docs.count()
        assert 0 < after < before, name
        before = after


def test_repeated_rows_and_rows_without_an_id_are_kept_once(spark):
    # Made-up texts: each is one long passage, some in several rows.
    words = lambda k: " ".join(f"w{k}x{i}" for i in range(150))
    rows = [(1, words(1)), (1, words(1)), (2, words(2)), (None, words(2)), (None, words(3)), (None, words(4)), (3, words(5)), (3, words(6))]
    docs = spark.createDataFrame([(i, t, "en", None, len(t)) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long").coalesce(1)
    once = sorted(set(rows) - {(None, words(2))}, key=str)
    found = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(((r["doc_id"], r["text"]) for r in found.collect()), key=str) == once
    found = corpus_pipeline.cut_repeats(spark, docs, "").collect()
    assert len(found) == len(rows)
    assert sorted(((r["doc_id"], r["text"]) for r in found if r["text"]), key=str) == once
    assert all(r["n_chars"] == len(r["text"]) for r in found)


def test_columns_called_like_the_stages_own_are_kept(spark):
    # Made-up texts: the second repeats the first and goes on.
    words = " ".join(f"w{i}" for i in range(150))
    names = ["row_number", "n_removed", "kept", "component_id", "row"]
    rows = [(1, words, "en", None, len(words), *names), (2, words + " and more" * 90, "en", None, 0, *names)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                 + ", ".join(f"{c} string" for c in names))
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.cut_repeats):
        found = stage(spark, docs, "").collect()
        assert len(found) == 2 and all(r.asDict().keys() == set(docs.columns) and list(r[5:]) == names for r in found)


def test_classifier_stages_decide_alike_with_and_without_an_id(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = table(spark, folder, "documents")
    texts = lambda df: sorted(r["text"] or "" for r in df.select("text").collect())
    for _, stage in corpus_pipeline.STAGES[:2]:
        kept = texts(stage(spark, docs, folder))
        more = docs.unionByName(docs.withColumn("doc_id", F.lit(None).cast("long")))
        assert texts(stage(spark, more, folder)) == sorted(2 * kept)


def test_run_packs_what_is_left(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() > 0
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 4096").count() == 0
