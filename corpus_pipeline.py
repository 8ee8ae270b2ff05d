"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the one before has kept and decides on all
of them, row by row: a document without an id is judged like any other.  ``run``
writes each stage's result to the shared work folder and reads it again, so a
lost executor never costs an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roundhouse.llm import packing, quality, simhash, suffixes, toxicity
from roundhouse.llm.jobs import default_tokenizer, table
from roundhouse.llm.work import numbered, written


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose quality score is at least 0.3."""
    statistics = written(quality.text_statistics(docs, with_row=True), "text-statistics")
    model = quality.train(statistics, table(spark, data_dir, "labels"))
    return statistics.where(model.score() >= 0.3).select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below their language's threshold."""
    model = toxicity.train(docs, table(spark, data_dir, "labels"))
    return toxicity.score_documents(docs, model, with_row=True).where("not toxic").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    Of equal rows one is kept.  A document without an id is kept only where none
    of its group has one.
    """
    own = [f"own_{c}" for c in docs.columns]  # so that no column is called like the row number
    rows = numbered(docs.toDF(*own), "own_doc_id", "own_text")
    groups = simhash.near_duplicate_groups(rows, "row_number", "own_text", shingle_words=3, max_bits=2)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("row_number"))
    return rows.join(kept, "row_number", "left_semi").select(own).toDF(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents without passages of 400 bytes or more that occur earlier.

    Bytes of a character that a cut has split go too.  Texts that lose nothing
    stay as they are, null included.
    """
    found = suffixes.remove_repeats(docs, 400, keep_first=True, as_text=True, with_row=True)
    changed = {"text": F.col("kept"), "n_chars": F.when(F.col("n_removed") > 0, F.length("kept").cast("long")).otherwise(
        F.col("row").getField("n_chars"))}
    return found.select(*[changed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 4,096 tokens."""
    return packing.pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality classifier", keep_good),
    ("toxicity", drop_toxic),
    ("SimHash near-dedup", drop_near_duplicates),
    ("suffix-array dedup", cut_repeats),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir), name.lower().replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
