"""The operators applied to whole tables of a folder.

Each job takes a session and a folder of Parquet tables and returns one row per
document, vector, conversation or piece.  ``tokenizer`` is the path of a
tokenizer file; without it, ``word_bpe_49k.json`` in the folder that the
environment variable ``TOKENIZER_DIR`` names is used.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    bpe, chat, embeddings, language_model, order_minhash, packing, quality, ranked_search, simhash, spelling, suffixes,
    token_counts, toxicity)
from .work import written


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to a fold by the CRC-32 of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings at a cosine of 0.95 or more; each group keeps its smallest id."""
    found = embeddings.near_duplicate_vectors(table(spark, data_dir, "embeddings"), 0.95)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def encode_and_decode(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the decoded text."""
    found = bpe.encode_documents(table(spark, data_dir, "documents"), tokenizer or default_tokenizer())
    return found.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprints of all documents and their groups within two bits."""
    return simhash.near_duplicate_groups(table(spark, data_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents by rules learnt from four of five folds."""
    statistics = written(quality.text_statistics(table(spark, data_dir, "documents")), "text-statistics")
    held = in_fold(5, 0)
    model = quality.train(statistics, table(spark, data_dir, "labels").where(~held))
    return statistics.select("doc_id", held.alias("held_out"), model.score().alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))


def suffix_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every byte in a 400-byte string that also starts elsewhere, all copies alike."""
    found = suffixes.remove_repeats(table(spark, data_dir, "documents"), 400, keep_first=False)
    return found.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents by a network trained on three of four folds."""
    docs, held = table(spark, data_dir, "documents"), in_fold(4, 2)
    model = toxicity.train(docs, table(spark, data_dir, "labels").where(~held))
    return toxicity.score_documents(docs, model).select(
        "doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"),
        F.col("toxic").alias("over_language_threshold"))


def pack_sequences(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens."""
    return packing.pack_documents(table(spark, data_dir, "documents"), tokenizer or default_tokenizer())


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of all documents under a model of nine of ten folds."""
    docs, held = table(spark, data_dir, "documents"), in_fold(10, 0)
    scored = language_model.score_texts(docs, docs.where(~held))
    return scored.select("doc_id", held.alias("held_out"), *[c for c in scored.columns if c != "doc_id"])


def formatted_conversations(rows: DataFrame) -> DataFrame:
    """Format conversation rows and read turns and loss text back from the output."""
    found = chat.format_records(chat.conversation_records(rows), "conv_id")
    return chat.read_back(found).withColumnRenamed("id", "conv_id")


def edit_likeness(texts: DataFrame) -> DataFrame:
    """Fingerprints of ``text`` and ``edited``, and how alike ``text`` is to ``edited`` and ``next_text``."""
    made = texts.select(
        "doc_id", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        *[order_minhash.order_minhash(F.col(c)).alias(a) for c, a in (("text", "a"), ("edited", "b"), ("next_text", "c"))])
    return made.select("doc_id", "n_chars", "edited_sha256", order_minhash.fingerprint_text(F.col("a")).alias("fingerprint"),
                       order_minhash.fingerprint_text(F.col("b")).alias("edited_fingerprint"),
                       order_minhash.likeness(F.col("a"), F.col("b")).alias("near_edited"),
                       order_minhash.likeness(F.col("a"), F.col("c")).alias("near_next"))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Words of six letters or more that occur five times, with the form each is a variant of."""
    return spelling.spelling_variants(docs, least_length=6, least_count=5, ratio=5)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer: str | None = None,
                          limit: int = 2048) -> DataFrame:
    """Bytes and tokens of all documents, and which have more tokens than ``limit``."""
    found = token_counts.count_tokens(table(spark, data_dir, "documents"), tokenizer or default_tokenizer())
    return found.withColumn("over_limit", F.col("n_tokens") > limit)


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked_search.ranked_search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), 20)
