"""Archive of a topic by day, kept up by a stream.

Records lie in ``topic=<name>/day=<day>/batch=<n>``, all columns unchanged.  A batch
that is tried again replaces its own folders, and records that an earlier batch has
archived are left out, so every record is there once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roundhouse.schemas import RECORD_COLUMNS, RECORD_ID, RECORD_SCHEMA
from roundhouse.session import set_job_conf
from roundhouse.sources.topics import distinct_payloads, is_folder, record_stream

_FOLDERS = [T.StructField("day", T.DateType()), T.StructField("batch", T.LongType())]


def _archived(spark: SparkSession, archive_dir: str) -> DataFrame:
    return spark.read.schema(T.StructType([*RECORD_SCHEMA, *_FOLDERS])).parquet(archive_dir)


def read_archive(spark: SparkSession, archive_dir: str, first_day: str | None = None, last_day: str | None = None) -> DataFrame:
    """Archived records of the days from ``first_day`` to ``last_day``, ready to be replayed."""
    rows = _archived(spark, archive_dir)
    for day, inside in ((first_day, F.col("day") >= first_day), (last_day, F.col("day") <= last_day)):
        rows = rows if day is None else rows.where(inside)
    return rows.select(*RECORD_COLUMNS)


def archive_contents(spark: SparkSession, archive_dir: str) -> DataFrame:
    """What the archive holds per topic, day and partition."""
    return _archived(spark, archive_dir).groupBy("topic", "day", "partition").agg(
        F.count(F.lit(1)).alias("records"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).cast("long").alias("value_bytes"))


def run_archive(spark: SparkSession, source: str | DataFrame, archive_dir: str, checkpoint_dir: str,
                max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start (or resume) the archive stream."""
    set_job_conf(spark)

    def add(batch: DataFrame, batch_id: int) -> None:
        rows = distinct_payloads(batch.select(*RECORD_COLUMNS)).withColumn("day", F.to_date("timestamp"))
        if is_folder(spark, archive_dir):
            days = [r["day"] for r in batch.select(F.to_date("timestamp").alias("day")).distinct().collect()]
            known = _archived(spark, archive_dir).where(F.col("day").isin(days) & (F.col("batch") != batch_id))
            rows = rows.join(known.select(*RECORD_ID), RECORD_ID, "left_anti")
        (rows.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("topic", "day", "batch").parquet(archive_dir))

    writer = record_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(add).option(
        "checkpointLocation", checkpoint_dir)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()
