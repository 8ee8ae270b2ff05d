"""Topics as record frames.

A record frame has the columns of Spark's Kafka source: ``key, value, topic,
partition, offset, timestamp``.  Offline, a topic is a parquet table of
records; live, the same code reads ``format("kafka")``.  A record is
identified by ``(topic, partition, offset)``; a row read twice is one record.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roundhouse.schemas import RECORD_COLUMNS, RECORD_ID, RECORD_SCHEMA
from roundhouse.session import written


# Setting: the number of partitions to deal scanned records out to.
SCAN_PARTITIONS = "spark.roundhouse.scanPartitions"


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a topic stored as parquet records (all offsets, i.e. from earliest).

    Decoding JSON is the costly step, and a table in one parquet row group is read
    by one task.  Where that is so, set ``spark.roundhouse.scanPartitions`` to deal
    the records out to more; unset, they stay where they are read.
    """
    df = spark.read.schema(RECORD_SCHEMA).parquet(path).select(*RECORD_COLUMNS)
    partitions = spark.conf.get(SCAN_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df


def read_records_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                        glob: str | None = None) -> DataFrame:
    """Streaming read of a topic stored as parquet record files.

    ``path`` is a folder of record files (new files are new offsets) or a single
    parquet file, which is read as the only file of its folder.
    """
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if glob is None and not is_folder(spark, path):
        path, glob = os.path.dirname(path.rstrip("/")), os.path.basename(path.rstrip("/"))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(path)


def read_topic(spark: SparkSession, servers: str, topic: str, start: str = "earliest",
               streaming: bool = True, **options: str) -> DataFrame:
    """Read a Kafka topic as a record frame (needs the Kafka connector on the classpath).

    Starting from the earliest offset also replays the whole topic.
    """
    if streaming:
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", servers)
                  .option("subscribe", topic)
                  .option("startingOffsets", start))
    else:
        reader = (spark.read.format("kafka")
                  .option("kafka.bootstrap.servers", servers)
                  .option("subscribe", topic)
                  .option("startingOffsets", start)
                  .option("endingOffsets", "latest"))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(*RECORD_COLUMNS)


def read_topics(records: DataFrame, topics: list[str]) -> DataFrame:
    """Records of the listed topics only, each tagged by its ``topic`` column, each record once.

    Over Kafka this is ``subscribe="a,b"``; over stored records, a filter that
    parquet pushes down to the scan.
    """
    return distinct_payloads(records.filter(F.col("topic").isin(list(topics))))


def record_stream(spark: SparkSession, source: str | DataFrame, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of records: ``source`` itself (e.g. from :func:`read_topic`), or its folder read as one."""
    return source if isinstance(source, DataFrame) else read_records_stream(spark, source, max_files_per_trigger)


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record ``(topic, partition, offset)``; copies of a row collapse.

    Rows that share the record id are whole copies, so after projecting to
    the columns a job needs (always including the record id) a plain
    ``distinct`` removes them: a hash aggregate that dedupes map-side before
    the shuffle and carries only the narrow projected rows.
    """
    missing = [c for c in RECORD_ID if c not in records.columns]
    if missing:
        raise ValueError(f"distinct_records needs the record id columns, missing {missing}")
    return records.distinct()


def distinct_payloads(records: DataFrame) -> DataFrame:
    """As :func:`distinct_records` for whole records, without a shuffle of all their payloads.

    Ids that come more than once are found on the id columns alone and written, so
    that Spark knows their size and broadcasts them where they are few.  Only
    payloads of those ids are then moved.
    """
    repeated = written(records.groupBy(*RECORD_ID).count().where("count > 1").select(
        *[F.col(c).alias(f"_{c}") for c in RECORD_ID]), "repeated-records")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in RECORD_ID]
    return records.join(repeated, same, "left_anti").unionByName(
        records.join(repeated, same, "left_semi").dropDuplicates(RECORD_ID))


def is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()
