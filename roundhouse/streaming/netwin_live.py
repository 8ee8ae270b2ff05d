"""Running net-win totals as a stream, published as a changelog.

The totals are an update-mode aggregate: per-key state with no watermark
(late rounds always count).  Each micro-batch's changed totals are written
under ``<changelog>/batch_id=<n>``, or published to a topic; reducing either to
the latest total per key gives the table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roundhouse.functions.keys import player_game_key
from roundhouse.operators.decode import checked_rounds
from roundhouse.operators.encode import encode_scalar
from roundhouse.schemas import RECORD_ID
from roundhouse.session import set_job_conf
from roundhouse.sources.topics import record_stream


def keyed_stream(records: DataFrame, dedupe_records: bool = True) -> DataFrame:
    """Valid records of a stream re-keyed by player and game.

    ``dedupe_records`` drops repeated (topic, partition, offset) rows with
    state; a Kafka source never repeats an offset, so turn it off there to
    keep the state to the totals alone.
    """
    keyed = checked_rounds(records).filter(F.col("error").isNull()).select(
        *RECORD_ID, player_game_key().alias("player_game_key"),
        (F.col("net_win") - F.col("bet_amount")).alias("net_win"))
    if dedupe_records:
        keyed = keyed.dropDuplicates(RECORD_ID)
    return keyed


def run_netwin_live(spark: SparkSession, source: str | DataFrame, changelog_dir: str, checkpoint_dir: str,
                    max_files_per_trigger: int | None = None, dedupe_records: bool = True,
                    available_now: bool = True):
    """Start (or resume) the totals stream; with ``available_now`` wait until it drains."""

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").parquet(f"{changelog_dir}/batch_id={batch_id}"))

    return _run(spark, source, write_changes, checkpoint_dir, max_files_per_trigger, dedupe_records, available_now)


def run_netwin_topic(spark: SparkSession, source: str | DataFrame, publish: Callable[[DataFrame, int], None],
                     checkpoint_dir: str, max_files_per_trigger: int | None = None, available_now: bool = True):
    """As :func:`run_netwin_live` from topic to topic: every record counts and changed totals go to ``publish``.

    A broker never repeats an offset, so the only state is one total per key.
    ``publish`` takes a batch's ``key, value`` text, the value being a bare number,
    and its number: :func:`roundhouse.sinks.topic.publish_batch` for a topic folder,
    :func:`roundhouse.sinks.topic.write_kafka` for a broker, where a batch that is
    tried again sets the same totals again.
    """

    def publish_totals(batch: DataFrame, batch_id: int) -> None:
        publish(encode_scalar(batch, "player_game_key", "net_win"), batch_id)

    return _run(spark, source, publish_totals, checkpoint_dir, max_files_per_trigger, False, available_now)


def _run(spark: SparkSession, source: str | DataFrame, write: Callable[[DataFrame, int], None], checkpoint_dir: str,
         max_files_per_trigger: int | None, dedupe_records: bool, available_now: bool):
    set_job_conf(spark)
    records = record_stream(spark, source, max_files_per_trigger)
    totals = keyed_stream(records, dedupe_records).groupBy("player_game_key").agg(F.sum("net_win").alias("net_win"))
    writer = totals.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def compact_changelog(spark: SparkSession, changelog_dir: str, key: str = "player_game_key",
                      value: str = "net_win") -> DataFrame:
    """Latest value per key across the changelog (later batch wins)."""
    log = spark.read.parquet(changelog_dir)
    last = F.max(F.struct("batch_id", value)).alias("w")
    return log.groupBy(key).agg(last).select(key, F.col(f"w.{value}").alias(value))
