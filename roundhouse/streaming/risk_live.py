"""The risk feed as a stream: each micro-batch sets its risk keys in the store table.

Every batch writes its winning write per key, with the record's (partition,
offset), under ``<store>/batch_id=<n>``.  The store's contents are the last
write per key in (partition, offset) order, so the result does not depend on
batch boundaries, and replaying a batch rewrites the same folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roundhouse.functions.keys import kv_key
from roundhouse.operators.kv import RISK_PREFIX, risk_records
from roundhouse.schemas import RISK_FIELDS
from roundhouse.session import set_job_conf
from roundhouse.sources.topics import record_stream


def _latest(rows: DataFrame, key: str) -> DataFrame:
    last = F.max(F.struct("partition", "offset", "value")).alias("w")
    return rows.groupBy(key).agg(last).select(
        key, F.col("w.partition").alias("partition"), F.col("w.offset").alias("offset"),
        F.col("w.value").alias("value"))


def run_risk_feed_live(spark: SparkSession, source: str | DataFrame, store_dir: str, checkpoint_dir: str,
                       max_files_per_trigger: int | None = None, prefix: str = RISK_PREFIX,
                       fields: list[str] = RISK_FIELDS, available_now: bool = True):
    """Start (or resume) the risk-feed stream."""
    set_job_conf(spark)
    records = record_stream(spark, source, max_files_per_trigger)
    rows = risk_records(records, fields, dedupe=False).select(
        kv_key(prefix, F.col("_key")).alias("key"), "partition", "offset",
        F.col("_json").alias("value"))

    def set_keys(batch: DataFrame, batch_id: int) -> None:
        (_latest(batch, "key").write.mode("overwrite")
         .parquet(f"{store_dir}/batch_id={batch_id}"))

    writer = (rows.writeStream.foreachBatch(set_keys)
              .option("checkpointLocation", checkpoint_dir))
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def store_contents(spark: SparkSession, store_dir: str) -> DataFrame:
    """Key-value contents after the last batch: one row per key."""
    return _latest(spark.read.parquet(store_dir), "key").select("key", "value")
