"""Topic offsets, consumer-group commits, lag, skew and throughput.

All are batch reports over a record frame (and the commit log).  Records are
identified by ``(topic, partition, offset)``; a row read twice counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roundhouse.operators.ordered import running_sum
from roundhouse.schemas import RECORD_COLUMNS, RECORD_ID
from roundhouse.sources.topics import distinct_payloads, distinct_records

# Offsets are grouped in buckets of 2**20 when counting records above a commit.
OFFSET_BUCKET_BITS = 20


def end_offsets(records: DataFrame) -> DataFrame:
    """First offset, next offset to be written and distinct record count per partition."""
    ids = distinct_records(records.select(*RECORD_ID))
    return ids.groupBy("topic", "partition").agg(
        F.min("offset").alias("start_offset"),
        (F.max("offset") + 1).alias("end_offset"),
        F.count(F.lit(1)).alias("records"))


def committed_offsets(commits: DataFrame) -> DataFrame:
    """Current commit per (group, topic, partition): the latest by commit time,
    the larger offset among commits sharing that time.  A backwards move still wins."""
    latest = F.max(F.struct("commit_time", "committed_offset")).alias("c")
    return (commits.groupBy("group_id", "topic", "partition").agg(latest)
            .select("group_id", "topic", "partition",
                    F.col("c.committed_offset").alias("committed_offset"),
                    F.col("c.commit_time").alias("commit_time")))


def consumer_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Distinct records each group has not yet read, per partition.

    Records are counted per offset bucket; a group's lag is the sum of the
    buckets wholly above its commit plus the records of the commit's own
    bucket at or above it.  Only that one bucket's records are joined to the
    commit points, so no record is paired with every group.
    """
    ids = distinct_records(records.select(*RECORD_ID)).withColumn(
        "_bucket", F.shiftright("offset", OFFSET_BUCKET_BITS))
    buckets = ids.groupBy("topic", "partition", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    ends = buckets.groupBy("topic", "partition").agg(F.sum("_n").alias("_all")).join(
        ids.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset")),
        ["topic", "partition"])
    # Every group meets every partition: the few group ids travel as one array.
    groups = commits.groupBy(F.lit(0).alias("_all_groups")).agg(F.collect_set("group_id").alias("_groups"))
    current = committed_offsets(commits).select("group_id", "topic", "partition",
                                                "committed_offset")
    pairs = (ends.withColumn("_all_groups", F.lit(0)).join(groups, "_all_groups")
             .withColumn("group_id", F.explode("_groups")).drop("_groups", "_all_groups")
             .join(current, ["group_id", "topic", "partition"], "left")
             .withColumn("_cbucket", F.shiftright("committed_offset", OFFSET_BUCKET_BITS)))
    above = (pairs.join(buckets, ["topic", "partition"])
             .filter(F.col("_bucket") > F.col("_cbucket"))
             .groupBy("group_id", "topic", "partition").agg(F.sum("_n").alias("_above")))
    edge = (ids.join(pairs.select("group_id", "topic", "partition", "committed_offset",
                                  F.col("_cbucket").alias("_bucket")), ["topic", "partition", "_bucket"])
            .filter(F.col("offset") >= F.col("committed_offset"))
            .groupBy("group_id", "topic", "partition").agg(F.count(F.lit(1)).alias("_edge")))
    out = (pairs.join(above, ["group_id", "topic", "partition"], "left")
           .join(edge, ["group_id", "topic", "partition"], "left"))
    lag = F.when(F.col("committed_offset").isNull(), F.col("_all")).otherwise(
        F.coalesce("_above", F.lit(0)) + F.coalesce("_edge", F.lit(0)))
    return out.select("group_id", "topic", "partition", "committed_offset", "end_offset",
                      lag.cast("bigint").alias("lag"))


def resume_from_commits(records: DataFrame, commits: DataFrame,
                        group: str = "connect-ledger-sink") -> DataFrame:
    """Records ``group`` must still read: offsets at or above its current commit.

    A partition the group never committed starts at its first record.  The
    commit points, one per partition, become plain conditions, so the scan skips
    what the group has read.
    """
    starts = (committed_offsets(commits.filter(F.col("group_id") == group))
              .select("topic", "partition", F.col("committed_offset").alias("_start")))
    for s in starts.collect():
        records = records.filter((F.col("topic") != s["topic"]) | (F.col("partition") != s["partition"])
                                 | (F.col("offset") >= s["_start"]))
    return distinct_payloads(records.select(*RECORD_COLUMNS))


def partition_skew(records: DataFrame) -> DataFrame:
    """Distinct records, distinct non-null keys, null keys and share per partition."""
    ids = distinct_records(records.select(*RECORD_ID, "key"))
    per = ids.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("key").alias("distinct_keys"),
        F.count_if(F.col("key").isNull()).alias("null_keys"))
    totals = per.groupBy("topic").agg(F.sum("records").alias("_topic_records"))
    return (per.join(totals, "topic")
            .select("topic", "partition", "records", "distinct_keys", "null_keys",
                    (F.col("records") / F.col("_topic_records")).alias("share")))


def throughput(records: DataFrame, every_seconds: int = 1) -> DataFrame:
    """Records per epoch-aligned interval of send time, and the running total.

    The running total runs over the per-interval counts (one row per busy
    interval), split into days so no task sorts more than one day of them.
    """
    ids = distinct_records(records.select(*RECORD_ID, "timestamp"))
    start = F.window("timestamp", f"{int(every_seconds)} seconds").start
    per = (ids.groupBy(start.alias("second_start")).agg(F.count(F.lit(1)).alias("records"))
           .withColumn("_all", F.lit(0)))
    out = running_sum(per, "_all", ["second_start"], "records", "running_total",
                      F.date_trunc("day", "second_start"))
    return out.select("second_start", "records", F.col("running_total").cast("bigint"))


def delivery_delay(records: DataFrame, commits: DataFrame, block: int = 10_000) -> DataFrame:
    """Per group, topic and hour: how long records waited until the group had committed them.

    A record is delivered by the earliest commit beyond its offset, which is a
    minimum over all commits further on.  It is taken within blocks of offsets
    and carried from block to block, so no task holds a whole partition.
    """
    place = ["group_id", "topic", "partition"]
    groups = commits.select("group_id", "topic").distinct()
    waiting = distinct_records(records.select("topic", "partition", "offset", "timestamp")).join(groups, "topic").select(
        *place, F.col("offset").alias("at"), "timestamp", F.lit(None).cast("timestamp").alias("commit_time"))
    done = commits.select(*place, F.col("committed_offset").alias("at"), F.lit(None).cast("timestamp").alias("timestamp"),
                          "commit_time").filter(F.col("commit_time").isNotNull())
    rows = waiting.unionByName(done).withColumn("block", F.floor(F.col("at") / block))
    further = Window.partitionBy(*place).orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(*place, "block").agg(F.min("commit_time").alias("first")).select(
        *place, "block", F.min("first").over(further).alias("further"))
    # A commit at a record's own offset has not delivered it, so it comes after the record.
    inside = Window.partitionBy(*place, "block").orderBy(
        F.desc("at"), F.col("commit_time").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    delivered = rows.join(blocks, [*place, "block"]).withColumn(
        "delivered", F.least("further", F.min("commit_time").over(inside)))
    delay = (F.unix_micros("delivered") - F.unix_micros("timestamp")) / 1e6
    return (delivered.filter(F.col("timestamp").isNotNull())
            .groupBy("group_id", "topic", F.date_trunc("hour", "timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("records"), F.count_if(F.col("delivered").isNull()).alias("undelivered"),
                 F.avg(delay).alias("avg_delay_seconds"), F.max(delay).alias("max_delay_seconds")))
