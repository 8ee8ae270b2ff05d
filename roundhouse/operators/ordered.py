"""Order-dependent computations that stay safe when one key is huge.

A window partitioned by a key alone puts every row of that key into one
task; with one player carrying a tenth (or a third) of all rounds that task
holds a tenth of the data.  These helpers split each key into buckets that are
monotone in the sort order (a time prefix), do the row-level work per
(key, bucket), and connect buckets through a small per-bucket table whose
window over the key has one row per bucket, not one per round.

That table can have nearly as many rows as there are rounds, so it is merged and never
broadcast: Spark takes rows cut out of parsed messages to be far fewer bytes than they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sum(df: DataFrame, key: str, order: list[str], value: str, out: str,
                bucket: Column) -> DataFrame:
    """Add ``out`` = cumulative sum of ``value`` per ``key`` in ``order`` (inclusive)."""
    return running_sums(df, [key], order, {out: value}, bucket)


def running_sums(df: DataFrame, keys: list[str], order: list[str], sums: dict[str, str],
                 bucket: Column) -> DataFrame:
    """Add a cumulative sum per ``keys`` in ``order`` (inclusive) for each ``{new column: value}``.

    ``bucket`` must not decrease along ``order`` within a key (e.g. the minute
    prefix of a time column).  Work per task is bounded by a bucket's rows.
    Rows with a null key or bucket are left out.
    """
    # The join drops null keys anyway; said here, both of its sides read the same rows and share one shuffle.
    b = df.withColumn("_bucket", bucket)
    for column in (*keys, "_bucket"):
        b = b.where(F.col(column).isNotNull())
    per_bucket = b.groupBy(*keys, "_bucket").agg(*[F.sum(v).alias(f"_in_{o}") for o, v in sums.items()])
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *keys, "_bucket",
        *[F.coalesce(F.sum(f"_in_{o}").over(before), F.lit(0)).alias(f"_before_{o}") for o in sums])
    inside = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (b.join(offsets.hint("merge"), [*keys, "_bucket"])
            .withColumns({o: F.col(f"_before_{o}") + F.sum(v).over(inside) for o, v in sums.items()})
            .drop("_bucket", *[f"_before_{o}" for o in sums]))


def running_max(df: DataFrame, keys: list[str], order: list[str], value: Column, out: str,
                bucket: Column, before: bool = False) -> DataFrame:
    """Add ``out`` = the greatest ``value`` so far per ``keys`` in ``order``.

    With ``before`` the row itself does not count, so a struct that begins with
    the ``order`` columns gives the row before.  ``bucket`` and null keys are as
    in :func:`running_sums`.
    """
    b = df.withColumns({"_bucket": bucket, "_value": value})
    for column in (*keys, "_bucket"):
        b = b.where(F.col(column).isNotNull())
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = b.groupBy(*keys, "_bucket").agg(F.max("_value").alias("_most")).select(
        *keys, "_bucket", F.max("_most").over(earlier).alias("_before"))
    inside = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1 if before else Window.currentRow)
    return (b.join(buckets.hint("merge"), [*keys, "_bucket"])
            .withColumn(out, F.greatest("_before", F.max("_value").over(inside)))
            .drop("_bucket", "_value", "_before"))


def session_starts(df: DataFrame, key: str, ts: str, gap_seconds: int,
                   bucket_unit: str = "hour") -> DataFrame:
    """Add ``session_start``: the start of the idle-gap session each row belongs to.

    Rows of a key ordered by ``ts`` form one session until the next row comes
    more than ``gap_seconds`` after the previous one (a gap of exactly
    ``gap_seconds`` stays in the session).  Keys are split into ``bucket_unit``
    time buckets so no task holds more than one bucket of one key.
    """
    gap = F.expr(f"INTERVAL {int(gap_seconds)} SECONDS")
    b = df.withColumn("_bucket", F.date_trunc(bucket_unit, F.col(ts)))
    w_in = Window.partitionBy(key, "_bucket").orderBy(ts)
    w_all = Window.partitionBy(key, "_bucket")
    prev = F.lag(ts).over(w_in)
    b = b.withColumn("_inner_start", F.when(prev.isNotNull() & (F.col(ts) > prev + gap),
                                           F.col(ts)))
    b = b.withColumns({
        "_local_start": F.max("_inner_start").over(
            w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "_bmin": F.min(ts).over(w_all),
        "_bmax": F.max(ts).over(w_all),
        "_blast": F.max("_inner_start").over(w_all),
    })
    buckets = b.groupBy(key, "_bucket").agg(
        F.first("_bmin").alias("_bmin"), F.first("_bmax").alias("_bmax"),
        F.first("_blast").alias("_blast"))
    w_b = Window.partitionBy(key).orderBy("_bucket")
    prev_max = F.lag("_bmax").over(w_b)
    buckets = buckets.withColumn(
        "_first_starts", prev_max.isNull() | (F.col("_bmin") > prev_max + gap))
    # Latest session start at or before the end of each bucket.
    buckets = buckets.withColumn(
        "_last_start", F.coalesce(F.col("_blast"),
                                  F.when(F.col("_first_starts"), F.col("_bmin"))))
    carried = F.max("_last_start").over(w_b.rowsBetween(Window.unboundedPreceding, -1))
    buckets = buckets.select(
        key, "_bucket",
        F.when(F.col("_first_starts"), F.col("_bmin")).otherwise(carried).alias("_inherited"))
    return (b.join(buckets.hint("merge"), [key, "_bucket"])
            .withColumn("session_start", F.coalesce("_local_start", "_inherited"))
            .drop("_bucket", "_inner_start", "_local_start", "_bmin", "_bmax", "_blast",
                  "_inherited"))
