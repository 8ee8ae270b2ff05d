"""Pipeline-health reports: dead letters, lateness, redelivery and hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roundhouse.operators.conform import conformed_records, ledger_dead_letters
from roundhouse.operators.netwin import keyed_rounds


def dead_letter_summary(records: DataFrame) -> DataFrame:
    """Dead letters per error code and UTC day of the record timestamp."""
    dead = ledger_dead_letters(records)
    return dead.groupBy("error", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("records"))


# Lateness bands in seconds: (name, lower bound inclusive), in ascending order.
LATENESS_BANDS = [("early", None), ("under_1m", 0), ("1m_to_1h", 60),
                  ("1h_to_24h", 3600), ("over_24h", 86400)]


def late_arrivals(records: DataFrame) -> DataFrame:
    """Records per lateness band (send time minus settlement time) and the worst case."""
    rows = conformed_records(records)
    lateness = (F.unix_micros("timestamp")
                - F.unix_micros(F.col("round_time").cast("timestamp"))) / 1e6
    band = F.lit(LATENESS_BANDS[0][0])
    for name, low in LATENESS_BANDS[1:]:
        band = F.when(F.col("_late") >= low, name).otherwise(band)
    return (rows.withColumn("_late", lateness)
            .groupBy(band.alias("band"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.max("_late").alias("max_lateness_seconds")))


def duplicate_deliveries(records: DataFrame) -> DataFrame:
    """Keys held by two or more distinct records, with copy counts and whether values match.

    Rows read twice (same topic, partition, offset) are one record.  Values are
    compared through the min and max of their SHA-256, so only digests move.
    """
    rows = records.filter(F.col("key").isNotNull()).withColumn("value", F.sha2("value", 256))
    out = rows.groupBy(F.col("key").cast("string").alias("round_key")).agg(
        F.count_distinct("topic", "partition", "offset").alias("copies"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        F.min("value").alias("_vmin"), F.max("value").alias("_vmax"),
        F.count("value").alias("_vals"), F.count_if(F.col("value").isNull()).alias("_nulls"))
    identical = ((F.col("_vals") == 0)
                 | ((F.col("_nulls") == 0) & (F.col("_vmin") == F.col("_vmax"))))
    return (out.filter(F.col("copies") >= 2)
            .select("round_key", "copies", "first_timestamp", "last_timestamp",
                    identical.alias("identical")))


def hot_keys(records: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Player-game keys carrying at least ``threshold`` of all valid records."""
    keyed = keyed_rounds(records)
    total = keyed.agg(F.count(F.lit(1))).scalar()
    counts = keyed.groupBy("player_game_key").agg(F.count(F.lit(1)).alias("records"))
    return (counts.withColumn("share", F.col("records") / total)
            .filter(F.col("share") >= threshold))
