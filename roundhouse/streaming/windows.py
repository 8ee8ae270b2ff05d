"""Event-time streaming reports closed by a watermark on settlement time.

Rounds are conformed records; ``event_time`` is round_time read as UTC.
Redelivered rounds are dropped within the watermark delay
(``dropDuplicatesWithinWatermark``), so state for round ids is bounded.
Windows are emitted once, when the watermark passes their end; rounds later
than the watermark are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roundhouse.operators.conform import ledger_checked


def settled_stream(records: DataFrame, delay: str = "2 hours") -> DataFrame:
    """Conformed rounds of a stream with a watermark, one per round id within the delay."""
    rounds = (ledger_checked(records).filter(F.col("error").isNull())
              .drop("key", "value", "error")
              .withColumn("event_time", F.col("round_time").cast("timestamp")))
    return (rounds.withWatermark("event_time", delay)
            .dropDuplicatesWithinWatermark(["round_id"]))


def rtp_windows(records: DataFrame, every: str = "1 hour", delay: str = "2 hours",
                target: float = 0.96) -> DataFrame:
    """Hourly RTP per game, each window emitted once the watermark closes it."""
    rounds = settled_stream(records, delay)
    agg = rounds.groupBy(F.window("event_time", every), "game_code").agg(
        F.count(F.lit(1)).alias("rounds"),
        F.sum("bet_amount").cast("decimal(38,2)").alias("total_bet"),
        F.sum("net_win").cast("decimal(38,2)").alias("total_payout"))
    rtp = F.when(F.col("total_bet") != 0,
                 F.col("total_payout").cast("double") / F.col("total_bet").cast("double"))
    return agg.select("game_code", F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), "rounds", "total_bet",
                      "total_payout", rtp.alias("rtp"), (rtp - F.lit(target)).alias("drift"))


def rapid_play_windows(records: DataFrame, threshold: int = 5,
                       delay: str = "2 minutes") -> DataFrame:
    """Players exceeding ``threshold`` rounds in a clock minute, emitted as each minute closes."""
    rounds = settled_stream(records, delay)
    per = rounds.groupBy(F.window("event_time", "1 minute"), "player_id").agg(
        F.count(F.lit(1)).alias("rounds"))
    return (per.filter(F.col("rounds") > threshold)
            .select("player_id", F.col("window.start").alias("minute"), "rounds"))


def dedupe_rounds(records: DataFrame, delay: str = "2 hours") -> DataFrame:
    """Conformed rounds with redelivered round ids dropped while their id is in state."""
    return settled_stream(records, delay).select(
        "round_id", "player_id", "agent_id", "game_code", "bet_amount", "net_win",
        "round_time", "timestamp", "partition", "offset")
