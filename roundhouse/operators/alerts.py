"""Alerts and corrections over settled rounds: drifting agents, loss limits, late settlement.

Rounds are conformed ledger rows, one per round id.  All amounts are compared
and summed as exact decimals.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roundhouse.operators.ordered import running_sums
from roundhouse.operators.reports import TARGET_RTP


def agent_rtp_drift(rounds: DataFrame, target: float = TARGET_RTP, band: float = 0.2,
                    min_hours: int = 3) -> DataFrame:
    """Unbroken runs of at least ``min_hours`` hours in which an agent's RTP left the band.

    Rounds are first summed per agent and hour, so the window that joins hours
    into runs sees one row per hour of an agent, however many rounds it has.
    An hour on a limit, or without bets, does not drift.
    """
    hour = F.date_trunc("hour", "round_time").alias("hour")
    hours = rounds.groupBy("agent_id", hour).agg(
        F.count(F.lit(1)).alias("rounds"), F.sum("bet_amount").alias("bet"), F.sum("net_win").alias("payout"))
    middle, width = Decimal(str(target)), Decimal(str(band))
    # payout / bet against a limit, without the division; a negative bet turns both signs.
    bet, payout = F.abs("bet"), F.col("payout") * F.signum("bet").cast("int")
    drifting = hours.filter((F.col("bet") != 0) & (
        (payout > bet * F.lit(middle + width)) | (payout < bet * F.lit(middle - width))))
    order = F.row_number().over(Window.partitionBy("agent_id").orderBy("hour"))
    runs = drifting.withColumn("run", F.unix_seconds("hour") / 3600 - order)
    total = lambda c: F.sum(c).cast("decimal(38,2)")
    rtp = F.when(F.col("total_bet") != 0, F.col("total_payout").cast("double") / F.col("total_bet").cast("double"))
    return (runs.groupBy("agent_id", "run").agg(
                F.min("hour").cast("timestamp_ntz").alias("first_hour"),
                F.max("hour").cast("timestamp_ntz").alias("last_hour"),
                F.count(F.lit(1)).alias("hours"), F.sum("rounds").alias("rounds"),
                total("bet").alias("total_bet"), total("payout").alias("total_payout"))
            .filter(F.col("hours") >= min_hours).drop("run")
            .withColumn("rtp", rtp).withColumn("drift", F.col("rtp") - F.lit(target)))


def loss_limit_breaches(rounds: DataFrame, limit: float = 100) -> DataFrame:
    """The round at which a player's loss of the day first reached ``limit``, and the play after it.

    Running sums are taken per minute and then joined, so a player with very
    many rounds a day is spread over tasks.
    """
    key = ["player_id", "day"]
    lost = rounds.select(
        "player_id", F.to_date("round_time").alias("day"), "round_time", "round_id", "bet_amount",
        (F.col("bet_amount") - F.col("net_win")).alias("lost"), F.lit(1).alias("one"))
    played = running_sums(lost, key, ["round_time", "round_id"],
                          {"loss": "lost", "nth": "one", "bet_so_far": "bet_amount"},
                          F.date_trunc("minute", "round_time"))
    reached = F.when(F.col("loss") >= F.lit(Decimal(str(limit))),
                     F.struct("round_time", "round_id", "loss", "nth", "bet_so_far"))
    days = played.groupBy(*key).agg(
        F.min(reached).alias("breach"), F.count(F.lit(1)).alias("rounds"), F.sum("bet_amount").alias("bet"))
    return days.filter(F.col("breach").isNotNull()).select(
        *key, "breach.round_id", "breach.round_time", F.col("breach.loss").cast("decimal(38,2)").alias("loss"),
        (F.col("rounds") - F.col("breach.nth")).alias("later_rounds"),
        (F.col("bet") - F.col("breach.bet_so_far")).cast("decimal(38,2)").alias("later_bet"))


def settlement_adjustments(rounds: DataFrame, close_after_hours: int = 6) -> DataFrame:
    """Agents' closed days corrected for rounds that arrived after the close.

    ``rounds`` also hold the ``timestamp`` at which each was recorded.  A day
    closes ``close_after_hours`` after the midnight that ends it.
    """
    day = F.to_date("round_time")
    close = F.date_add(day, 1).cast("timestamp") + F.expr(f"INTERVAL {int(close_after_hours)} HOURS")
    late, result = F.col("timestamp") >= close, F.col("bet_amount") - F.col("net_win")
    total = lambda when: F.coalesce(F.sum(F.when(when, result)), F.lit(0)).cast("decimal(38,2)")
    return (rounds.groupBy("agent_id", day.alias("day")).agg(
                total(~late).alias("closed_result"), F.count_if(late).alias("late_rounds"),
                total(late).alias("adjustment"), F.max(F.when(late, F.col("timestamp"))).alias("last_arrival"))
            .filter(F.col("late_rounds") > 0)
            .select("agent_id", "day", "closed_result", "late_rounds", "adjustment",
                    (F.col("closed_result") + F.col("adjustment")).cast("decimal(38,2)").alias("final_result"),
                    "last_arrival"))
