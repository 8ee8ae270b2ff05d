"""Risk and business reports over settled rounds.

Settled rounds are conformed ledger rows, one per round id (the earliest
record), with amounts as exact 2-decimal values; redelivered copies count
once.  Sums of money are exact decimals widened to DECIMAL(38,2).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roundhouse.operators.conform import earliest_per_round
from roundhouse.operators.decode import checked_rounds
from roundhouse.operators.ordered import session_starts
from roundhouse.schemas import RECORD_ID

TARGET_RTP = 0.96


def _total(col: str) -> Column:
    return F.sum(col).cast("decimal(38,2)")


def rtp(rounds: DataFrame, by: list[Column | str], target: float = TARGET_RTP) -> DataFrame:
    """Return to player (payout / stake) and its drift from ``target`` per group.

    ``net_win`` is the gross payout; the jackpot is inside it and not added.
    """
    agg = rounds.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rounds"),
        _total("bet_amount").alias("total_bet"),
        _total("net_win").alias("total_payout"))
    ratio = F.when(F.col("total_bet") != 0,
                   F.col("total_payout").cast("double") / F.col("total_bet").cast("double"))
    return agg.withColumn("rtp", ratio).withColumn("drift", F.col("rtp") - F.lit(target))


def rtp_hourly(rounds: DataFrame, target: float = TARGET_RTP) -> DataFrame:
    """RTP per game and hour of settlement time (late rounds go to their own hour)."""
    hour = F.date_trunc("hour", "round_time").alias("window_start")
    return rtp(rounds, ["game_code", hour], target)


# Payout tiers, tested in this order: jackpot, free spin, loss, big (payout at
# least 3x the stake), small (anything else).
def payout_tier() -> Column:
    return (F.when(F.col("jackpot_win") > 0, "jackpot")
            .when(F.col("is_free_spin"), "free_spin")
            .when(F.col("net_win") == 0, "loss")
            .when(F.col("net_win") >= F.col("bet_amount") * 3, "big")
            .otherwise("small"))


def payout_profile(rounds: DataFrame) -> DataFrame:
    """Rounds, share of the game's rounds and payout per game and tier."""
    per = rounds.groupBy("game_code", payout_tier().alias("tier")).agg(
        F.count(F.lit(1)).alias("rounds"), _total("net_win").alias("total_payout"))
    games = per.groupBy("game_code").agg(F.sum("rounds").alias("_game_rounds"))
    return per.join(games, "game_code").select(
        "game_code", "tier", "rounds",
        (F.col("rounds") / F.col("_game_rounds")).alias("share"), "total_payout")


def distinct_valid_rounds(records: DataFrame) -> DataFrame:
    """Valid records (doubles), one per round id: the earliest by time, partition, offset."""
    valid = checked_rounds(records).filter(F.col("error").isNull()).select(
        *RECORD_ID, "timestamp", "round_id", "player_id", "agent_id", "bet_amount", "net_win",
        "balance_before", "balance_after")
    return earliest_per_round(valid)


def _balance_gap() -> tuple[Column, Column]:
    expected = F.col("balance_before") - F.col("bet_amount") + F.col("net_win")
    return expected, F.col("balance_after") - expected


def balance_audit(rounds: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Rounds and rounds breaking before - bet + payout = after, per agent."""
    expected, _ = _balance_gap()
    broken = F.abs(expected - F.col("balance_after")) > tolerance
    return rounds.groupBy("agent_id").agg(F.count(F.lit(1)).alias("rounds"),
                                         F.count_if(broken).alias("broken"))


def balance_mismatches(rounds: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Each round breaking the balance rule, with the expected closing balance and gap."""
    expected, diff = _balance_gap()
    return (rounds.filter(F.abs(expected - F.col("balance_after")) > tolerance)
            .select("round_id", "player_id", "agent_id", "balance_before", "balance_after",
                    expected.alias("expected_after"), diff.alias("difference")))


def daily_game_summary(rounds: DataFrame) -> DataFrame:
    """Per day and game: rounds, players, stakes, payouts, player result, free spins, jackpots."""
    out = rounds.groupBy(F.to_date("round_time").alias("day"), "game_code").agg(
        F.count(F.lit(1)).alias("rounds"),
        F.count_distinct("player_id").alias("players"),
        _total("bet_amount").alias("total_bet"),
        _total("net_win").alias("total_payout"),
        F.count_if("is_free_spin").alias("free_spins"),
        F.count_if(F.col("jackpot_win") > 0).alias("jackpots"))
    return out.select("day", "game_code", "rounds", "players", "total_bet", "total_payout",
                      (F.col("total_payout") - F.col("total_bet")).cast("decimal(38,2)")
                      .alias("player_net"), "free_spins", "jackpots")


def agent_daily_settlement(ledger: DataFrame) -> DataFrame:
    """Per agent and day: rounds, players, stakes, payouts and the house result."""
    out = ledger.groupBy("agent_id", F.to_date("round_time").alias("day")).agg(
        F.count(F.lit(1)).alias("rounds"),
        F.count_distinct("player_id").alias("players"),
        _total("bet_amount").alias("total_bet"),
        _total("net_win").alias("total_payout"))
    return out.withColumn("house_result",
                          (F.col("total_bet") - F.col("total_payout")).cast("decimal(38,2)"))


def player_daily_netwin(rounds: DataFrame) -> DataFrame:
    """Per player and day: rounds, games, stake and net result (payout - bet)."""
    return rounds.groupBy("player_id", F.to_date("round_time").alias("day")).agg(
        F.count(F.lit(1)).alias("rounds"),
        F.count_distinct("game_code").alias("games"),
        _total("bet_amount").alias("total_bet"),
        F.sum(F.col("net_win") - F.col("bet_amount")).cast("decimal(38,2)").alias("player_net"))


def jackpot_rounds(rounds: DataFrame) -> DataFrame:
    """Every round with a jackpot, for review before payout."""
    return rounds.filter(F.col("jackpot_win") > 0).select(
        "round_id", "player_id", "agent_id", "game_code", "bet_amount", "net_win",
        "jackpot_win", "round_time")


def big_wins(rounds: DataFrame, min_multiple: float = 20) -> DataFrame:
    """Rounds paying at least ``min_multiple`` times the stake, or a jackpot."""
    hit = (F.col("net_win") >= F.col("bet_amount") * F.lit(min_multiple)) | (
        F.col("jackpot_win") > 0)
    multiple = F.when(F.col("bet_amount") != 0,
                      F.col("net_win").cast("double") / F.col("bet_amount").cast("double"))
    return rounds.filter(hit).select("round_id", "player_id", "game_code", "bet_amount",
                                     "net_win", multiple.alias("multiple"), "round_time")


def rapid_play(rounds: DataFrame, threshold: int = 5) -> DataFrame:
    """Players settling more than ``threshold`` rounds within one clock minute."""
    return (rounds.groupBy("player_id", F.date_trunc("minute", "round_time").alias("minute"))
            .agg(F.count(F.lit(1)).alias("rounds"))
            .filter(F.col("rounds") > threshold))


def player_sessions(rounds: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Play sessions per player split by idle gaps longer than ``gap_minutes``."""
    marked = session_starts(rounds.select("player_id", "round_time", "bet_amount", "net_win"),
                            "player_id", "round_time", gap_minutes * 60)
    return marked.groupBy("player_id", "session_start").agg(
        F.max("round_time").alias("session_end"),
        F.count(F.lit(1)).alias("rounds"),
        _total("bet_amount").alias("total_bet"),
        F.sum(F.col("net_win") - F.col("bet_amount")).cast("decimal(38,2)").alias("player_net"))


def anonymized_export(rounds: DataFrame) -> DataFrame:
    """Shareable rounds: chosen fields, player id masked, payout renamed."""
    from roundhouse.operators.transforms import mask_fields, rename_fields
    out = rounds.select("round_id", "player_id", "agent_id", "game_code", "bet_amount",
                        "net_win", "is_free_spin", "round_time")
    return rename_fields(mask_fields(out, ["player_id"]), {"net_win": "payout"})
