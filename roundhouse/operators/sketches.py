"""Approximate reports with bounded memory per task.

HyperLogLog++ (``approx_count_distinct``) and the Greenwald-Khanna quantile
summary (``percentile_approx``) and frequent items (``approx_top_k``) all merge partial states across tasks, so
they run on every micro-batch of a stream as cheaply as on a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roundhouse.operators.netwin import keyed_rounds

# Relative standard deviation of the distinct-count sketches (1%).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summary: error about 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000


def distinct_players(rounds: DataFrame) -> DataFrame:
    """Exact rounds and estimated distinct players per day and game."""
    return rounds.groupBy(F.to_date("round_time").alias("day"), "game_code").agg(
        F.count(F.lit(1)).alias("rounds"),
        F.approx_count_distinct("player_id", DISTINCT_RSD).cast("double")
        .alias("players_estimate"))


def bet_quantiles(rounds: DataFrame) -> DataFrame:
    """Estimated median, 90th and 99th percentile stake per game."""
    q = F.percentile_approx(F.col("bet_amount").cast("double"), [0.5, 0.9, 0.99],
                            QUANTILE_ACCURACY)
    return (rounds.groupBy("game_code")
            .agg(F.count(F.lit(1)).alias("rounds"), q.alias("_q"))
            .select("game_code", "rounds", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def state_keys(records: DataFrame) -> DataFrame:
    """Exact record count and estimated distinct player-game keys of the totals state."""
    keyed = keyed_rounds(records)
    return keyed.agg(F.count(F.lit(1)).alias("records"),
                     F.approx_count_distinct("player_game_key", DISTINCT_RSD).cast("double")
                     .alias("keys_estimate"))


def heavy_hitters(records: DataFrame, support: float = 0.01, tracked: int = 20_000) -> DataFrame:
    """Keys carrying at least ``support`` of the records.

    A frequent-items sketch keeps at most ``tracked`` counters a task, however
    many keys there are.  It never counts a key too low, so none is missed, and
    too high by about 4 / ``tracked`` of all records at most.
    """
    found = keyed_rounds(records).agg(
        F.count(F.lit(1)).alias("_total"),
        F.expr(f"approx_top_k(player_game_key, {int(1 / support) + 1}, {int(tracked)})").alias("_top"))
    return (found.select("_total", F.inline("_top"))
            .filter(F.col("count") >= F.lit(support) * F.col("_total"))
            .select(F.col("item").alias("player_game_key"), F.col("count").cast("double").alias("records_estimate")))
