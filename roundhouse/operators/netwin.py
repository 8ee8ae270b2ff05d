"""Net-win totals per player and game.

The player's result for a round is the gross payout (payload ``net_win``)
minus the stake; totals are all-time sums per ``player_game_key``.  Partial
aggregation before the shuffle absorbs hot keys: a bot player's key costs one
partial sum per task, not one row per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roundhouse.functions.keys import player_game_key
from roundhouse.functions.money import held_amount
from roundhouse.operators.conform import earliest_per_round
from roundhouse.operators.decode import checked_rounds
from roundhouse.operators.ordered import running_sum
from roundhouse.schemas import RECORD_ID
from roundhouse.sources.topics import distinct_records


def keyed_rounds(records: DataFrame, extra: list[str] = ()) -> DataFrame:
    """Re-key valid records: ``player_game_key`` and ``net_win`` = payout - bet (doubles).

    One row per distinct record; redelivered rounds are separate records.
    """
    out = checked_rounds(records).filter(F.col("error").isNull()).select(
        *RECORD_ID, *extra,
        player_game_key().alias("player_game_key"),
        (F.col("net_win") - F.col("bet_amount")).alias("net_win"))
    return distinct_records(out)


def netwin_totals(keyed: DataFrame) -> DataFrame:
    """Sum of ``net_win`` per ``player_game_key``."""
    return keyed.groupBy("player_game_key").agg(F.sum("net_win").alias("net_win"))


def player_game_netwin(records: DataFrame) -> DataFrame:
    """All-time net result per player and game, as doubles; redeliveries count again."""
    return netwin_totals(keyed_rounds(records))


def player_game_netwin_decimal(records: DataFrame) -> DataFrame:
    """All-time net result summed exactly: amounts from their JSON text at 4 decimals.

    An amount or total with more than 34 digits before the point is an error, never left out.
    """
    payload = F.col("_payload")
    out = checked_rounds(records).filter(F.col("error").isNull()).select(
        *RECORD_ID,
        player_game_key().alias("player_game_key"),
        (held_amount(payload.getField("net_win"), 4)
         - held_amount(payload.getField("bet_amount"), 4)).alias("term"))
    return (distinct_records(out).groupBy("player_game_key")
            .agg(F.sum("term").cast("decimal(38,4)").alias("net_win")))


def player_game_netwin_deduped(records: DataFrame) -> DataFrame:
    """Net result with each round id counted once (its earliest record)."""
    keyed = keyed_rounds(records, extra=["timestamp", "round_id"])
    first = earliest_per_round(keyed)
    return netwin_totals(first)


def netwin_as_of(records: DataFrame, as_of: str) -> DataFrame:
    """Totals over records sent at or before ``as_of`` (UTC); the filter reaches the scan."""
    cut = records.filter(F.col("timestamp") <= F.lit(as_of).cast("timestamp"))
    return player_game_netwin(cut)


def netwin_changelog(records: DataFrame, bucket_chars: int = 16) -> DataFrame:
    """The running total of each key after every record, as the table's changelog.

    Records of a key are ordered by round_time text, round_id, record
    timestamp, partition and offset.  The key's rows are split into buckets by
    the first ``bucket_chars`` characters of round_time (a minute by default),
    so a hot key never lands in one task.
    """
    keyed = keyed_rounds(records, extra=["timestamp", "round_id", "round_time"])
    keyed = keyed.withColumnRenamed("net_win", "delta")
    order = ["round_time", "round_id", "timestamp", "partition", "offset"]
    out = running_sum(keyed, "player_game_key", order, "delta", "running_net_win",
                      F.substring("round_time", 1, bucket_chars))
    return out.select(*RECORD_ID, "player_game_key", "round_id", "round_time", "delta",
                      "running_net_win")


def top_player_games(totals: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` largest totals, ties by key in binary order, ranked 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k merged on one task, so
    only ``k`` rows per partition move; the rank window then sees ``k`` rows.
    """
    top = totals.orderBy(F.col("net_win").desc(), F.col("player_game_key").asc()).limit(k)
    w = Window.orderBy(F.col("net_win").desc(), F.col("player_game_key").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "player_game_key", "net_win")
