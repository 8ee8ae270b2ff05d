"""Reports along the history of a game or player: reserves, payout shifts, risk features, flags.

One game or bot player may carry a large part of all rounds, so no task holds the
whole history of one.  Rounds are summed up in stretches of time, and windows over
a whole history see one row per stretch.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roundhouse.operators.kv import PLAYER_PREFIX, player_flag
from roundhouse.operators.ordered import running_max, running_sums


def _money(c: Column) -> Column:
    return c.cast("decimal(38,2)")


def house_reserve(ledger: DataFrame) -> DataFrame:
    """The deepest fall of the house's running result per game, and the round that ended it.

    A minute is reduced to its result, its peak and its two candidates for the deepest
    fall: the one from a peak inside it, and its lowest point, which an earlier peak may
    make deeper.
    """
    key = ["game_code", "minute"]
    inside = Window.partitionBy(*key).orderBy("round_time", "round_id").rowsBetween(Window.unboundedPreceding, 0)
    at = ["round_time", "round_id"]
    rounds = (ledger.select("game_code", F.date_trunc("minute", "round_time").alias("minute"), *at,
                            _money(F.col("bet_amount") - F.col("net_win")).alias("gain"))
              .withColumn("result", _money(F.sum("gain").over(inside)))
              .withColumn("peak", F.max("result").over(inside)))
    minutes = rounds.groupBy(*key).agg(
        F.sum("gain").alias("gain"), F.max("peak").alias("peak"),
        F.min(F.struct("result", *at)).alias("lowest"),
        F.min(F.struct(_money(F.col("result") - F.col("peak")).alias("change"), *at)).alias("own"))
    earlier = Window.partitionBy("game_code").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    before = _money(F.coalesce(F.sum("gain").over(earlier), F.lit(0)))
    top = F.greatest(_money(F.lit(0)), F.max(_money(F.col("before") + F.col("peak"))).over(earlier))
    from_top = F.struct(_money(F.col("before") + F.col("lowest.result") - F.col("top")).alias("change"),
                        *[F.col(f"lowest.{c}").alias(c) for c in at])
    games = (minutes.withColumn("before", before).withColumn("top", top)
             .groupBy("game_code").agg(F.min(F.least("own", from_top)).alias("low"), _money(F.sum("gain")).alias("final_result")))
    fell = F.col("low.change") < 0
    return games.select(
        "game_code", _money(-F.col("low.change")).alias("reserve"), F.when(fell, F.col("low.round_id")).alias("low_round_id"),
        F.when(fell, F.col("low.round_time")).cast("timestamp_ntz").alias("low_time"), "final_result")


def payout_counts(rounds: DataFrame, change_time: str) -> DataFrame:
    """Old and new rounds per game and multiple of the stake; ``change_time`` parts old from new."""
    cents = lambda c: (F.col(c) * 100).cast("double")  # whole numbers, so equal ratios give equal doubles
    old = F.col("round_time") < F.lit(change_time).cast("timestamp_ntz")
    return rounds.where("bet_amount > 0").groupBy("game_code", (cents("net_win") / cents("bet_amount")).alias("multiple")).agg(
        F.count_if(old).alias("old"), F.count_if(~old).alias("new"))


def payout_shift(counts: DataFrame, alpha: float = 0.01) -> DataFrame:
    """Whether a game's payout distribution changed, by the two-sample Kolmogorov-Smirnov test.

    Takes :func:`payout_counts`, which is read several times.
    """
    games = counts.groupBy("game_code").agg(F.sum("old").alias("old_rounds"), F.sum("new").alias("new_rounds")).where(
        "old_rounds > 0 and new_rounds > 0")
    upto = running_sums(counts, ["game_code"], ["multiple"], {"old_upto": "old", "new_upto": "new"},
                        F.floor(F.col("multiple") * 20))
    gap = F.abs(F.col("old_upto") / F.col("old_rounds") - F.col("new_upto") / F.col("new_rounds"))
    n, m = F.col("old_rounds").cast("double"), F.col("new_rounds").cast("double")
    return (upto.join(games, "game_code").groupBy("game_code", "old_rounds", "new_rounds").agg(F.max(gap).alias("shift"))
            .withColumn("changed", F.col("shift") > F.sqrt(F.lit(-math.log(alpha / 2) / 2) * (n + m) / (n * m))))


def round_risk_features(ledger: DataFrame, window_seconds: int = 86400, parts: int = 20) -> DataFrame:
    """Each round with its player's play in the time before it, later rounds never included.

    Time is cut into ``parts`` stretches a window.  A round's history is the play before
    it in its own stretch, the whole stretches between, and the end of the stretch in
    which its window begins.  Every round is sent to the two stretches that need it in
    part, so a task holds two stretches of one player.
    """
    if window_seconds * 1_000_000 % parts:
        raise ValueError("parts must divide the window into whole microseconds")
    window = window_seconds * 1_000_000
    time = F.unix_micros(F.col("round_time").cast("timestamp"))
    rounds = ledger.select(
        "round_id", "player_id", "round_time", time.alias("at"), F.floor(time / F.lit(window // parts)).alias("stretch"),
        F.col("bet_amount").alias("bet"), _money(F.col("net_win") - F.col("bet_amount")).alias("net"), F.col("net_win").alias("win"))
    key = ["player_id", "stretch"]
    totals = lambda when: {"rounds": F.count(when("at")), "bet": F.sum(when("bet")), "net": F.sum(when("net")), "win": F.max(when("win"))}

    player = Window.partitionBy("player_id").orderBy("stretch")
    whole = rounds.groupBy(*key).agg(*[c.alias(n) for n, c in totals(F.col).items()], F.max("at").alias("last"))
    between = {"rounds": F.sum("rounds"), "bet": F.sum("bet"), "net": F.sum("net"), "win": F.max("win")}
    whole = whole.select(*key, F.lag("last").over(player).alias("whole_last"), *[
        c.over(player.rangeBetween(1 - parts, -1)).alias(f"whole_{n}") for n, c in between.items()])

    # The copy for the later stretch is moved on by a window: it counts for rounds up to its new time.
    sent = rounds.withColumn("moved", F.explode(F.array(F.lit(0), F.lit(1)))).withColumns({
        "at": F.col("at") + F.col("moved") * F.lit(window), "stretch": F.col("stretch") + F.col("moved") * F.lit(parts)})
    part = Window.partitionBy(*key).orderBy("at")
    earlier, later = part.rangeBetween(Window.unboundedPreceding, -1), part.rangeBetween(0, Window.unboundedFollowing)
    own, old = (lambda c: F.when(F.col("moved") == 0, F.col(c))), (lambda c: F.when(F.col("moved") == 1, F.col(c)))
    seen = sent.withColumns({f"own_{n}": c.over(earlier) for n, c in totals(own).items()}
                            | {f"old_{n}": c.over(later) for n, c in totals(old).items()}
                            | {"own_last": F.max(own("at")).over(earlier)}).where("moved = 0").join(whole, key)
    total = lambda n: sum((F.coalesce(F.col(f"{p}_{n}"), F.lit(0)) for p in ("own", "old", "whole")), F.lit(0))
    return seen.select(
        "round_id", "player_id", "round_time", total("rounds").cast("long").alias("rounds_before"),
        _money(total("bet")).alias("bet_before"), _money(total("net")).alias("net_before"),
        F.greatest("own_win", "old_win", "whole_win").alias("largest_win_before"),
        ((F.col("at") - F.coalesce("own_last", "whole_last")) / 1e6).alias("seconds_since_previous"))


def flag_periods(writes: DataFrame, ledger: DataFrame) -> DataFrame:
    """The periods each player spent under each risk flag, with the play in them.

    Writing the same flag again continues a period; a write without a flag text, or a
    delete, ends it.  Rounds find their period as the latest change at or before them.
    """
    key, day = ["player_id"], lambda c: F.floor(F.col(c) / F.lit(86_400_000_000))
    player = F.regexp_extract("key", rf"\A{PLAYER_PREFIX}(0|[1-9][0-9]*)\z", 1).try_cast("bigint")
    flags = (writes.where(F.col("key").startswith(PLAYER_PREFIX)).withColumn("player_id", player).where("player_id is not null")
             .groupBy("player_id", F.unix_micros("written_at").alias("at"))
             .agg(F.max(F.struct(F.col("value").isNotNull(), "value"))["value"].alias("value"))
             .select("player_id", "at", player_flag(F.col("value")).alias("flag")))
    changes = running_max(flags, key, ["at"], F.struct("at", "flag"), "last", day("at"), before=True).where(
        ~F.col("flag").eqNullSafe(F.col("last.flag"))).select("player_id", "at", "flag", (-F.col("at")).alias("back"))
    periods = running_max(changes, key, ["back"], F.col("back"), "next", day("back"), before=True)

    played = ledger.join(changes.select("player_id").distinct(), "player_id", "left_semi").select(
        "player_id", F.unix_micros(F.col("round_time").cast("timestamp")).alias("at"), F.lit(None).cast("long").alias("start"),
        "bet_amount", (F.col("net_win") - F.col("bet_amount")).alias("net"))
    starts = changes.select("player_id", "at", F.col("at").alias("start"))
    play = running_max(played.unionByName(starts, allowMissingColumns=True), key, ["at", F.col("start").isNull()],
                       F.col("start"), "since", day("at")).where("start is null and since is not null")
    sums = play.groupBy("player_id", F.col("since").alias("at")).agg(
        F.count(F.lit(1)).alias("rounds"), F.sum("bet_amount").alias("bet"), F.sum("net").alias("net"))
    none = F.lit(0)
    return periods.where("flag is not null").join(sums, ["player_id", "at"], "left").select(
        "player_id", "flag", F.timestamp_micros("at").alias("valid_from"), F.timestamp_micros(-F.col("next")).alias("valid_to"),
        F.coalesce("rounds", none).alias("rounds"), _money(F.coalesce("bet", none)).alias("total_bet"),
        _money(F.coalesce("net", none)).alias("player_net"))
