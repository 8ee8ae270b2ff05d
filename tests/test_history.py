"""Reports along a game's or player's history, on small made-up rounds."""

import datetime as dt
from decimal import Decimal

from roundhouse.operators import history

T0 = dt.datetime(2026, 3, 1)
LEDGER = ("round_id string, player_id long, game_code string, bet_amount decimal(18,2), net_win decimal(18,2), "
          "round_time timestamp_ntz")


def _round(n, seconds, bet, win, player=1, game="G"):
    return (f"r{n}", player, game, Decimal(bet), Decimal(win), T0 + dt.timedelta(seconds=seconds))


def test_reserve_counts_from_an_earlier_peak_and_names_the_first_lowest_round(spark):
    rounds = [_round(1, 0, 10, 0), _round(2, 30, 0, 4), _round(3, 90, 0, 9), _round(4, 100, 0, 0), _round(5, 300, 5, 0),
              _round(6, 0, 3, 1, game="never falls")]
    got = {r["game_code"]: r for r in history.house_reserve(spark.createDataFrame(rounds, LEDGER)).collect()}
    assert (got["G"]["reserve"], got["G"]["low_round_id"], got["G"]["final_result"]) == (13, "r3", 2)
    assert (got["never falls"]["reserve"], got["never falls"]["low_round_id"], got["never falls"]["low_time"]) == (0, None, None)


def test_features_count_rounds_at_the_window_edge_and_not_at_the_same_time(spark):
    day = 86400
    rounds = [_round(1, 0, 1, 7), _round(2, 1, 2, 0), _round(3, day, 4, 0), _round(4, day, 8, 0), _round(5, day + 1, 1, 0),
              _round(6, 9 * day, 1, 0)]
    got = {r["round_id"]: r for r in history.round_risk_features(spark.createDataFrame(rounds, LEDGER)).collect()}
    seen = {i: (r["rounds_before"], r["bet_before"], r["largest_win_before"], r["seconds_since_previous"]) for i, r in got.items()}
    assert seen == {"r1": (0, 0, None, None), "r2": (1, 1, 7, 1.0), "r3": (2, 3, 7, day - 1.0), "r4": (2, 3, 7, day - 1.0),
                    "r5": (3, 14, 0, 1.0), "r6": (0, 0, None, 8 * day - 1.0)}


def test_payout_shift_is_one_where_distributions_do_not_overlap(spark):
    rounds = [_round(i, i, 10, 1) for i in range(50)] + [_round(100 + i, 1000 + i, 10, 20) for i in range(50)]
    counts = history.payout_counts(spark.createDataFrame(rounds, LEDGER), str(T0 + dt.timedelta(seconds=500)))
    assert [tuple(r) for r in history.payout_shift(counts).collect()] == [("G", 50, 50, 1.0, True)]


def test_a_flag_written_again_continues_its_period_and_a_delete_ends_it(spark):
    at = lambda s: (T0 + dt.timedelta(seconds=s)).replace(tzinfo=dt.timezone.utc)
    flag = lambda f: f'{{"flag":"{f}"}}'
    writes = [("risk:player:1", flag("watch"), at(10)), ("risk:player:1", flag("watch"), at(20)), ("risk:player:1", None, at(30)),
              ("risk:player:1", flag("block"), at(2 * 86400)), ("risk:player:01", flag("block"), at(5)), ("risk:player:1\n", flag("x"), at(5))]
    rounds = [_round(1, 9, 1, 0), _round(2, 10, 1, 0), _round(3, 29, 1, 5), _round(4, 30, 1, 0), _round(5, 3 * 86400, 2, 0)]
    got = history.flag_periods(spark.createDataFrame(writes, "key string, value string, written_at timestamp"),
                               spark.createDataFrame(rounds, LEDGER)).orderBy("valid_from").collect()
    assert [(r["flag"], r["rounds"], r["total_bet"], r["player_net"], r["valid_to"] is None) for r in got] == [
        ("watch", 2, 2, 3, False), ("block", 1, 2, -2, True)]
