"""Net-win totals and round reports on the hand-made golden rounds."""

import pytest

from roundhouse.operators import conform, netwin, offsets, reports
from tests.rounds import GOLDEN, envelope, frame, golden_records, payload, record

EXPECTED = {
    "7_SLOT_FORTUNE_TIGER": 42.5,
    "7_SLOT_GOLDEN_DRAGON": 10.0,
    "8_SLOT_FORTUNE_TIGER": -2.5,
    "8_SLOT_MEGA_WHEEL": 499.0,
    "9_SLOT_FRUIT_PARTY": -0.798,
}


@pytest.fixture(scope="module")
def golden(spark):
    return frame(spark, golden_records())


def _totals(df):
    return {r["player_game_key"]: float(r["net_win"]) for r in df.collect()}


def test_totals(golden):
    got = _totals(netwin.player_game_netwin(golden))
    assert got.keys() == EXPECTED.keys()
    for k, v in EXPECTED.items():
        assert got[k] == pytest.approx(v, abs=1e-9)


def test_decimal_totals(golden):
    got = _totals(netwin.player_game_netwin_decimal(golden))
    assert got == pytest.approx(EXPECTED, abs=1e-12)


def test_redelivery_counts_again_unless_deduped(spark):
    rows = golden_records()
    again = payload(GOLDEN[1])
    rows.append(record(envelope(again), 99, key="R-0-2", seconds=60))
    rows.append(rows[0])  # the same record read twice is one record
    df = frame(spark, rows)
    assert _totals(netwin.player_game_netwin(df))["7_SLOT_FORTUNE_TIGER"] == pytest.approx(95.0)
    assert _totals(netwin.player_game_netwin_deduped(df))["7_SLOT_FORTUNE_TIGER"] == pytest.approx(42.5)


def test_changelog_runs_then_totals(golden):
    log = netwin.netwin_changelog(golden).filter("player_game_key = '7_SLOT_FORTUNE_TIGER'")
    runs = [r["running_net_win"] for r in log.orderBy("round_id").collect()]
    assert runs == pytest.approx([-10.0, 42.5])


def test_top_k_orders_by_total_then_key(golden):
    top = netwin.top_player_games(netwin.player_game_netwin(golden), 2).collect()
    assert [(r["rank"], r["player_game_key"]) for r in top] == [
        (1, "8_SLOT_MEGA_WHEEL"), (2, "7_SLOT_FORTUNE_TIGER")]


def test_rtp_payout_tiers_balances(spark, golden):
    rounds = conform.settled_rounds(golden)
    rtp = {r["game_code"]: r["rtp"] for r in reports.rtp(rounds, ["game_code"]).collect()}
    assert rtp["SLOT_FORTUNE_TIGER"] == pytest.approx(2.6)
    tiers = {r["round_id"]: r["tier"] for r in
             rounds.select("round_id", reports.payout_tier().alias("tier")).collect()}
    assert tiers == {"R-0-1": "loss", "R-0-2": "big", "R-0-3": "free_spin", "R-1-4": "small",
                     "R-1-5": "jackpot", "R-1-6": "small"}
    doubles = reports.distinct_valid_rounds(golden)
    assert reports.balance_mismatches(doubles).count() == 0
    # After rounding to cents, R-1-6 no longer balances: 100.01 - 1.00 + 0.21 = 99.22 vs 99.21.
    cents = reports.balance_mismatches(rounds, tolerance=0.001).collect()
    assert [r["round_id"] for r in cents] == ["R-1-6"]


def test_throughput_per_second(golden, spark):
    rows = [record(envelope(payload(r)), i, key=r[0], seconds=s)
            for i, (r, s) in enumerate(zip(GOLDEN, [0, 0, 1, 1, 1, 3]))]
    per = offsets.throughput(frame(spark, rows)).orderBy("second_start").collect()
    assert [(r["records"], r["running_total"]) for r in per] == [(2, 2), (3, 5), (1, 6)]
