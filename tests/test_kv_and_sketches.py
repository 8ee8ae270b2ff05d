"""Key-value store rules, risk feed layouts, sketches' error bounds and round trips."""

import datetime as dt
import json
import math
import os

import pytest
from pyspark.sql import functions as F

from roundhouse.operators import conform, decode, encode, kv, netwin, sketches
from roundhouse.plans import jobs
from roundhouse.sinks.topic import to_records

T0 = dt.datetime(2026, 3, 1, 0, 0, 0)


def _writes(spark, rows):
    """A store write log made up for the test."""
    return spark.createDataFrame(rows, "key string, value string, written_at timestamp")


def test_latest_write_wins_and_ties(spark):
    w = _writes(spark, [
        ("a", "1", T0), ("a", "2", T0 + dt.timedelta(seconds=1)),
        ("b", None, T0), ("b", "x", T0),            # value beats delete at the same time
        ("c", "x", T0), ("c", None, T0 + dt.timedelta(seconds=5)),  # deleted
        ("d", "y", T0), ("d", "z", T0),             # greater text wins
        ("RISK:ROUND:1", "u", T0), ("risk:rounds:1", "v", T0), ("risk:round:1", "w", T0),
    ])
    cur = {r["key"]: r["value"] for r in kv.current_state(w).collect()}
    assert cur == {"a": "2", "b": "x", "d": "z", "RISK:ROUND:1": "u", "risk:rounds:1": "v",
                   "risk:round:1": "w"}
    assert [r["key"] for r in kv.scan_keys(w).collect()] == ["risk:round:1"]
    assert kv.lookup(w, "c").count() == 0
    assert kv.lookup(w, "a").first()["value"] == "2"


def test_expire_is_idempotent(spark):
    w = _writes(spark, [("risk:round:1", "a", T0), ("risk:round:2", "b", T0 + dt.timedelta(days=3)),
                        ("risk:player:1", "c", T0)])
    once = kv.expire(w, "2026-03-08 00:00:00")
    assert {r["key"] for r in once.collect()} == {"risk:round:2", "risk:player:1"}
    twice = kv.expire(once.select("key", "value", "written_at"), "2026-03-08 00:00:00")
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_risk_feed_keeps_json_types_and_hash_layout(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    feed = jobs.risk_feed(spark, d).limit(50).collect()
    for row in feed:
        assert row["key"].startswith("risk:round:")
        doc = json.loads(row["value"])
        assert set(doc) <= set(kv.RISK_FIELDS)
    hashed = jobs.risk_feed_hash(spark, d)
    assert set(r["field"] for r in hashed.select("field").distinct().collect()) <= set(kv.RISK_FIELDS)


def test_field_list_must_match(spark, data_root):
    recs = jobs.records(spark, os.path.join(data_root, "sf0.001"))
    with pytest.raises(ValueError):
        kv.risk_feed(recs, fields=["schema", "payload"])


def test_sketches_within_bounds(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    rounds = jobs.settled(spark, d)
    exact = {(r[0], r[1]): r[2] for r in rounds.groupBy(F.to_date("round_time"), "game_code")
             .agg(F.count_distinct("player_id")).collect()}
    for r in sketches.distinct_players(rounds).collect():
        assert abs(r["players_estimate"] - exact[(r["day"], r["game_code"])]) <= 0.05 * exact[(r["day"], r["game_code"])]
    bets = {}
    for r in rounds.select("game_code", F.col("bet_amount").cast("double")).collect():
        bets.setdefault(r[0], []).append(r[1])
    for r in sketches.bet_quantiles(rounds).collect():
        xs = sorted(bets[r["game_code"]])
        n = len(xs)
        for q, v in [(0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])]:
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert xs[lo - 1] <= v <= xs[hi - 1]
    recs = jobs.records(spark, d)
    est = sketches.state_keys(recs).first()
    keys = netwin.player_game_netwin(recs).count()
    assert abs(est["keys_estimate"] - keys) <= 0.05 * keys


def test_heavy_hitters_exact_support(spark, data_root):
    recs = jobs.records(spark, os.path.join(data_root, "sf0.1"))
    keyed = netwin.keyed_rounds(recs)
    n = keyed.count()
    counts = {r[0]: r[1] for r in keyed.groupBy("player_game_key").count().collect()}
    got = {r[0]: r[1] for r in sketches.heavy_hitters(recs, 0.01).collect()}
    assert set(got) == {k for k, c in counts.items() if c >= 0.01 * n}
    for k, v in got.items():
        assert abs(v - counts[k]) <= 0.001 * n


def test_ledger_rows_round_trip_through_messages(spark, data_root):
    ledger = spark.read.parquet(os.path.join(data_root, "sf0.01", "ledger_rounds.parquet"))
    recs = to_records(encode.encode_envelope(ledger, "round_id"), "slot_rounds")
    assert decode.validate_records(recs).filter("error IS NOT NULL").count() == 0
    back = conform.conform_to_ledger(recs).drop("topic", "partition", "offset")
    assert back.exceptAll(ledger).count() == 0 and ledger.exceptAll(back).count() == 0
