"""Skew-safe ordered computations against brute force on generated data."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from roundhouse.operators.alerts import loss_limit_breaches
from roundhouse.operators.conform import settled_rounds
from roundhouse.operators.decode import decode_schemaless, self_described_fields
from roundhouse.operators.netwin import netwin_changelog
from roundhouse.operators.ordered import running_max, running_sum, session_starts
from roundhouse.session import written
from tests.rounds import frame, golden_records


def _rows(seed=7, n=3000):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(n):
        # One hot key with a third of the rows, the rest spread thin.
        key = "hot" if rnd.random() < 0.34 else f"k{rnd.randrange(40)}"
        t = base + dt.timedelta(seconds=rnd.randrange(0, 3 * 86400) // 7 * 7)
        rows.append((i, key, t, float(rnd.randint(-50, 50))))
    return rows


def test_running_sum_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, key string, t timestamp_ntz, v double")
    out = running_sum(df, "key", ["t", "id"], "v", "run", F.date_trunc("hour", "t"))
    got = {r["id"]: r["run"] for r in out.collect()}
    expected = {}
    for key in {r[1] for r in rows}:
        acc = 0.0
        for r in sorted((r for r in rows if r[1] == key), key=lambda r: (r[2], r[0])):
            acc += r[3]
            expected[r[0]] = acc
    assert got == pytest.approx(expected)


@pytest.mark.parametrize("gap", [60, 1800, 7200])
def test_sessions_match_brute_force(spark, gap):
    rows = _rows(seed=gap)
    df = spark.createDataFrame(rows, "id long, key string, t timestamp_ntz, v double")
    out = session_starts(df, "key", "t", gap)
    got = {r["id"]: r["session_start"] for r in out.collect()}
    expected = {}
    for key in {r[1] for r in rows}:
        start = prev = None
        for r in sorted((r for r in rows if r[1] == key), key=lambda r: r[2]):
            if prev is None or (r[2] - prev).total_seconds() > gap:
                start = r[2]
            expected[r[0]] = start
            prev = r[2]
    assert got == expected


def test_running_max_gives_the_greatest_so_far_and_the_row_before(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, key string, t timestamp_ntz, v double")
    hour = F.date_trunc("hour", "t")
    most = {r["id"]: r["most"] for r in running_max(df, ["key"], ["t", "id"], F.col("v"), "most", hour).collect()}
    last = {r["id"]: r["last"] for r in running_max(
        df, ["key"], ["t", "id"], F.struct("t", "id", "v"), "last", hour, before=True).collect()}
    for key in {r[1] for r in rows}:
        so_far, previous = None, None
        for i, _, _, v in sorted((r for r in rows if r[1] == key), key=lambda r: (r[2], r[0])):
            so_far = v if so_far is None else max(so_far, v)
            assert most[i] == so_far
            assert (last[i] and last[i]["id"]) == previous
            previous = i


def test_bucket_totals_of_parsed_messages_are_not_broadcast(spark):
    breaches = loss_limit_breaches(settled_rounds(written(frame(spark, golden_records()), "records")), limit=10)
    assert "Broadcast" not in breaches._jdf.queryExecution().executedPlan().toString()
    assert [(r["player_id"], r["round_id"], r["later_rounds"]) for r in breaches.collect()] == [(7, "R-0-1", 2)]


def test_changelog_merges_its_bucket_totals(spark):
    changes = netwin_changelog(written(frame(spark, golden_records()), "records"))
    assert "Broadcast" not in changes._jdf.queryExecution().executedPlan().toString()
    last = {r["player_game_key"]: r["running_net_win"] for r in changes.orderBy("offset").collect()}
    assert last["7_SLOT_FORTUNE_TIGER"] == 42.5


@pytest.mark.parametrize("decode, rows", [(decode_schemaless, 12), (self_described_fields, 72)])
def test_copies_are_dropped_before_messages_are_taken_apart(spark, decode, rows):
    fields = decode(written(frame(spark, golden_records() * 2), "records"))
    above = fields._jdf.queryExecution().executedPlan().toString().split("Union")[0]
    assert "Exchange" not in above
    assert fields.count() == rows
