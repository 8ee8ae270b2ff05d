"""Repeated writes, whole JSON values, very large amounts.  All rounds are made up."""

import pytest
from pyspark.sql import functions as F

from roundhouse.operators import netwin, offsets
from roundhouse.operators.decode import validate_records
from roundhouse.sinks.kv import read_kv_table, write_kv_table
from roundhouse.sinks.topic import to_records, write_topic_folder
from roundhouse.streaming.fan_out import fan_out
from tests.rounds import GOLDEN, envelope, frame, payload, record

WHOLE = envelope(payload(GOLDEN[0]))


def errors(spark, values):
    rows = validate_records(frame(spark, [record(v, i) for i, v in enumerate(values)])).collect()
    return [r["error"] for r in sorted(rows, key=lambda r: r["offset"])]


def test_only_one_complete_object_is_valid(spark):
    values = [WHOLE, WHOLE + "}", WHOLE + ' {"x": 1}', WHOLE + "," + WHOLE, WHOLE + "] , [" + WHOLE, " " + WHOLE + "\n"]
    assert errors(spark, values) == [None, *["malformed_json"] * 4, None]


def test_a_repeated_field_name_is_valid(spark):
    assert errors(spark, ['{"schema": 1, ' + WHOLE[1:]]) == [None]


def test_decimal_totals_hold_very_large_amounts(spark):
    def total(won):
        value = envelope(payload(GOLDEN[0]) | {"net_win": won, "bet_amount": 1})
        return netwin.player_game_netwin_decimal(frame(spark, [record(value, 0)])).collect()[0]["net_win"]

    assert total(10 ** 30) == 10 ** 30 - 1
    with pytest.raises(Exception, match="does not fit"):
        total(10 ** 36)


def test_appends_to_a_topic_continue_its_offsets(spark, scratch_dir):
    path = f"{scratch_dir}/topic"
    for part in ("a", "b", "c"):
        rows = spark.range(40).select(F.col("id").cast("string").cast("binary").alias("key"), F.lit(part).cast("binary").alias("value"))
        write_topic_folder(to_records(rows, "t"), path)
    got = spark.read.parquet(path)
    assert got.count() == got.select("partition", "offset").distinct().count() == 120


def test_store_writes_leave_other_keys(spark, scratch_dir):
    path = f"{scratch_dir}/store"
    write_kv_table(spark.createDataFrame([("risk:round:1", "x"), ("netwin:1", "1")], "key string, value string"), path)
    write_kv_table(spark.createDataFrame([("netwin:1", "2"), ("netwin:2", "3")], "key string, value string"), path)
    assert {r["key"]: r["value"] for r in read_kv_table(spark, path).collect()} == {
        "risk:round:1": "x", "netwin:1": "2", "netwin:2": "3"}


def test_lag_lists_every_group_for_every_partition(spark):
    records = spark.createDataFrame([(None, None, t, 0, o, None) for t in "ab" for o in range(3)],
                                    "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    commits = spark.createDataFrame([("g", "a", 0, 2), ("h", "b", 0, 1)], "group_id string, topic string, partition int, committed_offset long"
                                    ).withColumn("commit_time", F.current_timestamp())
    got = {(r["group_id"], r["topic"]): r["lag"] for r in offsets.consumer_lag(records, commits).collect()}
    assert got == {("g", "a"): 1, ("g", "b"): 3, ("h", "a"): 3, ("h", "b"): 2}
    assert offsets.resume_from_commits(records, commits, "g").count() == 4


def test_a_failing_sink_leaves_the_others_finished():
    done = []

    def broken():
        raise ValueError("x" * 500)

    got = fan_out({"bad": broken, "good": lambda: done.append(1)})
    assert got["good"] == "ok" and done == [1] and got["bad"].endswith("x" * 500)
