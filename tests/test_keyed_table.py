"""The bucketed key-value table: what a write changes and what it leaves.  All entries are made up for the tests."""

import os

from roundhouse.operators import kv
from roundhouse.plans import jobs
from roundhouse.sinks.keyed_table import KeyedTable

SCHEMA = "key string, value string"


def _rows(spark, entries):
    return spark.createDataFrame(list(entries.items()), SCHEMA)


def _contents(table):
    return {r["key"]: r["value"] for r in table.read().collect()}


def test_a_write_replaces_its_keys_and_rewrites_only_their_buckets(spark, scratch_dir):
    store = KeyedTable(spark, f"{scratch_dir}/store", SCHEMA, buckets=16)
    assert _contents(store) == {} and store.lookup("k1").count() == 0
    entries = {f"k{i}": str(i) for i in range(300)} | {"empty": "", "null": None}
    assert len(store.set_rows(_rows(spark, entries))) == 16
    before = store.folders()
    change = {"k5": "five", "new": "n", "K5": "another key"}
    touched = store.set_rows(_rows(spark, change))
    assert 1 <= len(touched) <= 3 and _contents(store) == entries | change
    after = store.folders()
    assert {b for b in after if after[b] != before[b]} == set(touched)
    assert [r["value"] for r in store.lookup("k5").collect()] == ["five"]


def test_a_repeated_or_failed_write_changes_nothing(spark, scratch_dir):
    store = KeyedTable(spark, f"{scratch_dir}/store", SCHEMA, buckets=4)
    entries = {f"k{i}": None if i % 7 == 0 else str(i) for i in range(50)}
    store.set_rows(_rows(spark, entries))
    folders = store.folders()
    assert store.set_rows(_rows(spark, entries)) == [] and store.folders() == folders
    # A write that stopped half way leaves a folder without its completion mark.
    _rows(spark, {"k1": "half"}).write.parquet(f"{store.path}/write=1/bucket=0")
    assert _contents(store) == entries
    store.set_rows(_rows(spark, {"k1": "whole"}))
    # The number of buckets is the table's own.
    again = KeyedTable(spark, f"{scratch_dir}/store", SCHEMA, buckets=99)
    assert again.buckets == 4 and _contents(again) == entries | {"k1": "whole"}


def test_feeding_a_store_that_holds_keys(spark, data_root):
    for folder in ("sf0.001", "odd"):
        folder = os.path.join(data_root, folder)
        got = {r["key"]: (r["value"], r["set_by_feed"]) for r in jobs.risk_store_load(spark, folder, 8).collect()}
        feed = {r["key"]: (r["value"], True) for r in kv.risk_feed(jobs.records(spark, folder)).collect()}
        held = {r["key"]: (r["value"], False) for r in jobs.kv_current_state(spark, folder).collect()}
        assert got == held | feed and len(feed) > 100 and len(held) > 100
