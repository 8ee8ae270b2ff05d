"""Repairing dead letters, strict loads and added columns.  All rounds are made up for the tests."""

import json
import os

import pytest

from roundhouse.operators.conform import conform_to_ledger, ledger_dead_letters
from roundhouse.operators.ledger import add_column
from roundhouse.schemas import LEDGER_COLUMN_NAMES
from roundhouse.sinks.key_index import KeyIndex
from roundhouse.sinks.table import append_parquet
from roundhouse.streaming.ledger_load import load_batch, load_staged, redrive_dead_letters, run_ledger_load
from tests.rounds import GOLDEN, envelope, frame, golden_records, payload, record


def _ledger(spark, path, rows=()):
    conform_to_ledger(frame(spark, list(rows))).select(*LEDGER_COLUMN_NAMES).write.parquet(path)
    return path


def _changed(i, **fields):
    return payload(GOLDEN[i]) | fields


def test_redrive_repairs_only_clear_faults(spark, scratch_dir):
    broken = [
        record(json.dumps(_changed(0)), 0),                                    # no payload around it
        record(envelope(_changed(1, player_id="007", agent_id="2")), 1),       # ids as text
        record(envelope(_changed(2, round_time="2024-01-01T00:00:01Z")), 2),   # another time format
        record(json.dumps(_changed(3, player_id="8", round_time="2024-01-01T00:00:01Z")), 3),
        record(envelope(_changed(4, player_id="8x")), 4),
        record(envelope(_changed(4, round_time="2024-02-31T00:00:01Z")), 5),
        record(json.dumps({k: v for k, v in _changed(4).items() if k != "currency"}), 6),
        record("{broken", 7), record(None, 8),
        record(envelope(_changed(5, player_id="9")), 9),                       # its round is in the ledger
        record(envelope(_changed(1, player_id="7", bet_amount=99)), 10, seconds=5),  # later than offset 1
    ]
    dead = f"{scratch_dir}/dead"
    ledger_dead_letters(frame(spark, broken)).write.parquet(dead)
    table = _ledger(spark, f"{scratch_dir}/ledger", golden_records()[5:])
    added = redrive_dead_letters(spark, dead, table, f"{scratch_dir}/first")
    got = {r["round_id"]: r for r in added.collect()}
    assert {k: r["error"] for k, r in got.items()} == {
        "R-0-1": "missing_payload", "R-0-2": "type_mismatch", "R-0-3": "bad_timestamp", "R-1-4": "missing_payload"}
    want = {r["round_id"]: r for r in conform_to_ledger(frame(spark, golden_records())).collect()}
    for key, row in got.items():
        assert [row[c] for c in LEDGER_COLUMN_NAMES] == [want[key][c] for c in LEDGER_COLUMN_NAMES]
    left = spark.read.parquet(f"{scratch_dir}/first/remaining").collect()
    values = {r[4]: r[1] for r in broken}
    assert {r["offset"] for r in left} == {4, 5, 6, 7, 8}
    assert all(r["value"] == values[r["offset"]] and r["error"] for r in left)
    assert spark.read.parquet(table).count() == 5
    assert redrive_dead_letters(spark, dead, table, f"{scratch_dir}/second").count() == 0
    table = _ledger(spark, f"{scratch_dir}/indexed", golden_records()[5:])
    index = KeyIndex(spark, f"{scratch_dir}/keys", spark.read.parquet(table), buckets=8)
    again = [redrive_dead_letters(spark, dead, table, f"{scratch_dir}/{n}", index=index).count() for n in ("third", "fourth")]
    assert again == [4, 0] and spark.read.parquet(table).count() == 5


def test_strict_load_writes_nothing_on_a_conflict(spark, scratch_dir):
    table = _ledger(spark, f"{scratch_dir}/ledger", golden_records()[:1])
    batch = frame(spark, [*golden_records(), record("{broken", 9)])
    with pytest.raises(ValueError, match="R-0-1"):
        load_batch(spark, batch, 0, table, f"{scratch_dir}/dead", strict=True)
    assert spark.read.parquet(table).count() == 1 and not os.path.exists(f"{scratch_dir}/dead")


def test_load_fills_an_added_column(spark, scratch_dir):
    first = spark.read.parquet(_ledger(spark, f"{scratch_dir}/old", golden_records()[:1]))
    table = f"{scratch_dir}/ledger"
    add_column(first, "channel", "string", "web", "agent_id").write.parquet(table)
    load_batch(spark, frame(spark, golden_records()), 0, table, f"{scratch_dir}/dead", defaults={"channel": "web"})
    rows = spark.read.parquet(table).collect()
    assert len(rows) == len(GOLDEN) and {r["channel"] for r in rows} == {"web"}


def _topic(spark, path, *files):
    """A topic folder of one file per list of records, in order of arrival."""
    for rows in files:
        frame(spark, rows).coalesce(1).write.mode("append").parquet(path)
    return path


def test_indexed_load_reads_only_the_keys_it_may_meet(spark, scratch_dir):
    table = _ledger(spark, f"{scratch_dir}/ledger", golden_records()[:2])
    index = KeyIndex(spark, f"{scratch_dir}/keys", spark.read.parquet(table), buckets=64)
    rows = conform_to_ledger(frame(spark, golden_records()[1:4])).select(*LEDGER_COLUMN_NAMES)
    near = index.near(rows)
    assert near.select("bucket").distinct().count() <= 3
    fresh = index.unwritten(rows, "first", spark.read.parquet(table))
    plan = fresh._jdf.queryExecution().toString()
    assert "/keys" in plan and "/ledger" not in plan and {r["round_id"] for r in fresh.collect()} == {"R-0-3", "R-1-4"}


@pytest.mark.parametrize("written", ["nothing", "keys", "keys and rows"])
def test_indexed_load_completes_what_a_stopped_one_began(spark, scratch_dir, written):
    table = _ledger(spark, f"{scratch_dir}/ledger", golden_records()[:1])
    index = KeyIndex(spark, f"{scratch_dir}/keys", spark.read.parquet(table), buckets=4)
    batch, dead = frame(spark, [*golden_records(), *golden_records()]), f"{scratch_dir}/dead"

    def stops(rows, path):
        if written == "keys and rows":
            append_parquet(rows, path)
        raise OSError("stopped for the test")

    if written != "nothing":
        with pytest.raises(OSError):
            load_batch(spark, batch, 0, table, dead, retries=0, append=stops, index=index)
    for batch_id in (0, 0, 1):
        load_batch(spark, batch, batch_id, table, dead, index=index)
        assert sorted(r["round_id"] for r in spark.read.parquet(table).collect()) == sorted(g[0] for g in GOLDEN)


@pytest.mark.parametrize("indexed", [False, True])
def test_a_conflict_in_the_last_batch_leaves_the_ledger_as_it_was(spark, scratch_dir, indexed):
    rows, work = golden_records(), scratch_dir
    table = _ledger(spark, f"{work}/ledger", rows[:1])
    index = KeyIndex(spark, f"{work}/keys", spark.read.parquet(table)) if indexed else None
    source = _topic(spark, f"{work}/topic", rows[1:3], rows[3:4], [record("{broken", 8), record(rows[1][1], 9, seconds=9)])
    job = lambda: run_ledger_load(spark, source, table, f"{work}/dead", f"{work}/ckpt", max_files_per_trigger=1,
                                  stage_dir=f"{work}/stage", strict=True, index=index)
    for _ in range(2):
        with pytest.raises(ValueError, match="R-0-2"):
            job()
        assert spark.read.parquet(table).count() == 1 and not os.path.exists(f"{work}/dead")
    load_staged(spark, f"{work}/stage", table, f"{work}/dead", strict=False, index=index)
    assert spark.read.parquet(table).count() == 4 and spark.read.parquet(f"{work}/dead").count() == 1
    _topic(spark, source, rows[4:])
    for _ in range(2):
        job()
        assert spark.read.parquet(table).count() == 6


def test_a_repeated_field_name_is_kept_in_any_session(spark, scratch_dir):
    twice = envelope(payload(GOLDEN[0])).replace('"currency":"CNY"', '"currency":"USD","currency":"CNY"')
    source = _topic(spark, f"{scratch_dir}/topic", [record(twice, 0)])
    table = _ledger(spark, f"{scratch_dir}/ledger")
    session = spark.newSession()
    session.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    run_ledger_load(session, source, table, f"{scratch_dir}/dead", f"{scratch_dir}/ckpt")
    assert [r["currency"] for r in spark.read.parquet(table).collect()] == ["CNY"]


def test_a_time_with_a_line_break_is_a_dead_letter(spark):
    late = record(envelope(_changed(0, round_time="2024-01-01 00:00:00\n")), 0)
    assert [r["error"] for r in ledger_dead_letters(frame(spark, [late])).collect()] == ["bad_timestamp"]


def test_a_batch_is_kept_without_the_messages_of_good_rounds(spark, scratch_dir):
    table, held = f"{scratch_dir}/ledger", []
    conform_to_ledger(frame(spark, golden_records()[:1])).select(*LEDGER_COLUMN_NAMES).write.parquet(table)
    # Made up: rounds with a long field that the ledger ignores, and one broken message.
    long = [record(envelope(payload(r) | {"note": "x" * 500_000}), i, key=r[0]) for i, r in enumerate(GOLDEN)]
    broken = record("{broken", 99, key="R-9-9")

    def append(rows, path):
        append_parquet(rows, path)
        held.append(sum(i.memSize() + i.diskSize() for i in spark.sparkContext._jsc.sc().getRDDStorageInfo()))

    load_batch(spark, frame(spark, [*long, broken]), 0, table, f"{scratch_dir}/dead", append=append)
    assert held[0] < 500_000
    dead = spark.read.parquet(f"{scratch_dir}/dead").collect()
    assert [(bytes(r["key"]), bytes(r["value"])) for r in dead] == [(b"R-9-9", b"{broken")]
    assert spark.read.parquet(table).count() == len(GOLDEN)
