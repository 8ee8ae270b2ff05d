"""Streaming jobs equal their batch forms across batches, stops and restarts."""

import os

import pytest
from pyspark.sql import functions as F

from roundhouse.operators import kv, netwin
from roundhouse.schemas import RECORD_COLUMNS, RECORD_ID
from roundhouse.sources.topics import read_records, read_records_stream
from roundhouse.streaming.archive import archive_contents, read_archive, run_archive
from roundhouse.streaming.ledger_load import run_ledger_load
from roundhouse.sinks.topic import latest_records, publish_batch
from roundhouse.streaming.netwin_live import compact_changelog, run_netwin_live, run_netwin_topic
from roundhouse.streaming.risk_live import run_risk_feed_live, store_contents


@pytest.fixture(scope="module")
def topic_parts(spark, data_root, tmp_path_factory):
    """The sf0.01 topic split by offset into three record files, plus the whole."""
    src = os.path.join(data_root, "sf0.01", "round_messages.parquet")
    whole = read_records(spark, src)
    folder = str(tmp_path_factory.mktemp("topic"))
    bounds = [(0, 400), (400, 900), (900, 1 << 40)]
    for i, (lo, hi) in enumerate(bounds):
        (whole.filter((F.col("offset") >= lo) & (F.col("offset") < hi)).coalesce(1)
         .write.parquet(os.path.join(folder, f"part{i}")))
    return whole, folder


def _staged(folder, tmp, n):
    """A source folder holding the first ``n`` part files."""
    import shutil
    src = os.path.join(tmp, "source")
    os.makedirs(src, exist_ok=True)
    for i in range(n):
        for name in os.listdir(os.path.join(folder, f"part{i}")):
            if name.endswith(".parquet") and not os.path.exists(os.path.join(src, f"{i}-{name}")):
                shutil.copy(os.path.join(folder, f"part{i}", name), os.path.join(src, f"{i}-{name}"))
    return src


def _as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_netwin_live_equals_batch_across_restarts(spark, topic_parts, tmp_path):
    whole, folder = topic_parts
    tmp = str(tmp_path)
    for n in (1, 3, 3):  # first file, stop; two more files; restart with nothing new
        src = _staged(folder, tmp, n)
        run_netwin_live(spark, src, f"{tmp}/log", f"{tmp}/ckpt", max_files_per_trigger=1)
    live = _as_dict(compact_changelog(spark, f"{tmp}/log"), "player_game_key", "net_win")
    batch = _as_dict(netwin.player_game_netwin(whole), "player_game_key", "net_win")
    assert live.keys() == batch.keys()
    assert live == pytest.approx(batch, abs=1e-6)


def test_risk_feed_live_equals_batch_and_replay_is_harmless(spark, topic_parts, tmp_path):
    whole, folder = topic_parts
    tmp = str(tmp_path)
    for n in (2, 3):
        src = _staged(folder, tmp, n)
        run_risk_feed_live(spark, src, f"{tmp}/store", f"{tmp}/ckpt", max_files_per_trigger=1)
    live = _as_dict(store_contents(spark, f"{tmp}/store"), "key", "value")
    # Replay every batch into a second store from a fresh checkpoint: same contents.
    run_risk_feed_live(spark, _staged(folder, tmp, 3), f"{tmp}/store", f"{tmp}/ckpt2")
    again = _as_dict(store_contents(spark, f"{tmp}/store"), "key", "value")
    batch = _as_dict(kv.risk_feed(whole), "key", "value")
    assert live == batch == again


def test_ledger_load_is_replay_safe(spark, data_root, topic_parts, tmp_path):
    whole, folder = topic_parts
    tmp = str(tmp_path)
    ledger = spark.read.parquet(os.path.join(data_root, "sf0.01", "ledger_rounds.parquet"))
    ledger.write.parquet(f"{tmp}/ledger")
    src = _staged(folder, tmp, 3)
    run_ledger_load(spark, src, f"{tmp}/ledger", f"{tmp}/dead", f"{tmp}/ckpt", max_files_per_trigger=1)
    first = spark.read.parquet(f"{tmp}/ledger").count()
    # A second job with a fresh checkpoint re-delivers everything: nothing is added.
    run_ledger_load(spark, src, f"{tmp}/ledger", f"{tmp}/dead", f"{tmp}/ckpt2")
    after = spark.read.parquet(f"{tmp}/ledger")
    assert after.count() == first
    assert after.select("round_id").distinct().count() == first
    from roundhouse.operators.ledger import ledger_new_rows
    assert first == ledger.count() + ledger_new_rows(whole, ledger).count()


def test_ledger_load_never_creates_the_table(spark, topic_parts, tmp_path):
    _, folder = topic_parts
    with pytest.raises(FileNotFoundError):
        run_ledger_load(spark, folder, str(tmp_path / "missing"), str(tmp_path / "dead"),
                        str(tmp_path / "ckpt"))


def test_live_jobs_take_a_record_frame(spark, topic_parts, tmp_path):
    _, folder = topic_parts
    src = _staged(folder, str(tmp_path), 1)
    stream = read_records_stream(spark, src)
    run_netwin_live(spark, stream, f"{tmp_path}/log", f"{tmp_path}/c1")
    run_risk_feed_live(spark, stream, f"{tmp_path}/store", f"{tmp_path}/c2")
    first = read_records(spark, src)
    assert compact_changelog(spark, f"{tmp_path}/log").count() == netwin.player_game_netwin(first).count()
    assert store_contents(spark, f"{tmp_path}/store").count() == kv.risk_feed(first).count()


def test_published_totals_count_every_record_and_replays_add_nothing(spark, topic_parts, tmp_path):
    whole, folder = topic_parts
    tmp = str(tmp_path)
    batches = []

    def publish(totals, batch):
        publish_batch(totals, f"{tmp}/topic", "totals", batch)
        first = spark.read.parquet(f"{tmp}/topic").select(*RECORD_ID, "key", "value").collect()
        publish_batch(totals, f"{tmp}/topic", "totals", batch)  # as after a stop before the commit
        again = spark.read.parquet(f"{tmp}/topic")
        assert sorted(first) == sorted(again.select(*RECORD_ID, "key", "value").collect())
        assert again.select(*RECORD_ID).distinct().count() == len(first)
        batches.append(batch)

    for n in (1, 3, 3):
        run_netwin_topic(spark, _staged(folder, tmp, n), publish, f"{tmp}/ckpt", max_files_per_trigger=1)
    whole.coalesce(1).write.mode("append").parquet(f"{tmp}/source")  # every record comes again
    run_netwin_topic(spark, f"{tmp}/source", publish, f"{tmp}/ckpt")
    assert len(batches) == 4
    last = latest_records(spark.read.parquet(f"{tmp}/topic"))
    live = {r["key"].decode(): float(r["value"]) for r in last.collect()}
    once = netwin.netwin_totals(netwin.keyed_rounds(whole.withColumn("topic", F.expr("uuid()"))))
    assert live == pytest.approx({k: 2 * v for k, v in _as_dict(once, "player_game_key", "net_win").items()}, abs=1e-6)


def test_archive_holds_every_record_once_across_restarts_and_repeats(spark, topic_parts, tmp_path):
    whole, folder = topic_parts
    tmp = str(tmp_path)
    for n in (1, 3, 3):
        run_archive(spark, _staged(folder, tmp, n), f"{tmp}/archive", f"{tmp}/ckpt", max_files_per_trigger=1)
    # The same files under a new checkpoint come as new batches, and add nothing.
    run_archive(spark, _staged(folder, tmp, 3), f"{tmp}/archive", f"{tmp}/ckpt2", max_files_per_trigger=1)
    records = whole.distinct()
    archived = read_archive(spark, f"{tmp}/archive")
    assert archived.count() == records.count()
    assert archived.exceptAll(records).isEmpty()
    day = archive_contents(spark, f"{tmp}/archive").agg(F.min("day")).first()[0]
    first = read_archive(spark, f"{tmp}/archive", last_day=str(day))
    assert first.count() == records.where(F.to_date("timestamp") == F.lit(day)).count() > 0
