"""The named jobs over a folder of tables.

Tables: ``round_messages`` (the topic, as records), ``ledger_rounds`` (the
relational ledger), ``offset_commits`` (consumer-group commit log) and
``kv_writes`` (write log of the key-value risk store), one parquet each.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from roundhouse.operators import (
    alerts, conform, decode, encode, history, kv, ledger, netwin, offsets, quality, reports, sketches, transforms)
from roundhouse.schemas import RECORD_COLUMNS, ROUND_FIELDS
from roundhouse.session import set_job_conf, work_dir, written
from roundhouse.sinks import topic as topic_sink
from roundhouse.sources.topics import distinct_payloads, read_records, read_topics as _read_topics


def _path(data_dir: str, table: str) -> str:
    return os.path.join(data_dir, f"{table}.parquet")


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    set_job_conf(spark)
    return read_records(spark, _path(data_dir, "round_messages"))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    set_job_conf(spark)
    return spark.read.parquet(_path(data_dir, name))


def settled(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Settled rounds with the named columns, or all of them."""
    rounds = records(spark, data_dir)
    return conform.settled_rounds(rounds, columns=list(columns)) if columns else conform.settled_rounds(rounds)


# --- decoding and validation -------------------------------------------------

def validate_round_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """First validation error of every record (NULL when the round is valid)."""
    return decode.validate_records(records(spark, data_dir))


def decode_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows by the declared 12-field schema; wrong kinds become NULL."""
    return decode.decode_rounds(records(spark, data_dir))


def decode_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key text per record and whether it names the payload's round."""
    return decode.decode_keys(records(spark, data_dir))


def decode_schemaless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level JSON fields of every object value, with JSON type and text."""
    return decode.decode_schemaless(records(spark, data_dir))


def decode_self_describing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message's fields, typed by the schema it carries itself.

    Records that do not fit their own schema are written beside the result, with the reason.
    """
    path = work_dir(spark, "self-describing")
    fields = decode.self_described_fields(records(spark, data_dir)).withColumn("fits", F.col("reason").isNull())
    fields.write.partitionBy("fits").parquet(path)
    return spark.read.schema(fields.schema).parquet(path).where("fits").drop("fits", "reason")


def discover_envelope_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct envelope schemas with counts and first appearance."""
    return decode.discover_envelope_schemas(records(spark, data_dir))


def conform_to_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows of valid, conforming records."""
    return conform.conform_to_ledger(records(spark, data_dir))


def ledger_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records the ledger cannot take, unchanged, with their first error, written to a folder of their own."""
    path = work_dir(spark, "dead-letters")
    conform.ledger_dead_letters(records(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


# --- net-win totals -----------------------------------------------------------

def player_game_netwin(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time net result per player and game (the flagship totals)."""
    return netwin.player_game_netwin(records(spark, data_dir))


def player_game_netwin_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time net result summed exactly in decimal."""
    return netwin.player_game_netwin_decimal(records(spark, data_dir))


def player_game_netwin_deduped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net result with redelivered rounds counted once."""
    return netwin.player_game_netwin_deduped(records(spark, data_dir))


def player_game_netwin_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of each key after every record."""
    return netwin.netwin_changelog(records(spark, data_dir))


def netwin_as_of(spark: SparkSession, data_dir: str, as_of: str = "2026-03-16 00:00:00") -> DataFrame:
    """Totals over records sent at or before ``as_of``."""
    return netwin.netwin_as_of(records(spark, data_dir), as_of)


def top_player_games(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k player-game pairs with the largest all-time net wins."""
    return netwin.top_player_games(netwin.player_game_netwin(records(spark, data_dir)), k)


def keyed_rounds_topic(spark: SparkSession, data_dir: str, partitions: int = 6) -> DataFrame:
    """The re-keyed topic: one record per valid record, keyed by player and game."""
    keyed = netwin.keyed_rounds(records(spark, data_dir), extra=["timestamp"])
    kv_rows = keyed.select(
        F.col("player_game_key").cast("binary").alias("key"),
        F.to_json(F.struct("net_win")).cast("binary").alias("value"), "timestamp")
    out = topic_sink.to_records(kv_rows, "slot_rounds_keyed", partitions, F.col("timestamp"))
    path = work_dir(spark, "keyed-rounds-topic")
    topic_sink.write_topic_folder(out, path)
    return read_records(spark, path)


def publish_netwin_totals(spark: SparkSession, data_dir: str, prefix: str = "netwin") -> DataFrame:
    """Totals served from the key-value table: ``<prefix>:<key>`` -> bare number."""
    from roundhouse.functions.keys import kv_key
    from roundhouse.sinks.kv import read_kv_table, write_kv_table
    totals = netwin.player_game_netwin(records(spark, data_dir))
    entries = encode.encode_scalar(totals, kv_key(prefix, F.col("player_game_key")), "net_win")
    path = work_dir(spark, "netwin-kv")
    write_kv_table(entries, path)
    return read_kv_table(spark, path)


# --- offsets, lag and pipeline health ----------------------------------------

def partition_end_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and next offset and record count per partition."""
    return offsets.end_offsets(records(spark, data_dir))


def committed_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current committed position per group and partition."""
    return offsets.committed_offsets(table(spark, data_dir, "offset_commits"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records each group has not yet delivered, per partition."""
    return offsets.consumer_lag(records(spark, data_dir), table(spark, data_dir, "offset_commits"))


def resume_from_commits(spark: SparkSession, data_dir: str,
                        group: str = "connect-ledger-sink") -> DataFrame:
    """Records a group must still read after a stop."""
    return offsets.resume_from_commits(records(spark, data_dir),
                                       table(spark, data_dir, "offset_commits"), group)


def delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long records waited for each group's commit, hour by hour."""
    return offsets.delivery_delay(records(spark, data_dir), table(spark, data_dir, "offset_commits"))


def partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, distinct keys, null keys and share per partition."""
    return offsets.partition_skew(records(spark, data_dir))


def throughput_per_second(spark: SparkSession, data_dir: str, every: int = 1) -> DataFrame:
    """Records per second of send time and the running total."""
    return offsets.throughput(records(spark, data_dir), every)


def delivery_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition: written, skipped and dead-lettered records of the ledger job."""
    return ledger.delivery_accounting(records(spark, data_dir),
                                      table(spark, data_dir, "ledger_rounds"))


def dead_letter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead letters per error code and day."""
    return quality.dead_letter_summary(records(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per lateness band."""
    return quality.late_arrivals(records(spark, data_dir))


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys delivered more than once."""
    return quality.duplicate_deliveries(records(spark, data_dir))


def hot_key_report(spark: SparkSession, data_dir: str, threshold: float = 0.01) -> DataFrame:
    """Player-game keys with a large share of rounds."""
    return quality.hot_keys(records(spark, data_dir), threshold)


# --- the ledger ----------------------------------------------------------------

def ledger_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows a replay-safe insert adds to the ledger."""
    return ledger.ledger_new_rows(records(spark, data_dir), table(spark, data_dir, "ledger_rounds"))


def ledger_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round ids a plain insert would reject."""
    return ledger.key_conflicts(records(spark, data_dir), table(spark, data_dir, "ledger_rounds"))


def ledger_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows after loading: existing plus added."""
    existing = table(spark, data_dir, "ledger_rounds")
    added = ledger.ledger_new_rows(records(spark, data_dir), existing)
    return ledger.row_count(existing, added)


def describe_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger table's definition."""
    return ledger.describe(spark, table(spark, data_dir, "ledger_rounds"))


def ledger_add_column(spark: SparkSession, data_dir: str, name: str = "channel",
                      data_type: str = "string", default="web", after: str = "agent_id") -> DataFrame:
    """The ledger with a new required column back-filled with its default."""
    return ledger.add_column(table(spark, data_dir, "ledger_rounds"), name, data_type, default, after)


def ledger_topic_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round ids by status between the ledger and the topic."""
    return ledger.reconcile(table(spark, data_dir, "ledger_rounds"), records(spark, data_dir))


def ingest_ledger_to_topic(spark: SparkSession, data_dir: str, topic: str = "slot_rounds",
                           partitions: int = 6) -> DataFrame:
    """Ledger rows published as self-describing round messages keyed by round id."""
    rows = table(spark, data_dir, "ledger_rounds")
    kv_rows = encode.encode_envelope(rows, "round_id", ROUND_FIELDS)
    out = topic_sink.to_records(kv_rows, topic, partitions)
    path = work_dir(spark, "ledger-topic")
    topic_sink.write_topic_folder(out, path)
    return read_records(spark, path)


# --- reports over settled rounds -----------------------------------------------

def rtp_by_game(spark: SparkSession, data_dir: str, target: float = 0.96) -> DataFrame:
    """Return to player and drift per game."""
    return reports.rtp(settled(spark, data_dir, "game_code", "bet_amount", "net_win"), ["game_code"], target)


def rtp_by_agent(spark: SparkSession, data_dir: str, target: float = 0.96) -> DataFrame:
    """Return to player and drift per agent."""
    return reports.rtp(settled(spark, data_dir, "agent_id", "bet_amount", "net_win"), ["agent_id"], target)


def rtp_by_player(spark: SparkSession, data_dir: str, target: float = 0.96) -> DataFrame:
    """Return to player and drift per player."""
    return reports.rtp(settled(spark, data_dir, "player_id", "bet_amount", "net_win"), ["player_id"], target)


def rtp_hourly_by_game(spark: SparkSession, data_dir: str, target: float = 0.96) -> DataFrame:
    """Return to player and drift per game and hour of settlement."""
    return reports.rtp_hourly(settled(spark, data_dir, "game_code", "bet_amount", "net_win", "round_time"), target)


def payout_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounds, share and payout per game and payout tier."""
    return reports.payout_profile(settled(spark, data_dir))


def balance_audit(spark: SparkSession, data_dir: str, tolerance: float = 1e-6) -> DataFrame:
    """Rounds breaking the balance rule, per agent."""
    return reports.balance_audit(reports.distinct_valid_rounds(records(spark, data_dir)), tolerance)


def balance_mismatch_rounds(spark: SparkSession, data_dir: str, tolerance: float = 1e-6) -> DataFrame:
    """Each round breaking the balance rule."""
    return reports.balance_mismatches(reports.distinct_valid_rounds(records(spark, data_dir)),
                                      tolerance)


def daily_game_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily report per game."""
    return reports.daily_game_summary(settled(spark, data_dir))


def agent_daily_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily settlement per agent from the ledger."""
    return reports.agent_daily_settlement(table(spark, data_dir, "ledger_rounds"))


def player_daily_netwin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily stake and net result per player."""
    return reports.player_daily_netwin(settled(spark, data_dir))


def jackpot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every jackpot round."""
    return reports.jackpot_rounds(settled(spark, data_dir))


def big_win_alerts(spark: SparkSession, data_dir: str, min_multiple: float = 20) -> DataFrame:
    """Rounds paying a large multiple of the stake, or a jackpot."""
    return reports.big_wins(settled(spark, data_dir), min_multiple)


def rapid_play_detection(spark: SparkSession, data_dir: str, threshold: int = 5) -> DataFrame:
    """Players settling more rounds per minute than a person can."""
    return reports.rapid_play(settled(spark, data_dir), threshold)


def player_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Play sessions per player split by idle gaps."""
    return reports.player_sessions(settled(spark, data_dir), gap_minutes)


def anonymized_round_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shareable rounds with the player id masked."""
    return reports.anonymized_export(settled(spark, data_dir))


def agent_rtp_drift_alerts(spark: SparkSession, data_dir: str, target: float = 0.96, band: float = 0.2,
                           min_hours: int = 3) -> DataFrame:
    """Agents whose hourly return to player left the band for several hours in a row."""
    rounds = settled(spark, data_dir, "agent_id", "bet_amount", "net_win", "round_time")
    return alerts.agent_rtp_drift(rounds, target, band, min_hours)


def loss_limit_breaches(spark: SparkSession, data_dir: str, limit: float = 100) -> DataFrame:
    """Where each player's loss of a day first reached the limit."""
    rounds = settled(spark, data_dir, "player_id", "bet_amount", "net_win", "round_time")
    return alerts.loss_limit_breaches(rounds, limit)


def settlement_adjustments(spark: SparkSession, data_dir: str, close_after_hours: int = 6) -> DataFrame:
    """Agents' closed days corrected for rounds that arrived late."""
    rounds = conform.settled_rounds(records(spark, data_dir), keep_arrival=True,
                                    columns=["agent_id", "bet_amount", "net_win", "round_time"])
    return alerts.settlement_adjustments(rounds, close_after_hours)


def house_reserve_by_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reserve that paying each game's winners has needed so far."""
    return history.house_reserve(table(spark, data_dir, "ledger_rounds"))


def payout_shift_by_game(spark: SparkSession, data_dir: str, change_time: str = "2026-03-16 00:00:00",
                         alpha: float = 0.01) -> DataFrame:
    """Games that pay differently since a given moment, by their whole payout distribution."""
    rounds = settled(spark, data_dir, "game_code", "bet_amount", "net_win", "round_time")
    return history.payout_shift(written(history.payout_counts(rounds, change_time), "payout-counts"), alpha)


def round_risk_features(spark: SparkSession, data_dir: str, window_hours: int = 24) -> DataFrame:
    """Every ledger round with the player's play in the hours before it, as input for risk models."""
    return history.round_risk_features(table(spark, data_dir, "ledger_rounds"), window_hours * 3600)


def risk_flag_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periods players spent under each risk flag, with their play, to judge whether flags work."""
    return history.flag_periods(table(spark, data_dir, "kv_writes"), table(spark, data_dir, "ledger_rounds"))


# --- the key-value risk store --------------------------------------------------

def _kv_folder(spark: SparkSession, entries: DataFrame, name: str) -> DataFrame:
    from roundhouse.sinks.kv import read_kv_table, write_kv_table
    path = work_dir(spark, name)
    write_kv_table(entries, path)
    return read_kv_table(spark, path)


def risk_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk fields of each round under risk:round:<round id>, stored in the key-value table."""
    return _kv_folder(spark, kv.risk_feed(records(spark, data_dir)), "risk-feed")


def risk_feed_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """The risk feed in hash layout (key, field, value)."""
    return _kv_folder(spark, kv.risk_feed_hash(records(spark, data_dir)), "risk-feed-hash")


def risk_feed_ttl(spark: SparkSession, data_dir: str, ttl_days: int | None = 7) -> DataFrame:
    """The risk feed with an expiry time on every key."""
    ttl = ttl_days * 86400 if ttl_days is not None else None
    return _kv_folder(spark, kv.risk_feed_ttl(records(spark, data_dir), ttl), "risk-feed-ttl")


def risk_store_load(spark: SparkSession, data_dir: str, buckets: int = 32) -> DataFrame:
    """The risk feed set in a store that already holds keys, which is first restored from its write log.

    ``set_by_feed`` tells the keys that the feed carries from those it left alone.
    """
    from roundhouse.sinks.keyed_table import KeyedTable
    store = KeyedTable(spark, work_dir(spark, "risk-store"), "key string, value string", buckets=buckets)
    log = table(spark, data_dir, "kv_writes")
    store.set_rows(written(kv.current_state(log).select("key", "value"), "store-before"))
    feed = written(kv.risk_feed(records(spark, data_dir)), "risk-feed")
    store.set_rows(feed)
    carried = feed.select("key", F.lit(True).alias("set_by_feed"))
    return store.read().join(carried, "key", "left").withColumn("set_by_feed", F.coalesce("set_by_feed", F.lit(False)))


def kv_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current contents of the key-value store."""
    return kv.current_state(table(spark, data_dir, "kv_writes"))


def risk_keys_scan(spark: SparkSession, data_dir: str, prefix: str = "risk:round:") -> DataFrame:
    """Current risk round keys with values (prefix scan)."""
    return kv.scan_keys(table(spark, data_dir, "kv_writes"), prefix)


def risk_key_lookup(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """Point read of one key; by default the first current risk round key in key order."""
    writes = table(spark, data_dir, "kv_writes")
    if key is None:
        first = kv.scan_keys(writes).agg(F.min("key")).first()[0]
        key = first if first is not None else "risk:round:"
    return kv.lookup(writes, key)


def expire_risk_keys(spark: SparkSession, data_dir: str, as_of: str = "2026-03-01 00:00:00",
                     ttl_days: int = 7) -> DataFrame:
    """Store contents after expiring old risk round keys, written back as the store's table."""
    kept = kv.expire(table(spark, data_dir, "kv_writes"), as_of, ttl_days * 86400)
    return _kv_folder(spark, kept, "risk-store-expired")


def blocked_player_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocked players who still settled rounds after the block."""
    return kv.blocked_player_activity(table(spark, data_dir, "kv_writes"), records(spark, data_dir))


# --- reading and routing topics ------------------------------------------------

def read_topics(spark: SparkSession, data_dir: str, topics: list[str] | None = None) -> DataFrame:
    """Records of the listed topics through one reader."""
    return _read_topics(records(spark, data_dir), ["slot_rounds"] if topics is None else topics)


def route_records(spark: SparkSession, data_dir: str, template: str = "${topic}",
                  pattern: str | None = "^slot_(.*)$",
                  replacement: str | None = "ledger_$1") -> DataFrame:
    """Target table of each record, delivered into one folder per target."""
    recs = distinct_payloads(records(spark, data_dir))
    routed = recs.withColumn("target", transforms.route(F.col("topic"), template, pattern,
                                                        replacement))
    path = work_dir(spark, "routed")
    routed.write.partitionBy("target").parquet(path)
    back = spark.read.parquet(path)
    # Folder names are text, also those that look like numbers.
    return back.select("topic", "partition", "offset", F.col("target").cast("string").alias("target"))


# --- approximate reports ---------------------------------------------------------

def distinct_players_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct players per game and day."""
    return sketches.distinct_players(settled(spark, data_dir, "game_code", "player_id", "round_time"))


def bet_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated stake quantiles per game."""
    return sketches.bet_quantiles(settled(spark, data_dir, "game_code", "bet_amount"))


def state_key_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of keys the running totals will hold."""
    return sketches.state_keys(records(spark, data_dir))


def heavy_hitter_keys_approx(spark: SparkSession, data_dir: str, support: float = 0.01) -> DataFrame:
    """Keys carrying at least ``support`` of the records."""
    return sketches.heavy_hitters(records(spark, data_dir), support)


# --- streaming jobs --------------------------------------------------------------
# Each runs its stream over the topic table with ``availableNow`` (drain what is
# there, then stop), restarts it once from its checkpoint to show that a restart
# adds nothing, and returns the sink's contents read back.

def player_game_netwin_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """The totals job as a stream: changelog per micro-batch, compacted to one total per key."""
    from roundhouse.streaming.netwin_live import compact_changelog, run_netwin_live
    set_job_conf(spark)
    work = work_dir(spark, "netwin-live")
    source = _path(data_dir, "round_messages")
    for _ in range(2):
        run_netwin_live(spark, source, f"{work}/changelog", f"{work}/checkpoint")
    return compact_changelog(spark, f"{work}/changelog")


def netwin_live_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The totals job from topic to topic: every record counts, and the last published total of each key is returned."""
    from roundhouse.streaming.netwin_live import run_netwin_topic
    work = work_dir(spark, "netwin-topic")
    stream = _record_stream(spark, data_dir)
    for _ in range(2):
        run_netwin_topic(spark, stream, lambda totals, batch: topic_sink.publish_batch(
            totals, f"{work}/topic", "player_game_netwin", batch), f"{work}/checkpoint")
    return topic_sink.latest_records(spark.read.parquet(f"{work}/topic")).select(
        F.col("key").cast("string").alias("player_game_key"), F.col("value").cast("string").cast("double").alias("net_win"))


def risk_feed_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """The risk feed as a stream: each micro-batch sets its keys in the store table."""
    from roundhouse.streaming.risk_live import run_risk_feed_live, store_contents
    set_job_conf(spark)
    work = work_dir(spark, "risk-live")
    source = _path(data_dir, "round_messages")
    for _ in range(2):
        run_risk_feed_live(spark, source, f"{work}/store", f"{work}/checkpoint")
    return store_contents(spark, f"{work}/store")


def topic_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic archived by day as a stream, and what each day of the archive holds."""
    from roundhouse.streaming.archive import archive_contents, run_archive
    work = work_dir(spark, "topic-archive")
    for _ in range(2):
        run_archive(spark, _path(data_dir, "round_messages"), f"{work}/archive", f"{work}/checkpoint")
    return archive_contents(spark, f"{work}/archive")


def _append_stream(spark: SparkSession, frame: DataFrame, name: str) -> DataFrame:
    work = work_dir(spark, name)
    query = (frame.writeStream.outputMode("append").format("parquet")
             .option("path", f"{work}/out").option("checkpointLocation", f"{work}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(f"{work}/out")


def _record_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    from roundhouse.sources.topics import read_records_stream
    set_job_conf(spark)
    return read_records_stream(spark, _path(data_dir, "round_messages"))


def rtp_windowed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly RTP per game, each window emitted when the watermark closes it."""
    from roundhouse.streaming.windows import rtp_windows
    return _append_stream(spark, rtp_windows(_record_stream(spark, data_dir)), "rtp-windows")


def dedupe_within_watermark_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounds with redeliveries dropped within the watermark delay."""
    from roundhouse.streaming.windows import dedupe_rounds
    return _append_stream(spark, dedupe_rounds(_record_stream(spark, data_dir)), "dedupe")


def rapid_play_stream(spark: SparkSession, data_dir: str, threshold: int = 5) -> DataFrame:
    """Players over a rounds-per-minute limit, emitted as each minute closes."""
    from roundhouse.streaming.windows import rapid_play_windows
    return _append_stream(spark, rapid_play_windows(_record_stream(spark, data_dir), threshold),
                          "rapid-play")
