"""The key-value risk store: feeding it from rounds and reading its write log.

The store is modelled as a write log ``(key, value, written_at)`` where a NULL
value deletes the key; its current contents are the latest write per key.
The risk feed stores each round's risk fields under ``risk:round:<round id>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roundhouse.functions.keys import kv_key
from roundhouse.operators.conform import settled_rounds
from roundhouse.operators.decode import parse_envelopes
from roundhouse.schemas import RECORD_ID, RISK_FIELDS, ROUND_FIELD_NAMES
from roundhouse.sources.topics import distinct_records

RISK_PREFIX = "risk:round:"
PLAYER_PREFIX = "risk:player:"


def include_keys(doc_map: Column, names: list[str]) -> Column:
    """Keep only the listed fields of a schemaless JSON object (a map column)."""
    wanted = list(names)
    return F.map_filter(doc_map, lambda k, _v: k.isin(wanted))


def risk_records(records: DataFrame, fields: list[str] = RISK_FIELDS,
                 dedupe: bool = True) -> DataFrame:
    """Records with a non-null key and a payload object: record id, ``_key``, ``_json``.

    ``_json`` holds the payload's listed fields with their JSON values
    unchanged.  ``dedupe`` collapses repeated rows of one record (batch only).
    """
    unknown = set(fields) - set(ROUND_FIELD_NAMES)
    if not fields or len(unknown) == len(fields):
        raise ValueError(f"field list {fields!r} matches no round field")
    parsed = parse_envelopes(
        records.filter(F.col("key").isNotNull()).select(*RECORD_ID, "key", "value", "timestamp"))
    payload = F.try_variant_get("_doc", "$.payload", "map<string, variant>")
    rows = parsed.select(*RECORD_ID, "timestamp",
                         F.col("key").cast("string").alias("_key"),
                         include_keys(payload, fields).alias("_fields"))
    rows = rows.filter(F.col("_fields").isNotNull()).withColumn(
        "_json", F.to_json("_fields")).drop("_fields")
    return distinct_records(rows) if dedupe else rows


def risk_feed_latest(records: DataFrame, prefix: str = RISK_PREFIX,
                     fields: list[str] = RISK_FIELDS) -> DataFrame:
    """The winning write per store key: ``key, value`` (JSON object text), ``timestamp``.

    The payload is unwrapped before the field list is applied; the last record
    in (partition, offset) order wins.  Reduced with ``max`` over a struct, so
    repeated writes of a key collapse before the shuffle.
    """
    rows = risk_records(records, fields)
    last = F.max(F.struct("partition", "offset", "_json", "timestamp")).alias("w")
    return (rows.groupBy(kv_key(prefix, F.col("_key")).alias("key")).agg(last)
            .select("key", F.col("w._json").alias("value"),
                    F.col("w.timestamp").alias("timestamp")))


def risk_feed(records: DataFrame, prefix: str = RISK_PREFIX,
              fields: list[str] = RISK_FIELDS) -> DataFrame:
    """Store contents the risk feed produces: one JSON object value per round key."""
    return risk_feed_latest(records, prefix, fields).select("key", "value")


def risk_feed_hash(records: DataFrame, prefix: str = RISK_PREFIX,
                   fields: list[str] = RISK_FIELDS) -> DataFrame:
    """The risk feed in hash layout: one (key, field, value text) per present field."""
    latest = risk_feed_latest(records, prefix, fields)
    exploded = latest.select(
        "key", F.explode(F.from_json("value", "map<string, string>")).alias("field", "value"))
    return exploded


def risk_feed_ttl(records: DataFrame, ttl_seconds: int | None = 7 * 86400,
                  prefix: str = RISK_PREFIX, fields: list[str] = RISK_FIELDS) -> DataFrame:
    """Risk feed rows with ``expires_at`` = winning record time + ttl (NULL without ttl)."""
    latest = risk_feed_latest(records, prefix, fields)
    expires = (F.col("timestamp") + F.expr(f"INTERVAL {int(ttl_seconds)} SECONDS")
               if ttl_seconds is not None else F.lit(None).cast("timestamp"))
    return latest.select("key", "value", expires.alias("expires_at"))


def current_state(writes: DataFrame) -> DataFrame:
    """Latest value of every key not deleted: ``key, value, written_at``.

    The latest write by time wins; at equal times a value beats a delete and
    the greater value text wins.  Filters on ``key`` applied to the result
    are pushed below the reduction (and into the scan).
    """
    last = F.max(F.struct("written_at", F.col("value").isNotNull(), "value")).alias("w")
    return (writes.groupBy("key").agg(last)
            .filter(F.col("w.value").isNotNull())
            .select("key", F.col("w.value").alias("value"),
                    F.col("w.written_at").alias("written_at")))


def scan_keys(writes: DataFrame, prefix: str = RISK_PREFIX) -> DataFrame:
    """Current keys starting exactly (case-sensitively) with ``prefix``, with values."""
    return current_state(writes.filter(F.col("key").startswith(prefix))).select("key", "value")


def lookup(writes: DataFrame, key: str) -> DataFrame:
    """Point read: one row when ``key`` is current, none otherwise."""
    return current_state(writes.filter(F.col("key") == key)).select("key", "value")


def expire(writes: DataFrame, as_of: str, ttl_seconds: int = 7 * 86400,
           prefix: str = RISK_PREFIX) -> DataFrame:
    """Store contents after expiring ``prefix`` keys whose written_at + ttl <= as_of.

    Other keys never expire (``expires_at`` NULL).  Idempotent.
    """
    cur = current_state(writes)
    is_risk = F.col("key").startswith(prefix)
    expires = F.when(is_risk, F.col("written_at") + F.expr(f"INTERVAL {int(ttl_seconds)} SECONDS"))
    out = cur.withColumn("expires_at", expires)
    return out.filter(F.col("expires_at").isNull()
                      | (F.col("expires_at") > F.lit(as_of).cast("timestamp")))


def player_flag(value: Column) -> Column:
    """The text in field ``flag`` of a JSON object; NULL where there is none."""
    flag = F.try_variant_get(F.try_parse_json(value), "$.flag", "variant")
    return F.when(F.schema_of_variant(flag) == "STRING", F.try_variant_get(flag, "$", "string"))


def blocked_players(writes: DataFrame, prefix: str = PLAYER_PREFIX) -> DataFrame:
    """Players whose current ``risk:player:<id>`` value is an object with flag "block"."""
    cur = current_state(writes.filter(F.col("key").startswith(prefix)))
    player = F.expr(f"substring(key, {len(prefix) + 1})")
    is_block = player_flag(F.col("value")) == "block"
    return (cur.filter(player.rlike(r"\A[0-9]+\z"))
            .filter(F.coalesce(is_block, F.lit(False)))
            .select(player.try_cast("bigint").alias("player_id"),
                    F.col("written_at").alias("flagged_at"))
            .filter(F.col("player_id").isNotNull()))


def blocked_player_activity(writes: DataFrame, records: DataFrame) -> DataFrame:
    """Blocked players who settled rounds after their block, with counts and stakes.

    A plain join: Spark broadcasts a small list and splits a hot player's rounds.
    """
    blocked = blocked_players(writes)
    rounds = settled_rounds(records, columns=["player_id", "round_time", "bet_amount"])
    joined = rounds.join(blocked, "player_id")
    after = joined.filter(F.col("round_time").cast("timestamp") > F.col("flagged_at"))
    return after.groupBy("player_id").agg(
        F.first("flagged_at").alias("flagged_at"),
        F.count(F.lit(1)).alias("rounds"),
        F.sum("bet_amount").cast("decimal(38,2)").alias("total_bet"),
        F.min("round_time").alias("first_round_time"),
        F.max("round_time").alias("last_round_time"))
