"""Encoding rows as topic records: self-describing envelopes, plain JSON, bare scalars."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roundhouse.functions.money import format_round_time
from roundhouse.schemas import ROUND_FIELDS


def envelope_schema_json(fields: list[tuple[str, str]] = ROUND_FIELDS, name: str = "SlotRound",
                         optional: bool = False) -> str:
    """The envelope's schema descriptor as compact JSON text."""
    return json.dumps({
        "type": "struct", "name": name, "optional": optional,
        "fields": [{"field": f, "type": t, "optional": optional} for f, t in fields],
    }, separators=(",", ":"))


def encode_envelope(df: DataFrame, key: str = "round_id",
                    fields: list[tuple[str, str]] = ROUND_FIELDS, name: str = "SlotRound",
                    keep: list[str] = ()) -> DataFrame:
    """Rows -> ``key, value`` records with ``{"schema": S, "payload": {...}}`` values.

    The schema text is a constant; the payload is ``to_json`` of the row, so
    the whole encoding is one JVM-side expression.  Timestamps are written as
    ``yyyy-MM-dd HH:mm:ss`` text and decimals as exact JSON numbers.  Columns
    in ``keep`` are passed through beside ``key`` and ``value``.
    """
    cols = []
    for f, _ in fields:
        c = F.col(f)
        if dict(df.dtypes).get(f, "").startswith("timestamp"):
            c = format_round_time(c)
        cols.append(c.alias(f))
    payload = F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
    value = F.concat(F.lit('{"schema":' + envelope_schema_json(fields, name) + ',"payload":'),
                     payload, F.lit("}"))
    return df.select(F.col(key).cast("string").cast("binary").alias("key"),
                     value.cast("binary").alias("value"), *keep)


def encode_json(df: DataFrame, key: Column | str, cols: list[str]) -> DataFrame:
    """Rows -> ``key, value`` records whose value is a plain JSON object of ``cols``."""
    k = F.col(key) if isinstance(key, str) else key
    return df.select(k.cast("string").cast("binary").alias("key"),
                     F.to_json(F.struct(*cols)).cast("binary").alias("value"))


def encode_scalar(df: DataFrame, key: Column | str, value: str) -> DataFrame:
    """Rows -> ``key, value`` strings whose value is one bare number, e.g. ``42.5``."""
    k = F.col(key) if isinstance(key, str) else key
    return df.select(k.cast("string").alias("key"), F.col(value).cast("string").alias("value"))
