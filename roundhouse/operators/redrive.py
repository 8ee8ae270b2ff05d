"""Repairing dead letters whose fault has one clear fix.

* a value without a payload that itself holds all round fields becomes the payload
* a player or agent id sent as text of digits becomes that integer
* a settlement time written ``yyyy-MM-ddTHH:mm:ssZ`` becomes that date and time

Everything else in a message stays as it was sent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roundhouse.operators.conform import ARRIVAL_ORDER, earliest_per_round, ledger_checked
from roundhouse.operators.decode import parse_envelopes
from roundhouse.schemas import LEDGER_COLUMN_NAMES, LEDGER_KEY, RECORD_COLUMNS, ROUND_FIELD_NAMES

_FIELDS = "map<string, variant>"


def _repaired_field(name: Column, value: Column) -> Column:
    text = F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
    digits = F.regexp_replace(text, "^0+(?=[0-9])", "")
    time = F.concat(F.lit('"'), F.substring(text, 1, 10), F.lit(" "), F.substring(text, 12, 8), F.lit('"'))
    return (F.when(name.isin("player_id", "agent_id") & text.rlike(r"\A[0-9]+\z"), F.try_parse_json(digits))
            .when((name == "round_time") & text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"),
                  F.try_parse_json(time))
            .otherwise(value))


def repair(dead_letters: DataFrame) -> DataFrame:
    """Dead letters checked again after repair.

    Keeps the record's own columns and its ``reason``; ``error`` is what is
    still wrong (NULL once repaired) and the ledger columns hold the round.
    """
    whole = F.try_variant_get("_doc", "$", _FIELDS)
    bare = F.col("_payload").isNull() & F.forall(
        F.array(*[F.lit(n) for n in ROUND_FIELD_NAMES]), lambda n: F.map_contains_key(whole, n))
    payload = F.when(bare, whole).otherwise(F.try_variant_get("_doc", "$.payload", _FIELDS))
    schema = F.coalesce(F.to_json(F.try_variant_get("_doc", "$.schema", "variant")), F.lit("null"))
    value = F.concat(F.lit('{"schema":'), schema, F.lit(',"payload":'),
                     F.to_json(F.transform_values(payload, _repaired_field)), F.lit("}"))
    # The record as it came travels in its key, which the check leaves alone.
    parsed = parse_envelopes(dead_letters).select(
        F.struct("key", "value", F.col("error").alias("reason")).alias("key"),
        F.coalesce(value.cast("binary"), F.col("value")).alias("value"),
        *[c for c in RECORD_COLUMNS if c not in ("key", "value")])
    checked = ledger_checked(parsed)
    return checked.select(F.col("key.key").alias("key"), F.col("key.value").alias("value"),
                          F.col("key.reason").alias("reason"), *[c for c in checked.columns if c not in ("key", "value")])


def redriven_rows(repaired: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Ledger rows that repaired dead letters add, with the ``error`` each had: one per round id not in ``existing``."""
    good = repaired.filter(F.col("error").isNull()).select(
        *ARRIVAL_ORDER, *LEDGER_COLUMN_NAMES, F.col("reason").alias("error"))
    if existing is not None:
        good = good.join(existing.select(LEDGER_KEY), LEDGER_KEY, "left_anti")
    return earliest_per_round(good).select(*LEDGER_COLUMN_NAMES, "error")
