"""Fitting valid rounds to the ledger table, and setting bad records aside.

Conformance checks, in order, after validation: ``too_long`` (round_id over
64, game_code over 32 or currency over 10 characters), ``decimal_overflow``
(an amount rounded to cents needs more than 16 integer digits) and
``bad_timestamp`` (round_time is not a real date-time written exactly as
yyyy-MM-dd HH:mm:ss).  Amounts are read from the JSON number text as exact
decimals and rounded half up to cents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roundhouse.functions.money import money, parse_round_time
from roundhouse.operators.decode import checked_rounds
from roundhouse.schemas import (
    AMOUNT_FIELDS, LEDGER_COLUMN_NAMES, LEDGER_COLUMNS, RECORD_COLUMNS, RECORD_ID)
from roundhouse.sources.topics import distinct_records

_LIMITS = {n: limit for n, _, limit, _ in LEDGER_COLUMNS if limit}
# Order in which records carrying one round id are ranked: earliest first.
ARRIVAL_ORDER = ["timestamp", "partition", "offset"]


def _any(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, cols)


def ledger_checked(records: DataFrame) -> DataFrame:
    """Every record with its first validation or conformance error and ledger columns.

    The ledger columns are filled for records whose ``error`` is NULL.
    """
    rounds = checked_rounds(records)
    amounts = {f"_m_{n}": money(F.col("_payload").getField(n)) for n in AMOUNT_FIELDS}
    rounds = rounds.withColumns(amounts).withColumn("_t", parse_round_time(F.col("round_time")))
    too_long = _any([F.length(F.col(n)) > limit for n, limit in _LIMITS.items()])
    # An absent jackpot_win defaults to 0; any present amount must fit.
    overflow = _any([F.col(f"_m_{n}").isNull() & F.col(n).isNotNull() for n in AMOUNT_FIELDS])
    error = (F.when(F.col("error").isNotNull(), F.col("error"))
             .when(too_long, "too_long")
             .when(overflow, "decimal_overflow")
             .when(F.col("_t").isNull(), "bad_timestamp"))
    ledger = {
        "bet_amount": F.col("_m_bet_amount"),
        "net_win": F.col("_m_net_win"),
        "balance_before": F.col("_m_balance_before"),
        "balance_after": F.col("_m_balance_after"),
        "is_free_spin": F.coalesce(F.col("is_free_spin"), F.lit(False)),
        "jackpot_win": F.coalesce(F.col("_m_jackpot_win"), F.lit(0).cast("decimal(18,2)")),
        "round_time": F.col("_t"),
    }
    return rounds.withColumn("error", error).select(
        *RECORD_COLUMNS, "error",
        *[ledger.get(n, F.col(n)).alias(n) for n in LEDGER_COLUMN_NAMES])


def conform_to_ledger(records: DataFrame) -> DataFrame:
    """Ledger rows of every valid, conforming record (one per distinct record)."""
    out = (ledger_checked(records).filter(F.col("error").isNull())
           .select(*RECORD_ID, *LEDGER_COLUMN_NAMES))
    return distinct_records(out)


def conformed_records(records: DataFrame) -> DataFrame:
    """As :func:`conform_to_ledger`, keeping the record timestamp (for arrival order)."""
    out = (ledger_checked(records).filter(F.col("error").isNull())
           .select(*RECORD_ID, "timestamp", *LEDGER_COLUMN_NAMES))
    return distinct_records(out)


def split_dead_letters(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records carrying an ``error`` column into (good, dead letters).

    Dead letters keep the record's own columns byte for byte plus ``error``.
    Persist or checkpoint ``checked`` first when both sides are written, so
    the records are decoded once.
    """
    good = checked.filter(F.col("error").isNull()).drop("error")
    dead = checked.filter(F.col("error").isNotNull()).select(*RECORD_COLUMNS, "error")
    return good, dead


def ledger_dead_letters(records: DataFrame) -> DataFrame:
    """Every distinct record the ledger cannot take, unchanged, with its first error code."""
    dead = ledger_checked(records).filter(F.col("error").isNotNull()).select(
        *RECORD_COLUMNS, "error")
    return distinct_records(dead)


def earliest_per_round(rounds: DataFrame, key: str = "round_id",
                       order: list[str] = ARRIVAL_ORDER) -> DataFrame:
    """One row per ``key``: the row that arrived first by ``order``.

    A ``min`` over a struct led by the ordering columns: it aggregates
    partially before the shuffle, so redelivered copies collapse map-side and
    no group is ever materialised in one task.
    """
    rest = [c for c in rounds.columns if c != key and c not in order]
    packed = F.min(F.struct(*[F.col(c) for c in order + rest])).alias("_first")
    return (rounds.groupBy(key).agg(packed)
            .select(key, *[F.col("_first").getField(c).alias(c) for c in order + rest]))


def settled_rounds(records: DataFrame, keep_arrival: bool = False,
                   columns: list[str] = LEDGER_COLUMN_NAMES) -> DataFrame:
    """Conformed ledger rows reduced to one per round id (the earliest record).

    Redelivered rounds count once.  With ``keep_arrival`` the winning record's
    ``timestamp, partition, offset`` are kept.  Only ``round_id`` and ``columns``
    travel through the shuffle.
    """
    columns = ["round_id", *[c for c in columns if c != "round_id"]]
    rows = (ledger_checked(records).filter(F.col("error").isNull())
            .select(*ARRIVAL_ORDER, *columns))
    out = earliest_per_round(rows)
    return out.select(*columns, *(ARRIVAL_ORDER if keep_arrival else []))
