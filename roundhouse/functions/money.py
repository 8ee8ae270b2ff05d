"""Amounts and settlement times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roundhouse.schemas import ROUND_TIME_FORMAT

# Exactly yyyy-MM-dd HH:mm:ss, nothing before or after.
_ROUND_TIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def exact_amount(v: Column, scale: int, precision: int = 38) -> Column:
    """Decimal value of a JSON number held in a VARIANT, rounded half up.

    Numbers are parsed from their text as decimals, so ``1.005`` rounds to
    ``1.01`` at scale 2; NULL when the value does not fit.
    """
    return F.try_variant_get(v, "$", f"decimal({precision},{scale})")


def held_amount(v: Column, scale: int) -> Column:
    """As :func:`exact_amount` at full precision, but an error when the value does not fit."""
    return F.coalesce(exact_amount(v, scale), F.raise_error(
        F.concat(F.lit("amount does not fit a decimal: "), F.to_json(v))).cast(f"decimal(38,{scale})"))


def money(v: Column) -> Column:
    """Ledger amount: DECIMAL(18,2) rounded half up, NULL on overflow."""
    return exact_amount(v, 2, 18)


def net_result(payout: Column, bet: Column) -> Column:
    """The player's result for one round: gross payout minus stake."""
    return payout - bet


def expected_balance_after(balance_before: Column, bet: Column, payout: Column) -> Column:
    """Closing balance by the balance rule: before - bet + payout."""
    return balance_before - bet + payout


def round_time_is_valid(text: Column) -> Column:
    """True when ``text`` is a real calendar date-time written exactly as yyyy-MM-dd HH:mm:ss."""
    return parse_round_time(text).isNotNull()


def parse_round_time(text: Column) -> Column:
    """Settlement time text to TIMESTAMP_NTZ; NULL unless format and calendar are exact."""
    return F.when(text.rlike(_ROUND_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def format_round_time(ts: Column) -> Column:
    """TIMESTAMP(_NTZ) to the wire text yyyy-MM-dd HH:mm:ss."""
    return F.date_format(ts, ROUND_TIME_FORMAT)
