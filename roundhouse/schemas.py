"""Schemas of the round stream, the ledger table and the key-value log."""

from __future__ import annotations

from pyspark.sql import types as T

# A topic read as records: the layout of Spark's Kafka source.
RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])
RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]
RECORD_ID = ["topic", "partition", "offset"]

# The 12 payload fields of a settled round with their wire types, in the
# order the producer declares them in the envelope schema.
ROUND_FIELDS = [
    ("round_id", "string"),
    ("player_id", "int64"),
    ("agent_id", "int64"),
    ("game_code", "string"),
    ("bet_amount", "double"),
    ("net_win", "double"),
    ("currency", "string"),
    ("balance_before", "double"),
    ("balance_after", "double"),
    ("is_free_spin", "boolean"),
    ("jackpot_win", "double"),
    ("round_time", "string"),
]
ROUND_FIELD_NAMES = [n for n, _ in ROUND_FIELDS]
AMOUNT_FIELDS = [n for n, t in ROUND_FIELDS if t == "double"]
# Fields an older producer neither declares nor sends.
OPTIONAL_WHEN_UNDECLARED = ["is_free_spin", "jackpot_win"]

WIRE_TO_SPARK = {
    "string": T.StringType(),
    "int64": T.LongType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
}

# Decoded round as typed columns (the stream's view).
ROUND_SCHEMA = T.StructType(
    [T.StructField(n, WIRE_TO_SPARK[t]) for n, t in ROUND_FIELDS])

MONEY = T.DecimalType(18, 2)

# The relational ledger: (name, SQL type, max length, default), in table order.
# Every column is NOT NULL and round_id is the primary key.
LEDGER_COLUMNS = [
    ("round_id", "string", 64, None),
    ("player_id", "bigint", None, None),
    ("agent_id", "bigint", None, None),
    ("game_code", "string", 32, None),
    ("bet_amount", "decimal(18,2)", None, None),
    ("net_win", "decimal(18,2)", None, None),
    ("currency", "string", 10, None),
    ("balance_before", "decimal(18,2)", None, None),
    ("balance_after", "decimal(18,2)", None, None),
    ("is_free_spin", "boolean", None, "false"),
    ("jackpot_win", "decimal(18,2)", None, "0"),
    ("round_time", "timestamp_ntz", None, None),
]
LEDGER_COLUMN_NAMES = [c[0] for c in LEDGER_COLUMNS]
LEDGER_KEY = "round_id"
_SQL_TO_SPARK = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "decimal(18,2)": MONEY,
    "boolean": T.BooleanType(),
    "timestamp_ntz": T.TimestampNTZType(),
}
LEDGER_SCHEMA = T.StructType([
    T.StructField(n, _SQL_TO_SPARK[t], False) for n, t, _, _ in LEDGER_COLUMNS])

# Fields the risk-control feed keeps from each round.
RISK_FIELDS = ["round_id", "player_id", "game_code", "bet_amount", "net_win",
               "jackpot_win", "is_free_spin", "round_time"]

ROUND_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
