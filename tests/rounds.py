"""Hand-made rounds and their envelopes for unit tests (made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

FIELDS = [("round_id", "string"), ("player_id", "int64"), ("agent_id", "int64"),
          ("game_code", "string"), ("bet_amount", "double"), ("net_win", "double"),
          ("currency", "string"), ("balance_before", "double"), ("balance_after", "double"),
          ("is_free_spin", "boolean"), ("jackpot_win", "double"), ("round_time", "string")]

# round_id, player, agent, game, bet, payout, before, after, free, jackpot, time;
# currency is CNY throughout.
GOLDEN = [
    ("R-0-1", 7, 1, "SLOT_FORTUNE_TIGER", 10, 0, 1000, 990, False, 0, "2024-01-01 00:00:00"),
    ("R-0-2", 7, 2, "SLOT_FORTUNE_TIGER", 10, 62.5, 990, 1042.5, False, 0, "2024-01-01 00:00:00"),
    ("R-0-3", 7, 1, "SLOT_GOLDEN_DRAGON", 20, 30, 500, 510, True, 0, "2024-01-01 00:00:01"),
    ("R-1-4", 8, 3, "SLOT_FORTUNE_TIGER", 5, 2.5, 200, 197.5, False, 0, "2024-01-01 00:00:01"),
    ("R-1-5", 8, 3, "SLOT_MEGA_WHEEL", 1, 500, 100, 599, False, 500, "2024-01-01 00:00:01"),
    ("R-1-6", 9, 4, "SLOT_FRUIT_PARTY", 1.004, 0.206, 100.006, 99.208, False, 0,
     "2024-01-01 00:00:03"),
]


def payload(row, currency: str = "CNY") -> dict:
    values = list(row[:6]) + [currency] + list(row[6:])
    return dict(zip([f for f, _ in FIELDS], values))


def envelope(p: dict, fields=FIELDS) -> str:
    schema = {"type": "struct", "name": "SlotRound", "optional": False,
              "fields": [{"field": f, "type": t, "optional": False} for f, t in fields]}
    return json.dumps({"schema": schema, "payload": p}, separators=(",", ":"))


def record(value, offset: int, key=None, partition: int = 0, seconds: int = 0, topic="slot_rounds"):
    ts = dt.datetime(2024, 1, 1, 0, 0, 0) + dt.timedelta(seconds=seconds)
    v = value.encode("utf-8") if isinstance(value, str) else value
    k = key.encode("utf-8") if isinstance(key, str) else key
    return (k, v, topic, partition, offset, ts)


def golden_records():
    return [record(envelope(payload(r)), i, key=r[0], seconds=i) for i, r in enumerate(GOLDEN)]


def frame(spark, rows):
    from roundhouse.schemas import RECORD_SCHEMA
    return spark.createDataFrame(rows, RECORD_SCHEMA)
