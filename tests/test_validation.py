"""Validation and conformance error codes on hand-made bad records."""

import json

import pytest

from roundhouse.operators import conform, decode
from tests.rounds import FIELDS, GOLDEN, envelope, frame, payload, record


def _good():
    return payload(GOLDEN[0])


def _cases():
    # Every record below is made up for the test, most of them deliberately corrupted.
    good = envelope(_good())
    cases = [("ok", good, None)]
    cases.append(("null value", None, "null_value"))
    cases.append(("cut short", good[:-20], "malformed_json"))
    cases.append(("not utf-8", b'{"payload":{"round_id":"\xff"}}', "malformed_json"))
    cases.append(("array", "[1,2]", "malformed_json"))
    cases.append(("trailing text", good + " x", "malformed_json"))
    cases.append(("bare payload", json.dumps(_good()), "missing_payload"))
    cases.append(("payload not object", '{"payload":[1]}', "missing_payload"))
    for field, value in [("player_id", "7"), ("game_code", 12), ("player_id", 7.5),
                         ("agent_id", 12345678901234567890), ("is_free_spin", "false"),
                         ("bet_amount", "10"), ("round_time", 5)]:
        p = _good()
        p[field] = value
        cases.append((f"{field}={value!r}", envelope(p), "type_mismatch"))
    p = _good()
    del p["bet_amount"]
    cases.append(("bet removed", envelope(p), "missing_field"))
    p = _good()
    p["currency"] = None
    cases.append(("currency null", envelope(p), "missing_field"))
    p = _good()
    p["game_code"] = "G" * 33
    cases.append(("game_code too long", envelope(p), "too_long"))
    p = _good()
    p["round_id"] = "é" * 64
    cases.append(("64 code points", envelope(p), None))
    p = _good()
    p["net_win"] = 1e17
    cases.append(("net_win overflow", envelope(p), "decimal_overflow"))
    p = _good()
    p["round_time"] = "2024-02-30 00:00:00"
    cases.append(("no such day", envelope(p), "bad_timestamp"))
    p = _good()
    p["round_time"] = "2024-01-01T00:00:00"
    cases.append(("other format", envelope(p), "bad_timestamp"))
    p = _good()
    p["client_note"] = "x" * 5000
    cases.append(("extra field", envelope(p), None))
    p = _good()
    del p["is_free_spin"], p["jackpot_win"]
    old = [f for f in FIELDS if f[0] not in ("is_free_spin", "jackpot_win")]
    cases.append(("older producer", envelope(p, old), None))
    cases.append(("declared but absent", envelope(p), "missing_field"))
    return cases


CASES = _cases()


@pytest.fixture(scope="module")
def checked(spark):
    rows = [record(v, i, key="R-0-1") for i, (_, v, _) in enumerate(CASES)]
    out = conform.ledger_checked(frame(spark, rows)).select("offset", "error").collect()
    return {r["offset"]: r["error"] for r in out}


@pytest.mark.parametrize("i", range(len(CASES)), ids=[c[0] for c in CASES])
def test_error_code(checked, i):
    assert checked[i] == CASES[i][2]


def test_validate_is_one_row_per_record(spark):
    good = envelope(_good())
    rows = [record(good, 0), record(good, 0), record(good, 1)]
    out = decode.validate_records(frame(spark, rows)).collect()
    assert sorted(r["offset"] for r in out) == [0, 1]


def test_conformed_amounts_round_half_up(spark):
    p = payload(GOLDEN[5])
    out = conform.conform_to_ledger(frame(spark, [record(envelope(p), 0)])).first()
    assert str(out["bet_amount"]) == "1.00"
    assert str(out["balance_before"]) == "100.01"
    assert str(out["net_win"]) == "0.21"


def test_older_producer_defaults(spark):
    p = _good()
    del p["is_free_spin"], p["jackpot_win"]
    old = [f for f in FIELDS if f[0] not in ("is_free_spin", "jackpot_win")]
    out = conform.conform_to_ledger(frame(spark, [record(envelope(p, old), 0)])).first()
    assert out["is_free_spin"] is False
    assert str(out["jackpot_win"]) == "0.00"


def test_dead_letters_keep_bytes(spark):
    rows = [record(v, i, key="k") for i, (_, v, _) in enumerate(CASES)]
    dead = conform.ledger_dead_letters(frame(spark, rows)).collect()
    by_offset = {r["offset"]: r for r in dead}
    for i, (_, value, code) in enumerate(CASES):
        if code is None:
            assert i not in by_offset
        else:
            raw = value.encode() if isinstance(value, str) else value
            assert by_offset[i]["value"] == raw and by_offset[i]["error"] == code
