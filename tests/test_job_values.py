"""Jobs over hand-made rounds (made up for the tests), with their expected values."""

import json
import os

import pytest

from roundhouse.operators import decode
from roundhouse.plans import jobs
from tests.rounds import FIELDS, GOLDEN, envelope, frame, golden_records, payload, record


@pytest.fixture()
def golden_dir(spark, scratch_dir):
    frame(spark, golden_records()).write.parquet(os.path.join(scratch_dir, "round_messages.parquet"))
    return scratch_dir


def described(spark, *values):
    rows = decode.self_described_fields(frame(spark, [record(v, i) for i, v in enumerate(values)])).collect()
    return {(r["offset"], r["field"]): r for r in rows}


def message(fields, values):
    return json.dumps({"schema": {"fields": fields}, "payload": values})


def test_fields_take_the_type_their_message_declares(spark):
    fields = [{"field": "a", "type": "int64"}, {"field": "b", "type": "double", "optional": True},
              {"field": "A", "type": "string"}, {"field": "c", "type": "boolean", "optional": True}]
    got = described(spark, message(fields, {"a": 9007199254740993, "b": 2, "A": "7", "extra": 1}))
    assert {k[1]: tuple(r)[6:] for k, r in got.items()} == {
        "a": (None, 9007199254740993, None, None), "b": (None, None, 2.0, None),
        "A": ("7", None, None, None), "c": (None, None, None, None)}
    assert {r["reason"] for r in got.values()} == {None}


def test_records_that_do_not_fit_their_schema_are_set_aside(spark):
    one = [{"field": "a", "type": "int64"}]
    cases = [(None, "not_an_object"), ("[1]", "not_an_object"), ('{"schema": {"fields": []}, "payload": 3}', "no_payload"),
             (message(one + one, {"a": 1}), "bad_schema"), (message([{"field": "a", "type": "int32"}], {"a": 1}), "bad_schema"),
             (message([{"field": 5, "type": "int64"}], {"5": 1}), "bad_schema"), (json.dumps({"payload": {"a": 1}}), "bad_schema"),
             (message(one, {}), "missing_field"), (message(one, {"a": None}), "missing_field"),
             (message(one, {"a": "1"}), "type_mismatch"), (message(one, {"a": 2 ** 63}), "type_mismatch"),
             (message(one, {"a": 1.5}), "type_mismatch"), (message([], {"a": 1}), None)]
    got = described(spark, *[v for v, _ in cases])
    assert {k[0]: r["reason"] for k, r in got.items()} == {i: why for i, (_, why) in enumerate(cases) if why}


def test_self_describing_job_gives_every_declared_field(spark, golden_dir):
    found = jobs.decode_self_describing(spark, golden_dir)
    rows = found.collect()
    assert len(rows) == len(GOLDEN) * len(FIELDS)
    assert {r["string_value"] for r in rows if r["field"] == "round_id"} == {g[0] for g in GOLDEN}
    assert found.columns == ["topic", "partition", "offset", "field", "type", "string_value", "int64_value",
                             "double_value", "boolean_value"]


def test_schemaless_fields_have_their_json_type_and_text(spark, scratch_dir):
    rows = [record('{"a": 1.5, "b": [1, null], "c": null, "d": "x"}', 0), record("[1]", 1), record(None, 2)]
    frame(spark, rows).write.parquet(os.path.join(scratch_dir, "round_messages.parquet"))
    got = {r["field"]: (r["json_type"], r["value_json"]) for r in jobs.decode_schemaless(spark, scratch_dir).collect()}
    assert got == {"a": ("number", "1.5"), "b": ("array", "[1,null]"), "c": ("null", "null"), "d": ("string", '"x"')}


def test_added_column_follows_its_neighbour_and_holds_the_default(spark, scratch_dir):
    path = os.path.join(scratch_dir, "ledger_rounds.parquet")
    spark.createDataFrame([("R-0-1", 1, "SLOT"), ("R-0-2", 2, "SLOT")], "round_id string, agent_id long, game_code string").write.parquet(path)
    found = jobs.ledger_add_column(spark, scratch_dir)
    assert found.columns == ["round_id", "agent_id", "channel", "game_code"]
    assert [r["channel"] for r in found.collect()] == ["web", "web"]
    described = {r["column_name"]: r for r in jobs.describe_ledger(spark, scratch_dir).collect()}
    assert described["round_id"]["primary_key"] and described["round_id"]["max_length"] == 64
    assert [described[c]["position"] for c in ("round_id", "agent_id", "game_code")] == [1, 2, 3]


def test_decoded_rounds_hold_the_payload(spark, golden_dir):
    rows = {r["round_id"]: r.asDict() for r in jobs.decode_rounds(spark, golden_dir).collect()}
    for g in GOLDEN:
        assert {k: rows[g[0]][k] for k, _ in FIELDS} == payload(g)


def test_schemas_are_found_with_their_counts(spark, scratch_dir):
    old = [f for f in FIELDS if f[0] != "jackpot_win"]
    rows = golden_records() + [record(envelope(payload(GOLDEN[0]), old), 90, seconds=90)]
    frame(spark, rows).write.parquet(os.path.join(scratch_dir, "round_messages.parquet"))
    got = {(r["name"], r["fields"]): r["records"] for r in jobs.discover_envelope_schemas(spark, scratch_dir).collect()}
    assert got == {("SlotRound", 12): len(GOLDEN), ("SlotRound", 11): 1}


def test_keyed_topic_has_one_record_per_round_keyed_by_player_and_game(spark, golden_dir):
    rows = jobs.keyed_rounds_topic(spark, golden_dir).collect()
    got = sorted((bytes(r["key"]).decode(), json.loads(bytes(r["value"]))["net_win"]) for r in rows)
    assert got == sorted((f"{g[1]}_{g[3]}", g[5] - g[4]) for g in GOLDEN)
    assert len({(r["partition"], r["offset"]) for r in rows}) == len(GOLDEN)
    homes = {(bytes(r["key"]), r["partition"]) for r in rows}
    assert len(homes) == len({key for key, _ in homes})


def test_published_totals_are_bare_numbers(spark, golden_dir):
    got = {r["key"]: float(r["value"]) for r in jobs.publish_netwin_totals(spark, golden_dir).collect()}
    want = {}
    for g in GOLDEN:
        want[f"netwin:{g[1]}_{g[3]}"] = want.get(f"netwin:{g[1]}_{g[3]}", 0) + g[5] - g[4]
    assert got == pytest.approx(want)


def test_routed_records_carry_their_target(spark, golden_dir):
    rows = jobs.route_records(spark, golden_dir).collect()
    assert sorted((r["topic"], r["offset"], r["target"]) for r in rows) == [
        ("slot_rounds", i, "ledger_rounds") for i in range(len(GOLDEN))]
    numbered = jobs.route_records(spark, golden_dir, template="2026", pattern=None, replacement=None).collect()
    assert {r["target"] for r in numbered} == {"2026"}


@pytest.mark.parametrize("job", [jobs.player_game_netwin_changelog, jobs.delivery_accounting])
def test_messages_are_decoded_once(spark, data_root, job):
    frame = job(spark, os.path.join(data_root, "sf0.001"))
    frame.collect()
    plan = frame._jdf.queryExecution().executedPlan().toString()
    final = plan.split("== Initial Plan ==")[0]
    assert "ReusedExchange" in final or final.count("round_messages.parquet") == 1
