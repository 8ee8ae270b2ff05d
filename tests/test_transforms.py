"""Stateless transforms, routing and generic key operators."""

import pytest
from pyspark.sql import functions as F

from roundhouse.operators import transforms as tr


@pytest.fixture()
def df(spark):
    return spark.createDataFrame(
        [("a", 1, 10), ("a", 3, 30), ("b", 2, 20), ("b", 2, 21)],
        "k string, t int, v int")


def test_include_rename_mask_cast(df):
    assert tr.include_fields(df, ["v", "nope"]).columns == ["v"]
    with pytest.raises(ValueError):
        tr.include_fields(df, ["schema", "payload"])
    assert tr.rename_fields(df, {"v": "value"}).columns == ["k", "t", "value"]
    masked = tr.mask_fields(df, ["v"])
    assert masked.schema["v"].dataType == df.schema["v"].dataType
    assert masked.filter(F.col("v").isNotNull()).count() == 0
    assert tr.cast_fields(df, {"t": "string"}).schema["t"].dataType.simpleString() == "string"


def test_route_template_and_rewrite(spark):
    t = spark.createDataFrame([("slot_rounds",), ("other",)], "topic string")
    got = [r[0] for r in t.select(tr.route(F.col("topic"), "${topic}", "^slot_(.*)$",
                                           "ledger_$1")).collect()]
    assert got == ["ledger_rounds", "other"]
    got = [r[0] for r in t.select(tr.route(F.col("topic"), "db.${topic}_v1")).collect()]
    assert got == ["db.slot_rounds_v1", "db.other_v1"]


def test_latest_per_key_and_dedupe(df):
    latest = {r["k"]: r["v"] for r in tr.latest_per_key(df, "k", ["t"], ["v"]).collect()}
    assert latest == {"a": 30, "b": 21}
    first = {r["k"]: r["t"] for r in tr.dedupe(df, "k", "t").collect()}
    assert first == {"a": 1, "b": 2}
    assert tr.apply_transforms(df, [lambda d: d.filter("v > 15"), lambda d: d.select("k")]).count() == 3
