"""Decoding and validating round messages.

Each message value is a JSON envelope ``{"schema": S, "payload": {...}}``.
Values are parsed once per record into Spark's VARIANT type, entirely inside
the JVM, so the exact JSON type of every payload field is known: integers,
decimals and exponent numbers are told apart, text stays text, and a number
is never read as a string.  ``from_json`` is not used because it coerces
types and keeps partial rows.

Error codes, in the order they are tested:

* ``null_value``      the value is NULL (a tombstone)
* ``malformed_json``  the value is not one complete UTF-8 JSON object
* ``missing_payload`` no top-level ``payload`` field holding an object
* ``missing_field``   a round field is absent or JSON null; ``is_free_spin``
  and ``jackpot_win`` may be absent when the envelope's schema does not
  declare them (older producers)
* ``type_mismatch``   a field has the wrong JSON type
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roundhouse.functions.jsontypes import KIND_OF_TYPE, json_kind, json_type_name
from roundhouse.schemas import (
    OPTIONAL_WHEN_UNDECLARED, RECORD_COLUMNS, RECORD_ID, ROUND_FIELDS)
from roundhouse.sources.topics import distinct_payloads, distinct_records

# JSON kinds each wire type accepts.
_ACCEPTS = {
    "string": ["string"],
    "int64": ["integer"],
    "double": ["integer", "decimal", "double"],
    "boolean": ["boolean"],
}
_SPARK_TYPE = {"string": "string", "int64": "bigint", "double": "double", "boolean": "boolean"}

_PAYLOAD_STRUCT = "struct<" + ", ".join(f"{n}: variant" for n, _ in ROUND_FIELDS) + ">"
_JSON_WS = " \t\n\r"


def _payload_field(name: str) -> Column:
    return F.col("_payload").getField(name)


def _is_a(name: str, wire: str) -> Column:
    """Whether the field, which is present, has a JSON type that ``wire`` accepts."""
    names = [t for t, kind in KIND_OF_TYPE.items() if kind in _ACCEPTS[wire]]
    return reduce(lambda a, b: a | b, [F.col(f"_type_{name}").startswith(t) for t in names])


def _pin(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add columns computed exactly once per row.

    The optimizer substitutes a projected expression into every filter and
    projection that references it.  Parsing a message is the expensive step,
    so its results pass through a one-row ``inline`` (a Generate), which
    filters are not pushed below and projections are not merged across.
    """
    packed = F.struct(*[e.alias(n) for n, e in exprs.items()])
    return df.select("*", F.inline(F.array(packed)))


def parse_envelopes(records: DataFrame) -> DataFrame:
    """Add the parsed envelope to each record.

    ``_doc`` is the value as VARIANT when it is one complete UTF-8 JSON object,
    else NULL; ``_payload`` is the payload as a struct of VARIANT fields (NULL
    when there is no payload object).
    """
    text = F.col("value").cast("string")
    trimmed = F.expr(f"trim(BOTH '{_JSON_WS}' FROM CAST(value AS STRING))")
    looks_like_object = trimmed.startswith("{") & trimmed.endswith("}")
    # The parser stops after the first value.  Followed by the text's own hash, the
    # text is one whole value exactly if that hash comes second.
    seal = F.xxhash64(text)
    parsed = F.when(F.col("value").isNotNull() & F.is_valid_utf8(text) & looks_like_object,
                    F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), seal.cast("string"), F.lit("]"))))
    out = _pin(records, _sealed=parsed)
    out = _pin(out, _doc=F.when(F.try_variant_get("_sealed", "$[1]", "bigint") == seal,
                                F.try_variant_get("_sealed", "$[0]", "variant"))).drop("_sealed")
    return _pin(out, _payload=F.try_variant_get("_doc", "$.payload", _PAYLOAD_STRUCT))


def _is_missing(name: str) -> Column:
    """Whether a payload field is absent, unless the envelope's schema allows that, or JSON null."""
    kind = F.col(f"_type_{name}")
    if name in OPTIONAL_WHEN_UNDECLARED:
        # The schema is only read where the field is absent.
        declared = F.try_variant_get("_doc", "$.schema.fields", "array<struct<field: string>>").getField("field")
        return F.when(kind.isNull(), F.coalesce(F.array_contains(declared, name), F.lit(False))).otherwise(kind == "VOID")
    return kind.isNull() | (kind == "VOID")


def _error_code() -> Column:
    missing = reduce(lambda a, b: a | b, [_is_missing(n) for n, _ in ROUND_FIELDS])
    mismatch = reduce(lambda a, b: a | b, [F.coalesce(~_is_a(n, t), F.lit(False)) for n, t in ROUND_FIELDS])
    return (F.when(F.col("value").isNull(), "null_value")
            .when(F.col("_doc").isNull(), "malformed_json")
            .when(F.col("_payload").isNull(), "missing_payload")
            .when(missing, "missing_field")
            .when(mismatch, "type_mismatch"))


def _typed(name: str, wire: str) -> Column:
    """The field as its Spark type when its JSON type is accepted, else NULL."""
    return F.when(_is_a(name, wire), F.try_variant_get(_payload_field(name), "$", _SPARK_TYPE[wire]))


def checked_rounds(records: DataFrame) -> DataFrame:
    """Every record with its validation ``error`` and the 12 typed round fields.

    Keeps the record columns and ``_payload`` (for exact decimal reads).  One
    output row per input row; apply :func:`distinct_records` downstream after
    narrowing the columns.
    """
    parsed = parse_envelopes(records)
    parsed = _pin(parsed, **{f"_type_{n}": F.schema_of_variant(_payload_field(n)) for n, _ in ROUND_FIELDS})
    typed = {n: _typed(n, t) for n, t in ROUND_FIELDS}
    typed["error"] = _error_code()
    return parsed.withColumns(typed).select(
        *RECORD_COLUMNS, "error", *[n for n, _ in ROUND_FIELDS], "_payload")


def valid_rounds(records: DataFrame) -> DataFrame:
    """Records that pass validation, one row per distinct record, typed."""
    return checked_rounds(records).filter(F.col("error").isNull())


def validate_records(records: DataFrame) -> DataFrame:
    """One row per distinct record: ``topic, partition, offset, round_id, error``."""
    out = checked_rounds(records).select(*RECORD_ID, "round_id", "error")
    return distinct_records(out)


def decode_rounds(records: DataFrame) -> DataFrame:
    """Typed rows for every record holding a payload object (declared schema, lenient).

    A field absent, JSON null or of another JSON type becomes NULL; undeclared
    fields are ignored.
    """
    out = (checked_rounds(records)
           .filter(F.col("_payload").isNotNull())
           .select(*RECORD_ID, *[n for n, _ in ROUND_FIELDS]))
    return distinct_records(out)


def decode_keys(records: DataFrame) -> DataFrame:
    """Key text per record and whether it names the round its payload carries."""
    out = checked_rounds(records).select(
        *RECORD_ID,
        F.col("key").cast("string").alias("key_text"),
        F.col("round_id").alias("payload_round_id"))
    out = out.withColumn("key_matches", F.col("key_text") == F.col("payload_round_id"))
    return distinct_records(out)


def decode_schemaless(records: DataFrame) -> DataFrame:
    """Every top-level field of each JSON-object value with its JSON type and compact text.

    Copies of a record are dropped before it is parsed, so its fields need no shuffle.
    """
    parsed = parse_envelopes(distinct_payloads(records.select(*RECORD_ID, "value")))
    fields = parsed.select(
        *RECORD_ID,
        F.explode(F.try_variant_get("_doc", "$", "map<string, variant>")).alias("field", "v"))
    return fields.select(
        *RECORD_ID, "field",
        json_type_name(json_kind(F.col("v"))).alias("json_type"),
        F.to_json(F.col("v")).alias("value_json"))


def self_described_fields(records: DataFrame) -> DataFrame:
    """Every record's declared fields, typed by the schema that the record carries itself.

    One row per record and declared field: ``field``, ``type`` and the value in
    the column of its type (``string_value``, ``int64_value``, ``double_value``,
    ``boolean_value``).  A record that does not fit its own schema has one row
    with the ``reason`` and no field; ``reason`` is NULL elsewhere:

    * ``not_an_object``   the value is not one complete JSON object
    * ``no_payload``      there is no payload object
    * ``bad_schema``      no list of distinct field names with known types
    * ``missing_field``   a field not declared optional is absent or null
    * ``type_mismatch``   a field has another JSON type than declared

    Copies of a record are dropped before it is parsed, so its fields need no shuffle.
    """
    parsed = parse_envelopes(distinct_payloads(records.select(*RECORD_ID, "value")))
    parsed = _pin(parsed.select(*RECORD_ID, "_doc"),
                  _values=F.try_variant_get("_doc", "$.payload", "map<string, variant>"),
                  _fields=F.try_variant_get("_doc", "$.schema.fields", "array<variant>"))
    text = lambda f, path: F.when(json_kind(F.try_variant_get(f, path, "variant")) == "string",
                                  F.try_variant_get(f, path, "string"))
    fields = _pin(parsed, _declared=F.transform("_fields", lambda f: F.struct(
        text(f, "$.field").alias("field"), text(f, "$.type").alias("type"),
        F.coalesce(F.try_variant_get(f, "$.optional", "boolean"), F.lit(False)).alias("optional"))))
    names = F.transform("_declared", lambda f: f["field"])
    known = F.forall("_declared", lambda f: f["field"].isNotNull() & F.coalesce(f["type"].isin(*_ACCEPTS), F.lit(False)))
    fields = _pin(fields, _found=F.transform("_declared", lambda f: F.struct(
        f["field"].alias("field"), f["type"].alias("type"), f["optional"].alias("optional"),
        F.try_element_at("_values", f["field"]).alias("v"),
        F.coalesce(json_kind(F.try_element_at("_values", f["field"])), F.lit("null")).alias("kind"))))
    accepted = F.create_map(*[x for t, kinds in _ACCEPTS.items() for x in (F.lit(t), F.array(*map(F.lit, kinds)))])
    reason = (F.when(F.col("_doc").isNull(), "not_an_object")
              .when(F.col("_values").isNull(), "no_payload")
              .when(F.col("_declared").isNull() | ~known | (F.size(F.array_distinct(names)) < F.size(names)), "bad_schema")
              .when(F.exists("_found", lambda f: (f["kind"] == "null") & ~f["optional"]), "missing_field")
              .when(F.exists("_found", lambda f: (f["kind"] != "null") & ~F.array_contains(accepted[f["type"]], f["kind"])),
                    "type_mismatch"))
    judged = _pin(fields, reason=reason)
    rows = judged.select(*RECORD_ID, "reason", F.explode_outer(F.when(F.col("reason").isNull(), F.col("_found"))).alias("f"))
    rows = rows.where("reason is not null or f is not null")
    return rows.select(
        *RECORD_ID, "reason", "f.field", "f.type",
        *[F.when(F.col("f.type") == t, F.try_variant_get("f.v", "$", _SPARK_TYPE[t])).alias(f"{t}_value") for t in _ACCEPTS])


def envelope_schemas(records: DataFrame) -> DataFrame:
    """Per record, the name and field signature its envelope declares (NULL if none)."""
    parsed = parse_envelopes(records.select(*RECORD_ID, "value", "timestamp"))
    schema = F.try_variant_get("_doc", "$.schema", "struct<name: variant, fields: variant>")
    fields = F.try_variant_get(
        schema.getField("fields"), "$",
        "array<struct<field: string, type: string, optional: boolean>>")
    signature = F.concat_ws(",", F.transform(fields, lambda f: F.concat(
        f.getField("field"), F.lit(":"), f.getField("type"),
        F.when(f.getField("optional"), F.lit("?")).otherwise(F.lit("")))))
    return parsed.filter(schema.isNotNull()).select(
        *RECORD_ID, "timestamp",
        F.try_variant_get(schema.getField("name"), "$", "string").alias("name"),
        signature.alias("signature"),
        F.coalesce(F.size(fields), F.lit(0)).cast("int").alias("fields"))


def discover_envelope_schemas(records: DataFrame) -> DataFrame:
    """Distinct declared schemas with the number of records carrying each.

    A batch pass to run before decoding by type: a job has one schema, so a
    topic carrying several must be reconciled first.
    """
    per_record = distinct_records(envelope_schemas(records))
    return (per_record.groupBy("name", "signature")
            .agg(F.first("fields").alias("fields"),
                 F.count(F.lit(1)).alias("records"),
                 F.min("timestamp").alias("first_timestamp")))
