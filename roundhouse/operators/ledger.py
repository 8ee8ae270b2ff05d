"""The relational ledger of settled rounds.

The ledger has a primary key on ``round_id``.  A replay-safe insert adds only
conformed rounds whose id is not yet present, one row per id (the earliest
record); a plain insert would instead reject a batch holding a known id or
the same id twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roundhouse.operators.conform import (
    ARRIVAL_ORDER, conformed_records, earliest_per_round, ledger_checked, settled_rounds)
from roundhouse.schemas import LEDGER_COLUMN_NAMES, LEDGER_COLUMNS, LEDGER_KEY, RECORD_ID
from roundhouse.sources.topics import distinct_records


def new_rows(conformed: DataFrame, existing: DataFrame) -> DataFrame:
    """Ledger rows a replay-safe insert adds.

    ``conformed`` holds ledger columns plus the arrival order columns
    (``timestamp, partition, offset``).  Known ids are removed with an
    anti-join on the key, then the earliest record per id is kept.  Running
    again after appending the result adds nothing.
    """
    return first_rows(conformed.join(existing.select(LEDGER_KEY), LEDGER_KEY, "left_anti"))


def first_rows(conformed: DataFrame) -> DataFrame:
    """The earliest ledger row of each round id."""
    return earliest_per_round(conformed.select(*ARRIVAL_ORDER, *LEDGER_COLUMN_NAMES)).select(*LEDGER_COLUMN_NAMES)


def ledger_new_rows(records: DataFrame, existing: DataFrame) -> DataFrame:
    """New ledger rows from a record frame and the current ledger."""
    return new_rows(conformed_records(records), existing)


def key_conflicts(records: DataFrame, existing: DataFrame) -> DataFrame:
    """Round ids a plain insert would reject: already in the ledger, or on several records."""
    return conflicting_keys(conformed_records(records), existing)


def conflicting_keys(conformed: DataFrame, existing: DataFrame) -> DataFrame:
    """As :func:`key_conflicts`, for conformed records."""
    counts = conformed.groupBy(LEDGER_KEY).agg(F.count(F.lit(1)).alias("records"))
    known = existing.select(LEDGER_KEY).withColumn("in_ledger", F.lit(True))
    out = counts.join(known, LEDGER_KEY, "left").withColumn(
        "in_ledger", F.coalesce("in_ledger", F.lit(False)))
    return out.filter(F.col("in_ledger") | (F.col("records") > 1)).select(
        LEDGER_KEY, "records", "in_ledger")


def check_no_conflicts(conflicts: DataFrame) -> None:
    """Strict mode: raise before anything is written when any key conflicts."""
    found = conflicts.limit(5).collect()
    if found:
        ids = ", ".join(r[LEDGER_KEY] for r in found)
        raise ValueError(f"primary key conflicts on round_id, e.g. {ids}")


def row_count(existing: DataFrame, added: DataFrame) -> DataFrame:
    """``rows, existing, added`` of the ledger after a load."""
    both = (existing.select(F.lit(1).alias("_e"), F.lit(0).alias("_a"))
            .unionByName(added.select(F.lit(0).alias("_e"), F.lit(1).alias("_a"))))
    counts = both.agg(F.coalesce(F.sum("_e"), F.lit(0)).cast("bigint").alias("existing"),
                      F.coalesce(F.sum("_a"), F.lit(0)).cast("bigint").alias("added"))
    return counts.select((F.col("existing") + F.col("added")).alias("rows"), "existing", "added")


def describe(spark: SparkSession, table: DataFrame) -> DataFrame:
    """The ledger definition read back: one row per column, in table order.

    Column names and types come from the table itself; NOT NULL, length
    limits, defaults and the key come from the ledger definition.
    """
    spec = {n: (limit, default) for n, _, limit, default in LEDGER_COLUMNS}
    rows = []
    for i, field in enumerate(table.schema.fields, start=1):
        limit, default = spec.get(field.name, (None, None))
        rows.append((i, field.name, field.dataType.simpleString(), field.name not in spec
                     and field.nullable, limit, default, field.name == LEDGER_KEY))
    schema = T.StructType([
        T.StructField("position", T.IntegerType()), T.StructField("column_name", T.StringType()),
        T.StructField("data_type", T.StringType()), T.StructField("nullable", T.BooleanType()),
        T.StructField("max_length", T.IntegerType()),
        T.StructField("default_value", T.StringType()),
        T.StructField("primary_key", T.BooleanType())])
    return spark.createDataFrame(rows, schema)


def add_column(table: DataFrame, name: str, data_type: str, default, after: str) -> DataFrame:
    """Add a NOT NULL column holding ``default`` right after column ``after``.

    Existing rows are back-filled with the default; later writes that lack
    the column get it through :func:`with_defaults`.
    """
    if name in table.columns:
        raise ValueError(f"column {name!r} already exists")
    if after not in table.columns:
        raise ValueError(f"column {after!r} does not exist")
    cols = []
    for c in table.columns:
        cols.append(F.col(c))
        if c == after:
            cols.append(F.lit(default).cast(data_type).alias(name))
    return table.select(*cols)


def with_defaults(rows: DataFrame, table: DataFrame, defaults: dict) -> DataFrame:
    """Fit rows to a table's columns, filling absent or NULL columns from ``defaults``."""
    out = []
    for field in table.schema.fields:
        if field.name in rows.columns:
            col = F.col(field.name)
            if field.name in defaults:
                col = F.coalesce(col, F.lit(defaults[field.name]))
        else:
            col = F.lit(defaults.get(field.name))
        out.append(col.cast(field.dataType).alias(field.name))
    return rows.select(*out)


def reconcile(existing: DataFrame, records: DataFrame) -> DataFrame:
    """Count round ids by status: ledger_only, topic_only, same or differ.

    One full outer join on the key; values are compared null-safely column
    by column.
    """
    topic = settled_rounds(records)
    others = [c for c in LEDGER_COLUMN_NAMES if c != LEDGER_KEY]
    left = existing.select(LEDGER_KEY, F.struct(*others).alias("l"), F.lit(True).alias("_l"))
    right = topic.select(LEDGER_KEY, F.struct(*others).alias("r"), F.lit(True).alias("_r"))
    j = left.join(right, LEDGER_KEY, "full")
    same = F.lit(True)
    for c in others:
        same = same & F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}"))
    status = (F.when(F.col("_r").isNull(), "ledger_only")
              .when(F.col("_l").isNull(), "topic_only")
              .when(same, "same").otherwise("differ"))
    return j.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("rounds"))


def delivery_accounting(records: DataFrame, existing: DataFrame) -> DataFrame:
    """Per partition: records, written, skipped (known or later copy) and dead letters.

    Records are first counted by round and partition, each with its earliest good
    record, so one pass over the decoded messages gives all four counts.
    """
    checked = distinct_records(ledger_checked(records).select(
        *RECORD_ID, "timestamp", "error", LEDGER_KEY))
    good = F.when(F.col("error").isNull(), F.struct(*ARRIVAL_ORDER, "topic"))
    per_round = checked.groupBy(LEDGER_KEY, "topic", "partition").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("error").isNotNull()).alias("dead_letters"),
        F.min(good).alias("first"))
    wins = F.col("first") == F.min("first").over(Window.partitionBy(LEDGER_KEY))
    known = existing.select(LEDGER_KEY).distinct().withColumn("known", F.lit(True))
    counts = (per_round.withColumn("wins", wins).join(known, LEDGER_KEY, "left").groupBy("topic", "partition")
              .agg(F.sum("records").alias("records"), F.count_if(F.col("wins") & F.col("known").isNull()).alias("written"),
                   F.sum("dead_letters").alias("dead_letters")))
    return counts.select("topic", "partition", "records", "written",
                         (F.col("records") - F.col("written") - F.col("dead_letters")).alias("skipped"), "dead_letters")
