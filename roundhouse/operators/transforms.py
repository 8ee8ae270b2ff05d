"""Stateless per-record transforms applied between decoding and a sink."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def include_fields(df: DataFrame, names: list[str]) -> DataFrame:
    """Keep only the listed columns (in the given order); fail if none exists."""
    present = [n for n in names if n in df.columns]
    if not present:
        raise ValueError(f"field list {names!r} matches no column of {df.columns!r}")
    return df.select(*present)


def rename_fields(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns."""
    return df.withColumnsRenamed(mapping)


def mask_fields(df: DataFrame, names: list[str], replacement=None) -> DataFrame:
    """Replace the values of sensitive columns, keeping each column's type."""
    types = dict(df.dtypes)
    return df.withColumns({n: F.lit(replacement).cast(types[n]) for n in names})


def filter_records(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Keep the records matching ``predicate``."""
    return df.filter(predicate)


def cast_fields(df: DataFrame, types: dict[str, str], strict: bool = False) -> DataFrame:
    """Convert column types (``try_cast`` unless ``strict``)."""
    return df.withColumns({n: (F.col(n).cast(t) if strict else F.col(n).try_cast(t))
                           for n, t in types.items()})


def route(topic: Column, template: str = "${topic}", pattern: str | None = None,
          replacement: str | None = None) -> Column:
    """Target name of a record: ``template`` with ``${topic}`` replaced by the topic,
    after an optional regular-expression rewrite of the topic (``$1`` = first group)."""
    t = topic
    if pattern is not None:
        t = F.regexp_replace(t, pattern, replacement or "")
    return F.replace(F.lit(template), F.lit("${topic}"), t)


def apply_transforms(df: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]) -> DataFrame:
    """Apply named stateless transforms in order."""
    for step in steps:
        df = df.transform(step)
    return df


def unwrap(df: DataFrame, field: str = "payload") -> DataFrame:
    """Lift the fields of a struct column to top-level columns."""
    return df.select(f"{field}.*")


def rekey(df: DataFrame, key: Column, partitions: int | None = None) -> DataFrame:
    """Set the record key from an expression.

    Aggregations on the key co-locate rows themselves; ``partitions`` is only
    for writing the re-keyed rows out partitioned by key (a topic), since an
    explicit repartition before a grouping would shuffle ahead of the partial
    aggregate.
    """
    out = df.withColumn("key", key)
    return out.repartition(partitions, "key") if partitions else out


def latest_per_key(df: DataFrame, key: str, order: list[str], values: list[str]) -> DataFrame:
    """The row with the greatest ``order`` per key: the table a changelog compacts to.

    A ``max`` over a struct led by the order columns, so it reduces
    partially before the shuffle.
    """
    last = F.max(F.struct(*order, *values)).alias("_last")
    return df.groupBy(key).agg(last).select(key, *[F.col(f"_last.{c}").alias(c) for c in order + values])


def dedupe(df: DataFrame, key: str, ts: str | None = None, within: str | None = None) -> DataFrame:
    """Drop repeated keys.

    On a stream with ``ts`` and ``within``, state for a key is kept only until
    the watermark passes (``dropDuplicatesWithinWatermark``); in batch, the
    earliest row per key by ``ts`` is kept (any row when ``ts`` is None).
    """
    if df.isStreaming:
        if ts and within:
            return df.withWatermark(ts, within).dropDuplicatesWithinWatermark([key])
        return df.dropDuplicates([key])
    if ts is None:
        return df.dropDuplicates([key])
    from roundhouse.operators.conform import earliest_per_round
    return earliest_per_round(df, key, [ts])
