"""The ledger job: records -> validate -> conform -> dead letters | new rows -> ledger.

Runs as a stream (or, with ``availableNow``, as a resumable batch over all
available records).  Per micro-batch: decode once, write the batch's dead
letters to their own folder, compute the new rows (known round ids skipped,
earliest record per id) and append them to the existing table.  The
checkpoint commits only after the write; a replayed batch finds its rows
already in the table and adds nothing, so delivery is effectively once.

With an index of the ledger's keys a batch does not search the ledger.  Batches
can also be staged and added in one step when the stream is drained.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roundhouse.operators.conform import ledger_checked, split_dead_letters
from roundhouse.operators.ledger import check_no_conflicts, conflicting_keys, first_rows, new_rows, with_defaults
from roundhouse.operators.redrive import redriven_rows, repair
from roundhouse.schemas import LEDGER_COLUMN_NAMES, RECORD_COLUMNS, RECORD_ID, RECORD_SCHEMA
from roundhouse.session import set_job_conf, written
from roundhouse.sinks.key_index import KeyIndex
from roundhouse.sinks.keyed_table import numbered_folders
from roundhouse.sinks.table import append_parquet, table_exists
from roundhouse.sources.topics import record_stream


def with_retries(step: Callable[[], None], retries: int = 10, backoff_ms: int = 3000) -> None:
    """Run ``step``; on failure wait ``backoff_ms`` and redo it, at most ``retries`` times."""
    for attempt in range(retries + 1):
        try:
            step()
            return
        except Exception:
            if attempt == retries:
                raise
            time.sleep(backoff_ms / 1000.0)


def read_parquet_table(spark: SparkSession, table: str) -> DataFrame:
    """The ledger as it is now; it must exist."""
    if not table_exists(spark, table):
        raise FileNotFoundError(f"ledger table {table} does not exist; it is never created")
    return spark.read.parquet(table)


def load_batch(spark: SparkSession, batch: DataFrame, batch_id: int, table: str,
               dead_letter_dir: str, strict: bool = False, retries: int = 10,
               backoff_ms: int = 3000, defaults: dict | None = None,
               read: Callable[[SparkSession, str], DataFrame] = read_parquet_table,
               append: Callable[[DataFrame, str], None] = append_parquet, index: KeyIndex | None = None,
               checked_mark: str | None = None) -> None:
    """Load one micro-batch of records into the ledger.

    With ``strict``, a round id that is known or comes twice raises before
    anything of the batch is written, and is not retried; the folder
    ``checked_mark``, if named, notes that the batch has passed.  ``defaults``
    fills columns that the table has and rounds do not.  With an ``index`` of the
    ledger's keys the ledger itself is not searched.
    """
    # Only dead letters are written as they came; without the other messages the batch is kept in far less memory.
    checked = ledger_checked(batch)
    checked = checked.withColumns({c: F.when(F.col("error").isNotNull(), F.col(c)) for c in ("key", "value")}).persist()
    dead_letters = f"{dead_letter_dir}/batch_id={batch_id}"
    try:
        good, dead = split_dead_letters(checked)
        conformed = good.select(*RECORD_ID, "timestamp", *LEDGER_COLUMN_NAMES).dropDuplicates(
            RECORD_ID)
        if strict and not (checked_mark and table_exists(spark, checked_mark)):
            check_no_conflicts(conflicting_keys(conformed, index.near(conformed) if index else read(spark, table)))
            if checked_mark:
                _mark(spark, checked_mark)
        dead.dropDuplicates(RECORD_ID).write.mode("overwrite").parquet(dead_letters)

        def write() -> None:
            existing = read(spark, table)
            if index:
                rows = index.unwritten(first_rows(conformed), dead_letters, existing)
            else:
                rows = new_rows(conformed, existing)
            append(with_defaults(rows, existing, defaults or {}), table)

        with_retries(write, retries, backoff_ms)
    finally:
        checked.unpersist()


def _mark(spark: SparkSession, folder: str) -> None:
    spark.range(0).write.parquet(folder)


def load_staged(spark: SparkSession, stage_dir: str, table: str, dead_letter_dir: str, strict: bool = True, **load) -> None:
    """Load all staged micro-batches that are not in the ledger yet, as one.

    With ``strict``, one conflict in any of them leaves the ledger and the dead
    letters as they were, and the batches wait: call again with ``strict=False``
    to skip known and repeated rounds.  A load that stopped half way is completed.
    """
    loaded = max(numbered_folders(spark, stage_dir, "loaded"), default=-1)
    waiting = {n: p for n, p in numbered_folders(spark, stage_dir, "batch_id").items() if n > loaded}
    begun = [n for n in numbered_folders(spark, stage_dir, "checked") if n > loaded]
    for last in sorted({*begun, *([max(waiting)] if waiting else [])}):
        records = spark.read.schema(RECORD_SCHEMA).parquet(*[p for n, p in waiting.items() if loaded < n <= last])
        load_batch(spark, records, last, table, dead_letter_dir, strict, checked_mark=f"{stage_dir}/checked={last}", **load)
        _mark(spark, f"{stage_dir}/loaded={last}")
        loaded = last


def run_ledger_load(spark: SparkSession, source: str | DataFrame, table: str, dead_letter_dir: str,
                    checkpoint_dir: str, max_files_per_trigger: int | None = None,
                    available_now: bool = True, read: Callable[[SparkSession, str], DataFrame] = read_parquet_table,
                    stage_dir: str | None = None, **load):
    """Start (or resume) the ledger job.  The table must already exist.

    ``read`` and ``append`` reach the table named ``table``: by default a Parquet
    folder, or a database table by way of :func:`roundhouse.sinks.table.append_jdbc`.
    Further arguments go to :func:`load_batch`.

    With ``stage_dir``, micro-batches only wait there; once the stream is drained,
    :func:`load_staged` adds them to the ledger in one step or, where it is
    ``strict`` and a round id conflicts, not at all.
    """
    set_job_conf(spark)
    read(spark, table)
    if stage_dir and not available_now:
        raise ValueError("staged batches are loaded when the stream is drained, so stage_dir needs available_now")

    def write(batch: DataFrame, batch_id: int) -> None:
        if stage_dir:
            batch.select(*RECORD_COLUMNS).write.mode("overwrite").parquet(f"{stage_dir}/batch_id={batch_id}")
        else:
            load_batch(spark, batch, batch_id, table, dead_letter_dir, read=read, **load)

    records = record_stream(spark, source, max_files_per_trigger)
    writer = records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    if not available_now:
        return writer.start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if stage_dir:
        load_staged(spark, stage_dir, table, dead_letter_dir, read=read, **load)
    return query


def redrive_dead_letters(spark: SparkSession, dead_letter_dir: str, table: str, result_dir: str,
                         defaults: dict | None = None,
                         read: Callable[[SparkSession, str], DataFrame] = read_parquet_table,
                         append: Callable[[DataFrame, str], None] = append_parquet,
                         index: KeyIndex | None = None) -> DataFrame:
    """Repair the ledger job's dead letters, add their rounds to the ledger and return the added rows.

    ``<result_dir>/added`` holds the added rows with the error each record had,
    ``<result_dir>/remaining`` the records that stay dead letters.  With an
    ``index`` of the ledger's keys the ledger is searched only on a second try.
    """
    set_job_conf(spark)
    dead = spark.read.parquet(dead_letter_dir).select(*RECORD_COLUMNS, "error").dropDuplicates(RECORD_ID)
    repaired, existing = repair(dead), read(spark, table)
    if index:
        rows = index.unwritten(written(redriven_rows(repaired), "redriven"), f"{dead_letter_dir}/redriven", existing)
    else:
        rows = redriven_rows(repaired, existing)
    rows.write.parquet(f"{result_dir}/added")
    (repaired.filter(F.col("error").isNotNull()).select(*RECORD_COLUMNS, F.col("reason").alias("error"))
     .write.parquet(f"{result_dir}/remaining"))
    added = spark.read.parquet(f"{result_dir}/added")
    append(with_defaults(added, existing, defaults or {}), table)
    return added
