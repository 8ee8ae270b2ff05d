"""Packing documents into fixed-length training sequences by length patterns.

Only the histogram of piece lengths, which has one entry per length up to the
capacity, goes to the driver.  There the plan is made: patterns of few lengths
that fill a sequence, repeat counts fitted to the histogram by non-negative
least squares and rounded down, and best-fit patterns for what is left.  Pieces
then find their place from their length and their rank among equal lengths.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .bpe import load
from .work import text_slices, written


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` for every piece of every document.

    A document is its text's token ids and then ``end_id``; only one longer than
    ``capacity`` is cut.  A null or empty text is the end id alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(tokenizer)
        end = np.array([end_id], "<u4").tobytes()
        for part in text_slices(batches, max_bytes=2 << 20):  # ids and their places take some twelve times the text
            ids, offsets = bpe.encode(part.column("text"))
            ids = ids.astype("<u4", copy=False)
            rows = []
            for doc, a, b in zip(part.column("doc_id").to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist()):
                raw = ids[a:b].tobytes() + end
                for k, at in enumerate(range(0, len(raw), 4 * capacity)):
                    cut = raw[at:at + 4 * capacity]
                    rows.append((doc, k, at // 4, len(cut) // 4, zlib.crc32(cut)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Patterns ``(repeats, lengths)`` that use up the histogram exactly."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in histogram.items():
        left[length] = n
    plan = []
    patterns = _few_document_patterns(left, capacity)
    if patterns:
        counts = np.floor(_non_negative_fit(patterns, left) + 1e-9).astype(np.int64)
        for k in np.argsort(-counts, kind="stable"):
            need: dict[int, int] = {}
            for length in patterns[k]:
                need[length] = need.get(length, 0) + 1
            n = min([int(counts[k]), *(int(left[x]) // m for x, m in need.items())])
            if n > 0:
                plan.append((n, patterns[k]))
                for length, m in need.items():
                    left[length] -= n * m
    while left.any():  # best fit: the longest length that still fits, again and again
        room, free, lengths = capacity, left.copy(), []
        while room and (fits := np.flatnonzero(free[:room + 1])).size:
            length = int(fits[-1])
            lengths.append(length)
            free[length] -= 1
            room -= length
        used = left - free
        n = int((left[used > 0] // used[used > 0]).min())
        plan.append((n, tuple(lengths)))
        left -= n * used
    return plan


def _few_document_patterns(have: np.ndarray, capacity: int, partners: int = 12) -> list[tuple[int, ...]]:
    """Patterns of one to four lengths in ``have`` that fill a sequence without a gap.

    Each length is tried as the longest of its pattern, with its most frequent
    partners, so the number of patterns stays in proportion to the capacity.
    """
    found = {(capacity,)} if have[capacity] else set()
    common = np.argsort(-have, kind="stable")
    common = common[have[common] > 0]
    for first in np.flatnonzero(have[:capacity]).tolist():
        rest = capacity - first
        if rest <= first and have[rest]:
            found.add((first, rest))
        fits = common[(common <= first) & (common < rest)]
        for second in fits[:partners].tolist():
            third = rest - second
            if third <= second and have[third]:
                found.add((first, second, third))
            for other in common[(common <= second) & (common < third)][:partners // 3].tolist():
                if third - other <= other and have[third - other]:
                    found.add((first, second, other, third - other))
    return sorted(found)


def _non_negative_fit(patterns: list[tuple[int, ...]], have: np.ndarray, rounds: int = 400) -> np.ndarray:
    """Least-squares repeat counts, none negative, by accelerated projected gradient."""
    width = max(map(len, patterns))
    slots = np.zeros((len(patterns), width), np.int64)  # length 0: no document
    for k, p in enumerate(patterns):
        slots[k, :len(p)] = p
    target = have.astype(float)
    uses = np.bincount(slots.ravel(), minlength=len(have)).astype(float)
    uses[0] = 0
    step = 1.0 / (width * max(uses.max(), 1.0))
    x = y = np.zeros(len(patterns))
    momentum = 1.0
    for _ in range(rounds):
        made = np.bincount(slots.ravel(), weights=np.repeat(y, width), minlength=len(have))
        gap = made - target
        gap[0] = 0
        new = np.maximum(y - step * gap[slots].sum(1), 0)
        after = (1 + np.sqrt(1 + 4 * momentum * momentum)) / 2
        y = new + (momentum - 1) / after * (new - x)
        x, momentum = new, after
    return x


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every piece with its ``sequence_id`` and its ``offset`` there, without gaps.

    Pieces of one length are ranked within chunks of the table, and the chunks'
    counts turn those ranks into ranks over all, so a length that most documents
    share is still spread over all tasks.  An empty table gives an empty result.
    """
    pieces = written(
        token_pieces(docs, tokenizer, capacity, end_id, id_column, text_column)
        .withColumn("chunk", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id()), "token-pieces")
    spark = docs.sparkSession
    counts = pieces.groupBy("length", "chunk").agg(F.count(F.lit(1)).alias("n"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots, sequence, used = [], 0, dict.fromkeys(histogram, 0)
    for repeats, lengths in plan_sequences(histogram, capacity):
        at = 0
        for length in lengths:
            slots.append((length, used[length], used[length] + repeats, sequence, at))
            used[length] += repeats
            at += length
        sequence += repeats
    # At most a few rows for each length; kept per length in order of rank.
    plan = (spark.createDataFrame(slots, "length long, low long, high long, sequence long, offset long")
            .groupBy("length").agg(F.sort_array(F.collect_list(F.struct("low", "high", "sequence", "offset"))).alias("slots")))
    before = counts.withColumn("before", F.sum("n").over(
        Window.partitionBy("length").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)))
    ranked = (pieces.withColumn("rank", F.row_number().over(Window.partitionBy("length", "chunk").orderBy("row")) - 1)
              .join(before, ["length", "chunk"])
              .withColumn("rank", F.col("rank") + F.coalesce("before", F.lit(0))))
    slot = F.filter("slots", lambda s: (s["low"] <= F.col("rank")) & (F.col("rank") < s["high"]))[0]
    return (ranked.join(F.broadcast(plan), "length").withColumn("slot", slot)
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("slot.sequence") + F.col("rank") - F.col("slot.low")).alias("sequence_id"),
                    F.col("slot.offset").alias("offset")))
