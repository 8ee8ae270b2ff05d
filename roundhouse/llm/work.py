"""Intermediate tables and bounded text batches shared by the operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roundhouse.session import work_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Cuts lineage, so a lost executor costs a re-read and not a re-computation.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with a unique ``row_number``, written so that it stays the same.

    Numbers rise with the id, null ids last; rows with one id are told apart by
    their text, and equal rows get a number each.  Numbers have gaps.
    """
    ordered = docs.orderBy(F.col(id_column).asc_nulls_last(), F.xxhash64(text_column))
    return written(ordered.withColumn("row_number", F.monotonically_increasing_id()), "numbered-rows")


def least_hashed(rows: DataFrame, size: int, total: int, column: str = "doc_id") -> DataFrame:
    """The ``size`` rows whose ``column`` has the least hash, of about ``total`` rows.

    Every partition sends its own best ``size`` rows to be merged.  Rows that can
    hardly be among the least stay behind, so what is sent does not grow with the
    number of partitions.
    """
    share = min(1.0, (1.2 * size + 1000) / max(total, 1))
    last = min(int(share * 2 ** 64) - 2 ** 63, 2 ** 63 - 1)
    return rows.where(F.xxhash64(column) <= last).orderBy(F.xxhash64(column), column).limit(size)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``max_bytes`` of text.

    A single longer text still comes whole, in a slice of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = (np.cumsum(size, dtype=np.int64) - size) // max_bytes
        cuts = np.flatnonzero(np.diff(group)) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            yield batch.slice(start, end - start)


def word_codes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words between ASCII white space: per-text offsets, word codes, distinct words.

    Text ``i`` has the words ``distinct[codes[offsets[i]:offsets[i + 1]]]``.
    A null text has no words.  ``lower`` maps A-Z to a-z and nothing else.
    """
    texts = pc.fill_null(texts, "")
    if lower:
        texts = pc.ascii_lower(texts)
    lists = pc.ascii_split_whitespace(texts)
    coded = lists.flatten().dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    offsets = lists.offsets.to_numpy().astype(np.int64)
    offsets = offsets - offsets[0]
    empty = pc.index(coded.dictionary, pa.scalar("", coded.dictionary.type)).as_py()
    if empty >= 0:  # white space at either end of a text
        full = codes != empty
        offsets = np.concatenate([[0], np.cumsum(full)])[offsets]
        codes = codes[full]
    return offsets, codes, coded.dictionary


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and offsets of each text in them; a null text is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data if data is not None else b"", np.uint8)
    return offsets - offsets[0], data[offsets[0]:offsets[-1]]


def from_utf8(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Texts from their bytes and offsets, as :func:`utf8` gives them."""
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1,
                                 [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])
