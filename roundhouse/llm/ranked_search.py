"""Ranked lexical search: the best documents for each of a set of query texts.

Every term of a query has a posting list: the documents holding it, in order,
each with its impact, the part of a score that the term gives it.  A sparse table
over the list answers which document of any interval has the largest impact.
The sum of these answers bounds the score of every document in the interval.
The search takes the interval with the best bound, scores the document with the
largest impact in it, and puts back what lies before and after that document,
until no interval can hold a better one than those found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from .work import from_utf8, text_slices, utf8, word_codes, written

_PLACE = 20  # bits of a document's place in its shard
_LAST = (1 << _PLACE) - 1
_NO_ID = 2 ** 63 - 1
# Each byte's lower case (A-Z alone) where it is part of a term, else a space.
_TERM = np.array([(b | 32 if 65 <= b <= 90 else b) if b >= 128 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Offsets, term codes and distinct terms of texts.

    Terms are runs of ASCII letters and digits and all other characters from
    U+0080 on; A-Z count as a-z.  A null text has none.
    """
    offsets, data = utf8(texts)
    offsets, codes, words = word_codes(from_utf8(offsets, _TERM[data]))
    return offsets, codes, words.cast(pa.string())


class Shard:
    """Posting lists of some documents, sorted by term and document, with sparse tables over their impacts."""

    def __init__(self, ids: np.ndarray, place: np.ndarray, term: np.ndarray, impact: np.ndarray):
        """``ids`` ascend; ``place`` is each posting's document in them."""
        self.ids = ids
        key = term << _PLACE | place
        order = np.argsort(key)
        self.key = key[order]
        # The larger impact wins, then the earlier document.
        self.value = impact[order] << _PLACE | _LAST - place[order]
        self.size = len(key)
        levels, width = [self.value], 1
        longest = np.bincount(term).max() if len(term) else 0
        while 2 * width <= longest:
            below = levels[-1]
            levels.append(np.append(np.maximum(below[:-width], below[width:]), below[-width:]))
            width *= 2
        self.table = np.concatenate(levels)
        self.level = np.zeros(longest + 1, np.int64)
        for k in range(1, len(levels)):
            self.level[1 << k:] = k

    def best(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The largest value among postings ``low`` to ``high`` (exclusive), 0 where there are none."""
        level = self.level[high - low]
        start = level * self.size
        found = np.maximum(self.table[start + np.minimum(low, self.size - 1)],
                           self.table[start + np.maximum(high - (1 << level), 0)])
        return np.where(high > low, found, 0)

    def intervals(self, low: np.ndarray, high: np.ndarray, first: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, ...]:
        """Intervals (rows) by their postings of each query term (columns), with bound and next document."""
        value = self.best(low, high)
        part = (value >> _PLACE) * times
        strongest = part.argmax(1)
        return low, high, first, part.sum(1), _LAST - (value[np.arange(len(value)), strongest] & _LAST)

    def search(self, query: np.ndarray, times: np.ndarray, top: tuple[np.ndarray, np.ndarray], k: int,
               at_once: int = 64) -> tuple[np.ndarray, np.ndarray]:
        """Add this shard to the ``k`` best ``(scores, ids)`` of a query; equal scores go by id.

        The ``at_once`` best intervals are split together.
        """
        if not self.size:
            return top
        scores, ids = top
        low, high = (np.searchsorted(self.key, query + more << _PLACE)[None] for more in (0, 1))
        open_ = self.intervals(low, high, np.zeros(1, np.int64), times)
        while True:
            bound = open_[3]
            keep = bound > 0
            if len(scores) == k:
                keep &= (bound > scores[-1]) | (bound == scores[-1]) & (self.ids[np.minimum(open_[2], len(self.ids) - 1)] < ids[-1])
            if not keep.all():
                open_ = tuple(x[keep] for x in open_)
            low, high, first, bound, doc = open_
            if not len(bound):
                return scores, ids
            if len(bound) > at_once:
                order = np.argpartition(-bound, at_once)
                rest = tuple(x[order[at_once:]] for x in open_)
                low, high, first, doc = (x[order[:at_once]] for x in (low, high, first, doc))
            else:
                rest = None
            wanted = query << _PLACE | doc[:, None]
            split = np.searchsorted(self.key, wanted)
            near = np.minimum(split, self.size - 1)
            hit = self.key[near] == wanted
            score = (np.where(hit, self.value[near] >> _PLACE, 0) * times).sum(1)
            scores, ids = np.concatenate([scores, score]), np.concatenate([ids, self.ids[doc]])
            order = np.lexsort((ids, -scores))[:k]
            scores, ids = scores[order], ids[order]
            made = self.intervals(np.concatenate([low, split + hit]), np.concatenate([split, high]),
                                  np.concatenate([first, doc + 1]), times)
            open_ = made if rest is None else tuple(map(np.concatenate, zip(rest, made)))


def posting_rows(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """``doc_id, n, terms, times`` of documents with terms: their number, and those in ``vocabulary`` with counts."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        for part in text_slices(batches, max_bytes=4 << 20):
            offsets, codes, words = terms(part.column("text"))
            found = pc.fill_null(pc.index_in(words, wanted), -1).to_numpy(zero_copy_only=False).astype(np.int64)[codes]
            owner = np.repeat(np.arange(part.num_rows), np.diff(offsets))
            pair, times = np.unique((owner * len(wanted) + found)[found >= 0], return_counts=True)
            cuts = pa.array(np.searchsorted(pair, np.arange(part.num_rows + 1) * len(wanted)), pa.int32())
            rows = pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(offsets)),
                 pa.ListArray.from_arrays(cuts, pa.array(pair % len(wanted), pa.int32())),
                 pa.ListArray.from_arrays(cuts, pa.array(times, pa.int32()))], names=["doc_id", "n", "terms", "times"])
            yield rows.filter(pc.greater(rows.column("n"), 0))

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n long, terms array<int>, times array<int>")


def _blocks(items: DataFrame, most_terms: int) -> Iterator[list[tuple]]:
    """Query rows as ``(item_id, distinct terms, counts)`` in lists of about ``most_terms`` terms."""
    block, size = [], 0
    for row in items.select("item_id", "text").toLocalIterator():
        _, codes, words = terms(pa.array([row["text"]], pa.string()))
        used, times = np.unique(codes, return_counts=True)
        if len(used):
            block.append((row["item_id"], words.take(pa.array(used)), times))
            size += len(used)
        if size >= most_terms:
            yield block
            block, size = [], 0
    if block:
        yield block


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 20, block_terms: int = 200_000,
                  shard_docs: int = 1 << 14, shard_postings: int = 1 << 20) -> DataFrame:
    """The ``k`` documents of highest score above 0 for each row of ``items``.

    Returns ``item_id, rank, doc_id, score``; equal scores rank by ascending
    ``doc_id``.  A term found in ``df`` of ``N`` documents weighs
    ``floor(1000 * ln((2N + 2) / (2df + 1)))``; its impact grows with its count in
    a document, less the longer the document is.  A term repeated in a query
    counts each time.

    Queries are taken in blocks of about ``block_terms`` terms, which bounds what
    is broadcast; each block reads the documents once.  Null and empty
    texts match nothing.  Repeated documents rank each, those without an id
    last among equal scores; a repeated item has rows for each of its copies.
    """
    found = [_search_block(docs, items, block, k, shard_docs, shard_postings) for block in _blocks(items, block_terms)]
    if not found:
        return items.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"),
                            F.lit(0).cast("long").alias("score")).limit(0)
    out = found[0]
    for one in found[1:]:
        out = out.unionByName(one)
    return out


def _search_block(docs: DataFrame, items: DataFrame, block: list[tuple], k: int, shard_docs: int, shard_postings: int) -> DataFrame:
    spark = docs.sparkSession
    vocabulary = pc.unique(pa.concat_arrays([words for _, words, _ in block]))
    queries = [(pc.index_in(words, vocabulary).to_numpy(zero_copy_only=False).astype(np.int64), times) for _, words, times in block]
    postings = written(posting_rows(docs, vocabulary), "postings")
    total = postings.agg(F.count(F.lit(1)).alias("docs"), F.sum("n").alias("terms")).first()
    many, length = total["docs"], total["terms"] or 1
    counts = postings.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas()
    weight = np.zeros(len(vocabulary), np.int64)
    weight[counts["term"]] = [math.floor(1000 * math.log((2 * many + 2) / (2 * df + 1))) for df in counts["count"].tolist()]
    shared = spark.sparkContext.broadcast((queries, weight))

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
        """The task's documents in shards of bounded size."""
        weight = shared.value[1]
        held, size, rows = [], 0, 0
        for batch in batches:
            for part in (batch.slice(i, 1024) for i in range(0, batch.num_rows, 1024)):
                held.append(part)
                rows += part.num_rows
                size += len(part.column("terms").flatten())
                if rows + 1024 > shard_docs or size > shard_postings:
                    yield shard(pa.Table.from_batches(held), weight)
                    held, size, rows = [], 0, 0
        if held:
            yield shard(pa.Table.from_batches(held), weight)

    def shard(rows: pa.Table, weight: np.ndarray) -> Shard:
        rows = rows.set_column(0, "doc_id", pc.fill_null(rows.column("doc_id"), _NO_ID)).sort_by("doc_id").combine_chunks()
        n, inverse = np.unique(rows.column("n").to_numpy(), return_inverse=True)
        # Python integers: the products may not fit 64 bits.
        norm = np.array([75 + 25 * x * many // length for x in n.tolist()], np.int64)[inverse]
        lists = rows.column("terms")
        place = np.repeat(np.arange(len(rows)), pc.list_value_length(lists).to_numpy())
        term = pc.list_flatten(lists).to_numpy().astype(np.int64)
        times = pc.list_flatten(rows.column("times")).to_numpy().astype(np.int64)
        impact = weight[term] * (1_000_000_000 * times // (1000 * times + 12 * norm[place]))
        return Shard(rows.column("doc_id").to_numpy(), place, term, impact)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value[0]
        none = np.zeros(0, np.int64)
        tops = [(none, none)] * len(queries)
        for one in shards(batches):
            tops = [one.search(query, times, top, k) for (query, times), top in zip(queries, tops)]
        item = np.repeat(np.arange(len(tops)), [len(scores) for scores, _ in tops])
        ids = np.concatenate([none, *(ids for _, ids in tops)])
        yield pa.RecordBatch.from_arrays(
            [pa.array(item), pa.array(ids, mask=ids == _NO_ID), pa.array(np.concatenate([none, *(s for s, _ in tops)]))],
            names=["item", "doc_id", "score"])

    best = postings.mapInArrow(run, "item long, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = spark.createDataFrame([(i, item_id) for i, (item_id, _, _) in enumerate(block)],
                                  StructType().add("item", LongType()).add("item_id", items.schema["item_id"].dataType))
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")
