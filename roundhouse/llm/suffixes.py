"""Exact removal of long repeated passages with longest-previous-factor arrays.

A suffix is a later copy if its longest previous factor, the longest match that
starts earlier, reaches the wanted length.  One suffix array over all texts would
not fit anywhere, so suffixes are dealt out first.  Every window of the wanted
length has an anchor, the least by hash of the grams near its start; equal windows
have equal anchors, so only suffixes with the same anchor gram can match that far.

* Anchors with a gram that occurs once are done: nothing there repeats.
* Where an anchor's whole context, all windows it stands for, recurs as it is,
  they are all copies.
* Contexts that differ although their grams agree lie at the edge of a repeat.
  One text of each goes to the gram's bucket, where suffixes are sorted and previous
  and next smaller positions in their order give the longest previous factors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .work import numbered, text_slices, written

_BASE = 0x9E3779B97F4A7C15
_SEGMENT = 1 << 19  # bytes of one text looked at together; a worker needs about 60 times as much for its hashes


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class RollingHash:
    """Hashes of any stretches of a buffer, from sums over its beginnings."""

    def __init__(self, raw: np.ndarray):
        up, down = (np.full(len(raw) + 1, b, np.uint64) for b in (_BASE, pow(_BASE, -1, 2 ** 64)))
        up[0] = down[0] = 1
        self.sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * np.cumprod(up)[:-1], out=self.sums[1:])
        self.down = np.cumprod(down)

    def of(self, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        return _mixed((self.sums[start + size] - self.sums[start]) * self.down[start])


def anchors(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Anchors of all windows of ``length`` bytes in the texts ``raw[starts:ends]``.

    For each: the first and last window it stands for (``low``, ``high``), and
    hashes of its gram and of its context, which is all text those windows cover.
    """
    gram = length * 16 // 25
    reach = length - gram + 1
    hashes = RollingHash(raw)
    empty = np.empty(0, np.int64)
    if len(raw) < length:
        return {"low": empty, "high": empty, "gram": empty, "context": empty}
    least = hashes.of(np.arange(len(raw) - gram + 1), gram)
    place = np.arange(len(least), dtype=np.int32)
    width = 1
    while width < reach:  # the leftmost least of ever wider ranges
        step = min(width, reach - width)
        right = least[step:] < least[:-step]
        place = np.where(right, place[step:], place[:-step])
        least = np.where(right, least[step:], least[:-step])
        width += step
    inside = np.zeros(len(raw) + 1, np.int32)
    long = ends - starts >= length
    np.add.at(inside, starts[long], 1)
    np.add.at(inside, ends[long] - length + 1, -1)
    windows = np.flatnonzero(np.cumsum(inside)[:len(place)])
    own = place[windows]
    new = np.ones(len(own), bool)
    new[1:] = (own[1:] != own[:-1]) | (windows[1:] != windows[:-1] + 1)
    low, anchor = windows[new], own[new].astype(np.int64)
    high = windows[np.append(np.flatnonzero(new)[1:], len(own)) - 1] if len(own) else empty
    context = _mixed(hashes.of(low, high - low + length) + (anchor - low).astype(np.uint64))
    return {"low": low, "high": high, "gram": hashes.of(anchor, gram).view(np.int64), "context": context.view(np.int64)}


def _anchor_rows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, max_bytes=_SEGMENT):
            pieces, doc, base = [], [], []
            for i, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                raw = (text or "").encode("utf-8", "surrogatepass")
                for at in range(0, max(len(raw) - length + 1, 0), _SEGMENT):
                    pieces.append(raw[at:at + _SEGMENT + length - 1])
                    doc.append(i)
                    base.append(at)
            doc, base = np.array(doc, np.int64), np.array(base, np.int64)
            groups = np.cumsum([len(p) for p in pieces], dtype=np.int64) // (2 * _SEGMENT)
            for g in np.unique(groups):
                a, b = np.searchsorted(groups, [g, g + 1])
                ends = np.cumsum([len(p) for p in pieces[a:b]])
                starts = np.append(0, ends[:-1])
                found = anchors(np.frombuffer(b"".join(pieces[a:b]), np.uint8), starts, ends, length)
                own = np.searchsorted(ends, found["low"], side="right")
                shift = base[a:b][own] - starts[own]
                owner = doc[a:b][own]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (owner, found["low"] + shift, found["high"] + shift, found["gram"], found["context"])],
                    names=["doc_id", "low", "high", "gram", "context"])

    return run


def _match_before(position: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Each suffix's match with the nearest one before it in suffix order that has a smaller position.

    ``common`` holds the match of each suffix with its neighbour before, 0 for the
    first.  Tables hold the least position and match over 1, 2, 4... neighbours.
    """
    least, shared = [np.append(-1, position[:-1])], [common]
    while 2 ** len(least) <= len(position):
        half = 2 ** (len(least) - 1)
        for tables, none in ((least, -1), (shared, 0)):
            tables.append(np.append(np.full(half, none), np.minimum(tables[-1][half:], tables[-1][:-half])))
    at, match = np.arange(len(position)), np.full(len(position), np.iinfo(np.int64).max)
    for k in range(len(least) - 1, -1, -1):
        skip = least[k][at] > position
        match = np.where(skip, np.minimum(match, shared[k][at]), match)
        at = at - skip * 2 ** k
    return np.minimum(match, common[at])


def longest_previous_factors(position: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The longest match of each suffix with one at a smaller position, all in suffix order.

    It is that with the previous or the next smaller position in suffix order.
    """
    after = _match_before(position[::-1], np.append(common[1:], 0)[::-1])[::-1]
    return np.maximum(_match_before(position, common), after)


def copied_windows(texts: list[bytes], position: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of ``length`` bytes in ``texts``, and whether each has an earlier and a later match.

    ``position`` orders the texts.  Returns each window's place (text number times
    2^32 plus start) with the two answers: whether the longest previous factor of the
    suffix that begins there reaches ``length``, and the same with positions reversed.
    """
    size = np.array([len(t) for t in texts])
    count = size - length + 1
    text = np.repeat(np.arange(len(texts)), count)
    start = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    width = int(size.max())
    padded = np.frombuffer(b"".join(t.ljust(2 * width, b"\0") for t in texts), np.uint8)
    suffix = np.lib.stride_tricks.sliding_window_view(padded, width)[text * 2 * width + start]
    left = size[text] - start  # a suffix ends with its text
    order = np.argsort(suffix.view(f"S{width}").ravel())
    common = np.zeros(len(order), np.int64)
    for at in range(1, len(order), 4096):
        here, before = order[at:at + 4096], order[at - 1:at + 4095][:len(order) - at]
        differ = suffix[here] != suffix[before]
        same = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
        common[at:at + 4096] = np.minimum(same, np.minimum(left[here], left[before]))
    rank = np.empty(len(order), np.int64)
    rank[np.lexsort((start, position[text]))] = np.arange(len(order))
    rank = rank[order]
    earlier, later = np.empty(len(order), bool), np.empty(len(order), bool)
    earlier[order] = longest_previous_factors(rank, common) >= length
    later[order] = longest_previous_factors(len(order) - 1 - rank, common) >= length
    return text * 2 ** 32 + start, earlier, later


def _ranges(doc: np.ndarray, start: np.ndarray) -> pa.RecordBatch:
    """Runs of neighbouring window starts."""
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + 1)
    last = np.append(np.flatnonzero(new)[1:], len(doc)) - 1 if len(doc) else np.empty(0, np.int64)
    return pa.RecordBatch.from_arrays([pa.array(doc[new]), pa.array(start[new]), pa.array(start[last])],
                                      names=["doc_id", "low", "high"])


def _bucket_matches(length: int, keep_first: bool, enough: int = 1 << 18):
    """Suffix order over whole buckets, which arrive sorted by gram."""

    def solve(rows: pa.Table) -> pa.RecordBatch:
        doc, low = rows["doc_id"].to_numpy(), rows["low"].to_numpy()
        order = np.lexsort((low, doc))
        position = np.empty(len(doc), np.int64)
        position[order] = np.arange(len(doc))
        place, earlier, later = copied_windows(rows["text"].to_pylist(), position, length)
        place = place[earlier if keep_first else earlier | later]
        own = place >> 32
        return _ranges(doc[own], low[own] + (place & (2 ** 32 - 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                waiting.append(part)
                size += part.column("text").nbytes
                if size < enough:
                    continue
                rows = pa.Table.from_batches(waiting)
                grams = rows["gram"].to_numpy()
                whole = int(np.searchsorted(grams, grams[-1]))  # the last bucket may go on
                if whole:
                    yield solve(rows.slice(0, whole))
                    waiting = rows.slice(whole).combine_chunks().to_batches()
                    size = sum(b.column("text").nbytes for b in waiting)
        if waiting:
            yield solve(pa.Table.from_batches(waiting))

    return run


def repeated_windows(texts: DataFrame, length: int, keep_first: bool, bucket: int = 2000) -> DataFrame:
    """``doc_id, low, high``: ranges of window starts to remove, over ``doc_id`` and ``text``.

    A bucket with more than ``bucket`` contexts, such as a passage that a large
    part of all texts quote, is not sorted in one task: its windows are named by
    a 64-bit hash, and the first position of each name is aggregated.
    """
    found = texts.mapInArrow(_anchor_rows(length), "doc_id long, low long, high long, gram long, context long")
    # Written first, so that the join below can split a gram that many texts share.
    repeated = written(found.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("gram"), "repeated-grams")
    shared = written(found.join(repeated, "gram"), "shared-anchors")
    place = F.struct("doc_id", "low")
    contexts = shared.groupBy("gram", "context").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("first"))
    kinds = contexts.groupBy("gram").agg(F.count(F.lit(1)).alias("kinds"))
    copy = place > F.col("first") if keep_first else F.col("n") > 1
    marked = written(shared.join(contexts.join(kinds, "gram"), ["gram", "context"]).select(
        "doc_id", "low", "high", "gram", "kinds", copy.alias("copy"),
        ((place == F.col("first")) & (F.col("kinds") > 1)).alias("sent")), "marked-anchors")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            rows = []
            for doc, text, sent in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text", "sent"))):
                raw = text.encode("utf-8", "surrogatepass")
                rows += [(s["gram"], s["kinds"], doc, s["low"], raw[s["low"]:s["high"] + length]) for s in sent]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (*[pa.int64()] * 4, pa.binary()))],
                names=["gram", "kinds", "doc_id", "low", "text"])

    sent = marked.where("sent").groupBy("doc_id").agg(F.collect_list(F.struct("low", "high", "gram", "kinds")).alias("sent"))
    edges = written(texts.join(sent, "doc_id").mapInArrow(cut, "gram long, kinds long, doc_id long, low long, text binary"),
                    "repeat-edges")
    ranges = "doc_id long, low long, high long"
    few = edges.where(F.col("kinds") <= bucket).repartition("gram").sortWithinPartitions("gram").mapInArrow(
        _bucket_matches(length, keep_first), ranges)

    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, max_bytes=1 << 20):
            texts = part.column("text").to_pylist()
            size = np.array([len(t) for t in texts])
            count = size - length + 1
            start = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            name = RollingHash(np.frombuffer(b"".join(texts), np.uint8)).of(
                np.repeat(np.cumsum(size) - size, count) + start, length)
            yield pa.RecordBatch.from_arrays(
                [pa.array(name.view(np.int64)), pa.array(np.repeat(part.column("doc_id").to_numpy(), count)),
                 pa.array(np.repeat(part.column("low").to_numpy(), count) + start)], names=["name", "doc_id", "low"])

    named = edges.where(F.col("kinds") > bucket).mapInArrow(names, "name long, doc_id long, low long")
    firsts = named.groupBy("name").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "low")).alias("first")).where("n > 1")
    many = named.join(firsts, "name")
    if keep_first:
        many = many.where(F.struct("doc_id", "low") > F.col("first"))
    return (marked.where("copy").select("doc_id", "low", "high").unionByName(few)
            .unionByName(many.select("doc_id", "low", F.col("low").alias("high"))))


def remove_repeats(docs: DataFrame, length: int = 400, keep_first: bool = True, as_text: bool = False,
                   id_column: str = "doc_id", text_column: str = "text", with_row: bool = False) -> DataFrame:
    """Remove every byte of a ``length``-byte string that also occurs earlier, whole texts considered.

    With ``keep_first`` false, the first copy goes too.  Order is by id, then by
    place; null ids come last, and rows that share an id count one by one.
    Matches lie within one text each and are judged on the input.  Returns ``doc_id, n_bytes, n_removed, spans`` (removed byte
    ranges) and ``kept``, the remaining bytes; ``as_text`` gives them as a string,
    without what is left of characters cut in two.  A null text counts as empty;
    as a string it stays null.  ``with_row`` adds the other input columns as a struct ``row``.
    """
    extra = ["row"] if with_row else []
    others = docs.drop(text_column)
    own = [F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")]
    rows = numbered(docs.select(*own, *[F.struct(*others.columns).alias(c) for c in extra]), "id")
    # From here to the result, a text's number stands for its id.
    texts = rows.withColumnRenamed("row_number", "doc_id")
    ranges = repeated_windows(texts.select("doc_id", "text"), length, keep_first).groupBy("doc_id").agg(
        F.collect_list(F.struct("low", "high")).alias("ranges"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            rows = []
            for text, ranges in zip(part.column("text").to_pylist(), part.column("ranges").to_pylist()):
                raw = (text or "").encode("utf-8", "surrogatepass")
                spans = []
                for low, end in sorted((r["low"], r["high"] + length) for r in ranges or []):
                    if spans and low <= spans[-1]["end"]:
                        spans[-1]["end"] = max(end, spans[-1]["end"])
                    else:
                        spans.append({"start": low, "end": end})
                edges = [0, *(x for s in spans for x in (s["start"], s["end"])), len(raw)]
                kept = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((len(raw), len(raw) - len(kept), spans, (text and kept.decode("utf-8", "ignore")) if as_text else kept))
            types = (pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])),
                     pa.string() if as_text else pa.binary())
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), *(pa.array(c, t) for c, t in zip(zip(*rows), types)), *(part.column(c) for c in extra)],
                names=["doc_id", "n_bytes", "n_removed", "spans", "kept", *extra])

    schema = StructType.fromDDL("doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, "
                                f"kept {'string' if as_text else 'binary'}")
    return texts.join(ranges, "doc_id", "left").mapInArrow(run, schema.add("row", others.schema) if with_row else schema)
