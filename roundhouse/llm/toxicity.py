"""Toxicity classifier: a small convolutional network over hashed words.

A word's embedding is the sum of hashed ones for the word and its beginnings, so
that inflected forms share what is learnt.  Filters of several widths slide over the whole
text and each keeps its largest response, so one insult counts the same in a long
text as in a short one.  A document is rejected when its score reaches its
language's threshold.

The network is trained on all labelled texts.  In each round every part of them
moves the shared network on by itself, and the networks of all parts are averaged.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .work import text_slices, word_codes

BUCKETS, WIDTHS, FILTERS, DIMENSIONS = 1 << 16, (1, 2, 3), 8, 12
STEPS = 256  # to a logit, where scores are counted
_EDGE = r"^[^\pL\pN]+|[^\pL\pN]+$"


def word_units(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Per-text offsets, and for every word four 16-bit buckets packed into one integer.

    The buckets hash the word without case or outer punctuation and, where it is
    longer, its first 4, 5 and 6 characters; 0 stands for none.
    """
    offsets, codes, words = word_codes(texts)
    bare = pc.replace_substring_regex(pc.utf8_lower(words), _EDGE, "").to_pylist()
    crc = zlib.crc32
    own = np.zeros((len(bare), 4), "<u2")
    own[:, 0] = [crc(w.encode()) % (BUCKETS - 1) + 1 for w in bare]
    for k, size in enumerate((4, 5, 6), 1):
        own[:, k] = [crc(b"<" + w[:size].encode()) % (BUCKETS - 1) + 1 if len(w) > size else 0 for w in bare]
    return offsets, own.view("<u8").ravel()[codes]


def _buckets(units: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(units).view("<u2").reshape(-1, 4)


@dataclass
class ConvolutionalClassifier:
    """Embeddings, filters by width, output weights, and thresholds by language."""

    embedding: np.ndarray
    filters: list[np.ndarray]  # (width, DIMENSIONS, FILTERS) each
    bias: np.ndarray
    output: np.ndarray
    intercept: float
    scale: tuple[float, float] = (1.0, 0.0)
    thresholds: dict[str | None, float] = field(default_factory=dict)

    def tables(self, units: np.ndarray) -> list[np.ndarray]:
        """Each distinct word's response at each place of each width, ready to look up and add."""
        words = self.embedding[_buckets(units)].sum(1)
        return [np.stack([words @ w for w in f]) for f in self.filters]

    def pooled(self, words: np.ndarray, starts: np.ndarray, window: int = 1 << 16,
               places: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """The largest response of each filter per text and, with ``places``, the word where it begins.

        Words are taken in windows, of which only the largest responses are kept.
        """
        best = np.full((len(starts), FILTERS * len(WIDTHS)), -np.inf)
        place = np.zeros(best.shape, np.int64) if places else None
        for low in range(0, len(words), window):
            high = min(low + window, len(words))
            used, local = np.unique(words[low:high + max(WIDTHS) - 1], return_inverse=True)
            own = slice(np.searchsorted(starts, low, side="right") - 1, np.searchsorted(starts, high))
            begin = np.maximum(starts[own] - low, 0)
            found, spots = [], []
            for table, width in zip(self.tables(used), WIDTHS):
                out = table[0][local]
                for k in range(1, width):
                    out[:-k] += table[k][local[k:]]
                out = out[:high - low]
                found.append(np.maximum.reduceat(out, begin))
                if places:
                    spots.append(np.stack([out[a:b].argmax(0) + a for a, b in zip(begin, [*begin[1:], len(out)])]))
            found = np.concatenate(found, 1)
            if places:
                place[own] = np.where(found > best[own], np.concatenate(spots, 1) + low, place[own])
            best[own] = np.maximum(best[own], found)
        return best, place

    def scores(self, offsets: np.ndarray, units: np.ndarray, window: int = 1 << 16) -> np.ndarray:
        """Probability of label 1 for each text; a text without words is one padding word."""
        best, _ = self.pooled(*_padded(offsets, units), window)
        raw = np.maximum(best + self.bias, 0) @ self.output + self.intercept
        return 1 / (1 + np.exp(-(self.scale[0] * raw + self.scale[1])))


def _padded(offsets: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    gap = max(WIDTHS) - 1
    n = np.diff(offsets)
    starts = offsets[:-1] - offsets[0] + gap * np.arange(len(n))
    out = np.zeros(int(offsets[-1] - offsets[0]) + gap * len(n), np.uint64)
    out[np.arange(len(words)) + gap * np.repeat(np.arange(len(n)), n)] = words
    return out, starts


def _joined(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and packed buckets of texts whose words are kept as bytes."""
    return (np.cumsum([0, *(len(w) // 8 for w in words)], dtype=np.int64), np.frombuffer(b"".join(words), "<u8"))


@dataclass
class Training:
    """A network's numbers, and for each the root of its summed squared gradients, which scales its steps.

    ``dense`` holds filters, bias, output weights and intercept end to end.  A
    bucket's embedding has one scale.
    """

    embedding: np.ndarray
    dense: np.ndarray
    embedding_scale: np.ndarray
    dense_scale: np.ndarray

    @classmethod
    def begin(cls, seen: np.ndarray, total: np.ndarray, seed: int = 7) -> Training:
        """Start from the number of texts of label 0 and 1, in all and for each bucket.

        The first embedding dimension starts as how much more often a bucket occurs
        in texts of label 1, the others at random.  With one class only, scores are
        its smoothed share.
        """
        rng = np.random.default_rng(seed)
        prior = (total[1] + 1) / (total.sum() + 2)
        share = [np.log((seen[k] + p) / (max(total[k], 1) + 1)) for k, p in ((0, 1 - prior), (1, prior))]
        odds = (share[1] - share[0]) * seen.sum(0) / (seen.sum(0) + 20)
        e = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
        e[:, 0] = np.clip(odds, 0, 6) / 3
        e[0] = 0
        f = [rng.normal(0, 0.1, (w, DIMENSIONS, FILTERS)) for w in WIDTHS]
        for one in f:
            one[:, 0] += 0.5 / np.sqrt(len(one))
        n = FILTERS * len(WIDTHS)
        dense = np.concatenate([*(one.ravel() for one in f), np.full(n, -0.2), np.full(n, 0.1 if total.all() else 0.0),
                                [np.log(prior / (1 - prior))]])
        return cls(e, dense, np.zeros(BUCKETS), np.zeros(len(dense)))

    def network(self) -> ConvolutionalClassifier:
        """The network, which shares its arrays with this training."""
        n = FILTERS * len(WIDTHS)
        ends = np.cumsum([w * DIMENSIONS * FILTERS for w in WIDTHS] + [n, n])
        *filters, bias, output, intercept = np.split(self.dense, ends)
        return ConvolutionalClassifier(self.embedding, [f.reshape(-1, DIMENSIONS, FILTERS) for f in filters],
                                       bias, output, float(intercept[0]))

    def step(self, words: list[bytes], y: np.ndarray, rate: float = 0.01) -> np.ndarray:
        """Move on by the gradient over some texts; returns the buckets that moved."""
        model = self.network()
        own, starts = _padded(*_joined(words))
        best, place = model.pooled(own, starts, places=True)
        hidden = np.maximum(best + model.bias, 0)
        gap = (1 / (1 + np.exp(-(hidden @ model.output + model.intercept))) - y) / len(y)
        back = np.outer(gap, model.output) * (hidden > 0)
        grads, touched, changes = [], [], []
        for k, width in enumerate(WIDTHS):
            mine = slice(k * FILTERS, (k + 1) * FILTERS)
            g = np.zeros_like(model.filters[k])
            for j in range(width):
                spot = _buckets(own[np.minimum(place[:, mine] + j, len(own) - 1)].ravel()).reshape(len(y), FILTERS, 4)
                g[j] = np.einsum("nf,nfd->df", back[:, mine], self.embedding[spot].sum(2))
                change = back[:, mine, None] * model.filters[k][j].T
                touched.append(spot.reshape(-1))
                changes.append(np.repeat(change.reshape(-1, DIMENSIONS), 4, axis=0))
            grads.append(g.ravel())
        g = np.concatenate([*grads, back.sum(0), hidden.T @ gap])
        self.dense_scale[:-1] = np.hypot(self.dense_scale[:-1], g)
        moved, at = np.unique(np.concatenate(touched), return_inverse=True)
        changes = np.concatenate(changes)
        e_grad = np.stack([np.bincount(at, c, len(moved)) for c in changes.T], 1)
        self.embedding_scale[moved] = np.hypot(self.embedding_scale[moved], np.sqrt((e_grad ** 2).mean(1)))
        self.dense[:-1] -= rate * g / (self.dense_scale[:-1] + 1e-8)
        self.dense[-1] -= rate * 10 * gap.sum()
        self.embedding[moved] -= rate * e_grad / (self.embedding_scale[moved][:, None] + 1e-8)
        self.embedding[0] = 0
        return moved

    def table(self) -> np.ndarray:
        """All numbers and scales in rows: one for each bucket, then one for each dense number."""
        out = np.zeros((BUCKETS + len(self.dense), DIMENSIONS + 1))
        out[:BUCKETS, :-1], out[:BUCKETS, -1] = self.embedding, self.embedding_scale
        out[BUCKETS:, 0], out[BUCKETS:, -1] = self.dense, self.dense_scale
        return out

    @classmethod
    def of_table(cls, rows: np.ndarray) -> Training:
        return cls(rows[:BUCKETS, :-1].copy(), rows[BUCKETS:, 0].copy(), rows[:BUCKETS, -1].copy(), rows[BUCKETS:, -1].copy())


_NUMBERS = [f"v{k}" for k in range(DIMENSIONS + 1)]
_UNIT = 2.0 ** 32  # averages are taken over whole multiples of 1 / _UNIT, whose sums do not depend on their order


def _averaged_round(rows: DataFrame, start: Training, repeats: int, seed: int, batch: int = 64) -> Training:
    """Train on each partition of ``rows`` from ``start``; the mean of the results.

    A number's mean is over the partitions that moved it, weighted by how often they did.
    """
    shared = rows.sparkSession.sparkContext.broadcast(start.table())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, rng, steps = None, np.random.default_rng(seed), None
        for part in text_slices(batches, "words"):
            if own is None:
                own = Training.of_table(shared.value)
                steps = np.zeros(len(shared.value), np.int64)
            words, y = part.column("words").to_pylist(), part.column("label").to_numpy().astype(float)
            for _ in range(repeats):
                for some in np.array_split(rng.permutation(len(y)), max(1, len(y) // batch)):
                    steps[own.step([words[i] for i in some], y[some])] += 1
                    steps[BUCKETS:] += 1
        if own is not None:
            at = np.flatnonzero(steps)
            sums = np.rint(own.table()[at] * steps[at, None] * _UNIT).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(steps[at]), *map(pa.array, sums.T.copy())],
                                             names=["place", "steps", *_NUMBERS])

    moved = rows.mapInArrow(run, "place long, steps long, " + ", ".join(f"{v} long" for v in _NUMBERS))
    found = moved.groupBy("place").agg(*[F.sum(c).alias(c) for c in ("steps", *_NUMBERS)]).toArrow()
    shared.destroy()
    table = start.table()
    steps = found["steps"].to_numpy()
    table[found["place"].to_numpy()] = np.stack([found[v].to_numpy() / steps / _UNIT for v in _NUMBERS], 1)
    return Training.of_table(table)


def fit_network(rows: DataFrame, rounds: int = 5, least_texts: int = 30_000) -> ConvolutionalClassifier:
    """Train on all ``rows``, which hold ``label`` and the packed word buckets ``words``.

    Each round takes every text once, and more often where there are so few that
    fewer than ``least_texts`` would be seen in all rounds.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, BUCKETS), np.int64)  # bucket 0 stands for no word; here it counts all texts
        for part in text_slices(batches, "words"):
            for words, label in zip(part.column("words").to_pylist(), part.column("label").to_pylist()):
                found = np.unique(np.append(_buckets(np.frombuffer(words, "<u8")), 0).astype(np.int64))
                seen[int(label > 0), found] += 1
        at = np.flatnonzero(seen.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (at, seen[0, at], seen[1, at])], names=["bucket", "n0", "n1"])

    found = rows.mapInArrow(count, "bucket long, n0 long, n1 long").groupBy("bucket").agg(
        F.sum("n0").alias("n0"), F.sum("n1").alias("n1")).toArrow()
    seen = np.zeros((2, BUCKETS))
    seen[:, found["bucket"].to_numpy()] = found["n0"].to_numpy(), found["n1"].to_numpy()
    total = seen[:, 0].copy()
    state = Training.begin(seen, total)
    if total.all():
        repeats = int(np.ceil(least_texts / (rounds * total.sum())))
        for k in range(rounds):
            state = _averaged_round(rows, state, repeats, seed=k)
    return state.network()


def calibrate(model: ConvolutionalClassifier, rows: DataFrame, decision: float = 0.3, least: int = 50) -> None:
    """Choose the cut that separates ``rows`` best and shift scores so that it lies at ``decision``.

    ``rows`` has ``lang``, ``label`` and ``words``.  Languages with at least ``least``
    rows of each label get a threshold of their own.  Scores are counted in steps
    of 1 / STEPS of their logit, so what reaches the driver does not grow with the rows.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "words", 4 << 20):
            score = np.clip(shared.value.scores(*_joined(part.column("words").to_pylist())), 1e-15, 1 - 1e-15)
            level = np.floor(np.log(score / (1 - score)) * STEPS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([part.column("lang"), part.column("label"), pa.array(level)],
                                             names=["lang", "label", "level"])

    levels = rows.mapInArrow(run, "lang string, label int, level long").groupBy("lang", "level").agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("hits")).toPandas()
    shared.destroy()
    if not 0 < levels["hits"].sum() < levels["n"].sum():
        return
    everywhere = _best_cut(levels)
    model.scale = (1.0, float(np.log(decision / (1 - decision)) - everywhere))
    model.thresholds = {None: decision}
    for lang, own in levels.groupby("lang"):
        if min(own["hits"].sum(), (own["n"] - own["hits"]).sum()) >= least:
            model.thresholds[lang] = float(1 / (1 + np.exp(-(_best_cut(own) + model.scale[1]))))


def _best_cut(levels: pd.DataFrame) -> float:
    """The logit that cuts with the best F2, in the middle of the gap below it.

    F2 weighs a missed text more than a false alarm.
    """
    own = levels.groupby("level")[["n", "hits"]].sum().sort_index(ascending=False)
    level, hits = own.index.to_numpy(), own["hits"].cumsum().to_numpy()
    k = int((5 * hits / (own["n"].cumsum().to_numpy() + 4 * max(hits[-1], 1))).argmax())
    below = level[k + 1] + 1 if k + 1 < len(level) else level[k] - STEPS
    return float((level[k] + below) / 2 / STEPS)


def likely_labelled(docs: DataFrame, labels: DataFrame, n: int) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is among the ``n`` of ``labels``, and a few percent of the others.

    A bitmap of hashed ids is sent to all tasks, so that a join with ``labels``
    need not move the texts without a label.  It takes up to 4 bytes a label and 32 MB at most.
    """
    bits = 1 << min(max((16 * n).bit_length(), 15), 28)
    spot = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(bits))
    bucket, place = F.bitmap_bucket_number(spot), F.bitmap_bit_position(spot)
    marks = labels.groupBy(bucket.alias("bucket")).agg(F.bitmap_construct_agg(place).alias("marks"))
    byte = F.conv(F.hex(F.substring("marks", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.getbit(byte, (place % 8).cast("int")) == 1
    return docs.join(F.broadcast(marks), (bucket == F.col("bucket")) & marked, "left_semi")


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", part: int = 10_000) -> ConvolutionalClassifier:
    """Train and calibrate on all labelled documents, in parts of about ``part``.

    A few thousand are still dealt to up to four parts, as the mean of several
    networks errs less on new texts than one.

    ``docs`` has ``doc_id``, ``text`` and, for the thresholds alone, ``lang``.  Every
    fourth row of a part, in order of ids, is kept for calibration.
    """

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, max_bytes=4 << 20):
            offsets, words = word_units(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("lang"), part.column("label"),
                 pa.array([words[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])], pa.binary())],
                names=["doc_id", "lang", "label", "words"])

    labels = labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna()
    n = labels.distinct().count()
    parts = 1 + max(n // part, min(n // 1000, 3))
    texts = likely_labelled(docs.select("doc_id", "text", F.col("lang").cast("string").alias("lang")), labels, n)
    # Both sides are dealt by id into the parts to train on, so texts move once and their words never.  Labels are
    # made distinct after that: between two bare repartitions, a join would choose its own number of parts.
    rows = (texts.repartition(parts, "doc_id").join(labels.repartition(parts, "doc_id").distinct(), "doc_id")
            .select("doc_id", "text", "lang", "label")
            .mapInArrow(buckets, "doc_id long, lang string, label int, words binary")
            .sortWithinPartitions("doc_id", "label", "words")
            .withColumn("held", F.monotonically_increasing_id() % 4 == 3).persist(StorageLevel.DISK_ONLY))
    try:
        model = fit_network(rows.where("not held").drop("held"))
        calibrate(model, rows.where("held").drop("held"))
    finally:
        rows.unpersist()
    return model


def score_documents(docs: DataFrame, model: ConvolutionalClassifier, with_row: bool = False) -> DataFrame:
    """``doc_id, lang, score, toxic`` for every document, from its whole text.

    ``toxic`` is true when the score reaches the threshold of the document's
    language, or the common one where the language has none.  ``with_row`` adds
    the whole input row as a struct ``row``.
    """
    extra = ["row"] if with_row else []
    shared = docs.sparkSession.sparkContext.broadcast(model)
    inputs = {"doc_id": F.col("doc_id").cast("long"), "lang": F.col("lang").cast("string"), "text": F.col("text")}
    if with_row:  # the text is read from the row and not sent twice
        inputs = {"doc_id": inputs["doc_id"], "lang": inputs["lang"], "row": F.struct("*")}

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("text", batch.column("row").field("text")) if extra else batch

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        for part in text_slices(texts(batches), max_bytes=4 << 20):
            score = net.scores(*word_units(part.column("text")))
            cut = [net.thresholds.get(x, net.thresholds.get(None, 0.5)) for x in part.column("lang").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("lang"), pa.array(score),
                                              pa.array(score >= np.array(cut)), *(part.column(c) for c in extra)],
                                             names=["doc_id", "lang", "score", "toxic", *extra])

    schema = StructType.fromDDL("doc_id long, lang string, score double, toxic boolean")
    return docs.select(*[c.alias(name) for name, c in inputs.items()]).mapInArrow(
        run, schema.add("row", docs.schema) if with_row else schema)
