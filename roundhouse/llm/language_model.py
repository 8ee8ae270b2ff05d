"""Hidden Markov language model over words, trained on all training texts.

Latent states emit frequent words, a text's end, or "another word"; which other
word it is follows from its count in the corpus.  A word is frequent from one in a
million tokens on, so there are at most a million of them, and few in real text.  Baum-Welch counts
are summed across partitions.  The scaled forward recursion gives each text's
exact probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .work import least_hashed, text_slices, word_codes, written


@dataclass
class HiddenMarkovModel:
    """Start, transition and emission probabilities; symbol 0 ends a text, the last is any other word."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray  # symbol by state


def random_model(share: np.ndarray, states: int, seed: int = 3) -> HiddenMarkovModel:
    """States that tend to last and emit symbols near their overall ``share``."""
    rng = np.random.default_rng(seed)
    emit = share[:, None] * rng.gamma(2.0, size=(len(share), states))
    move = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
    return HiddenMarkovModel(np.full(states, 1 / states), move, emit / emit.sum(0))


def _by_step(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lay sequences out step by step, longest first: positions, step starts, order.

    Step ``t`` holds the sequences that still run, always a prefix of the order.
    """
    n = np.diff(offsets)
    order = np.argsort(-n, kind="stable")
    running = len(n) - np.searchsorted(np.sort(n), np.arange(n.max() if len(n) else 0), side="right")
    starts = np.concatenate([[0], np.cumsum(running)])
    step = np.repeat(np.arange(len(running)), running)
    rank = np.arange(starts[-1]) - starts[step]
    return offsets[:-1][order][rank] + step, starts, order


def log_likelihoods(model: HiddenMarkovModel, offsets: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Natural log probability of each symbol sequence (none is empty)."""
    where, starts, order = _by_step(offsets)
    seen = model.emit[symbols[where]]
    total = np.zeros(len(order))
    state = None
    for t, (a, b) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist())):
        state = (state[:b - a] @ model.move if t else model.start) * seen[a:b]
        size = state.sum(1)
        state /= size[:, None]
        total[:b - a] += np.log(size)
    out = np.empty_like(total)
    out[order] = total
    return out


def expected_counts(model: HiddenMarkovModel, offsets: np.ndarray, symbols: np.ndarray) -> HiddenMarkovModel:
    """Baum-Welch counts of starts, moves and emissions over all sequences."""
    where, starts, _ = _by_step(offsets)
    own = symbols[where]
    seen = model.emit[own]
    ahead, scale = np.empty_like(seen), np.empty(len(seen))
    steps = list(zip(starts[:-1].tolist(), starts[1:].tolist()))
    for t, (a, b) in enumerate(steps):
        now = (ahead[steps[t - 1][0]:steps[t - 1][0] + b - a] @ model.move if t else model.start) * seen[a:b]
        scale[a:b] = now.sum(1)
        ahead[a:b] = now / scale[a:b, None]
    back, moves = np.ones_like(seen), np.zeros_like(model.move)
    for t in range(len(steps) - 2, -1, -1):
        (a, _), (c, d) = steps[t], steps[t + 1]
        later = seen[c:d] * back[c:d] / scale[c:d, None]
        moves += ahead[a:a + d - c].T @ later
        back[a:a + d - c] = later @ model.move.T
    chance = ahead * back
    emit = np.stack([np.bincount(own, weights=c, minlength=len(model.emit)) for c in chance.T], 1)
    return HiddenMarkovModel(chance[:steps[0][1]].sum(0) if steps else np.zeros_like(model.start), moves * model.move, emit)


def from_counts(counts: HiddenMarkovModel, share: np.ndarray) -> HiddenMarkovModel:
    """Probabilities from counts, smoothed by one count spread over the overall ``share``."""
    emit = counts.emit + share[:, None]
    move = counts.move + 0.1
    start = counts.start + 0.1
    return HiddenMarkovModel(start / start.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0))


@dataclass
class Vocabulary:
    """The frequent training words with their counts, and totals over all words."""

    words: pa.Array
    counts: np.ndarray
    tokens: int
    distinct: int
    texts: int

    def log_share(self, count: np.ndarray) -> np.ndarray:
        """Smoothed log10 share of tokens; count 0 stands for all unseen words."""
        return np.log10((count + 0.1) / (self.tokens + 0.1 * (self.distinct + 1)))

    def share(self) -> np.ndarray:
        """The share of each symbol."""
        known = 10 ** self.log_share(np.concatenate([[self.texts], self.counts]))
        return np.append(known, max(1 - known.sum(), 1e-12))

    def symbols_of(self, found: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Offsets and symbols of texts with their ends, from places in ``words`` (-1: not there)."""
        own = np.where(found >= 0, found + 1, len(self.words) + 1)
        offsets = offsets - offsets[0]
        return offsets + np.arange(len(offsets)), np.insert(own, offsets[1:], 0)


def word_counts(texts: DataFrame) -> DataFrame:
    """``word, n`` over the column ``text``; A-Z count as a-z.  Each batch counts its own words first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            _, codes, words = word_codes(part.column("text"), lower=True)
            n = np.bincount(codes, minlength=len(words))
            rows = pa.RecordBatch.from_arrays([words.cast(pa.string()), pa.array(n)], names=["word", "n"])
            yield rows.filter(pa.array(n > 0))

    return texts.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def vocabulary(counts: DataFrame, texts: int, least_share: float = 1e-6, least_count: int = 5) -> Vocabulary:
    """Totals, and the words that make up ``least_share`` of all tokens and occur ``least_count`` times."""
    total = counts.agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("distinct")).first()
    tokens = (total["n"] or 0) + texts
    top = counts.where(F.col("n") >= max(least_count, least_share * tokens)).toPandas().sort_values("word", ignore_index=True)
    return Vocabulary(pa.array(top["word"], pa.string()), top["n"].to_numpy(np.int64), tokens,
                      total["distinct"] + (texts > 0), texts)


def train(texts: DataFrame, vocab: Vocabulary, states: int = 6, passes: int = 2, first_texts: int = 400,
          cut: int = 256) -> HiddenMarkovModel:
    """Baum-Welch training on the column ``text`` of all rows, told apart by ``doc_id``.

    A few rounds on ``first_texts`` texts only choose where to begin; each of the
    ``passes`` then counts over every text.  For training, texts are cut into
    sequences of ``cut`` words.
    """
    share = vocab.share()
    model = random_model(share, states)
    spark = texts.sparkSession

    def sequences(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        offsets, codes, words = word_codes(column, lower=True)
        found = pc.fill_null(pc.index_in(words.cast(pa.string()), vocab.words), -1).to_numpy(zero_copy_only=False)
        offsets, own = vocab.symbols_of(found[codes], offsets)
        every = [np.arange(a, b, cut) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        return np.append(np.concatenate([*every, np.empty(0, np.int64)]), offsets[-1]).astype(np.int64), own

    some = least_hashed(texts.select("doc_id", "text"), first_texts, vocab.texts).toPandas()["text"]
    if not len(some):
        return model
    first = sequences(pa.array(some, pa.string()))
    for _ in range(12):
        model = from_counts(expected_counts(model, *first), share)

    columns = [f"state_{k}" for k in range(states)]
    for _ in range(passes):
        shared = spark.sparkContext.broadcast(model)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            total = None
            for part in text_slices(batches, max_bytes=1 << 20):
                got = expected_counts(shared.value, *sequences(part.column("text")))
                got = np.vstack([got.start, got.move, got.emit])
                total = got if total is None else total + got
            if total is not None:
                place = np.flatnonzero(total.any(1))
                yield pa.RecordBatch.from_arrays([pa.array(place), *map(pa.array, total[place].T.astype(np.float32))], names=["place", *columns])

        rows = texts.select("text").mapInArrow(run, ", ".join(["place long", *[f"{c} float" for c in columns]])).groupBy(
            "place").agg(*[F.sum(c).alias(c) for c in columns]).toPandas()
        total = np.zeros((len(share) + states + 1, states))
        total[rows["place"].to_numpy()] = rows[columns].to_numpy()
        model = from_counts(HiddenMarkovModel(total[0], total[1:states + 1], total[states + 1:]), share)
    return model


def score_texts(docs: DataFrame, training: DataFrame, states: int = 6) -> DataFrame:
    """Score every row's whole ``text`` by a model of the rows in ``training``.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``; the
    scores are log10 probabilities, of the smoothed word shares alone and of the
    whole model.  A null or empty text is its end alone.  Rows without an id or
    with the same id are scored each by itself.  Words outside the frequent ones
    meet their counts by a join, once per text and word.
    """
    training = training.select("doc_id", "text")
    counts = written(word_counts(training), "word-counts")
    vocab = vocabulary(counts, training.count())
    model = train(training, vocab, states)
    share = np.log10(vocab.share())
    end = float(vocab.log_share(np.array(vocab.texts)))
    shared = docs.sparkSession.sparkContext.broadcast((vocab, model))
    rare_type = pa.list_(pa.struct([("word", pa.string()), ("n", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab, model = shared.value
        for part in text_slices(batches, max_bytes=4 << 20):
            offsets, codes, words = word_codes(part.column("text"), lower=True)
            words = words.cast(pa.string())
            found = pc.fill_null(pc.index_in(words, vocab.words), -1).to_numpy(zero_copy_only=False)
            base = np.where(found >= 0, vocab.log_share(np.append(vocab.counts, 0)[found]), 0.0)[codes]
            sums = np.diff(np.concatenate([[0], np.cumsum(base)])[offsets]) + end
            at, own = vocab.symbols_of(found[codes], offsets)
            gain = log_likelihoods(model, at, own) / np.log(10) - np.add.reduceat(share[own], at[:-1])
            known = np.diff(np.concatenate([[0], np.cumsum(found[codes] >= 0)])[offsets]) + (vocab.texts > 0)
            # Rare words: one entry per text and word.
            rare = np.flatnonzero(found[codes] < 0)
            owner = np.searchsorted(offsets, rare, side="right") - 1
            pair, times = np.unique(owner * len(words) + codes[rare], return_counts=True)
            entries = pa.StructArray.from_arrays([words.take(pa.array(pair % max(len(words), 1))), pa.array(times)], ["word", "n"])
            cuts = np.searchsorted(pair // max(len(words), 1), np.arange(part.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(at)), pa.array(known), pa.array(sums), pa.array(gain),
                 pa.ListArray.from_arrays(pa.array(cuts), entries).cast(rare_type)],
                names=["doc_id", "n_tokens", "known", "base", "gain", "rare"])

    scored = written(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, known long, base double, gain double, rare array<struct<word string, n long>>")
        .withColumn("row", F.monotonically_increasing_id()), "text-scores")
    size = vocab.tokens + 0.1 * (vocab.distinct + 1)
    rest = (scored.select("row", F.explode("rare").alias("r")).select("row", "r.word", F.col("r.n").alias("times"))
            .join(counts, "word", "left").groupBy("row").agg(
                F.sum(F.col("times") * F.log10((F.coalesce("n", F.lit(0)) + 0.1) / size)).alias("rest"),
                F.sum(F.when(F.col("n") > 0, F.col("times"))).alias("more")))
    zero = F.lit(0)
    return scored.drop("rare").join(rest, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("more", zero)).alias("n_known"),
        F.lit(vocab.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rest", zero)).alias("base_score"),
        (F.col("base") + F.coalesce("rest", zero) + F.col("gain")).alias("score"))
