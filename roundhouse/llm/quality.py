"""Quality classifier: a sparse ensemble of rules over text statistics.

Small boosted trees are grown on a bounded sample of labelled rows.  Every path
from a root becomes a conjunctive rule, a lasso-penalised logistic regression
keeps the few rules that matter, and those compile into one Spark column.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .work import least_hashed, text_slices, word_codes

STATISTICS = ("log_words", "word_bytes", "distinct_words", "repeated_words", "top_word", "upper", "digit", "stop",
              "symbol", "high", "line_words", "distinct_lines", "symbol_words", "wordless_words", "title_words")
_UPPER, _LOWER, _DIGIT = (np.array([lo <= b <= hi for b in range(256)]) for lo, hi in ((65, 90), (97, 122), (48, 57)))
_STOP = np.isin(np.arange(256), list(b".,;:'\"?-()"))
_SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))
_HIGH = np.arange(256) >= 128
_SYMBOL = ~(_UPPER | _LOWER | _DIGIT | _STOP | _SPACE | _HIGH)


def text_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    with_row: bool = False) -> DataFrame:
    """``doc_id`` and one double for each of ``STATISTICS``, over the whole text.

    Shares are of bytes, words or lines.  A null or empty text has 0 everywhere.
    ``with_row`` adds the whole input row as a struct ``row``.
    """
    extra = ["row"] if with_row else []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            offsets, codes, words = word_codes(part.column("text"))
            size = pc.binary_length(words).to_numpy(zero_copy_only=False)[codes]
            kinds = [pc.match_substring_regex(words, p).to_numpy(zero_copy_only=False)[codes]
                     for p in (r"[^\w\s.,;:'\"?()-]", r"^[^\pL\pN]+$", r"^\p{Lu}\p{Ll}")]
            rows = np.zeros((part.num_rows, len(STATISTICS)))
            for i, (text, a, b) in enumerate(zip(part.column("text"), offsets[:-1].tolist(), offsets[1:].tolist())):
                if a == b:
                    continue
                raw = text.as_py().encode("utf-8", "surrogatepass")
                share = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) / len(raw)
                own = codes[a:b]
                _, times = np.unique(own, return_counts=True)
                lines = raw.split(b"\n")
                n = b - a
                rows[i] = (np.log(n), size[a:b].mean(), len(times) / n, (own[1:] == own[:-1]).sum() / n, times.max() / n,
                           share[_UPPER].sum(), share[_DIGIT].sum(), share[_STOP].sum(), share[_SYMBOL].sum(),
                           share[_HIGH].sum(), np.log(n / len(lines)), len(set(lines)) / len(lines),
                           *(k[a:b].sum() / n for k in kinds))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, rows.T), *(part.column(c) for c in extra)],
                                             names=["doc_id", *STATISTICS, *extra])

    schema = StructType.fromDDL("doc_id long, " + ", ".join(f"{s} double" for s in STATISTICS))
    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"),
                       *[F.struct("*").alias(c) for c in extra]).mapInArrow(
        run, schema.add("row", docs.schema) if with_row else schema)


Condition = tuple[int, bool, float]  # statistic, whether above, threshold


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted conjunctions of threshold conditions, and an intercept."""

    rules: tuple[tuple[frozenset[Condition], float], ...]
    intercept: float

    def score(self) -> Column:
        """The probability of label 1 as a column over the columns of ``STATISTICS``."""
        total = F.lit(self.intercept)
        for conditions, weight in self.rules:
            met = F.lit(True)
            for k, above, cut in sorted(conditions):
                met = met & (F.col(STATISTICS[k]) > cut if above else F.col(STATISTICS[k]) <= cut)
            total = total + F.when(met, F.lit(weight)).otherwise(F.lit(0.0))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))


def fit_rules(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 3, penalty: float = 2e-4) -> RuleEnsemble:
    """Fit an ensemble to statistics ``x`` and labels ``y`` (0 or 1).

    With one class only, or no rows, every score is that class's smoothed share.
    """
    prior = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(prior / (1 - prior)))
    if len(np.unique(y)) < 2:
        return RuleEnsemble((), base)
    cuts = [np.unique(np.quantile(x[:, k], np.linspace(0.01, 0.99, 50))) for k in range(x.shape[1])]
    bins = np.stack([np.searchsorted(c, x[:, k], side="left") for k, c in enumerate(cuts)], 1)
    margin, paths = np.full(len(y), base), {}
    for _ in range(trees):
        p = 1 / (1 + np.exp(-margin))
        _grow(bins, y - p, p * (1 - p), np.arange(len(y)), frozenset(), depth, cuts, paths, margin)
    rules = sorted(paths, key=lambda r: (len(r), sorted(r)))
    met = np.stack([np.logical_and.reduce([(x[:, k] > c) == above for k, above, c in r]) for r in rules], 1).astype(float)
    weights, intercept = _lasso_logistic(met, y, base, penalty)
    return RuleEnsemble(tuple((r, float(w)) for r, w in zip(rules, weights) if w), intercept)


def _grow(bins, gradient, curvature, rows, path, depth, cuts, paths, margin, rate=0.3, least=20):
    """Grow one tree greedily, note the rule of each node and add leaf values to ``margin``."""
    g, h = gradient[rows], curvature[rows]
    if path:
        paths[path] = None
    best = (1e-6, None, None)
    if depth and len(rows) >= 2 * least:
        whole = g.sum() ** 2 / (h.sum() + 1)
        for k, c in enumerate(cuts):
            own = bins[rows, k]
            n = np.cumsum(np.bincount(own, minlength=len(c) + 1))[:-1]
            lg, lh = (np.cumsum(np.bincount(own, weights=v, minlength=len(c) + 1))[:-1] for v in (g, h))
            gain = lg ** 2 / (lh + 1) + (g.sum() - lg) ** 2 / (h.sum() - lh + 1) - whole
            gain[(n < least) | (len(rows) - n < least)] = 0
            if gain.size and gain.max() > best[0]:
                best = (gain.max(), k, int(gain.argmax()))
    if best[1] is None:
        margin[rows] += rate * g.sum() / (h.sum() + 1)
        return
    _, k, at = best
    above = bins[rows, k] > at
    for side in (False, True):
        _grow(bins, gradient, curvature, rows[above == side], path | {(k, side, float(cuts[k][at]))}, depth - 1,
              cuts, paths, margin, rate, least)


def _lasso_logistic(x: np.ndarray, y: np.ndarray, intercept: float, penalty: float, rounds: int = 400):
    """Weights with an absolute-value penalty, by accelerated proximal gradient."""
    n = len(y)
    vector = np.random.default_rng(0).normal(size=x.shape[1])
    for _ in range(20):  # the largest eigenvalue bounds the step
        vector = x.T @ (x @ vector)
        vector /= np.linalg.norm(vector)
    step = 4 * n / (np.linalg.norm(x @ vector) ** 2 + n)
    w = v = np.zeros(x.shape[1])
    b = c = intercept
    momentum = 1.0
    for _ in range(rounds):
        gap = 1 / (1 + np.exp(-(x @ v + c))) - y
        new = v - step * (x.T @ gap) / n
        new = np.sign(new) * np.maximum(np.abs(new) - step * penalty, 0)
        new_b = c - step * gap.mean()
        after = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2
        v, c = new + (momentum - 1) / after * (new - w), new_b + (momentum - 1) / after * (new_b - b)
        w, b, momentum = new, new_b, after
    return w, float(b)


def train(statistics: DataFrame, labels: DataFrame, label: str = "quality", sample: int = 20_000) -> RuleEnsemble:
    """Fit rules to at most ``sample`` labelled rows, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and the label column; rows with a null label do not count.
    """
    labels = labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna().distinct()
    chosen = least_hashed(labels, sample, labels.count())
    rows = (statistics.join(F.broadcast(chosen), "doc_id").select("doc_id", "label", *STATISTICS).toPandas()
            .sort_values(["doc_id", "label"]))
    return fit_rules(rows[list(STATISTICS)].to_numpy(float), rows["label"].to_numpy(float))
