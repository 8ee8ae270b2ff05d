"""Spelling variants: words one letter apart, led to their most frequent form.

A word is seen as a binary vector: it has an entry for the first ``e``, the
second ``e`` and so on.  Replacing a letter changes two entries at most, adding
or dropping one changes a single entry.  The entries are partitioned, and a
signature is made of all of them but those of as many partitions as can differ;
so two words one letter apart always share a signature.  Words are joined on
equal signatures and the edit distance of each such pair is verified.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .work import from_utf8, text_slices, utf8, word_codes, written

PARTITIONS = 3
# Each byte's lower case where it is a letter A-Z or a-z, else a space.
_LETTER = np.array([b | 32 if chr(b).isalpha() and b < 128 else 32 for b in range(256)], np.uint8)
SAME, SHORTER, LONGER = 0, 1, 2


def letters_only(texts: pa.Array) -> pa.Array:
    """Texts with A-Z in lower case and spaces for all but A-Z, a-z and U+00C0 to U+00FF.

    Every byte keeps its place.  A null text is empty.
    """
    offsets, data = utf8(texts)
    lead = data == 0xC3  # of U+00C0 to U+00FF
    follows = np.concatenate([[False], lead[:-1]]) if len(data) else lead
    return from_utf8(offsets, np.where(lead | follows, data, _LETTER[data]))


def word_counts(docs: DataFrame, least_length: int = 6, text_column: str = "text") -> DataFrame:
    """``word, n``: runs of letters of at least ``least_length`` characters over all whole texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, max_bytes=4 << 20):
            _, codes, words = word_codes(letters_only(part.column("text")))
            n = pa.array(np.bincount(codes, minlength=len(words)))
            rows = pa.RecordBatch.from_arrays([words.cast(pa.string()), n], names=["word", "n"])
            yield rows.filter(pc.and_(pc.greater(n, 0), pc.greater_equal(pc.utf8_length(words), least_length)))

    return docs.select(F.col(text_column).alias("text")).mapInArrow(
        run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _partitioned(letters: str) -> list[str]:
    """The entries of a multiset of letters, by partition."""
    parts = [[] for _ in range(PARTITIONS)]
    for letter, copies in sorted(Counter(letters).items()):
        for copy in range(copies):
            parts[(ord(letter) + copy) % PARTITIONS].append(f"{letter}{copy}")
    return ["".join(p) for p in parts]


def signatures(word: str) -> list[tuple[int, int]]:
    """``(hash, role)`` of each signature of a word.

    Words of one length (role ``SAME``) have their letters counted apart in each
    third: a replaced letter changes two entries of one third, so two partitions
    of one third are left out at a time.  For words whose lengths differ by one,
    letters are counted over the whole word and one partition is left out; the
    shorter word meets the longer one under its own length.
    """
    n = len(word)
    thirds = [word[n * i // 3:n * (i + 1) // 3] for i in range(3)]
    counted = ["".join(sorted(t)) for t in thirds]
    found = []
    for i, third in enumerate(thirds):
        rest = "|".join(counted[:i] + counted[i + 1:])
        for kept, part in enumerate(_partitioned(third)):
            found.append((f"{i}{kept}:{n}:{rest}|{part}", SAME))
    whole = _partitioned(word)
    for left_out in range(PARTITIONS):
        rest = "|".join(whole[:left_out] + whole[left_out + 1:])
        found += [(f"-{left_out}:{n}:{rest}", SHORTER), (f"-{left_out}:{n - 1}:{rest}", LONGER)]
    return [(xxhash.xxh64_intdigest(text) - 2 ** 63, role) for text, role in found]


def near_words(words: DataFrame) -> DataFrame:
    """``a, a_n, b, b_n``: every two words with exactly one letter added, dropped or replaced, once.

    ``words`` has distinct ``word`` and their count ``n``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 4096) for i in range(0, batch.num_rows, 4096)):
                each = [signatures(w) for w in part.column("word").to_pylist()]
                rows = part.take(pa.array(np.repeat(np.arange(part.num_rows), [len(s) for s in each])))
                hashes, roles = zip(*(s for own in each for s in own))
                yield pa.RecordBatch.from_arrays([pa.array(hashes, pa.int64()), pa.array(roles, pa.int32()), *rows.columns],
                                                 names=["signature", "role", "word", "n"])

    signed = written(words.select("word", "n").mapInArrow(run, "signature long, role int, word string, n long"), "word-signatures")
    left = signed.where(F.col("role") != LONGER).select("signature", "role", F.col("word").alias("a"), F.col("n").alias("a_n"))
    right = signed.where(F.col("role") != SHORTER).select(
        F.col("signature").alias("other"), F.col("word").alias("b"), F.col("n").alias("b_n"))
    # The check is part of the join, so pairs that fail it are never rows.
    near = (F.col("signature") == F.col("other")) & ((F.col("role") == SHORTER) | (F.col("a") < F.col("b"))) & (
        F.levenshtein("a", "b", 1) == 1)
    return left.join(right, near).select("a", "a_n", "b", "b_n").distinct()


def follow_forms(forms: DataFrame, longest: int) -> DataFrame:
    """``word, root``: where the links ``word`` to ``form`` end, for chains of at most ``longest`` links.

    Each round doubles the links followed.
    """
    ends = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(longest, 1)))):
        ends = written(ends, "word-roots")
        ahead = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ends = ends.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return ends


def spelling_variants(docs: DataFrame, least_length: int = 6, least_count: int = 5, ratio: int = 5,
                      text_column: str = "text") -> DataFrame:
    """Each frequent word of all texts with the form it is probably a variant of.

    Returns ``word, form, root, n, n_near, form_n``.  ``n_near`` counts the words
    one letter apart.  ``form`` is the most frequent of them (ties: the first
    in code-point order) where it occurs at least ``ratio`` times as often as the
    word, else null.  ``root`` follows forms to the last one.  Texts that are
    null or hold no letters add nothing; a repeated row counts each time.
    """
    words = written(word_counts(docs, least_length, text_column).where(F.col("n") >= least_count), "frequent-words")
    pairs = written(near_words(words), "near-words")
    sides = F.array(F.struct(F.col("a").alias("word"), F.struct((-F.col("b_n")).alias("less"), F.col("b").alias("form")).alias("near")),
                    F.struct(F.col("b").alias("word"), F.struct((-F.col("a_n")).alias("less"), F.col("a").alias("form")).alias("near")))
    best = pairs.select(F.inline(sides)).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min("near").alias("near"))
    led = F.col("near.less") * -1 >= F.col("n") * ratio
    found = written(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(led, F.col("near.form")).alias("form"),
        F.when(led, -F.col("near.less")).alias("form_n")), "word-forms")
    most = found.agg(F.max("n")).first()[0] or 1
    # Every link multiplies the count by ``ratio`` at least.
    longest = math.ceil(math.log(most / least_count + 1, ratio)) + 1
    roots = follow_forms(found.where("form is not null"), longest)
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
