"""SimHash fingerprints and exact near-duplicate links between them.

Candidates come from covering locality-sensitive hashing: bit masks built from
a linear code, such that any two fingerprints within the radius agree on all
kept bits of at least one mask.  No pair within the radius is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .work import text_slices, written

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of one text, unsigned.

    A-Z are lower-cased; words are runs of characters other than ASCII white
    space; every shingle counts as often as it occurs.  A text with fewer words
    than a shingle is one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    size = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(size + 1) - 1
    width = min(shingle_words, len(words))
    starts = (ends - size)[: len(words) - width + 1].tolist()
    ends = ends[width - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[i:j], 42) for i, j in zip(starts, ends)), np.uint64, len(starts))
    lanes = hashes.view(np.uint8).reshape(-1, 8)
    set_bits = np.concatenate([np.bincount(lanes[:, k], minlength=256) @ _BITS for k in range(8)])
    return int(np.packbits(set_bits * 2 > len(hashes), bitorder="little").view("<u8")[0])


def simhash_fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         shingle_words: int = 3) -> DataFrame:
    """``doc_id, fp`` for every row; ``fp`` holds the 64 bits as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in part.column("text")),
                                np.uint64, part.num_rows)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found.view(np.int64))],
                                             names=["doc_id", "fp"])

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        run, "doc_id long, fp long")


def covering_masks(max_bits: int) -> list[int]:
    """Masks (signed longs) of which one keeps only equal bits for any pair within ``max_bits``.

    Bit ``i`` gets a non-zero code word of ``max_bits + 1`` bits; mask ``v``
    keeps the bits whose code word has an odd product with ``v``.  The words of
    at most ``max_bits`` differing bits cannot span the space, so some ``v`` is
    orthogonal to all of them and its mask keeps none of them.
    """
    size = 2 ** (max_bits + 1) - 1
    masks = [sum(1 << i for i in range(64) if bin((i % size + 1) & v).count("1") % 2) for v in range(1, size + 1)]
    return [m - 2 ** 64 if m >= 2 ** 63 else m for m in masks]


def similar_fingerprints(prints: DataFrame, max_bits: int = 2, bucket: int = 64) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints at most ``max_bits`` apart.

    ``prints`` has unique longs ``fp`` and their representative ``node``.  The
    links join all fingerprints that belong together; within a crowded bucket
    they may run through a common neighbour and not between every two.

    Buckets with up to ``bucket`` members compare their members.  In larger ones
    each member also takes the keys that differ from it in ``max_bits / 2`` of
    the bits the mask drops: two members are within the radius exactly if they
    share such a key, so all holders of a key link to its smallest node and no
    bucket is ever compared pair by pair.  ``max_bits`` must be even for that.
    """
    if max_bits % 2 or not 0 <= max_bits <= 4:
        raise ValueError("max_bits must be 0, 2 or 4")
    masks = covering_masks(max_bits)
    keyed = prints.select("fp", "node", F.explode(F.array(*[
        F.struct(F.lit(t).alias("mask"), F.col("fp").bitwiseAND(F.lit(m)).alias("part")) for t, m in enumerate(masks)
    ])).alias("k")).select("fp", "node", "k.*")
    sizes = keyed.groupBy("mask", "part").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    keyed = written(keyed.join(sizes, ["mask", "part"]), "fingerprint-buckets")
    few = keyed.where(F.col("members") <= bucket).drop("members")
    other = few.select("mask", "part", F.col("fp").alias("fp2"), F.col("node").alias("node2"))
    pairs = (few.join(other, ["mask", "part"]).where(f"fp < fp2 and bit_count(fp ^ fp2) <= {max_bits}")
             .select(F.col("node").alias("a"), F.col("node2").alias("b")))
    flips = [[_signed(1 << i) for i in range(64) if not (m >> i) & 1] for m in masks]
    dropped = F.element_at(F.array(*[F.array(*map(F.lit, f)).cast("array<long>") for f in flips]), F.col("mask") + 1)
    keys = F.array("fp")
    for _ in range(max_bits // 2):
        keys = F.array_distinct(F.flatten(F.transform(
            keys, lambda k: F.concat(F.array(k), F.transform(dropped, lambda bit: k.bitwiseXOR(bit))))))
    crowd = keyed.where(F.col("members") > bucket).select("mask", "node", F.explode(keys).alias("key"))
    hubs = crowd.groupBy("mask", "key").agg(F.min("node").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    through = crowd.join(hubs, ["mask", "key"]).where("node <> hub").select(
        F.col("node").alias("a"), F.col("hub").alias("b"))
    return pairs.unionByName(through).distinct()


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id, fp, component_id``: the smallest id that near-duplicate links reach.

    Equal fingerprints collapse to one before any comparison, so a large group
    of copies costs one row per copy.  A null or empty text has fingerprint 0
    and groups like any other.  An empty table gives an empty result.
    """
    prints = written(simhash_fingerprints(docs, id_column, text_column, shingle_words), "fingerprints")
    distinct = written(prints.groupBy("fp").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    groups = connected_components(similar_fingerprints(distinct, max_bits))
    labels = distinct.join(groups, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return prints.join(labels, "fp").select("doc_id", "fp", "component_id")


def _signed(bits: int) -> int:
    return bits - 2 ** 64 if bits >= 2 ** 63 else bits
