"""Exact near-duplicate search among embeddings with a cover tree.

The tree's levels are nested sets of centres with halving radii, taken from a
bounded sample.  Every vector belongs to the leaf of its nearest centre, and the
leaves' true covering radii come from all vectors.  Two nodes are traversed
together; a pair whose balls lie further apart than the threshold is pruned with
all below it, and a vector goes only to those leaves whose ball it can reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .work import least_hashed, written

_SLACK = 1e-9  # covers rounding in the bounds; links themselves are checked exactly


def unit_vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of length 1 in double precision, zero-padded to the longest, and their sizes.

    Size 0 marks vectors without a direction: null, empty, zero, or with a null,
    infinite or undefined component.
    """
    rows = column.to_numpy(zero_copy_only=False)
    size = np.array([0 if r is None else len(r) for r in rows], np.int64)
    out = np.zeros((len(rows), size.max(initial=1)))
    for i, r in enumerate(rows):
        if size[i]:
            out[i, :size[i]] = np.asarray(r, float)
    top = np.abs(out).max(1)
    good = np.isfinite(top) & (top > 0)
    out[~good], size[~good] = 0, 0
    out[good] /= top[good, None]
    out[good] /= np.linalg.norm(out[good], axis=1, keepdims=True)
    return out, size


def _distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Chord lengths between unit vectors; the shorter kind is padded with zeros."""
    width = max(x.shape[1], centres.shape[1])
    x, centres = (np.pad(v, ((0, 0), (0, width - v.shape[1]))) for v in (x, centres))
    return np.sqrt(np.maximum(2 - 2 * x @ centres.T, 0))


@dataclass
class CoverTree:
    """Centres in order of insertion; the first ``sizes[k]`` of them are level ``k``.

    ``parents[k]`` names each centre of level ``k + 1``'s nearest one in level ``k``.
    """

    centres: np.ndarray
    sizes: list[int]
    parents: list[np.ndarray]

    def near_leaves(self, radii: np.ndarray, reach: float) -> list[tuple[int, int]]:
        """Leaf pairs ``(a, b)``, ``a <= b``, that may hold vectors within ``reach``."""
        apart = _distances(self.centres, self.centres)
        levels = [radii]
        for size, parent in zip(reversed(self.sizes[:-1]), reversed(self.parents)):
            cover = np.zeros(size)
            np.maximum.at(cover, parent, apart[np.arange(len(parent)), parent] + levels[0])
            levels.insert(0, cover)
        pairs = np.zeros((1, 2), np.int64)
        for k, cover in enumerate(levels):
            a, b = pairs.T
            pairs = pairs[apart[a, b] <= cover[a] + cover[b] + reach + _SLACK]
            if k + 1 < len(levels):
                below = [np.flatnonzero(self.parents[k] == p) for p in range(self.sizes[k])]
                pairs = np.unique(np.concatenate([np.empty((0, 2), np.int64), *(
                    np.sort(np.stack(np.meshgrid(below[a], below[b]), -1).reshape(-1, 2), 1) for a, b in pairs)]), axis=0)
        return [tuple(p) for p in pairs.tolist()]


def build_tree(sample: np.ndarray, leaves: int) -> CoverTree:
    """A tree with up to ``leaves`` leaves; each next centre is the vector furthest from all before.

    A level ends where the covering radius has halved since the last.
    """
    order, near = [0], _distances(sample, sample[:1])[:, 0]
    sizes, radius = [1], near.max()
    while len(order) < leaves and near.max() > 0:
        if near.max() <= radius / 2 and len(order) > sizes[-1]:
            sizes.append(len(order))
            radius = near.max()
        order.append(int(near.argmax()))
        near = np.minimum(near, _distances(sample, sample[order[-1:]])[:, 0])
    if len(order) > sizes[-1]:
        sizes.append(len(order))
    centres = sample[order]
    return CoverTree(centres, sizes, [_distances(centres[:n], centres[:m]).argmin(1) for m, n in zip(sizes, sizes[1:])])


def _linked(x: np.ndarray, y: np.ndarray, threshold: float, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs with cosine ``threshold`` or more; of one set, each pair once."""
    found = []
    for at in range(0, len(x), 512):
        i, j = np.nonzero(x[at:at + 512] @ y.T >= threshold)
        keep = i + at < j if same else slice(None)
        found.append(((i + at)[keep].astype(np.int32), j[keep].astype(np.int32)))
    return tuple(np.concatenate(f) for f in zip(*found)) if found else (np.empty(0, np.int32),) * 2


def _groups(i: np.ndarray, j: np.ndarray, n: int) -> np.ndarray:
    """The smallest row each row reaches through links ``i, j``."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, label[i], least)
        np.minimum.at(new, label[j], least)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.95, cell: int = 4096, sample: int = 4096,
                           id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``vec_id, n_links, component_id`` for every row.

    Links join vectors of equal size with a cosine of at least ``threshold``.
    Vectors without a direction have none, and neither has a row without an id,
    whose group is null.  Rows with the same id are each a vector.  Equal vectors are compared as one and
    counted as many.  A leaf with more than about ``cell`` vectors is dealt out to
    several tasks, so no task holds more than two cells.
    """
    spark = vectors.sparkSession
    reach = float(np.sqrt(2 - 2 * threshold))
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).alias("embedding"))
    nodes = written(rows.where("embedding is not null and vec_id is not null").groupBy("embedding").agg(
        F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    total = nodes.count()
    some = least_hashed(nodes, sample, total, "node").select("embedding").toArrow()["embedding"].combine_chunks()
    unit, size = unit_vectors(some)
    tree = build_tree(unit[size > 0], max(1, total // cell)) if (size > 0).any() else build_tree(np.eye(1), 1)
    shared = spark.sparkContext.broadcast(tree.centres)

    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit, size = unit_vectors(batch.column("embedding"))
            away = _distances(unit[size > 0], shared.value)
            yield pa.RecordBatch.from_arrays([pa.array(away.argmin(1)), pa.array(away.min(1))], names=["leaf", "away"])

    found = nodes.select("embedding").mapInArrow(leaves, "leaf long, away double").groupBy("leaf").agg(
        F.count(F.lit(1)).alias("n"), F.max("away").alias("radius")).toPandas().set_index("leaf")
    radii = np.zeros(len(tree.centres))
    parts = np.ones(len(tree.centres), np.int64)
    radii[found.index] = found["radius"]
    parts[found.index] = -(-found["n"] // cell)
    near = [[] for _ in radii]
    for a, b in tree.near_leaves(radii, reach):
        near[a].append(b)
        if a != b:
            near[b].append(a)
    plan = spark.sparkContext.broadcast((tree.centres, radii, parts, np.cumsum(parts) - parts, near))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres, radii, parts, first, near = plan.value
        for batch in batches:
            unit, size = unit_vectors(batch.column("embedding"))
            away = _distances(unit, centres)
            own = away.argmin(1)
            node = batch.column("node").to_numpy()
            cells = first[own] + node % parts[own]
            for leaf in range(len(radii)):
                hits = np.flatnonzero((size > 0) & (away[:, leaf] <= radii[leaf] + reach + _SLACK)
                                      & np.array([leaf in near[o] for o in range(len(radii))])[own])
                for other in range(first[leaf], first[leaf] + parts[leaf]):
                    if len(hits):
                        low, high = np.minimum(cells[hits], other), np.maximum(cells[hits], other)
                        sent = batch.take(pa.array(hits))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(low), pa.array(high), pa.array(cells[hits]), *map(sent.column, ("node", "copies", "embedding"))],
                            names=["low", "high", "cell", "node", "copies", "embedding"])

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        unit, size = unit_vectors(group["embedding"].combine_chunks())
        node, copies, cell = (group[c].to_numpy() for c in ("node", "copies", "cell"))
        low, high = group["low"][0].as_py(), group["high"][0].as_py()
        left = np.flatnonzero(cell == low)
        right = left if low == high else np.flatnonzero(cell == high)
        i, j = _linked(unit[left], unit[right], threshold, low == high)
        i, j = left[i], right[j]
        alike = size[i] == size[j]
        i, j = i[alike], j[alike]
        links = np.bincount(i, copies[j], len(node)) + np.bincount(j, copies[i], len(node))
        has = np.flatnonzero(links)
        return pa.table({"node": node[has], "links": links[has].astype(np.int64), "to": node[_groups(i, j, len(node))[has]]})

    columns = "low long, high long, cell long, node long, copies long, embedding " + rows.schema["embedding"].dataType.simpleString()
    compared = written(nodes.mapInArrow(deal, columns).groupBy("low", "high").applyInArrow(
        compare, "node long, links long, to long"), "vector-links")
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(compared.select(F.col("node").alias("a"), F.col("to").alias("b")))
    known = nodes.join(links, "node", "left").join(groups, "node", "left").select(
        "embedding", "copies", "links", F.coalesce("component", "node").alias("component"))
    valid = F.expr("exists(embedding, x -> x <> 0) and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))")
    joined = rows.join(known, "embedding", "left")
    alone = F.col("vec_id").isNull() | ~F.coalesce(valid, F.lit(False))
    return joined.select(
        "vec_id",
        F.when(alone, F.lit(0)).otherwise(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).cast("long").alias("n_links"),
        F.when(alone, F.col("vec_id")).otherwise(F.col("component")).alias("component_id"))
