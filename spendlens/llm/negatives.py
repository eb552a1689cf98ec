"""Hard negatives: rows of another label that are nearly as close to an anchor as its positives.

Closeness is the inner product. Every vector ``x`` gets one more component, ``sqrt(m**2 - |x|**2)`` with ``m`` the
largest norm of its block, and anchors get a zero there. All vectors then have norm ``m``, so the inner
product with an anchor follows from the distance to it, and bounds on distances are bounds on inner products.

The rows are packed into blocks, and each block is a cover tree: the rows below a node lie within its
covering radius, which shrinks from level to level, and the centres of a level keep apart. A search opens
the nodes with the highest bounds first. It skips nodes that lie outside all windows of scores, or that
cannot beat the rows already found, and computes the scores below the others exactly.

Anchors are packed too, and every pack meets every block. The first search finds each anchor's positives,
which fix the windows of the second.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.plans.workspace import new_workspace

#: Rows of one block.
BLOCK_ROWS = 4_096
#: Anchors of one pack, on average.
PACK_ANCHORS = 512
#: Covering radius of a level, as a share of the one above.
_SHRINK = 0.75
#: Rows below which a node is not divided.
_LEAF_ROWS = 64
#: Nodes opened at once.
_OPENED = 16

_NODES = {"center": np.int32, "radius": np.float64, "child_from": np.int32, "child_to": np.int32, "item_from": np.int32, "item_to": np.int32}
_ROWS = {"row": np.int64, "id": np.int64, "label": np.int64, "vector": np.float64}
_BLOCK = ", ".join([f"{name} array<{kind}>" for name, kind in [
    ("row", "long"), ("id", "long"), ("label", "long"), ("anchor", "boolean"), ("vector", "double"), ("center", "int"), ("radius", "double"),
    ("child_from", "int"), ("child_to", "int"), ("item_from", "int"), ("item_to", "int"),
]])


def _augmented(vectors: np.ndarray) -> np.ndarray:
    norms = np.einsum("ij,ij->i", vectors, vectors)
    return np.column_stack([vectors, np.sqrt(norms.max(initial=0) - norms)])


def cover_tree(vectors: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Order of the rows and nodes of a cover tree.

    A node has a ``center`` row and a ``radius`` around it that holds all rows below it: the rows ``item_from`` to
    ``item_to`` of the order. Its children are the nodes ``child_from`` to ``child_to``; a leaf has none.
    """
    points = _augmented(vectors)
    order = np.arange(len(points))
    nodes: list[list[float]] = []
    away = np.linalg.norm(points - points[:1], axis=1)
    # Nodes wait with the stretch of the order that they cover, their centre and their level's covering radius.
    waiting = [(0, len(points), 0, float(away.max(initial=0)))]
    for first, last, center, radius in waiting:
        items = order[first:last]
        away = np.linalg.norm(points[items] - points[center], axis=1)
        node = [center, away.max(initial=0), 0, 0, first, last]
        nodes.append(node)
        if len(items) <= _LEAF_ROWS or node[1] == 0:
            continue
        within = min(radius, node[1]) * _SHRINK
        node[2] = len(waiting)
        # The centre covers what is near; the next centre is a row that no other has covered.
        at, rest, parts = center, items, []
        while True:
            near = away <= within
            parts.append((at, rest[near]))
            rest = rest[~near]
            if not len(rest):
                break
            at = rest[0]
            away = np.linalg.norm(points[rest] - points[at], axis=1)
        order[first:last] = np.concatenate([part for _, part in parts])
        for at, part in parts:
            waiting.append((first, first + len(part), at, within))
            first += len(part)
        node[3] = len(waiting)
    columns = np.array(nodes).T if nodes else np.zeros((len(_NODES), 0))
    return order, {name: column.astype(kind) for (name, kind), column in zip(_NODES.items(), columns)}


class Block:
    """Rows of one block with their cover tree."""

    def __init__(self, columns: dict[str, np.ndarray]):
        self.__dict__.update(columns)
        self.vectors = self.vector.reshape(len(self.row), -1)
        self.order = np.empty(0)
        norms = np.einsum("ij,ij->i", self.vectors, self.vectors)
        self.largest = norms.max(initial=0)

    def _bounds(self, query: np.ndarray, size: float, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest inner product that rows below the nodes can have."""
        whole = size + self.largest
        away = np.sqrt(np.maximum(whole - 2 * (self.vectors[self.center[nodes]] @ query), 0))
        low = (whole - (away + self.radius[nodes]) ** 2) / 2
        high = (whole - np.maximum(away - self.radius[nodes], 0) ** 2) / 2
        slack = 1e-9 * whole  # for rounding
        return low - slack, high + slack

    def search(self, query: np.ndarray, allowed: np.ndarray, windows: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Rows and scores of the best ``k`` of the ``allowed`` rows inside each window (lowest, highest score).

        More rows are returned where they tie with the last one.
        """
        width = min(len(query), self.vectors.shape[1])
        vector = np.zeros(self.vectors.shape[1])
        vector[:width] = query[:width]
        size = float(vector @ vector)
        rows, scores = np.zeros(0, np.int64), np.zeros(0)
        least = windows[:, 0].copy()
        nodes = np.zeros(1, np.int64)
        low, high = self._bounds(vector, size, nodes)
        while True:
            useful = ((high[:, None] >= least) & (low[:, None] <= windows[:, 1])).any(axis=1)
            nodes, low, high = nodes[useful], low[useful], high[useful]
            if not len(nodes):
                break
            best = np.argsort(-high, kind="stable")
            opened, kept = nodes[best[:_OPENED]], best[_OPENED:]
            leaf = self.child_from[opened] == self.child_to[opened]
            spans = [np.arange(self.item_from[node], self.item_to[node]) for node in opened[leaf]]
            if spans:
                items = np.concatenate(spans)
                items = items[allowed[items]]
                rows, scores = np.concatenate([rows, items]), np.concatenate([scores, self.vectors[items] @ vector])
                for i, (lowest, highest) in enumerate(windows):
                    inside = scores[(scores >= lowest) & (scores <= highest)]
                    if len(inside) >= k:
                        least[i] = np.partition(inside, -k)[-k]
            inner = opened[~leaf]
            below = np.concatenate([np.zeros(0, np.int64), *(np.arange(self.child_from[node], self.child_to[node]) for node in inner)])
            more_low, more_high = self._bounds(vector, size, below)
            nodes = np.concatenate([nodes[kept], below])
            low, high = np.concatenate([low[kept], more_low]), np.concatenate([high[kept], more_high])
        inside = [(scores >= bound) & (scores <= highest) for bound, highest in zip(least, windows[:, 1])]
        return [(rows[part], scores[part]) for part in inside]


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of a task's rows. Vectors of a block are as long as its longest; the others end in zeros."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(start, BLOCK_ROWS)
            lists = part.column("vector")
            sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
            vectors = np.zeros((part.num_rows, max(int(sizes.max()), 1)))
            vectors[np.arange(vectors.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
            order, nodes = cover_tree(vectors)
            # Rows lie in the order of the tree, so centres are found at their new places.
            place = np.empty(len(order), np.int32)
            place[order] = np.arange(len(order))
            nodes["center"] = place[nodes["center"]]
            columns = {name: part.column(name).to_numpy(zero_copy_only=False)[order] for name in ("row", "id", "label", "anchor")}
            columns |= {"vector": vectors[order].ravel(), **nodes}
            yield pa.RecordBatch.from_pydict({name: pa.array([column]) for name, column in columns.items()})


def _finder(k: int, same_label: bool):
    """Task that searches every block for every anchor of the pack beside it."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [*_ROWS, *_NODES]
        for batch in batches:
            for i in range(batch.num_rows):
                block = Block({name: batch.column(name)[i].values.to_numpy(zero_copy_only=False) for name in names})
                found = []
                for anchor in batch.column("pack")[i].as_py():
                    allowed = (block.label == anchor["label"]) == same_label
                    allowed &= block.row != anchor["row"]
                    windows = np.array([[w["low"], w["high"]] for w in anchor["windows"]])
                    for window, (rows, scores) in zip(anchor["windows"], block.search(np.array(anchor["vector"]), allowed, windows, k)):
                        best = np.lexsort((block.row[rows], block.id[rows], -scores))[:k]
                        rows = rows[best]
                        found.append((np.full(len(rows), anchor["row"]), np.full(len(rows), window["positive"]), block.row[rows], block.id[rows], scores[best]))
                columns = [np.concatenate(part) for part in zip(*found)] if found else [np.zeros(0, np.int64)] * 4 + [np.zeros(0)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_row", "positive", "row", "id", "score"])

    return find


def _search(blocks: DataFrame, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The best ``k`` rows of each anchor and window, ranked by score, then by id."""
    packs = -(-anchors.count() // PACK_ANCHORS)
    fields = F.struct("row", "label", "vector", "windows")
    packed = anchors.groupBy(F.pmod(F.xxhash64("row"), F.lit(max(packs, 1))).alias("n")).agg(F.collect_list(fields).alias("pack"))
    # Every pack of anchors against every block of rows.
    pairs = blocks.select(*_ROWS, *_NODES).crossJoin(packed.select("pack"))
    found = pairs.mapInArrow(_finder(k, same_label), "anchor_row long, positive long, row long, id long, score double")
    order = Window.partitionBy("anchor_row", "positive").orderBy(F.desc("score"), "id", "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    items: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 10, percent: tuple[int, int] = (30, 90)
) -> DataFrame:
    """Negatives of every anchor and positive among ``items(vec_id, embedding, label, ...)``.

    The positives of an anchor are the ``n_positives`` other rows of its label with the highest scores. For each, the negatives are the
    ``n_negatives`` rows of other labels with the highest scores among those from ``percent[0]`` to ``percent[1]`` percent of the
    positive's score. Equal scores are ordered by ``vec_id``. Fewer are returned where there are no more.

    Rows without an id or a label, or with a null vector or a component that is null or not finite, take no part.
    ``vec_id`` and ``label`` are whole numbers. Rows that share a ``vec_id`` are rows of their own. A shorter vector counts as if
    it ended in zeros. Scores of vectors of whole numbers are exact.
    """
    spark = items.sparkSession
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = items.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.monotonically_increasing_id().alias("row"),
        F.col("vec_id").cast("long").alias("id"),
        F.col("label").cast("long").alias("label"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
        vector.alias("vector"),
    )
    folder = new_workspace(spark, "negatives")
    rows.mapInArrow(_pack, _BLOCK).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    width = (F.size("vector") / F.size("row")).cast("int")
    fields = F.arrays_zip("row", "id", "label", "anchor", F.sequence(F.lit(0), F.size("row") - 1).alias("at"))
    # Vectors are cut out before the rows are spread, so that no row carries its whole block.
    cut = lambda r: F.struct(r["row"], r["id"], r["label"], F.slice("vector", r["at"] * width + 1, width).alias("vector"))
    anchors = blocks.select(F.explode(F.transform(F.filter(fields, lambda r: r["anchor"]), cut)).alias("a")).select("a.*")
    anchors.write.parquet(f"{folder}/anchors")
    anchors = spark.read.parquet(f"{folder}/anchors")

    everything = F.array(F.struct(F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"), F.lit(0).cast("long").alias("positive")))
    _search(blocks, anchors.withColumn("windows", everything), n_positives, same_label=True).write.parquet(f"{folder}/positives")
    positives = spark.read.parquet(f"{folder}/positives").select(
        "anchor_row", F.col("row").alias("positive"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    window = F.struct(
        (F.col("positive_score") * percent[0] / 100).alias("low"), (F.col("positive_score") * percent[1] / 100).alias("high"), "positive"
    )
    windows = positives.groupBy(F.col("anchor_row").alias("row")).agg(F.collect_list(window).alias("windows"))
    negatives = _search(blocks, anchors.join(windows, "row"), n_negatives, same_label=False)
    return (
        negatives.join(positives, ["anchor_row", "positive"])
        .join(anchors.select(F.col("row").alias("anchor_row"), F.col("id").alias("anchor_id")), "anchor_row")
        .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
    )
