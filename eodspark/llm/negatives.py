"""Hard negatives: rows of another label that score nearly as high as a positive.

The search is exact. Candidates are kept in cover trees of bounded size, and
blocks of anchors visit all trees in turn, so candidates stay where they are.
For the tree, every vector gets one more component that brings all norms to
the same value. Scores then fall as distances grow, and a node's covering
radius bounds the scores of everything below it. The search opens the most
promising node first, skips nodes outside the wanted range of scores or below
the best found so far, and adds up the integers of what is left.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eodspark.session import fresh_dir

# Rows per tree, anchors that are sent to all trees together, and those of
# them that go down a tree together.
TREE_ROWS, ANCHOR_ROWS, GROUP_ROWS = 2048, 8192, 512
# Each level's covering radius is this many times smaller than the one above.
STEP = 1.3
# Nodes with no more rows than this are not divided, and no smaller ones made.
LEAF_ROWS, LEAST_ROWS = 128, 16
_FOUND = "anchor_id long, window int, vec_id long, score long"
_MINED = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")


@dataclass
class CoverTree:
    """Rows in tree order; node n holds rows ``first[n]`` to ``last[n]``, all
    within ``radius[n]`` of ``center[n]``, and has the nodes ``children[n]``.
    ``vectors`` are integers kept as floats, which multiply faster."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    norm: float
    center: np.ndarray
    radius: np.ndarray
    first: np.ndarray
    last: np.ndarray
    children: list[list[int]]

    def bounds(self, queries: np.ndarray, nodes: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Least and most that any row of each node can score with each query."""
        both = np.square(queries).sum(1)[:, None] + self.norm
        center = self.center[nodes]
        distance = np.sqrt(np.maximum(0.0, both - 2 * (queries @ center[:, :-1].T)))
        spare = 1 + 1e-9 * both
        return ((both - np.square(distance + self.radius[nodes])) / 2 - spare,
                (both - np.square(np.maximum(0.0, distance - self.radius[nodes]))) / 2 + spare)

    def scores(self, queries: np.ndarray, rows: slice) -> np.ndarray:
        """Exact inner products; floats hold integers below 2^53."""
        if np.square(queries).sum(1).max() * self.norm < 2.0 ** 104:
            return (queries @ self.vectors[rows].T).astype(np.int64)
        return queries.astype(np.int64) @ self.vectors[rows].T.astype(np.int64)


def cover_tree(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> CoverTree:
    """A tree over integer ``vectors``, one per row.

    A node is divided into balls of the next level's radius around rows that
    no earlier ball holds. Rows that only tiny balls would hold stay together
    in one more child.
    """
    points = vectors.astype(float)
    norms = np.square(points).sum(1)
    points = np.column_stack([points, np.sqrt(norms.max() - norms)])
    order, nodes, children = np.arange(len(points)), [], []

    def grow(first: int, last: int, center: int, reach: float | None) -> int:
        rows = order[first:last].copy()
        away = np.sqrt(np.square(points[rows] - points[center]).sum(1))
        number = len(nodes)
        nodes.append((center, away.max(), first, last))
        children.append([])
        radius = (away.max() if reach is None else reach) / STEP
        if len(rows) <= LEAF_ROWS or away.max() == 0:
            return number
        balls, rest, tried = [], rows, np.zeros(len(rows), bool)
        while not tried.all():
            head = int(rest[np.argmin(tried)])
            near = np.square(points[rest] - points[head]).sum(1) <= radius ** 2
            if near.sum() >= LEAST_ROWS:
                balls.append((head, rest[near]))
                rest, tried = rest[~near], tried[~near]
            else:
                tried[np.argmin(tried)] = True
        if balls:
            if len(rest):
                balls.append((int(rest[0]), rest))
            at = first
            for head, members in balls:
                order[at:at + len(members)] = members
                children[number].append(grow(at, at + len(members), head, radius))
                at += len(members)
        return number

    grow(0, len(points), 0, None)
    center, radius, first, last = map(np.array, zip(*nodes))
    return CoverTree(ids[order], labels[order], points[order, :-1], float(norms.max()), points[center], radius,
                     first, last, children)


class Hunt:
    """A group of anchors and, for each of the ranges of scores that an anchor
    looks for, the ``k`` best rows found so far.

    ``low`` and ``high`` have one row per anchor and one column per range.
    Wanted are rows of the anchor's label or, without ``same_label``, others.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, queries: np.ndarray, low: np.ndarray, high: np.ndarray,
                 same_label: bool, k: int):
        self.ids, self.labels, self.queries = ids, labels, queries.astype(float)
        self.high, self.same_label, self.k = high, same_label, k
        self.bar = low.copy()  # what a score must reach to get in
        nothing = np.empty(0, np.int64)
        self.found = {(at, window): (nothing, nothing) for at in range(len(ids)) for window in range(low.shape[1])}

    def wanting(self, group: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Those of a group that a node with these bounds can serve."""
        return ((least[:, None] <= self.high[group]) & (most[:, None] >= self.bar[group])).any(1)

    def search(self, tree: CoverTree) -> int:
        """Take in all rows of a tree that belong to the best. Returns how many
        scores were added up."""
        everyone = np.arange(len(self.ids))
        least, most = tree.bounds(self.queries, [0])
        queue, scored = [(0.0, 0, everyone, least[:, 0], most[:, 0])], 0
        while queue:
            _, node, group, least, most = heapq.heappop(queue)
            group = group[self.wanting(group, least, most)]
            if not len(group):
                continue
            if below := tree.children[node]:
                least, most = tree.bounds(self.queries[group], below)
                for child, low, high in zip(below, least.T, most.T):
                    heapq.heappush(queue, (-high.max(), child, group, low, high))
            else:
                scored += self._take(tree, group, slice(tree.first[node], tree.last[node]))
        return scored

    def _take(self, tree: CoverTree, group: np.ndarray, rows: slice) -> int:
        ids, scores = tree.ids[rows], tree.scores(self.queries[group], rows)
        fits = (tree.labels[rows] == self.labels[group, None]) == self.same_label
        fits &= ids != self.ids[group, None]
        for window in range(self.bar.shape[1]):
            hits = fits & (scores >= self.bar[group, window, None]) & (scores <= self.high[group, window, None])
            for at in np.flatnonzero(hits.any(1)):
                held_ids, held = map(np.concatenate, zip(self.found[group[at], window], (ids[hits[at]], scores[at, hits[at]])))
                first = np.lexsort((held_ids, -held))[:self.k]
                self.found[group[at], window] = held_ids[first], held[first]
                if len(first) == self.k:
                    self.bar[group[at], window] = held[first[-1]]
        return scores.size

    def result(self) -> pd.DataFrame:
        return pd.DataFrame([(int(self.ids[at]), window, *row) for (at, window), best in self.found.items()
                             for row in zip(*map(np.ndarray.tolist, best))], columns=["anchor_id", "window", "vec_id", "score"],
                            dtype="int64")


def _plant(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of a partition as trees of up to ``TREE_ROWS`` rows."""
    def planted(rows: pd.DataFrame) -> pd.DataFrame:
        tree = cover_tree(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"], rows["width"].iloc[0]))
        return pd.DataFrame({"tree": [pickle.dumps(tree)]})

    held = None
    for batch in batches:
        held = batch if held is None else pd.concat([held, batch], ignore_index=True)
        while len(held) >= TREE_ROWS:
            yield planted(held[:TREE_ROWS])
            held = held[TREE_ROWS:]
    if held is not None and len(held):
        yield planted(held)


def _matrix(vectors: pd.Series, width: int, rest: int = 0) -> np.ndarray:
    """One row per list of integers; shorter ones are filled up with ``rest``."""
    found = np.full((len(vectors), width), rest, np.int64)
    for row, vector in zip(found, vectors):
        row[:len(vector)] = vector
    return found


def _best_rows(trees: DataFrame, asked: pd.DataFrame, width: int, positives: int, same_label: bool, k: int) -> DataFrame:
    """The best ``k`` rows for each anchor and range of scores in ``asked``
    (``vec_id, label, vector, low, high``, the last two lists), as ``_FOUND``.
    Missing ranges are filled up with one from 1 to 0, which holds nothing."""
    groups = [asked[at:at + GROUP_ROWS] for at in range(0, len(asked), GROUP_ROWS)]
    anchors = [(group["vec_id"].to_numpy(), group["label"].to_numpy(), _matrix(group["vector"], width),
                _matrix(group["low"], positives, 1), _matrix(group["high"], positives, 0)) for group in groups]

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hunts = [Hunt(*group, same_label, k) for group in anchors]
        for batch in batches:
            for tree in map(pickle.loads, batch["tree"]):
                for hunt in hunts:
                    hunt.search(tree)
        yield from (hunt.result() for hunt in hunts)

    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return (trees.mapInPandas(visit, _FOUND).withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= k))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80, most_percent: int = 100) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score) from ``vec_id``, ``label`` and ``vector``, a list of integers.

    ``is_anchor`` tells anchors by their id. An anchor's positives are the
    best ``positives`` other rows of its label by inner product. For each, the
    best ``negatives`` rows of other labels are returned whose score is
    between ``least_percent`` and ``most_percent`` of the positive's; equal
    scores go by the smaller id. Where a positive scores below 0 there are
    none. Rows without id, label or vector take no part. An id stands for one row: of
    several, the one with the smallest label, then vector, counts. A shorter
    vector counts as zero where it has no component. Products must fit into
    64 bits.
    """
    spark = vectors.sparkSession
    rows = (vectors.filter("vec_id is not null and label is not null and vector is not null")
            .groupBy("vec_id").agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "vector")).alias("row"))
            .select("vec_id", "row.*").checkpoint())
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    trees = rows.withColumn("width", F.lit(width)).mapInPandas(_plant, "tree binary").checkpoint()
    anchors = rows.filter(is_anchor).checkpoint()
    blocks = max(1, -(-anchors.count() // ANCHOR_ROWS))
    folder = fresh_dir(spark, "negatives")
    for block in range(blocks):
        # A block of anchors and their positives is small enough for every task.
        asked = anchors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toPandas()
        everything = np.iinfo(np.int64)
        asked["low"], asked["high"] = [[everything.min]] * len(asked), [[everything.max]] * len(asked)
        found = _best_rows(trees, asked, width, 1, True, positives).toPandas()
        found["low"], found["high"] = -(-least_percent * found["score"] // 100), most_percent * found["score"] // 100
        found = found.sort_values("rank").groupby("anchor_id").agg(list)
        asked = asked.drop(columns=["low", "high"]).join(found[["low", "high"]], "vec_id", "inner")
        positive = spark.createDataFrame(
            [(int(anchor), window, int(row), int(score)) for anchor, listed in found.iterrows()
             for window, (row, score) in enumerate(zip(listed["vec_id"], listed["score"]))],
            "anchor_id long, window int, positive_id long, positive_score long")
        (_best_rows(trees, asked, width, positives, False, negatives)
         .withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
         .join(F.broadcast(positive), ["anchor_id", "window"])
         .select(*(name.split()[0] for name in _MINED.split(", ")))
         .write.mode("append").parquet(folder))
    return spark.read.schema(_MINED).parquet(folder)
