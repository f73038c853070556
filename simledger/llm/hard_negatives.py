"""Hard-negative mining with a cover tree over norm-augmented candidates.

A candidate gets one more component that lifts every vector of its block to the same norm.  All of
them then lie on a sphere, where the angle to a query decides the inner product.  A cover tree holds
them: each level covers what lies within half the angle of the level above.  The angle that a node
really covers bounds the inner products below it, so a search takes the best node first, skips nodes
outside its window of scores, and scores all others exactly.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from simledger.llm.common import stored

ANCHORS_PER_BLOCK = 8192
CANDIDATES_PER_BLOCK = 4096
CENTRES_AT_ONCE = 64
# Fewer rows than this are not worth a node above them, and stand beside it.
FEWEST_BELOW = 8
# Angles that rounding cannot tell from zero; also added to every bound.
ROUNDING = 1e-6
NODES = "block long, place int, below int, reach double, vec_id long, key long, label long, vector array<long>"
FOUND = "anchor_id long, anchor_key long, positive_id long, positive_key long, positive_score long, vec_id long, key long, score long"


def as_table(vectors: list[np.ndarray], width: int) -> np.ndarray:
    """Vectors as the rows of a matrix; shorter vectors lack later components."""
    table = np.zeros((len(vectors), width), dtype=np.int64)
    for i, vector in enumerate(vectors):
        table[i, : len(vector)] = vector[:width]
    return table


def cover_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rows of `vectors` as nodes of a cover tree: their order, rows below each, and angle it covers.

    A node stands right before the rows below it, so the node at place p covers places p to p + below.
    """
    x = vectors.astype(np.float64)
    squares = np.einsum("ij,ij->i", x, x)
    norm = max(squares.max(initial=0.0), 1.0)
    x = np.column_stack([x, np.sqrt(norm - squares)]) / math.sqrt(norm)
    order, below, reach = [], [], []

    def place(centre: int, rows: np.ndarray, radius: float) -> None:
        angles = np.arccos(np.clip(x[rows] @ x[centre], -1.0, 1.0))
        order.append(centre)
        below.append(len(rows))
        reach.append(angles.max(initial=0.0))
        while len(rows):
            if angles.max() <= ROUNDING:  # copies
                order.extend(rows)
                below.extend([0] * len(rows))
                reach.extend([0.0] * len(rows))
                return
            radius = min(radius, angles.max()) / 2
            outside, inside = rows[angles > radius], angles <= radius
            rows, angles = rows[inside], angles[inside]
            while len(outside):
                near = x[outside[:CENTRES_AT_ONCE]] @ x[outside].T >= math.cos(radius)
                free = np.ones(len(outside), dtype=bool)
                for i, covers in enumerate(near):
                    if free[i]:
                        free[i] = False
                        covers &= free
                        if np.count_nonzero(covers) >= FEWEST_BELOW:
                            free &= ~covers
                            place(outside[i], outside[covers], radius)
                        else:
                            order.append(outside[i])
                            below.append(0)
                            reach.append(0.0)
                outside = outside[free]

    if len(x):
        place(0, np.arange(1, len(x)), math.pi)
    return np.array(order, dtype=np.int64), np.array(below, dtype=np.int64), np.array(reach)


def planted_tree(rows: pd.DataFrame) -> pd.DataFrame:
    """One block of candidates as the nodes of its cover tree."""
    rows = rows.sort_values(["vec_id", "key", "label"])
    order, below, reach = cover_tree(as_table(list(rows["vector"]), max(map(len, rows["vector"]), default=0)))
    return rows.iloc[order].assign(place=np.arange(len(order)), below=below, reach=reach)[
        ["block", "place", "below", "reach", "vec_id", "key", "label", "vector"]]


class TreeSearch:
    """Best-first searches through one block's cover tree."""

    def __init__(self, nodes: pd.DataFrame):
        nodes = nodes.sort_values("place")
        self.ids, self.keys, self.labels = (nodes[c].to_numpy(np.int64) for c in ("vec_id", "key", "label"))
        self.below, self.reach = nodes["below"].to_numpy(np.int64), nodes["reach"].to_numpy() + ROUNDING
        self.vectors = as_table(list(nodes["vector"]), max(map(len, nodes["vector"]), default=0))
        self.floats = self.vectors.astype(np.float64)
        self.norm = math.sqrt(max((self.floats**2).sum(axis=1).max(initial=0.0), 1.0))
        self.least, self.most = self.labels.copy(), self.labels.copy()
        self.children: dict[int, np.ndarray] = {-1: np.zeros(min(len(nodes), 1), dtype=np.int64)}
        for p in np.flatnonzero(self.below)[::-1]:  # from the leaves up
            below = []
            child, end = p + 1, p + self.below[p]
            while child <= end:
                below.append(child)
                child += self.below[child] + 1
            self.children[p] = np.array(below)
            self.least[p] = min(self.labels[p], self.least[below].min())
            self.most[p] = max(self.labels[p], self.most[below].max())
        self.tables: dict[tuple[int, bool], np.ndarray] = {}

    def start(self, anchor: tuple[int, int, int], vector: np.ndarray, same_label: bool, low: float, high: float) -> None:
        """Take up an anchor (id, key and label), for searches within scores from `low` to `high`.

        What is scored for one of its searches serves the next ones as well.
        """
        self.length = math.sqrt(float((np.asarray(vector, dtype=np.float64) ** 2).sum())) * self.norm or 1.0
        self.exact = self.length < 1 << 52  # then no sum on the way to a score is too large for a float
        self.anchor = as_table([vector], self.vectors.shape[1])[0]
        self.label, self.same_label, self.low, self.high = anchor[2], same_label, low, high
        self.itself = np.flatnonzero((self.ids == anchor[0]) & (self.keys == anchor[1]))
        self.scored: dict[int, tuple] = {}

    def scores_below(self, node: int) -> tuple[np.ndarray, ...]:
        """The children of a node that fit, in order, with their exact scores; and those with rows below, with bounds for these."""
        if node not in self.scored:
            children = self.children[node]
            if (node, self.exact) not in self.tables:
                self.tables[node, self.exact] = (self.floats if self.exact else self.vectors)[children]
            scores = self.tables[node, self.exact] @ self.anchor
            fits = (scores >= self.low) & (scores <= self.high) & ((self.labels[children] == self.label) == self.same_label)
            places, found = children[fits], scores[fits].astype(np.int64)
            if len(self.itself):
                other = ~np.isin(places, self.itself)
                places, found = places[other], found[other]
            order = np.lexsort((self.keys[places], self.ids[places], -found))

            least, most = self.least[children], self.most[children]
            may_hold = (least <= self.label) & (self.label <= most) if self.same_label else (least != self.label) | (most != self.label)
            deeper = np.flatnonzero((self.below[children] > 0) & may_hold)
            angles, reach = np.arccos(np.clip(scores[deeper] / self.length, -1.0, 1.0)), self.reach[children[deeper]]
            slack = self.length * 1e-9
            highest = self.length * np.cos(np.maximum(angles - reach, 0.0)) + slack
            lowest = self.length * np.cos(np.minimum(angles + reach, math.pi)) - slack
            self.scored[node] = places[order], -found[order], children[deeper], highest, lowest
        return self.scored[node]

    def best(self, k: int, low: float, high: float) -> list[tuple[int, int, int]]:
        """The k best candidates from `low` to `high`, as negated score, id and key; equal scores go to smaller ids."""
        best, open_nodes, least = [], [(-math.inf, -1)], low
        while open_nodes and -open_nodes[0][0] >= least:
            places, found, deeper, highest, lowest = self.scores_below(heapq.heappop(open_nodes)[1])
            first = np.searchsorted(found, -high)
            last = min(first + k, np.searchsorted(found, -least, side="right"))
            if first < last:
                at = places[first:last]
                best = sorted(best + list(zip(found[first:last].tolist(), self.ids[at].tolist(), self.keys[at].tolist(), strict=True)))[:k]
                if len(best) == k:
                    least = max(low, -best[-1][0])
            if len(deeper):
                for i in np.flatnonzero((highest >= least) & (lowest <= high)).tolist():
                    heapq.heappush(open_nodes, (-min(highest[i], high), int(deeper[i])))
        return best


def search_block(anchors: pd.DataFrame, nodes: pd.DataFrame, k: int, window: tuple[int, int] | None) -> pd.DataFrame:
    """The best candidates of one block: with each anchor's label, or, given a window, against its positives.

    The window is in percent of a positive's score.  Its limits are whole numbers, so scores are compared exactly.
    """
    tree, found = TreeSearch(nodes), []
    for a in anchors.itertuples():
        if window is None:
            asked = [((0, 0, 0), -math.inf, math.inf)]
        else:
            asked = [((p["vec_id"], p["key"], p["score"]), -(-window[0] * p["score"] // 100), window[1] * p["score"] // 100) for p in a.positives]
        tree.start((a.vec_id, a.key, a.label), a.vector, window is None, min(low for _, low, _ in asked), max(high for _, _, high in asked))
        for positive, low, high in asked:
            found += [(a.vec_id, a.key, *positive, i, key, -score) for score, i, key in tree.best(k, low, high)]
    return pd.DataFrame(found, columns=[c.split()[0] for c in FOUND.split(", ")], dtype="int64")


def hard_negatives(anchors: DataFrame, candidates: DataFrame, n_positives: int = 5, n_negatives: int = 3,
                   window: tuple[int, int] = (50, 95)) -> DataFrame:
    """For each anchor and each of its positives, the best negatives within a window of scores.

    Both tables have vec_id (long), label (whole number) and vector (array of long).  A score is the
    64-bit inner product with the anchor; higher ones come first, equal ones by vec_id.  Positives are
    an anchor's `n_positives` best other rows of its label.  Negatives are the `n_negatives` best rows
    of other labels whose score is from window[0] to window[1] percent of the positive's.  Returns
    anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score, with keys
    that tell apart different vectors under one id.

    Rows with a null in any of the three columns take no part, and equal rows count once.  A pair
    without negatives has no rows, nor has an empty table.  Other columns are ignored.

    Every anchor meets every block of candidates, in blocks on both sides, so that tasks stay small.
    Each block's tree is built once and stored.
    """
    keep = ["vec_id", F.col("label").cast("long").alias("label"), "vector"]
    anchors, candidates = (side.select(*keep).dropna().distinct().withColumn("key", F.xxhash64("vector", "label")) for side in (anchors, candidates))
    candidates, anchors = stored(candidates), stored(anchors)
    blocks = -(-candidates.count() // CANDIDATES_PER_BLOCK) or 1
    anchor_blocks = -(-anchors.count() // ANCHORS_PER_BLOCK) or 1
    placed = candidates.withColumn("block", F.pmod(F.xxhash64("vec_id", "key"), F.lit(blocks)))
    nodes = stored(placed.groupBy("block").applyInPandas(planted_tree, NODES)).withColumn(
        "anchor_block", F.explode(F.expr(f"sequence(0L, {anchor_blocks - 1}L)")))
    keys = ["anchor_block", "block"]

    def search(asked: DataFrame, k: int, window: tuple[int, int] | None) -> DataFrame:
        spread = asked.withColumn("anchor_block", F.pmod(F.xxhash64("vec_id", "key"), F.lit(anchor_blocks))).withColumn(
            "block", F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")))
        found = spread.groupBy(*keys).cogroup(nodes.groupBy(*keys)).applyInPandas(
            lambda a, b: search_block(a, b, k, window), FOUND)
        order = Window.partitionBy("anchor_id", "anchor_key", "positive_id", "positive_key").orderBy(F.desc("score"), "vec_id", "key")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

    positives = search(anchors, n_positives, None).groupBy("anchor_id", "anchor_key").agg(
        F.collect_list(F.struct("vec_id", "key", "score")).alias("positives"))
    asked = stored(anchors.join(positives, (F.col("vec_id") == F.col("anchor_id")) & (F.col("key") == F.col("anchor_key"))).select(
        "vec_id", "key", "label", "vector", "positives"))
    return search(asked, n_negatives, window).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
        "anchor_key", "positive_key", F.col("key").alias("negative_key"))
