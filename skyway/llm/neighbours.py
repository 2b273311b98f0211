"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample and indexes every row: a row belongs to
the leaf that the nearest centre at each level leads to. A query walks the tree
best bin first, always opening the most promising node seen so far, and looks
at the rows of the leaves it reaches. How many leaves it visits is calibrated on
the sample, where the true neighbours are known.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyway.llm.vectors import Best, search, usable

#: Rows that the tree is fitted on, at most, and those of them that calibrate the number of visits.
SAMPLE_ROWS, CALIBRATION_QUERIES = 20_000, 300
#: Children of a node, and sampled rows below which a node is a leaf.
BRANCHES, LEAF_ROWS = 8, 64
RECALL = 0.97


def _k_means(points: np.ndarray, k: int, rng: np.random.Generator, steps: int = 12) -> np.ndarray:
    """Centres of at most `k` clusters, none of them empty."""
    centres = np.unique(points[rng.choice(len(points), min(k, len(points)), replace=False)], axis=0)
    for _ in range(steps):
        nearest = _nearest(points, centres)
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = sums[counts > 0] / counts[counts > 0, None]
    return centres


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * points @ centres.T, axis=1)


class KMeansTree:
    """Nodes hold their children's centres; a child is another node or, as a negative number, a leaf."""

    def __init__(self, sample: np.ndarray, seed: int = 0):
        self.centres: list[np.ndarray] = []
        self.children: list[list[int]] = []
        self.leaves = 0
        self._grow(sample, np.random.default_rng(seed))

    def _grow(self, points: np.ndarray, rng: np.random.Generator) -> int:
        centres = _k_means(points, BRANCHES, rng) if len(points) > LEAF_ROWS else points[:0]
        nearest = _nearest(points, centres) if len(centres) > 1 else None
        if self.centres and (nearest is None or np.bincount(nearest).max() == len(points)):
            self.leaves += 1
            return -self.leaves
        node = len(self.centres)
        if nearest is None:  # a root without a split
            self.centres.append(np.zeros((1, points.shape[1])))
            self.children.append([-1])
            self.leaves = 1
            return node
        self.centres.append(centres)
        self.children.append([])
        for i in range(len(centres)):
            self.children[node].append(self._grow(points[nearest == i], rng))
        return node

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf, from 0, that each vector belongs to."""
        leaf = np.zeros(len(vectors), np.int64)
        waiting = [(0, np.arange(len(vectors)))]
        while waiting:
            node, rows = waiting.pop()
            child = np.array(self.children[node])[_nearest(vectors[rows], self.centres[node])]
            for target in np.unique(child):
                if target < 0:
                    leaf[rows[child == target]] = -target - 1
                else:
                    waiting.append((int(target), rows[child == target]))
        return leaf

    def visits(self, query: np.ndarray, most: int) -> list[int]:
        """The first `most` leaves for a query, best bin first: the open node with the largest inner product comes next."""
        found: list[int] = []
        queue = [(0.0, 0)]
        while queue and len(found) < most:
            _, node = heapq.heappop(queue)
            if node < 0:
                found.append(-node - 1)
                continue
            for product, child in zip((self.centres[node] @ query).tolist(), self.children[node]):
                heapq.heappush(queue, (-product, child))
        return found


def calibrated_visits(tree: KMeansTree, sample: np.ndarray, k: int, recall: float) -> int:
    """The fewest leaves to visit that find the share `recall` of the `k` nearest rows of the sample."""
    leaf = tree.leaf_of(sample)
    queries = sample[:CALIBRATION_QUERIES]
    needed = []
    for i, query in enumerate(queries):
        product = sample @ query
        product[i] = -np.inf
        place = np.empty(tree.leaves, np.int64)
        place[tree.visits(query, tree.leaves)] = np.arange(tree.leaves)
        needed.append(place[leaf[np.argsort(-product)[: min(k, len(sample) - 1)]]])
    needed = np.sort(np.concatenate([*needed, [0]]))
    return int(needed[int(np.ceil(recall * len(needed))) - 1]) + 1


def nearest_rows(embeddings: DataFrame, is_query, k: int, recall: float = RECALL) -> DataFrame:
    """About the `k` rows with the largest inner product for each query row.

    Ties go to the smaller `vec_id`. Vectors that are null, zero or hold null or
    non-finite components take no part. Scores are exact inner products in
    double precision.
    """
    rows = embeddings.where(F.exists("embedding", lambda x: x != 0))
    trees = {}
    sample = usable(rows).orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toArrow()
    # Copies of a row would pass for its neighbours and make few visits look enough.
    different = np.sort(np.unique(sample["vec_id"].to_numpy(), return_index=True)[1])
    vectors = sample["embedding"].take(different).to_pylist()
    for length in {len(v) for v in vectors}:
        same = np.array([v for v in vectors if len(v) == length], np.float64)
        tree = KMeansTree(same)
        trees[length] = (tree, calibrated_visits(tree, same, k, recall))
    shared = embeddings.sparkSession.sparkContext.broadcast(trees)

    def scan(ids: np.ndarray, queries: np.ndarray, best: Best):
        # A length that the sample lacks is rare: its rows are all looked at.
        tree, most = shared.value.get(queries.shape[1]) or (KMeansTree(queries[:1]), 1)
        visited = np.zeros((len(queries), tree.leaves), bool)
        for i, query in enumerate(queries):
            visited[i, tree.visits(query, most)] = True

        def offer(vec_ids: np.ndarray, vectors: np.ndarray) -> None:
            leaf = tree.leaf_of(vectors)
            pairs = []
            for target in np.unique(leaf):
                rows, wanted = np.flatnonzero(leaf == target), np.flatnonzero(visited[:, target])
                product = queries[wanted] @ vectors[rows].T
                needed = best.needed[wanted, None]
                if len(rows) > 2 * best.k:
                    needed = np.maximum(needed, best.needed_among(vec_ids[rows], product))
                query, row = np.nonzero(product >= needed - 1e-9 * np.abs(needed))
                pairs.append((wanted[query], rows[row]))
            query, row = (np.concatenate(p) for p in zip(*pairs)) if pairs else (np.array([], int), np.array([], int))
            # Summed in one order for all rows, so equal vectors have equal scores.
            score = np.zeros(len(query))
            for x, y in zip(queries.T, vectors.T):
                score += x[query] * y[row]
            best.add(query, vec_ids[row], score)

        return offer

    return search(rows, is_query, k, scan, "double")


def twenty_nearest_rows(embeddings: DataFrame) -> DataFrame:
    """The 20 nearest rows found for every row whose id is divisible by 20."""
    return nearest_rows(embeddings, F.col("vec_id") % 20 == 0, k=20)
