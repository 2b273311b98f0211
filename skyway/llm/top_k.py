"""Exact search for the largest inner products.

Every vector is summarised by the means and deviations of its segments, in a
few wide segments and in more narrow ones. Two vectors' summaries bound how far
apart they can't help being, and so how large their inner product can be. Rows
that can't reach the best found so far are dropped on the coarse bound, then on
the fine one; the exact product is computed for the others alone.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyway.llm.vectors import Best, search

#: Segments of a vector at each resolution.
RESOLUTIONS = (4, 16)
SCALE = 1024


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each vector's segments, scaled so that two rows' inner product bounds that of their vectors.

    Within a segment of n components the product is n times the product of the
    means plus that of the deviations from them, which is at most n times the
    product of the standard deviations.
    """
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    scale = np.sqrt([p.shape[1] for p in parts])
    means = np.stack([p.mean(axis=1) for p in parts], axis=1) * scale
    deviations = np.stack([p.std(axis=1) for p in parts], axis=1) * scale
    return np.concatenate([means, deviations], axis=1)


def largest_products(embeddings: DataFrame, is_query, k: int, scale: int = SCALE) -> DataFrame:
    """The `k` rows with the largest inner product for each query row, over components `floor(scale * x)`.

    Ties go to the smaller `vec_id`. Rows whose vector is null or holds null or
    non-finite components take no part. A product of 2**53 or more can't be told
    exactly and raises an error.
    """

    def scan(ids: np.ndarray, queries: np.ndarray, best: Best):
        queries = np.floor(queries * scale)
        summaries = [segment_statistics(queries, n) for n in RESOLUTIONS]
        norm = np.sqrt((queries**2).sum(axis=1))

        def offer(vec_ids: np.ndarray, vectors: np.ndarray) -> None:
            vectors = np.floor(vectors * scale)
            if len(vectors) and norm.max() * np.sqrt((vectors**2).sum(axis=1).max()) >= 2**53:
                raise OverflowError("an inner product may exceed 2**53")
            rows, wanted = np.arange(len(vectors)), np.arange(len(queries))
            for segments, summary in zip(RESOLUTIONS, summaries):
                bound = summary[wanted] @ segment_statistics(vectors[rows], segments).T
                possible = bound + 1 >= best.needed[wanted, None]  # scores are whole numbers: 1 covers rounding
                rows, wanted = rows[possible.any(axis=0)], wanted[possible.any(axis=1)]
            product = queries[wanted] @ vectors[rows].T
            needed = best.needed[wanted, None]
            if len(rows) > 2 * best.k:
                needed = np.maximum(needed, best.needed_among(vec_ids[rows], product))
            query, row = np.nonzero(product >= needed)
            best.add(wanted[query], vec_ids[rows[row]], product[query, row])

        return offer

    return search(embeddings, is_query, k, scan, "long")


def ten_largest_products(embeddings: DataFrame) -> DataFrame:
    """The 10 best rows of every row whose id is divisible by 100."""
    return largest_products(embeddings, F.col("vec_id") % 100 == 0, k=10)
