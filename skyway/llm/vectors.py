"""Search all rows of an embedding table for a set of query rows.

Queries are taken in blocks of bounded size. A block goes to every task, which
scans its own rows once and keeps the best of them for each query; only those
few are shuffled. Work therefore spreads evenly whatever the vectors are, and
no task holds more than a block, a batch of rows and the best so far.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyway.session import shared_dir

#: Queries in a block, about, and rows that are compared with it at a time.
BLOCK_QUERIES, BATCH_ROWS = 1024, 2048


def usable(embeddings: DataFrame) -> DataFrame:
    """`vec_id` and `embedding` of the rows whose vector is not null and holds finite numbers only."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.select("vec_id", "embedding").where(F.coalesce(finite, F.lit(False)))


def matrix(column: pa.Array) -> np.ndarray:
    """The vectors of a list column, all of one length, as rows in double precision."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


class Best:
    """The `k` best ids of each query so far with their best scores, ties to the smaller id."""

    def __init__(self, query_ids: np.ndarray, k: int):
        self.query_ids, self.k = query_ids, k
        self.query, self.vec_id, self.score = np.array([], np.int64), np.array([], np.int64), np.array([])
        #: The score that a row must reach to be among the best of each query.
        self.needed = np.full(len(query_ids), -np.inf)

    def add(self, query: np.ndarray, vec_id: np.ndarray, score: np.ndarray) -> None:
        """Offer rows to queries, given by their places in `query_ids`; a query never takes its own row."""
        other = self.query_ids[query] != vec_id
        query = np.concatenate([self.query, query[other]])
        vec_id = np.concatenate([self.vec_id, vec_id[other]])
        score = np.concatenate([self.score, score[other]])
        order = np.lexsort((-score, vec_id, query))  # a repeated id takes one place, with its best score
        new = np.append(True, (np.diff(query[order]) != 0) | (np.diff(vec_id[order]) != 0))[: len(order)]
        query, vec_id, score = query[order[new]], vec_id[order[new]], score[order[new]]
        order = np.lexsort((vec_id, -score, query))
        query = query[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        kept = order[place < self.k]
        self.query, self.vec_id, self.score = query[place < self.k], vec_id[kept], score[kept]
        last = place == self.k - 1
        self.needed[query[last]] = score[order[last]]

    def needed_among(self, vec_ids: np.ndarray, product: np.ndarray) -> np.ndarray:
        """What a row must reach to be among the best of its batch, given a row of products for each query.

        The `k` + 1 best ids suffice, as one of them may be the query's own.
        """
        order = np.argsort(vec_ids, kind="stable")
        first = np.unique(vec_ids[order], return_index=True)[1]
        if len(first) <= self.k:
            return np.full((len(product), 1), -np.inf)
        if len(first) < len(order):
            product = np.maximum.reduceat(product[:, order], first, axis=1)
        return np.partition(product, -self.k - 1, axis=1)[:, -self.k - 1, None]


def search(
    embeddings: DataFrame,
    is_query: Column,
    k: int,
    scan: Callable[[np.ndarray, np.ndarray, Best], Callable[[np.ndarray, np.ndarray], None]],
    score_type: str,
) -> DataFrame:
    """The `k` best rows of each query row: `query_id`, `rank` from 1, `vec_id` and `score`.

    `scan(query_ids, queries, best)` runs in each task and returns the function
    that offers a batch of rows, given as ids and vectors, to `best`. Vectors
    are compared with vectors of their own length only. Rows that repeat an id
    count once, with their best score. Without queries the result is empty.
    """
    shared_dir(embeddings.sparkSession)
    rows = usable(embeddings).where("size(embedding) > 0").withColumn("_length", F.size("embedding"))
    queries = rows.where(is_query)
    found = []
    for length, count in queries.groupBy("_length").count().collect():  # one row per vector length
        same = rows.where(F.col("_length") == length).select("vec_id", "embedding")
        blocks = -(-count // BLOCK_QUERIES)
        for block in range(blocks):
            chosen = queries.where((F.col("_length") == length) & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block))
            local = chosen.select("vec_id", "embedding").toArrow().combine_chunks()
            if local.num_rows:
                ids, first = np.unique(local["vec_id"].to_numpy(), return_index=True)
                vectors = matrix(local["embedding"].combine_chunks())[first]
                found.append(_scan_rows(same, ids, vectors, k, scan))
    empty = embeddings.sparkSession.createDataFrame([], "query_id long, vec_id long, score double")
    pairs = reduce(DataFrame.union, found, empty).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    ranked = pairs.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", F.col("score").cast(score_type).alias("score"))


def _scan_rows(rows: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int, scan) -> DataFrame:
    block = rows.sparkSession.sparkContext.broadcast((ids, queries))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries = block.value
        best = Best(ids, k)
        offer = scan(ids, queries, best)
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(start, BATCH_ROWS)
                offer(part.column("vec_id").to_numpy(), matrix(part.column("embedding")))
        yield pa.RecordBatch.from_pydict({"query_id": ids[best.query], "vec_id": best.vec_id, "score": best.score})

    return rows.mapInArrow(run, "query_id long, vec_id long, score double")
