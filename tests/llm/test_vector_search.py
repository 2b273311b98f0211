"""Vector searches against brute force, on made-up vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from skyway.llm import neighbours, top_k


def table(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(12, 16))
    vectors = (centres[rng.integers(0, 12, 3000)] + 0.4 * rng.normal(size=(3000, 16))).astype(np.float32)
    vectors[500:900] = vectors[500]  # one very common vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(4000, None), (4100, [float("nan")] * 16), (4200, [None] * 16), (4300, []), (4400, [float("inf")] * 16)]
    return vectors.astype(float), spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(5)


def best(scores: np.ndarray, own: int, k: int) -> list[int]:
    order = np.lexsort((np.arange(len(scores)), -scores))
    return [int(i) for i in order if i != own][:k]


def test_largest_products_are_exact(spark):
    vectors, embeddings = table(spark)
    whole = np.floor(vectors * 1024)
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in top_k.ten_largest_products(embeddings).collect()}
    want = {(q, n): (i, int(whole[i] @ whole[q])) for q in range(0, 3000, 100) for n, i in enumerate(best(whole @ whole[q], q, 10), 1)}
    assert got == want


def test_segment_statistics_bound_the_product():
    rng = np.random.default_rng(1)
    a, b = rng.normal(size=(50, 10)), rng.normal(size=(60, 10))
    for segments in (1, 3, 10, 16):
        assert (top_k.segment_statistics(a, segments) @ top_k.segment_statistics(b, segments).T >= a @ b.T - 1e-9).all()


def test_neighbours_recall(spark):
    vectors, embeddings = table(spark)
    found = {}
    for r in neighbours.twenty_nearest_rows(embeddings).collect():
        found.setdefault(r["query_id"], set()).add(r["vec_id"])
        assert np.isclose(r["score"], vectors[r["query_id"]] @ vectors[r["vec_id"]])
    recall = [len(found[q] & set(best(vectors @ vectors[q], q, 20))) / 20 for q in range(0, 3000, 20)]
    assert len(recall) == len(found) and np.mean(recall) >= 0.9


def test_repeated_rows_count_once(spark):
    _, embeddings = table(spark)
    copies = embeddings.union(embeddings).union(embeddings).coalesce(1).sortWithinPartitions("vec_id")
    for search in (top_k.ten_largest_products, neighbours.twenty_nearest_rows):
        assert sorted(search(copies).collect()) == sorted(search(embeddings).collect())


def test_few_or_no_rows(spark):
    _, embeddings = table(spark)
    for search in (top_k.ten_largest_products, neighbours.twenty_nearest_rows):
        assert search(embeddings.where("vec_id < 0")).count() == 0
        assert search(embeddings.where("vec_id IN (0, 1, 2)")).orderBy("rank").select("rank").collect() == [(1,), (2,)]
        assert search(embeddings.where(F.col("vec_id") == 0)).count() == 0
