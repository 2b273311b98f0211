"""Iterative graph algorithms over edge DataFrames.

Vertices and edges stay distributed: each step is a join and an aggregate,
and lineage is cut with `DataFrame.checkpoint()` (into the cluster's shared
checkpoint folder) every few steps, so long iterations neither grow the plan
nor lose work when an executor goes away. Whole-graph scalars, such as the
rank mass of vertices without out-edges, come from a one-row aggregate that
is broadcast back, never from a single task holding the graph.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from skyway.session import shared_dir


def _with_scalar(df: DataFrame, scalar: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row (broadcast join)."""
    return df.withColumn("_one", F.lit(1)).join(
        F.broadcast(scalar.withColumn("_one", F.lit(1))), on="_one").drop("_one")


def pagerank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             max_iter: int = 500, check_every: int = 5) -> DataFrame:
    """Weighted PageRank.

    `vertices` has column `id`; `edges` has `src`, `dst`, `weight`. Each
    vertex's rank is `(1 - d) / N + d * (sum of r(u) * w(u, v) / out(u) over
    in-edges + mass of vertices without out-edges / N)`; ranks sum to 1.
    Each step joins the ranks to the edges once and aggregates contributions
    and the dangling mass together; the mass reaches every vertex through a
    broadcast one-row aggregate. Every step is checkpointed so the plan stays
    one step deep; every `check_every` steps the L1 change of the last step is
    measured, and iteration stops once it is below `tol`. Raises RuntimeError
    if that takes more than `max_iter` steps.
    """
    shared_dir(edges.sparkSession)
    n = vertices.count()
    out = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    trans = edges.join(out, on="src").select("src", "dst", (F.col("weight") / F.col("_out")).alias("_p"))
    # A zero-weight self entry per vertex keeps every vertex in the step and
    # carries the rank of vertices without out-edges.
    selfs = vertices.select(F.col("id").alias("src"), F.col("id").alias("dst"), F.lit(None).cast("double").alias("_p"))
    trans = trans.unionByName(selfs).checkpoint()
    has_out = out.select(F.col("src").alias("id"), F.lit(True).alias("_has_out"))
    ranks = vertices.select("id").join(has_out, on="id", how="left").select(
        "id", F.coalesce("_has_out", F.lit(False)).alias("_has_out"), F.lit(1.0 / n).alias("rank")).checkpoint()
    for i in range(1, max_iter + 1):
        j = ranks.join(trans, ranks["id"] == trans["src"])
        contrib = F.coalesce(F.col("rank") * F.col("_p"), F.lit(0.0))
        dangling = F.when(F.col("_p").isNull() & ~F.col("_has_out"), F.col("rank")).otherwise(0.0)
        per_vertex = j.groupBy(F.col("dst").alias("id")).agg(
            F.sum(contrib).alias("_in"), F.sum(dangling).alias("_dangling_part"),
            F.max(F.when(F.col("_p").isNull(), F.col("_has_out"))).alias("_has_out"),
            F.max(F.when(F.col("_p").isNull(), F.col("rank"))).alias("_prev"))
        mass = per_vertex.agg(F.sum("_dangling_part").alias("_dangling"))
        step = _with_scalar(per_vertex, mass).select(
            "id", "_has_out",
            (F.lit((1 - damping) / n) + damping * (F.col("_in") + F.col("_dangling") / n)).alias("rank"),
            "_prev")
        step = step.checkpoint()
        ranks = step.drop("_prev")
        if i % check_every == 0:
            delta = step.agg(F.sum(F.abs(F.col("rank") - F.col("_prev")))).first()[0]
            if delta is None or delta < tol:
                return ranks.select("id", "rank")
    raise RuntimeError(f"ranks still change by more than {tol} after {max_iter} steps")


def undirected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex with the smallest vertex id of its connected component.

    Edge direction is ignored. Each step offers every vertex, and the vertex
    that labels it, the smallest label among its neighbours, then replaces each
    label by that label's own label. Such pointer jumping needs steps in the
    order of the logarithm of a component's size, not of its diameter. Steps
    repeat until no label changes.
    """
    shared_dir(edges.sparkSession)
    both = edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.distinct().checkpoint()
    labels = vertices.select("id", F.col("id").alias("label")).checkpoint()
    while True:
        near = both.join(labels.select(F.col("id").alias("src"), F.col("label").alias("_own")), on="src").join(
            labels.select(F.col("id").alias("dst"), F.col("label").alias("_offer")), on="dst")
        near = near.filter(F.col("_offer") < F.col("_own"))
        offers = near.select(F.explode(F.array("src", "_own")).alias("id"), "_offer").groupBy("id").agg(F.min("_offer").alias("_offer"))
        lowered = labels.join(offers, on="id", how="left").select(
            "id", F.least("label", "_offer").alias("label"), F.col("_offer").isNotNull().alias("_changed")).checkpoint()
        if lowered.filter("_changed").isEmpty():
            return labels
        jumps = lowered.select(F.col("id").alias("label"), F.col("label").alias("_next"))
        labels = lowered.join(jumps, on="label").select("id", F.col("_next").alias("label")).checkpoint()


def bfs_hops(edges: DataFrame, source: DataFrame) -> DataFrame:
    """Fewest directed edges from the source vertex to every reachable vertex.

    `source` is a one-row DataFrame with column `id`. Returns `id, hops`.
    """
    shared_dir(edges.sparkSession)
    reached = source.select("id", F.lit(0).alias("hops")).checkpoint()
    frontier = reached
    for depth in count(1):
        nxt = frontier.join(edges, frontier["id"] == edges["src"]).select(F.col("dst").alias("id")).distinct()
        nxt = nxt.join(reached, on="id", how="left_anti").select("id", F.lit(depth).alias("hops")).checkpoint()
        if nxt.limit(1).count() == 0:
            break
        reached = reached.unionByName(nxt).checkpoint()
        frontier = nxt
    return reached
