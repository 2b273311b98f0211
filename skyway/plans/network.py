"""The route network: airports as vertices, directional routes as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyway.operators.aggregate import order_desc, top_k
from skyway.operators.graph import bfs_hops, pagerank, undirected_components
from skyway.session import shared_dir


def route_edges(silver: DataFrame) -> DataFrame:
    """Directed edges origin to dest, weighted by silver row count."""
    return silver.groupBy(F.col("origin").alias("src"), F.col("dest").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("weight"))


def airports(edges: DataFrame) -> DataFrame:
    """Every code appearing at either end of an edge."""
    return edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()


def airport_rank(silver: DataFrame) -> DataFrame:
    """Flight-weighted PageRank of every airport (damping 0.85)."""
    shared_dir(silver.sparkSession)
    edges = route_edges(silver).checkpoint()
    ranks = pagerank(airports(edges), edges)
    return ranks.select(F.col("id").alias("airport"), "rank")


def airport_components(silver: DataFrame) -> DataFrame:
    """Connected parts of the route network, ignoring direction.

    `component` is the smallest code in the part; `component_size` its airports.
    """
    shared_dir(silver.sparkSession)
    edges = route_edges(silver).checkpoint()
    labels = undirected_components(airports(edges), edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, on="label").select(
        F.col("id").alias("airport"), F.col("label").alias("component"), "component_size")


def hub_reachability_hops(silver: DataFrame) -> DataFrame:
    """Fewest legs from the busiest departure airport (operated flights only)."""
    shared_dir(silver.sparkSession)
    flown = silver.filter(F.col("cancelled") == 0)
    edges = route_edges(flown).checkpoint()
    departures = flown.groupBy(F.col("origin").alias("id")).agg(F.count(F.lit(1)).alias("_n"))
    hub = top_k(departures, 1, order_desc("_n", "id")).select("id")
    return bfs_hops(edges, hub).select(F.col("id").alias("airport"), F.col("hops").cast("int"))
