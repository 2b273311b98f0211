"""Graph algorithms against plain Python on made-up and real route networks."""

import collections

import numpy as np

from skyway import queries as Q
from skyway.operators.graph import bfs_hops, pagerank, undirected_components


def _edges(spark, triples):
    return spark.createDataFrame(triples, "src string, dst string, weight double")


def _pagerank_numpy(nodes, triples, d=0.85):
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = collections.Counter()
    for s, _, w in triples:
        out[s] += w
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        new = np.full(n, (1 - d) / n)
        dangling = sum(r[idx[v]] for v in nodes if out[v] == 0)
        new += d * dangling / n
        for s, t, w in triples:
            new[idx[t]] += d * r[idx[s]] * w / out[s]
        if np.abs(new - r).sum() < 1e-14:
            r = new
            break
        r = new
    return {v: r[idx[v]] for v in nodes}


def test_pagerank_small_graph_with_dangling_node(spark):
    triples = [("A", "B", 3.0), ("B", "C", 1.0), ("C", "A", 1.0), ("A", "C", 1.0), ("C", "D", 2.0)]
    nodes = ["A", "B", "C", "D"]
    got = {r["id"]: r["rank"] for r in pagerank(spark.createDataFrame([(n,) for n in nodes], "id string"),
                                               _edges(spark, triples)).collect()}
    exp = _pagerank_numpy(nodes, triples)
    assert abs(sum(got.values()) - 1) < 1e-9
    for v in nodes:
        assert abs(got[v] - exp[v]) < 1e-9


def test_airport_rank_matches_numpy(spark, sf0001):
    silver = [r.asDict() for r in Q.silver(spark, sf0001).select("origin", "dest").collect()]
    w = collections.Counter((r["origin"], r["dest"]) for r in silver)
    triples = [(s, t, float(c)) for (s, t), c in w.items()]
    nodes = sorted({x for s, t, _ in triples for x in (s, t)})
    exp = _pagerank_numpy(nodes, triples)
    got = {r["airport"]: r["rank"] for r in Q.airport_rank(spark, sf0001).collect()}
    assert set(got) == set(nodes)
    assert max(abs(got[v] - exp[v]) for v in nodes) < 1e-8


def test_components_and_hops_small(spark):
    triples = [("b", "a", 1.0), ("c", "b", 1.0), ("x", "y", 1.0), ("a", "d", 1.0)]
    verts = spark.createDataFrame([(v,) for v in "abcdxy"], "id string")
    labels = {r["id"]: r["label"] for r in undirected_components(verts, _edges(spark, triples)).collect()}
    assert labels == {"a": "a", "b": "a", "c": "a", "d": "a", "x": "x", "y": "x"}
    hub = spark.createDataFrame([("c",)], "id string")
    hops = {r["id"]: r["hops"] for r in bfs_hops(_edges(spark, triples), hub).collect()}
    assert hops == {"c": 0, "b": 1, "a": 2, "d": 3}


def test_hub_hops_real_network(spark, sf0001):
    rows = [r.asDict() for r in Q.silver(spark, sf0001).collect()]
    flown = [r for r in rows if r["cancelled"] == 0]
    deps = collections.Counter(r["origin"] for r in flown)
    hub = sorted(deps.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
    adj = collections.defaultdict(set)
    for r in flown:
        adj[r["origin"]].add(r["dest"])
    dist, frontier = {hub: 0}, [hub]
    while frontier:
        nxt = []
        for u in frontier:
            for v in adj[u]:
                if v not in dist:
                    dist[v] = dist[u] + 1
                    nxt.append(v)
        frontier = nxt
    got = {r["airport"]: r["hops"] for r in Q.hub_reachability_hops(spark, sf0001).collect()}
    assert got == dist
