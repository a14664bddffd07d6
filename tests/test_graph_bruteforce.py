"""Graph operators against plain-Python brute force on small random graphs.

The graphs carry self-loops, repeated edges, a separate component and an
isolated pair, the cases where distributed graph code most often slips.
"""

from __future__ import annotations

import math
import random
from collections import deque
from functools import reduce

import numpy as np
import pytest
from ordino.operators import components as comp
from ordino.operators import graph as g
from ordino.operators.iterate import RoundStore


def random_edges(seed: int, n: int = 12, m: int = 26) -> list[tuple[int, int]]:
    rng = random.Random(seed)
    edges = [(rng.randrange(n), rng.randrange(n)) for _ in range(m)]
    edges += [(3, 3), edges[0], (n + 1, n + 2), (n + 2, n + 1), (n + 3, n + 4)]
    return edges


def undirected_adj(edges):
    adj = {}
    for a, b in edges:
        if a != b:
            adj.setdefault(a, set()).add(b)
            adj.setdefault(b, set()).add(a)
    return adj


def bfs(adj, s):
    dist, sigma, order = {s: 0}, {s: 1}, [s]
    q = deque([s])
    while q:
        v = q.popleft()
        for w in sorted(adj[v]):
            if w not in dist:
                dist[w] = dist[v] + 1
                sigma[w] = 0
                q.append(w)
                order.append(w)
            if dist[w] == dist[v] + 1:
                sigma[w] += sigma[v]
    return dist, sigma, order


def brandes(adj):
    bc = {v: 0.0 for v in adj}
    for s in adj:
        dist, sigma, order = bfs(adj, s)
        delta = {v: 0.0 for v in order}
        for w in reversed(order):
            for v in adj[w]:
                if dist.get(v) == dist[w] - 1:
                    delta[v] += sigma[v] / sigma[w] * (1 + delta[w])
            if w != s:
                bc[w] += delta[w]
    n = len(adj)
    return {v: b / ((n - 1) * (n - 2)) for v, b in bc.items()}


@pytest.fixture(scope="module", params=[1, 2])
def graph(request, spark):
    edges = random_edges(request.param)
    return edges, spark.createDataFrame(edges, "src long, dst long")


def sccs(nodes, edges):
    succ = {v: set() for v in nodes}
    for a, b in edges:
        succ[a].add(b)
    reach = {v: set() for v in nodes}
    for v in nodes:
        seen, stack = {v}, [v]
        while stack:
            for w in succ[stack.pop()]:
                if w not in seen:
                    seen.add(w)
                    stack.append(w)
        reach[v] = seen
    classes = {v: min(w for w in nodes if w in reach[v] and v in reach[w]) for v in nodes}
    closed = {
        c: all(classes[b] == c for a, b in edges if classes[a] == c) for c in set(classes.values())
    }
    return classes, closed


def period(members, edges):
    start = min(members)
    level, q = {start: 0}, deque([start])
    inner = [(a, b) for a, b in edges if a in members and b in members]
    while q:
        v = q.popleft()
        for a, b in inner:
            if a == v and b not in level:
                level[b] = level[v] + 1
                q.append(b)
    gaps = [level[a] + 1 - level[b] for a, b in inner]
    return reduce(math.gcd, [abs(x) for x in gaps], 0) or None


@pytest.mark.parametrize("seed", [3, 4])
def test_classes_and_periods(spark, seed):
    edges = random_edges(seed, n=14, m=22) + [(20, 21), (21, 22), (22, 20), (22, 23)]
    nodes = sorted({v for e in edges for v in e})
    df = spark.createDataFrame([(a, b, 1) for a, b in edges], "src long, dst long, weight long")
    verts = spark.createDataFrame([(v,) for v in nodes], "id long")
    classes, closed = sccs(nodes, edges)
    got = comp.communicating_classes(df, verts)
    assert {r["id"]: (r["class_id"], r["recurrent"]) for r in got.collect()} == {
        v: (classes[v], closed[classes[v]]) for v in nodes
    }
    periods = {r["class_id"]: r["period"] for r in comp.chain_period(df, got).collect()}
    for c in set(classes.values()):
        members = {v for v in nodes if classes[v] == c}
        assert periods.get(c) == period(members, edges), c


def test_long_chains_and_rings_take_few_rounds(spark, out_dir):
    chain = [(i, i + 1) for i in range(1, 1000)]  # from 1 to 1000
    closed = [(2000 + i, 2000 + (i + 7) % 300) for i in range(300)]  # a ring of 300
    loop = [(500, 3000), *[(3000 + i, 3001 + i) for i in range(90)], (3090, 500)]  # leaves the chain and comes back
    edges = [*chain, *closed, *loop, (4000, 4001), (4001, 4000), (4001, 1)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    found = comp.communicating_classes(df, g.vertex_set(df), RoundStore(spark, out_dir)).collect()
    nodes = {v for e in edges for v in e}
    expected = {v: min(members) for members in ([500, *range(3000, 3091)], range(2000, 2300), [4000, 4001]) for v in members}
    assert {r.id: r.class_id for r in found} == {v: expected.get(v, v) for v in nodes} and len(found) == len(nodes)
    assert {r.class_id for r in found if r.recurrent} == {1000, 2000}
    assert RoundStore(spark, out_dir).last_complete() < 60


def test_pagerank_converged_matches_dense_iteration(spark):
    rng = random.Random(7)
    n = 10
    rows = [(rng.randrange(n), rng.randrange(n), rng.randrange(1, 4)) for _ in range(25)]
    df = spark.createDataFrame(rows, "src long, dst long, weight long")
    verts = spark.createDataFrame([(i,) for i in range(n)], "id long")
    w = np.zeros((n, n))
    for a, b, c in rows:
        w[a, b] += c
    out = w.sum(axis=1)
    x = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = x[out == 0].sum()
        flow = np.zeros(n)
        for a in range(n):
            if out[a] > 0:
                flow += x[a] * w[a] / out[a]
        nxt = 0.15 / n + 0.85 * (flow + dangling / n)
        done = np.abs(nxt - x).sum() < 1e-13
        x = nxt
        if done:
            break
    got = {r["id"]: r["rank"] for r in g.pagerank_converged(df, verts, tol=1e-10).collect()}
    assert [got[i] for i in range(n)] == pytest.approx(list(x), abs=1e-8)
    assert sum(got.values()) == pytest.approx(1.0)


def test_hub_source_is_split_and_ranks_stay_exact(spark):
    # Vertex 0 owns a third of the links: its edges are spread over salted pieces.
    n = 60
    rows = [(0, i, 1) for i in range(1, n)] + [(i, (i * 7) % (n - 1) + 1, 2) for i in range(1, n)]
    rows += [(i, 0, 1) for i in range(1, n, 3)]
    df = spark.createDataFrame(rows, "src long, dst long, weight long")
    q = g.cached_by_src(g.transition_matrix(df))
    assert 0 in q.salts and q.salts[0] > 1
    q.unpersist()
    verts = spark.createDataFrame([(i,) for i in range(n)], "id long")
    w = np.zeros((n, n))
    for a, b, c in rows:
        w[a, b] += c
    p = w / w.sum(axis=1, keepdims=True)
    x = np.full(n, 1.0 / n)
    for _ in range(20):
        x = 0.15 / n + 0.85 * (x @ p)
    got = {r["id"]: r["rank"] for r in g.pagerank_normalized(df, verts, 20).collect()}
    assert [got[i] for i in range(n)] == pytest.approx(list(x), rel=1e-9)


def test_graph_without_vertices_gives_no_rows(spark):
    edges = spark.createDataFrame([], "src bigint, dst bigint, weight bigint")
    vertices = g.vertex_set(edges)
    classes = comp.communicating_classes(edges, vertices)
    assert classes.count() == 0
    assert comp.chain_period(edges, classes).count() == 0
    assert g.pagerank_normalized(edges, vertices).count() == 0
    assert g.pagerank_converged(edges, vertices).count() == 0


def test_settled_pagerank_is_not_run_again(spark, out_dir):
    edges = spark.createDataFrame([(1, 2, 1), (2, 3, 1), (3, 1, 2), (3, 4, 1)], "src bigint, dst bigint, weight bigint")
    first, again = (
        {tuple(r) for r in g.pagerank_converged(edges, g.vertex_set(edges), store=g.new_store(spark, "pr", out_dir)).collect()}
        for _ in range(2)
    )
    assert first == again and len(first) == 4
