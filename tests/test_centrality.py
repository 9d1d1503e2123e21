import random

import numpy as np
import pytest
from bazaar.plans import lines as L
from tests import brute as R


@pytest.fixture(scope="module")
def small_graph(spark, small_tables):
    rows = spark.read.parquet(f"{small_tables}/event_lines.parquet").select("value").collect()
    return R.graph([R.decode(r.value) for r in rows])


def test_pagerank_solves_the_linear_system(spark, small_tables, small_graph):
    edges, vertices = small_graph
    ids = sorted({v for v, _ in vertices})
    index = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    out = np.zeros(n)
    for (s, _d, _t) in edges:
        out[index[s]] += 1
    m = np.zeros((n, n))
    for (s, d, _t) in edges:
        m[index[d], index[s]] += 1.0 / out[index[s]]
    dangling = np.array([1.0 if out[i] == 0 else 0.0 for i in range(n)])
    # r = 0.15/N + 0.85 (M r + (dangling . r)/N)  <=>  (I - 0.85 M - 0.85/N 1 dangling^T) r = 0.15/N 1
    a = np.eye(n) - 0.85 * m - 0.85 / n * np.outer(np.ones(n), dangling)
    r = np.linalg.solve(a, np.full(n, 0.15 / n))
    got = {row.id: row.pagerank for row in L.vertex_pagerank(spark, small_tables).collect()}
    assert set(got) == set(ids)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v in ids:
        assert abs(got[v] - r[index[v]]) < 1e-12 + 1e-9 * r[index[v]]


def test_components_match_union_find(spark, small_tables, small_graph):
    edges, vertices = small_graph
    parent = {v: v for v, _ in vertices}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for (s, d, _t) in edges:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = {}
    for v in parent:
        members.setdefault(find(v), set()).add(v)
    smallest = {root: min(m) for root, m in members.items()}
    got = {(r.id, r.type): (r.component, r.component_size) for r in L.graph_components(spark, small_tables).collect()}
    want = {(v, t): (smallest[find(v)], len(members[find(v)])) for v, t in vertices}
    assert got == want


def _neighbours(edges):
    found = {}
    for a, b, *_ in edges:
        if a != b:
            found.setdefault(a, set()).add(b)
            found.setdefault(b, set()).add(a)
    return found


def _peeled(neighbours):
    """Core numbers by taking away the vertex with the fewest neighbours left."""
    left, core, k = {v: set(n) for v, n in neighbours.items()}, {}, 0
    while left:
        v = min(left, key=lambda x: len(left[x]))
        k = max(k, len(left[v]))
        core[v] = k
        for other in left.pop(v):
            left[other].discard(v)
    return core


def test_core_numbers_equal_peeling(spark, small_tables, small_graph):
    edges, vertices = small_graph
    core = _peeled(_neighbours(edges))
    got = {(r.id, r.type): r.core_number for r in L.graph_core_numbers(spark, small_tables).collect()}
    assert got == {(v, t): core.get(v, 0) for v, t in vertices}
    assert max(got.values()) > 1


def test_hops_equal_a_plain_search(spark, small_tables, small_graph):
    edges, vertices = small_graph
    neighbours = _neighbours(edges)
    seller = min(v for v, t in vertices if t == "seller")
    hops, queue = {seller: 0}, [seller]
    for v in queue:
        for other in neighbours.get(v, ()):
            if other not in hops:
                hops[other] = hops[v] + 1
                queue.append(other)
    got = {(r.id, r.type): r.hops for r in L.seller_hops(spark, small_tables, seller).collect()}
    assert got == {(v, t): hops.get(v) for v, t in vertices}
    assert L.seller_hops(spark, small_tables, "nobody").where("hops is not null").count() == 0
