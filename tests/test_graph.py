from collections import Counter, defaultdict

import pytest

from bazaar.plans import lines as L
from tests import brute as R


@pytest.fixture(scope="module")
def odd_events(spark, odd_tables):
    rows = spark.read.parquet(f"{odd_tables}/event_lines.parquet").select("value").collect()
    return [R.decode(r.value) for r in rows]


@pytest.fixture(scope="module")
def odd_graph(odd_events):
    edges, vertices = R.graph(odd_events)
    return edges, vertices, R.degrees(edges, vertices)


def test_edges(spark, odd_tables, odd_graph):
    edges, _, _ = odd_graph
    got = {(r.src, r.dst, r.type): r.weight for r in L.graph_edges(spark, odd_tables).collect()}
    assert got == dict(edges)


def test_vertices_and_degrees(spark, odd_tables, odd_graph):
    _, vertices, deg = odd_graph
    got = {(r.id, r.type): (r.in_degree, r.out_degree, r.degree) for r in L.graph_degrees(spark, odd_tables).collect()}
    assert set(got) == vertices
    assert got == deg
    ins = {r.id: r.in_degree for r in L.graph_in_degrees(spark, odd_tables).collect()}
    outs = {r.id: r.out_degree for r in L.graph_out_degrees(spark, odd_tables).collect()}
    edges = odd_graph[0]
    assert sum(ins.values()) == sum(outs.values()) == len(edges)


def test_top_vertices_and_subgraph(spark, odd_tables, odd_graph):
    edges, _, deg = odd_graph
    want = R.top(deg, 80)
    got = L.top_vertices(spark, odd_tables).orderBy("rank").collect()
    assert [(r.id, r.type, r.degree, r.rank) for r in got] == [
        (k[0], k[1], v[2], i + 1) for i, (k, v) in enumerate(want)
    ]
    ids = {k[0] for k, _ in want}
    sub = {(s, d, t): w for (s, d, t), w in edges.items() if s in ids and d in ids}
    got_sub = {(r.src, r.dst, r.type): r.weight for r in L.top_subgraph(spark, odd_tables).collect()}
    assert got_sub == sub
    by_id = {k[0]: v[2] for k, v in deg.items()}
    for r in L.top_triplets(spark, odd_tables).collect():
        assert (r.src_degree, r.dst_degree) == (by_id[r.src], by_id[r.dst])


def test_rank_within_type(spark, odd_tables, odd_graph):
    _, _, deg = odd_graph
    per_type = defaultdict(list)
    for (vid, vt), v in deg.items():
        per_type[vt].append((-v[2], vid))
    want = set()
    for vt, items in per_type.items():
        for i, (_, vid) in enumerate(sorted(items)[:10]):
            want.add((vid, vt, i + 1, len(items)))
    got = {(r.id, r.type, r.type_rank, r.type_size) for r in L.rank_within_type(spark, odd_tables).collect()}
    assert got == want


def test_summary_histogram_and_types(spark, odd_tables, odd_graph):
    edges, vertices, deg = odd_graph
    s = L.graph_summary(spark, odd_tables).first()
    kinds = Counter(t for _, t in vertices)
    assert (s.nb_users, s.nb_sellers, s.nb_products, s.nb_vertices, s.nb_edges, s.total_weight) == (
        kinds["user"], kinds["seller"], kinds["product"], len(vertices), len(edges), sum(edges.values())
    )
    hist = Counter((vt, v[2]) for (_, vt), v in deg.items())
    got = {(r.type, r.degree): r.nb_vertices for r in L.degree_histogram(spark, odd_tables).collect()}
    assert got == dict(hist)
    by_type = defaultdict(lambda: [0, 0])
    for (_, _, t), w in edges.items():
        by_type[t][0] += 1
        by_type[t][1] += w
    got = {r.type: [r.nb_edges, r.total_weight] for r in L.edges_by_type(spark, odd_tables).collect()}
    assert got == dict(by_type)


def test_shared_roles_and_heaviest(spark, odd_tables, odd_graph):
    edges, vertices, deg = odd_graph
    roles = defaultdict(set)
    for vid, vt in vertices:
        roles[vid].add(vt)
    want = {vid: (sorted(ts), deg[(vid, next(iter(ts)))][2]) for vid, ts in roles.items() if len(ts) > 1}
    got = {r.id: (list(r.types), r.degree) for r in L.shared_id_roles(spark, odd_tables).collect()}
    assert got == want
    per_type = defaultdict(list)
    for (s, d, t), w in edges.items():
        per_type[t].append((-w, s, d))
    want = {(t, i + 1): (s, d, -nw) for t, items in per_type.items() for i, (nw, s, d) in enumerate(sorted(items)[:20])}
    got = {(r.type, r.rank): (r.src, r.dst, r.weight) for r in L.heaviest_edges(spark, odd_tables).collect()}
    assert got == want


def test_excluded_events_law(spark, odd_tables, odd_graph, odd_events):
    edges, _, _ = odd_graph
    r = L.graph_excluded_events(spark, odd_tables).first()
    assert r.nb_events == len(odd_events)
    assert r.nb_kept_edges == sum(edges.values())
    assert r.nb_kept_edges + r.nb_dropped_edges == 2 * r.nb_events


def test_product_seller_counts(spark, odd_tables, odd_graph):
    edges, _, _ = odd_graph
    offers = defaultdict(list)
    for (s, d, t), w in edges.items():
        if t == "PROPOSE":
            offers[d].append((-w, s))
    want = {p: (len(v), -sum(x for x, _ in v), sorted(v)[0][1]) for p, v in offers.items()}
    got = {r.product_id: (r.nb_sellers, r.nb_offers, r.top_seller) for r in L.product_seller_counts(spark, odd_tables).collect()}
    assert got == want


def test_daily_growth_matches_rebuilds(spark, small_tables):
    lines = spark.read.parquet(f"{small_tables}/event_lines.parquet").select("landed_at", "value").collect()
    days = sorted({r.landed_at.date() for r in lines})
    got = {r.day: (r.nb_vertices, r.nb_edges, r.total_weight) for r in L.daily_graph_growth(spark, small_tables).collect()}
    tops = L.daily_top_vertices(spark, small_tables).collect()
    for day in days:
        events = [R.decode(r.value) for r in lines if r.landed_at.date() <= day]
        edges, vertices = R.graph(events)
        assert got[day] == (len(vertices), len(edges), sum(edges.values()))
        want = [(k[0], k[1], v[2]) for k, v in R.top(R.degrees(edges, vertices), 10)]
        have = [(r.id, r.type, r.degree) for r in sorted((t for t in tops if t.day == day), key=lambda t: t.rank)]
        assert have == want
