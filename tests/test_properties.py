"""Laws of the graph and window operators on generated events."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bazaar.functions.events import decode_events, encode_events
from bazaar.functions.schemas import ARCHIVE_SCHEMA, EVENT_FIELDS
from bazaar.operators import graph as G

BASE = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)

# made-up events: small id pools so that edges repeat, NULLs and odd codes included
events = st.lists(
    st.fixed_dictionaries(
        {
            "user_id": st.sampled_from(["usr_1", "usr_2", "usr_3", "sel_1", None]),
            "seller_id": st.sampled_from(["sel_1", "sel_2", None]),
            "product_id": st.sampled_from(["prod_1", "prod_2", "prod_3", None]),
            "action_type": st.sampled_from(["AIME", "VOUT", "ACHAT", "aime", None]),
            "price": st.one_of(st.none(), st.just(math.nan), st.floats(-1e6, 1e6, allow_nan=False)),
            "seconds": st.one_of(st.none(), st.integers(0, 600)),
            "user_city": st.sampled_from(["Nîmes", "Lyon", None, 'a "quoted" \\ city']),
        }
    ),
    min_size=1,
    max_size=25,
)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _frame(spark, rows):
    data = []
    for r in rows:
        t = None if r["seconds"] is None else BASE + dt.timedelta(seconds=r["seconds"])
        text = None if t is None else t.strftime("%Y-%m-%dT%H:%M:%SZ")
        data.append(
            (text, r["user_id"], r["user_city"], r["product_id"], None, r["seller_id"], r["action_type"], r["price"], t, 0)
        )
    return spark.createDataFrame(data, ARCHIVE_SCHEMA)


def _edges(graph):
    return {(r.src, r.dst, r.type): r.weight for r in graph.edges.collect()}


@SETTINGS
@given(rows=events)
def test_weights_and_degree_sums(spark, rows):
    g = G.build_graph(_frame(spark, rows))
    edges = _edges(g)
    kept = sum((r["user_id"] is not None and r["product_id"] is not None) + (r["seller_id"] is not None and r["product_id"] is not None) for r in rows)
    assert sum(edges.values()) == kept
    deg = g.degrees().collect()
    per_id = {(r.id): (r.in_degree, r.out_degree) for r in deg}
    assert sum(i for i, _ in per_id.values()) == sum(o for _, o in per_id.values()) == len(edges)


@SETTINGS
@given(rows=events, pick=st.integers(0, 24))
def test_repeating_an_event_changes_weights_not_degrees(spark, rows, pick):
    again = rows + [rows[pick % len(rows)]]
    a, b = G.build_graph(_frame(spark, rows)), G.build_graph(_frame(spark, again))
    assert sorted(a.degrees().collect()) == sorted(b.degrees().collect())
    assert sum(_edges(b).values()) - sum(_edges(a).values()) in (0, 1, 2)


@SETTINGS
@given(rows=events, cut=st.integers(0, 25))
def test_merging_a_split_equals_one_batch(spark, rows, cut):
    first, second = rows[:cut], rows[cut:]
    whole = G.build_graph(_frame(spark, rows))
    parts = [G.build_graph(_frame(spark, part)) for part in (first, second) if part]
    merged = parts[0] if len(parts) == 1 else G.merge_graphs(parts[0], parts[1])
    assert _edges(merged) == _edges(whole)
    assert sorted(merged.degrees().collect()) == sorted(whole.degrees().collect())


@SETTINGS
@given(rows=events)
def test_decoding_undoes_encoding(spark, rows):
    frame = _frame(spark, rows).withColumn("k", F.monotonically_increasing_id())
    back = decode_events(encode_events(frame, keep=("k",)), keep=("k",))
    want = {r.k: tuple(r[f] for f in EVENT_FIELDS) + (r.event_time,) for r in frame.collect()}
    got = {r.k: tuple(r[f] for f in EVENT_FIELDS) + (r.event_time,) for r in back.collect()}

    def same(a, b):
        return all((x is None and y is None) or x == y or (isinstance(x, float) and math.isnan(x) and math.isnan(y)) for x, y in zip(a, b))

    assert want.keys() == got.keys()
    assert all(same(want[k], got[k]) for k in want)
