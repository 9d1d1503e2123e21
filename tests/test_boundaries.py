"""Values at the edge of what a rule allows: gaps, huge prices, small groups, unfinished iterations."""

from datetime import datetime, timedelta

import pytest

from bazaar.functions.events import decode_events
from bazaar.operators.growth import top_vertices_per_step

START = datetime(2026, 3, 2, 8)


def test_decoding_takes_no_text_for_a_price_or_time(spark):
    lines = ['{"price": "Infinity"}', '{"price": "NaN"}', '{"price": 2}', '{"timestamp": "2026-03-02T08:00:00Z\\n"}']
    rows = decode_events(spark.createDataFrame([(x,) for x in lines], "value string")).collect()
    assert [str(r.price) for r in rows] == ["None", "nan", "2.0", "None"]
    assert rows[3].event_time is None


def test_daily_leaders_match_a_full_ranking(spark):
    rows = [(f"u{(i * i) % 23}", f"p{(i * 7) % 31}", f"s{i % 5}", "AIME" if i % 3 else "ACHAT", i // 40) for i in range(400)]
    events = spark.createDataFrame(rows, "user_id string, product_id string, seller_id string, action_type string, day int")
    degree_of, expected = {}, {}
    for day in range(10):
        edges, typed = set(), set()
        for user, product, seller, action, at in rows:
            if at <= day:
                edges |= {(user, product, action), (seller, product, "PROPOSE")}
                typed |= {(user, "user"), (product, "product"), (seller, "seller")}
        degree_of = {v: sum(v[0] in e[:2] for e in edges) for v in typed}
        expected[day] = [(*v, degree_of[v]) for v in sorted(typed, key=lambda v: (-degree_of[v], v))[:4]]
    found = {}
    for r in top_vertices_per_step(events, "day", 4).orderBy("step", "rank").collect():
        found.setdefault(r.step, []).append((r.id, r.type, r.degree))
    assert found == expected
