import datetime as dt
import math
from collections import defaultdict
from decimal import Decimal

import pytest

from bazaar.plans import lines as L
from tests import brute as R

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def odd_events(spark, odd_tables):
    rows = spark.read.parquet(f"{odd_tables}/event_lines.parquet").select("value").collect()
    return [R.decode(r.value) for r in rows]


def _exact(total, price):
    if price is None or math.isnan(price) or math.isinf(price):
        return total
    return (total or Decimal(0)) + Decimal(repr(price)).quantize(Decimal("0.000001"))


def _windows(events, key, size, slide):
    groups = defaultdict(lambda: [0, None])
    for e in events:
        t = e["event_time"]
        if t is None:
            continue
        us = (t - EPOCH) // dt.timedelta(microseconds=1)
        last = us // (slide * 10**6) * slide * 10**6
        for j in range(size // slide):
            start = last - j * slide * 10**6
            g = groups[(start, key(e))]
            g[0] += 1
            g[1] = _exact(g[1], e["price"])
    return {k: (n, None if s is None else float(s)) for k, (n, s) in groups.items()}


def _got(df, key):
    out = {}
    for r in df.collect():
        start = (r.window_start.replace(tzinfo=dt.timezone.utc) - EPOCH) // dt.timedelta(microseconds=1)
        out[(start, key(r))] = (r.nb_actions, r.total_price)
    return out


def test_sliding_window_stats(spark, odd_tables, odd_events):
    want = _windows(odd_events, lambda e: e["action_type"], 30, 10)
    assert _got(L.window_stats(spark, odd_tables), lambda r: r.action_type) == want
    timed = sum(1 for e in odd_events if e["event_time"] is not None)
    assert sum(n for n, _ in want.values()) == 3 * timed


def test_window_stats_by_city_and_category(spark, odd_tables, odd_events):
    want = _windows(odd_events, lambda e: e["user_city"], 30, 10)
    assert _got(L.window_stats_by_city(spark, odd_tables), lambda r: r.user_city) == want
    want = _windows(odd_events, lambda e: (e["product_cat"], e["action_type"]), 30, 10)
    assert _got(L.window_stats_by_category(spark, odd_tables), lambda r: (r.product_cat, r.action_type)) == want


def test_minute_stats(spark, odd_tables, odd_events):
    want = _windows(odd_events, lambda e: e["action_type"], 60, 60)
    assert _got(L.minute_stats(spark, odd_tables), lambda r: r.action_type) == want


def test_hourly_stats_users(spark, odd_tables, odd_events):
    users = defaultdict(set)
    for e in odd_events:
        if e["event_time"] is not None and e["user_id"] is not None:
            hour = e["event_time"].replace(minute=0, second=0, microsecond=0)
            users[(hour, e["action_type"])].add(e["user_id"])
    got = {
        (r.window_start.replace(tzinfo=dt.timezone.utc), r.action_type): r.nb_users
        for r in L.hourly_stats(spark, odd_tables).collect()
    }
    for key, n in got.items():
        assert n == len(users.get(key, ()))


def test_approx_window_users_within_bounds(spark, odd_tables, odd_events):
    exact = defaultdict(set)
    for e in odd_events:
        t = e["event_time"]
        if t is None:
            continue
        us = (t - EPOCH) // dt.timedelta(microseconds=1)
        last = us // 10**7 * 10**7
        for j in range(3):
            s = exact[(last - j * 10**7, e["action_type"])]
            if e["user_id"] is not None:
                s.add(e["user_id"])
    rows = L.approx_window_users(spark, odd_tables).collect()
    off = 0
    for r in rows:
        start = (r.window_start.replace(tzinfo=dt.timezone.utc) - EPOCH) // dt.timedelta(microseconds=1)
        n = len(exact[(start, r.action_type)])
        if n == 0:
            assert r.approx_users == 0
            continue
        assert abs(r.approx_users - n) <= 0.15 * n
        off += abs(r.approx_users - n) > 0.05 * n
    assert off <= 0.01 * len(rows)
