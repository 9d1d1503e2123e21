import math
from collections import Counter, defaultdict

import pytest

from bazaar.plans import lines as L
from tests import brute as R


@pytest.fixture(scope="module")
def odd_rows(spark, odd_tables):
    rows = spark.read.parquet(f"{odd_tables}/event_lines.parquet").collect()
    return [(r, R.decode(r.value)) for r in rows]


def test_quality_reports(spark, odd_tables, odd_rows):
    all_null = {r.line_id for r, e in odd_rows if all(e[f] is None for f in R.TEXT_FIELDS + ["price"])}
    assert {r.line_id for r in L.unparsable_lines(spark, odd_tables).collect()} == all_null
    bad_time = {r.line_id for r, e in odd_rows if e["timestamp"] is not None and e["event_time"] is None}
    assert {r.line_id for r in L.bad_event_times(spark, odd_tables).collect()} == bad_time
    want = {}
    for r, e in odd_rows:
        if r.line_id in all_null:
            continue
        p = e["price"]
        problem = "missing" if p is None else "nan" if math.isnan(p) else "negative" if p < 0 else None
        if problem:
            want[r.line_id] = problem
    assert {r.line_id: r.problem for r in L.invalid_prices(spark, odd_tables).collect()} == want


def test_duplicate_lines(spark, odd_tables, odd_rows):
    copies = defaultdict(list)
    for r, _ in odd_rows:
        copies[r.value].append((r.landed_at, r.line_id))
    want = {v: (len(c), min(c)[1]) for v, c in copies.items() if len(c) > 1}
    got = {r.value: (r.copies, r.first_line_id) for r in L.duplicate_lines(spark, odd_tables).collect()}
    assert got == want


def test_category_spread(spark, odd_tables, odd_rows):
    cats = defaultdict(Counter)
    for _, e in odd_rows:
        if e["product_id"] is not None and e["product_cat"] is not None:
            cats[e["product_id"]][e["product_cat"]] += 1
    want = {}
    for p, c in cats.items():
        if len(c) > 1:
            main = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[0]
            want[p] = (sorted(c), main[0], main[1] / sum(c.values()))
    got = {
        r.product_id: (list(r.categories), r.main_category, r.main_share)
        for r in L.product_category_spread(spark, odd_tables).collect()
    }
    assert got.keys() == want.keys()
    for p, (cs, main, share) in want.items():
        assert got[p][0] == cs and got[p][1] == main and math.isclose(got[p][2], share)


def test_profiles(spark, odd_tables, odd_rows):
    events = [e for _, e in odd_rows]
    users = defaultdict(lambda: Counter())
    prods = defaultdict(set)
    for e in events:
        if e["user_id"] is None:
            continue
        users[e["user_id"]]["n"] += 1
        users[e["user_id"]][e["action_type"]] += 1
        if e["product_id"] is not None:
            prods[e["user_id"]].add(e["product_id"])
    got = {r.user_id: r for r in L.user_activity_profile(spark, odd_tables).collect()}
    assert got.keys() == users.keys()
    for u, c in users.items():
        r = got[u]
        assert (r.nb_events, r.nb_aime, r.nb_vout, r.nb_achat, r.nb_products) == (
            c["n"], c["AIME"], c["VOUT"], c["ACHAT"], len(prods[u])
        )
    funnel = defaultdict(lambda: defaultdict(lambda: {"like": [], "buy": [], "want": False}))
    for e in events:
        if e["product_id"] is None or e["user_id"] is None:
            continue
        f = funnel[e["product_id"]][e["user_id"]]
        if e["action_type"] == "AIME":
            f["like"].append(e["event_time"])
        elif e["action_type"] == "ACHAT":
            f["buy"].append(e["event_time"])
        elif e["action_type"] == "VOUT":
            f["want"] = True
    got = {r.product_id: r for r in L.purchase_funnel(spark, odd_tables).collect()}
    for p, per_user in funnel.items():
        likes = sum(1 for f in per_user.values() if f["like"])
        buys = sum(1 for f in per_user.values() if f["buy"])
        wants = sum(1 for f in per_user.values() if f["want"])
        after = sum(
            1
            for f in per_user.values()
            if any(a is not None and b is not None and a < b for a in f["like"] for b in f["buy"])
        )
        r = got[p]
        assert (r.nb_likers, r.nb_wanters, r.nb_buyers, r.nb_like_then_buy) == (likes, wants, buys, after)


def test_cube_subtotals(spark, odd_tables):
    rows = L.city_category_cube(spark, odd_tables).collect()
    total = [r for r in rows if not r.by_city and not r.by_category]
    assert len(total) == 1
    both = [r for r in rows if r.by_city and r.by_category]
    assert sum(r.nb_events for r in both) == total[0].nb_events
    by_city = defaultdict(int)
    for r in both:
        by_city[r.user_city] += r.nb_events
    assert {r.user_city: r.nb_events for r in rows if r.by_city and not r.by_category} == dict(by_city)


def test_heavy_products_and_quantiles(spark, odd_tables, odd_rows):
    counts = Counter(e["product_id"] for _, e in odd_rows if e["product_id"] is not None)
    n = sum(counts.values())
    got = {r.product_id: r.est_events for r in L.approx_heavy_products(spark, odd_tables).collect()}
    for p, c in counts.items():
        if c >= 0.01 * n:
            assert p in got
    for p, est in got.items():
        assert counts[p] >= 0.005 * n and abs(est - counts[p]) <= 0.001 * n
    prices = defaultdict(list)
    for _, e in odd_rows:
        if e["product_cat"] is not None and e["price"] is not None and not math.isnan(e["price"]):
            prices[e["product_cat"]].append(e["price"])
    for r in L.approx_price_quantiles(spark, odd_tables).collect():
        values = prices[r.product_cat]
        assert r.nb_prices == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert sum(x < v for x in values) <= (q + 0.01) * len(values)
            assert sum(x <= v for x in values) >= (q - 0.01) * len(values)


def test_landing_lag_percentiles(spark, odd_tables, odd_rows):
    per_hour = defaultdict(list)
    for r, e in odd_rows:
        hour = r.landed_at.replace(minute=0, second=0, microsecond=0)
        per_hour[hour].append(None if e["event_time"] is None else (r.landed_at.replace(tzinfo=e["event_time"].tzinfo) - e["event_time"]).total_seconds())
    got = {r.landing_hour: r for r in L.landing_lag_stats(spark, odd_tables).collect()}
    assert got.keys() == per_hour.keys()
    for hour, lags in per_hour.items():
        timed = sorted(x for x in lags if x is not None)
        r = got[hour]
        assert (r.nb_lines, r.nb_timed) == (len(lags), len(timed))
        if timed:
            for p, v in ((50, r.lag_p50), (99, r.lag_p99)):
                want = timed[max(1, -(-p * len(timed) // 100)) - 1]
                assert math.isclose(v, want, abs_tol=1e-6)
            assert math.isclose(r.max_lag, timed[-1], abs_tol=1e-6)
            assert r.nb_future == sum(x < 0 for x in timed)
        else:
            assert r.lag_p50 is None
