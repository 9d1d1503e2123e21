import datetime as dt
import math
from collections import Counter, defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F
from bazaar.plans import lines
from tests import brute

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module")
def odd_rows(spark, odd_tables):
    rows = spark.read.parquet(f"{odd_tables}/event_lines.parquet").withColumn("day", F.to_date("landed_at")).collect()
    return [(r.day, brute.decode(r.value)) for r in rows]


def test_seller_days(spark, odd_tables, odd_rows):
    first, days, value = {}, set(), defaultdict(list)
    for day, e in odd_rows:
        seller, product, price = e["seller_id"], e["product_id"], e["price"]
        if seller is None or day is None:
            continue
        days.add((seller, day))
        if product is not None:
            first[seller, product] = min(day, first.get((seller, product), day))
        if e["action_type"] == "ACHAT" and price is not None and not math.isnan(price):
            value[seller, day].append(price)
    new = Counter((seller, day) for (seller, _), day in first.items())
    got = {(r.seller_id, r.day): (r.new_products, r.purchase_value) for r in lines.seller_daily_offers(spark, odd_tables).collect() if r.day}
    assert got.keys() == days
    for key, (products, total) in got.items():
        assert products == new[key]
        assert total == (pytest.approx(math.fsum(value[key])) if key in value else None)


def test_price_drift(spark, odd_tables, odd_rows):
    prices = defaultdict(list)
    for _, e in odd_rows:
        if e["product_cat"] is not None and e["event_time"] is not None and e["price"] is not None and not math.isnan(e["price"]):
            prices[e["product_cat"], e["event_time"].date()].append(e["price"])
    got = {(r.product_cat, r.day): r for r in lines.category_price_drift(spark, odd_tables).collect()}
    assert got.keys() == prices.keys()
    for (cat, day), row in got.items():
        before = median(prices[cat, day - DAY]) if (cat, day - DAY) in got else None
        assert (row.nb_prices, row.median_price) == (len(prices[cat, day]), pytest.approx(median(prices[cat, day])))
        assert row.previous_median == (None if before is None else pytest.approx(before))
        assert row.drift == (pytest.approx(row.median_price / before) if before else None)


def test_retention(spark, small_tables):
    rows = lines.user_retention(spark, small_tables).collect()
    both = [spark.read.parquet(f"{small_tables}/event_archive.parquet"), lines.events_of_lines(spark, small_tables)]
    active = defaultdict(set)
    for events in both:
        for r in events.where("user_id is not null and event_time is not null").select("user_id", F.to_date("event_time").alias("d")).collect():
            active[r.user_id].add(r.d)
    want = Counter((min(days), (d - min(days)).days) for days in active.values() for d in days)
    assert {(r.first_day, r.day_number): r.active_users for r in rows} == want
    assert all(r.cohort_size == want[r.first_day, 0] and r.retention == r.active_users / r.cohort_size for r in rows)
