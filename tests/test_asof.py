import datetime as dt
import random

from bazaar.functions.events import decode_events
from bazaar.operators.asof import last_before
from bazaar.plans import lines as L
from bazaar.sources.tables import read_lines, read_table

ROW, VALUE = "id long, k string, t timestamp, value double", "k string, t timestamp, value double"


def _plain(rows, values):
    out = []
    for row in rows:
        earlier = [(t, -v) for k, t, v in values if k == row[1] and t < row[2]]
        at, value = max(earlier, default=(None, None))
        out.append((*row, at, None if value is None else -value))
    return sorted(out, key=str)


def test_last_value_before_each_row_with_ties_and_long_gaps(spark):
    rng = random.Random(2)
    time = lambda: dt.datetime(2026, 1, 1) + dt.timedelta(minutes=20 * rng.randrange(60), seconds=rng.randrange(2))
    values = [(rng.choice("abc"), time(), float(rng.randrange(5))) for _ in range(80)] + [("late", dt.datetime(2027, 1, 1), 1.0)]
    rows = [(i, rng.choice(["a", "b", "c", "late", "none"]), time(), 9.0) for i in range(120)]
    got = last_before(spark.createDataFrame(rows, ROW), spark.createDataFrame(values, VALUE), "k", "t").collect()
    assert sorted(map(tuple, got), key=str) == _plain(rows, values)
    assert last_before(spark.createDataFrame(rows, ROW), spark.createDataFrame([], VALUE), "k", "t").where("previous_at is null").count() == 120


def test_purchases_against_the_last_price_of_lines_and_archive(spark, odd_tables):
    decoded = decode_events(read_lines(spark, odd_tables), keep=("line_id",)).collect()
    events = decoded + read_table(spark, odd_tables, "event_archive").collect()
    known = {}
    for e in events:
        if e.product_id is not None and e.event_time is not None and e.price is not None and e.price == e.price:
            known.setdefault(e.product_id, []).append((e.event_time, -e.price))
    want = []
    for e in decoded:
        if e.action_type == "ACHAT" and e.product_id is not None and e.event_time is not None:
            at, price = max((p for p in known.get(e.product_id, ()) if p[0] < e.event_time), default=(None, None))
            change = None if price is None or e.price is None or e.price != e.price else e.price + price
            want.append(str((e.line_id, e.product_id, e.event_time, e.price, at, None if price is None else -price, change)))
    got = L.purchase_price_change(spark, odd_tables).collect()
    assert sorted(str(tuple(r)) for r in got) == sorted(want)
    assert any(r.price_change for r in got)
