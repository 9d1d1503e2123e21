import datetime as dt
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from bazaar.functions.events import decode_events, encode_events
from bazaar.functions.schemas import EVENT_FIELDS, LINE_SCHEMA
from bazaar.plans import lines as L
from tests import brute as R


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


def _compare_decoding(spark, tables):
    raw = spark.read.parquet(f"{tables}/event_lines.parquet").select("line_id", "value").collect()
    expected = {r.line_id: R.decode(r.value) for r in raw}
    got = L.event_decode(spark, tables).collect()
    assert len(got) == len(raw)
    bad = []
    for row in got:
        want = expected[row.line_id]
        for f in EVENT_FIELDS:
            if not _same(row[f], want[f]):
                bad.append((row.line_id, f, row[f], want[f]))
        t = row.event_time
        w = want["event_time"]
        if (t is None) != (w is None) or (t is not None and t.replace(tzinfo=dt.timezone.utc) != w):
            bad.append((row.line_id, "event_time", t, w))
    assert not bad, bad[:10]


def test_decoding_matches_plain_json_reading(spark, small_tables):
    _compare_decoding(spark, small_tables)


def test_decoding_odd_tables(spark, odd_tables):
    _compare_decoding(spark, odd_tables)


# made-up lines covering every malformed shape the decoder must survive
ODD_LINES = [
    "not json",
    '{"timestamp":"2026-03-02T16:23:00Z","user_id":"usr_1","se',
    '[{"user_id": "usr_1"}]',
    "",
    "null",
    "{}",
    "{'timestamp':'2026-03-02T10:27:26Z','user_id':'usr_1','price':7.52}",
    '{"user_id": 7, "price": "12.50"}',
    '{"price": NaN, "action_type": " VOUT"}',
    '{"price": "NaN", "timestamp": "2026-03-02T04:39:39+02:00"}',
    '{"price": 3, "timestamp": "2026-03-02 08:37:37"}',
    '{"timestamp": "nope", "price": -4.5}',
    '{"timestamp": "2026-02-30T00:00:00Z"}',
    '{"timestamp": "2026-03-02", "user_id": "usr_1 "}',
    '  {"user_city": "N\\u00eemes", "app": "ios"}  \r',
]


def test_malformed_lines(spark):
    rows = [(i, None, "inbox/2026-03-02/h00/node-00.jsonl", v) for i, v in enumerate(ODD_LINES)]
    lines = spark.createDataFrame(rows, LINE_SCHEMA)
    got = {r.line_id: r for r in decode_events(lines, keep=("line_id",)).collect()}
    assert len(got) == len(ODD_LINES)
    for i in range(6):
        assert all(getattr(got[i], f) is None for f in EVENT_FIELDS), i
    assert got[6].user_id == "usr_1" and got[6].price == 7.52
    assert got[7].user_id == "7" and got[7].price is None
    assert math.isnan(got[8].price) and got[8].action_type == " VOUT"
    assert math.isnan(got[9].price) and got[9].event_time.hour == 2
    assert got[10].price == 3.0 and got[10].event_time.hour == 8
    assert got[11].event_time is None and got[11].timestamp == "nope"
    assert got[12].event_time is None
    assert got[13].event_time is None and got[13].user_id == "usr_1 "
    assert got[14].user_city == "Nîmes"


def test_encode_then_decode_round_trips(spark, odd_tables):
    archive = spark.read.parquet(f"{odd_tables}/event_archive.parquet")
    keyed = archive.withColumn("k", F.monotonically_increasing_id())
    encoded = encode_events(keyed, keep=("k",))
    back = decode_events(encoded, keep=("k",))
    a = keyed.select("k", *EVENT_FIELDS).toPandas().set_index("k").sort_index()
    b = back.select("k", *EVENT_FIELDS).toPandas().set_index("k").sort_index()
    pd.testing.assert_frame_equal(a, b)
