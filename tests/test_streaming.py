"""Streaming jobs on small hand-built landing folders, one file per micro-batch."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import types as T
from bazaar.functions.schemas import LINE_SCHEMA
from bazaar.streaming.lateness import LatenessAudit

DRAIN = {"availableNow": True}

# made-up marketplace events (the six golden events of the graph fixture)
GOLDEN = [
    '{"timestamp":"2026-01-01T00:00:05Z","user_id":"usr_0001","user_city":"Paris","product_id":"prod_0001","product_cat":"Mode","seller_id":"sel_0001","action_type":"AIME","price":10.0}',
    '{"timestamp":"2026-01-01T00:00:09Z","user_id":"usr_0001","user_city":"Lyon","product_id":"prod_0001","product_cat":"Mode","seller_id":"sel_0001","action_type":"AIME","price":20.0}',
    '{"timestamp":"2026-01-01T00:00:10Z","user_id":"usr_0001","user_city":"Paris","product_id":"prod_0001","product_cat":"Jeux","seller_id":"sel_0002","action_type":"ACHAT","price":30.5}',
    '{"timestamp":"2026-01-01T00:00:15Z","user_id":"usr_0002","user_city":"Lille","product_id":"prod_0001","product_cat":"Mode","seller_id":"sel_0001","action_type":"VOUT","price":40.0}',
    '{"timestamp":"2026-01-01T00:00:29Z","user_id":"usr_0002","user_city":"Lille","product_id":"prod_0002","product_cat":"Véhicules","seller_id":"sel_0001","action_type":"AIME","price":500.25}',
    '{"timestamp":"2026-01-01T00:00:30Z","user_id":"usr_0003","user_city":"Nantes","product_id":"prod_0002","product_cat":"Véhicules","seller_id":"sel_0001","action_type":"AIME","price":600.0}',
]


def _at(seconds, action="AIME", user="usr_1"):
    """A made-up event line at ``seconds`` after 2026-01-01 00:00 UTC."""
    t = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=seconds)
    return '{"timestamp":"%s","user_id":"%s","product_id":"prod_1","seller_id":"sel_1","action_type":"%s","price":1.0}' % (
        t.strftime("%Y-%m-%dT%H:%M:%SZ"), user, action,
    )


LATE_BATCHES = [[5], [60], [6], [7, 35, 55]]


def _text_inbox(tmp_path):
    """Three landing folders of JSON text files, with a line that is no event and one of two lines."""
    for hour, chunk in enumerate((GOLDEN[:2], ["no event", *GOLDEN[2:5]], ["\r".join(["{}", GOLDEN[5]])])):
        folder = tmp_path / "text" / f"h{hour:02d}"
        folder.mkdir(parents=True)
        file = folder / "node-00.jsonl"
        file.write_text("\n".join(chunk) + "\n", encoding="utf-8", newline="")
        os.utime(file, (1_700_000_000 + hour, 1_700_000_000 + hour))
    return str(tmp_path / "text")


def test_lateness_audit_reads_a_batch_once(spark, tmp_path):
    lines = spark.createDataFrame([(1, None, "inbox/2026-01-01/h00/node-00.jsonl", _at(5))], LINE_SCHEMA)
    audit = LatenessAudit(spark, str(tmp_path / "audit"))
    audit(lines, 0)
    spark.sparkContext.setJobGroup("one-audit", "one batch")
    try:
        audit(lines, 1)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    # one job writes the refused lines and counts all, one writes the counts
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("one-audit")) == 2
    assert [r.nb_rows for r in audit.batch_drops().collect()] == [1, 1]
