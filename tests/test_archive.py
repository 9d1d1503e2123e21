import datetime as dt
from collections import Counter

from bazaar.functions.events import decode_events
from bazaar.functions.schemas import EVENT_FIELDS, LINE_SCHEMA
from bazaar.functions.times import hour_folder, hour_folder_start
from bazaar.plans import archive
from bazaar.plans.archive import write_lines
from bazaar.sources.archive import lines_with_batches
from bazaar.sources.tables import read_table


def test_landing_hour_batches_follow_folder_names(spark):
    files = [
        "inbox/2026-03-02/h23/node-01.jsonl",
        "inbox/2026-03-02/h09/node-00.jsonl",
        "inbox/2026-03-03/h00/node-00.jsonl",
        "inbox/2026-03-02/h23/node-00.jsonl",
        "inbox/2026-03-02/h09/node-02.jsonl",
    ]
    rows = [(i, dt.datetime(2026, 3, 2), f, "{}") for i, f in enumerate(files)]
    got = {
        r.source_file: (r.batch_index, r.start)
        for r in lines_with_batches(spark.createDataFrame(rows, LINE_SCHEMA))
        .withColumn("start", hour_folder_start(hour_folder("source_file")))
        .collect()
    }
    assert {f: b for f, (b, _) in got.items()} == {
        "inbox/2026-03-02/h09/node-00.jsonl": 0,
        "inbox/2026-03-02/h09/node-02.jsonl": 0,
        "inbox/2026-03-02/h23/node-00.jsonl": 1,
        "inbox/2026-03-02/h23/node-01.jsonl": 1,
        "inbox/2026-03-03/h00/node-00.jsonl": 2,
    }
    assert got["inbox/2026-03-03/h00/node-00.jsonl"][1] == dt.datetime(2026, 3, 3, 0, 0)
    assert got["inbox/2026-03-02/h09/node-02.jsonl"][1] == dt.datetime(2026, 3, 2, 9, 0)


def test_written_lines_decode_to_the_archived_events(spark, odd_tables, tmp_path):
    stored = read_table(spark, odd_tables, "event_archive")
    write_lines(stored, str(tmp_path / "lines"))
    decoded = decode_events(spark.read.text(str(tmp_path / "lines"))).select(*EVENT_FIELDS)
    rows = lambda frame: Counter(str(tuple(r)) for r in frame.collect())
    assert rows(decoded) == rows(stored.select(*EVENT_FIELDS))
    encoded = archive.event_encode(spark, odd_tables)
    assert rows(decode_events(encoded, keep=("batch_id",)).select("batch_id", *EVENT_FIELDS)) == rows(stored.select("batch_id", *EVENT_FIELDS))
