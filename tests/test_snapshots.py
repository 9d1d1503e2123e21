import json
import os

from pyspark.sql import functions as F

from bazaar.functions.events import decode_events
from bazaar.functions.schemas import LINE_SCHEMA
from bazaar.operators import graph as G
from bazaar.sources import exports
from bazaar.sources.archive import append_history, read_history
from bazaar.sources.snapshots import SnapshotStore, read_snapshot, write_snapshot

# made-up event lines: one with an unknown action code and one without a seller
LINES = [
    '{"timestamp":"2026-01-01T00:00:05Z","user_id":"usr_1","product_id":"prod_1","seller_id":"sel_1","action_type":"AIME","price":1.5}',
    '{"timestamp":"2026-01-01T00:00:06Z","user_id":"usr_1","product_id":"prod_1","seller_id":"sel_1","action_type":null,"price":2}',
    '{"timestamp":"2026-01-01T00:00:07Z","user_id":"usr_2","product_id":"prod_2","action_type":"ACHAT","price":3}',
]


def _events(spark):
    return decode_events(spark.createDataFrame([(i, None, "x", v) for i, v in enumerate(LINES)], LINE_SCHEMA))


def test_store_reads_nothing_before_first_version(spark, tmp_path):
    assert read_snapshot(spark, str(tmp_path / "empty")) is None
    assert read_history(spark, str(tmp_path / "no-archive")).count() == 0


def test_publish_then_read_back(spark, tmp_path):
    root = str(tmp_path / "store")
    g = G.build_graph(_events(spark))
    write_snapshot(spark, g, root, 7)
    graph, version = read_snapshot(spark, root)
    assert version == 7
    assert sorted(map(tuple, graph.edges.collect()), key=str) == sorted(map(tuple, g.edges.collect()), key=str)
    # a newer version whose log row is missing stays invisible
    store = SnapshotStore(spark, root)
    G.Graph(g.elements).edges.write.parquet(f"{root}/snapshot_edges.parquet/batch_id=9")
    assert store.latest().batch_id == 7


def test_archive_batch_rewrite_replaces_it(spark, tmp_path):
    path = str(tmp_path / "archive")
    events = _events(spark)
    append_history(events, path, 3)
    append_history(events, path, 3)
    append_history(events.limit(1), path, 4)
    counts = {r.batch_id: r["count"] for r in read_history(spark, path).groupBy("batch_id").count().collect()}
    assert counts == {3: 3, 4: 1}


def test_json_export_keeps_null_fields(spark, tmp_path):
    out = str(tmp_path / "json")
    g = G.build_graph(_events(spark))
    exports.export_json(g, out, 5)
    nodes = exports.read_json_nodes(spark, out)
    assert nodes.where(F.col("id") == "prod_1").first()["inDegree"] == 3
    raw = [json.loads(line) for f in os.listdir(f"{out}/edges") if f.endswith(".json") for line in open(f"{out}/edges/{f}")]
    null_typed = [e for e in raw if e["type"] is None]
    assert len(null_typed) == 1 and set(null_typed[0]) == {"batch_id", "source", "target", "type", "weight"}


def test_pruning_a_working_copy(spark, small_tables, tmp_path):
    from bazaar.sources.snapshots import prune_decisions

    source = SnapshotStore(spark, small_tables)
    decisions = {r.batch_id: r.kept for r in prune_decisions(source.versions()).collect()}
    copy = SnapshotStore(spark, str(tmp_path / "copy"))
    copy.copy_from(source)
    for batch_id, kept in decisions.items():
        if not kept:
            copy.drop_version(batch_id)
    left = {r.batch_id for r in copy.versions().collect()}
    assert left == {b for b, kept in decisions.items() if kept}
    assert {r.batch_id for r in copy.edge_rows().select("batch_id").distinct().collect()} <= left
    assert source.versions().count() == len(decisions)
