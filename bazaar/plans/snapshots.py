"""Jobs over the published graph snapshots and the dashboard views they feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.functions.schemas import SNAPSHOT_EDGE_SCHEMA
from bazaar.operators import views
from bazaar.sources.snapshots import SnapshotStore, complete_flag, prune_decisions
from bazaar.sources.workspace import fresh_dir
from bazaar.sources import exports

DASHBOARD_SIZE = 80


def _latest(spark: SparkSession, tables_dir: str):
    return SnapshotStore(spark, tables_dir).latest()


def snapshot_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edge rows of the newest complete version exactly as stored (NULL ends included)."""
    snap = _latest(spark, tables_dir)
    if snap is None:
        return spark.createDataFrame([], SNAPSHOT_EDGE_SCHEMA)
    return snap.edges.select(F.lit(snap.batch_id).cast("long").alias("batch_id"), "source", "target", "type", "weight")


def snapshot_json_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the newest complete version as node-link JSON lines and read the nodes back."""
    snap = _latest(spark, tables_dir)
    out = fresh_dir(spark, "graph-json")
    if snap is None:
        return exports.empty_json_nodes(spark)
    exports.export_json(snap.graph(), out, snap.batch_id, snap.degrees())
    return exports.read_json_nodes(spark, out)


def dashboard_top_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 80 most connected vertices of the newest complete version, placed within their type."""
    snap = _latest(spark, tables_dir)
    if snap is None:
        return spark.createDataFrame(
            [],
            "batch_id bigint, rank int, id string, type string, in_degree bigint, out_degree bigint, "
            "degree bigint, type_rank int, type_size bigint",
        )
    top = views.top_vertices(snap.degrees(), DASHBOARD_SIZE)
    # the top-k rows are few: ranking them within their type is a small window
    type_w = Window.partitionBy("type")
    placed = top.withColumn(
        "type_rank", F.row_number().over(type_w.orderBy(*views.degree_order()))
    ).withColumn("type_size", F.count(F.lit(1)).over(type_w))
    return placed.select(
        F.lit(snap.batch_id).cast("long").alias("batch_id"),
        "rank",
        "id",
        "type",
        "in_degree",
        "out_degree",
        "degree",
        "type_rank",
        "type_size",
    )


def dashboard_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges of the newest complete version among its 80 most connected vertices."""
    snap = _latest(spark, tables_dir)
    if snap is None:
        return spark.createDataFrame(
            [],
            "batch_id bigint, source string, target string, type string, weight bigint, "
            "source_degree bigint, target_degree bigint",
        )
    g = snap.graph()
    top = views.top_vertices(snap.degrees(), DASHBOARD_SIZE)
    sub = views.induced_subgraph(g.edges, top)
    with_degrees = views.triplets(sub, top, ("degree",), prefixes=("source_", "target_"))
    return with_degrees.select(
        F.lit(snap.batch_id).cast("long").alias("batch_id"),
        F.col("src").alias("source"),
        F.col("dst").alias("target"),
        "type",
        "weight",
        "source_degree",
        "target_degree",
    )


def dashboard_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users, sellers, products, vertices, edges and weight of the newest complete version."""
    snap = _latest(spark, tables_dir)
    if snap is None:
        return spark.createDataFrame(
            [],
            "batch_id bigint, nb_users bigint, nb_sellers bigint, nb_products bigint, nb_vertices bigint, "
            "nb_edges bigint, total_weight bigint",
        )
    g = snap.graph()
    summary = views.graph_summary(g.vertices, g.edges)
    return summary.select(F.lit(snap.batch_id).cast("long").alias("batch_id"), *summary.columns)


def snapshot_prune(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which versions a pruning pass keeps: the two newest complete ones and anything newer.

    The stored tables are inputs and stay untouched: the pass runs on a
    working copy of the store that this job writes, deleting the edge, node
    and log partitions of every version not kept.  Returns the decisions.
    """
    source = SnapshotStore(spark, tables_dir)
    decisions = prune_decisions(source.versions())
    copy = SnapshotStore(spark, fresh_dir(spark, "snapshots"))
    copy.copy_from(source)
    for row in decisions.where(~F.col("kept")).select("batch_id").collect():
        copy.drop_version(row["batch_id"])
    return decisions


def snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edge changes between the two newest complete versions (added, removed, grown, shrunk).

    Both versions' rows are tagged and aggregated on the edge key in one pass,
    which treats a NULL type as a key value without a null-safe join.
    """
    store = SnapshotStore(spark, tables_dir)
    ids = [
        r["batch_id"]
        for r in store.versions().where(complete_flag()).select("batch_id").orderBy(F.col("batch_id").desc()).limit(2).collect()
    ]
    schema = "source string, target string, type string, old_weight bigint, new_weight bigint, change string"
    if len(ids) < 2:
        return spark.createDataFrame([], schema)
    new_id, old_id = ids
    rows = store.edge_rows().where(
        F.col("batch_id").isin(new_id, old_id) & F.col("source").isNotNull() & F.col("target").isNotNull()
    )
    keyed = rows.groupBy("source", "target", "type").agg(
        F.sum(F.when(F.col("batch_id") == old_id, F.col("weight"))).alias("old_weight"),
        F.sum(F.when(F.col("batch_id") == new_id, F.col("weight"))).alias("new_weight"),
    )
    change = (
        F.when(F.col("old_weight").isNull(), F.lit("added"))
        .when(F.col("new_weight").isNull(), F.lit("removed"))
        .when(F.col("new_weight") > F.col("old_weight"), F.lit("grown"))
        .when(F.col("new_weight") < F.col("old_weight"), F.lit("shrunk"))
    )
    return keyed.select(
        "source",
        "target",
        "type",
        F.col("old_weight").cast("long").alias("old_weight"),
        F.col("new_weight").cast("long").alias("new_weight"),
        change.alias("change"),
    ).where(F.col("change").isNotNull())


def snapshot_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per version: edge and node rows, edge ends lacking a node row, flags that disagree."""
    store = SnapshotStore(spark, tables_dir)
    edges, nodes = store.edge_rows(), store.node_rows()
    edge_counts = edges.groupBy("batch_id").agg(F.count(F.lit(1)).alias("nb_edges"))
    node_counts = nodes.groupBy("batch_id").agg(F.count(F.lit(1)).alias("nb_nodes"))
    ends = (
        edges.select("batch_id", F.inline(F.array(F.struct(F.col("source").alias("id")), F.struct(F.col("target").alias("id")))))
        .where(F.col("id").isNotNull())
        .distinct()
    )
    node_ids = nodes.where(F.col("id").isNotNull()).select("batch_id", "id")
    missing = ends.join(node_ids, ["batch_id", "id"], "left_anti").groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("missing_ends")
    )
    versions = store.versions().select("batch_id", complete_flag().alias("flagged_complete"))
    out = (
        versions.join(edge_counts, "batch_id", "left")
        .join(node_counts, "batch_id", "left")
        .join(missing, "batch_id", "left")
        .fillna(0, ["nb_edges", "nb_nodes", "missing_ends"])
    )
    return out.select(
        "batch_id",
        "nb_edges",
        "nb_nodes",
        "missing_ends",
        "flagged_complete",
        (F.col("flagged_complete") & (F.col("missing_ends") > 0)).alias("suspect"),
    )


def degree_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices whose degree differs between the two newest complete versions.

    One row per ``(id, type)`` present in either version with ``old_degree``
    (previous version, 0 when absent), ``new_degree`` (newest, 0 when absent)
    and ``change``; unchanged vertices are left out.  Both versions' degree
    rows are tagged and combined in one aggregation on the vertex key.
    """
    store = SnapshotStore(spark, tables_dir)
    ids = [
        r["batch_id"]
        for r in store.versions().where(complete_flag()).select("batch_id").orderBy(F.col("batch_id").desc()).limit(2).collect()
    ]
    schema = "id string, type string, old_degree bigint, new_degree bigint, change bigint"
    if len(ids) < 2:
        return spark.createDataFrame([], schema)
    new_id, old_id = ids
    tagged = (
        store.version(old_id).degrees().select("id", "type", F.col("degree").alias("old"), F.lit(0).cast("long").alias("new"))
        .unionByName(
            store.version(new_id).degrees().select("id", "type", F.lit(0).cast("long").alias("old"), F.col("degree").alias("new"))
        )
    )
    keyed = tagged.dropDuplicates().groupBy("id", "type").agg(
        F.sum("old").cast("long").alias("old_degree"), F.sum("new").cast("long").alias("new_degree")
    )
    return keyed.withColumn("change", F.col("new_degree") - F.col("old_degree")).where(F.col("change") != 0)
