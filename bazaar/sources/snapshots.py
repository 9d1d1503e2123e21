"""Versioned graph snapshots: edges, nodes and a publication log.

A snapshot store is a folder with three Parquet datasets, the same shape as
the stored ``snapshot_edges``, ``snapshot_nodes`` and ``snapshot_versions``
tables.  Publishing version ``N`` writes its edges, then its nodes (partition
``batch_id=N`` of each), and only then appends its row to the log with both
completion flags set.  Readers choose the newest complete version from the
log, so they never see a half-written one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.functions.schemas import SNAPSHOT_EDGE_SCHEMA, SNAPSHOT_NODE_SCHEMA, SNAPSHOT_VERSION_SCHEMA
from bazaar.operators import graph as G
from bazaar.sources.concurrent import run_together
from bazaar.sources.files import delete_path, path_exists
from bazaar.sources.tables import read_table, table_path


@dataclass(frozen=True)
class Snapshot:
    """One version: its id, edge rows (``source, target, type, weight``) and node rows (``id, type``)."""

    batch_id: int
    edges: DataFrame
    nodes: DataFrame

    def graph(self) -> G.Graph:
        """The version as a graph, NULL-ended edges and NULL-id nodes dropped."""
        e = self.edges.where(F.col("source").isNotNull() & F.col("target").isNotNull()).select(
            F.col("source").alias("src"), F.col("target").alias("dst"), "type", "weight"
        )
        v = self.nodes.where(F.col("id").isNotNull()).select("id", "type")
        return G.graph_from_tables(e, v)

    def degrees(self) -> DataFrame:
        """Every stored node row (NULL ids dropped) with the degrees of its id.

        Degrees count the version's edge rows (NULL ends dropped) by source and
        target id in one aggregation, then attach to node rows as stored, so a
        repeated node row stays repeated.
        """
        zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
        ends = self.edges.where(F.col("source").isNotNull() & F.col("target").isNotNull()).select(
            F.inline(
                F.array(
                    F.struct(F.col("source").alias("id"), zero.alias("i"), one.alias("o")),
                    F.struct(F.col("target").alias("id"), one.alias("i"), zero.alias("o")),
                )
            )
        )
        per_id = ends.groupBy("id").agg(F.sum("i").alias("in_degree"), F.sum("o").alias("out_degree"))
        nodes = self.nodes.where(F.col("id").isNotNull()).select("id", "type")
        joined = nodes.join(per_id, "id", "left").fillna(0, ["in_degree", "out_degree"])
        return joined.select(
            "id", "type", "in_degree", "out_degree", (F.col("in_degree") + F.col("out_degree")).alias("degree")
        )


def complete_flag() -> F.Column:
    return F.coalesce(F.col("edges_complete") & F.col("nodes_complete"), F.lit(False))


def complete_versions(versions: DataFrame) -> DataFrame:
    return versions.where(complete_flag())


def latest_complete_id(versions: DataFrame, at_most: int | None = None) -> int | None:
    """Id of the newest complete version (optionally not above ``at_most``), or None.

    The log has one short row per published version; only one number comes back.
    """
    done = complete_versions(versions)
    if at_most is not None:
        done = done.where(F.col("batch_id") <= F.lit(at_most))
    row = done.agg(F.max("batch_id").alias("b")).first()
    return None if row is None or row["b"] is None else int(row["b"])


class SnapshotStore:
    """Snapshot versions kept under ``root`` (or read from a stored tables folder)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, name: str) -> str:
        return table_path(self.root, name)

    def _read(self, name: str, schema) -> DataFrame:
        path = self._path(name)
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return read_table(self.spark, self.root, name)

    def versions(self) -> DataFrame:
        return self._read("snapshot_versions", SNAPSHOT_VERSION_SCHEMA)

    def edge_rows(self) -> DataFrame:
        return self._read("snapshot_edges", SNAPSHOT_EDGE_SCHEMA)

    def node_rows(self) -> DataFrame:
        return self._read("snapshot_nodes", SNAPSHOT_NODE_SCHEMA)

    def version(self, batch_id: int) -> Snapshot:
        """The rows of one version.

        A store written by :meth:`publish` keeps each version in its own
        partition folder, which is read directly; a flat table is filtered on
        ``batch_id`` (the filter reaches the Parquet scan).
        """
        edge_cols, node_cols = ["source", "target", "type", "weight"], ["id", "type"]
        edge_dir, node_dir = self._partition("snapshot_edges", batch_id), self._partition("snapshot_nodes", batch_id)
        if path_exists(self.spark, edge_dir) and path_exists(self.spark, node_dir):
            edge_schema = T.StructType([f for f in SNAPSHOT_EDGE_SCHEMA.fields if f.name in edge_cols])
            node_schema = T.StructType([f for f in SNAPSHOT_NODE_SCHEMA.fields if f.name in node_cols])
            return Snapshot(
                batch_id,
                self.spark.read.schema(edge_schema).parquet(edge_dir),
                self.spark.read.schema(node_schema).parquet(node_dir),
            )
        bid = F.lit(batch_id).cast("long")
        return Snapshot(
            batch_id,
            self.edge_rows().where(F.col("batch_id") == bid).select(*edge_cols),
            self.node_rows().where(F.col("batch_id") == bid).select(*node_cols),
        )

    def latest(self, at_most: int | None = None) -> Snapshot | None:
        """The newest complete version, or None before the first one."""
        bid = latest_complete_id(self.versions(), at_most)
        return None if bid is None else self.version(bid)

    def is_complete(self, batch_id: int) -> bool:
        return (
            complete_versions(self.versions()).where(F.col("batch_id") == F.lit(batch_id).cast("long")).limit(1).count()
            > 0
        )

    def publish(self, batch_id: int, graph: G.Graph) -> None:
        """Write version ``batch_id`` of ``graph``: edges and nodes, then the log row.

        Edges and nodes are written by two concurrent jobs; the log row that
        marks the version complete follows once both have succeeded.  Each
        table's rows go straight into the version's own partition folder,
        so a retried publication replaces only that version.  Nodes carry their
        degrees; readers of the plain node schema ignore those columns.  A version
        that is published again counts as incomplete until its new data are there.
        """
        if path_exists(self.spark, self._partition("snapshot_versions", batch_id)):
            self._log(batch_id, complete=False)
        # the element table feeds both writes: keep it instead of computing it twice
        elements = graph.elements.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            kept = G.Graph(elements)
            edges = kept.edges.select(
                F.col("src").alias("source"), F.col("dst").alias("target"), "type", "weight"
            )
            nodes = kept.degrees().select("id", "type", "in_degree", "out_degree", "degree")
            run_together(
                lambda: edges.write.mode("overwrite").parquet(self._partition("snapshot_edges", batch_id)),
                lambda: nodes.write.mode("overwrite").parquet(self._partition("snapshot_nodes", batch_id)),
            )
        finally:
            elements.unpersist()
        self._log(batch_id, complete=True)

    def _log(self, batch_id: int, complete: bool) -> None:
        row = self.spark.range(1).select(
            F.current_timestamp().alias("written_at"),
            F.lit(complete).alias("edges_complete"),
            F.lit(complete).alias("nodes_complete"),
        )
        row.write.mode("overwrite").parquet(self._partition("snapshot_versions", batch_id))

    def published_nodes(self, batch_id: int) -> DataFrame:
        """The node rows of a version that :meth:`publish` wrote, with the degrees stored beside them."""
        schema = "id string, type string, in_degree long, out_degree long, degree long"
        return self.spark.read.schema(schema).parquet(self._partition("snapshot_nodes", batch_id))

    def _partition(self, name: str, batch_id: int) -> str:
        return f"{self._path(name)}/batch_id={int(batch_id)}"

    def copy_from(self, other: "SnapshotStore") -> None:
        """Write every version of ``other`` into this store, one partition per version."""
        for name, frame in (
            ("snapshot_edges", other.edge_rows()),
            ("snapshot_nodes", other.node_rows()),
            ("snapshot_versions", other.versions()),
        ):
            frame.write.partitionBy("batch_id").parquet(self._path(name))

    def drop_version(self, batch_id: int) -> None:
        """Delete one version this store's owner published (log row first, then data)."""
        for name in ("snapshot_versions", "snapshot_edges", "snapshot_nodes"):
            delete_path(self.spark, f"{self._path(name)}/batch_id={batch_id}")


def prune_decisions(versions: DataFrame, keep_complete: int = 2) -> DataFrame:
    """``batch_id, complete, kept`` for each version.

    Kept: the ``keep_complete`` newest complete versions and every version newer
    than the newest complete one (it may still be being written).
    """
    from pyspark.sql import Window

    complete = complete_flag()
    ranked = versions.select(
        "batch_id",
        complete.alias("complete"),
        F.max(F.when(complete, F.col("batch_id"))).over(Window.partitionBy(F.lit(1))).alias("_newest"),
    )
    rank = F.row_number().over(Window.partitionBy("complete").orderBy(F.col("batch_id").desc()))
    ranked = ranked.withColumn("_rank", rank)
    kept = (F.col("complete") & (F.col("_rank") <= keep_complete)) | (
        F.col("_newest").isNull() | (F.col("batch_id") > F.col("_newest"))
    )
    return ranked.select("batch_id", "complete", kept.alias("kept"))


def write_snapshot(spark: SparkSession, graph: G.Graph, root: str, batch_id: int) -> None:
    """Publish ``graph`` as version ``batch_id`` of the snapshot store at ``root``."""
    SnapshotStore(spark, root).publish(batch_id, graph)


def read_snapshot(spark: SparkSession, root: str) -> tuple[G.Graph, int] | None:
    """The newest complete graph version of the store at ``root`` and its id, or None before the first."""
    snap = SnapshotStore(spark, root).latest()
    return None if snap is None else (snap.graph(), snap.batch_id)
