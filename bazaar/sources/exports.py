"""Node-link JSON export of a graph version, with the historical field names.

Nodes carry ``batch_id, id, type, inDegree, outDegree, count``; edges
``batch_id, source, target, type, weight``.  Both are written as JSON lines by
distributed tasks, with NULL fields written as ``null`` rather than omitted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.operators.graph import Graph

JSON_NODE_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("inDegree", T.LongType()),
        T.StructField("outDegree", T.LongType()),
        T.StructField("count", T.LongType()),
    ]
)
JSON_EDGE_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("target", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("weight", T.LongType()),
    ]
)


def export_json(graph: Graph, path: str, batch_id: int, node_degrees: DataFrame | None = None) -> None:
    """Write ``path/nodes`` and ``path/edges`` as JSON lines for version ``batch_id``.

    ``node_degrees`` (``id, type, in_degree, out_degree, degree``) defaults to
    the graph's own degrees; a stored version passes its node rows as stored.
    """
    bid = F.lit(batch_id).cast("long").alias("batch_id")
    nodes = (graph.degrees() if node_degrees is None else node_degrees).select(
        bid,
        "id",
        "type",
        F.col("in_degree").alias("inDegree"),
        F.col("out_degree").alias("outDegree"),
        F.col("degree").alias("count"),
    )
    edges = graph.edges.select(
        bid, F.col("src").alias("source"), F.col("dst").alias("target"), "type", "weight"
    )
    nodes.write.mode("overwrite").option("ignoreNullFields", "false").json(f"{path}/nodes")
    edges.write.mode("overwrite").option("ignoreNullFields", "false").json(f"{path}/edges")


def read_json_nodes(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(JSON_NODE_SCHEMA).json(f"{path}/nodes")


def read_json_edges(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(JSON_EDGE_SCHEMA).json(f"{path}/edges")


def empty_json_nodes(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], JSON_NODE_SCHEMA)
