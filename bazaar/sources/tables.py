"""Readers of the stored tables, always with an explicit schema.

A tables folder holds one Parquet dataset per table, ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from bazaar.functions.schemas import (
    ARCHIVE_SCHEMA,
    LINE_SCHEMA,
    SNAPSHOT_EDGE_SCHEMA,
    SNAPSHOT_NODE_SCHEMA,
    SNAPSHOT_VERSION_SCHEMA,
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "event_lines": LINE_SCHEMA,
    "event_archive": ARCHIVE_SCHEMA,
    "snapshot_edges": SNAPSHOT_EDGE_SCHEMA,
    "snapshot_nodes": SNAPSHOT_NODE_SCHEMA,
    "snapshot_versions": SNAPSHOT_VERSION_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table with its fixed schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed raw lines: ``line_id, landed_at, source_file, value``."""
    return read_table(spark, tables_dir, "event_lines")
