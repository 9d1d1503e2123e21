"""The event archive: decoded events in Parquet, one partition per micro-batch.

Each batch is written into its own ``batch_id=N`` partition with dynamic
partition overwrite, so a retried batch replaces its earlier attempt instead
of being stored twice, and the other batches are never touched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.functions.schemas import ARCHIVE_SCHEMA, EVENT_FIELDS
from bazaar.functions.times import hour_folder
from bazaar.sources.files import path_exists

ARCHIVE_COLUMNS = [f.name for f in ARCHIVE_SCHEMA.fields]


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The whole archive with its fixed schema; a missing or empty archive gives zero rows."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], ARCHIVE_SCHEMA)
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(path)


def write_batches(events: DataFrame, path: str, batch_id: Column | int) -> None:
    """Store decoded events under their batch id; rewriting a batch replaces it.

    ``batch_id`` is a constant for one micro-batch or a column for a backfill
    of many batches in one job.  Bring the rows of a batch together before, or
    every task writes a file for every batch.
    """
    bid = batch_id if isinstance(batch_id, Column) else F.lit(batch_id)
    rows = events.select(*EVENT_FIELDS, "event_time", bid.cast("long").alias("batch_id"))
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def append_history(events: DataFrame, path: str, batch_id: int) -> None:
    """Archive one micro-batch of decoded events under ``batch_id``.

    The batch is written straight into its own partition folder, replacing
    any earlier attempt of the same batch and nothing else.
    """
    rows = events.select(*EVENT_FIELDS, "event_time")
    rows.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={int(batch_id)}")


def max_batch_id(archive: DataFrame) -> DataFrame:
    """One row, column ``max_batch``: the greatest archived batch id (-1 when empty)."""
    return archive.agg(F.coalesce(F.max("batch_id"), F.lit(-1)).cast("long").alias("max_batch"))


def hour_batches(lines: DataFrame) -> DataFrame:
    """Number landing-hour folders ``0, 1, ...`` in name order: ``folder, batch_index``.

    Only the distinct folders (one per landing hour) are ranked, so the
    single-partition window runs over a few thousand rows at most.
    """
    folders = lines.select(hour_folder("source_file").alias("folder")).distinct()
    return folders.select(
        "folder", (F.row_number().over(Window.orderBy("folder")) - F.lit(1)).cast("long").alias("batch_index")
    )


def lines_with_batches(lines: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """The lines with ``batch_index``: the rank of their landing-hour folder, from ``index`` if that is known already."""
    index = hour_batches(lines) if index is None else index
    # one row per landing hour: small enough to broadcast
    return lines.withColumn("folder", hour_folder("source_file")).join(F.broadcast(index), "folder").drop("folder")


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The whole event history (the archive) with its fixed schema."""
    return read_archive(spark, path)
