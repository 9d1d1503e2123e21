"""Streaming removal of resent lines: one copy per distinct line text.

The copy that landed first is kept (ties to the smaller ``line_id``), however the
stream is cut into micro-batches: the state holds the earliest copy of each text
so far, and a batch that brings an earlier one corrects what was stored.  Texts
compare byte for byte.  For large streams run it on the RocksDB state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bazaar.functions.schemas import LINE_SCHEMA
from bazaar.streaming.revisions import RevisionLog
from bazaar.streaming.supervision import query_conf


def dedup_lines(lines: DataFrame) -> DataFrame:
    """The earliest copy of every text (update mode on a stream)."""
    first = lines.groupBy("value").agg(F.min(F.struct("landed_at", "line_id", "source_file")).alias("first"))
    return first.select("first.line_id", "first.landed_at", "first.source_file", "value")


def start_dedup(
    lines: DataFrame,
    out_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    shuffle_partitions: int | None = None,
    name: str = "dedup_lines",
) -> StreamingQuery:
    """Keep the deduplicated lines under ``out_path``; the checkpoint makes restarts exact."""
    writer = (
        dedup_lines(lines)
        .writeStream.queryName(name)
        .outputMode("update")
        .foreachBatch(RevisionLog(out_path, LINE_SCHEMA, ("value",)).write)
        .option("checkpointLocation", checkpoint)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    with query_conf(lines.sparkSession, shuffle_partitions):
        return writer.start()


def kept_lines(spark: SparkSession, out_path: str) -> DataFrame:
    """The lines kept so far, one per text."""
    return RevisionLog(out_path, LINE_SCHEMA, ("value",)).latest(spark)
