"""Audit of the window watermark: what it refuses, per micro-batch and per line.

Spark's sliding-window aggregation silently drops a row from every window
that ends at or before the watermark it applies to that batch: ``delay``
behind the greatest event time seen up to two batches earlier.  This handler
replays that rule explicitly on each micro-batch of lines, so that

* per batch, the refused (row, window) pairs and fully refused rows are counted;
* the fully refused lines go to a quarantine table instead of vanishing.

The greatest event time of each batch is logged (one short row per batch), so
the threshold survives restarts and batch ids continue.  Outputs are written
per batch with partition overwrite, then the log row: a retried batch redoes
its own outputs only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.functions.events import decode_events
from bazaar.functions.times import hour_folder, hour_folder_start
from bazaar.sources.files import path_exists
from bazaar.streaming.supervision import query_conf

BATCH_DROP_SCHEMA = T.StructType(
    [
        T.StructField("batch_hour", T.TimestampType()),
        T.StructField("nb_rows", T.LongType()),
        T.StructField("nb_pairs_dropped", T.LongType()),
        T.StructField("nb_rows_dropped", T.LongType()),
    ]
)
_STATS_SCHEMA = T.StructType(list(BATCH_DROP_SCHEMA.fields) + [T.StructField("max_event_us", T.LongType())])
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("lateness_s", T.LongType()),
    ]
)


def _write(frame: DataFrame, path: str, batch_id: int) -> None:
    frame.write.mode("overwrite").parquet(f"{path}/_batch={int(batch_id)}")


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    full = T.StructType(list(schema.fields) + [T.StructField("_batch", T.LongType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


def refused_windows(event_us: F.Column, limit_us: F.Column, size_s: int, slide_s: int) -> F.Column:
    """How many of the sliding windows holding an instant end at or before ``limit_us``.

    The windows holding ``t`` end at ``last_start + slide * j`` for
    ``j = 1 .. size/slide``, ``last_start`` being ``t`` floored to the slide.
    """
    slide = slide_s * 1_000_000
    n = size_s // slide_s
    last_start = F.floor(event_us / F.lit(slide)) * F.lit(slide)
    count = F.floor((limit_us - last_start) / F.lit(slide))
    return F.when(limit_us.isNull(), F.lit(0)).otherwise(F.least(F.greatest(count, F.lit(0)), F.lit(n))).cast("long")


class LatenessAudit:
    """``foreachBatch`` handler over raw line batches; outputs live under ``root``."""

    def __init__(self, spark: SparkSession, root: str, size_s: int = 30, slide_s: int = 10, delay_s: int = 10):
        self.spark = spark
        self.root = root.rstrip("/")
        self.size_s, self.slide_s, self.delay_s = size_s, slide_s, delay_s
        self.stats_path = f"{self.root}/batch_stats"
        self.quarantine_path = f"{self.root}/quarantine"
        self.checkpoint = f"{self.root}/checkpoint"
        # greatest event time over batches up to ``_folded_upto``, plus the newer batches' maxima
        self._folded: int | None = None
        self._folded_upto: int | None = None
        self._recent: dict[int, int | None] = {}

    def _restore(self, batch_id: int) -> None:
        """After a restart, rebuild the running maximum from the stored batch rows (one aggregate)."""
        stored = _read(self.spark, self.stats_path, _STATS_SCHEMA)
        row = stored.where(F.col("_batch") <= F.lit(batch_id - 2)).agg(F.max("max_event_us").alias("m")).first()
        self._folded = None if row is None else row["m"]
        self._folded_upto = batch_id - 2
        recent = stored.where(F.col("_batch") > F.lit(batch_id - 2)).select("_batch", "max_event_us").collect()
        self._recent = {int(r["_batch"]): r["max_event_us"] for r in recent}

    def threshold_us(self, batch_id: int) -> int | None:
        """Watermark applied to batch ``batch_id``: greatest event time up to two batches back, minus the delay.

        Only the running maximum and the last two batches' maxima are kept, so
        the handler's memory does not grow with the number of batches.
        """
        if self._folded_upto is None:
            self._restore(batch_id)
        for b in sorted(b for b in self._recent if b <= batch_id - 2):
            m = self._recent.pop(b)
            if m is not None:
                self._folded = m if self._folded is None else max(self._folded, m)
        self._folded_upto = max(self._folded_upto, batch_id - 2)
        return None if batch_id <= 1 or self._folded is None else self._folded - self.delay_s * 1_000_000

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        events = decode_events(lines, keep=("line_id", "landed_at", "source_file"))
        limit_col = F.lit(self.threshold_us(batch_id)).cast("long")
        t_us = F.unix_micros("event_time")
        n_windows = self.size_s // self.slide_s
        scored = events.select(
            "line_id",
            "landed_at",
            "event_time",
            "source_file",
            t_us.alias("t_us"),
            F.when(t_us.isNotNull(), refused_windows(t_us, limit_col, self.size_s, self.slide_s)).alias("refused"),
        )
        # the batch is counted while its refused lines are written, so each line is read and decoded once
        counts = Observation()
        counted = scored.observe(
            counts,
            F.min(F.unix_seconds(hour_folder_start(hour_folder("source_file")))).alias("batch_hour"),
            F.count(F.lit(1)).alias("nb_rows"),
            F.coalesce(F.sum("refused"), F.lit(0)).cast("long").alias("nb_pairs_dropped"),
            F.count(F.when(F.col("refused") == n_windows, 1)).alias("nb_rows_dropped"),
            F.max("t_us").alias("max_event_us"),
        )
        quarantine = counted.where(F.col("refused") == n_windows).select(
            "line_id",
            "landed_at",
            "event_time",
            F.floor((limit_col - F.col("t_us")) / F.lit(1_000_000)).cast("long").alias("lateness_s"),
        )
        _write(quarantine, self.quarantine_path, batch_id)
        found = {name: F.lit(value).cast("long") for name, value in counts.get.items()}
        found["batch_hour"] = F.timestamp_seconds(found["batch_hour"])
        stats = lines.sparkSession.range(1).select(*(found[name].alias(name) for name in _STATS_SCHEMA.names))
        _write(stats.coalesce(1), self.stats_path, batch_id)
        self._recent[batch_id] = counts.get["max_event_us"]

    def batch_drops(self) -> DataFrame:
        """One row per audited batch that held lines."""
        return (
            _read(self.spark, self.stats_path, _STATS_SCHEMA)
            .where(F.col("nb_rows") > 0)
            .select(*BATCH_DROP_SCHEMA.names)
        )

    def quarantined(self) -> DataFrame:
        return _read(self.spark, self.quarantine_path, QUARANTINE_SCHEMA).drop("_batch")


def start_lateness_audit(
    lines: DataFrame,
    audit: LatenessAudit,
    trigger: dict | None = None,
    shuffle_partitions: int | None = None,
    name: str = "lateness_audit",
):
    """Start the audit query on a raw line stream."""
    writer = lines.writeStream.queryName(name).foreachBatch(audit).option("checkpointLocation", audit.checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    with query_conf(lines.sparkSession, shuffle_partitions):
        return writer.start()
