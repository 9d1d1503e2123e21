"""Jobs over the event archive: scans, backfills, rebuilds and snapshot upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions.events import decode_events, encode_events
from bazaar.operators import graph as G
from bazaar.operators import growth, retries
from bazaar.operators import windows as W
from bazaar.sources import archive as A
from bazaar.sources.erasure import erase
from bazaar.sources.snapshots import SnapshotStore
from bazaar.sources.tables import read_lines, table_path
from bazaar.sources.workspace import checkpoint_root, fresh_dir

AS_OF_BATCH = 15000
ERASED_USER = "usr_000000007"


def _archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    # a missing or empty archive reads as zero rows
    return A.read_archive(spark, table_path(tables_dir, "event_archive"))


def _max_batch(archive: DataFrame) -> int:
    return int(A.max_batch_id(archive).first()["max_batch"])


def archive_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archived row exactly as stored, read with the fixed schema."""
    return _archive(spark, tables_dir)


def window_stats_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sliding-window action statistics over the archive's stored event times."""
    return W.window_stats(_archive(spark, tables_dir))


def batch_new_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archived batch: rows, edges first seen, cumulative edges and weight."""
    sizes = growth.cumulative_graph_sizes(_archive(spark, tables_dir), "batch_id")
    return sizes.select(
        F.col("step").alias("batch_id"), "nb_rows", "nb_new_edges", "nb_edges", "total_weight"
    )


def event_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived events re-encoded as JSON lines, ready to replay as a stream.

    The lines are written as text files, one line per row (see
    :func:`write_lines`); the returned rows name the batch of each line.
    """
    archive = _archive(spark, tables_dir)
    write_lines(archive, fresh_dir(spark, "encoded-lines"))
    return encode_events(archive, keep=("batch_id",))


def write_lines(events: DataFrame, path: str) -> None:
    """Write events as JSON text files that :func:`bazaar.streaming.live.run_live_job` can read."""
    encode_events(events).write.text(path)


def archive_graph_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole graph rebuilt from every archived row, published as a complete version.

    Returns the published version's vertices with their degrees.
    """
    archive = _archive(spark, tables_dir)
    version = _max_batch(archive)
    store = SnapshotStore(spark, fresh_dir(spark, "snapshots"))
    store.publish(version, G.build_graph(archive))
    return store.version(version).graph().degrees()


def _merged_with_archive(spark: SparkSession, tables_dir: str, up_to: int | None = None):
    """Newest complete version (not above ``up_to``) plus the archive rows after it.

    Returns ``(graph, newest_archive_batch)``.  Without a usable version, the
    archive rows up to ``up_to`` alone make the graph.
    """
    archive = _archive(spark, tables_dir)
    base = SnapshotStore(spark, tables_dir).latest(at_most=up_to)
    after = archive if base is None else archive.where(F.col("batch_id") > F.lit(base.batch_id))
    if up_to is not None:
        after = after.where(F.col("batch_id") <= F.lit(up_to))
    delta = G.build_graph(after)
    merged = delta if base is None else G.merge_graphs(base.graph(), delta)
    return merged, archive


def current_graph_from_tables(spark: SparkSession, tables_dir: str) -> tuple[G.Graph, int]:
    """The current graph (newest complete version plus newer archive rows) and the newest archive batch."""
    merged, archive = _merged_with_archive(spark, tables_dir)
    return merged, _max_batch(archive)


def snapshot_merge_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert: fold archive batches newer than the latest complete version into it.

    The merged graph is published as a new complete version numbered by the
    newest archive batch; its edges are read back.
    """
    merged, archive = _merged_with_archive(spark, tables_dir)
    version = _max_batch(archive)
    store = SnapshotStore(spark, fresh_dir(spark, "snapshots"))
    store.publish(version, merged)
    return store.version(version).graph().edges


def snapshot_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the merged current graph as a new version; read back its nodes with degrees."""
    merged, archive = _merged_with_archive(spark, tables_dir)
    version = _max_batch(archive)
    store = SnapshotStore(spark, fresh_dir(spark, "snapshots"))
    store.publish(version, merged)
    degrees = store.published_nodes(version)
    return degrees.select(F.lit(version).cast("long").alias("batch_id"), *degrees.columns)


def graph_as_of_batch(spark: SparkSession, tables_dir: str, batch_id: int = AS_OF_BATCH) -> DataFrame:
    """Vertex degrees of the cumulative graph as it stood after archive batch ``batch_id``."""
    merged, _ = _merged_with_archive(spark, tables_dir, up_to=batch_id)
    return merged.degrees()


def repair_archive(stored: DataFrame, path: str) -> DataFrame:
    """Write an archive to ``path`` without the copies that retried batches left in it.

    Returns the repaired batches and how often each had been stored (``batch_id, times``).
    """
    counted = retries.count_copies(stored).checkpoint()
    times = retries.times_stored(counted).checkpoint()
    # ranges of batches, so that every task writes some of them and a large batch takes several
    tasks = int(stored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    once = retries.without_retries(counted, times).repartitionByRange(tasks, "batch_id", F.xxhash64(*stored.columns))
    A.write_batches(once, path, F.col("batch_id"))
    return times.where("times > 1")


def archive_retry_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive with every batch stored once, written anew; the repaired batches are reported beside it."""
    checkpoint_root(spark)
    root = fresh_dir(spark, "repaired-archive")
    repaired = repair_archive(_archive(spark, tables_dir), f"{root}/archive")
    repaired.write.parquet(f"{root}/repaired-batches")
    return A.read_archive(spark, f"{root}/archive")


def user_erasure(spark: SparkSession, tables_dir: str, vertex_id: str = ERASED_USER) -> DataFrame:
    """Erase one user from raw lines, archive and snapshots, all written anew: rows erased and kept per table."""
    counts = erase(spark, tables_dir, fresh_dir(spark, "erased"), vertex_id)
    rows = [(name, erased, kept) for name, (erased, kept) in counts.items()]
    return spark.createDataFrame(rows, "table_name string, nb_erased long, nb_kept long")


def _decoded_batches(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, int]:
    lines = A.lines_with_batches(read_lines(spark, tables_dir))
    decoded = decode_events(lines, keep=("batch_index",))
    return decoded, _max_batch(_archive(spark, tables_dir))


def archive_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the first landing-hour batch under the next batch id, twice (as a retry would).

    Reading that batch back gives one row per line: the retry replaced the
    first attempt's partition instead of adding to it.
    """
    decoded, newest = _decoded_batches(spark, tables_dir)
    first = decoded.where(F.col("batch_index") == 0)
    path = fresh_dir(spark, "archive")
    for _ in range(2):
        A.append_history(first, path, newest + 1)
    return A.read_archive(spark, path).where(F.col("batch_id") == F.lit(newest + 1))


def archive_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill: every landed line archived in one job, one batch per landing-hour folder."""
    decoded, newest = _decoded_batches(spark, tables_dir)
    path = fresh_dir(spark, "archive")
    # Spark brings the lines of a batch together, in several tasks if they are many
    A.write_batches(decoded.hint("rebalance", "batch_index"), path, F.col("batch_index") + F.lit(newest + 1))
    return A.read_archive(spark, path).where(F.col("batch_id") > F.lit(newest))
