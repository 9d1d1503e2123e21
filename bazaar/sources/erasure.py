"""Erasing one user, seller or product from every stored table.

Stored files are never changed in place: each table is written anew without the
rows that hold the id, counted on the way, and the new table is searched again
before it counts as done.  Ids compare exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from bazaar.functions.events import all_fields_null, decode_events
from bazaar.functions.schemas import LINE_SCHEMA
from bazaar.sources.concurrent import run_together
from bazaar.sources.tables import read_table, table_path

#: Where each table keeps ids.  Those of the raw lines are within their text.
ID_COLUMNS = {
    "event_archive": ("user_id", "seller_id", "product_id"),
    "snapshot_edges": ("source", "target"),
    "snapshot_nodes": ("id",),
}
_LINES = "event_lines"


def _equals_any(names: tuple[str, ...], vertex_id: str) -> Column:
    """True or false, never NULL."""
    return F.greatest(*(F.col(name).eqNullSafe(F.lit(vertex_id)) for name in names), F.lit(False))


def marked(table: DataFrame, name: str, vertex_id: str) -> DataFrame:
    """The rows of a stored table with ``holds_id``.

    A raw line holds the ids of its event; one that is no event holds whatever its text contains.
    """
    if name != _LINES:
        return table.withColumn("holds_id", _equals_any(ID_COLUMNS[name], vertex_id))
    decoded = decode_events(table, keep=LINE_SCHEMA.names)
    in_text = all_fields_null() & F.coalesce(F.contains("value", F.lit(vertex_id)), F.lit(False))
    holds = _equals_any(ID_COLUMNS["event_archive"], vertex_id) | in_text
    return decoded.select(*LINE_SCHEMA.names, holds.alias("holds_id"))


def erase(spark: SparkSession, tables_dir: str, target_dir: str, vertex_id: str) -> dict[str, tuple[int, int]]:
    """Write the four tables that hold ids to ``target_dir`` without ``vertex_id``.

    Returns the rows erased and kept by table.  Raises an error if a written table still holds the id or lacks a row.
    """
    counts: dict[str, tuple[int, int]] = {}

    def rewrite(name: str) -> None:
        seen = Observation()
        rows = marked(read_table(spark, tables_dir, name), name, vertex_id).observe(
            seen, F.count_if("holds_id").alias("erased"), F.count_if(~F.col("holds_id")).alias("kept")
        )
        path = table_path(target_dir, name)
        rows.where(~F.col("holds_id")).drop("holds_id").write.parquet(path)
        erased, kept = seen.get["erased"], seen.get["kept"]
        written = marked(read_table(spark, target_dir, name), name, vertex_id)
        left, found = written.agg(F.count(F.lit(1)), F.count_if("holds_id")).first()
        if found or left != kept:
            raise RuntimeError(f"{path} has {left} rows instead of {kept}, and {found} of them hold the id")
        counts[name] = (erased, kept)

    run_together(*(lambda name=name: rewrite(name) for name in (_LINES, *ID_COLUMNS)))
    return counts
