"""How the cumulative graph grows over batches and landing days.

Instead of rebuilding the graph once per step, each distinct edge and vertex
is dated by the first step it appears in; cumulative sizes are then running
sums over the small table of steps (one row per batch or day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.operators.graph import element_rows
from bazaar.operators.views import degree_order


def first_seen(events: DataFrame, step: str) -> DataFrame:
    """Each distinct edge and vertex with the first ``step`` it appears in and its weight."""
    rows = element_rows(events.withColumnRenamed(step, "step"), carry=("step",))
    return rows.groupBy("is_edge", "src", "dst", "type").agg(
        F.min("step").alias("step"), F.count(F.lit(1)).alias("weight")
    )


def _running(col: str) -> F.Column:
    # one row per step: a single ordered partition is small
    return F.sum(col).over(Window.orderBy("step").rowsBetween(Window.unboundedPreceding, 0))


def cumulative_graph_sizes(events: DataFrame, step: str) -> DataFrame:
    """Per value of ``step``: rows, new edges and the cumulative graph's size.

    Columns ``step, nb_rows, nb_new_edges, nb_edges, nb_vertices, total_weight``.
    ``total_weight`` counts the edge rows (non-NULL ends) of all steps so far.
    """
    firsts = first_seen(events, step)
    new_per_step = firsts.groupBy("step").agg(
        F.count(F.when(F.col("is_edge"), 1)).alias("nb_new_edges"),
        F.count(F.when(~F.col("is_edge"), 1)).alias("nb_new_vertices"),
    )
    product = F.col("product_id").isNotNull()
    per_step = events.groupBy(F.col(step).alias("step")).agg(
        F.count(F.lit(1)).alias("nb_rows"),
        F.sum(
            (F.col("user_id").isNotNull() & product).cast("long")
            + (F.col("seller_id").isNotNull() & product).cast("long")
        ).alias("edge_rows"),
    )
    joined = per_step.join(new_per_step, "step", "left").fillna(0, ["nb_new_edges", "nb_new_vertices"])
    return joined.select(
        "step",
        "nb_rows",
        "nb_new_edges",
        _running("nb_new_edges").cast("long").alias("nb_edges"),
        _running("nb_new_vertices").cast("long").alias("nb_vertices"),
        _running("edge_rows").cast("long").alias("total_weight"),
    )


def _leaders_of_changed(touches: DataFrame, alive: DataFrame, k: int) -> DataFrame:
    """Vertices (``id, type``) among the first ``k`` of those that appeared or gained an edge in some step."""
    changes = touches.unionByName(alive.select("id", "step", F.lit(0).cast("long").alias("n")))
    so_far = Window.partitionBy("id").orderBy("step")
    degrees = changes.groupBy("id", "step").agg(F.sum("n").alias("n")).withColumn("degree", F.sum("n").over(so_far))
    typed = degrees.join(alive.select("id", "type", F.col("step").alias("_born")), "id").where("_born <= step")
    place = F.row_number().over(Window.partitionBy("step").orderBy(*degree_order()))
    return typed.withColumn("_place", place).where(F.col("_place") <= k).select("id", "type").distinct()


def top_vertices_per_step(events: DataFrame, step: str, k: int = 10) -> DataFrame:
    """The ``k`` most connected vertices of the cumulative graph after each step.

    A vertex's degree after step ``s`` counts the distinct edges touching its
    id first seen at or before ``s``.  Degrees never fall, so a vertex can only
    be among the first ``k`` if it was so among those that changed in the step of
    its last change.  Only these candidates, at most ``k`` per step, are ranked in
    every later step.  Columns ``step, rank, id, type, degree``.
    """
    firsts = first_seen(events, step)
    steps = events.select(F.col(step).alias("at")).distinct()
    touches = (
        firsts.where(F.col("is_edge"))
        .select(F.inline(F.array(F.struct(F.col("src").alias("id"), "step"), F.struct(F.col("dst").alias("id"), "step"))))
        .groupBy("id", "step")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    alive = firsts.where(~F.col("is_edge")).select(F.col("src").alias("id"), "type", "step")
    candidates = _leaders_of_changed(touches, alive, k)
    touches = touches.join(candidates.select("id").distinct(), "id", "left_semi")
    alive = alive.join(candidates, ["id", "type"], "left_semi")
    degree_at = (
        touches.join(steps, F.col("step") <= F.col("at")).groupBy("id", "at").agg(F.sum("n").alias("degree"))
    )
    grid = alive.join(steps, F.col("step") <= F.col("at")).select("id", "type", "at")
    scored = grid.join(degree_at, ["id", "at"], "left").select(
        "at", "id", "type", F.coalesce(F.col("degree"), F.lit(0)).cast("long").alias("degree")
    )
    w = Window.partitionBy("at").orderBy(*degree_order())
    return (
        scored.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(F.col("at").alias("step"), "rank", "id", "type", "degree")
    )
