"""The weighted, typed graph of users, sellers and products.

Each event yields two edge rows - user -> product typed by the action code, and
seller -> product typed ``PROPOSE`` - and up to three typed vertices.  Edges are
aggregated on ``(src, dst, type)`` with the number of rows as weight.  Degrees
count *distinct* edges, never weight: liking a product ten times adds 1 to its
in-degree, liking and buying it adds 2.  Degrees match vertices on ``id``
alone, so an id seen in two roles carries the same degrees in both rows.

Edge rows with a NULL end and vertices with a NULL id are dropped; a NULL
action code is kept as a type of its own.  Ids and codes compare exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.functions.schemas import OFFER, PRODUCT, SELLER, USER


def _element_rows(user: Column, seller: Column, product: Column, action: Column) -> Column:
    """The five graph elements one event contributes, as an array of structs."""

    def row(is_edge: bool, src: Column, dst: Column, typ: Column) -> Column:
        return F.struct(
            F.lit(is_edge).alias("is_edge"),
            src.alias("src"),
            dst.alias("dst"),
            typ.alias("type"),
        )

    no_dst = F.lit(None).cast("string")
    return F.array(
        row(True, user, product, action),
        row(True, seller, product, F.lit(OFFER)),
        row(False, user, no_dst, F.lit(USER)),
        row(False, seller, no_dst, F.lit(SELLER)),
        row(False, product, no_dst, F.lit(PRODUCT)),
    )


def element_rows(events: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Per-event edge and vertex rows, NULL-ended edges and NULL ids removed.

    One scan of ``events`` produces both kinds of rows, so the edge weights and
    the vertex set come out of a single aggregation instead of several unions.
    ``carry`` names event columns copied onto every row (a batch id, a day).
    """
    rows = events.select(
        *carry,
        F.inline(_element_rows(F.col("user_id"), F.col("seller_id"), F.col("product_id"), F.col("action_type"))),
    )
    return rows.where(F.col("src").isNotNull() & (F.col("dst").isNotNull() | ~F.col("is_edge")))


def graph_elements(events: DataFrame) -> DataFrame:
    """Distinct edges with their weights and distinct typed vertices, in one table.

    Columns ``is_edge, src, dst, type, weight``; vertex rows have ``dst`` NULL,
    ``src`` the vertex id and ``type`` its role.  Partial aggregation runs before
    the shuffle, so a hot user or product only ships one row per map task.
    """
    return element_rows(events).groupBy("is_edge", "src", "dst", "type").agg(F.count(F.lit(1)).alias("weight"))


@dataclass(frozen=True)
class Graph:
    """A graph held as one element table (see :func:`graph_elements`)."""

    elements: DataFrame

    @property
    def edges(self) -> DataFrame:
        """``src, dst, type, weight``: one row per distinct typed edge."""
        return self.elements.where(F.col("is_edge")).select("src", "dst", "type", "weight")

    @property
    def vertices(self) -> DataFrame:
        """``id, type``: one row per distinct typed vertex."""
        return self.elements.where(~F.col("is_edge")).select(F.col("src").alias("id"), "type")

    def degrees(self) -> DataFrame:
        """Vertices with ``in_degree, out_degree, degree`` (see :func:`element_degrees`)."""
        return element_degrees(self.elements)

    def checkpointed(self) -> "Graph":
        """The same graph with its element table materialised in the checkpoint folder.

        Use it when a job reads edges and degrees several times, so the events
        are decoded and aggregated once.  Reliable checkpoints survive the loss
        of executors.
        """
        return Graph(self.elements.checkpoint(eager=True))


def build_graph(events: DataFrame) -> Graph:
    """The cumulative graph of a set of decoded events."""
    return Graph(graph_elements(events))


def graph_from_tables(edges: DataFrame, vertices: DataFrame) -> Graph:
    """A graph from an edge table ``src, dst, type, weight`` and a vertex table ``id, type``."""
    e = edges.select(F.lit(True).alias("is_edge"), "src", "dst", "type", "weight")
    v = vertices.select(
        F.lit(False).alias("is_edge"),
        F.col("id").alias("src"),
        F.lit(None).cast("string").alias("dst"),
        "type",
        F.lit(1).cast("long").alias("weight"),
    )
    return Graph(e.unionByName(v))


def edges(events: DataFrame) -> DataFrame:
    """Weighted typed edges ``src, dst, type, weight`` of a set of events."""
    return build_graph(events).edges


def vertices(events: DataFrame) -> DataFrame:
    """Distinct typed vertices ``id, type`` of a set of events."""
    return build_graph(events).vertices


def element_degrees(elements: DataFrame) -> DataFrame:
    """Degrees of every vertex from an element table, in one aggregation on ``id``.

    Each distinct edge adds an out-degree to its source and an in-degree to its
    target; each vertex row contributes its type.  Grouping on ``id`` then
    yields the degrees and the (at most three) roles of the id, and one output
    row per role.  Ids that are only edge ends without a vertex row are left out.
    """
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    no_type = F.lit(None).cast("string")

    def part(id_col: Column, in_c: Column, out_c: Column, typ: Column) -> Column:
        return F.struct(id_col.alias("id"), in_c.alias("i"), out_c.alias("o"), typ.alias("t"))

    contributions = elements.select(
        F.inline(
            F.when(
                F.col("is_edge"),
                F.array(part(F.col("src"), zero, one, no_type), part(F.col("dst"), one, zero, no_type)),
            ).otherwise(F.array(part(F.col("src"), zero, zero, F.col("type"))))
        )
    )
    per_id = contributions.groupBy("id").agg(
        F.sum("i").alias("in_degree"),
        F.sum("o").alias("out_degree"),
        F.collect_set("t").alias("types"),
    )
    return per_id.select(
        "id",
        F.explode("types").alias("type"),
        "in_degree",
        "out_degree",
        (F.col("in_degree") + F.col("out_degree")).alias("degree"),
    )


def degrees(events: DataFrame) -> DataFrame:
    """``id, type, in_degree, out_degree, degree`` for every vertex of the events' graph."""
    return build_graph(events).degrees()


def in_degrees(edge_table: DataFrame) -> DataFrame:
    """``id, in_degree``: distinct edges received, per edge target."""
    return edge_table.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))


def out_degrees(edge_table: DataFrame) -> DataFrame:
    """``id, out_degree``: distinct edges sent, per edge source."""
    return edge_table.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))


def merge_edges(*edge_tables: DataFrame) -> DataFrame:
    """Sum the weights of several edge tables per ``(src, dst, type)``.

    Weights add across batches; a NULL type is a key value of its own.
    """
    union = edge_tables[0].select("src", "dst", "type", "weight")
    for other in edge_tables[1:]:
        union = union.unionByName(other.select("src", "dst", "type", "weight"))
    return union.groupBy("src", "dst", "type").agg(F.sum("weight").cast("long").alias("weight"))


def merge_graphs(previous: Graph, delta: Graph) -> Graph:
    """The graph of all events of ``previous`` and ``delta``: weights add, vertices unite."""
    union = previous.elements.unionByName(delta.elements)
    merged = union.groupBy("is_edge", "src", "dst", "type").agg(F.sum("weight").cast("long").alias("weight"))
    return Graph(merged)
