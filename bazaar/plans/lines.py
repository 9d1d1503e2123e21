"""Jobs over the landed raw lines: decoding, quality, the event graph and its views.

Every line counts, resent copies included: the graph and statistics describe
what arrived.  Each job decodes the lines it needs in one pass; jobs that read
the graph twice (edges and degrees) materialise its element table once.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions.events import decode_events
from bazaar.functions.measures import summable
from bazaar.functions.schemas import BUY
from bazaar.functions.times import utc_date
from bazaar.operators import graph as G
from bazaar.operators import profiles, quality, trends, views
from bazaar.operators import windows as W
from bazaar.sources.tables import read_lines, read_table
from bazaar.sources.workspace import checkpoint_root, fresh_dir

log = logging.getLogger(__name__)


def decoded_lines(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """The landed lines decoded into events, carrying the ``keep`` line columns."""
    return decode_events(read_lines(spark, tables_dir), keep=keep)


def events_of_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded events of all lines, without line metadata."""
    return decoded_lines(spark, tables_dir, keep=())


def line_graph(spark: SparkSession, tables_dir: str) -> G.Graph:
    """The cumulative graph of every landed line (lazy)."""
    return G.build_graph(events_of_lines(spark, tables_dir))


def materialised_line_graph(spark: SparkSession, tables_dir: str) -> G.Graph:
    """The same graph with its element table written once to the checkpoint folder."""
    checkpoint_root(spark)
    return line_graph(spark, tables_dir).checkpointed()


# -- decoding and quality --------------------------------------------------


def event_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line decoded into the eight event fields and ``event_time``, keyed by ``line_id``."""
    return decoded_lines(spark, tables_dir)


def unparsable_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of lines that decode to no field at all, written as a Parquet table and read back."""
    from bazaar.sources.workspace import fresh_dir

    bad = quality.unparsable_lines(decoded_lines(spark, tables_dir, keep=("line_id", "source_file", "value")))
    path = fresh_dir(spark, "quarantine")
    bad.write.parquet(path)
    return spark.read.schema("line_id bigint, source_file string, value string").parquet(path)


def bad_event_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events whose timestamp text is present but unreadable."""
    return quality.bad_event_times(decoded_lines(spark, tables_dir, keep=("line_id", "landed_at")))


def duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line texts that landed more than once (producer resends)."""
    return quality.duplicate_lines(read_lines(spark, tables_dir))


def invalid_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded events whose price is missing, NaN or negative."""
    return quality.invalid_prices(decoded_lines(spark, tables_dir))


def graph_excluded_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and per-event edge rows that the graph leaves out for a NULL id."""
    return quality.graph_excluded_events(events_of_lines(spark, tables_dir))


def product_category_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products reported under several categories, with their main category."""
    return quality.product_category_spread(events_of_lines(spark, tables_dir))


# -- the graph -------------------------------------------------------------


def graph_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted typed edges of the user-seller-product graph."""
    return line_graph(spark, tables_dir).edges


def graph_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct typed vertices of the graph."""
    return line_graph(spark, tables_dir).vertices


def graph_in_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct typed edges received per edge target."""
    return G.in_degrees(line_graph(spark, tables_dir).edges)


def graph_out_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct typed edges sent per edge source."""
    return G.out_degrees(line_graph(spark, tables_dir).edges)


def graph_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Degree centrality of every vertex."""
    return line_graph(spark, tables_dir).degrees()


def top_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 80 most connected vertices across all types, ranked."""
    return views.top_vertices(line_graph(spark, tables_dir).degrees(), 80)


def vertices_of_type(spark: SparkSession, tables_dir: str, vertex_type: str = "seller") -> DataFrame:
    """All vertices of one type (sellers by default) with whole-graph degrees."""
    return views.vertices_of_type(line_graph(spark, tables_dir).degrees(), vertex_type)


def rank_within_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most connected vertices of each type, with their type's size."""
    return views.rank_within_type(line_graph(spark, tables_dir).degrees(), 10)


def top_subgraph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges among the 80 most connected vertices, whole-graph weights."""
    g = materialised_line_graph(spark, tables_dir)
    top = views.top_vertices(g.degrees(), 80)
    return views.induced_subgraph(g.edges, top)


def top_triplets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges among the 80 most connected vertices with both ends' degrees."""
    g = materialised_line_graph(spark, tables_dir)
    deg = g.degrees()
    top = views.top_vertices(deg, 80)
    sub = views.induced_subgraph(g.edges, top)
    # both ends are top vertices, so their degrees come from the top-80 rows
    return views.triplets(sub, top, ("degree",))


def graph_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices per type, all vertices, distinct edges and total weight."""
    g = materialised_line_graph(spark, tables_dir)
    return views.graph_summary(g.vertices, g.edges)


def edges_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct edges and total weight per relation type."""
    return views.edges_by_type(line_graph(spark, tables_dir).edges)


def degree_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of vertices per type and total degree."""
    return views.degree_histogram(line_graph(spark, tables_dir).degrees())


def heaviest_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 heaviest edges of each relation type."""
    return views.heaviest_edges(line_graph(spark, tables_dir).edges, 20)


def shared_id_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids that appear in more than one vertex role."""
    return views.shared_id_roles(line_graph(spark, tables_dir).degrees())


def product_seller_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sellers and offers per product, with the main seller."""
    return profiles.product_seller_counts(line_graph(spark, tables_dir).edges)


# -- windows and profiles --------------------------------------------------


def window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30 s windows sliding by 10 s: actions and exact price totals per action type."""
    return W.window_stats(events_of_lines(spark, tables_dir))


def window_stats_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sliding-window activity per user city."""
    return W.window_stats(events_of_lines(spark, tables_dir), by=("user_city",))


def window_stats_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sliding-window activity per product category and action type."""
    return W.window_stats(events_of_lines(spark, tables_dir), by=("product_cat", "action_type"))


def minute_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tumbling one-minute windows per action type."""
    return W.window_stats(events_of_lines(spark, tables_dir), size="1 minute", slide=None)


def hourly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly activity per action type with distinct active users."""
    return W.hourly_stats(events_of_lines(spark, tables_dir))


def approx_window_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct users per sliding window and action type."""
    return W.approx_window_users(events_of_lines(spark, tables_dir))


def seller_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per seller: products, events, purchases, purchase value and buyers."""
    return profiles.seller_reach(events_of_lines(spark, tables_dir))


def product_action_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: events by action code, users and purchase value."""
    return profiles.product_action_profile(events_of_lines(spark, tables_dir))


def user_activity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: events by action, products, cities, first and last activity."""
    return profiles.user_activity_profile(events_of_lines(spark, tables_dir))


def city_category_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity cube over user city and product category."""
    return profiles.city_category_cube(events_of_lines(spark, tables_dir))


def purchase_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: likers, wanters, buyers and buyers after liking."""
    return profiles.purchase_funnel(events_of_lines(spark, tables_dir))


def approx_heavy_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products holding at least 1% of the events."""
    return profiles.heavy_products(events_of_lines(spark, tables_dir), 0.01)


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 price per product category."""
    return profiles.price_quantiles(events_of_lines(spark, tables_dir))


def landing_lag_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingestion delay per landing hour."""
    checkpoint_root(spark)
    return profiles.landing_lag_stats(decoded_lines(spark, tables_dir, keep=("landed_at",)))


# -- growth over landing days ----------------------------------------------


def _events_by_landing_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint_root(spark)
    decoded = decoded_lines(spark, tables_dir, keep=("landed_at",))
    # growth reads the events in several passes: decode once, keep the five columns they use
    narrow = decoded.select(utc_date("landed_at").alias("day"), "user_id", "seller_id", "product_id", "action_type")
    return narrow.checkpoint(eager=True)


def daily_graph_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of the cumulative graph at the end of each landing day."""
    from bazaar.operators import growth

    sizes = growth.cumulative_graph_sizes(_events_by_landing_day(spark, tables_dir), "day")
    return sizes.select(F.col("step").alias("day"), "nb_vertices", "nb_edges", "total_weight")


def daily_top_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most connected vertices of the cumulative graph at the end of each landing day."""
    from bazaar.operators import growth

    top = growth.top_vertices_per_step(_events_by_landing_day(spark, tables_dir), "day", 10)
    return top.select(F.col("step").alias("day"), "rank", "id", "type", "degree")


def seller_daily_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth of each seller per landing day: products newly offered and purchase value."""
    checkpoint_root(spark)
    decoded = decoded_lines(spark, tables_dir, keep=("landed_at",))
    day = utc_date("landed_at").alias("day")
    return trends.seller_days(decoded.select(day, "seller_id", "product_id", "action_type", "price").checkpoint())


def category_price_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median price per category and event day, against the day before."""
    checkpoint_root(spark)
    day = utc_date("event_time").alias("day")
    return trends.median_price_drift(events_of_lines(spark, tables_dir).select(day, "product_cat", "price").checkpoint())


def user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per first day of activity, the share of users active again each day after, over archive and lines."""
    stored = read_table(spark, tables_dir, "event_archive")
    both = [e.select("user_id", utc_date("event_time").alias("day")) for e in (stored, events_of_lines(spark, tables_dir))]
    return trends.retention(both[0].unionByName(both[1]))


# -- iterative graph algorithms ----------------------------------------------


def vertex_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of every vertex id on the distinct typed edges."""
    from bazaar.operators.centrality import pagerank

    g = materialised_line_graph(spark, tables_dir)
    return pagerank(g.edges, g.vertices)


def vertex_pagerank_weighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank in which each link counts with its number of interactions."""
    from bazaar.operators.centrality import pagerank

    g = materialised_line_graph(spark, tables_dir)
    return pagerank(g.edges, g.vertices, weight=F.col("weight"))


def graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected communities of users, sellers and products, edge direction ignored."""
    from bazaar.operators.centrality import component_sizes, connected_components

    g = materialised_line_graph(spark, tables_dir)
    components = component_sizes(connected_components(g.edges, g.vertices))
    return g.vertices.join(components, "id").select("id", "type", "component", "component_size")


def graph_core_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How deep every vertex lies in the densely linked heart of the graph."""
    from bazaar.operators.centrality import core_numbers

    g = materialised_line_graph(spark, tables_dir)
    return g.vertices.join(core_numbers(g.edges, g.vertices), "id").select("id", "type", "core_number")


def seller_hops(spark: SparkSession, tables_dir: str, seller: str = "sel_000001") -> DataFrame:
    """How many steps through shared products every vertex is from one seller."""
    from bazaar.operators.centrality import hops_from

    g = materialised_line_graph(spark, tables_dir)
    return g.vertices.join(hops_from(g.edges, g.vertices, seller), "id").select("id", "type", "hops")


def purchase_price_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every purchase with the last price known for its product before, from lines and archive, and the change."""
    from bazaar.operators.asof import last_before

    columns = ["product_id", "event_time", "price"]
    events = decoded_lines(spark, tables_dir).select("line_id", "action_type", *columns)
    placed = F.col("product_id").isNotNull() & F.col("event_time").isNotNull()
    prices = events.select(*columns).unionByName(read_table(spark, tables_dir, "event_archive").select(*columns))
    known = prices.where(placed & summable("price")).withColumnRenamed("price", "value")
    purchases = events.where(placed & (F.col("action_type") == BUY)).select("line_id", *columns)
    change = F.when(~F.isnan("price"), F.col("price") - F.col("previous_value"))
    return last_before(purchases, known, "product_id", "event_time").select(
        "line_id",
        "product_id",
        F.col("event_time").alias("bought_at"),
        "price",
        "previous_at",
        F.col("previous_value").alias("previous_price"),
        change.alias("price_change"),
    )


# -- recommendations ------------------------------------------------------------


def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten products for each user that they have not touched yet.

    Each user's newest product is held out to measure the model.  The model and its hit rate, beside that of the
    most popular products, are stored under the checkpoint folder; the log says where.
    """
    from bazaar.operators import recommend

    root = fresh_dir(spark, "recommendations")
    split = recommend.hold_out_newest(recommend.interests(decoded_lines(spark, tables_dir))).checkpoint()
    known = split.where(~F.col("held_out"))
    if known.isEmpty():
        return spark.createDataFrame([], "user_id string, rank int, product_id string, score double")
    recommend.Recommender.train(known).save(f"{root}/model")
    recommend.Recommender.load(spark, f"{root}/model").recommend(known).write.parquet(f"{root}/recommended")
    recommended = spark.read.parquet(f"{root}/recommended")
    recommend.hit_rates(recommended, split).write.json(f"{root}/hit_rates")
    rates = spark.read.schema("users long, hit_rate double, popular_hit_rate double").json(f"{root}/hit_rates").first()
    log.info(
        "%s: hit rate %.4f over %d users, %.4f with the most popular products", root, rates.hit_rate, rates.users, rates.popular_hit_rate
    )
    return recommended
