"""Fixed schemas of the inputs and of the published tables.

Every read in the library passes one of these explicitly: nothing is inferred,
so an empty folder reads as zero rows and a drifting file fails loudly.
"""

from pyspark.sql import types as T

# The eight event fields carried by each JSON line, in wire order.
EVENT_TEXT_FIELDS = (
    "timestamp",
    "user_id",
    "user_city",
    "product_id",
    "product_cat",
    "seller_id",
    "action_type",
)
EVENT_FIELDS = EVENT_TEXT_FIELDS + ("price",)

EVENT_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in EVENT_TEXT_FIELDS]
    + [T.StructField("price", T.DoubleType(), True)]
)

# Raw landed lines: one JSON text per row with its landing metadata.
LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), True),
        T.StructField("landed_at", T.TimestampType(), True),
        T.StructField("source_file", T.StringType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)

# Decoded events as archived: the eight fields, the parsed time and the batch.
ARCHIVE_SCHEMA = T.StructType(
    list(EVENT_SCHEMA.fields)
    + [
        T.StructField("event_time", T.TimestampType(), True),
        T.StructField("batch_id", T.LongType(), True),
    ]
)

SNAPSHOT_EDGE_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("source", T.StringType(), True),
        T.StructField("target", T.StringType(), True),
        T.StructField("type", T.StringType(), True),
        T.StructField("weight", T.LongType(), True),
    ]
)

SNAPSHOT_NODE_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("id", T.StringType(), True),
        T.StructField("type", T.StringType(), True),
    ]
)

SNAPSHOT_VERSION_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("written_at", T.TimestampType(), True),
        T.StructField("edges_complete", T.BooleanType(), True),
        T.StructField("nodes_complete", T.BooleanType(), True),
    ]
)

# Action codes of the marketplace: like, want, buy; sellers' offers.
LIKE, WANT, BUY = "AIME", "VOUT", "ACHAT"
OFFER = "PROPOSE"
INTEREST_ACTIONS = (LIKE, WANT, BUY)

# Vertex type labels.
USER, SELLER, PRODUCT = "user", "seller", "product"
