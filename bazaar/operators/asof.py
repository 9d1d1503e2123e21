"""The last known value before an instant, per key.

Time is cut into buckets, so that the rows of a hot key are spread over many
tasks.  Within a bucket the last value is found in time order; the value that a
bucket begins with comes from a table with one row per key and bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.times import floor_to


def last_before(rows: DataFrame, values: DataFrame, key: str, at: str, bucket_seconds: int = 3600) -> DataFrame:
    """All ``rows`` with ``previous_at`` and ``previous_value``, the last of ``values`` strictly before their time.

    ``rows`` have the columns ``key`` and ``at``, never NULL, and any others;
    ``values`` have ``key``, ``at`` and ``value``.  Of several values at one
    instant the least counts; without an earlier one both columns are NULL.
    """
    known = values.groupBy(key, at).agg(F.min("value").alias("value"))
    row_type = rows.select(F.struct(*rows.columns).alias("row")).schema["row"].dataType
    value = F.struct(F.col(at).alias("at"), "value")
    both = (
        rows.select(key, at, F.struct(*rows.columns).alias("row"), F.lit(None).cast(known.select(value.alias("v")).schema["v"].dataType).alias("known"))
        .unionByName(known.select(key, at, F.lit(None).cast(row_type).alias("row"), value.alias("known")))
        .withColumn("bucket", floor_to(at, bucket_seconds))
    )
    # at one instant the rows come first, so that they don't see its value
    so_far = Window.partitionBy(key, "bucket").orderBy(at, F.col("known").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    within = both.withColumn("last", F.last("known", ignorenulls=True).over(so_far)).where(F.col("row").isNotNull())
    earlier = Window.partitionBy("carried_key").orderBy("carried_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        both.groupBy(F.col(key).alias("carried_key"), F.col("bucket").alias("carried_bucket"))
        .agg(F.max("known").alias("known"))
        .select("carried_key", "carried_bucket", F.last("known", ignorenulls=True).over(earlier).alias("carried"))
    )
    joined = within.join(carried, (F.col(key) == F.col("carried_key")) & (F.col("bucket") == F.col("carried_bucket")))
    found = F.coalesce("last", "carried")
    return joined.select("row.*", found["at"].alias("previous_at"), found["value"].alias("previous_value"))
