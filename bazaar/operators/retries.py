"""Batches of the archive that a retry stored more than once.

Storing a batch ``g`` times multiplies the copies of each of its rows by ``g``.
So ``g`` divides all these counts, and their greatest common divisor tells how
often the batch was stored.  Events may repeat within a batch, too: they stay, as
long as any row of the batch stands alone or in a number that ``g`` doesn't fit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Steps after which Euclid's algorithm has ended for any two 64-bit numbers.
_EUCLID_STEPS = 92


def greatest_divisor(numbers: Column | str) -> Column:
    """The greatest number that divides all positive integers of an array."""

    def both(a: Column, b: Column) -> Column:
        pair = lambda x, y: F.struct(x.alias("a"), y.alias("b"))
        step = lambda p, _: F.when(p["b"] == 0, pair(p["a"], p["b"])).otherwise(pair(p["b"], p["a"] % F.nullif(p["b"], F.lit(0))))
        return F.aggregate(F.sequence(F.lit(1), F.lit(_EUCLID_STEPS)), pair(a, b), step)["a"]

    return F.aggregate(numbers, F.lit(0).cast("long"), both)


def count_copies(archive: DataFrame) -> DataFrame:
    """Each distinct row of the archive once, with its number of ``copies``."""
    return archive.groupBy(*archive.columns).agg(F.count(F.lit(1)).alias("copies"))


def times_stored(counted: DataFrame) -> DataFrame:
    """``batch_id, times``: how often each batch was stored, from the counted rows.

    The different counts of a batch are few: their sum is at most its number of rows.
    """
    return counted.groupBy("batch_id").agg(greatest_divisor(F.collect_set("copies")).alias("times"))


def without_retries(counted: DataFrame, times: DataFrame) -> DataFrame:
    """The archive as if every batch had been stored once."""
    columns = [c for c in counted.columns if c != "copies"]
    stored = times.select(F.col("batch_id").alias("stored_id"), "times")
    copies = F.explode(F.sequence(F.lit(1).cast("long"), F.expr("copies div times"))).alias("copy")
    return counted.join(stored, F.col("batch_id").eqNullSafe(F.col("stored_id"))).select(*columns, copies).drop("copy")
