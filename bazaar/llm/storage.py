"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bazaar.sources.workspace import fresh_dir


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` to a new shared folder and read it back.

    Cuts the lineage: what follows neither recomputes ``frame`` nor depends on
    an executor that may be lost.  The read-back table also has a known size,
    from which Spark picks join strategies.
    """
    spark = frame.sparkSession
    path = fresh_dir(spark, label)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
