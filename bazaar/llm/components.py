"""Connected components of a large, undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Each ``node`` of the links ``a``-``b`` with the least node it can reach, ``component``.

    Every round hands each node the least label among its neighbours and then
    the label of that label, so that long chains shorten by half.  It ends when
    no label changes; labels only fall, so it always does.  Without links the
    result is empty.
    """
    both = stored(
        links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "component-links"
    )
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "labels")
    while True:
        heard = (
            both.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("heard"))
        )
        lowered = labels.join(heard, "node").select("node", "component", F.least("component", "heard").alias("new"))
        onward = labels.select(F.col("node").alias("new"), F.col("component").alias("onward"))
        following = stored(
            lowered.join(onward, "new", "left").select(
                "node", F.least("new", "onward").alias("component"), (F.least("new", "onward") < F.col("component")).alias("moved")
            ),
            "labels",
        )
        if following.where("moved").isEmpty():
            return labels
        labels = following.select("node", "component")
