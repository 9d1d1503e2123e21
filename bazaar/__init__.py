"""Marketplace interaction analytics on Spark.

Raw JSON event lines (users liking, wanting or buying products that sellers
offer) are decoded, aggregated into sliding-window activity statistics,
archived in Parquet and folded into a weighted graph of users, sellers and
products whose degree centrality drives rankings and dashboard views.

Sub-packages:

* ``functions`` - schemas and column expressions (decoding, exact sums, time parts).
* ``operators`` - DataFrame -> DataFrame building blocks (graph, windows, views, ...).
* ``sources``   - table readers, the event archive and the versioned graph snapshots.
* ``streaming`` - Structured Streaming jobs built from the same operators.
* ``plans``     - ready-made jobs of ``(spark, tables_dir)`` returning a DataFrame.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
