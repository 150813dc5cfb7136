"""Retail sales analytics on Spark DataFrames.

The package loads invoice-line exports, cleans them into a transactions table,
scores customers by recency, frequency and spend, reports top products and
monthly revenue, trains and serves ALS product recommendations, and moves
transactions through checkpointed Structured Streaming jobs.

Layout:

* ``basketry.sources``   -- reading exports (Parquet, CSV) and stacking them.
* ``basketry.functions`` -- column expressions (dates, ids, quartiles, JSON).
* ``basketry.operators`` -- DataFrame-to-DataFrame operators.
* ``basketry.streaming`` -- topics, stream-to-table ingestion, live aggregates.
* ``basketry.plans``     -- runnable jobs that compose operators over a data folder.
"""

__all__ = ["schema"]
