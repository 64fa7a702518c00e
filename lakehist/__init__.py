"""lakehist: Slowly Changing Dimension Type 2 history on Spark.

Raw CSV ingest, change-feed extraction by load mark, batch deduplication,
history merges with hard and soft deletes and schema drift, and
config-driven multi-table loads with a run log.  Every operator is a
DataFrame-to-DataFrame function built on Spark's public API.
"""

from lakehist.spec import TableSpec

__all__ = ["TableSpec"]
