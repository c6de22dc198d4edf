"""chartflow: music-chart snapshot ETL and analytics on Spark.

Landed playlist documents (nested JSON) are validated, flattened into chart
rows, conformed to a staging table, deduplicated and upserted into a track
dimension with audit timestamps. Per-artist summaries, HTML reports and chart
analytics are computed from the same chart rows, as daily batches, one-pass
backfills or Structured Streaming jobs.

Every operator is a function from DataFrames to DataFrames; I/O lives in
``chartflow.sources`` and the runnable jobs in ``chartflow.jobs``.
"""

__all__ = ["schemas", "session"]
