"""Daily and backfill loads of the track dimension.

Daily load of day D: read only D's landings (the day filter reaches the
scan), quarantine invalid documents, take each playlist's snapshot landing,
flatten, conform to the staging widths (over-wide rows quarantined),
deduplicate per key, reload staging, upsert with the clock D 00:00 and
publish a new dimension version.

Backfill of a span: the same steps for every day at once, with no loop over
days. Applying days in order leaves each key with the values of its last
charted day, so one winner per key (latest day, then playlist, position),
stamped with that day's midnight, equals the day-by-day result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartflow.functions.dates import midnight
from chartflow.operators import landings as L
from chartflow.operators.merge import merge_upsert
from chartflow.operators.quality import conform_to_staging, dedupe_by_key, origin_sort_key, require_columns
from chartflow.operators.summary import count_by_artist
from chartflow.schemas import BUSINESS_COLUMNS, CHART_COLUMNS, DIMENSION_COLUMNS, ORIGIN_COLUMNS
from chartflow.session import scratch_path
from chartflow.sources import catalog


def as_date(day) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))


def accepted_rows(chart: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Chart rows conformed to staging text and widths: ``(accepted, rejects)``."""
    rows, rejects = conform_to_staging(chart.select(*BUSINESS_COLUMNS, *ORIGIN_COLUMNS, "doc_id"))
    return rows, rejects


def key_winners(accepted: DataFrame) -> DataFrame:
    """One staged row per key (latest day, playlist, position), clock = its day's midnight."""
    batch = dedupe_by_key(accepted.select(*BUSINESS_COLUMNS, *ORIGIN_COLUMNS), ["track_id"])
    return batch.withColumn("_clock", midnight(F.col("snapshot_date")))


def dimension_from_chart(dim: DataFrame, chart: DataFrame, preserve_created_at: bool = False) -> DataFrame:
    """The dimension after applying every day of ``chart`` in order (see module doc).

    With ``preserve_created_at``, matched rows keep their stored
    ``created_at`` and new keys get the midnight of their first accepted
    day, found in the same aggregate as the winner.
    """
    accepted, _ = accepted_rows(chart)
    if not preserve_created_at:
        return merge_upsert(dim, key_winners(accepted), now="_clock")
    values = [c for c in BUSINESS_COLUMNS if c != "track_id"] + ORIGIN_COLUMNS
    packed = F.struct(*[e.alias(f"_o{i}") for i, e in enumerate(origin_sort_key())], *[F.col(c) for c in values])
    best = accepted.groupBy("track_id").agg(F.min(packed).alias("_b"), F.min("snapshot_date").alias("_f"))
    batch = best.select("track_id", *[F.col(f"_b.{c}").alias(c) for c in values],
                        midnight(F.col("_b.snapshot_date")).alias("_clock"), midnight(F.col("_f")).alias("_first"))
    return merge_upsert(dim, batch, now="_clock", preserve_created_at=True, insert_clock="_first")


def write_quarantine(df: DataFrame, path: str) -> None:
    """Store set-aside rows under ``path``, replacing those of the same days."""
    catalog.write_partitioned(df, path, ["snapshot_date"])


def daily_load(spark: SparkSession, landings: DataFrame, dim: DataFrame, day, db: str,
               quarantine: str, staging: str = "stg_tracks", dimension: str = "dim_tracks",
               buckets: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Load one snapshot day; returns ``(published dimension, artist summary of the day)``.

    ``db`` must hold the staging table (``create_chart_tables``); the new
    dimension is published as a version behind the view ``db.dimension``.
    """
    day = as_date(day)
    records = parsed_records(landings.where(F.col("snapshot_date") == F.lit(day)))
    write_quarantine(L.quarantined_records(records), f"{quarantine}/documents")
    chart = L.records_snapshot_chart(records)
    summary = count_by_artist(require_columns(chart, ["artist_name"]), by=["snapshot_date", "playlist_id"])
    accepted, rejects = accepted_rows(chart)
    write_quarantine(rejects, f"{quarantine}/rows")
    batch = dedupe_by_key(accepted.select(*BUSINESS_COLUMNS, *ORIGIN_COLUMNS), ["track_id"])
    staged = catalog.reload_staging(batch.select(*BUSINESS_COLUMNS), f"{db}.{staging}")
    clock = dt.datetime(day.year, day.month, day.day)
    new_dim = merge_upsert(dim, staged, now=clock).select(*DIMENSION_COLUMNS)
    catalog.publish_version(new_dim, f"{db}.{dimension}", buckets=buckets)
    return spark.table(f"{db}.{dimension}"), summary


def parsed_records(landings: DataFrame) -> DataFrame:
    """Landing records (status, flattened items, bodies of invalid landings), materialised.

    Documents are parsed once and the records written as Parquet in a new
    folder under the shared checkpoint root; the quarantine, the snapshot
    choice and the chart then read only the columns they need from it.
    """
    spark = landings.sparkSession
    path = scratch_path(spark, "records")
    records = L.landing_records(L.inspect_landings(landings))
    records.write.parquet(path)
    return spark.read.schema(records.schema).parquet(path)


def span_landings(landings: DataFrame, start, end) -> DataFrame:
    return landings.where(F.col("snapshot_date").between(F.lit(as_date(start)), F.lit(as_date(end))))


def write_chart_days(spark: SparkSession, chart: DataFrame, table: str, start, end) -> DataFrame:
    """Store chart rows in a table partitioned by day, replacing exactly the span's days.

    Days present in the rows are replaced by dynamic overwrite; days of the
    span that now have no rows are cleared with a static overwrite.
    """
    cols = [c for c in CHART_COLUMNS if c != "snapshot_date"] + ["snapshot_date"]
    ordered = chart.select(*cols)
    if not spark.catalog.tableExists(table):
        ordered.where(F.lit(False)).write.partitionBy("snapshot_date").format("parquet").saveAsTable(table)
    written = catalog.replace_partitions(ordered.hint("rebalance", "snapshot_date"), table, "snapshot_date")
    start, end = as_date(start), as_date(end)
    present = {r[0] for r in spark.table(table).where(
        F.col("snapshot_date").between(F.lit(start), F.lit(end))).select("snapshot_date").distinct().collect()}
    stale = [d for d in present if d not in written]
    if stale:
        catalog.clear_partitions(spark, table, "snapshot_date", [d.isoformat() for d in stale])
    return spark.table(table)


def backfill(spark: SparkSession, landings: DataFrame, dim: DataFrame, start, end, db: str,
             quarantine: str, dimension: str = "dim_tracks", chart_table: str = "chart_rows",
             buckets: int | None = None) -> DataFrame:
    """Apply every day of ``[start, end]`` to ``dim`` in one pass; returns the published dimension."""
    records = parsed_records(span_landings(landings, start, end))
    write_quarantine(L.quarantined_records(records), f"{quarantine}/documents")
    chart = write_chart_days(spark, L.records_snapshot_chart(records), f"{db}.{chart_table}", start, end)
    chart = chart.where(F.col("snapshot_date").between(F.lit(as_date(start)), F.lit(as_date(end))))
    write_quarantine(accepted_rows(chart)[1], f"{quarantine}/rows")
    new_dim = dimension_from_chart(dim, chart).select(*DIMENSION_COLUMNS)
    catalog.publish_version(new_dim, f"{db}.{dimension}", buckets=buckets)
    return spark.table(f"{db}.{dimension}")


def backfill_artist_summaries(spark: SparkSession, chart: DataFrame, path: str) -> DataFrame:
    """Per-day, per-playlist artist counts written as day partitions (only the days present)."""
    counts = count_by_artist(chart, by=["snapshot_date", "playlist_id"])
    catalog.write_partitioned(counts, path, ["snapshot_date"])
    return spark.read.schema(counts.schema).parquet(path).select("snapshot_date", "playlist_id", "artist_name", "cantidad")


def backfill_snapshots(spark: SparkSession, landings: DataFrame, dim: DataFrame, start, end, db: str,
                       quarantine: str, summaries: str, dimension: str = "dim_tracks",
                       chart_table: str = "chart_rows", buckets: int | None = None) -> tuple[DataFrame, DataFrame]:
    """The catch-up run: backfill the dimension and write per-day artist summaries of the span.

    Returns ``(published dimension, summaries read back)``; both come from
    the one parse of the span's documents done by ``backfill``.
    """
    new_dim = backfill(spark, landings, dim, start, end, db, quarantine, dimension, chart_table, buckets)
    chart = spark.table(f"{db}.{chart_table}").where(
        F.col("snapshot_date").between(F.lit(as_date(start)), F.lit(as_date(end))))
    return new_dim, backfill_artist_summaries(spark, chart, summaries)
