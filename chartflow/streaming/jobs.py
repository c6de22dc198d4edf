"""Streaming loads: dimension upsert, artist counts, quarantine and late alerts.

The incremental jobs keep a *landing store*: per micro-batch, the narrow
``landing_records`` of its landings (status, flattened items, and the body of
invalid ones), written under ``batch_id=<n>``. Because the snapshot of a
(playlist, day) is the latest valid landing over everything landed so far,
results are recomputed from the store rather than from the batch alone;
that makes them independent of arrival order and batch boundaries.
"""

from __future__ import annotations

from collections.abc import Sized

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartflow.operators import landings as L
from chartflow.operators.fetches import lateness_days
from chartflow.operators.summary import count_by_artist
from chartflow.schemas import LANDING_SCHEMA
from chartflow.sources import catalog


def landing_stream(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    """Landing files under ``source`` as a stream, a bounded number of files per micro-batch."""
    return (spark.readStream.schema(LANDING_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source))


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def gathered_by_day(df: DataFrame, days: Sized) -> DataFrame:
    """``df`` dealt out so that each task writes one or a few of the ``days``.

    Otherwise every task would write a file for every day. A day with many
    playlists is shared by several tasks, as far as there are more tasks than days.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = F.pmod(F.xxhash64("playlist_id"), F.lit(max(1, tasks // max(1, len(days)))))
    return df.repartition(tasks, "snapshot_date", share)


def write_by_day(df: DataFrame, root: str, batch_id: int, days: Sized) -> None:
    """Write one micro-batch's rows, which belong to ``days``, under ``root/snapshot_date=<day>/batch_id=<n>``.

    Day folders come first, so a later batch lists only the days it touches;
    dynamic overwrite replaces exactly this batch's folders on a replay.
    """
    (gathered_by_day(df, days).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("snapshot_date", "batch_id").parquet(root))


def read_days(spark: SparkSession, root: str, days: list) -> DataFrame:
    """Stored rows of the given days (only those day folders are listed), with ``batch_id``."""
    paths = [f"{root}/snapshot_date={d.isoformat()}" for d in days]
    return spark.read.option("basePath", root).parquet(*paths)


def _days(df: DataFrame) -> list:
    # The days one micro-batch touches: a handful of dates, bounded by the batch.
    return [r[0] for r in df.select("snapshot_date").distinct().collect()]


def _store_batch(batch: DataFrame, batch_id: int, store: str) -> list:
    """Store the batch's landing records by day; returns the days it touched."""
    records = L.landing_records(L.inspect_landings(batch)).persist()
    days = _days(records)
    if days:
        write_by_day(records, store, batch_id, days)
    records.unpersist()
    return days


def stream_upsert(spark: SparkSession, source: str, base_dim: DataFrame, store: str,
                  checkpoint: str, view: str, buckets: int | None = None, files_per_batch: int = 1) -> DataFrame:
    """Keep the track dimension current as landings arrive; returns the published view.

    See ``chartflow.streaming.upsert``: each micro-batch publishes a new
    version behind ``view``; ``store`` holds the candidate log and versions' state.
    """
    from chartflow.streaming import upsert

    return upsert.stream_upsert(spark, source, base_dim, store, checkpoint, view, buckets, files_per_batch)


def stream_artist_counts(spark: SparkSession, source: str, store: str, checkpoint: str,
                         table: str, files_per_batch: int = 1) -> DataFrame:
    """Keep per-snapshot artist counts current; returns the counts table.

    Each micro-batch recomputes only the days it touched (from the store)
    and overwrites those day partitions; a later landing therefore replaces
    the counts of the one it supersedes, and late landings update their own day.
    """
    def recount(batch: DataFrame, batch_id: int) -> None:
        days = _store_batch(batch, batch_id, store)
        if not days:
            return
        touched = read_days(spark, store, days).drop("batch_id")
        counts = count_by_artist(L.records_snapshot_chart(touched), by=["snapshot_date", "playlist_id"])
        ordered = counts.select("playlist_id", "artist_name", "cantidad", "snapshot_date")
        if not spark.catalog.tableExists(table):
            ordered.where(F.lit(False)).write.partitionBy("snapshot_date").format("parquet").saveAsTable(table)
        counted = catalog.replace_partitions(gathered_by_day(ordered, days), table, "snapshot_date")
        present = set(_days(spark.table(table).where(F.col("snapshot_date").isin(days))))
        stale = [d.isoformat() for d in present - counted]
        if stale:
            catalog.clear_partitions(spark, table, "snapshot_date", stale)

    _run(landing_stream(spark, source, files_per_batch).writeStream.foreachBatch(recount), checkpoint)
    return spark.table(table).select("snapshot_date", "playlist_id", "artist_name", "cantidad")


def stream_quarantine(spark: SparkSession, source: str, out: str, checkpoint: str,
                      files_per_batch: int = 1) -> DataFrame:
    """Set invalid landings aside, with reason and body, as they arrive; returns the quarantine.

    A plain streaming query: the file sink commits each micro-batch exactly
    once, and streaming deduplication on ``doc_id`` (state holds only the
    ids of invalid landings) drops replayed copies in later batches.
    """
    inspected = L.inspect_landings(landing_stream(spark, source, files_per_batch))
    bad = L.quarantined_documents(inspected)
    _run(bad.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint)
    return spark.read.parquet(out)


def stream_late_landing_alerts(spark: SparkSession, source: str, store: str, alerts: str,
                               checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Flag landings that arrive a day or more after their snapshot day.

    ``had_snapshot_before`` tells whether the same playlist and day has a
    landing with an earlier ``landed_at``. Each batch re-flags the late
    landings of the playlist-days it touches, and the final flag is the
    latest (largest) one, so the answer does not depend on arrival order.
    """
    def flag(batch: DataFrame, batch_id: int) -> None:
        meta = batch.select("doc_id", "playlist_id", "snapshot_date", "landed_at").dropDuplicates(["doc_id"])
        meta = meta.persist()
        days = _days(meta)
        if not days:
            meta.unpersist()
            return
        write_by_day(meta, store, batch_id, days)
        keys = meta.select("playlist_id", "snapshot_date").distinct()
        # Every landing so far of the playlist-days this batch touched: a landing that
        # arrives out of order can turn an earlier alert's flag on, so all late
        # landings of those playlist-days are re-flagged.
        scope = read_days(spark, store, days).drop("batch_id").join(keys, ["playlist_id", "snapshot_date"],
                                                                    "left_semi")
        late = (scope.withColumn("lateness_days", lateness_days()).where(F.col("lateness_days") >= 1)
                .dropDuplicates(["doc_id"]))
        first = scope.groupBy("playlist_id", "snapshot_date").agg(F.min("landed_at").alias("_first"))
        out = late.join(first, ["playlist_id", "snapshot_date"], "left").select(
            "doc_id", "playlist_id", "snapshot_date", "landed_at", "lateness_days",
            F.coalesce(F.col("_first") < F.col("landed_at"), F.lit(False)).alias("had_snapshot_before"))
        out.write.mode("overwrite").parquet(f"{alerts}/batch_id={batch_id}")
        meta.unpersist()

    _run(landing_stream(spark, source, files_per_batch).writeStream.foreachBatch(flag), checkpoint)
    found = spark.read.parquet(alerts)
    return found.groupBy("doc_id").agg(
        F.first("playlist_id").alias("playlist_id"), F.first("snapshot_date").alias("snapshot_date"),
        F.first("landed_at").alias("landed_at"), F.first("lateness_days").alias("lateness_days"),
        F.max("had_snapshot_before").alias("had_snapshot_before"))
