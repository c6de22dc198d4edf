"""Landing-level monitoring: lateness, replays, HTTP status and chart length.

These read only landing metadata and the per-landing status, so the
shuffles carry narrow rows; bodies are compared through SHA-256 digests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartflow.operators.landings import rows_where


def distinct_landings(status: DataFrame) -> DataFrame:
    """One row per ``doc_id`` of narrow landing rows (copies are identical)."""
    return status.dropDuplicates(["doc_id"])


def lateness_days() -> F.Column:
    """Days between the snapshot day and the arrival date."""
    return F.date_diff(F.to_date("landed_at"), F.col("snapshot_date")).cast("int")


def landing_lateness(landings: DataFrame) -> DataFrame:
    """Per day: landings, late landings (a day or more) and the largest lateness."""
    meta = distinct_landings(landings.select("doc_id", "snapshot_date", "landed_at"))
    late = meta.withColumn("lateness", lateness_days())
    return late.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("n_landings"),
        F.count(F.when(F.col("lateness") >= 1, 1)).alias("n_late"),
        F.max("lateness").alias("max_lateness"),
    )


def duplicate_landings(landings: DataFrame) -> DataFrame:
    """Per (playlist, day): rows, landings, replayed landings, distinct and null bodies."""
    per_doc = landings.select(
        "playlist_id", "snapshot_date", "doc_id", F.unhex(F.sha2("body", 256)).alias("_h")
    ).groupBy("playlist_id", "snapshot_date", "doc_id").agg(
        F.count(F.lit(1)).alias("_copies"), F.first("_h", ignorenulls=True).alias("_h"))
    return per_doc.groupBy("playlist_id", "snapshot_date").agg(
        F.sum("_copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_landings"),
        F.count(F.when(F.col("_copies") > 1, 1)).alias("n_replayed"),
        F.count_distinct("_h").alias("n_bodies"),
        F.count(F.when(F.col("_h").isNull(), 1)).alias("n_null_bodies"),
    )


def fetch_status_summary(status: DataFrame) -> DataFrame:
    """Landings per day and HTTP status, split into valid and invalid documents."""
    meta = distinct_landings(status.select("doc_id", "snapshot_date", "status_code", "valid"))
    return meta.groupBy("snapshot_date", "status_code").agg(
        F.count(F.lit(1)).alias("n_landings"),
        F.count(F.when(F.col("valid"), 1)).alias("n_valid"),
        F.count(F.when(~F.col("valid"), 1)).alias("n_invalid"),
    )


def playlist_length_profile(inspected: DataFrame) -> DataFrame:
    """Length and distinct tracks of every valid landing, flagging long or repeating charts."""
    sized = inspected.select(
        "doc_id", "playlist_id", "snapshot_date", "valid",
        F.col("n_items").cast("int").alias("n_items"),
        F.size(F.array_distinct(F.transform("items", lambda x: x["full_track_id"]))).cast("int").alias("n_distinct"),
    )
    valid = rows_where(sized, F.col("valid"), ["doc_id", "playlist_id", "snapshot_date", "n_items", "n_distinct"])
    return distinct_landings(valid).select(
        "*", (F.col("n_items") > 50).alias("over_50"), (F.col("n_distinct") < F.col("n_items")).alias("has_repeats"))


def missing_snapshot_days(status: DataFrame, playlists: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per playlist, the unbroken ranges of days from ``first`` to ``last`` without a valid landing.

    ``n_failed`` counts the invalid landings of those days. Playlists that were
    never fetched miss every day; copies of a landing count once.
    """
    fetched = status.where(F.col("snapshot_date").between(F.lit(first), F.lit(last))).groupBy("playlist_id", "snapshot_date").agg(
        F.max("valid").alias("_usable"), F.count_distinct("doc_id").alias("_landings"))
    days = playlists.select("playlist_id", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("snapshot_date"))
    missing = (days.join(fetched, ["playlist_id", "snapshot_date"], "left")
               .where(~F.coalesce("_usable", F.lit(False))))
    place = F.row_number().over(Window.partitionBy("playlist_id").orderBy("snapshot_date"))
    return (missing.withColumn("_run", F.date_sub("snapshot_date", place))  # equal for days in a row
            .groupBy("playlist_id", "_run").agg(
                F.min("snapshot_date").alias("first_day"), F.max("snapshot_date").alias("last_day"),
                F.count("*").alias("n_days"), F.coalesce(F.sum("_landings"), F.lit(0)).alias("n_failed")).drop("_run"))
