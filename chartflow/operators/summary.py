"""Per-artist summaries of chart rows.

All of these are partial + final hash aggregates on the artist (and day or
snapshot) key, so a very popular artist costs one partial row per task before
the shuffle. Windows are only used over already-aggregated rows, partitioned
by a snapshot or an artist, whose size is bounded by the number of days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SNAPSHOT_KEY = ["snapshot_date", "playlist_id"]


def named(chart: DataFrame) -> DataFrame:
    """Chart rows that name a primary artist."""
    return chart.where(F.col("artist_name").isNotNull())


def count_by_artist(chart: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Entries per primary artist (rows, not distinct tracks); null artists left out."""
    return named(chart).groupBy(*by, "artist_name").agg(F.count(F.lit(1)).alias("cantidad"))


def count_by_artist_per_day(chart: DataFrame) -> DataFrame:
    """Entries per artist per day over all playlists, with the playlists involved."""
    return named(chart).groupBy("snapshot_date", "artist_name").agg(
        F.count(F.lit(1)).alias("cantidad"),
        F.count_distinct("playlist_id").alias("n_playlists"),
    )


def sort_summary(summary: DataFrame, by: Sequence[str] = SNAPSHOT_KEY) -> DataFrame:
    """Number each group's artists by ascending binary name order (not by count)."""
    w = Window.partitionBy(*by).orderBy(F.col("artist_name").asc())
    return summary.withColumn("row_pos", F.row_number().over(w).cast("int"))


def preview_rows(df: DataFrame, position: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows of every group, by an existing 1-based position column."""
    return df.where(F.col(position) <= n)


def preview_chart_rows(chart: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` chart rows of every snapshot in playlist order."""
    return preview_rows(chart, "item_pos", n).select(
        "snapshot_date", "playlist_id", "item_pos", "track_id", "track_name", "artist_name",
        "album_name", "album_release_date", "album_popularity")


def top_artists_per_day(chart: DataFrame, k: int = 10) -> DataFrame:
    """Artists with the most entries each day; ties share a rank and are all kept.

    ``rnk`` is 1 + the number of artists that day with a larger count. The
    window runs over the day's aggregated artist counts (one row per artist
    charting that day), after partial aggregation.
    """
    daily = count_by_artist(chart, by=["snapshot_date"])
    w = Window.partitionBy("snapshot_date").orderBy(F.col("cantidad").desc())
    return daily.withColumn("rnk", F.rank().over(w).cast("int")).where(F.col("rnk") <= k)


def artist_footprint(chart: DataFrame) -> DataFrame:
    """Per artist: entries, distinct tracks, playlists and days, first/last day, best position."""
    return named(chart).groupBy("artist_name").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("full_track_id").alias("n_tracks"),
        F.count_distinct("playlist_id").alias("n_playlists"),
        F.count_distinct("snapshot_date").alias("n_days"),
        F.min("snapshot_date").alias("first_day"),
        F.max("snapshot_date").alias("last_day"),
        F.min("item_pos").cast("int").alias("best_pos"),
    )


def artist_rolling_7day_entries(chart: DataFrame, days: int = 7) -> DataFrame:
    """Entries per artist on each charting day and over the trailing calendar week."""
    daily = count_by_artist(chart, by=["snapshot_date"]).withColumnRenamed("cantidad", "entries_day")
    w = (Window.partitionBy("artist_name").orderBy(F.unix_date("snapshot_date"))
         .rangeBetween(-(days - 1), 0))
    return daily.withColumn("entries_7d", F.sum("entries_day").over(w)).select(
        "snapshot_date", "artist_name", "entries_day", "entries_7d")


def weekly_artist_summary(chart: DataFrame) -> DataFrame:
    """Entries, charting days and distinct tracks per artist per ISO week (Monday start)."""
    week = F.date_trunc("week", F.col("snapshot_date")).cast("date")
    return named(chart).groupBy(week.alias("week_start"), "artist_name").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("snapshot_date").alias("n_days"),
        F.count_distinct("full_track_id").alias("n_tracks"),
    )


def artist_share_per_snapshot(chart: DataFrame) -> DataFrame:
    """Each artist's share of the named entries of every snapshot."""
    counts = count_by_artist(chart, by=SNAPSHOT_KEY)
    total = F.sum("cantidad").over(Window.partitionBy(*SNAPSHOT_KEY))
    return counts.withColumn("share", F.col("cantidad") / total).select(
        "snapshot_date", "playlist_id", "artist_name", "cantidad", "share")


def popularity_stats_by_artist(chart: DataFrame) -> DataFrame:
    """Count, minimum, maximum and mean popularity of each artist's entries."""
    return named(chart).groupBy("artist_name").agg(
        F.count("album_popularity").alias("n_rated"),
        F.min("album_popularity").alias("min_pop"),
        F.max("album_popularity").alias("max_pop"),
        F.avg("album_popularity").alias("avg_pop"),
    )


def heavy_hitter_artists(chart: DataFrame, share: float = 0.01, groups: int = 1024) -> DataFrame:
    """Artists holding at least ``share`` of all named entries, with their counts.

    Who holds that share of everything also holds it of any group of artists.
    So artists are dealt over ``groups``, and only each group's few large ones
    go on, the first of them with the group's total.
    """
    counts = (named(chart).groupBy("artist_name").agg(F.count("*").cast("double").alias("est_count"))
              .withColumn("_group", F.pmod(F.xxhash64("artist_name"), F.lit(groups))))
    group = Window.partitionBy("_group")
    large = counts.select(
        "artist_name", "est_count", F.sum("est_count").over(group).alias("_of_group"),
        F.row_number().over(group.orderBy(F.desc("est_count"), "artist_name")).alias("_place"),
    ).where((F.col("est_count") >= share * F.col("_of_group")) | (F.col("_place") == 1))
    total = F.sum(F.when(F.col("_place") == 1, F.col("_of_group"))).over(Window.partitionBy())
    return large.withColumn("_total", total).where(F.col("est_count") >= share * F.col("_total")).select("artist_name", "est_count")


def distinct_estimate(column: str, bits: int = 14) -> Column:
    """Estimated distinct values, exact for small sets; the standard error of large ones is 0.8% at 14 bits."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(column, bits)), F.lit(0)).cast("double")


def approx_distinct_tracks_per_artist(chart: DataFrame) -> DataFrame:
    """Estimated distinct tracks per artist."""
    return named(chart).groupBy("artist_name").agg(distinct_estimate("full_track_id").alias("n_tracks_est"))


def approx_distinct_tracks_per_day(chart: DataFrame) -> DataFrame:
    """Estimated distinct tracks per day, with the exact row count."""
    return chart.groupBy("snapshot_date").agg(
        distinct_estimate("full_track_id").alias("n_tracks_est"), F.count(F.lit(1)).alias("n_rows"))


def approx_popularity_quantiles(chart: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of popularity per playlist.

    ``percentile_approx`` keeps a bounded summary per group (rank error at
    most ``n / accuracy``), so a hot playlist never gathers its values in one place.
    """
    rated = chart.where(F.col("album_popularity").isNotNull())
    q = F.percentile_approx("album_popularity", [0.5, 0.9], accuracy)
    return rated.groupBy("playlist_id").agg(
        F.count(F.lit(1)).alias("n_rated"), q.alias("_q")).select(
        "playlist_id", "n_rated",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"))


def artist_debuts(chart: DataFrame) -> DataFrame:
    """Each artist's first charted day, with the playlists and best position of that day."""
    per_day = named(chart).groupBy("artist_name", "snapshot_date").agg(
        F.count_distinct("playlist_id").alias("n_playlists"), F.min("item_pos").alias("best_pos"))
    first = F.min(F.struct("snapshot_date", "n_playlists", "best_pos"))
    return per_day.groupBy("artist_name").agg(first.alias("_d")).select(
        "artist_name", F.col("_d.snapshot_date").alias("debut_day"),
        F.col("_d.n_playlists").alias("n_playlists"), F.col("_d.best_pos").cast("int").alias("best_pos"))


def snapshot_artist_diversity(chart: DataFrame) -> DataFrame:
    """Per snapshot: named entries, distinct artists and the largest single artist's share."""
    counts = count_by_artist(chart, by=SNAPSHOT_KEY)
    return counts.groupBy(*SNAPSHOT_KEY).agg(
        F.sum("cantidad").alias("n_named"), F.count(F.lit(1)).alias("n_artists"),
        F.max("cantidad").alias("_top")).select(
        *SNAPSHOT_KEY, "n_named", "n_artists", (F.col("_top") / F.col("n_named")).alias("top_share"))


def artist_collaborations(credits: DataFrame) -> DataFrame:
    """Artists credited together on charted tracks, one row per pair in binary order.

    ``credits`` has one row per chart entry with ``full_track_id`` and
    ``artists``, the names credited; nulls and repeated names don't count. Pairs
    are formed within one track's credits only.
    """
    names = F.array_sort(F.array_distinct(F.array_compact("artists")))
    pairs = F.flatten(F.transform("names", lambda a, i: F.transform(
        F.slice("names", i + 2, F.size("names")), lambda b: F.struct(a.alias("artist_a"), b.alias("artist_b")))))
    return (credits.select("full_track_id", names.alias("names")).where(F.size("names") > 1)
            .select("full_track_id", F.inline(pairs)).groupBy("artist_a", "artist_b")
            .agg(F.count_distinct("full_track_id").alias("n_tracks"), F.count("*").alias("n_entries")))
