"""How tracks move between a playlist's consecutive snapshots.

Input: snapshot rows (``snapshot_landings``: one row per playlist and day
with its chart array, empty charts included). A track is its full id and its
position in a snapshot is its first (smallest) ``item_pos`` there.

Plan shape: a window over each playlist's snapshots (a few hundred rows per
playlist, whatever the data size) numbers them and links each to its
neighbours; each snapshot's distinct tracks and first positions are taken
from its own chart array (no shuffle); a second window per (playlist, track)
compares consecutive appearances. Consecutive snapshots are then found by
comparing snapshot ordinals, so no self-join, union or pair emission is
needed, and everything derives from a single scan of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartflow.functions.arrays import let, run_starts


def snapshot_sequence(snapshot_rows: DataFrame) -> DataFrame:
    """Snapshot rows with ordinal, previous and next snapshot date of the same playlist."""
    w = Window.partitionBy("playlist_id").orderBy("snapshot_date")
    return snapshot_rows.select(
        "playlist_id", "snapshot_date", "chart",
        F.lag("snapshot_date").over(w).alias("prev_date"),
        F.lead("snapshot_date").over(w).alias("next_date"),
        F.row_number().over(w).alias("snap_idx"),
    )


def distinct_positions(chart: F.Column) -> F.Column:
    """Distinct track ids of one chart array with their first 1-based positions."""
    places = F.sort_array(F.transform(chart, lambda x, i: F.struct(
        x["full_track_id"].alias("full_track_id"), (i + 1).alias("pos"))))
    return let(places, lambda p: F.transform(run_starts(p, lambda x: x["full_track_id"]), lambda i: p[i]))


def appearances(snapshot_rows: DataFrame, keep_empty: bool = False) -> DataFrame:
    """One row per (playlist, snapshot, track), with the track's neighbouring appearances.

    With ``keep_empty`` a snapshot without tracks keeps one row whose
    ``full_track_id`` is null.
    """
    seq = snapshot_sequence(snapshot_rows)
    explode = F.explode_outer if keep_empty else F.explode
    rows = seq.select("playlist_id", "snapshot_date", "prev_date", "next_date", "snap_idx",
                      explode(distinct_positions(F.col("chart"))).alias("_t"))
    w = Window.partitionBy("playlist_id", "full_track_id").orderBy("snap_idx")
    return rows.select(
        "playlist_id", "snapshot_date", "prev_date", "next_date", "snap_idx",
        F.col("_t.full_track_id").alias("full_track_id"), F.col("_t.pos").alias("pos"),
    ).select(
        "*",
        F.lag("snap_idx").over(w).alias("_prev_idx"), F.lag("pos").over(w).alias("_prev_pos"),
        F.lead("snap_idx").over(w).alias("_next_idx"),
    )


def position_changes(snapshot_rows: DataFrame) -> DataFrame:
    """Position of every charted track and its move since the previous snapshot."""
    a = appearances(snapshot_rows)
    prev_pos = F.when(F.col("_prev_idx") == F.col("snap_idx") - 1, F.col("_prev_pos"))
    movement = (F.when(prev_pos.isNull(), F.lit("new"))
                .when(F.col("pos") < prev_pos, F.lit("up"))
                .when(F.col("pos") > prev_pos, F.lit("down"))
                .otherwise(F.lit("same")))
    return a.select("playlist_id", "snapshot_date", "full_track_id", "pos",
                    prev_pos.cast("int").alias("prev_pos"), movement.alias("movement"),
                    (prev_pos - F.col("pos")).cast("int").alias("delta"))


def _dropped() -> F.Column:
    # The playlist has a next snapshot and the track is not in it.
    return F.col("next_date").isNotNull() & (
        F.col("_next_idx").isNull() | (F.col("_next_idx") != F.col("snap_idx") + 1))


def chart_dropouts(snapshot_rows: DataFrame) -> DataFrame:
    """Tracks of each previous snapshot that are missing from the next one."""
    a = appearances(snapshot_rows)
    return a.where(_dropped()).select(
        "playlist_id", F.col("next_date").alias("snapshot_date"), "full_track_id",
        F.col("pos").alias("last_pos"), F.col("snapshot_date").alias("prev_date"))


def snapshot_turnover(snapshot_rows: DataFrame) -> DataFrame:
    """Entries, exits and Jaccard overlap of each snapshot against its previous one.

    Each appearance counts towards its own snapshot (present, new or not) and,
    when the track drops out, towards the next snapshot's exits; one
    aggregate then gives every snapshot's figures. A snapshot without tracks
    keeps one all-zero row, so it is still reported.
    """
    a = appearances(snapshot_rows, keep_empty=True)
    present = F.col("full_track_id").isNotNull()
    is_new = F.when(present & ~(F.col("_prev_idx") == F.col("snap_idx") - 1).eqNullSafe(True), 1).otherwise(0)
    own = F.struct(F.col("snapshot_date").alias("_day"), F.col("prev_date").alias("_prev"),
                   F.when(present, 1).otherwise(0).alias("_now"), is_new.alias("_new"), F.lit(0).alias("_gone"))
    gone = F.struct(F.col("next_date").alias("_day"), F.col("snapshot_date").alias("_prev"),
                    F.lit(0).alias("_now"), F.lit(0).alias("_new"), F.lit(1).alias("_gone"))
    parts = a.select("playlist_id", F.explode(F.filter(
        F.array(own, F.when(present & _dropped(), gone)), lambda x: x.isNotNull())).alias("_c")).select(
        "playlist_id", "_c.*")
    per = parts.where(F.col("_prev").isNotNull()).groupBy("playlist_id", "_day", "_prev").agg(
        F.sum("_now").cast("bigint").alias("n_tracks"), F.sum("_new").cast("bigint").alias("n_new"),
        F.sum("_gone").cast("bigint").alias("n_gone"))
    union = F.col("n_tracks") + F.col("n_gone")
    shared = F.col("n_tracks") - F.col("n_new")
    return per.select(
        "playlist_id", F.col("_day").alias("snapshot_date"), F.col("_prev").alias("prev_date"),
        "n_tracks", "n_new", "n_gone",
        F.when(union == 0, F.lit(1.0)).otherwise(shared / union).alias("jaccard"))


def track_chart_runs(snapshot_rows: DataFrame) -> DataFrame:
    """Maximal runs of consecutive snapshots of a playlist that contain a track."""
    a = appearances(snapshot_rows)
    starts = F.when(F.col("_prev_idx") == F.col("snap_idx") - 1, 0).otherwise(1)
    w = (Window.partitionBy("playlist_id", "full_track_id").orderBy("snap_idx")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    runs = a.withColumn("_run", F.sum(starts).over(w))
    return runs.groupBy("playlist_id", "full_track_id", "_run").agg(
        F.min("snapshot_date").alias("run_start"),
        F.max("snapshot_date").alias("run_end"),
        F.count(F.lit(1)).alias("n_snapshots"),
        F.min("pos").cast("int").alias("best_pos"),
    ).drop("_run")


def positions(chart: DataFrame) -> DataFrame:
    """One row per (playlist, day, track) with the track's smallest position, from chart rows."""
    return chart.groupBy("playlist_id", "snapshot_date", "full_track_id").agg(
        F.min("item_pos").cast("int").alias("pos"))


def track_peak_positions(chart: DataFrame) -> DataFrame:
    """Per playlist and track: first/last day, snapshots, peak position and first peak day."""
    peak = F.min(F.struct("pos", "snapshot_date"))
    return positions(chart).groupBy("playlist_id", "full_track_id").agg(
        F.min("snapshot_date").alias("first_day"),
        F.max("snapshot_date").alias("last_day"),
        F.count(F.lit(1)).alias("n_snapshots"),
        peak.alias("_peak"),
    ).select("playlist_id", "full_track_id", "first_day", "last_day", "n_snapshots",
             F.col("_peak.pos").cast("int").alias("peak_pos"), F.col("_peak.snapshot_date").alias("peak_day"))


def chart_new_entries(chart: DataFrame) -> DataFrame:
    """Each track's debut day, with the playlists and best position of that day."""
    per_day = positions(chart).groupBy("full_track_id", "snapshot_date").agg(
        F.count(F.lit(1)).alias("n_playlists"), F.min("pos").alias("best_pos"))
    first = F.min(F.struct("snapshot_date", "n_playlists", "best_pos"))
    return per_day.groupBy("full_track_id").agg(first.alias("_d")).select(
        "full_track_id", F.col("_d.snapshot_date").alias("debut_day"),
        F.col("_d.n_playlists").alias("n_playlists"), F.col("_d.best_pos").cast("int").alias("best_pos"))


def track_reach_per_day(chart: DataFrame, playlists: DataFrame) -> DataFrame:
    """Playlists and distinct markets charting each track each day."""
    markets = playlists.select("playlist_id", "market")
    pos = positions(chart).join(markets, "playlist_id", "left")
    return pos.groupBy("snapshot_date", "full_track_id").agg(
        F.count(F.lit(1)).alias("n_playlists"),
        F.count_distinct("market").alias("n_markets"),
        F.min("pos").cast("int").alias("best_pos"),
    )


def popularity_trend_per_track(chart: DataFrame) -> DataFrame:
    """Popularity at a track's first and last charted day, and the change."""
    rated = chart.where(F.col("album_popularity").isNotNull())
    per_day = rated.groupBy("full_track_id", "snapshot_date").agg(
        F.min(F.struct("playlist_id", "item_pos", "album_popularity")).alias("_r"))
    agg = per_day.groupBy("full_track_id").agg(
        F.min(F.struct("snapshot_date", F.col("_r.album_popularity").alias("pop"))).alias("_f"),
        F.max(F.struct("snapshot_date", F.col("_r.album_popularity").alias("pop"))).alias("_l"),
    )
    return agg.select(
        "full_track_id",
        F.col("_f.snapshot_date").alias("first_seen"), F.col("_l.snapshot_date").alias("last_seen"),
        F.col("_f.pop").alias("first_pop"), F.col("_l.pop").alias("last_pop"),
        (F.col("_l.pop") - F.col("_f.pop")).alias("change"))
