"""Runnable jobs over a data folder of the project's tables.

Each job takes ``(spark, data_dir)``, reads ``<data_dir>/<table>.parquet``
(``playlist_docs``, ``playlists``, ``track_dim``, ``staged_tracks``) and
returns a DataFrame. Jobs that write (tables, partitions, quarantine) put
their outputs in a new folder under the session's checkpoint root, which on
a cluster is the shared ``spark.checkpoint.dir``.

Job parameters (the span, the report day, the merge clock) default to the
values the scheduled jobs use and can be passed explicitly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartflow.operators import fetches, landings as L, movement, quality, similarity, standing, summary
from chartflow.operators.merge import dim_change_audit, merge_matched, merge_not_matched, merge_upsert
from chartflow.operators.report import render_snapshot_reports, report_corrections as corrections
from chartflow.plans import history, loads, spans
from chartflow.schemas import BUSINESS_COLUMNS, CHART_COLUMNS, DIMENSION_COLUMNS, ORIGIN_COLUMNS
from chartflow.session import scratch_path
from chartflow.sources import catalog
from chartflow.sources.tables import read_dimension, read_landings, read_table
from chartflow.functions.dates import full_release_date, release_precision

SPAN_START = dt.date(2024, 1, 1)
SPAN_END = dt.date(2024, 3, 31)
REPORT_DAY = dt.date(2024, 2, 15)
MERGE_CLOCK = dt.datetime(2024, 4, 1)


# --- shared inputs -----------------------------------------------------------

def inspected(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.inspect_landings(read_landings(spark, data_dir))


def chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot chart rows of every playlist and day."""
    return L.snapshot_chart_rows(inspected(spark, data_dir))


def snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per playlist-day snapshot with its chart array (empty charts included)."""
    return L.snapshot_landings(L.landing_records(inspected(spark, data_dir)))


def staged_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged batch conformed to staging widths and reduced to one row per key."""
    rows, _ = quality.conform_to_staging(read_table(spark, data_dir, "staged_tracks"))
    return quality.dedupe_by_key(rows.select(*BUSINESS_COLUMNS, *ORIGIN_COLUMNS), ["track_id"])


def _workspace(spark: SparkSession, name: str) -> tuple[str, str]:
    root = scratch_path(spark, name)
    db = "cf_" + root.rsplit("-", 1)[-1]
    catalog.create_database(spark, db, f"{root}/warehouse")
    return root, db


# --- documents ---------------------------------------------------------------

def parse_playlist_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct landing decoded into the typed ``tracks`` struct, with its item count."""
    return L.parse_playlist_documents(read_landings(spark, data_dir))


def explode_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per element of every landing's items array, in order, invalid items kept."""
    return L.explode_items(inspected(spark, data_dir))


def flatten_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart rows of every valid landing: six staged columns plus day, playlist, position, full id."""
    return L.flatten_tracks(inspected(spark, data_dir)).select(*CHART_COLUMNS)


def snapshot_chart_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart rows of the one snapshot landing per playlist and day."""
    return chart(spark, data_dir).select(*CHART_COLUMNS)


def latest_landing_per_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per playlist and day: competing landings, the winning one and whether bodies agree."""
    return L.latest_landing_per_snapshot(inspected(spark, data_dir))


def validate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid landings with their first reason; the full rows are quarantined with their bodies."""
    ins = inspected(spark, data_dir)
    root = scratch_path(spark, "quarantine")
    invalid = L.quarantined_documents(ins)
    loads.write_quarantine(invalid, root)
    return spark.read.schema(invalid.schema).parquet(root).select("doc_id", "playlist_id", "snapshot_date", "reason", "bad_pos")


def item_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every defective item of landings that have an items array, with its defect."""
    return L.item_violations(inspected(spark, data_dir))


def require_artist_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flattened chart, after checking (without a job) that it has ``artist_name``."""
    flat = L.flatten_tracks(inspected(spark, data_dir)).select(*CHART_COLUMNS)
    return quality.require_columns(flat, ["artist_name"])


def write_chart_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot chart written as Parquet partitioned by day and playlist, read back."""
    path = scratch_path(spark, "chart")
    rows = chart(spark, data_dir).select(*CHART_COLUMNS)
    catalog.write_partitioned(rows, path, ["snapshot_date", "playlist_id"])
    return spark.read.schema(rows.schema).parquet(path).select(*CHART_COLUMNS)


def playlist_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length and distinct tracks of each valid landing; long and repeating charts flagged."""
    return fetches.playlist_length_profile(inspected(spark, data_dir))


def landing_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: landings, late landings and the largest lateness in days."""
    return fetches.landing_lateness(read_landings(spark, data_dir))


def duplicate_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per playlist and day: rows, landings, replays, distinct and null bodies."""
    return fetches.duplicate_landings(read_landings(spark, data_dir))


def fetch_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landings per day and HTTP status, split into valid and invalid documents."""
    return fetches.fetch_status_summary(L.landing_status(inspected(spark, data_dir)))


def missing_snapshot_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranges of days of the span for which a playlist has no valid landing: what a catch-up run must fetch."""
    return fetches.missing_snapshot_days(L.landing_status(inspected(spark, data_dir)),
                                         read_table(spark, data_dir, "playlists"), SPAN_START, SPAN_END)


# --- keys and names ------------------------------------------------------------

def short_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-character keys shared by different full track ids."""
    return quality.short_key_collisions(L.flatten_tracks(inspected(spark, data_dir), keep_copies=True))


def case_only_key_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-character keys that differ only by letter case."""
    return quality.case_only_key_clashes(L.flatten_tracks(inspected(spark, data_dir), keep_copies=True))


def restore_full_track_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored dimension with full track ids where the charts leave no doubt."""
    return quality.restore_full_track_ids(read_dimension(spark, data_dir), chart(spark, data_dir))


def artist_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist spellings equal after NFC, trimming and lower-casing."""
    return quality.artist_name_variants(chart(spark, data_dir))


def chart_width_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot chart rows of the span that do not fit the staging widths, by characters."""
    span = chart(spark, data_dir).where(F.col("snapshot_date").between(F.lit(SPAN_START), F.lit(SPAN_END)))
    rejects = quality.width_rejects(span.select(*BUSINESS_COLUMNS, *ORIGIN_COLUMNS))
    return rejects.select("snapshot_date", "playlist_id", "item_pos", "track_id", "column",
                          F.col("length").cast("int").alias("n_chars"))


def release_date_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How release dates are written: day, month, year, null or other."""
    rows = chart(spark, data_dir).withColumn("precision", release_precision(F.col("album_release_date")))
    return rows.groupBy("precision").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("full_track_id").alias("n_tracks"))


def track_age_at_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age in days of charted tracks with full release dates, per snapshot."""
    rows = chart(spark, data_dir).withColumn("_rel", full_release_date(F.col("album_release_date")))
    dated = rows.where(F.col("_rel").isNotNull()).withColumn(
        "age", F.date_diff(F.col("snapshot_date"), F.col("_rel")).cast("int"))
    return dated.groupBy("snapshot_date", "playlist_id").agg(
        F.count(F.lit(1)).alias("n_dated"), F.min("age").alias("min_age"),
        F.max("age").alias("max_age"), F.avg("age").alias("avg_age"))


# --- summaries -----------------------------------------------------------------

def count_by_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries per primary artist over all snapshots."""
    return summary.count_by_artist(chart(spark, data_dir))


def count_by_artist_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries per primary artist per day, with the playlists involved."""
    return summary.count_by_artist_per_day(chart(spark, data_dir))


def sort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each snapshot's artist counts numbered in binary name order."""
    counts = summary.count_by_artist(chart(spark, data_dir), by=summary.SNAPSHOT_KEY)
    return summary.sort_summary(counts)


def preview_chart_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five chart rows of every snapshot."""
    return summary.preview_chart_rows(chart(spark, data_dir))


def preview_summary_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five rows of every snapshot's sorted artist summary."""
    return summary.preview_rows(sort_summary(spark, data_dir), "row_pos", 5)


def top_artists_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten artists with most entries each day, ties kept."""
    return summary.top_artists_per_day(chart(spark, data_dir))


def artist_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per artist: entries, tracks, playlists, days, first and last day, best position."""
    return summary.artist_footprint(chart(spark, data_dir))


def artist_rolling_7day_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per artist and charting day: entries that day and over the trailing week."""
    return summary.artist_rolling_7day_entries(chart(spark, data_dir))


def weekly_artist_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries, charting days and tracks per artist per ISO week."""
    return summary.weekly_artist_summary(chart(spark, data_dir))


def artist_share_per_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each artist's share of the named entries of every snapshot."""
    return summary.artist_share_per_snapshot(chart(spark, data_dir))


def popularity_stats_by_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, minimum, maximum and mean popularity per artist."""
    return summary.popularity_stats_by_artist(chart(spark, data_dir))


def heavy_hitter_artists_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists with at least one percent of all named entries."""
    return summary.heavy_hitter_artists(chart(spark, data_dir))


def approx_distinct_tracks_per_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate of distinct tracks per artist."""
    return summary.approx_distinct_tracks_per_artist(chart(spark, data_dir))


def approx_distinct_tracks_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate of distinct tracks per day, with exact row counts."""
    return summary.approx_distinct_tracks_per_day(chart(spark, data_dir))


def approx_popularity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of popularity per playlist."""
    return summary.approx_popularity_quantiles(chart(spark, data_dir))


def artist_debuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each artist's first charted day, with the playlists and best position of that day."""
    return summary.artist_debuts(chart(spark, data_dir))


def snapshot_artist_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot: named entries, distinct artists and the top artist's share."""
    return summary.snapshot_artist_diversity(chart(spark, data_dir))


def artist_collaborations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of artists credited together, with their common tracks and chart entries."""
    return summary.artist_collaborations(L.snapshot_credits(inspected(spark, data_dir)))


# --- chart movement ------------------------------------------------------------

def position_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each charted track's move since the playlist's previous snapshot."""
    return movement.position_changes(snapshot_rows(spark, data_dir))


def chart_dropouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks present in a playlist's previous snapshot and missing from this one."""
    return movement.chart_dropouts(snapshot_rows(spark, data_dir))


def snapshot_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries, exits and Jaccard overlap of each snapshot against its previous one."""
    return movement.snapshot_turnover(snapshot_rows(spark, data_dir))


def track_chart_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximal runs of consecutive snapshots of a playlist containing a track."""
    return movement.track_chart_runs(snapshot_rows(spark, data_dir))


def track_peak_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per playlist and track: first and last day, snapshots, peak position and day."""
    return movement.track_peak_positions(chart(spark, data_dir))


def chart_new_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each track's debut day, debut playlists and best debut position."""
    return movement.chart_new_entries(chart(spark, data_dir))


def track_reach_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Playlists and markets charting each track each day."""
    return movement.track_reach_per_day(chart(spark, data_dir), read_table(spark, data_dir, "playlists"))


def popularity_trend_per_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popularity at a track's first and last charted day, and the change."""
    return movement.popularity_trend_per_track(chart(spark, data_dir))


# --- reports -------------------------------------------------------------------

def render_html_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """One HTML artist-count report per snapshot, empty charts included."""
    snaps = snapshot_rows(spark, data_dir)
    quality.require_columns(L.explode_snapshots(snaps), ["artist_name"])
    return render_snapshot_reports(snaps)


def daily_artist_report(spark: SparkSession, data_dir: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """The HTML reports of one day, written as day partitions and read back."""
    landings = read_landings(spark, data_dir).where(F.col("snapshot_date") == F.lit(day))
    snaps = L.snapshot_landings(L.landing_records(L.inspect_landings(landings)))
    quality.require_columns(L.explode_snapshots(snaps), ["artist_name"])
    path = scratch_path(spark, "reports")
    reports = render_snapshot_reports(snaps)
    catalog.write_partitioned(reports, path, ["snapshot_date"])
    return spark.read.schema(reports.schema).parquet(path).select("snapshot_date", "playlist_id", "subject", "html")


def report_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist counts that late landings changed after the day's report was sent."""
    return corrections(L.landing_records(inspected(spark, data_dir)))


# --- staging and merge -----------------------------------------------------------

def conform_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows that fit the staging widths, popularity as integer text; rejects set aside."""
    rows, rejects = quality.conform_to_staging(read_table(spark, data_dir, "staged_tracks"))
    root = scratch_path(spark, "staging-rejects")
    rejects.write.mode("overwrite").parquet(root)
    return rows.select(*BUSINESS_COLUMNS, *ORIGIN_COLUMNS)


def staging_rejects_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows wider than the staging widths counted in UTF-8 bytes."""
    rejects = quality.width_rejects(read_table(spark, data_dir, "staged_tracks").select(
        *BUSINESS_COLUMNS, *ORIGIN_COLUMNS), unit="bytes")
    return rejects.select("track_id", "playlist_id", "item_pos", "column",
                          F.col("length").cast("int").alias("n_bytes"))


def staging_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged keys held by several rows, or null, with distinct-row counts."""
    return quality.check_primary_key(read_table(spark, data_dir, "staged_tracks"), ["track_id"])


def dedupe_staged_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The conformed staged batch reduced to one winner per key."""
    return staged_batch(spark, data_dir)


def dimension_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of the stored dimension held by more than one row."""
    return quality.dimension_key_duplicates(read_dimension(spark, data_dir))


def reload_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging table after reloading it twice with the staged batch (truncate, then insert)."""
    root, db = _workspace(spark, "staging")
    stg, _ = catalog.create_chart_tables(spark, db)
    batch = read_table(spark, data_dir, "staged_tracks").select(*BUSINESS_COLUMNS)
    catalog.reload_staging(batch, stg)
    return catalog.reload_staging(batch, stg)


def write_keyed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored dimension written bucketed and sorted by key, read back."""
    root, db = _workspace(spark, "keyed")
    return catalog.write_keyed_table(read_dimension(spark, data_dir).select(*DIMENSION_COLUMNS),
                                     f"{db}.dim_tracks")


def merge_matched_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows the upsert overwrites, with their new values."""
    return merge_matched(read_dimension(spark, data_dir), staged_batch(spark, data_dir), now=MERGE_CLOCK)


def merge_new_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged keys the dimension does not hold, as the rows to insert."""
    return merge_not_matched(read_dimension(spark, data_dir), staged_batch(spark, data_dir), now=MERGE_CLOCK)


def merge_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole upserted dimension, published as a new version behind a view."""
    root, db = _workspace(spark, "merge")
    new_dim = merge_upsert(read_dimension(spark, data_dir), staged_batch(spark, data_dir), now=MERGE_CLOCK)
    catalog.publish_version(new_dim.select(*DIMENSION_COLUMNS), f"{db}.dim_tracks")
    return spark.table(f"{db}.dim_tracks")


def merge_upsert_preserve_created(spark: SparkSession, data_dir: str) -> DataFrame:
    """The upserted dimension keeping each stored row's ``created_at``."""
    return merge_upsert(read_dimension(spark, data_dir), staged_batch(spark, data_dir), now=MERGE_CLOCK,
                        preserve_created_at=True)


def dim_change_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each key of the merge classified as changed, unchanged, inserted or untouched."""
    return dim_change_audit(read_dimension(spark, data_dir), staged_batch(spark, data_dir))


# --- loads -----------------------------------------------------------------------

def daily_chart_load(spark: SparkSession, data_dir: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """One day's full load: validate, flatten, conform, dedupe, reload staging, upsert, publish."""
    root, db = _workspace(spark, "daily")
    catalog.create_chart_tables(spark, db)
    dim, _ = loads.daily_load(spark, read_landings(spark, data_dir), read_dimension(spark, data_dir),
                              day, db, f"{root}/quarantine")
    return dim


def backfill_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day of the span applied to the stored dimension in one pass, published."""
    root, db = _workspace(spark, "backfill")
    return loads.backfill(spark, read_landings(spark, data_dir), read_dimension(spark, data_dir),
                          SPAN_START, SPAN_END, db, f"{root}/quarantine")


def backfill_artist_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-day, per-playlist artist counts of the span written as day partitions."""
    rows = L.snapshot_chart_rows(L.inspect_landings(
        loads.span_landings(read_landings(spark, data_dir), SPAN_START, SPAN_END)))
    return loads.backfill_artist_summaries(spark, rows, scratch_path(spark, "artist-summaries"))


def dimension_as_of_date(spark: SparkSession, data_dir: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """The dimension as it stood after loading every day through the given day."""
    return history.dimension_as_of(read_dimension(spark, data_dir), chart(spark, data_dir), SPAN_START, day)


def replay_daily_merges_preserve_created(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day-by-day replay keeping ``created_at`` from a key's first storage."""
    span = chart(spark, data_dir).where(F.col("snapshot_date").between(F.lit(SPAN_START), F.lit(SPAN_END)))
    return history.replay_preserving_created(read_dimension(spark, data_dir), span)


def dimension_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each key's attributes with the days it was in force."""
    return history.dimension_history_scd2(chart(spark, data_dir))


def flagship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries per primary artist over all snapshots, in report order."""
    return count_by_artist(spark, data_dir).orderBy("artist_name")


def dimension_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every published version of the dimension, with the days on which its rows appeared and were replaced."""
    records = loads.parsed_records(loads.span_landings(read_landings(spark, data_dir), SPAN_START, SPAN_END))
    return history.dimension_version_history(read_dimension(spark, data_dir), records)


def chart_with_stored_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each chart row beside what the dimension held for its key before that day's load."""
    records = loads.parsed_records(read_landings(spark, data_dir))
    return history.chart_with_stored_attributes(read_dimension(spark, data_dir), L.records_snapshot_chart(records))


# --- across playlists, artists and days ------------------------------------------

def similar_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten playlists most like each playlist by the tracks they charted, ties kept."""
    return similarity.similar_playlists(chart(spark, data_dir))


def distinct_tracks_any_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """The estimated number of different tracks in every span of days, from one stored sketch a day."""
    path = scratch_path(spark, "day-sketches")
    spans.store_day_sketches(chart(spark, data_dir), path)
    return spans.distinct_tracks_any_span(spans.read_day_sketches(spark, path), SPAN_START, SPAN_END)


def artist_global_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """All artists in one order by chart entries, with the share of entries held so far."""
    return standing.artist_global_rank(count_by_artist(spark, data_dir))


def artist_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How central each artist is among the artists credited together."""
    return standing.artist_influence(artist_collaborations(spark, data_dir))
