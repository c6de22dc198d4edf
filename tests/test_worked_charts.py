"""Chart analytics on one small set of snapshots (made up for the test), with every answer worked out by hand.

Playlist p has a gap after day 1, an empty chart on day 5, and track A twice in
its first chart; track B has no artist.
"""

from __future__ import annotations

import datetime as dt

import pytest

from chartflow.operators import landings as L, movement, summary

ENTRY = "full_track_id string, track_name string, artist_name string, album_name string, album_release_date string, album_popularity long"
SNAPSHOTS = [
    ("p", 1, [("A", "Ann", 10), ("B", None, None), ("A", "Ann", 99)]), ("p", 4, [("B", None, 5), ("C", "Cid", 7)]),
    ("p", 5, []), ("p", 6, [("A", "Ann", 4)]), ("q", 4, [("C", "Cid", 8)])]


@pytest.fixture(scope="module")
def snapshots(spark):
    rows = [(i, p, dt.date(2024, 1, d), [(track, "n", artist, "x", "2020", popularity) for track, artist, popularity in entries])
            for i, (p, d, entries) in enumerate(SNAPSHOTS)]
    return spark.createDataFrame(rows, f"doc_id long, playlist_id string, snapshot_date date, chart array<struct<{ENTRY.replace(' string', ':string').replace(' long', ':bigint')}>>")


@pytest.fixture(scope="module")
def chart(snapshots):
    return L.explode_snapshots(snapshots)


def table(df, columns: str) -> list[tuple]:
    """The named columns of all rows, sorted; dates as their day of the month."""
    rows = [tuple(v.day if isinstance(v, dt.date) else v for v in r) for r in df.select(*columns.split()).collect()]
    return sorted(rows, key=str)


def test_moves_between_snapshots(snapshots):
    assert table(movement.position_changes(snapshots), "playlist_id snapshot_date full_track_id pos prev_pos movement delta") == [
        ("p", 1, "A", 1, None, "new", None), ("p", 1, "B", 2, None, "new", None), ("p", 4, "B", 1, 2, "up", 1),
        ("p", 4, "C", 2, None, "new", None), ("p", 6, "A", 1, None, "new", None), ("q", 4, "C", 1, None, "new", None)]
    assert table(movement.chart_dropouts(snapshots), "playlist_id snapshot_date full_track_id last_pos prev_date") == [
        ("p", 4, "A", 1, 1), ("p", 5, "B", 1, 4), ("p", 5, "C", 2, 4)]
    assert table(movement.snapshot_turnover(snapshots), "playlist_id snapshot_date prev_date n_tracks n_new n_gone jaccard") == [
        ("p", 4, 1, 2, 1, 1, 1 / 3), ("p", 5, 4, 0, 0, 2, 0.0), ("p", 6, 5, 1, 1, 0, 0.0)]
    assert table(movement.track_chart_runs(snapshots), "playlist_id full_track_id run_start run_end n_snapshots best_pos") == [
        ("p", "A", 1, 1, 1, 1), ("p", "A", 6, 6, 1, 1), ("p", "B", 1, 4, 2, 1), ("p", "C", 4, 4, 1, 2), ("q", "C", 4, 4, 1, 1)]


def test_tracks_over_time(spark, chart):
    assert table(movement.track_peak_positions(chart), "playlist_id full_track_id first_day last_day n_snapshots peak_pos peak_day") == [
        ("p", "A", 1, 6, 2, 1, 1), ("p", "B", 1, 4, 2, 1, 4), ("p", "C", 4, 4, 1, 2, 4), ("q", "C", 4, 4, 1, 1, 4)]
    assert table(movement.chart_new_entries(chart), "full_track_id debut_day n_playlists best_pos") == [("A", 1, 1, 1), ("B", 1, 1, 2), ("C", 4, 2, 1)]
    markets = spark.createDataFrame([("p", "us"), ("q", None)], "playlist_id string, market string")
    assert table(movement.track_reach_per_day(chart, markets), "snapshot_date full_track_id n_playlists n_markets best_pos") == [
        (1, "A", 1, 1, 1), (1, "B", 1, 1, 2), (4, "B", 1, 1, 1), (4, "C", 2, 1, 1), (6, "A", 1, 1, 1)]
    assert table(movement.popularity_trend_per_track(chart), "full_track_id first_seen last_seen first_pop last_pop change") == [
        ("A", 1, 6, 10, 4, -6), ("B", 4, 4, 5, 5, 0), ("C", 4, 4, 7, 7, 0)]


def test_artists(chart):
    assert table(summary.count_by_artist_per_day(chart), "snapshot_date artist_name cantidad n_playlists") == [
        (1, "Ann", 2, 1), (4, "Cid", 2, 2), (6, "Ann", 1, 1)]
    assert table(summary.artist_footprint(chart), "artist_name entries n_tracks n_playlists n_days first_day last_day best_pos") == [
        ("Ann", 3, 1, 1, 2, 1, 6, 1), ("Cid", 2, 1, 2, 1, 4, 4, 1)]
    assert table(summary.artist_rolling_7day_entries(chart), "artist_name snapshot_date entries_day entries_7d") == [
        ("Ann", 1, 2, 2), ("Ann", 6, 1, 3), ("Cid", 4, 2, 2)]
    assert table(summary.artist_rolling_7day_entries(chart, days=5), "artist_name snapshot_date entries_7d") == [
        ("Ann", 1, 2), ("Ann", 6, 1), ("Cid", 4, 2)]
    assert table(summary.weekly_artist_summary(chart), "week_start artist_name entries n_days n_tracks") == [(1, "Ann", 3, 2, 1), (1, "Cid", 2, 1, 1)]
    assert table(summary.popularity_stats_by_artist(chart), "artist_name n_rated min_pop max_pop avg_pop") == [
        ("Ann", 3, 4, 99, 113 / 3), ("Cid", 2, 7, 8, 7.5)]
    assert table(summary.artist_debuts(chart), "artist_name debut_day n_playlists best_pos") == [("Ann", 1, 1, 1), ("Cid", 4, 2, 1)]


def test_artists_within_a_snapshot_and_a_day(spark):
    rows = [("p", dt.date(2024, 1, 1), i, f"t{i}", artist) for i, artist in enumerate(["Ann", "Ann", "Bo", None, "Cid", "Cid", "Cid", "Di"], 1)]
    chart = spark.createDataFrame(rows, "playlist_id string, snapshot_date date, item_pos int, full_track_id string, artist_name string")
    assert table(summary.artist_share_per_snapshot(chart), "artist_name share") == [("Ann", 2 / 7), ("Bo", 1 / 7), ("Cid", 3 / 7), ("Di", 1 / 7)]
    assert table(summary.snapshot_artist_diversity(chart), "playlist_id n_named n_artists top_share") == [("p", 7, 4, 3 / 7)]
    assert table(summary.top_artists_per_day(chart, k=3), "artist_name cantidad") == [("Ann", 2), ("Bo", 1), ("Cid", 3), ("Di", 1)]  # a tie at the cut
