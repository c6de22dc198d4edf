"""Writes in a session with Spark's own overwrite mode, repeated loads, and days without landings."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from chartflow.operators.report import render_snapshot_reports
from chartflow.plans import loads

LANDING = "doc_id long, playlist_id string, snapshot_date date, landed_at timestamp_ntz, status_code int, body string"
DIMENSION = ("track_id string, track_name string, artist_name string, album_name string, album_release_date string, "
             "album_popularity string, updated_at timestamp_ntz, created_at timestamp_ntz")


@pytest.fixture
def static_mode(spark):
    """Spark's default: an overwrite empties the whole table."""
    mode = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(mode)
    spark.conf.set(mode, "static")
    yield spark
    spark.conf.set(mode, before)


def landing(doc_id: int, day: dt.date, *track_ids: str) -> tuple:
    items = [{"track": {"id": t, "name": f"Song {t}", "artists": [{"name": "Ann"}], "popularity": 50,
                        "album": {"name": "Album", "release_date": "2020"}}} for t in track_ids]
    return (doc_id, "p1", day, dt.datetime(day.year, day.month, day.day, 9), 200, json.dumps({"tracks": {"items": items}}))


def test_clean_documents_and_empty_days_give_no_rows(spark, tmp_path):
    from chartflow import jobs

    spark.createDataFrame([landing(1, dt.date(2024, 1, 5), "aaaaa1")], LANDING).write.parquet(f"{tmp_path}/playlist_docs.parquet")
    assert jobs.validate_documents(spark, str(tmp_path)).count() == 0
    assert jobs.daily_artist_report(spark, str(tmp_path), dt.date(2024, 3, 9)).count() == 0


def test_repeated_tracks_and_artists_are_counted_once_per_chart(spark):
    """Chart a, b, a by Ann, Bo, Ann: the report counts Ann twice, and a keeps its first position."""
    from chartflow.operators.movement import distinct_positions

    chart = "array<struct<full_track_id: string, artist_name: string>>"
    rows = spark.createDataFrame(
        [("d1", "p", [("a", "Ann"), ("b", "Bo"), ("a", "Ann"), ("c", None)]), ("d2", "p", [])],
        f"snapshot_date string, playlist_id string, chart {chart}")
    positions = {r.snapshot_date: sorted(map(tuple, r.at)) for r in rows.select(
        "snapshot_date", distinct_positions(F.col("chart")).alias("at")).collect()}
    assert positions == {"d1": [("a", 1), ("b", 2), ("c", 4)], "d2": []}
    html = {r.snapshot_date: r.html for r in render_snapshot_reports(rows).collect()}
    assert "<td>Ann</td>\n      <td>2</td>" in html["d1"] and "<td>Bo</td>\n      <td>1</td>" in html["d1"]
    assert "<td>" not in html["d2"]
