"""Missing days, report corrections, restored track ids and shared credits (landings made up for the test)."""

from __future__ import annotations

import datetime as dt
import json

from chartflow.operators import fetches, landings as L, quality, summary
from chartflow.operators.report import report_corrections

LANDING = "doc_id long, playlist_id string, snapshot_date date, landed_at timestamp_ntz, status_code int, body string"


def day(n: int) -> dt.date:
    return dt.date(2024, 1, n)


def body(*tracks) -> str:
    """A playlist of ``(id, artist, ...)`` tracks."""
    return json.dumps({"tracks": {"items": [{"track": {
        "id": number, "name": "n", "popularity": 1, "artists": [{"name": a} for a in artists],
        "album": {"name": "x", "release_date": "2020"}}} for number, *artists in tracks]}})


def inspected(spark, rows):
    """``rows`` are ``(doc_id, playlist, day, days late, body)``."""
    return L.inspect_landings(spark.createDataFrame(
        [(i, p, day(d), dt.datetime(2024, 1, d, 9) + dt.timedelta(days=late), 200, b) for i, p, d, late, b in rows], LANDING))


def test_missing_days_are_ranges_per_playlist(spark):
    rows = [(1, "p", 2, 0, body()), (2, "p", 3, 0, "no json"), (2, "p", 3, 0, "no json"), (3, "p", 3, 1, None),
            (4, "p", 5, 3, body(("t", "A"))), (5, "p", 5, 0, None), (6, "other", 1, 0, body()), (7, "p", 9, 0, None)]
    playlists = spark.createDataFrame([("p",), ("never",)], "playlist_id string")
    got = fetches.missing_snapshot_days(L.landing_status(inspected(spark, rows)), playlists, day(1), day(6))
    assert sorted(map(tuple, got.collect())) == [
        ("never", day(1), day(6), 6, 0), ("p", day(1), day(1), 1, 0), ("p", day(3), day(4), 2, 2), ("p", day(6), day(6), 1, 0)]


def test_corrections_compare_the_report_as_sent_with_all_landings(spark):
    rows = [(1, "p", 1, 0, body(("t", "A"), ("u", "A"), ("v", "B"), ("w", None))), (2, "p", 1, 1, body(("t", "A"), ("v", "B"), ("x", "C"))),
            (3, "late", 1, 2, body(("t", "A"))), (4, "right", 1, 0, body(("t", "A"))), (5, "right", 1, 1, body(("u", "A"))),
            (6, "empty", 2, 0, body(("t", "A"))), (7, "empty", 2, 1, body()), (8, "bad", 2, 0, body(("t", "A"))), (9, "bad", 2, 1, None)]
    got = report_corrections(L.landing_records(inspected(spark, rows + rows[:2])))
    assert sorted(map(tuple, got.collect())) == [
        (day(1), "late", "A", 0, 1), (day(1), "p", "A", 2, 1), (day(1), "p", "C", 0, 1), (day(2), "empty", "A", 1, 0)]


def test_full_ids_are_restored_only_without_doubt(spark):
    chart = spark.createDataFrame(
        [("abcde1", "abcde", "A"), ("abcde1", "abcde", "A"), ("abcde2", "abcde", "B"), ("abcde3", "abcde", "B"), ("fghij1", "fghij", None)],
        "full_track_id string, track_id string, artist_name string")
    stored = spark.createDataFrame(
        [("abcde", "A"), ("abcde", "A"), ("abcde", "B"), ("abcde", "a"), ("fghij", None), ("fghij", "A"), (None, "A")],
        "track_id string, artist_name string")
    got = quality.restore_full_track_ids(stored, chart).collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        ("abcde", "A", "abcde1", 1), ("abcde", "A", "abcde1", 1), ("abcde", "B", None, 2), ("abcde", "a", None, 0),
        ("fghij", None, "fghij1", 1), ("fghij", "A", None, 0), (None, "A", None, 0)], key=str)


def test_credits_are_paired_within_a_track(spark):
    rows = [(1, "p", 1, 0, body(("old", "X", "Y"))),
            (2, "p", 1, 1, body(("t", "B", "A", "B"), ("t", "A", "B"), ("u", "A", None, "a", "B"), ("v", "A"), ("w", None, "A"))),
            (3, "q", 1, 0, body(("t", "B", "A")))]
    got = summary.artist_collaborations(L.snapshot_credits(inspected(spark, rows + rows)))
    assert sorted(map(tuple, got.collect())) == [("A", "B", 2, 4), ("A", "a", 1, 1), ("B", "a", 1, 1)]
