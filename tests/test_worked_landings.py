"""Landings, keys and the dimension's history on a few landings made up for the test, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from chartflow.operators import fetches, landings as L, quality
from chartflow.plans import history
from chartflow.schemas import DIMENSION_SCHEMA, LANDING_SCHEMA


def day(n: int) -> dt.date:
    return dt.date(2024, 1, n)


def body(*tracks) -> str:
    """A playlist of ``(id, name)`` tracks by artist A."""
    return json.dumps({"tracks": {"items": [{"track": {
        "id": number, "name": name, "popularity": 1, "artists": [{"name": "A"}],
        "album": {"name": "x", "release_date": "2020"}}} for number, name in tracks]}})


FIRST, LONG = body(("KEY01a", "one"), ("KEY01b", "other"), ("KEY01a", "one")), body(*[(f"T{i:03d}x", "t") for i in range(51)])
ROWS = [  # doc_id, playlist, snapshot day, arrival day, status, body
    (1, "p", 1, 1, 200, FIRST), (1, "p", 1, 1, 200, FIRST), (2, "p", 1, 4, 200, FIRST), (3, "p", 1, 1, 503, None),
    (4, "p", 2, 2, 200, body(("key01z", "two"))), (5, "q", 2, 2, 429, '{"error": {}}'), (6, "q", 3, 3, 200, LONG),
    (7, "p", 4, 4, 200, body(("KEY01b", "four"))), (8, "p", 5, 5, 200, body(("KEY01b", "four")))]


@pytest.fixture(scope="module")
def landed(spark):
    return spark.createDataFrame([(i, p, day(d), dt.datetime(2024, 1, at, 9), s, b) for i, p, d, at, s, b in ROWS], LANDING_SCHEMA)


@pytest.fixture(scope="module")
def inspected(landed):
    return L.inspect_landings(landed)


def table(df, columns: str) -> list[tuple]:
    """The named columns of all rows, sorted; dates as their day of the month."""
    rows = [tuple(v.day if isinstance(v, dt.date) else v for v in r) for r in df.select(*columns.split()).collect()]
    return sorted(rows, key=str)


def test_fetches(landed, inspected):
    assert table(fetches.landing_lateness(landed), "snapshot_date n_landings n_late max_lateness") == [
        (1, 3, 1, 3), (2, 2, 0, 0), (3, 1, 0, 0), (4, 1, 0, 0), (5, 1, 0, 0)]
    assert table(fetches.duplicate_landings(landed), "playlist_id snapshot_date n_rows n_landings n_replayed n_bodies n_null_bodies")[:2] == [
        ("p", 1, 4, 3, 1, 1, 1), ("p", 2, 1, 1, 0, 1, 0)]
    assert table(fetches.fetch_status_summary(L.landing_status(inspected)), "snapshot_date status_code n_landings n_valid n_invalid")[:4] == [
        (1, 200, 2, 2, 0), (1, 503, 1, 0, 1), (2, 200, 1, 1, 0), (2, 429, 1, 0, 1)]
    assert table(fetches.playlist_length_profile(inspected), "doc_id n_items n_distinct over_50 has_repeats") == [
        (1, 3, 2, False, True), (2, 3, 2, False, True), (4, 1, 1, False, False), (6, 51, 51, True, False), (7, 1, 1, False, False), (8, 1, 1, False, False)]


def test_keys(inspected):
    rows = L.flatten_tracks(inspected, keep_copies=True)
    assert table(quality.short_key_collisions(rows), "track_id n_ids full_ids") == [("KEY01", 2, ["KEY01a", "KEY01b"])]
    assert table(quality.case_only_key_clashes(rows), "lower_key variants") == [("key01", ["KEY01", "key01"])]


def test_dimension_through_the_days(spark, inspected):
    old = dt.datetime(2023, 12, 1)
    dim = spark.createDataFrame([("key01", "old", "A", "x", "2020", "1", old, old)], DIMENSION_SCHEMA)
    chart = L.snapshot_chart_rows(inspected).where("playlist_id = 'p'")
    columns = "track_id track_name"
    assert table(history.dimension_as_of(dim, chart, day(1), day(1)), columns) == [("KEY01", "one"), ("key01", "old")]
    assert table(history.dimension_as_of(dim, chart, day(1), day(5)), columns) == [("KEY01", "four"), ("key01", "two")]
    kept = {r.track_id: (r.updated_at, r.created_at) for r in history.replay_preserving_created(dim, chart).collect()}
    assert kept == {"KEY01": (dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 1)), "key01": (dt.datetime(2024, 1, 2), old)}
    assert table(history.dimension_history_scd2(chart), "track_id valid_from valid_to track_name is_current") == [
        ("KEY01", 1, 3, "one", False), ("KEY01", 4, None, "four", True), ("key01", 2, None, "two", True)]
