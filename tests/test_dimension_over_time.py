"""Published versions and stored attributes on landings made up for the tests, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from chartflow.operators import landings as L
from chartflow.plans import history
from chartflow.schemas import DIMENSION_SCHEMA, LANDING_SCHEMA


def day(n: int) -> dt.date:
    return dt.date(2024, 1, n)


def clock(n: int) -> dt.datetime:
    return dt.datetime(2024, 1, n)


def body(*tracks) -> str:
    """A playlist of ``(id, name)`` tracks by artist A."""
    return json.dumps({"tracks": {"items": [{"track": {
        "id": number, "name": name, "popularity": 1, "artists": [{"name": "A"}],
        "album": {"name": "x", "release_date": "2020"}}} for number, name in tracks]}})


def records(spark, rows):
    """``rows`` are ``(doc_id, playlist, snapshot day, day and hour of arrival, body)``."""
    landed = [(i, p, day(d), dt.datetime(2024, 1, at, hour), 200, b) for i, p, d, (at, hour), b in rows]
    return L.landing_records(L.inspect_landings(spark.createDataFrame(landed, LANDING_SCHEMA)))


@pytest.fixture(scope="module")
def dim(spark):
    old = dt.datetime(2023, 12, 1)
    return spark.createDataFrame([("OLD01", "first", "A", "x", "2020", "1", old, old), ("OLD01", "twin", "A", "x", "2020", "1", old, old),
                                  ("IDLE1", "idle", None, None, None, None, old, old)], DIMENSION_SCHEMA)


def versions(df):
    return sorted((r.track_id, r.track_name, r.updated_at, r.published_on, r.replaced_on) for r in df.collect())


def test_a_late_landing_takes_a_track_out_again(spark, dim):
    got = history.dimension_version_history(dim, records(spark, [
        (1, "p", 1, (1, 9), body(("NEW01x", "n"), ("OLD01x", "charted"))),
        (2, "p", 2, (2, 9), body()),
        (3, "p", 1, (3, 9), body(("OTHERx", "o"))),  # replaces the first day's chart two days late
        (4, "q", 3, (3, 10), "no json"),
        (4, "q", 3, (3, 10), "no json")]))
    old = dt.datetime(2023, 12, 1)
    assert versions(got) == [
        ("IDLE1", "idle", old, day(1), None),
        ("NEW01", "n", clock(1), day(1), day(3)),  # gone from the third version on
        ("OLD01", "charted", clock(1), day(1), day(3)), ("OLD01", "charted", clock(1), day(1), day(3)),  # both stored rows
        ("OLD01", "first", old, day(3), None), ("OLD01", "twin", old, day(3), None),  # back to what was stored
        ("OTHER", "o", clock(1), day(3), None)]


def test_the_next_best_row_takes_over(spark, dim):
    got = history.dimension_version_history(dim.where("false"), records(spark, [
        (1, "p", 1, (1, 9), body(("K1xxx", "monday"))),
        (2, "q", 2, (2, 9), body(("K1xxx", "tuesday q"))),
        (3, "p", 2, (2, 10), body(("K1xxx", "tuesday p"))),
        (4, "p", 2, (4, 9), body()),
        (5, "q", 2, (5, 9), body()),
        (6, "q", 2, (5, 10), body(("K1xxx", "same day, later")))]))
    assert [(name, since, until) for _, name, _, since, until in sorted(versions(got), key=lambda r: r[3])] == [
        ("monday", day(1), day(2)), ("tuesday p", day(2), day(4)), ("tuesday q", day(4), day(5)), ("same day, later", day(5), None)]


def test_no_landing_no_version(spark, dim):
    assert history.dimension_version_history(dim, records(spark, [(1, "p", 1, (1, 9), "no json")])).collect() == []


def test_chart_rows_show_what_was_stored_before_their_day(spark, dim):
    chart = L.records_snapshot_chart(records(spark, [
        (1, "p", 1, (1, 9), body(("OLD01x", "one"), ("NEW01x", "one"))),
        (2, "p", 2, (2, 9), body(("OLD01x", "w" * 101), ("OLD01y", "two"))),  # the first is too wide to be stored
        (3, "a", 2, (2, 9), body(("NEW01x", "w" * 101))),
        (4, "p", 5, (5, 9), body(("OLD01x", "five"), ("NEW01x", "five")))]))
    got = {(r.snapshot_date.day, r.playlist_id, r.item_pos): (r.stored_track_name, r.stored_on)
           for r in history.chart_with_stored_attributes(dim, chart).collect()}
    assert got == {(1, "p", 1): ("first", dt.date(2023, 12, 1)), (1, "p", 2): (None, None), (2, "p", 1): ("one", day(1)),
                   (2, "p", 2): ("one", day(1)), (2, "a", 1): ("one", day(1)), (5, "p", 1): ("two", day(2)), (5, "p", 2): ("one", day(1))}
