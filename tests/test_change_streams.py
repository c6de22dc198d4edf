"""Streams of count changes and overdue charts, stopped and restarted, on landings made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os

from chartflow.schemas import LANDING_SCHEMA
from chartflow.streaming.changes import stream_count_changes, stream_overdue_snapshots
from chartflow.streaming.jobs import read_days, write_by_day


def day(n: int) -> dt.date:
    return dt.date(2024, 1, n)


def body(*artists) -> str:
    return json.dumps({"tracks": {"items": [{"track": {
        "id": f"T{i}", "name": "n", "popularity": 1, "artists": [{"name": a}], "album": {"name": "x", "release_date": "2020"}}}
        for i, a in enumerate(artists)]}})


def land(spark, folder, number, rows) -> None:
    """Write ``(doc_id, playlist, snapshot day, day and hour of arrival, body)`` rows as the ``number``th file."""
    landed = [(i, p, day(d), dt.datetime(2024, 1, at, hour), 200, b) for i, p, d, (at, hour), b in rows]
    part = f"{folder}-{number}"
    spark.createDataFrame(landed, LANDING_SCHEMA).coalesce(1).write.parquet(part)
    os.makedirs(folder, exist_ok=True)
    file = next(f for f in os.listdir(part) if f.endswith(".parquet"))
    with open(f"{part}/{file}", "rb") as old, open(f"{folder}/{number:03d}.parquet", "wb") as new:
        new.write(old.read())
    os.utime(f"{folder}/{number:03d}.parquet", (1_700_000_000 + number * 60,) * 2)


def test_changes_add_up_across_a_restart(spark, tmp_path):
    source, work = str(tmp_path / "in"), str(tmp_path / "work")
    first = (1, "p", 1, (1, 8), body("A", "A", "B", None))
    land(spark, source, 0, [first, (2, "p", 1, (1, 9), body("A", "C")), (3, "p", 1, (1, 10), "no json"), (4, "q", 1, (1, 11), body("B"))])

    def run():
        found = stream_count_changes(spark, source, f"{work}/store", f"{work}/changes", f"{work}/checkpoint")
        return sorted((r.doc_id, r.playlist_id, r.artist_name, r.change) for r in found.collect())

    want = [(1, "p", "A", 2), (1, "p", "B", 1), (2, "p", "A", -1), (2, "p", "B", -1), (2, "p", "C", 1), (4, "q", "B", 1)]
    assert run() == want
    land(spark, source, 1, [first, (5, "p", 1, (2, 9), body("C", "A"))])  # a replay, and a fetch with equal counts
    land(spark, source, 2, [(6, "p", 1, (3, 9), body()), (7, "q", 2, (3, 9), "no json")])
    assert run() == want + [(6, "p", "A", -1), (6, "p", "C", -1)]
    assert run() == want + [(6, "p", "A", -1), (6, "p", "C", -1)]  # nothing new


def test_overdue_charts_are_reported_once_with_bounded_state(spark, tmp_path):
    source, work = str(tmp_path / "in"), str(tmp_path / "work")
    playlists = spark.createDataFrame([("p",), ("never",)], "playlist_id string")

    def run():
        found = stream_overdue_snapshots(spark, source, playlists, work, f"{work}/checkpoint", day(1), day(30))
        return sorted((r.snapshot_date.day, r.playlist_id, r.n_failed, r.last_good_day and r.last_good_day.day) for r in found.collect())

    land(spark, source, 0, [(1, "p", 1, (1, 9), body("A")), (2, "p", 2, (2, 9), None), (2, "p", 2, (2, 9), None), (3, "p", 2, (2, 10), "no json")])
    assert run() == [(1, "never", 0, None)]
    land(spark, source, 1, [(4, "p", 2, (3, 0), body("A"))])  # a midnight too late for its own day, in time for the next
    second = [(1, "never", 0, None), (2, "never", 0, None), (2, "p", 2, 1)]
    assert run() == second
    land(spark, source, 2, [(5, "p", 4, (5, 1), body("A"))])
    late = [(3, "never", 0, None), (3, "p", 0, 2), (4, "never", 0, None), (4, "p", 0, 2)]
    assert run() == sorted(second + late)
    for n in range(6, 11):
        land(spark, source, n, [(n, "p", n, (n, 9), body("A"))])
    run()
    sizes = [spark.read.parquet(f"{work}/state/batch_id={b}").count() for b in range(3, 8)]
    assert max(sizes) <= 4


def test_a_batch_leaves_few_files_for_each_day(spark, tmp_path):
    rows = spark.range(0, 400, 1, 8).selectExpr("id AS doc_id", "concat('p', id % 20) AS playlist_id",
                                                "date_add(DATE'2024-01-01', cast(id % 10 AS int)) AS snapshot_date")
    days = [r[0] for r in rows.select("snapshot_date").distinct().collect()]
    write_by_day(rows, str(tmp_path / "store"), 3, days)
    files = list((tmp_path / "store").glob("snapshot_date=*/batch_id=3/*.parquet"))
    assert len(files) == 10  # and not one for each day of each of the 8 tasks
    assert read_days(spark, str(tmp_path / "store"), days).count() == 400
