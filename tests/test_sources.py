"""Landed-file scans, partitioned writes and the JDBC sink's options (inputs made up for the test)."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest

from chartflow.sources import jdbc
from chartflow.sources.files import scan_playlist_json

BODY = {"tracks": {"items": [{"track": {"id": "AAAAA1", "name": "n", "artists": [{"name": "a"}],
                                        "album": {"name": "al", "release_date": "2020"}, "popularity": 3}}]}}


def land(root, day, playlist, doc_id, text):
    folder = os.path.join(root, f"snapshot_date={day}", f"playlist_id={playlist}")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, f"{doc_id}.json"), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_scan_landed_files_and_prune_by_day(spark):
    root = tempfile.mkdtemp(prefix="cf-landed-")
    land(root, "2024-01-01", "p1", 11, json.dumps(BODY, indent=2))
    land(root, "2024-01-02", "p1", 12, json.dumps(BODY))
    land(root, "2024-01-02", "0042", 13, '{"error": {"status": 429}}')
    df = scan_playlist_json(spark, root)
    got = {r.doc_id: r for r in df.collect()}
    assert set(got) == {11, 12, 13}
    assert got[11].snapshot_date == dt.date(2024, 1, 1) and got[13].playlist_id == "0042"
    assert got[11].tracks["items"][0]["track"]["artists"][0]["name"] == "a"
    assert got[13].tracks is None
    one_day = scan_playlist_json(spark, root, [dt.date(2024, 1, 2), dt.date(2024, 1, 9)])
    assert sorted(r.doc_id for r in one_day.collect()) == [12, 13]
    assert {r.snapshot_date for r in one_day.collect()} == {dt.date(2024, 1, 2)}
    assert all("snapshot_date=2024-01-02" in file for file in one_day.inputFiles())
    assert scan_playlist_json(spark, root, [dt.date(2024, 1, 9)]).collect() == []


def test_jdbc_modes(spark):
    assert jdbc.IF_EXISTS_MODES == {"append": "append", "replace": "overwrite", "fail": "errorifexists"}
    df = spark.createDataFrame([("a", 1)], "artist_name string, cantidad bigint")
    with pytest.raises(ValueError, match="if_exists"):
        jdbc.write_jdbc(df, "jdbc:none", "t", if_exists="truncate")
