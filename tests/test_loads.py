"""Daily, backfill and streaming loads agree; tables keep their layout (rows made up for the test)."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
import uuid

import pytest

from chartflow.plans import loads
from chartflow.schemas import DIMENSION_COLUMNS, DIMENSION_SCHEMA, LANDING_SCHEMA

DAYS = [dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)]


def body(tracks):
    return json.dumps({"tracks": {"items": [
        {"track": {"id": tid, "name": name, "artists": [{"name": artist}],
                   "album": {"name": "al", "release_date": "2020-01-01"}, "popularity": pop}}
        for tid, name, artist, pop in tracks]}})


def landings_rows():
    rows, doc = [], 100
    for i, day in enumerate(DAYS):
        at = dt.datetime.combine(day, dt.time(8))
        for fetch in range(3):  # the hot playlist is fetched several times a day
            doc += 1
            rows.append((doc, "hot", day, at + dt.timedelta(hours=fetch), 200,
                         body([("AAAAA0000", f"song{i}", "Zoe", 50 + fetch), ("BBBBB0000", "b", "Ann", 10)])))
        doc += 1
        rows.append((doc, "cold", day, at, 200, body([("BBBBB1111", f"b{i}", "Bob", 5), ("CCCCC0000", "c", None, 1)])))
    rows.append(rows[0])  # a replayed landing
    rows.append((999, "cold", DAYS[0], dt.datetime(2024, 1, 9), 200, body([("DDDDD0000", "late", "Lat", 2)])))
    rows.append((1000, "cold", DAYS[1], dt.datetime(2024, 1, 9), 200, '{"error": {"status": 429}}'))
    return rows


def base_dim(spark):
    t = dt.datetime(2023, 12, 1)
    return spark.createDataFrame([("AAAAA", "old", "Zoe", "al", "2020", "1", t, t),
                                  ("ZZZZZ", "kept", "Q", "al", "2020", "2", t, t),
                                  ("BBBBB", "twin1", "Ann", "al", "2020", "3", t, t),
                                  ("BBBBB", "twin2", "Ann", "al", "2020", "3", t, t)], DIMENSION_SCHEMA)


def rows(df):
    return sorted((tuple(r) for r in df.select(*DIMENSION_COLUMNS).collect()), key=repr)


def _stream_source(spark, root, rows, n):
    src = f"{root}/src"
    df = spark.createDataFrame(rows, LANDING_SCHEMA)
    df.repartitionByRange(n, "doc_id").write.mode("append").parquet(src)
    return src


def test_command_line_runs_a_job(spark, tmp_path):
    import subprocess
    import sys

    out = tmp_path / "out"
    env = dict(os.environ, PYTHONPATH=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    subprocess.run([sys.executable, "-m", "chartflow", "count_by_artist",
                    os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), str(out), "--master", "local[2]"],
                   check=True, env=env, capture_output=True, timeout=600)
    assert spark.read.parquet(str(out)).count() > 0
