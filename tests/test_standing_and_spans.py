"""Artist influence, similar playlists and distinct tracks of spans against plain versions (rows made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartflow.operators import standing
from chartflow.plans import spans


def test_influence_solves_its_equation(spark):
    random = np.random.default_rng(4)
    names = [f"a{i}" for i in range(40)]
    links = {(names[0], name): 1 for name in names[1:]}  # one artist works with everybody
    links |= {tuple(sorted(random.choice(names[1:], 2, replace=False))): int(random.integers(1, 9)) for _ in range(60)}
    links[("x", "y")] = 3  # two who know nobody else
    got = {r.artist_name: (r.influence, r.n_partners) for r in standing.artist_influence(
        spark.createDataFrame([(a, b, w) for (a, b), w in links.items()], "artist_a string, artist_b string, n_tracks long")).collect()}
    order = sorted({a for pair in links for a in pair})
    weight = np.zeros((len(order), len(order)))
    for (a, b), w in links.items():
        weight[order.index(a), order.index(b)] = weight[order.index(b), order.index(a)] = w
    want = np.linalg.solve(np.eye(len(order)) - 0.85 * weight / weight.sum(axis=0), np.full(len(order), 0.15 / len(order)))
    assert [got[a][0] for a in order] == pytest.approx(want, rel=1e-3)
    assert [got[a][1] for a in order] == (weight > 0).sum(axis=1).tolist()


def test_no_pairs_no_influence(spark):
    assert standing.artist_influence(spark.createDataFrame([], "artist_a string, artist_b string, n_tracks long")).collect() == []


def test_a_reloaded_day_replaces_only_its_own_sketch(spark, tmp_path):
    def day(n):
        return dt.date(2024, 1, n)

    path, random = str(tmp_path / "sketches"), np.random.default_rng(8)
    tracks = {n: set(random.integers(0, 9000, 3000).tolist()) for n in (1, 2, 4)}

    def rows(days):
        return spark.createDataFrame([(day(n), str(t)) for n in days for t in tracks[n]], "snapshot_date date, full_track_id string")

    spans.store_day_sketches(rows(tracks), path)
    times = {f: os.path.getmtime(f"{path}/{f}") for f in os.listdir(path) if f.startswith("snapshot_date")}
    tracks[2] = set(random.integers(20000, 21000, 500).tolist())
    spans.store_day_sketches(rows([2]), path)
    changed = [f for f, time in times.items() if os.path.getmtime(f"{path}/{f}") != time]
    assert changed == ["snapshot_date=2024-01-02"]
    got = spans.distinct_tracks_any_span(spans.read_day_sketches(spark, path), day(1), day(5)).collect()
    assert len(got) == 15
    for r in got:
        exact = len(set().union(*(tracks.get(n, set()) for n in range(r.first_day.day, r.last_day.day + 1))))
        assert r.n_tracks_est == pytest.approx(exact, rel=0.05)


def test_rank_across_ranges(spark):
    counts = spark.range(5000).select(F.concat(F.lit("artist "), "id").alias("artist_name"), F.when(F.col("id") < 3, 50).otherwise(1).alias("cantidad"))
    got = standing.artist_global_rank(counts).orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, 5001)) and got[-1].cum_share == 1.0
    assert [r.artist_name for r in got[3:]] == sorted(f"artist {i}" for i in range(3, 5000))
