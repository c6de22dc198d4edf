"""Approximate jobs against brute-force answers computed with exact aggregates."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from chartflow import jobs
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def chart(request, spark):
    return jobs.chart(spark, data_dir(request.param)).cache()


def test_heavy_hitters(chart):
    from chartflow.operators.summary import heavy_hitter_artists

    exact = {r.artist_name: r.n for r in chart.where("artist_name IS NOT NULL").groupBy("artist_name")
             .agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(exact.values())
    got = {r.artist_name: r.est_count for r in heavy_hitter_artists(chart).collect()}
    assert {a for a, n in exact.items() if n >= 0.01 * total} <= set(got)
    assert not {a for a, n in exact.items() if n < 0.009 * total} & set(got)
    assert all(abs(got[a] - exact[a]) <= 0.001 * total for a in got)


def test_distinct_estimates_within_five_percent(chart):
    from chartflow.operators.summary import approx_distinct_tracks_per_artist, approx_distinct_tracks_per_day

    exact = {r.artist_name: r.n for r in chart.where("artist_name IS NOT NULL").groupBy("artist_name")
             .agg(F.count_distinct("full_track_id").alias("n")).collect()}
    est = {r.artist_name: r.n_tracks_est for r in approx_distinct_tracks_per_artist(chart).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[a] - exact[a]) <= 0.05 * exact[a] for a in exact)
    days = {r.snapshot_date: (r.n, r.rows) for r in chart.groupBy("snapshot_date").agg(
        F.count_distinct("full_track_id").alias("n"), F.count(F.lit(1)).alias("rows")).collect()}
    for r in approx_distinct_tracks_per_day(chart).collect():
        n, rows = days[r.snapshot_date]
        assert abs(r.n_tracks_est - n) <= 0.05 * n and r.n_rows == rows


def test_quantiles_within_one_percent_of_rank(chart):
    from chartflow.operators.summary import approx_popularity_quantiles

    values = {}
    for r in chart.where("album_popularity IS NOT NULL").select("playlist_id", "album_popularity").collect():
        values.setdefault(r.playlist_id, []).append(r.album_popularity)
    got = {r.playlist_id: r for r in approx_popularity_quantiles(chart).collect()}
    assert set(got) == set(values)
    for pid, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[pid].n_rated == n
        for q, v in ((0.5, got[pid].p50), (0.9, got[pid].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= max(1, 0.01 * n)
