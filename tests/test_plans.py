"""Plan shape of the read-only jobs: one parse of the documents, no Python evaluation."""

from __future__ import annotations

import pytest

from chartflow import jobs
from tests.conftest import data_dir

READ_ONLY = [
    "parse_playlist_json", "explode_items", "flatten_tracks", "snapshot_chart_rows", "latest_landing_per_snapshot",
    "item_violations", "require_artist_column", "playlist_length_profile", "fetch_status_summary",
    "short_key_collisions", "case_only_key_clashes", "chart_width_rejects", "release_date_profile",
    "track_age_at_chart", "count_by_artist", "count_by_artist_per_day", "sort_summary", "preview_chart_rows",
    "preview_summary_rows", "top_artists_per_day", "artist_footprint", "artist_rolling_7day_entries",
    "weekly_artist_summary", "artist_share_per_snapshot", "popularity_stats_by_artist",
    "heavy_hitter_artists_approx", "approx_distinct_tracks_per_artist", "approx_distinct_tracks_per_day",
    "approx_popularity_quantiles", "artist_debuts", "snapshot_artist_diversity", "position_changes", "chart_dropouts", "snapshot_turnover", "track_chart_runs",
    "track_peak_positions", "chart_new_entries", "track_reach_per_day", "popularity_trend_per_track",
    "render_html_reports", "dimension_as_of_date", "replay_daily_merges_preserve_created",
    "dimension_history_scd2",
]


@pytest.mark.parametrize("name", READ_ONLY)
def test_documents_parsed_once_without_python(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson") == 1
    assert "Python" not in plan


def test_name_folding_is_the_only_python_step(spark):
    plan = jobs.artist_name_variants(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and plan.count("parseJson") == 1
