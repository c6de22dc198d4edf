"""Properties checked against brute force on generated rows (all values made up for the test)."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import given, settings, strategies as st

from chartflow.operators import landings as L
from chartflow.operators import summary
from chartflow.operators.quality import dedupe_by_key
from chartflow.schemas import LANDING_SCHEMA

BATCH = ("track_id string, track_name string, snapshot_date date, playlist_id string, item_pos int")
day = st.sampled_from([dt.date(2024, 1, d) for d in (1, 2, 3)])
row = st.tuples(st.sampled_from(["K1", "K2", "k1"]), st.sampled_from(["a", "b", None]), day,
                st.sampled_from(["p1", "p2", "P1"]), st.integers(1, 4))


@settings(max_examples=15, deadline=None)
@given(rows=st.lists(row, max_size=12))
def test_dedupe_picks_first_by_latest_day_playlist_position(spark, rows):
    df = spark.createDataFrame(rows, BATCH)
    got = {r.track_id: tuple(r) for r in dedupe_by_key(df, ["track_id"]).collect()}
    want = {}
    for r in sorted(rows, key=lambda r: (-r[2].toordinal(), r[3], r[4])):
        want.setdefault(r[0], r)
    assert set(got) == set(want)
    for k, r in want.items():
        assert (got[k][2], got[k][3], got[k][4]) == (r[2], r[3], r[4])


def _body(valid: bool, artists: list) -> str:
    items = [{"track": {"id": f"T{i}", "name": "n", "artists": [{"name": a}] if valid else [],
                        "album": {"name": "al", "release_date": "2020"}, "popularity": 1}}
             for i, a in enumerate(artists)]
    return json.dumps({"tracks": {"items": items}})


landing = st.tuples(st.integers(1, 8), st.sampled_from(["p1", "p2"]), day, st.integers(0, 3), st.booleans(),
                    st.lists(st.sampled_from(["Zoe", "ana", None]), min_size=1, max_size=3))


@settings(max_examples=15, deadline=None)
@given(specs=st.lists(landing, max_size=8, unique_by=lambda t: t[0]))
def test_snapshot_choice_and_counts(spark, specs):
    rows = [(doc, pl, d, dt.datetime.combine(d, dt.time(hour)), 200, _body(ok, arts))
            for doc, pl, d, hour, ok, arts in specs]
    ins = L.inspect_landings(spark.createDataFrame(rows + rows[:1], LANDING_SCHEMA))
    got = {(r.playlist_id, r.snapshot_date): r.doc_id for r in L.snapshots(ins).collect()}
    want = {}
    for doc, pl, d, hour, ok, arts in specs:
        if ok and ((pl, d) not in want or (hour, doc) > want[(pl, d)][:2]):
            want[(pl, d)] = (hour, doc, arts)
    assert got == {k: v[1] for k, v in want.items()}
    counts = summary.count_by_artist(L.snapshot_chart_rows(ins)).collect()
    assert sum(r.cantidad for r in counts) == sum(
        sum(1 for a in v[2] if a is not None) for v in want.values())
