"""Upsert semantics on hand-built dimension and staging rows (values made up for the test)."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings, strategies as st

from chartflow.operators.merge import dim_change_audit, merge_matched, merge_not_matched, merge_upsert
from chartflow.schemas import DIMENSION_SCHEMA

T0 = dt.datetime(2023, 12, 1)
T1 = dt.datetime(2024, 4, 1)
STAGING = "track_id string, track_name string, artist_name string, album_name string, " \
          "album_release_date string, album_popularity string"


def dim_row(key, pop, t=T0, created=None):
    return (key, "n", "a", "al", "2020", pop, t, created or t)


def stg_row(key, pop):
    return (key, "n", "a", "al", "2020", pop)


DIM = [dim_row("CHG01", "80"), dim_row("SAME1", "70"), dim_row("NULL1", "60"), dim_row("GONE1", "50"),
       dim_row("TWIN1", "20"), dim_row("TWIN1", "21")]
STG = [stg_row("CHG01", "95"), stg_row("SAME1", "70"), stg_row("NULL1", None), stg_row("NEW01", "40"),
       stg_row("TWIN1", "30")]


def frames(spark, dim=DIM, stg=STG):
    return spark.createDataFrame(dim, DIMENSION_SCHEMA), spark.createDataFrame(stg, STAGING)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_upsert_cases(spark):
    d, s = frames(spark)
    out = {(r.track_id, r.album_popularity, r.updated_at, r.created_at) for r in merge_upsert(d, s, now=T1).collect()}
    assert out == {("CHG01", "95", T1, T1), ("SAME1", "70", T1, T1), ("NULL1", None, T1, T1),
                   ("GONE1", "50", T0, T0), ("NEW01", "40", T1, T1), ("TWIN1", "30", T1, T1)}
    assert merge_upsert(d, s, now=T1).where("track_id = 'TWIN1'").count() == 2


def test_upsert_preserving_created(spark):
    d, s = frames(spark)
    out = {(r.track_id, r.updated_at, r.created_at)
           for r in merge_upsert(d, s, now=T1, preserve_created_at=True).collect()}
    assert out == {("CHG01", T1, T0), ("SAME1", T1, T0), ("NULL1", T1, T0), ("GONE1", T0, T0),
                   ("NEW01", T1, T1), ("TWIN1", T1, T0)}


def test_matched_and_inserted_parts(spark):
    d, s = frames(spark)
    assert sorted(r.track_id for r in merge_matched(d, s, now=T1).collect()) == [
        "CHG01", "NULL1", "SAME1", "TWIN1", "TWIN1"]
    assert [r.track_id for r in merge_not_matched(d, s, now=T1).collect()] == ["NEW01"]


def test_empty_sides(spark):
    d, s = frames(spark)
    empty_s = s.limit(0)
    assert rows(merge_upsert(d, empty_s, now=T1)) == rows(d)
    out = merge_upsert(d.limit(0), s, now=T1)
    assert sorted(r.track_id for r in out.collect()) == sorted(r[0] for r in STG)


def test_change_audit(spark):
    d, s = frames(spark)
    got = {r.track_id: (r.change, list(r.changed_columns), r.n_stored) for r in dim_change_audit(d, s).collect()}
    assert got == {"CHG01": ("changed", ["album_popularity"], 1), "SAME1": ("unchanged", [], 1),
                   "NULL1": ("changed", ["album_popularity"], 1), "GONE1": ("untouched", [], 1),
                   "NEW01": ("inserted", [], 0), "TWIN1": ("changed", ["album_popularity"], 2)}


def test_case_sensitive_keys(spark):
    d, s = frames(spark, dim=[dim_row("AbCdE", "1")], stg=[stg_row("abcde", "2")])
    assert sorted(r.track_id for r in merge_upsert(d, s, now=T1).collect()) == ["AbCdE", "abcde"]


keys = st.sampled_from(["K1", "K2", "K3", "K4", "k1"])
pops = st.one_of(st.none(), st.sampled_from(["1", "2", "3"]))


@settings(max_examples=15, deadline=None)
@given(dim=st.lists(st.tuples(keys, pops), max_size=6),
       stg=st.dictionaries(keys, pops, max_size=4))
def test_merge_twice_equals_once_and_keeps_every_key(spark, dim, stg):
    d = spark.createDataFrame([dim_row(k, p) for k, p in dim], DIMENSION_SCHEMA)
    s = spark.createDataFrame([stg_row(k, p) for k, p in stg.items()], STAGING)
    once = merge_upsert(d, s, now=T1)
    twice = merge_upsert(once, s, now=T1)
    assert rows(once) == rows(twice)
    assert {r.track_id for r in once.collect()} == {k for k, _ in dim} | set(stg)
    assert once.count() == len(dim) + len(set(stg) - {k for k, _ in dim})


def test_stamp_audit_columns_uses_one_clock(spark):
    from chartflow.operators.merge import stamp_audit_columns

    _, s = frames(spark)
    stamped = stamp_audit_columns(s, T1).collect()
    assert {(r.updated_at, r.created_at) for r in stamped} == {(T1, T1)}
    now = stamp_audit_columns(s).collect()
    assert all(r.updated_at == r.created_at for r in now)
