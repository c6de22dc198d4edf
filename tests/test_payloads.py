"""Validation and flattening of hand-written playlist bodies (all values made up for the test)."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from chartflow.operators import landings as L
from chartflow.operators.quality import require_columns
from chartflow.schemas import LANDING_SCHEMA

DAY = dt.date(2024, 1, 5)
AT = dt.datetime(2024, 1, 5, 9, 0)


def item(tid, name, artists, album, pop):
    return {"track": {"id": tid, "name": name, "artists": artists, "album": album, "popularity": pop}}


GOOD = {"name": "ignored", "tracks": {"items": [
    item("AAAAA111", "Uno", [{"name": "Zoe"}, {"name": "Guest"}], {"name": "First", "release_date": "2023-12-01"}, 95),
    item("AAAAA222", "Dos", [{"name": "Zoe"}], {"name": "First", "release_date": "1994"}, 100),
    item("aaaaa333", "Tres", [{"name": "ana & <co>"}], {"name": "Second", "release_date": "2020-06"}, 0),
    item("B4", "Cuatro", [{"name": "Ñandú"}], {"name": None, "release_date": None}, 7),
    item("CCCCC555", "Cinco", [{"name": None}], {"name": "Third", "release_date": "2021-01-31"}, None),
]}}


def landing(doc_id, body, playlist="p1", day=DAY, at=AT, status=200):
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    return (doc_id, playlist, day, at, status, text)


def frame(spark, rows):
    return spark.createDataFrame(rows, LANDING_SCHEMA)


def test_flatten_good_document(spark):
    df = L.flatten_tracks(L.inspect_landings(frame(spark, [landing(1, GOOD)])))
    got = [tuple(r) for r in df.orderBy("item_pos").select(
        "item_pos", "track_id", "track_name", "artist_name", "album_name", "album_release_date",
        "album_popularity").collect()]
    assert got == [
        (1, "AAAAA", "Uno", "Zoe", "First", "2023-12-01", 95),
        (2, "AAAAA", "Dos", "Zoe", "First", "1994", 100),
        (3, "aaaaa", "Tres", "ana & <co>", "Second", "2020-06", 0),
        (4, "B4", "Cuatro", "Ñandú", None, None, 7),
        (5, "CCCCC", "Cinco", None, "Third", "2021-01-31", None),
    ]


BAD_ITEMS = {
    "track_null": {"track": None},
    "id_null": item(None, "x", [{"name": "a"}], {"name": "b", "release_date": "2020"}, 1),
    "artists_missing": {"track": {"id": "X1", "name": "x", "album": {"name": "b", "release_date": "2020"},
                                  "popularity": 1}},
    "artists_empty": item("X2", "x", [], {"name": "b", "release_date": "2020"}, 1),
    "album_missing": item("X3", "x", [{"name": "a"}], None, 1),
    "key_missing": {"track": {"id": "X4", "name": "x", "artists": [{"name": "a"}],
                              "album": {"name": "b"}, "popularity": 1}},
}


@pytest.mark.parametrize("reason", sorted(BAD_ITEMS))
def test_item_defects_are_reported_in_order(spark, reason):
    body = {"tracks": {"items": [GOOD["tracks"]["items"][0], BAD_ITEMS[reason], BAD_ITEMS[reason]]}}
    ins = L.inspect_landings(frame(spark, [landing(7, body)]))
    assert [tuple(r) for r in L.item_violations(ins).orderBy("item_pos").collect()] == [
        (7, 2, reason), (7, 3, reason)]
    assert [tuple(r) for r in L.validate_documents(ins).select("reason", "bad_pos").collect()] == [("bad_item", 2)]
    assert L.flatten_tracks(ins).count() == 0


def test_document_reasons(spark):
    rows = [
        landing(1, None, status=502),
        landing(2, '{"tracks": {"items": [ {"track": '),  # cut-off text, made up for the test
        landing(3, "[1, 2]"),
        landing(4, {"error": {"status": 401, "message": "expired"}}, status=401),
        landing(5, {"tracks": {"items": None}}),
        landing(6, {"tracks": {"total": 0}}),
        landing(7, {"tracks": {"items": []}}),
        landing(8, {"tracks": {"items": "none"}}),
    ]
    ins = L.inspect_landings(frame(spark, rows))
    got = {r.doc_id: r.reason for r in L.validate_documents(ins).collect()}
    assert got == {1: "no_body", 2: "not_json", 3: "not_json", 4: "no_items", 5: "no_items",
                   6: "no_items", 8: "no_items"}
    assert L.flatten_tracks(ins).count() == 0


def test_null_leaves_are_valid_but_missing_keys_are_not(spark):
    body = {"tracks": {"items": [item("N1", None, [{"name": None}], {"name": None, "release_date": None}, None)]}}
    ins = L.inspect_landings(frame(spark, [landing(1, body)]))
    assert L.validate_documents(ins).count() == 0
    assert L.flatten_tracks(ins).count() == 1


def test_snapshot_is_latest_valid_landing_and_copies_count_once(spark):
    later_invalid = landing(3, {"tracks": {"items": [{"track": None}]}}, at=AT + dt.timedelta(hours=5))
    rows = [landing(1, GOOD), landing(2, {"tracks": {"items": GOOD["tracks"]["items"][:2]}},
                                      at=AT + dt.timedelta(hours=1)),
            landing(2, {"tracks": {"items": GOOD["tracks"]["items"][:2]}}, at=AT + dt.timedelta(hours=1)),
            later_invalid,
            landing(4, {"tracks": {"items": []}}, playlist="p2")]
    ins = L.inspect_landings(frame(spark, rows))
    snaps = {r.playlist_id: r.doc_id for r in L.snapshots(ins).collect()}
    assert snaps == {"p1": 2, "p2": 4}
    chart = L.snapshot_chart_rows(ins)
    assert sorted((r.doc_id, r.item_pos) for r in chart.collect()) == [(2, 1), (2, 2)]


def test_tie_on_landing_time_goes_to_larger_doc_id(spark):
    rows = [landing(10, GOOD), landing(11, GOOD)]
    assert [r.doc_id for r in L.snapshots(L.inspect_landings(frame(spark, rows))).collect()] == [11]


def test_explode_keeps_invalid_items_and_repeats(spark):
    body = {"tracks": {"items": [GOOD["tracks"]["items"][0], {"track": None}, GOOD["tracks"]["items"][0]]}}
    rows = L.explode_items(L.inspect_landings(frame(spark, [landing(1, body), landing(1, body)])))
    assert sorted(tuple(r) for r in rows.collect()) == [
        (1, 1, False, "AAAAA111"), (1, 2, True, None), (1, 3, False, "AAAAA111")]


def test_parse_playlist_json_types(spark):
    df = L.parse_playlist_documents(frame(spark, [landing(1, GOOD), landing(2, "[]"), landing(3, None)]))
    got = {r.doc_id: r for r in df.collect()}
    assert got[1].n_items == 5
    assert got[1].tracks["items"][3]["track"]["album"]["name"] is None
    assert got[1].tracks["items"][0]["track"]["artists"][1]["name"] == "Guest"
    assert got[2].tracks is None and got[2].n_items is None
    assert got[3].tracks is None


def test_decomposed_accents_are_kept(spark):
    decomposed = "Nañdú"
    body = {"tracks": {"items": [item("D1", "x", [{"name": decomposed}], {"name": "a", "release_date": "2020"}, 1)]}}
    row = L.flatten_tracks(L.inspect_landings(frame(spark, [landing(1, body)]))).first()
    assert row.artist_name == decomposed


def test_require_columns(spark):
    df = spark.createDataFrame([("a",)], "Artist_Name string")
    with pytest.raises(ValueError, match="artist_name"):
        require_columns(df, ["artist_name"])
    assert require_columns(df, ["Artist_Name"]) is df


def test_document_plans_have_no_python_evaluation(spark):
    df = L.flatten_tracks(L.inspect_landings(frame(spark, [landing(1, GOOD)])))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    snaps = L.snapshot_chart_rows(L.inspect_landings(frame(spark, [landing(1, GOOD)])))
    plan = snaps._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
    assert plan.count("Exchange") <= 1


def test_typed_flatten_matches_variant_flatten(spark):
    df = frame(spark, [landing(1, GOOD)])
    typed = L.flatten_parsed(L.parse_playlist_documents(df))
    direct = L.flatten_tracks(L.inspect_landings(df))
    cols = ["doc_id", "item_pos", "full_track_id", "track_id", "track_name", "artist_name", "album_name",
            "album_release_date", "album_popularity"]
    assert sorted(tuple(r) for r in typed.select(*cols).collect()) == sorted(
        tuple(r) for r in direct.select(*cols).collect())


def test_day_filter_reaches_the_scan(spark):
    import os

    from chartflow.sources.tables import read_landings

    landings = read_landings(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    day = landings.where("snapshot_date = DATE'2024-02-15'")
    plan = L.validate_documents(L.inspect_landings(day))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(snapshot_date), EqualTo(snapshot_date," in plan
    assert plan.count("parseJson") == 1


@pytest.mark.parametrize("body, valid", [
    ('{"tracks": {"items": []}}', True),
    (' {"tracks": {"items": []}}\n', True),
    ('{"tracks": {"items": []}} trailing', False),
    ('{"tracks": {"items": []}}{"tracks": {"items": []}}', False),
    ('{"tracks": {"items": []}}, {"a": 1}', False),
    ('{"tracks": {"items": []}}]', False),
    ('[{"tracks": {"items": []}}]', False),
])
def test_only_a_single_json_object_is_a_document(spark, body, valid):
    from pyspark.sql import functions as F

    from chartflow.functions.json import parse_playlist_json

    tracks = spark.createDataFrame([(body,)], "body string").select(parse_playlist_json(F.col("body")).alias("t")).first()["t"]
    assert (tracks is not None) == valid
