"""Staging checks, summaries and HTML reports on hand-built rows (values made up for the test)."""

from __future__ import annotations

import datetime as dt
from html.parser import HTMLParser

from chartflow.functions.text import fold_name
from chartflow.operators import quality, summary
from chartflow.operators.report import render_html_reports, render_snapshot_reports
from chartflow.schemas import REPORT_SUBJECT

D1 = dt.date(2024, 1, 1)
BATCH = ("track_id string, track_name string, artist_name string, album_name string, "
         "album_release_date string, album_popularity string, snapshot_date date, playlist_id string, item_pos int")


def staged(spark, rows):
    return spark.createDataFrame(rows, BATCH)


def test_widths_by_characters_and_bytes(spark):
    rows = [("K1", "t", "a" * 50, "al", "2020", "95.0", D1, "p", 1),
            ("K2", "t", "a" * 51, "al", "2020", "95", D1, "p", 2),
            ("K3", "t", "ñ" * 30, "al", "2020", None, D1, "p", 3),
            ("K4", "t", None, None, "2020-01-01x", "7", D1, "p", 4)]
    ok, rejects = quality.conform_to_staging(staged(spark, rows))
    assert sorted((r.track_id, r.album_popularity) for r in ok.collect()) == [("K1", "95"), ("K3", None)]
    assert sorted((r.track_id, r.column, r.length) for r in rejects.collect()) == [
        ("K2", "artist_name", 51), ("K4", "album_release_date", 11)]
    by_bytes = quality.width_rejects(staged(spark, rows), unit="bytes")
    assert sorted((r.track_id, r.column, r.length) for r in by_bytes.collect()) == [
        ("K2", "artist_name", 51), ("K3", "artist_name", 60), ("K4", "album_release_date", 11)]


def test_key_violations_and_dedupe(spark):
    rows = [("AAAAA", "Uno", "Zoe", "F", "2023", "95", D1, "p1", 1),
            ("AAAAA", "Dos", "Zoe", "F", "1994", "100", D1, "p1", 2),
            ("aaaaa", "Tres", "ana", "S", "2020", "0", D1, "p1", 3),
            ("BBBBB", "x", "y", "z", "2020", "1", D1, "p2", 1),
            ("BBBBB", "x", "y", "z", "2020", "1", D1, "p2", 1),
            ("BBBBB", "w", "y", "z", "2020", "1", dt.date(2024, 1, 2), "p3", 9)]
    df = staged(spark, rows)
    got = {r.track_id: (r.n_rows, r.n_distinct_rows) for r in quality.check_primary_key(df, ["track_id"]).collect()}
    assert got == {"AAAAA": (2, 2), "BBBBB": (3, 2)}
    best = {r.track_id: r.track_name for r in quality.dedupe_by_key(df, ["track_id"]).collect()}
    assert best == {"AAAAA": "Uno", "aaaaa": "Tres", "BBBBB": "w"}


CHART = "snapshot_date date, playlist_id string, item_pos int, artist_name string, full_track_id string"


def test_summary_counts_and_name_order(spark):
    rows = [(D1, "p", 1, "Zoe", "t1"), (D1, "p", 2, "Zoe", "t2"), (D1, "p", 3, "ana & <co>", "t3"),
            (D1, "p", 4, "Ñandú", "t4"), (D1, "p", 5, None, "t5"), (D1, "p", 6, "Zoe", "t1")]
    chart = spark.createDataFrame(rows, CHART)
    counts = summary.count_by_artist(chart, by=summary.SNAPSHOT_KEY)
    ordered = summary.sort_summary(counts).orderBy("row_pos").select("artist_name", "cantidad", "row_pos")
    assert [tuple(r) for r in ordered.collect()] == [("Zoe", 3, 1), ("ana & <co>", 1, 2), ("Ñandú", 1, 3)]
    assert sum(r.cantidad for r in counts.collect()) == 5


class _Cells(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.rows, self._cell = [], None

    def handle_starttag(self, tag, attrs):
        if tag == "tr":
            self.rows.append([])
        if tag in ("td", "th"):
            self._cell = ""

    def handle_data(self, data):
        if self._cell is not None:
            self._cell += data

    def handle_endtag(self, tag):
        if tag in ("td", "th"):
            self.rows[-1].append(self._cell)
            self._cell = None


def cells(html):
    p = _Cells()
    p.feed(html)
    return p.rows


def test_reports_escape_sort_and_cover_empty_snapshots(spark):
    item = "struct<full_track_id: string, track_name: string, artist_name: string, album_name: string, " \
           "album_release_date: string, album_popularity: bigint>"
    snaps = spark.createDataFrame([
        (D1, "p", [("t1", "a", "Zoe", "x", "2020", 1), ("t2", "b", "ana & <co> \"q\"", "x", "2020", 1),
                   ("t3", "c", "Zoe", "x", "2020", 1), ("t4", "d", None, "x", "2020", 1),
                   ("t5", "e", "Ñandú", "x", "2020", 1)]),
        (D1, "empty", []),
    ], f"snapshot_date date, playlist_id string, chart array<{item}>")
    reports = {r.playlist_id: r for r in render_snapshot_reports(snaps).collect()}
    assert reports["p"].subject == REPORT_SUBJECT
    assert "<td>ana &amp; &lt;co&gt; \"q\"</td>" in reports["p"].html
    assert cells(reports["p"].html) == [["artist_name", "cantidad"], ["Zoe", "2"],
                                        ["ana & <co> \"q\"", "1"], ["Ñandú", "1"]]
    assert cells(reports["empty"].html) == [["artist_name", "cantidad"]]


def test_generic_report_renderer_matches(spark):
    counts = spark.createDataFrame([(D1, "p", "b", 2), (D1, "p", "A", 1)],
                                   "snapshot_date date, playlist_id string, artist_name string, cantidad bigint")
    groups = spark.createDataFrame([(D1, "p"), (D1, "q")], "snapshot_date date, playlist_id string")
    got = {r.playlist_id: cells(r.html) for r in render_html_reports(counts, groups).collect()}
    assert got == {"p": [["artist_name", "cantidad"], ["A", "1"], ["b", "2"]], "q": [["artist_name", "cantidad"]]}


def test_name_folding(spark):
    df = spark.createDataFrame([("  Café ",), ("Café",), ("CAFÉ",), ("İnci",)], "n string")
    got = [r[0] for r in df.select(fold_name(df.n)).collect()]
    assert got == ["café", "café", "café", "inci"]
