"""Column functions on hand-picked values (made up for the test)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from chartflow.functions.dates import full_release_date, midnight, release_precision
from chartflow.functions.text import html_escape, popularity_text, primary_artist, short_track_id


def one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_release_precision(spark):
    values = ["2023-12-01", "2023-02-30", "2020-06", "2020-13", "1994", "0000", None, "94", "2020-1-01", " 1994", "2020\n", "2020-05\n", "2020-05-01\n"]
    got = [r[0] for r in one_col(spark, values).select(release_precision(F.col("v"))).collect()]
    assert got == ["day", "other", "month", "other", "year", "year", "null", "other", "other", "other", "other", "other", "other"]
    dates = [r[0] for r in one_col(spark, ["2024-02-29", "2023-02-29"]).select(full_release_date(F.col("v"))).collect()]
    assert dates == [dt.date(2024, 2, 29), None]


def test_popularity_text(spark):
    got = [r[0] for r in one_col(spark, ["95.0", "95", "95.5", "-3.0", "100.00", None]).select(
        popularity_text(F.col("v"))).collect()]
    assert got == ["95", "95", "95.5", "-3", "100.00", None]
    ints = [r[0] for r in one_col(spark, [95, None], "v bigint").select(popularity_text(F.col("v"))).collect()]
    assert ints == ["95", None]


def test_short_key_and_primary_artist(spark):
    got = [r[0] for r in one_col(spark, ["AbCdEfgh", "B4", "ñáéíóú", None]).select(short_track_id(F.col("v"))).collect()]
    assert got == ["AbCdE", "B4", "ñáéíó", None]
    whole = [r[0] for r in one_col(spark, ["AbCdEfgh"]).select(short_track_id(F.col("v"), None)).collect()]
    assert whole == ["AbCdEfgh"]
    arts = spark.createDataFrame([([("Zoe",), ("Guest",)],), ([],), (None,)], "a array<struct<name: string>>")
    assert [r[0] for r in arts.select(primary_artist(F.col("a"))).collect()] == ["Zoe", None, None]


def test_html_escape_and_midnight(spark):
    got = one_col(spark, ['a & <b> "c" &amp;']).select(html_escape(F.col("v"))).first()[0]
    assert got == 'a &amp; &lt;b&gt; "c" &amp;amp;'
    day = spark.createDataFrame([(dt.date(2024, 2, 15),)], "d date").select(midnight(F.col("d"))).first()[0]
    assert day == dt.datetime(2024, 2, 15)
