"""The daily artist report: one HTML count table per playlist snapshot.

The table has the columns of the artist summary (``artist_name``,
``cantidad``), rows ascending by binary name order, and cell text escaped
for ``&``, ``<`` and ``>`` only. Each report is assembled from the grouped
summary rows of one snapshot (at most one row per artist of that chart), so
no group grows with the data beyond one chart's size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartflow.functions.arrays import let, run_starts
from chartflow.functions.text import html_escape
from chartflow.schemas import REPORT_SUBJECT

HEADER = ("<table border=\"1\" class=\"dataframe\">\n  <thead>\n    <tr style=\"text-align: right;\">\n"
          "      <th>artist_name</th>\n      <th>cantidad</th>\n    </tr>\n  </thead>\n  <tbody>\n")
FOOTER = "  </tbody>\n</table>"


def _row_html(row) -> F.Column:
    return F.concat(
        F.lit("    <tr>\n      <td>"), html_escape(row["artist_name"]),
        F.lit("</td>\n      <td>"), row["cantidad"].cast("string"), F.lit("</td>\n    </tr>\n"))


def render_html_reports(summary: DataFrame, groups: DataFrame,
                        by: Sequence[str] = ("snapshot_date", "playlist_id"),
                        subject: str = REPORT_SUBJECT) -> DataFrame:
    """One ``(by..., subject, html)`` row per group of ``groups``.

    ``summary`` holds ``by..., artist_name, cantidad``. Groups without
    summary rows (an empty chart, or one with only unnamed artists) get a
    header-only table. Rows are sorted by the raw name before escaping.
    """
    by = list(by)
    rows = summary.groupBy(*by).agg(
        F.array_sort(F.collect_list(F.struct("artist_name", "cantidad"))).alias("_rows"))
    joined = groups.select(*by).distinct().join(rows, by, "left")
    body = F.array_join(F.transform(F.coalesce(F.col("_rows"), F.array()), _row_html), "")
    return joined.select(
        *by, F.lit(subject).alias("subject"),
        F.concat(F.lit(HEADER), body, F.lit(FOOTER)).alias("html"))


def artist_counts_in_chart(chart: F.Column) -> F.Column:
    """``array<struct<artist_name, cantidad>>`` of one chart array, ascending by name.

    Counted inside the row, so a snapshot's report needs no shuffle beyond
    the one that picked the snapshot; the work is bounded by one chart's length.
    """
    names = F.sort_array(F.filter(F.transform(chart, lambda x: x["artist_name"]), lambda n: n.isNotNull()))
    return let(names, lambda n: let(run_starts(n), lambda starts: F.transform(starts, lambda at, k: F.struct(
        n[at].alias("artist_name"),
        (F.coalesce(F.get(starts, k + 1), F.size(n)) - at).cast("bigint").alias("cantidad")))))


def render_snapshot_reports(snapshot_rows: DataFrame, subject: str = REPORT_SUBJECT) -> DataFrame:
    """One report per snapshot row (``snapshot_landings``), empty charts included."""
    rows = artist_counts_in_chart(F.col("chart"))
    body = F.array_join(F.transform(rows, _row_html), "")
    return snapshot_rows.select(
        "snapshot_date", "playlist_id", F.lit(subject).alias("subject"),
        F.concat(F.lit(HEADER), body, F.lit(FOOTER)).alias("html"))


def report_corrections(records: DataFrame) -> DataFrame:
    """Artist counts of daily reports that later landings changed, as sent and as they should be.

    A report goes out at the end of its day with what had landed by then;
    without a valid landing nothing was sent. ``records`` are landing records.
    """
    landing = F.struct("landed_at", "doc_id", "chart")
    in_time = F.col("landed_at") < F.date_add("snapshot_date", 1).cast("timestamp_ntz")
    changed = (records.groupBy("snapshot_date", "playlist_id").agg(
        F.max(F.when(F.col("valid"), landing)).alias("now"), F.max(F.when(F.col("valid") & in_time, landing)).alias("sent"))
        .where(~F.col("now.doc_id").eqNullSafe(F.col("sent.doc_id"))))

    def entries(version: str, sent: int, now: int) -> Column:
        return F.transform(F.coalesce(f"{version}.chart", F.array()), lambda x: F.struct(
            x["artist_name"].alias("artist_name"), F.lit(sent).alias("sent"), F.lit(now).alias("now")))

    return (changed.select("snapshot_date", "playlist_id", F.inline(F.concat(entries("sent", 1, 0), entries("now", 0, 1))))
            .where("artist_name IS NOT NULL").groupBy("snapshot_date", "playlist_id", "artist_name")
            .agg(F.sum("sent").alias("cantidad_sent"), F.sum("now").alias("cantidad_now"))
            .where("cantidad_sent <> cantidad_now"))
