"""Checks and conforming steps between extraction and loading.

The staging table declares VARCHAR widths and a primary key; the database the
original load wrote to left both to the insert. Here they are explicit
DataFrame steps: rows that do not fit are set aside with a reason (never
truncated), and key violations are reported as rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartflow.functions.text import fold_name, popularity_text, width_violation
from chartflow.schemas import BUSINESS_COLUMNS, STAGING_WIDTHS


def require_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return ``df`` unchanged, or raise ``ValueError`` naming absent columns.

    Checks the schema only (exact, case-sensitive names); starts no job.
    """
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"missing required column(s): {', '.join(missing)}")
    return df


def to_staging_text(df: DataFrame) -> DataFrame:
    """Business columns as text; popularity as integer text (``'95.0'`` becomes ``'95'``)."""
    cols = []
    for c in df.columns:
        if c == "album_popularity":
            cols.append(popularity_text(F.col(c)).alias(c))
        elif c in BUSINESS_COLUMNS:
            cols.append(F.col(c).cast("string").alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def with_width_check(df: DataFrame, unit: str = "chars",
                     widths: Sequence[tuple[str, int]] = STAGING_WIDTHS) -> DataFrame:
    """Adds ``_reject``: the first over-wide column and its length, or NULL."""
    return df.withColumn("_reject", width_violation(list(widths), unit))


def conform_to_staging(df: DataFrame, unit: str = "chars") -> tuple[DataFrame, DataFrame]:
    """Split rows into those that fit the staging widths and those that do not.

    Returns ``(rows, rejects)``. ``rejects`` carries every input column plus
    ``column`` (first offending column in table order) and ``length``.
    """
    checked = with_width_check(to_staging_text(df), unit)
    rows = checked.where(F.col("_reject").isNull()).drop("_reject")
    rejects = checked.where(F.col("_reject").isNotNull()).select(
        *df.columns, F.col("_reject.column").alias("column"), F.col("_reject.length").alias("length"))
    return rows, rejects


def width_rejects(df: DataFrame, unit: str = "chars") -> DataFrame:
    """Rows that would not fit the staging widths (by ``unit``), with the column and length."""
    return conform_to_staging(df, unit)[1]


def check_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, or null, with row and distinct-row counts.

    Identical repeated rows count as repeats; distinct rows compare every
    column, null equal to null.
    """
    whole = F.struct(*[F.col(c) for c in df.columns])
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    counted = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(whole).alias("n_distinct_rows"),
        F.max(null_key).alias("_null_key"),
    )
    return counted.where((F.col("n_rows") > 1) | F.col("_null_key")).drop("_null_key")


def origin_sort_key() -> list[Column]:
    """Ascending sort key of the staged-row winner: latest day, then playlist, position."""
    return [-F.unix_date("snapshot_date"), F.col("playlist_id"), F.col("item_pos")]


def dedupe_by_key(df: DataFrame, keys: Sequence[str], sort_key: Sequence[Column] | None = None) -> DataFrame:
    """One row per key: the smallest by ``sort_key`` (default ``origin_sort_key``).

    ``sort_key`` lists ascending expressions (negate a number or day to sort
    it descending). The winner is ``min`` over a struct led by the sort key,
    found by a partial + final aggregate: a key held by a third of all rows
    still shuffles only one row per task, and nothing is gathered per key.
    """
    value_cols = [c for c in df.columns if c not in keys]
    sort_fields = [e.alias(f"_o{i}") for i, e in enumerate(sort_key or origin_sort_key())]
    packed = F.struct(*sort_fields, *[F.col(c).alias(c) for c in value_cols])
    best = df.groupBy(*keys).agg(F.min(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in value_cols]).select(*df.columns)


def dimension_key_duplicates(dim: DataFrame, key: str = "track_id") -> DataFrame:
    """Keys held by more than one dimension row, with the number of distinct rows."""
    return check_primary_key(dim, [key]).where(F.col(key).isNotNull()).withColumnRenamed(
        "n_distinct_rows", "n_distinct")


def short_key_collisions(chart: DataFrame) -> DataFrame:
    """Short keys shared by different full track ids, with those ids sorted."""
    pairs = chart.select("track_id", "full_track_id").where(F.col("full_track_id").isNotNull()).distinct()
    return pairs.groupBy("track_id").agg(
        F.count(F.lit(1)).alias("n_ids"),
        F.sort_array(F.collect_list("full_track_id")).alias("full_ids"),
    ).where(F.col("n_ids") >= 2)


def case_only_key_clashes(chart: DataFrame) -> DataFrame:
    """Short keys that differ only by letter case, grouped by their lower-case form."""
    keys = chart.select("track_id").where(F.col("track_id").isNotNull()).distinct()
    return keys.groupBy(F.lower("track_id").alias("lower_key")).agg(
        F.sort_array(F.collect_list("track_id")).alias("variants"),
        F.count(F.lit(1)).alias("_n"),
    ).where(F.col("_n") >= 2).drop("_n")


def artist_name_variants(chart: DataFrame) -> DataFrame:
    """Artist spellings equal after NFC, trimming and lower-casing, with their rows.

    Names are first reduced to distinct spellings with their row counts, so
    the Unicode folding (an Arrow batch UDF) runs once per spelling.
    """
    spellings = chart.where(F.col("artist_name").isNotNull()).groupBy("artist_name").agg(
        F.count(F.lit(1)).alias("_rows"))
    folded = spellings.withColumn("folded_name", fold_name(F.col("artist_name")))
    return folded.groupBy("folded_name").agg(
        F.sort_array(F.collect_list("artist_name")).alias("variants"),
        F.sum("_rows").alias("n_rows"),
        F.count(F.lit(1)).alias("_n"),
    ).where(F.col("_n") >= 2).drop("_n")


def restore_full_track_ids(dimension: DataFrame, chart: DataFrame) -> DataFrame:
    """Every stored row with the full track id that charted under its key and artist.

    The id is null unless exactly one matches; ``n_matches`` says how many do.
    """
    ids = chart.groupBy("track_id", "artist_name").agg(
        F.count_distinct("full_track_id").alias("_n"), F.min("full_track_id").alias("_id")).alias("ids")
    stored = dimension.alias("stored")
    same = (F.col("stored.track_id") == F.col("ids.track_id")) & F.col("stored.artist_name").eqNullSafe(F.col("ids.artist_name"))
    return stored.join(ids, same, "left").select(
        "stored.*", F.when(F.col("_n") == 1, F.col("_id")).alias("full_track_id"), F.coalesce("_n", F.lit(0)).alias("n_matches"))
