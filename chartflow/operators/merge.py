"""Upserting a staged batch into the track dimension (slowly changing, type 1).

Parquet tables have no ``MERGE INTO``, so the upsert is a join: matched
dimension rows take every staged value (nulls included) and the load clock,
new keys are inserted, and all other rows pass unchanged. Keys compare with
plain, case-sensitive equality; a null key never matches.

The staged batch must hold one row per key (see ``dedupe_by_key``). The
dimension may hold twins; each is updated and none is collapsed.

``now`` is either a timestamp literal (one clock for the whole load) or the
name of a TIMESTAMP_NTZ column of the staged batch (a clock per row, as the
backfill and streaming loads use, where each key is stamped with its
winning day).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartflow.schemas import BUSINESS_COLUMNS, DIMENSION_COLUMNS



def clock_literal(now: dt.datetime | dt.date | str | None) -> Column:
    """One TIMESTAMP_NTZ value for a whole load; the session's local time when ``None``."""
    if now is None:
        return F.localtimestamp()
    if isinstance(now, dt.date) and not isinstance(now, dt.datetime):
        now = dt.datetime(now.year, now.month, now.day)
    if isinstance(now, dt.datetime):
        return F.lit(now.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    return F.lit(now).cast("timestamp_ntz")


def _clock(stg: DataFrame, now) -> tuple[DataFrame, str]:
    if isinstance(now, str) and now in stg.columns:
        return stg.withColumn("_now", F.col(now).cast("timestamp_ntz")), "_now"
    return stg.withColumn("_now", clock_literal(now)), "_now"


def stamp_audit_columns(df: DataFrame, now=None) -> DataFrame:
    """Set ``updated_at`` and ``created_at`` to the same load clock."""
    stamped, clock = _clock(df, now)
    return stamped.withColumn("updated_at", F.col(clock)).withColumn("created_at", F.col(clock)).drop(clock)


def _staged(stg: DataFrame, keys: Sequence[str], now, insert_clock: str | None = None) -> DataFrame:
    stamped, clock = _clock(stg, now)
    values = [c for c in BUSINESS_COLUMNS if c not in keys]
    created = F.col(insert_clock).cast("timestamp_ntz") if insert_clock else F.col(clock)
    return stamped.select(*keys, *[F.col(c).alias(f"_s_{c}") for c in values],
                          F.col(clock).alias("_s_now"), created.alias("_s_created"),
                          F.lit(True).alias("_s_present"))


def merge_matched(dim: DataFrame, stg: DataFrame, keys: Sequence[str] = ("track_id",), now=None,
                  preserve_created_at: bool = False) -> DataFrame:
    """Dimension rows whose key is staged, shown with their new values (twins each)."""
    s = _staged(stg, keys, now)
    joined = dim.join(s, list(keys), "inner")
    return joined.select(*_new_values(keys, preserve_created_at))


def merge_not_matched(dim: DataFrame, stg: DataFrame, keys: Sequence[str] = ("track_id",), now=None) -> DataFrame:
    """Staged rows whose key the dimension does not hold, as the rows to insert."""
    s = _staged(stg, keys, now)
    joined = s.join(dim.select(*keys), list(keys), "left_anti")
    return joined.select(*_new_values(keys, False, staged_only=True))


def _new_values(keys: Sequence[str], preserve_created_at: bool, staged_only: bool = False) -> list[Column]:
    out = []
    for c in DIMENSION_COLUMNS:
        if c in keys:
            out.append(F.col(c))
        elif c == "updated_at":
            out.append(F.col("_s_now").alias(c))
        elif c == "created_at":
            if preserve_created_at and not staged_only:
                out.append(F.coalesce(F.col("created_at"), F.col("_s_now")).alias(c))
            else:
                out.append(F.col("_s_now").alias(c))
        else:
            out.append(F.col(f"_s_{c}").alias(c))
    return out


def merge_upsert(dim: DataFrame, stg: DataFrame, keys: Sequence[str] = ("track_id",), now=None,
                 preserve_created_at: bool = False, insert_clock: str | None = None) -> DataFrame:
    """The whole new dimension after upserting ``stg``.

    One full outer join on the key: a presence flag on the staged side
    decides per row between staged and stored values, so staged nulls
    overwrite (no ``coalesce`` of values), twins stay two rows, and stored
    rows of unstaged keys pass unchanged. When both sides are bucketed by the
    key with equal bucket counts the join moves neither side.

    With ``preserve_created_at`` matched rows keep their stored
    ``created_at``; ``insert_clock`` names a staged column to use as the
    ``created_at`` of inserted keys (default: the load clock).
    """
    s = _staged(stg, keys, now, insert_clock)
    d = dim.select(*keys, *[F.col(c).alias(f"_d_{c}") for c in DIMENSION_COLUMNS if c not in keys],
                   F.lit(True).alias("_d_present"))
    joined = d.join(s, list(keys), "full_outer")
    hit = F.coalesce(F.col("_s_present"), F.lit(False))
    out = []
    for c in DIMENSION_COLUMNS:
        if c in keys:
            out.append(F.col(c))
        elif c == "updated_at":
            out.append(F.when(hit, F.col("_s_now")).otherwise(F.col("_d_updated_at")).alias(c))
        elif c == "created_at":
            if preserve_created_at:
                kept = F.when(F.col("_d_present"), F.col("_d_created_at")).otherwise(F.col("_s_created"))
                out.append(F.when(hit, kept).otherwise(F.col("_d_created_at")).alias(c))
            else:
                fresh = F.when(F.col("_d_present"), F.col("_s_now")).otherwise(F.col("_s_created"))
                out.append(F.when(hit, fresh).otherwise(F.col("_d_created_at")).alias(c))
        else:
            out.append(F.when(hit, F.col(f"_s_{c}")).otherwise(F.col(f"_d_{c}")).alias(c))
    return joined.select(*out)


def dim_change_audit(dim: DataFrame, stg: DataFrame, key: str = "track_id") -> DataFrame:
    """Classify each key as changed, unchanged, inserted or untouched, naming changed columns.

    Stored rows are compared with the staged row column by column with
    null-safe equality, then reduced per key with ``max`` of the
    per-column difference flags (twins included).
    """
    values = [c for c in BUSINESS_COLUMNS if c != key]
    d = dim.select(key, *[F.col(c).alias(f"_d_{c}") for c in values], F.lit(1).alias("_d"))
    s = stg.select(key, *[F.col(c).alias(f"_s_{c}") for c in values], F.lit(1).alias("_s"))
    joined = d.join(s, key, "full_outer")
    diffs = [F.max(F.when(F.col("_d").isNotNull() & F.col("_s").isNotNull()
                          & ~F.col(f"_d_{c}").eqNullSafe(F.col(f"_s_{c}")), 1).otherwise(0)).alias(f"_x_{c}")
             for c in values]
    per_key = joined.groupBy(key).agg(
        F.count("_d").alias("n_stored"), F.max("_s").alias("_in_batch"), *diffs)
    changed_cols = F.filter(
        F.array(*[F.when(F.col(f"_x_{c}") == 1, F.lit(c)) for c in values]), lambda x: x.isNotNull())
    change = (F.when(F.col("n_stored") == 0, F.lit("inserted"))
              .when(F.col("_in_batch").isNull(), F.lit("untouched"))
              .when(F.size(changed_cols) == 0, F.lit("unchanged"))
              .otherwise(F.lit("changed")))
    return per_key.select(
        key, change.alias("change"),
        F.when(change == "changed", changed_cols).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
        "n_stored")
