"""Landed playlist documents: validation, flattening and snapshot choice.

A landing is one fetch of one playlist: ``doc_id, playlist_id, snapshot_date,
landed_at, status_code, body``. A replayed landing repeats its whole row, so
rows sharing a ``doc_id`` are copies and count once.

``inspect_landings`` parses every body once and derives, per row, the typed
item fields and the first defect. The other operators here are projections,
explodes and small aggregates over that result; none of them shuffles a body
except where a body itself is part of the output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartflow.functions.json import (
    is_json_object, item_credits, item_fields, parse_body, playlist_items, playlist_tracks, probed_items,
)
from chartflow.functions.text import primary_artist, short_track_id

META_COLUMNS = ["doc_id", "playlist_id", "snapshot_date", "landed_at", "status_code"]


def inspect_landings(landings: DataFrame) -> DataFrame:
    """Per landing row: parsed items with their defects, reason and validity.

    Adds ``is_object``, ``has_items``, ``n_items``, ``items`` (array of
    per-item structs from ``item_fields``), ``bad_pos`` (1-based position of
    the first defective item), ``reason`` (first document-level failure:
    ``no_body``, ``not_json``, ``no_items``, ``bad_item``) and ``valid``.
    Copies are kept; callers count distinct ``doc_id``.
    """
    parsed = landings.select(*META_COLUMNS, "body", parse_body(F.col("body")).alias("_v"))
    shaped = parsed.select(
        *META_COLUMNS, "body", "_v",
        is_json_object(F.col("body"), F.col("_v")).alias("is_object"),
    ).select(
        *META_COLUMNS, "body", "_v", "is_object",
        F.when(F.col("is_object"), probed_items(F.col("_v"))).alias("_items"),
    )
    fielded = shaped.select(
        *META_COLUMNS, "body", "_v", "is_object",
        F.col("_items").isNotNull().alias("has_items"),
        F.transform("_items", item_fields).alias("items"),
    )
    flagged = fielded.select(
        "*",
        F.array_min(F.transform(
            "items", lambda x, i: F.when(x["defect"].isNotNull(), i + 1))).alias("bad_pos"),
    )
    reason = (
        F.when(F.col("body").isNull(), F.lit("no_body"))
        .when(~F.col("is_object"), F.lit("not_json"))
        .when(~F.col("has_items"), F.lit("no_items"))
        .when(F.col("bad_pos").isNotNull(), F.lit("bad_item"))
    )
    return flagged.select(
        *META_COLUMNS, "body", "_v", "is_object", "has_items",
        F.when(F.col("has_items"), F.size("items")).alias("n_items"),
        "items", "bad_pos",
        reason.alias("reason"),
        reason.isNull().alias("valid"),
    )


def rows_where(df: DataFrame, condition: Column, columns: list[str]) -> DataFrame:
    """``columns`` of the rows of ``df`` where ``condition`` holds, evaluated once.

    A plain ``where`` on a column computed from the parsed body is pushed
    below the projection and re-parses the body; filtering through a
    generator keeps the condition above the one projection that computes it.
    """
    kept = F.when(condition, F.array(F.struct(*[F.col(c) for c in columns])))
    return df.select(F.inline(kept))


def landing_status(inspected: DataFrame) -> DataFrame:
    """One narrow row per landing row: metadata, item count, reason, validity."""
    return inspected.select(*META_COLUMNS, "n_items", "reason", "bad_pos", "valid")


def parse_playlist_documents(landings: DataFrame) -> DataFrame:
    """One row per distinct landing with the typed ``tracks`` struct and ``n_items``."""
    distinct = landings.dropDuplicates(["doc_id"])
    parsed = distinct.select(
        "doc_id", "playlist_id", "snapshot_date", "landed_at", "body",
        parse_body(F.col("body")).alias("_v"),
    )
    with_obj = parsed.select("*", is_json_object(F.col("body"), F.col("_v")).alias("_obj"))
    return with_obj.select(
        "doc_id", "playlist_id", "snapshot_date", F.col("landed_at").cast("timestamp_ntz").alias("landed_at"),
        F.when(F.col("_obj"), F.size(playlist_items(F.col("_v")))).cast("int").alias("n_items"),
        F.when(F.col("_obj"), playlist_tracks(F.col("_v"))).alias("tracks"),
    )


def explode_items(inspected: DataFrame) -> DataFrame:
    """One row per element of ``tracks.items`` of every landing that has the array.

    In document order (``item_pos`` from 1), repeats kept, invalid items kept.
    """
    exploded = inspected.select(
        "doc_id", F.posexplode(F.when(F.col("has_items"), F.col("items"))).alias("_pos", "_item"))
    return exploded.select(
        "doc_id",
        (F.col("_pos") + 1).cast("int").alias("item_pos"),
        F.col("_item.track_is_null").alias("track_is_null"),
        F.col("_item.full_track_id").alias("full_track_id"),
    ).dropDuplicates(["doc_id", "item_pos"])


def item_violations(inspected: DataFrame) -> DataFrame:
    """Every defective item of landings that have an items array, with its defect."""
    exploded = inspected.select(
        "doc_id", F.posexplode(F.when(F.col("has_items"), F.col("items"))).alias("_pos", "_item"))
    return exploded.where(F.col("_item.defect").isNotNull()).select(
        "doc_id", (F.col("_pos") + 1).cast("int").alias("item_pos"), F.col("_item.defect").alias("reason"),
    ).dropDuplicates(["doc_id", "item_pos"])


def _chart_rows(inspected: DataFrame, key_length: int | None = 5) -> DataFrame:
    """Chart rows of every valid landing row, copies not yet removed."""
    exploded = inspected.select(
        "doc_id", "snapshot_date", "playlist_id", "landed_at",
        F.posexplode(F.when(F.col("valid"), F.col("items"))).alias("_pos", "_item"),
    )
    return exploded.select(
        "doc_id", "snapshot_date", "playlist_id",
        (F.col("_pos") + 1).cast("int").alias("item_pos"),
        F.col("_item.full_track_id").alias("full_track_id"),
        short_track_id(F.col("_item.full_track_id"), key_length).alias("track_id"),
        F.col("_item.track_name").alias("track_name"),
        F.col("_item.artist_name").alias("artist_name"),
        F.col("_item.album_name").alias("album_name"),
        F.col("_item.album_release_date").alias("album_release_date"),
        F.col("_item.album_popularity").alias("album_popularity"),
    )


def flatten_tracks(inspected: DataFrame, key_length: int | None = 5, keep_copies: bool = False) -> DataFrame:
    """One chart row per item of every valid landing (each distinct ``doc_id``).

    With ``keep_copies`` replayed landings repeat their rows, which spares a
    shuffle where repeats make no difference.
    """
    rows = _chart_rows(inspected, key_length)
    return rows if keep_copies else rows.dropDuplicates(["doc_id", "item_pos"])


def flatten_parsed(docs: DataFrame, key_length: int | None = 5) -> DataFrame:
    """Chart rows of documents already decoded to the typed ``tracks`` struct.

    For ``parse_playlist_json`` / ``scan_playlist_json`` output: one row per
    element of ``tracks.items`` in order, with the five-character key and the
    first credited artist. Decoding to the typed struct cannot tell a missing
    key from a null, so validation stays with ``inspect_landings``.
    """
    exploded = docs.select(
        *[c for c in ("doc_id", "snapshot_date", "playlist_id") if c in docs.columns],
        F.posexplode("tracks.items").alias("_pos", "_item"))
    track = F.col("_item.track")
    return exploded.select(
        *[c for c in ("doc_id", "snapshot_date", "playlist_id") if c in docs.columns],
        (F.col("_pos") + 1).cast("int").alias("item_pos"),
        track["id"].alias("full_track_id"),
        short_track_id(track["id"], key_length).alias("track_id"),
        track["name"].alias("track_name"),
        primary_artist(track["artists"]).alias("artist_name"),
        track["album"]["name"].alias("album_name"),
        track["album"]["release_date"].alias("album_release_date"),
        track["popularity"].alias("album_popularity"),
    )


def validate_documents(inspected: DataFrame) -> DataFrame:
    """One row per distinct invalid landing with the first reason and bad position."""
    bad = rows_where(inspected, ~F.col("valid"), ["doc_id", "playlist_id", "snapshot_date", "reason", "bad_pos"])
    return bad.select("doc_id", "playlist_id", "snapshot_date", "reason",
                      F.col("bad_pos").cast("int")).dropDuplicates(["doc_id"])


def quarantined_documents(inspected: DataFrame) -> DataFrame:
    """Invalid landings with their reason and the body as received."""
    bad = rows_where(inspected, ~F.col("valid"), [*META_COLUMNS, "reason", "bad_pos", "body"])
    return bad.select(*META_COLUMNS, "reason", F.col("bad_pos").cast("int"), "body").dropDuplicates(["doc_id"])


RECORD_ITEM_FIELDS = ["full_track_id", "track_name", "artist_name", "album_name",
                      "album_release_date", "album_popularity"]


def landing_records(inspected: DataFrame) -> DataFrame:
    """One narrow, storable row per landing row: status, flattened items, quarantined body.

    ``chart`` holds the item fields of valid landings only; ``body`` is kept
    only for invalid landings, which must be set aside with it. Incremental
    loads store these records instead of raw bodies.
    """
    fields = F.transform("items", lambda x: F.struct(*[x[f].alias(f) for f in RECORD_ITEM_FIELDS]))
    return inspected.select(
        *META_COLUMNS, "n_items", "reason", F.col("bad_pos").cast("int").alias("bad_pos"), "valid",
        F.when(F.col("valid"), fields).alias("chart"),
        F.when(~F.col("valid"), F.col("body")).alias("body"),
    )


def quarantined_records(records: DataFrame) -> DataFrame:
    """Invalid landings of stored records, one per ``doc_id``, with reason and body."""
    bad = rows_where(records, ~F.col("valid"), [*META_COLUMNS, "reason", "bad_pos", "body"])
    return bad.dropDuplicates(["doc_id"])


def snapshot_landings(records: DataFrame) -> DataFrame:
    """One row per (playlist, day) snapshot: the winning landing and its chart.

    The winner is the valid landing with the latest ``landed_at``, ties to
    the larger ``doc_id``, found with ``max`` over a struct led by those two
    fields and carrying the flattened chart. Partial aggregation keeps one
    candidate per snapshot per task, so a playlist fetched many times a day
    neither skews a partition nor ships every fetch; documents are parsed
    once, and replayed copies need no separate deduplication.
    """
    best = F.max(F.when(F.col("valid"), F.struct("landed_at", "doc_id", "chart")))
    return (records.groupBy("playlist_id", "snapshot_date").agg(best.alias("_w"))
            .where(F.col("_w").isNotNull())
            .select("playlist_id", "snapshot_date", F.col("_w.doc_id").alias("doc_id"),
                    F.col("_w.landed_at").alias("landed_at"), F.col("_w.chart").alias("chart")))


def explode_snapshots(snapshot_rows: DataFrame, key_length: int | None = 5, keep: Sequence[str] = ()) -> DataFrame:
    """Chart rows (one per item, in order) of snapshot landings, with the landings' columns named in ``keep``."""
    exploded = snapshot_rows.select(
        "doc_id", "snapshot_date", "playlist_id", *keep, F.posexplode("chart").alias("_pos", "_item"))
    return exploded.select(
        "doc_id", "snapshot_date", "playlist_id", *keep, (F.col("_pos") + 1).cast("int").alias("item_pos"),
        F.col("_item.full_track_id").alias("full_track_id"),
        short_track_id(F.col("_item.full_track_id"), key_length).alias("track_id"),
        *[F.col(f"_item.{f}").alias(f) for f in RECORD_ITEM_FIELDS[1:]],
    )


def snapshot_chart_rows(inspected: DataFrame, key_length: int | None = 5) -> DataFrame:
    """Chart rows of the snapshot landings only: one landing per playlist and day."""
    return explode_snapshots(snapshot_landings(landing_records(inspected)), key_length)


def records_snapshot_chart(records: DataFrame, key_length: int | None = 5) -> DataFrame:
    """Snapshot chart rows computed from stored landing records."""
    return explode_snapshots(snapshot_landings(records), key_length)


def snapshots(inspected: DataFrame) -> DataFrame:
    """Every (playlist, day) snapshot with its landing, including empty charts."""
    return snapshot_landings(landing_records(inspected)).drop("chart")


def latest_landing_per_snapshot(inspected: DataFrame) -> DataFrame:
    """Per (playlist, day): competing landings, the winner and body agreement.

    Bodies are compared through their SHA-256 digests, so the check needs
    only min and max per group instead of a distinct over whole bodies.
    """
    digest = F.when(F.col("valid"), F.unhex(F.sha2(F.col("body"), 256)))
    rows = inspected.select("playlist_id", "snapshot_date", "doc_id", "landed_at", "valid", digest.alias("_h"))
    grouped = rows.groupBy("playlist_id", "snapshot_date").agg(
        F.count_distinct("doc_id").alias("n_landings"),
        F.count_distinct(F.when(F.col("valid"), F.col("doc_id"))).alias("n_valid"),
        F.max(F.when(F.col("valid"), F.struct("landed_at", "doc_id"))).alias("_w"),
        F.min("_h").alias("_hmin"), F.max("_h").alias("_hmax"),
    )
    return grouped.select(
        "playlist_id", "snapshot_date", "n_landings", "n_valid",
        F.col("_w.doc_id").alias("doc_id"),
        F.col("_w.landed_at").cast("timestamp_ntz").alias("landed_at"),
        F.coalesce(F.col("_hmin") == F.col("_hmax"), F.lit(True)).alias("identical_bodies"),
    )


def snapshot_credits(inspected: DataFrame) -> DataFrame:
    """``full_track_id`` and the names of all credited ``artists`` of every snapshot chart entry."""
    charts = inspected.select("playlist_id", "snapshot_date", "landed_at", "doc_id", "valid",
                              F.when(F.col("valid"), item_credits(F.col("_v"))).alias("chart"))
    return snapshot_landings(charts).select(F.inline("chart"))
