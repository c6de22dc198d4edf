"""Decoding playlist bodies.

A body is parsed once into a VARIANT. Variant keeps the distinction the
validation rules need: a missing path gives SQL NULL, while a JSON ``null``
gives a variant null (``is_variant_null``). Everything downstream (typed
struct, per-item checks, flattened fields) is read from that one parse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartflow.schemas import TRACKS_DDL


def parse_body(body: Column) -> Column:
    """JSON text to a VARIANT array of the body and an end mark; NULL for a null body or text that is not JSON.

    Parsing stops after the first complete value, so a body alone would hide
    any text behind it. Inside an array such text breaks the syntax or shifts
    the end mark.
    """
    return F.try_parse_json(F.concat(F.lit("["), body, F.lit(',"end"]')))


def is_json_object(body: Column, parsed: Column) -> Column:
    """True when the whole text is one JSON object."""
    ends = F.coalesce(F.try_variant_get(parsed, "$[1]", "string") == "end", F.lit(False))
    return parsed.isNotNull() & body.rlike(r"^\s*\{") & ends & F.try_variant_get(parsed, "$[2]", "variant").isNull()


def playlist_items(parsed: Column) -> Column:
    """``tracks.items`` as ARRAY<VARIANT>; NULL unless it is an array."""
    return F.try_variant_get(parsed, "$[0].tracks.items", "array<variant>")


def playlist_tracks(parsed: Column) -> Column:
    """The typed ``tracks`` struct the jobs read, other keys dropped.

    NULL when the value has no object ``tracks``.
    """
    return F.try_variant_get(parsed, "$[0].tracks", TRACKS_DDL)


def parse_playlist_json(body: Column) -> Column:
    """Decode a column of playlist bodies into the typed ``tracks`` struct."""
    parsed = parse_body(body)
    return F.when(is_json_object(body, parsed), playlist_tracks(parsed))


# The item paths the flattener reads, typed as VARIANT so that an absent key
# (SQL NULL) stays distinguishable from a JSON null (a variant null).
ITEM_PROBE_DDL = (
    "array<struct<track: struct<id: variant, name: variant, "
    "artists: array<struct<name: variant>>, "
    "album: struct<name: variant, release_date: variant>, popularity: variant>>>"
)


def probed_items(parsed: Column) -> Column:
    """``tracks.items`` cast once to the probe layout; NULL unless it is an array."""
    return F.try_variant_get(parsed, "$[0].tracks.items", ITEM_PROBE_DDL)


def _absent_or_null(value: Column) -> Column:
    return value.isNull() | F.is_variant_null(value)


def item_defect(item: Column) -> Column:
    """The first defect of one probed item, or NULL when it can be flattened.

    The order is the order in which reading the item fails: the track object,
    its id, the artist list, the album, then the remaining keys, whose null
    values are fine (only their absence is a defect).
    """
    track = item["track"]
    artists = track["artists"]
    album = track["album"]
    key_missing = (
        track["name"].isNull()
        | track["popularity"].isNull()
        | F.get(artists, 0)["name"].isNull()
        | album["name"].isNull()
        | album["release_date"].isNull()
    )
    return (
        F.when(track.isNull(), F.lit("track_null"))
        .when(_absent_or_null(track["id"]), F.lit("id_null"))
        .when(artists.isNull(), F.lit("artists_missing"))
        .when(F.size(artists) == 0, F.lit("artists_empty"))
        .when(album.isNull(), F.lit("album_missing"))
        .when(key_missing, F.lit("key_missing"))
    )


def _text(value: Column) -> Column:
    return F.try_variant_get(value, "$", "string")


def item_fields(item: Column) -> Column:
    """The chart fields of one probed item plus its defect, as one struct."""
    track = item["track"]
    return F.struct(
        _text(track["id"]).alias("full_track_id"),
        _text(track["name"]).alias("track_name"),
        _text(F.get(track["artists"], 0)["name"]).alias("artist_name"),
        _text(track["album"]["name"]).alias("album_name"),
        _text(track["album"]["release_date"]).alias("album_release_date"),
        F.try_variant_get(track["popularity"], "$", "bigint").alias("album_popularity"),
        track.isNull().alias("track_is_null"),
        item_defect(item).alias("defect"),
    )


def item_credits(parsed: Column) -> Column:
    """Track id and all credited artists' names of every item."""
    items = F.try_variant_get(parsed, "$[0].tracks.items", "array<struct<track: struct<id: string, artists: array<struct<name: string>>>>>")
    return F.transform(items, lambda x: F.struct(
        x["track"]["id"].alias("full_track_id"), x["track"]["artists"]["name"].alias("artists")))
