"""Column names, widths and nested types shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# Only these document paths are ever read; every other key is ignored.
TRACKS_DDL = (
    "struct<items: array<struct<track: struct<id: string, name: string, "
    "artists: array<struct<name: string>>, "
    "album: struct<name: string, release_date: string>, popularity: bigint>>>>"
)

# Staging business columns and their declared VARCHAR widths, in table order.
STAGING_WIDTHS = [
    ("track_id", 50),
    ("track_name", 100),
    ("artist_name", 50),
    ("album_name", 100),
    ("album_release_date", 10),
    ("album_popularity", 100),
]
BUSINESS_COLUMNS = [name for name, _ in STAGING_WIDTHS]
AUDIT_COLUMNS = ["updated_at", "created_at"]
DIMENSION_COLUMNS = BUSINESS_COLUMNS + AUDIT_COLUMNS

# Where a chart row came from; carried through staging so that the winner of a
# key can be decided the same way in daily, backfill and streaming loads.
ORIGIN_COLUMNS = ["snapshot_date", "playlist_id", "item_pos"]

CHART_COLUMNS = [
    "doc_id", "snapshot_date", "playlist_id", "item_pos", "full_track_id",
    "track_id", "track_name", "artist_name", "album_name",
    "album_release_date", "album_popularity",
]

LANDING_COLUMNS = ["doc_id", "playlist_id", "snapshot_date", "landed_at", "status_code", "body"]

# Subject line of the daily artist report.
REPORT_SUBJECT = "Resumen de Cantidad por Artista"

# Length of the stored track key: the first five characters of the track id.
SHORT_KEY_LENGTH = 5

LANDING_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("playlist_id", T.StringType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

DIMENSION_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in BUSINESS_COLUMNS]
    + [T.StructField(c, T.TimestampNTZType()) for c in AUDIT_COLUMNS]
)

STAGING_DDL = ", ".join(f"{name} VARCHAR({width})" for name, width in STAGING_WIDTHS)
STAGING_TEXT_DDL = ", ".join(f"{name} STRING" for name, _ in STAGING_WIDTHS)
DIMENSION_DDL = STAGING_DDL + ", updated_at TIMESTAMP_NTZ, created_at TIMESTAMP_NTZ"
