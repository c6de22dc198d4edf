"""Landed JSON files: one document per file under day and playlist folders.

Layout: ``<root>/snapshot_date=<day>/playlist_id=<id>/<doc_id>.json``. The
scan uses a fixed read schema (the body as whole text) and partition
discovery for the folders. A scan of given days lists the folders of those
days only; a filter on the result would list every day first.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartflow.functions.json import parse_playlist_json

FOLDER_SCHEMA = T.StructType([
    T.StructField("value", T.StringType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("playlist_id", T.StringType()),
])


def read_landed_bodies(spark: SparkSession, root: str, days: Sequence[dt.date] | None = None) -> DataFrame:
    """Every landed file (of ``days``, if given) as ``doc_id, snapshot_date, playlist_id, body``.

    ``doc_id`` is the file name without its extension. Days on which nothing
    has landed give no rows.
    """
    reader = (spark.read.format("text").schema(FOLDER_SCHEMA).option("wholetext", True)
              .option("recursiveFileLookup", False).option("basePath", root))
    wanted = root if days is None else f"{root}/snapshot_date={{{','.join(d.isoformat() for d in days)}}}"
    try:
        raw = reader.load(wanted)
    except AnalysisException as error:
        if days is None or error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "doc_id long, snapshot_date date, playlist_id string, body string")
    name = F.regexp_extract(F.col("_metadata.file_name"), r"^([0-9]+)", 1)
    return raw.select(
        name.cast("bigint").alias("doc_id"), "snapshot_date", "playlist_id", F.col("value").alias("body"))


def scan_playlist_json(spark: SparkSession, root: str, days: Sequence[dt.date] | None = None) -> DataFrame:
    """Landed files, of all or of some days, decoded into the typed ``tracks`` struct (NULL if not a JSON object)."""
    bodies = read_landed_bodies(spark, root, days)
    return bodies.select("doc_id", "snapshot_date", "playlist_id",
                         parse_playlist_json(F.col("body")).alias("tracks"))
