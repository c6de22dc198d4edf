"""Reading the project's Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartflow.schemas import LANDING_COLUMNS
from chartflow.session import scratch_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder, stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed playlist documents, with ``landed_at`` as a wall-clock timestamp."""
    df = read_table(spark, data_dir, "playlist_docs")
    return df.select(*[F.col(c).cast("timestamp_ntz").alias(c) if c == "landed_at" else F.col(c)
                       for c in LANDING_COLUMNS])


def read_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored track dimension, audit columns as wall-clock timestamps."""
    df = read_table(spark, data_dir, "track_dim")
    return df.select(*[F.col(c).cast("timestamp_ntz").alias(c) if c in ("updated_at", "created_at")
                       else F.col(c) for c in df.columns])



def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new folder of the shared scratch space, and read from there.

    For results that several steps use: they are computed once, and a lost
    executor does not bring back the steps before.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
