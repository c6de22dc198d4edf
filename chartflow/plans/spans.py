"""Distinct tracks of any span of days, from one stored summary a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartflow.plans.loads import as_date
from chartflow.sources import catalog

#: Each summary has 2 to the power of this many registers: a standard error of 0.8 %.
SKETCH_SIZE = 14


def store_day_sketches(chart: DataFrame, path: str) -> None:
    """Write a sketch of each day's distinct tracks; days written before are replaced, others stay."""
    sketches = chart.groupBy("snapshot_date").agg(F.hll_sketch_agg("full_track_id", SKETCH_SIZE).alias("tracks"))
    catalog.write_partitioned(sketches, path, ["snapshot_date"])


def read_day_sketches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("tracks binary, snapshot_date date").parquet(path)


def distinct_tracks_any_span(sketches: DataFrame, start, end) -> DataFrame:
    """The estimated number of different tracks for every span of days within ``start`` to ``end``.

    For each first day, the sketches of the following days are joined one by one,
    so the work depends on the number of days only.
    """
    days = sketches.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(as_date(start)), F.lit(as_date(end)))).alias("last_day"))
    known = days.join(sketches.withColumnRenamed("snapshot_date", "last_day"), "last_day", "left")
    spans = known.select(F.explode(F.sequence(F.lit(as_date(start)), F.col("last_day"))).alias("first_day"), "last_day", "tracks")
    so_far = Window.partitionBy("first_day").orderBy("last_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = spans.withColumn("merged", F.hll_union_agg("tracks").over(so_far))
    return merged.select("first_day", "last_day", F.coalesce(F.hll_sketch_estimate("merged"), F.lit(0)).cast("double").alias("n_tracks_est"))
