"""Streams of what changed: artist counts as signed changes, and charts that are overdue.

Both read landings in the order of their arrival and keep a small state from
one micro-batch to the next. Whatever a micro-batch writes lies in a folder of
its own and is replaced when the batch is repeated, and a batch reads only what
earlier ones wrote, so a stop and restart neither loses nor repeats anything.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartflow.functions.arrays import let, run_starts
from chartflow.operators import landings as L
from chartflow.streaming.jobs import _run, landing_stream, read_days, write_by_day

SNAPSHOT = ["playlist_id", "snapshot_date"]


def artist_counts_of(chart: Column) -> Column:
    """The named primary artists of one chart array with their entries, as ``(artist_name, n)``."""
    names = F.array_sort(F.filter(F.transform(chart, lambda x: x["artist_name"]), lambda name: name.isNotNull()))
    return let(names, lambda s: let(run_starts(s), lambda starts: F.transform(starts, lambda at, i: F.struct(
        s[at].alias("artist_name"), (F.coalesce(F.get(starts, i + 1), F.size(s)) - at).cast("long").alias("n")))))


def count_changes(landed: DataFrame, before: DataFrame) -> DataFrame:
    """Each landing's effect on the artist counts of its snapshot.

    ``landed`` and ``before`` have ``playlist_id, snapshot_date, landed_at, doc_id,
    counts``; ``before`` holds the current landing of each snapshot. Landings that
    are no newer than it change nothing.
    """
    rows = landed.withColumn("_new", F.lit(True)).unionByName(before.withColumn("_new", F.lit(False)))
    age = F.struct("landed_at", "doc_id")
    current = F.max(F.when(~F.col("_new"), age)).over(Window.partitionBy(*SNAPSHOT))
    counted = rows.withColumn("_current", current).where(~F.col("_new") | F.col("_current").isNull() | (age > F.col("_current")))
    replaced = F.lag("counts").over(Window.partitionBy(*SNAPSHOT).orderBy("landed_at", "doc_id"))
    steps = counted.withColumn("_old", replaced).where("_new")
    signed = F.concat("counts", F.transform(F.coalesce("_old", F.array().cast("array<struct<artist_name:string,n:bigint>>")),
                                            lambda x: F.struct(x["artist_name"].alias("artist_name"), (-x["n"]).alias("n"))))
    return (steps.select("doc_id", "snapshot_date", "playlist_id", F.inline(signed))
            .groupBy("doc_id", "snapshot_date", "playlist_id", "artist_name").agg(F.sum("n").alias("change")).where("change <> 0"))


def stream_count_changes(spark: SparkSession, source: str, store: str, changes: str, checkpoint: str,
                         files_per_batch: int = 1) -> DataFrame:
    """Publish how every valid landing changes the artist counts of its playlist and day; returns all changes.

    The changes of a playlist, day and artist always add up to its present
    count. ``store`` keeps each snapshot's current counts, by day; a batch reads
    the days it touches.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        records = L.landing_records(L.inspect_landings(batch))
        charts = L.rows_where(records, F.col("valid"), [*SNAPSHOT, "landed_at", "doc_id", "chart"]).dropDuplicates(["doc_id"])
        landed = charts.withColumn("counts", artist_counts_of(F.col("chart"))).drop("chart").persist()
        days = [r[0] for r in landed.select("snapshot_date").distinct().collect()]  # bounded by the batch
        before = landed.where("false")
        if days:
            latest = F.max(F.struct("landed_at", "doc_id", "counts")).alias("_w")
            write_by_day(landed.groupBy(*SNAPSHOT).agg(latest).select(*SNAPSHOT, "_w.*"), store, batch_id, days)
            earlier = read_days(spark, store, days).where(F.col("batch_id") < batch_id)
            before = earlier.groupBy(*SNAPSHOT).agg(latest).select(*SNAPSHOT, "_w.*")
        count_changes(landed, before).write.mode("overwrite").parquet(f"{changes}/batch_id={batch_id}")
        landed.unpersist()

    _run(landing_stream(spark, source, files_per_batch).writeStream.foreachBatch(publish), checkpoint)
    return spark.read.parquet(changes).select("doc_id", "snapshot_date", "playlist_id", "artist_name", "change")


STATE = "playlist_id string, day date, doc_id long, valid boolean, good_day date"


def overdue(playlists: DataFrame, state: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Which playlists have no chart for the days ``first`` to ``last``, all of whose deadlines have passed.

    ``state`` (see ``landing_state``) tells what has landed in time, and from
    which day on an older chart can stand in.
    """
    due = playlists.select("playlist_id", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    landed = state.where("doc_id IS NOT NULL").groupBy("playlist_id", "day").agg(
        F.max("valid").alias("_landed"), F.count_distinct("doc_id").alias("n_failed"))
    missing = due.join(landed, ["playlist_id", "day"], "left").where(~F.coalesce("_landed", F.lit(False)))
    good = state.where("good_day IS NOT NULL").groupBy("playlist_id", "day").agg(F.max("good_day").alias("good_day"))
    rows = missing.select("playlist_id", "day", F.coalesce("n_failed", F.lit(0)).alias("n_failed")).unionByName(good, allowMissingColumns=True)
    so_far = Window.partitionBy("playlist_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (rows.withColumn("last_good_day", F.max("good_day").over(so_far)).where("n_failed IS NOT NULL")
            .select("playlist_id", F.col("day").alias("snapshot_date"), "n_failed", "last_good_day"))


def landing_state(landings: DataFrame) -> DataFrame:
    """What landings mean for deadlines, as rows of ``STATE``.

    A landing in time gives its ``doc_id`` for its day. A valid one also gives a
    ``good_day``, which counts for the reports of ``day`` and later: it must have
    landed before their deadline and belong to an earlier day.
    """
    arrived = F.to_date("landed_at")
    in_time = landings.where(arrived <= F.col("snapshot_date")).select(
        "playlist_id", F.col("snapshot_date").alias("day"), "doc_id", "valid", F.lit(None).cast("date").alias("good_day"))
    good = landings.where("valid").select(
        "playlist_id", F.greatest(F.date_add("snapshot_date", 1), arrived).alias("day"), F.lit(None).cast("long").alias("doc_id"),
        F.lit(None).cast("boolean").alias("valid"), F.col("snapshot_date").alias("good_day"))
    return in_time.unionByName(good).distinct()


def still_needed(state: DataFrame, closed: dt.date) -> DataFrame:
    """The state without what only served deadlines up to ``closed``: one older chart a playlist stays."""
    following = closed + dt.timedelta(days=1)
    good = state.where("good_day IS NOT NULL").groupBy("playlist_id", F.greatest("day", F.lit(following)).alias("day")).agg(
        F.max("good_day").alias("good_day"))
    return state.where((F.col("day") > F.lit(closed)) & F.col("doc_id").isNotNull()).unionByName(good, allowMissingColumns=True)


def stream_overdue_snapshots(spark: SparkSession, source: str, playlists: DataFrame, work: str, checkpoint: str,
                             start: dt.date, end: dt.date, files_per_batch: int = 1) -> DataFrame:
    """Report every playlist whose chart has not landed by the midnight that ends its day; returns all reports.

    Every row of ``playlists`` is due on every day from ``start`` to ``end``. The
    latest arrival is the clock: as it passes midnights, their reports are
    written, once and for good. The state holds the landings of days still open
    and one older chart for each playlist, so it does not grow with the history.
    """
    def report(batch: DataFrame, batch_id: int) -> None:
        status = L.landing_status(L.inspect_landings(batch)).select("playlist_id", "snapshot_date", "landed_at", "doc_id", "valid").persist()
        clock = status.agg(F.max(F.to_date("landed_at"))).first()[0]
        known, closed = spark.createDataFrame([], STATE), start - dt.timedelta(days=1)
        if batch_id:
            known = spark.read.schema(STATE).parquet(f"{work}/state/batch_id={batch_id - 1}")
            closed = spark.read.parquet(f"{work}/clock/batch_id={batch_id - 1}").first()["closed"]
        passed = max(closed, (clock or start) - dt.timedelta(days=1))
        state = known.unionByName(landing_state(status)).where(F.col("good_day").isNotNull() | (F.col("day") > F.lit(closed)))
        last = min(passed, end)
        late = overdue(playlists, state, closed + dt.timedelta(days=1), last) if last > closed else None
        if late is not None:
            late.write.mode("overwrite").parquet(f"{work}/reports/batch_id={batch_id}")
        still_needed(state, passed).write.mode("overwrite").parquet(f"{work}/state/batch_id={batch_id}")
        spark.range(1).select(F.lit(passed).alias("closed")).write.mode("overwrite").parquet(f"{work}/clock/batch_id={batch_id}")
        status.unpersist()

    _run(landing_stream(spark, source, files_per_batch).writeStream.foreachBatch(report), checkpoint)
    schema = "playlist_id string, snapshot_date date, n_failed long, last_good_day date"
    return spark.read.schema(schema).option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", True).parquet(f"{work}/reports")
