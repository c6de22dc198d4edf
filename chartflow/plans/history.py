"""The dimension over time: as of a day, day-by-day replay, attribute history and published versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartflow.functions.arrays import let, run_starts
from chartflow.functions.dates import midnight
from chartflow.operators import landings as L
from chartflow.operators.quality import conform_to_staging, origin_sort_key, to_staging_text, with_width_check
from chartflow.plans.loads import accepted_rows, as_date, dimension_from_chart
from chartflow.schemas import BUSINESS_COLUMNS, DIMENSION_COLUMNS, ORIGIN_COLUMNS

ATTRIBUTES = [c for c in BUSINESS_COLUMNS if c != "track_id"]


def dimension_as_of(dim: DataFrame, chart: DataFrame, start, day) -> DataFrame:
    """The dimension after loading every snapshot day from ``start`` through ``day``."""
    span = chart.where(F.col("snapshot_date").between(F.lit(as_date(start)), F.lit(as_date(day))))
    return dimension_from_chart(dim, span)


def replay_preserving_created(dim: DataFrame, chart: DataFrame) -> DataFrame:
    """Daily loads in order with ``created_at`` kept from a key's first storage.

    Closed form of the replay: values and ``updated_at`` come from each
    key's last charted day; stored rows keep their ``created_at``; new keys
    get the midnight of the first day they were accepted.
    """
    return dimension_from_chart(dim, chart, preserve_created_at=True)


def dimension_history_scd2(chart: DataFrame) -> DataFrame:
    """Every version of each key's attributes with the days it was in force.

    Per key and day the value is the accepted row first by playlist and
    position. A version starts on a charted day whose five attributes differ
    (null-safe) from the key's previous charted day. The windows are per key
    and hold at most one row per day.
    """
    accepted, _ = accepted_rows(chart)
    daily = accepted.groupBy("track_id", "snapshot_date").agg(
        F.min(F.struct("playlist_id", "item_pos", *ATTRIBUTES)).alias("_v"))
    daily = daily.select("track_id", "snapshot_date", *[F.col(f"_v.{c}").alias(c) for c in ATTRIBUTES])
    w = Window.partitionBy("track_id").orderBy("snapshot_date")
    same = F.lit(True)
    for c in ATTRIBUTES:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(w))
    starts = daily.withColumn("_first", F.lag("snapshot_date").over(w).isNull()).withColumn(
        "_same", F.coalesce(same, F.lit(False)))
    versions = starts.where(F.col("_first") | ~F.col("_same")).select("track_id", "snapshot_date", *ATTRIBUTES)
    nxt = F.lead("snapshot_date").over(Window.partitionBy("track_id").orderBy("snapshot_date"))
    return versions.select(
        "track_id", F.col("snapshot_date").alias("valid_from"),
        F.date_sub(nxt, 1).alias("valid_to"), *ATTRIBUTES,
    ).withColumn("is_current", F.col("valid_to").isNull()).select(
        "track_id", "valid_from", "valid_to", *ATTRIBUTES, "is_current")



def snapshots_in_force(records: DataFrame) -> DataFrame:
    """Each playlist-day's snapshots with the calendar days on which they were current.

    A landing counts from the day it arrived (``since``) until the day on which
    the next valid one arrived (``until``, null for the last). Of several on one
    day only the last counts, so a playlist-day has at most a row per day.
    """
    best = F.max(F.when(F.col("valid"), F.struct("landed_at", "doc_id", "chart")))
    arrived = (records.groupBy("playlist_id", "snapshot_date", F.to_date("landed_at").alias("since")).agg(best.alias("_w"))
               .where(F.col("_w").isNotNull()))
    later = Window.partitionBy("playlist_id", "snapshot_date").orderBy("since")
    return arrived.select("playlist_id", "snapshot_date", F.col("_w.doc_id").alias("doc_id"), F.col("_w.chart").alias("chart"),
                          "since", F.lead("since").over(later).alias("until"))


def dimension_version_history(dim: DataFrame, records: DataFrame) -> DataFrame:
    """Every version of the dimension, one published on each day a valid landing arrived.

    A version is ``dim`` with all landings up to the end of its day applied.
    Rows that stay equal over several versions come once, with ``published_on``
    and ``replaced_on`` (the day of the next version, null for the last one).

    Nothing is computed version by version. Each snapshot is in force for a
    range of days, and so are its rows. For a key, only the days on which one of
    its rows starts or ends can change its winner; when a winner ends, the next
    best row in force takes over, then the stored rows. Rows are first reduced to
    the best for each key, snapshot day and range, so what is gathered for a key
    is bounded by the calendar and not by the number of playlists or landings.
    """
    snapshots = snapshots_in_force(records)
    first_day = snapshots.agg(F.min("since")).first()[0]
    rows = L.explode_snapshots(snapshots, keep=("since", "until"))
    accepted, _ = conform_to_staging(rows.select(*BUSINESS_COLUMNS, *ORIGIN_COLUMNS, "since", "until"))
    row = F.struct(*[e.alias(f"_o{i}") for i, e in enumerate(origin_sort_key())], "snapshot_date", *ATTRIBUTES)
    best = accepted.groupBy("track_id", "snapshot_date", "since", "until").agg(F.min(row).alias("row"))
    candidates = best.groupBy("track_id").agg(F.collect_list(F.struct("row", "since", "until")).alias("rows"))

    # Winners as the dimension shows them; stored rows that all equal one are the same state as that winner.
    shown = F.struct("updated_at", *ATTRIBUTES)
    stored = dim.where(F.col("track_id").isNotNull()).groupBy("track_id").agg(
        F.when((F.min(shown) == F.max(shown)) & (F.min("created_at") == F.min("updated_at"))
               & (F.max("created_at") == F.min("updated_at")), F.min(shown)).alias("uniform"), F.lit(True).alias("stored"))
    keys = candidates.join(stored, "track_id", "full_outer")

    days = F.array_sort(F.array_distinct(F.array_compact(F.concat(
        F.array(F.when(F.col("stored"), F.lit(first_day).cast("date"))),
        F.coalesce(F.transform("rows", lambda r: r["since"]), F.array().cast("array<date>")),
        F.coalesce(F.transform("rows", lambda r: r["until"]), F.array().cast("array<date>"))))))

    def state(day):
        in_force = F.filter("rows", lambda r: (r["since"] <= day) & (r["until"].isNull() | (r["until"] > day)))
        return let(F.array_min(F.transform(in_force, lambda r: r["row"])), lambda w: F.when(w.isNotNull(), F.struct(
            midnight(w["snapshot_date"]).alias("updated_at"), *[w[c].alias(c) for c in ATTRIBUTES])))

    def as_stored(winner):
        return F.when(~winner.eqNullSafe(F.col("uniform")), winner)

    states = F.transform("days", lambda day: F.struct(day.alias("day"), as_stored(state(day)).alias("winner")))
    runs = let(states, lambda all_states: let(run_starts(all_states, lambda s: s["winner"]), lambda starts: F.transform(
        starts, lambda at, i: F.struct(all_states[at]["winner"].alias("winner"), all_states[at]["day"].alias("published_on"),
                                       F.get(all_states, F.get(starts, i + 1))["day"].alias("replaced_on")))))
    found = (keys.select("track_id", "rows", "uniform", days.alias("days")).where(F.size("days") > 0)
             .select("track_id", F.inline(runs)))

    old = dim.select("track_id", F.struct(*[c for c in DIMENSION_COLUMNS if c != "track_id"]).alias("old"))
    joined = found.join(old, "track_id", "left").where(F.col("winner").isNotNull() | F.col("old").isNotNull())
    charted = F.col("winner").isNotNull()
    return joined.select(
        "track_id", *[F.when(charted, F.col(f"winner.{c}")).otherwise(F.col(f"old.{c}")).alias(c) for c in ATTRIBUTES],
        F.when(charted, F.col("winner.updated_at")).otherwise(F.col("old.updated_at")).alias("updated_at"),
        F.when(charted, F.col("winner.updated_at")).otherwise(F.col("old.created_at")).alias("created_at"),
        "published_on", "replaced_on")


def chart_with_stored_attributes(dim: DataFrame, chart: DataFrame) -> DataFrame:
    """Chart rows beside what the dimension held for their key when their day began.

    That is the key's value on the latest earlier day with a row that fits the
    staging widths, else its latest row in ``dim``; ``stored_on`` is that day.
    Charts and stored values are not compared over ranges: each key and day is
    one row, and a window carries the last value forward.
    """
    checked = with_width_check(to_staging_text(chart.select(*BUSINESS_COLUMNS, *ORIGIN_COLUMNS)))
    value = F.struct("playlist_id", "item_pos", *ATTRIBUTES, F.col("snapshot_date").alias("stored_on"))
    daily = checked.groupBy("track_id", "snapshot_date").agg(F.min(F.when(F.col("_reject").isNull(), value)).alias("value"))
    before = Window.partitionBy("track_id").orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, -1)
    known = daily.select("track_id", "snapshot_date", F.last("value", ignorenulls=True).over(before).alias("value"))
    # The latest row first, then in binary order; nulls sort first in a struct.
    age = F.lit("9999-12-31").cast("timestamp_ntz") - F.col("updated_at")
    stored = dim.groupBy("track_id").agg(F.min(F.struct(
        age.alias("_age"), *ATTRIBUTES, F.to_date("updated_at").alias("stored_on"))).alias("stored"))
    fields = [*ATTRIBUTES, "stored_on"]
    either = known.join(stored, "track_id", "left").select("track_id", "snapshot_date", *[
        F.when(F.col("value").isNotNull(), F.col(f"value.{c}")).otherwise(F.col(f"stored.{c}")).alias(
            c if c == "stored_on" else f"stored_{c}") for c in fields])
    columns = ["snapshot_date", "playlist_id", "item_pos", "full_track_id", "track_id", "track_name", "artist_name"]
    return chart.select(*columns).join(either, ["track_id", "snapshot_date"]).select(
        *columns, *[f"stored_{c}" for c in ATTRIBUTES], "stored_on")
