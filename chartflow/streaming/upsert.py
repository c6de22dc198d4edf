"""Incremental streaming upsert of the track dimension.

State, all written per micro-batch:

* a candidate log: for every batch, the best valid landing it brought per
  (playlist, day) with its flattened chart, partitioned by day;
* a key log: for every snapshot that a batch made current, the best row of each
  key in it, and an empty row for each key that the replaced chart held and the
  new one does not. It is partitioned by a hash of the key, so the rows still in
  force for some keys are found without reading the others;
* dimension versions ``<view>__b<batch>_<attempt>``: the dimension plus the origin
  (day, playlist, position) of each key's winning chart row, hidden by the
  view ``<view>``.

Batch ``n`` reads the candidates of earlier batches for the days it touches
(partition pruning) and the version of the previous batch. A snapshot whose
landing is superseded re-decides the keys it held: a key still in the new
landing takes its new row directly (it beats everything the old row beat);
only keys that vanished from their winning snapshot are re-decided, from their
parts of the key log. The result equals loading every day in order, whatever the
arrival order or batch boundaries.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartflow.functions.dates import midnight
from chartflow.operators import landings as L
from chartflow.operators.quality import conform_to_staging
from chartflow.schemas import BUSINESS_COLUMNS, DIMENSION_COLUMNS
from chartflow.sources import catalog

ORIGIN = ["_o_date", "_o_playlist", "_o_pos"]
VALUES = [c for c in BUSINESS_COLUMNS if c != "track_id"]

#: Parts of the key log. More parts mean less to read for a lost key and more files a batch.
KEY_PARTS = 32


def _accepted(chart_rows: DataFrame) -> DataFrame:
    rows, _ = conform_to_staging(chart_rows.select(*BUSINESS_COLUMNS, "snapshot_date", "playlist_id", "item_pos"))
    return rows


def _best_per_key(rows: DataFrame) -> DataFrame:
    """Per key the row first by day descending, playlist, position, as origin + values."""
    packed = F.struct((-F.unix_date("snapshot_date")).alias("_k0"), F.col("playlist_id").alias("_k1"),
                      F.col("item_pos").alias("_k2"), F.col("snapshot_date").alias("_o_date"),
                      *[F.col(c) for c in VALUES])
    best = rows.groupBy("track_id").agg(F.min(packed).alias("_b"))
    return best.select("track_id", F.col("_b._o_date").alias("_o_date"), F.col("_b._k1").alias("_o_playlist"),
                       F.col("_b._k2").alias("_o_pos"), *[F.col(f"_b.{c}").alias(c) for c in VALUES])


def changed_snapshots(batch_cands: DataFrame, earlier: DataFrame) -> DataFrame:
    """The snapshots whose current landing changed with this batch, with their new and their replaced chart."""
    columns = ["playlist_id", "snapshot_date", "landed_at", "doc_id", "chart"]
    tagged = earlier.select(*columns, F.lit(0).alias("_new")).unionByName(batch_cands.select(*columns, F.lit(1).alias("_new")))
    landing = F.struct("landed_at", "doc_id", "chart")
    per_snap = tagged.groupBy("playlist_id", "snapshot_date").agg(
        F.max(landing).alias("_w"), F.max(F.when(F.col("_new") == 0, landing)).alias("_o"))
    changed = per_snap.where(F.col("_o").isNull() | (F.col("_o.doc_id") != F.col("_w.doc_id")))
    return changed.select("playlist_id", "snapshot_date", F.col("_w.doc_id").alias("doc_id"), F.col("_w.chart").alias("chart"),
                          F.col("_o.chart").alias("replaced"))


def _key_part(key: str) -> F.Column:
    return F.pmod(F.xxhash64(key), F.lit(KEY_PARTS)).cast("int").alias("part")


def log_keys(changed: DataFrame, root: str, batch_id: int) -> None:
    """Add the keys of changed snapshots to the key log; repeating a batch replaces its own entries."""
    now = _accepted(L.explode_snapshots(changed)).withColumn("row", F.struct("item_pos", *VALUES))
    before = _accepted(L.explode_snapshots(changed.drop("chart").withColumnRenamed("replaced", "chart")))
    entry = ["track_id", "snapshot_date", "playlist_id"]
    rows = now.select(*entry, "row").unionByName(before.select(*entry), allowMissingColumns=True)
    best = rows.groupBy(*entry).agg(F.min("row").alias("row"))
    (best.select("*", _key_part("track_id"), F.lit(batch_id).alias("batch_id")).repartition("part")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part", "batch_id").parquet(root))


def rows_in_force(spark: SparkSession, root: str, keys: DataFrame, batch_id: int) -> DataFrame:
    """The rows that current snapshots hold for ``keys``, read from their parts of the key log only."""
    parts = [r["part"] for r in keys.select(_key_part("track_id")).distinct().collect()]  # at most KEY_PARTS
    log = spark.read.option("basePath", root).parquet(*[f"{root}/part={p}" for p in parts]).where(F.col("batch_id") <= batch_id)
    last = (log.join(keys.select("track_id").distinct(), "track_id", "left_semi").groupBy("track_id", "snapshot_date", "playlist_id")
            .agg(F.max_by("row", "batch_id").alias("row")))
    return last.where(F.col("row").isNotNull()).select("track_id", "snapshot_date", "playlist_id", "row.*")


def initial_state(base_dim: DataFrame) -> DataFrame:
    """The stored dimension as a state version: no key has a charted origin yet."""
    return base_dim.select(*DIMENSION_COLUMNS, F.lit(None).cast("date").alias("_o_date"),
                           F.lit(None).cast("string").alias("_o_playlist"), F.lit(None).cast("int").alias("_o_pos"))


def _origin_struct(prefix: str) -> F.Column:
    """Sort key + values of a candidate row; the smaller struct wins."""
    return F.struct((-F.unix_date(f"{prefix}_o_date")).alias("_k0"), F.col(f"{prefix}_o_playlist").alias("_k1"),
                    F.col(f"{prefix}_o_pos").alias("_k2"), F.col(f"{prefix}_o_date").alias("_o_date"),
                    *[F.col(f"{prefix}{c}").alias(c) for c in VALUES])


def advance(prev: DataFrame, base_dim: DataFrame, changed: DataFrame,
            rows_of: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, list[DataFrame]]:
    """The next state version after the snapshots that one batch ``changed``.

    ``rows_of`` finds the rows in force for some keys. Returns the new version
    and the batch-sized frames it cached, which the caller releases after
    writing the version.
    """
    new_rows = _accepted(L.explode_snapshots(changed))
    new_best = _best_per_key(new_rows).persist()
    changed_keys = changed.select(F.col("snapshot_date").alias("_o_date"), F.col("playlist_id").alias("_o_playlist"),
                                  F.lit(True).alias("_inv"))
    # Stored winners of keys the batch brings, or whose winning snapshot it superseded.
    origins = prev.select("track_id", *ORIGIN, *VALUES).where(F.col("_o_date").isNotNull())
    by_key = origins.join(new_best.select("track_id"), "track_id", "left_semi")
    by_snap = origins.join(changed_keys.drop("_inv"), ["_o_date", "_o_playlist"], "left_semi")
    stored = by_key.unionByName(by_snap).dropDuplicates(["track_id"]).join(
        changed_keys, ["_o_date", "_o_playlist"], "left")
    same = new_rows.select("track_id", F.col("snapshot_date").alias("_o_date"),
                           F.col("playlist_id").alias("_o_playlist")).distinct().withColumn("_same", F.lit(True))
    stored = stored.join(same, ["track_id", "_o_date", "_o_playlist"], "left")
    s_side = stored.select("track_id", *[F.col(c).alias(f"s{c}") for c in [*ORIGIN, *VALUES, "_inv", "_same"]])
    n_side = new_best.select("track_id", *[F.col(c).alias(f"n{c}") for c in [*ORIGIN, *VALUES]])
    j = s_side.join(n_side, "track_id", "full_outer")
    has_s, has_n = F.col("s_o_date").isNotNull(), F.col("n_o_date").isNotNull()
    inv = F.coalesce(F.col("s_inv"), F.lit(False))
    same_snap = F.coalesce(F.col("s_same"), F.lit(False))
    winner = (F.when(has_s & ~inv, F.least(_origin_struct("s"), F.when(has_n, _origin_struct("n"))))
              .when(has_n, _origin_struct("n")))
    decided = j.select("track_id", (has_s & inv & ~same_snap).alias("_lost"), winner.alias("_b")).persist()
    lost = decided.where("_lost").select("track_id")
    kept = decided.where(~F.col("_lost") & F.col("_b").isNotNull()).select(
        "track_id", F.col("_b._o_date").alias("_o_date"), F.col("_b._k1").alias("_o_playlist"),
        F.col("_b._k2").alias("_o_pos"), *[F.col(f"_b.{c}").alias(c) for c in VALUES])
    # Keys that vanished from their winning snapshot go to their next best row.
    redone = _best_per_key(rows_of(lost)) if lost.limit(1).count() else kept.limit(0)
    updates = kept.unionByName(redone)
    return _apply(prev, base_dim, updates, lost, redone), [new_best, decided]


def _apply(prev: DataFrame, base_dim: DataFrame, updates: DataFrame, lost: DataFrame, redone: DataFrame) -> DataFrame:
    clock = midnight(F.col("_u_date"))
    u = updates.select("track_id", *[F.col(c).alias(f"_u_{c}") for c in VALUES],
                       F.col("_o_date").alias("_u_date"), F.col("_o_playlist").alias("_u_playlist"),
                       F.col("_o_pos").alias("_u_pos"))
    # Lost keys with no rows left go back to their stored base rows, or away if they had none.
    gone = lost.join(redone.select("track_id"), "track_id", "left_anti")
    kept_prev = prev.join(gone, "track_id", "left_anti")
    restored = initial_state(base_dim.join(gone, "track_id", "left_semi"))
    current = kept_prev.unionByName(restored)
    joined = current.join(u, "track_id", "full_outer")
    hit = F.col("_u_date").isNotNull()
    cols = [F.col("track_id")]
    cols += [F.when(hit, F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c) for c in VALUES]
    cols += [F.when(hit, clock).otherwise(F.col("updated_at")).alias("updated_at"),
             F.when(hit, clock).otherwise(F.col("created_at")).alias("created_at"),
             F.when(hit, F.col("_u_date")).otherwise(F.col("_o_date")).alias("_o_date"),
             F.when(hit, F.col("_u_playlist")).otherwise(F.col("_o_playlist")).alias("_o_playlist"),
             F.when(hit, F.col("_u_pos")).otherwise(F.col("_o_pos")).alias("_o_pos")]
    return joined.select(*cols)


def _published(spark: SparkSession, view: str) -> dict[str, str]:
    """What the view records about the version it shows; empty before the first one."""
    if not spark.catalog.tableExists(view):
        return {}
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {view}").collect() if r["key"].startswith("upsert.")}


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, base_dim: DataFrame, work: str,
                view: str, buckets: int | None = None) -> str:
    """Apply one micro-batch of landings, publish the new version, and return its table's name.

    Every attempt writes a table of its own, and the view moves to it only
    once it is complete: what a killed write leaves behind is never read, and
    the view stays readable whatever fails. The view records its stream and
    batch and the version before it, so repeating a batch starts from the same
    version as the first time and publishes the same content.
    """
    from chartflow.streaming.jobs import read_days, write_by_day

    log_root = f"{work}/candidates"
    # One micro-batch is bounded by the trigger, so its parsed records are cached
    # for the writes below instead of parsing the batch twice.
    records = L.landing_records(L.inspect_landings(batch)).persist()
    L.quarantined_records(records).write.mode("overwrite").parquet(f"{work}/quarantine/batch_id={batch_id}")
    cands = L.snapshot_landings(records).persist()
    days = [r[0] for r in cands.select("snapshot_date").distinct().collect()]
    if days:
        write_by_day(cands, log_root, batch_id, days)
    records.unpersist()
    cands.unpersist()
    shown = _published(spark, view)
    if shown.get("upsert.stream") != work:
        prev_name = ""
    elif int(shown["upsert.batch"]) == batch_id:  # a replay
        prev_name = shown["upsert.before"]
    else:
        prev_name = shown["upsert.version"]
    prev = spark.table(prev_name) if prev_name else initial_state(base_dim)

    nxt, cached = prev, []
    if days:
        touched = read_days(spark, log_root, days)
        changed = changed_snapshots(touched.where(F.col("batch_id") == batch_id), touched.where(F.col("batch_id") < batch_id)).persist()
        log_keys(changed, f"{work}/keys", batch_id)
        nxt, cached = advance(prev, base_dim, changed, lambda keys: rows_in_force(spark, f"{work}/keys", keys, batch_id))
        cached.append(changed)
    version = f"{view}__b{batch_id}_{uuid.uuid4().hex[:8]}"
    try:
        catalog.write_keyed_table(nxt.select(*DIMENSION_COLUMNS, *ORIGIN), version, buckets=buckets)
    except Exception:
        spark.sql(f"DROP TABLE IF EXISTS {version}")  # what this attempt has written of it
        raise
    for df in cached:
        df.unpersist()
    cols = ", ".join(f"`{c}`" for c in DIMENSION_COLUMNS)
    record = {"stream": work, "batch": batch_id, "version": version, "before": prev_name}
    properties = ", ".join(f"'upsert.{k}' = '{v}'" for k, v in record.items())
    spark.sql(f"CREATE OR REPLACE VIEW {view} TBLPROPERTIES ({properties}) AS SELECT {cols} FROM {version}")
    return version


def unused_versions(spark: SparkSession, view: str) -> list[str]:
    """Version tables of ``view`` that neither it nor a replay of its last batch needs.

    Earlier runs leave them behind; they are safe to drop once no reader has them open.
    """
    db, _, name = view.rpartition(".")
    tables = spark.sql(f"SHOW TABLES {f'IN {db} ' if db else ''}LIKE '{name}__b*'").collect()
    shown = _published(spark, view)
    used = {shown.get(k, "").rpartition(".")[2] for k in ("upsert.version", "upsert.before")}
    return [f"{db}.{t['tableName']}" if db else t["tableName"] for t in tables if t["tableName"] not in used]


def stream_upsert(spark: SparkSession, source: str, base_dim: DataFrame, work: str, checkpoint: str,
                  view: str, buckets: int | None = None, files_per_batch: int = 1, keep_versions: int = 3) -> DataFrame:
    """Keep the track dimension current as landings arrive; returns the view.

    Of the versions that this run publishes, the last ``keep_versions`` (at
    least two: a replay needs the one before) stay; older ones are dropped.
    """
    from chartflow.streaming.jobs import _run, landing_stream

    made: list[str] = []

    def upsert(batch: DataFrame, batch_id: int) -> None:
        made.append(apply_batch(spark, batch, batch_id, base_dim, work, view, buckets))
        while len(made) > max(2, keep_versions):
            spark.sql(f"DROP TABLE {made.pop(0)}")

    _run(landing_stream(spark, source, files_per_batch).writeStream.foreachBatch(upsert), checkpoint)
    return spark.table(view)
