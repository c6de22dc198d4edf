"""How artists stand against all others: one overall order, and influence through shared credits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartflow.sources.tables import stored


def artist_global_rank(counts: DataFrame) -> DataFrame:
    """All artists numbered by ``cantidad`` (largest first, ties by name), with their share of entries so far.

    No task sees all artists: they are sorted into ranges, numbered within each
    range, and moved on by what the ranges before hold.
    """
    order = [F.desc("cantidad"), F.asc("artist_name")]
    ranges = stored(counts.select("artist_name", "cantidad").repartitionByRange(*order)
                    .select("*", F.spark_partition_id().alias("part")), "artist-ranges")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    everything = Window.partitionBy()
    starts = ranges.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.sum("cantidad").alias("held")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("artists_before"),
        F.coalesce(F.sum("held").over(before), F.lit(0)).alias("entries_before"), F.sum("held").over(everything).alias("total"))
    within = Window.partitionBy("part").orderBy(*order)
    numbered = ranges.select("*", F.row_number().over(within).alias("n"),
                             F.sum("cantidad").over(within.rowsBetween(Window.unboundedPreceding, 0)).alias("so_far"))
    return numbered.join(starts, "part").select(
        (F.col("artists_before") + F.col("n")).cast("long").alias("position"), "artist_name", "cantidad",
        ((F.col("entries_before") + F.col("so_far")) / F.col("total")).alias("cum_share"))


def artist_influence(pairs: DataFrame, damping: float = 0.85, tolerance: float = 5e-4, most_rounds: int = 100) -> DataFrame:
    """How central each artist is among those credited together, with the number of partners.

    ``pairs`` has ``artist_a, artist_b, n_tracks``. An artist passes ``damping`` of
    its influence on to its partners in proportion to common tracks; the rest is
    shared out evenly. The values sum to 1.

    Each round is one join and one aggregate over the links, so an artist with
    many partners costs no more than its links. Links work both ways, which
    allows Chebyshev steps: about a third as many rounds as plain repetition.
    Rounds end when no value can be off by more than ``tolerance`` of itself.
    """
    both = pairs.select("artist_a", "artist_b", "n_tracks").unionByName(
        pairs.select(F.col("artist_b").alias("artist_a"), F.col("artist_a").alias("artist_b"), "n_tracks"))
    links = stored(both.toDF("artist_name", "partner", "weight"), "credit-links")
    artists = stored(links.groupBy("artist_name").agg(F.sum("weight").alias("strength"), F.count(F.lit(1)).alias("n_partners")), "credit-artists")
    n, total = artists.agg(F.count(F.lit(1)), F.sum("strength")).first()
    now = artists.select("*", (F.col("strength") / F.lit(total or 1)).alias("influence"), F.lit(0.0).alias("before"))
    step = 1.0
    for number in range(most_rounds if n else 0):
        passed = links.join(now.select(F.col("artist_name").alias("partner"), (F.col("influence") / F.col("strength")).alias("each")), "partner")
        received = passed.groupBy("artist_name").agg(F.sum(F.col("each") * F.col("weight")).alias("received"))
        target = F.lit((1 - damping) / n) + F.lit(damping) * F.col("received")
        now = stored(now.join(received, "artist_name").select(
            "artist_name", "strength", "n_partners", (F.lit(step) * (target - F.col("before")) + F.col("before")).alias("influence"),
            F.col("influence").alias("before"), (F.abs(target - F.col("influence")) / F.col("strength")).alias("off"),
            (F.col("influence") / F.col("strength")).alias("per_track")), "influence")
        # Per common track, a value is at most off / (1 - damping) from the solution, for every artist.
        off, least = now.agg(F.max("off"), F.min("per_track")).first()
        if off / (1 - damping) <= tolerance * least:
            now = now.withColumn("influence", F.col("before"))  # the values that were just found good
            break
        step = 1 / (1 - damping**2 / 2) if number == 0 else 1 / (1 - damping**2 * step / 4)
    else:
        if n:
            raise RuntimeError(f"influence has not settled after {most_rounds} rounds")
    return now.select("artist_name", "influence", "n_partners")
