"""Mix sources to target weights by pivotal dependent rounding.

Every document of a source has the same expected number of copies, the source's
target over its size. The whole part is taken as it is; the fractional parts
are rounded so that their sum is kept: two documents' fractions meet, one takes
as much of the other's mass as makes it 0 or 1, the winner being drawn with the
odds that keep both expectations. Documents meet in order of their size, which
keeps the words of a source near its target as well as the number of copies.

Sources are dealt over many groups. Each leaves at most one document with an
open fraction; these residuals are combined in a reduction tree.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chartflow.llm.common import WORD_PATTERN, saved, whole_groups

#: Fractions this near to 0 or 1 count as settled.
EPSILON = 1e-9


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                   most_copies: float = 2.0) -> list[tuple[str | None, int, float]]:
    """``(source, size, target)`` of each source, from documents with ``source`` and ``size``.

    Sources in order of their code points, null last, take the weights in turn.
    Targets share ``share`` times the total; one that would exceed
    ``most_copies`` times its source's size stops there and the excess goes to
    the others by weight. Only one row for each source reaches the driver.
    """
    rows = [(r["source"], r["size"]) for r in sizes.groupBy("source").agg(F.sum("size").alias("size")).collect()]
    rows.sort(key=lambda r: (r[0] is None, r[0] or ""))
    weight = {i: weights[i % len(weights)] for i in range(len(rows))}
    targets, left, open_ = {}, share * sum(size for _, size in rows), set(weight)
    while open_:
        total = sum(weight[i] for i in open_)
        full = {i for i in open_ if left * weight[i] / total > most_copies * rows[i][1]}
        if not full:
            targets |= {i: left * weight[i] / total for i in open_}
            break
        targets |= {i: most_copies * rows[i][1] for i in full}
        left -= sum(targets[i] for i in full)
        open_ -= full
    return [(source, size, float(targets[i])) for i, (source, size) in enumerate(rows)]


def _draw(seed: int, first: int, second: int) -> float:
    """A number in [0, 1) that depends on the two rows and the seed only."""
    return xxhash.xxh64_intdigest(f"{first},{second}", seed) / 2**64


def pivotal(keys: list[int], fractions: list[float], seed: int) -> tuple[list[float], int | None]:
    """Round the fractions in order; returns them and the index of the one left open, if any."""
    out, held = list(fractions), None
    for i, p in enumerate(fractions):
        if EPSILON < p < 1 - EPSILON:
            if held is None:
                held = i
                continue
            a, b = out[held], p
            u = _draw(seed, keys[held], keys[i])
            if a + b <= 1:  # one of them gives all its mass to the other
                a, b = (a + b, 0.0) if u * (a + b) < a else (0.0, a + b)
            else:  # one of them is filled up from the other
                a, b = (1.0, a + b - 1) if u * (2 - a - b) < 1 - b else (a + b - 1, 1.0)
            out[held], out[i] = a, b
            held = next((k for k in (held, i) if EPSILON < out[k] < 1 - EPSILON), None)
    return [float(round(p)) if k != held else p for k, p in enumerate(out)], held


def _round_groups(rows: DataFrame, seed: int) -> DataFrame:
    """Round the fractions of each source's bucket, smallest documents first."""
    def run(batches):
        for group in whole_groups(batches, ["source", "bucket"]):
            done, _ = pivotal(group["row_key"].to_pylist(), group["fraction"].to_pylist(), seed)
            at = group.schema.get_field_index("fraction")
            yield from group.set_column(at, "fraction", pa.array(done, pa.float64())).to_batches()

    order = ["source", "bucket", "size", "row_key"]
    return rows.repartition("source", "bucket").sortWithinPartitions(*order).mapInArrow(run, rows.schema)


def mix(docs: DataFrame, seed: int = 7, group_rows: int = 4096, fan_in: int = 64, **targets) -> DataFrame:
    """Every row of ``docs`` (``doc_id, text, source``) with the copies the mix takes of it.

    Returns ``doc_id, source, size, source_size, target, copies, taken``.
    ``taken`` is ``copies * size`` in words. A null text has size 0; ``targets``
    are the options of ``source_targets``. The same rows and seed give the same
    copies, however the rows are stored or split; rows that agree in id, source
    and size are told apart by a running number.
    """
    sizes = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    table = docs.sparkSession.createDataFrame(source_targets(sizes, **targets), "source string, source_size long, target double")
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (sizes.alias("s").join(table.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
            .select("s.*", "source_size", "target").withColumn("whole", F.floor(copies + EPSILON))
            .withColumn("fraction", F.greatest(copies - F.col("whole"), F.lit(0.0))))

    n_buckets = max(1, -(-sizes.count() // group_rows))
    # Equal rows differ in their number only; a window holds the copies of one row.
    twins = Window.partitionBy("doc_id", "source", "size").orderBy(F.lit(0))
    rows = (rows.withColumn("twin", F.row_number().over(twins))
            .withColumn("row_key", F.xxhash64("doc_id", "source", "twin", "size"))
            .withColumn("bucket", F.pmod(F.col("row_key"), F.lit(n_buckets))))
    settled = saved(_round_groups(rows, seed), "rounded")

    # The reduction tree: residuals of ``fan_in`` buckets meet, until each source has one bucket.
    open_row = F.col("fraction").between(EPSILON, 1 - EPSILON)
    residuals = settled.where(open_row).select("source", "bucket", "size", "row_key", "fraction")
    decided, level = [], 1
    while n_buckets > 1:
        n_buckets = -(-n_buckets // fan_in)
        met = saved(_round_groups(residuals.withColumn("bucket", F.floor(F.col("bucket") / fan_in)), seed + level),
                    f"residuals-{level}")
        decided.append(met.where(~open_row))
        residuals, level = met.where(open_row), level + 1
    # What is left of a source is less than one document; its own chance decides.
    chance = F.pmod(F.xxhash64("row_key", F.lit(seed)), F.lit(1 << 30)) / (1 << 30)
    decided.append(residuals.withColumn("fraction", (chance < F.col("fraction")).cast("double")))
    results = reduce(DataFrame.unionByName, decided).select("row_key", F.col("fraction").alias("decided"))

    settled = settled.join(results, "row_key", "left").withColumn("fraction", F.coalesce("decided", "fraction"))
    taken = (F.col("whole") + F.col("fraction")).cast("long")
    return settled.select("doc_id", "source", "size", "source_size", "target", taken.alias("copies"),
                          (taken * F.col("size")).alias("taken"))


def take(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """Each row of ``docs`` as often as the mix takes it; rows that share an id are taken equally often."""
    copies = mixed.groupBy(F.col("doc_id").alias("mixed_id")).agg(F.max("copies").alias("mix_copies"))
    joined = docs.join(copies, F.col("doc_id").eqNullSafe(F.col("mixed_id"))).where("mix_copies > 0")
    return joined.withColumn("mix_copy", F.explode(F.sequence(F.lit(1).cast("long"), "mix_copies"))).select(*docs.columns)
