"""Helpers shared by the training-data operators."""

from __future__ import annotations

import functools
import re
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from chartflow.session import scratch_path

#: A word is a run of characters other than space, tab, and the line and page breaks.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD = re.compile(WORD_PATTERN)

#: ASCII letters only: other scripts keep their case.
LOWER_ASCII = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to the shared scratch folder and read back.

    Later steps read the files, so a lost executor costs no recomputation of
    what came before, and nothing is computed twice.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: What this Python worker has prepared for the tasks of a stage.
_prepared: dict[tuple, Any] = {}


def _stage() -> int | None:
    task = TaskContext.get()
    return task.stageId() if task else None


def release_memory() -> None:
    """Let go of what earlier stages have left in this Python worker: Spark reuses workers, and later stages need the room."""
    stage = _stage()
    for key in [k for k in _prepared if k[0] != stage]:
        del _prepared[key]
    pa.default_memory_pool().release_unused()


def once_per_stage(make: Callable[..., Any]) -> Callable[..., Any]:
    """``make`` with its results kept for a Python worker's other tasks of the same stage."""
    @functools.wraps(make)
    def kept(*args: Any) -> Any:
        key = (_stage(), make.__qualname__, *args)
        if key not in _prepared:
            release_memory()
            _prepared[key] = make(*args)
        return _prepared[key]

    return kept


def map_batches(df: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str) -> DataFrame:
    """``df.mapInArrow`` for a function of one batch; ``None`` adds no rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        for batch in batches:
            if batch.num_rows and (out := fn(batch)) is not None:
                yield out

    return df.mapInArrow(run, schema)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """A batch's texts; a null text counts as an empty one."""
    return [t or "" for t in batch.column(column).to_pylist()]


def run_ends(batch: pa.RecordBatch, keys: list[str]) -> list[int]:
    """Where each run of equal ``keys`` ends in the batch; nulls are equal to each other."""
    changed = np.zeros(batch.num_rows - 1, dtype=bool)
    for name in keys:
        after, before = batch.column(name).slice(1), batch.column(name).slice(0, batch.num_rows - 1)
        both_null = pc.and_(after.is_null(), before.is_null())
        same = pc.or_(pc.fill_null(pc.equal(after, before), False), both_null)
        changed |= ~same.to_numpy(zero_copy_only=False)
    return [*(np.flatnonzero(changed) + 1).tolist(), batch.num_rows]


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each run of equal ``keys``, one table a run, wherever the batches are cut.

    Rows must arrive grouped, as ``repartition`` and ``sortWithinPartitions``
    by the keys leave them. One run is held at a time.
    """
    def key(part: pa.RecordBatch) -> list:
        return [part.column(k)[0].as_py() for k in keys]

    held: list[pa.RecordBatch] = []
    for batch in batches:
        start = 0
        for end in run_ends(batch, keys) if batch.num_rows else ():
            part = batch.slice(start, end - start)
            if held and (start or key(held[0]) != key(part)):
                yield pa.Table.from_batches(held)
                held = []
            held.append(part)
            start = end
    if held:
        yield pa.Table.from_batches(held)
