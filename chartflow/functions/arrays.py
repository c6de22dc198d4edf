"""Array helpers that read each element once, whatever the array's length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def run_starts(ordered: Column, key: Callable[[Column], Column] = lambda x: x) -> Column:
    """Indexes at which a new ``key`` begins in a sorted array (bind it with ``let`` first)."""
    indexes = F.filter(F.sequence(F.lit(0), F.size(ordered)), lambda i: i < F.size(ordered))
    return F.filter(indexes, lambda i: (i == 0) | ~key(ordered[i]).eqNullSafe(key(F.get(ordered, i - 1))))
