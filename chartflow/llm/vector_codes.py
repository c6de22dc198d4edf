"""Short codes for vectors: every part of a vector becomes the number of its nearest codebook entry.

Components become integers, so distances and means are exact and the codes do
not depend on how Spark splits the rows. Each part position has a codebook that
starts from the first vectors and is refined in rounds: assign every part, then
replace each entry by the mean of its parts.

Finding the nearest entry is memoised over a grid. The first part that falls
into a cell decides, from the least and greatest distance between the cell's box
and every entry, which entries can be nearest anywhere in it; an entry farther
away at its nearest than another at its farthest is out. Later parts in the
cell are compared with the remaining entries only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartflow.llm.common import saved

SCALE = 4096
#: Squared distances of parts below this size fit 64 bits; larger components use Python's integers.
SMALL = 1 << 28
#: Cells remembered for a part position before its memo starts anew.
MEMO_CELLS = 50_000
LARGEST_LONG = (1 << 63) - 1


class PartCodebook:
    """The entries of one part position (rows of integers) and the grid cells seen so far."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.memo: dict[bytes, np.ndarray] = {}
        spread = float(np.std(entries.astype(float), axis=0).mean()) if entries.size else 0.0
        # A cell is about a quarter as wide as the entries spread; wider ones rule out too few of them.
        self.shift = max(1, round(np.log2(max(spread, 1))) - 2)

    def candidates(self, parts: np.ndarray) -> np.ndarray:
        """For every part (row), which entries (columns) its grid cell leaves in the running."""
        cells = np.ascontiguousarray(parts >> self.shift)
        keys, first, cell_of = np.unique(cells.view(f"V{8 * cells.shape[1]}").ravel(), return_index=True, return_inverse=True)
        names = [key.tobytes() for key in keys]
        new = [i for i, name in enumerate(names) if name not in self.memo]
        if len(self.memo) + len(new) > MEMO_CELLS:
            self.memo.clear()
            new = list(range(len(names)))
        low = cells[first[new]] << self.shift
        high = low + (1 << self.shift) - 1
        least, most = (np.zeros((len(new), len(self.entries)), np.int64) for _ in range(2))
        for d in range(parts.shape[1]):
            below, above = (x[:, d, None] - self.entries[None, :, d] for x in (low, high))
            least += np.maximum(np.maximum(below, -above), 0)**2
            most += np.maximum(np.abs(below), np.abs(above))**2
        running = least <= most.min(axis=1, keepdims=True)
        self.memo.update((names[i], row) for i, row in zip(new, running, strict=True))
        return np.array([self.memo[name] for name in names])[cell_of.ravel()]

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of every part, ties to the lower number, and its squared distance."""
        if not parts.shape[1]:
            return np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
        if parts.dtype == object or self.entries.dtype == object:
            distances = ((parts[:, None].astype(object) - self.entries[None].astype(object))**2).sum(axis=2)
            codes = np.array([min(range(len(row)), key=row.__getitem__) for row in distances])
            return codes, distances[np.arange(len(parts)), codes]
        rows, entries = np.nonzero(self.candidates(parts))
        distances = ((parts[rows] - self.entries[entries])**2).sum(axis=1)
        best = np.minimum.reduceat(distances, np.searchsorted(rows, np.arange(len(parts))))
        hits = np.flatnonzero(distances == best[rows])[::-1]  # backwards, so that the lowest number is written last
        codes = np.empty(len(parts), np.int64)
        codes[rows[hits]] = entries[hits]
        return codes, best


def _integers(rows: list[list[int]]) -> np.ndarray:
    whole = np.array(rows, dtype=object).reshape(len(rows), len(rows[0]) if rows else 0)
    return whole.astype(np.int64) if all(abs(x) < SMALL for x in whole.flat) else whole


def scaled(vectors: np.ndarray) -> np.ndarray:
    """``floor(4096 * x)`` of every component, exact at any size."""
    small = np.abs(vectors).max(initial=0) < SMALL // SCALE
    if small:
        return np.floor(vectors * SCALE).astype(np.int64)
    return np.array([[int(x) * SCALE if abs(x) > 2**60 else int(np.floor(x * SCALE)) for x in row] for row in vectors.tolist()],
                    dtype=object).reshape(vectors.shape)


def _cuts(width: int, parts: int) -> list[slice]:
    edges = [width * p // parts for p in range(parts + 1)]
    return [slice(a, b) for a, b in zip(edges, edges[1:])]


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column("embedding")
    return scaled(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1))


def _means(vectors: DataFrame, books: list[list[list[int]]], cuts: list[slice]) -> dict[tuple[int, int], list[int]]:
    """The componentwise mean, rounded down, of the parts nearest to each entry.

    Tasks send one row of sums for each entry; rows of the same entry are added up in Spark.
    """
    def add_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [PartCodebook(_integers(book)) for book in books]
        totals: dict[tuple[int, int], list[int]] = {}
        for batch in filter(len, batches):
            whole = _matrix(batch)
            for part, (cut, book) in enumerate(zip(cuts, found, strict=True)):
                codes, _ = book.nearest(whole[:, cut])
                for entry in np.unique(codes).tolist():
                    mine = whole[codes == entry, cut]
                    _add(totals, (part, entry), [len(mine), *mine.sum(axis=0).tolist()])
        yield from _packed(totals)

    def add_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[int, int], list[int]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                _add(totals, (row["part"], row["entry"]), [int(x) for x in row["sums"].split(",")])
        yield from _packed(totals)

    schema = "part int, entry int, sums string"
    sums = vectors.select("embedding").mapInArrow(add_parts, schema).repartition("part", "entry").mapInArrow(add_rows, schema)
    rows = [(r["part"], r["entry"], [int(x) for x in r["sums"].split(",")]) for r in sums.collect()]  # one for each entry
    return {(part, entry): [x // count for x in total] for part, entry, (count, *total) in rows}


def _add(totals: dict, key: tuple[int, int], numbers: list[int]) -> None:
    before = totals.get(key)
    totals[key] = numbers if before is None else [a + b for a, b in zip(before, numbers, strict=True)]


def _packed(totals: dict) -> Iterator[pa.RecordBatch]:
    if totals:
        yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in totals], pa.int32()), pa.array([k[1] for k in totals], pa.int32()),
                                          pa.array([",".join(map(str, x)) for x in totals.values()])], names=["part", "entry", "sums"])


def compress(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> DataFrame:
    """A code for every vector, with the error that it leaves.

    ``vectors`` has ``vec_id, embedding, label``. Returns ``vec_id, label, code,
    error, label_error, codebooks_sha256``: ``code`` holds one entry number for
    each part (two hexadecimal digits), ``error`` the squared distances summed
    over the parts, ``label_error`` the errors summed over the rows with the same
    label (nulls together); both stop at the largest 64-bit number.

    Codebooks start from the ``entries`` vectors with the smallest ids. Vectors
    that are null, empty or hold a null or non-finite component get no row, nor
    do those of another length than the vector with the smallest id. Repeated
    rows and ids each get their own; a null id comes last. If the length does not
    divide by ``parts``, some parts are one longer than others.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    clean = saved(vectors.where(finite & (F.size("embedding") > 0)).select("vec_id", "embedding", "label"), "vectors")
    by_id = [F.asc_nulls_last("vec_id"), F.asc("embedding")]
    first = clean.orderBy(*by_id).first()
    width = len(first["embedding"]) if first else 0
    alike = clean.where(F.size("embedding") == width)
    cuts = _cuts(width, parts)
    start = [r["embedding"] for r in alike.orderBy(*by_id).limit(entries).collect()]
    whole = scaled(np.array(start, dtype=np.float64).reshape(len(start), width)).tolist()
    books = [[row[cut] for row in whole] for cut in cuts]
    for _ in range(rounds if start else 0):
        means = _means(alike, books, cuts)
        books = [[means.get((p, e), entry) for e, entry in enumerate(book)] for p, book in enumerate(books)]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [PartCodebook(_integers(book)) for book in books]
        for batch in filter(len, batches):
            integers = _matrix(batch)
            codes, errors = zip(*(book.nearest(integers[:, cut]) for cut, book in zip(cuts, found, strict=True)), strict=True)
            text = [bytes(row).hex() for row in np.stack(codes, axis=1).astype(np.uint8)]
            total = [min(sum(row), LARGEST_LONG) for row in zip(*(e.tolist() for e in errors), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(text), pa.array(total, pa.int64())],
                                             names=["vec_id", "label", "code", "error"])

    types = {f.name: f.dataType.simpleString() for f in vectors.schema}
    coded = saved(alike.mapInArrow(encode, f"vec_id {types['vec_id']}, label {types['label']}, code string, error long"), "codes")
    total = F.least(F.sum(F.col("error").cast("decimal(38,0)")), F.lit(LARGEST_LONG).cast("decimal(38,0)")).cast("long")
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(total.alias("label_error"))
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", "label", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
