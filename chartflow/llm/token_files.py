"""Token ids in seekable binary files.

A file holds one zstandard frame per document, in ascending ``doc_id`` order,
each an independent frame with the document's ids as little-endian unsigned
32-bit integers. Two skippable frames follow: the documents' ids (signed 64-bit,
little-endian), and the seek table of the zstandard seekable format with every
frame's compressed and decompressed size and the low 32 bits of the XXH64 of
its content. A reader fetches the two tables and then only the frames it wants;
plain zstandard tools can read the whole file as well.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartflow.llm.chunks import chunk_encoder
from chartflow.llm.common import saved, texts_of

SKIPPABLE_IDS = 0x184D2A50
SKIPPABLE_SEEK_TABLE = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
ENTRY = np.dtype([("compressed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
FOOTER = np.dtype([("frames", "<u4"), ("flags", "u1"), ("magic", "<u4")])
CHECKSUMS_PRESENT = 0x80
#: Stands for a missing id: the largest number, so that ids before it keep their place.
NO_ID = (1 << 63) - 1


def _skippable(magic: int, content: bytes) -> bytes:
    return np.array([magic, len(content)], dtype="<u4").tobytes() + content


def write_file(sink, documents: Iterable[tuple[int, bytes]], level: int = 3) -> tuple[int, int]:
    """Write ``(doc_id, ids)`` pairs to an open binary file; returns documents and tokens written."""
    packer = zstandard.ZstdCompressor(level=level, write_checksum=False)
    doc_ids, entries, tokens = [], [], 0
    for doc_id, ids in documents:
        frame = packer.compress(ids)
        sink.write(frame)
        doc_ids.append(doc_id)
        entries.append((len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))
        tokens += len(ids) // 4
    sink.write(_skippable(SKIPPABLE_IDS, np.array(doc_ids, dtype="<i8").tobytes()))
    footer = np.array([(len(entries), CHECKSUMS_PRESENT, SEEKABLE_MAGIC)], dtype=FOOTER)
    sink.write(_skippable(SKIPPABLE_SEEK_TABLE, np.array(entries, dtype=ENTRY).tobytes() + footer.tobytes()))
    return len(entries), tokens


class TokenFile:
    """Random access to one file's documents through its seek table."""

    def __init__(self, source):
        self.source = source
        source.seek(0, 2)
        end = source.tell()
        footer = np.frombuffer(self._read(end - FOOTER.itemsize, FOOTER.itemsize), dtype=FOOTER)[0]
        if footer["magic"] != SEEKABLE_MAGIC:
            raise ValueError("the file does not end in a seek table")
        n = int(footer["frames"])
        table_at = end - FOOTER.itemsize - n * ENTRY.itemsize
        self.entries = np.frombuffer(self._read(table_at, n * ENTRY.itemsize), dtype=ENTRY)
        self.doc_ids = np.frombuffer(self._read(table_at - 8 - 8 * n, 8 * n), dtype="<i8")
        self.starts = np.concatenate([[0], np.cumsum(self.entries["compressed"], dtype=np.int64)])
        self.unpacker = zstandard.ZstdDecompressor()

    def _read(self, at: int, size: int) -> bytes:
        self.source.seek(at)
        return self.source.read(size)

    def ids(self, index: int) -> bytes:
        """The ids of the file's document at ``index``, checked against its checksum."""
        entry = self.entries[index]
        content = self.unpacker.decompress(self._read(int(self.starts[index]), int(entry["compressed"])),
                                           max_output_size=int(entry["size"])) if entry["size"] else b""
        if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != entry["checksum"]:
            raise ValueError(f"checksum mismatch in document {self.doc_ids[index]}")
        return content

    def of_document(self, doc_id: int) -> Iterator[bytes]:
        """The ids of every row stored under ``doc_id``; no other frame is read."""
        first, last = np.searchsorted(self.doc_ids, [doc_id, doc_id + 1])
        return (self.ids(i) for i in range(first, last))


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """A folder on any store that pyarrow knows (local or mounted, HDFS, S3, ...)."""
    return fs.FileSystem.from_uri(uri if ":/" in uri else f"file://{uri}")


def write_token_files(docs: DataFrame, tokenizer_json: str, folder: str, end_id: int = 0,
                      n_files: int | None = None) -> DataFrame:
    """Encode every text and write the files; returns one row per file.

    ``docs`` has ``doc_id`` and ``text``; a null text is empty, ``end_id``
    closes every document. Documents without an id come last, under the reserved
    id ``NO_ID``. The result has ``path, first_doc, n_docs,
    n_tokens, start``, where ``start`` counts the tokens of all files before.
    A file gets its final name only once it is whole, and the manifest lists
    just the files of successful tasks, so repeated attempts do no harm.
    """
    spark = docs.sparkSession

    def encode(batches):
        encoder, end = chunk_encoder(tokenizer_json), np.array([end_id], dtype="<u4").tobytes()
        packer = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            ids = [packer.compress(x + end) for x in map(encoder.encode, texts_of(batch))]
            yield pa.RecordBatch.from_arrays([pc.fill_null(batch.column("doc_id").cast(pa.int64()), NO_ID), pa.array(ids, pa.binary())],
                                             names=["doc_id", "ids"])

    def write(batches):
        store, root = open_folder(folder)
        store.create_dir(root, recursive=True)
        unpacker = zstandard.ZstdDecompressor()
        first = []

        def documents():
            for batch in batches:
                for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                    if not first:
                        first.append(doc_id)
                    yield doc_id, unpacker.decompress(ids)

        part = TaskContext.get().partitionId()
        name = f"{root}/tokens-{part:06d}-{uuid.uuid4().hex}.zst"
        with store.open_output_stream(f"{name}.part") as sink:
            n_docs, n_tokens = write_file(sink, documents())
        store.move(f"{name}.part", name)
        yield pa.RecordBatch.from_pydict({"part": [part], "path": [name], "first_doc": [first[0] if first else None],
                                          "n_docs": [n_docs], "n_tokens": [n_tokens]})

    encoded = saved(docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary"), "encoded")
    n_files = n_files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    files = (encoded.repartitionByRange(n_files, "doc_id").sortWithinPartitions("doc_id")
             .mapInArrow(write, "part long, path string, first_doc long, n_docs long, n_tokens long"))
    rows = sorted(files.collect())  # one short row per file
    starts = np.concatenate([[0], np.cumsum([r["n_tokens"] for r in rows], dtype=np.int64)]).tolist()
    return spark.createDataFrame(
        [(r["path"], r["first_doc"], r["n_docs"], r["n_tokens"], start) for r, start in zip(rows, starts, strict=False)],
        "path string, first_doc long, n_docs long, n_tokens long, start long")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Every document of the files: ``doc_id`` (null for ``NO_ID``), ``start, n_tokens, ids_crc32``.

    ``start`` counts the tokens of all documents before it.
    """

    def read(batches):
        store, _ = open_folder(folder)
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist(), strict=True):
                with store.open_input_file(path) as source:
                    file = TokenFile(source)
                    sizes = file.entries["size"].astype(np.int64) // 4
                    sums = [zlib.crc32(file.ids(i)) for i in range(len(sizes))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(file.doc_ids.astype(np.int64)), pa.array(start + np.cumsum(sizes) - sizes),
                     pa.array(sizes), pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = files.where(F.col("n_docs") > 0).repartition(max(1, files.count()), "path")
    found = spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
    return found.withColumn("doc_id", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")))


def token_file_digest(docs: DataFrame, tokenizer_json: str, folder: str) -> DataFrame:
    """Write the files, read them back, and return what they hold per document."""
    return read_token_files(write_token_files(docs, tokenizer_json, folder), folder)
