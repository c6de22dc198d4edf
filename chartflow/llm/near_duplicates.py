"""Near-duplicate documents by SimHash, joined by meeting in the middle.

Two fingerprints differ in at most ``2 r`` bits exactly when some value lies
within ``r`` bits of both. So every distinct fingerprint stands for all values
within ``r`` bits of it, and fingerprints that share a value are linked. Those
that meet at one value are all within ``2 r`` bits of each other, so a chain
through them holds every link without listing every pair.

Values are dealt out by their first bits. A task gets a fingerprint once for
each of its buckets and lists the values there itself, so a few dozen rows per
fingerprint are shuffled instead of thousands.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartflow.llm.common import LOWER_ASCII, WORD, map_batches, saved, texts_of, whole_groups
from chartflow.llm.components import connected_components, local_components

BITS = 64
#: Distinct fingerprints in a bucket, on average.
BUCKET_FINGERPRINTS = 4096
#: Values listed at once in a task (8 bytes each); larger buckets are halved until they fit.
LISTED_VALUES = 8_000_000
_INDEX_BITS = np.uint64(24)


def simhash(text: str, shingle_words: int) -> int:
    """The majority bits of the XXH64 (seed 42) of the text's word shingles; 0 without words.

    A text with fewer words than a shingle counts as one shingle.
    """
    words = WORD.findall(text.translate(LOWER_ASCII))
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words)), strict=False) if len(words) >= shingle_words else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(" ".join, shingles), repeat(42)), dtype="<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, fingerprint`` (as a signed long) of every row; a null text has no words."""
    def hashed(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = np.array([simhash(t, shingle_words) for t in texts_of(batch)], dtype=np.uint64).view(np.int64)
        return pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(found)],
                                          names=["doc_id", "fingerprint"])

    return map_batches(docs.select("doc_id", "text"), hashed, "doc_id long, fingerprint long")


def flips(bits: int, most: int) -> list[tuple[int, int]]:
    """Every mask of at most ``most`` of the lowest ``bits`` bits, with its number of bits."""
    masks = [(0, 0)]
    for bit in range(bits):
        masks += [(mask | 1 << bit, n + 1) for mask, n in masks if n < most]
    return sorted(masks, key=lambda x: x[1])


def meet(prints: np.ndarray, own: np.ndarray, left: np.ndarray, free: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between the fingerprints that share a value in a bucket.

    ``own`` are the fingerprints moved into the bucket, which fixes all but the
    lowest ``free`` bits; ``left`` is how many of these each may still flip.
    Returns two arrays of positions in ``prints``.
    """
    masks = flips(free, int(left.max()))
    upto = np.searchsorted([n for _, n in masks], np.arange(int(left.max()) + 1), side="right")
    if upto[left].sum() > LISTED_VALUES and free:
        bit, found = np.uint64(1 << free - 1), []
        for side in (np.uint64(0), bit):
            stays = own & bit == side
            here = np.flatnonzero(stays | (left > 0))
            moved = own[here] & ~bit | side
            part = meet(prints[here], moved, left[here] - ~stays[here], free - 1, radius)
            found.append((here[part[0]], here[part[1]]))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    masks = np.array([m for m, _ in masks], dtype=np.uint64)
    listed = []
    for flips_left in np.unique(left):
        at = np.flatnonzero(left == flips_left).astype(np.uint64)
        values = own[at][:, None] ^ masks[None, :upto[flips_left]]
        mixed = (values * np.uint64(0x9E3779B97F4A7C15)) >> _INDEX_BITS << _INDEX_BITS
        listed.append((mixed | at[:, None]).ravel())
    listed = np.concatenate(listed)
    listed.sort()
    keys, at = listed >> _INDEX_BITS, (listed & np.uint64((1 << 24) - 1)).astype(np.int64)
    near = np.flatnonzero(keys[1:] == keys[:-1])
    a, b = at[near], at[near + 1]
    apart = np.bitwise_count(prints[a] ^ prints[b]) > radius
    links = [(a[~apart], b[~apart])]
    for i in near[apart]:  # two values share a key by chance: compare with all that have it
        start, end = np.searchsorted(keys, keys[i]), np.searchsorted(keys, keys[i], side="right")
        others = at[start:end]
        others = others[np.bitwise_count(prints[others] ^ prints[at[i + 1]]) <= radius]
        links.append((others, np.full(len(others), at[i + 1])))
    return tuple(np.concatenate(x) for x in zip(*links, strict=True))


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``fingerprint`` values within ``max_bits`` bits (an even number)."""
    if max_bits % 2 or max_bits < 0:
        raise ValueError("max_bits must be even: both sides go half the way")
    half = max_bits // 2
    first_bits = max(0, (prints.count() // BUCKET_FINGERPRINTS).bit_length())
    moves = F.array(*[F.struct(F.lit(mask).alias("mask"), F.lit(half - n).alias("left"))
                      for mask, n in flips(first_bits, half)])
    prefix = F.shiftrightunsigned("fingerprint", BITS - first_bits) if first_bits else F.lit(0).cast("long")
    dealt = (prints.select("fingerprint", prefix.alias("prefix"), F.explode(moves).alias("move"))
             .select("fingerprint", F.col("prefix").bitwiseXOR(F.col("move.mask").cast("long")).alias("bucket"), "move.left"))

    def linked(batches):
        free = BITS - first_bits
        low = np.uint64((1 << free) - 1)
        for group in whole_groups(batches, ["bucket"]):
            if group.num_rows < 2:
                continue
            own = group["fingerprint"].to_numpy().view(np.uint64)
            a, b = meet(own, own & low, group["left"].to_numpy().astype(np.int64), free, max_bits)
            root = local_components(len(own), a, b)
            linked_up = np.flatnonzero(root != np.arange(len(own)))
            signed = own.view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(signed[linked_up]), pa.array(signed[root[linked_up]])],
                                             names=["a", "b"])

    return dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(linked, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs`` (``doc_id, text``).

    Fingerprints are 16 hexadecimal digits. ``component_id`` is the smallest
    ``doc_id`` that can be reached over links of at most ``max_bits`` differing
    bits; it is null only where no reachable row has an id. Texts without words
    share the fingerprint zero and are linked like any other.
    """
    hashed = saved(fingerprints(docs, shingle_words), "fingerprints")
    distinct = saved(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    members = (connected_components(fingerprint_links(distinct, max_bits))
               .withColumnRenamed("node", "fingerprint").join(distinct, "fingerprint"))
    least = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    grouped = members.join(least, "component").select("fingerprint", "component_id")
    named = distinct.join(grouped, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return hashed.join(named, "fingerprint").select("doc_id", digits.alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is its group's ``component_id``; rows without an id stay.

    Of rows that agree in id and text one stays.
    """
    kept = groups.where("doc_id = component_id").groupBy("doc_id").agg(F.count("*").alias("rows"))
    single, repeated = kept.where("rows = 1").select("doc_id"), kept.where("rows > 1").select("doc_id")
    with_id = docs.where("doc_id IS NOT NULL")
    once = with_id.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return with_id.join(single, "doc_id", "left_semi").unionByName(once).unionByName(docs.where("doc_id IS NULL"))
