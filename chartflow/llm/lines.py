"""Remove lines that other lines repeat, exactly or nearly.

Lines are compared with ASCII letters in lower case and each run of blanks as
one; everything else counts as it stands. Lines that are equal then are one
line. Different ones are linked when their edit similarity is high enough. Of
every connected group one occurrence stays, the first by document and line
number.

To meet, two lines must have a block of words in common. Blocks end where the
words say so, not after a fixed number, so an edit changes the blocks around it
and leaves the others as they were: with more blocks than edits, one is whole.
Lines that meet are compared by the bits of their SimHashes first; only texts
whose SimHashes are near are fetched and compared letter by letter.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartflow.llm.byte_words import SLICE_BYTES, hash_words, mixed, powers, text_bytes
from chartflow.llm.common import map_batches, saved, texts_of, whole_groups
from chartflow.llm.components import connected_components

#: How blocks are cut in lines of a number of words: a block begins at a word whose hash is the least among so many words
#: before and after it. The ranges overlap, so that lines of nearly the same length are cut alike at least once.
BLOCKS = [(1, range(0, 20)), (2, range(12, 80)), (3, range(48, 1 << 62))]
#: Bits in which the SimHashes of similar lines differ at most: so many, and more in lines of few characters,
#: where one edit weighs more.
NEAR_BITS, SHORT_LINE_BITS = 18, 400
#: Columns in which pairs of adjacent letters are counted, and texts whose counts are compared at once.
PAIR_BITS, PAIRED_AT_ONCE = 9, 1024
PAIR_KINDS = 1 << PAIR_BITS
#: After a difference, texts go on at a piece of so many letters that both have within so many.
RESUME_LETTERS, RESUME_WITHIN = 8, 64
#: Letters of texts whose edit distances are computed together.
LETTERS_AT_ONCE = 100_000
#: Lines byte by byte as they are compared.
COMPARED = np.arange(256, dtype=np.uint8)
COMPARED[ord("A"):ord("Z") + 1] += 32
COMPARED[:32] = COMPARED[127] = ord(" ")
#: Bytes that words consist of where their number is counted.
IN_WORD = np.array([i > 127 or chr(i).isalnum() for i in range(256)])
#: Where letters of scripts without blanks between words begin and end: Thai and Lao, Burmese, Khmer, kana, ideographs.
UNSPACED = np.array([0x0E01, 0x0EE0, 0x1000, 0x10A0, 0x1780, 0x1800, 0x3041, 0x3130, 0x3400, 0x4DC0, 0x4E00, 0xA000,
                     0xF900, 0xFB00, 0x20000, 0x323B0])


def unspaced_letters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where letters of scripts without blanks between words begin, and which bytes belong to them."""
    padded = np.append(data, np.zeros(3, np.uint8)).astype(np.int32)
    at = np.flatnonzero(data >= 0xE0)
    wide = padded[at] >= 0xF0
    codes = (padded[at] & 15) << 12 | (padded[at + 1] & 63) << 6 | padded[at + 2] & 63
    codes = np.where(wide, (padded[at] & 7) << 18 | (padded[at + 1] & 63) << 12 | (padded[at + 2] & 63) << 6 | padded[at + 3] & 63, codes)
    found = np.searchsorted(UNSPACED, codes, side="right") % 2 == 1
    at, wide = at[found], wide[found]
    inside = np.zeros(len(data) + 3, bool)
    for i in range(3):
        inside[at + i] = True
    inside[at[wide] + 3] = True
    return at, inside[:len(data)]


def count_words(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Number of words of the lines that begin at ``starts``; in scripts without blanks each letter is one."""
    letters, unspaced = unspaced_letters(data)
    inside = IN_WORD[data] & ~unspaced
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[starts] = inside[starts]
    opens[letters] = True
    return np.add.reduceat(opens, starts, dtype=np.int64)


def hash_lines(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Keys of the lines that begin at ``starts`` in ``data`` (UTF-8 bytes)."""
    compared = COMPARED[data]
    first, words = hash_words(compared, compared != ord(" "), starts)
    begin = np.searchsorted(first, starts)
    n_words = np.diff(np.append(begin, len(first)))
    filled, keys = np.flatnonzero(n_words), np.zeros(len(starts), np.uint64)
    if len(filled):
        place = np.arange(len(first)) - np.repeat(begin[filled], n_words[filled])
        keys[filled] = mixed(np.add.reduceat(words * powers(int(place.max()) + 1)[place], begin[filled]))
    return keys


def simhashes(features: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Of the features (64-bit hashes) from each start to the next: the bits that over half of them have."""
    half = np.diff(np.append(starts, len(features))).astype(np.uint64) // np.uint64(2)
    low, found = np.uint64(0xFFFFFFFF), np.zeros(len(starts), np.uint64)
    for bit in np.arange(32, dtype=np.uint64):  # two bits at once, one in each half of the sum
        ones = np.add.reduceat(features >> bit & np.uint64(1 << 32 | 1), starts)
        found |= (ones & low > half).astype(np.uint64) << bit | (ones >> np.uint64(32) > half).astype(np.uint64) << bit + np.uint64(32)
    return found


def word_blocks(words: np.ndarray, line: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the blocks of ``words`` and the line of each; blocks of one or two common words are left out."""
    opens = np.ones(len(words), bool)
    for i in range(1, reach + 1):
        same = line[i:] == line[:-i]
        opens[i:] &= ~(same & (words[:-i] <= words[i:]))
        opens[:-i] &= ~(same & (words[i:] < words[:-i]))
    opens[:1] = True
    opens[1:] |= line[1:] != line[:-1]
    first = np.flatnonzero(opens)
    size = np.diff(np.append(first, len(words)))
    place = np.arange(len(words)) - np.repeat(first, size)
    blocks = mixed(np.add.reduceat(words * powers(int(place.max()) + 1)[place], first) + np.uint64(reach))
    return blocks[size >= min(reach + 1, 3)], line[first][size >= min(reach + 1, 3)]


def fingerprint(data: np.ndarray, starts: np.ndarray, chosen: np.ndarray):
    """SimHashes and characters of the chosen lines (positions in ``starts``, ascending), their blocks and the line of each."""
    compared = COMPARED[data]
    letters, unspaced = unspaced_letters(data)
    begins = np.union1d(starts, np.append(letters, np.flatnonzero(unspaced[:-1] & ~unspaced[1:]) + 1)) if len(letters) else starts
    first, words = hash_words(compared, compared != ord(" "), begins)
    blank, number = compared == ord(" "), np.full(len(starts), -1)
    counted = data & 0xC0 != 0x80
    counted[1:] &= ~(blank[1:] & blank[:-1])
    number[chosen] = np.arange(len(chosen))
    line = number[np.searchsorted(starts, first, side="right") - 1]
    words, line = words[line >= 0], line[line >= 0]
    begin = np.searchsorted(line, np.arange(len(chosen)))
    after = np.append(words[1:], np.uint64(0))
    after[begin[1:] - 1] = 0
    prints = simhashes(mixed(words * powers(2)[1] + after), begin)
    length, blocks, owners = np.bincount(line, minlength=len(chosen)), [], []
    for reach, lengths in BLOCKS:
        here = ((length >= lengths.start) & (length < lengths.stop))[line]
        if here.any():
            found = word_blocks(words[here], line[here], reach)
            blocks.append(found[0])
            owners.append(found[1])
    return prints, np.add.reduceat(counted, starts, dtype=np.int64)[chosen], np.concatenate(blocks), np.concatenate(owners)


def _slices(batch: pa.RecordBatch, min_words: int):
    """Whole lines of about ``SLICE_BYTES`` together.

    Gives their bytes, where each begins, which have enough words, the keys of
    those, and their rows and line numbers.
    """
    data, offsets = text_bytes(batch)
    full = np.flatnonzero(np.diff(offsets) > 0)
    doc_starts = offsets[:-1][full]
    starts = np.union1d(doc_starts, np.flatnonzero(data[offsets[0]:] == ord("\n")) + 1 + offsets[0])
    starts = starts[starts < offsets[-1]]
    doc = np.searchsorted(doc_starts, starts, side="right") - 1
    line = np.arange(len(starts)) - np.searchsorted(starts, doc_starts)[doc]
    ends, at = np.append(starts[1:], offsets[-1]), 0
    while at < len(starts):
        until = max(at + 1, int(np.searchsorted(ends, starts[at] + SLICE_BYTES, side="right")))
        part, own = data[starts[at]:ends[until - 1]], starts[at:until] - starts[at]
        kept = np.flatnonzero(count_words(part, own) >= min_words)
        yield part, own, kept, hash_lines(part, own)[kept], full[doc[at:until][kept]], line[at:until][kept]
        at = until


def _told_apart(docs: DataFrame) -> DataFrame:
    """``doc_id, text_id, text``: different texts that share a ``doc_id`` differ in ``text_id``."""
    return docs.where("doc_id IS NOT NULL").select("doc_id", F.xxhash64("text").alias("text_id"), "text")


def line_table(docs: DataFrame, min_words: int) -> DataFrame:
    """``doc_id, text_id, line, key`` of every line with at least ``min_words`` words."""
    def run(batches):
        for batch in batches:
            ids, text_ids = batch.column("doc_id").cast(pa.int64()), batch.column("text_id")
            for _, _, _, keys, rows, line in _slices(batch, min_words):
                rows = pa.array(rows)
                yield pa.RecordBatch.from_arrays([ids.take(rows), text_ids.take(rows), pa.array(line), pa.array(keys.view(np.int64))],
                                                 names=["doc_id", "text_id", "line", "key"])

    return _told_apart(docs).mapInArrow(run, "doc_id long, text_id long, line long, key long")


def meeting_points(docs: DataFrame, min_words: int) -> DataFrame:
    """``block, size, key, print`` for each block of each line; ``size`` is in characters, ``print`` the line's SimHash."""
    def run(batches):
        for batch in batches:
            for data, starts, kept, keys, _, _ in _slices(batch, min_words):
                if not len(keys):
                    continue
                first = np.sort(np.unique(keys, return_index=True)[1])
                prints, sizes, blocks, line = fingerprint(data, starts, kept[first])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (blocks.view(np.int64), sizes[line], keys[first][line].view(np.int64), prints[line].view(np.int64))],
                    names=["block", "size", "key", "print"])

    return docs.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(run, "block long, size long, key long, print long")


def _near_lines(block: np.ndarray, size: np.ndarray, key: np.ndarray, prints: np.ndarray, least: float) -> pa.RecordBatch:
    """``meeting, key, print`` of the lines with another near them in their block; rows come sorted by block and size.

    Blocks that bring the same lines together get the same ``meeting``.
    """
    again = np.zeros(len(block), bool)
    again[1:] = (block[1:] == block[:-1]) & (key[1:] == key[:-1])
    block, size, key, prints = (x[~again] for x in (block, size, key, prints))
    prints = prints.view(np.uint64)
    near, at, step = np.zeros(len(block), bool), np.arange(len(block)), 1
    while len(at := at[at + step < len(block)]):
        at = at[(block[at] == block[at + step]) & (size[at + step] * least <= size[at] + 2)]
        bits = np.bitwise_count(prints[at] ^ prints[at + step])
        close = at[(bits <= NEAR_BITS + SHORT_LINE_BITS // size[at]) & (key[at] != key[at + step])]
        near[close] = near[close + step] = True
        step += 1
    block, key, prints = block[near], key[near], prints[near]
    meeting = np.zeros(len(block), np.uint64)
    if len(block):
        first = np.flatnonzero(np.append(True, block[1:] != block[:-1]))
        together = np.add.reduceat(mixed(key.view(np.uint64)), first)
        meeting = np.repeat(together, np.diff(np.append(first, len(block))))
    return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (meeting, key, prints)], names=["meeting", "key", "print"])


def near_lines(points: DataFrame, least: float) -> DataFrame:
    """``meeting, key, print``: groups of lines that share a block and have a near SimHash among them."""
    def run(batches):
        held: list[list[np.ndarray]] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = [c.to_numpy() for c in batch.columns]
            last = int(np.searchsorted(columns[0], columns[0][-1]))
            if last or held and held[0][0][0] != columns[0][0]:
                held.append([c[:last] for c in columns])
                whole, rest = [np.concatenate(c) for c in zip(*held, strict=True)], [c[last:] for c in columns]
                held = [rest]
                yield _near_lines(*whole, least)
            else:
                held.append(columns)
        if held:
            yield _near_lines(*[np.concatenate(c) for c in zip(*held, strict=True)], least)

    return (points.repartition("block").sortWithinPartitions("block", "size", "key")
            .mapInArrow(run, "meeting long, key long, print long").dropDuplicates(["meeting", "key"]))


def _shared_start(a: str, b: str) -> int:
    """Characters that both texts begin with."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


def _differing(a: str, b: str) -> tuple[str, str]:
    """Both texts without what they share at the start and at the end."""
    start = _shared_start(a, b)
    a, b = a[start:], b[start:]
    end = _shared_start(a[::-1], b[::-1])
    return a[:len(a) - end], b[:len(b) - end]


def edit_distance(a: str, b: str, most: float = float("inf")) -> int:
    """Levenshtein distance, a whole column of the table at once in the bits of an integer.

    Once it must exceed ``most``, a lower bound above ``most`` is returned.
    """
    a, b = _differing(a, b)
    if not a or not b:
        return len(a) + len(b)
    where: dict[str, int] = {}
    for i, x in enumerate(a):
        where[x] = where.get(x, 0) | 1 << i
    full, top = (1 << len(a)) - 1, 1 << len(a) - 1
    rises, falls, distance = full, 0, len(a)
    for left, y in zip(range(len(b) - 1, -1, -1), b, strict=True):
        same = where.get(y, 0)
        diagonal = (((same & rises) + rises) ^ rises) | same | falls
        up, down = falls | ~(diagonal | rises) & full, rises & diagonal
        distance += bool(up & top) - bool(down & top)
        if distance - left > most:
            return distance - left
        up, down = (up << 1 | 1) & full, down << 1 & full
        rises, falls = down | ~(diagonal | up) & full, up & diagonal
    return distance


def edit_distances(text: str, others: list[str]) -> list[int]:
    """``edit_distance`` of ``text`` to each of the others, whose bits stand side by side in the same integers."""
    widths = np.array([len(x) // 8 + 1 for x in others])  # bytes; at least one bit stays free between two texts
    starts, size = np.cumsum(widths) - widths, np.array([len(x) for x in others])
    letters = np.frombuffer("".join(others).encode("utf-32-le"), np.uint32)
    place = np.arange(len(letters)) + np.repeat(starts * 8 - np.cumsum(size) + size, size)

    def bits(at: np.ndarray) -> int:
        chosen = np.zeros(int(widths.sum()) * 8, np.uint8)
        chosen[at] = 1
        return int.from_bytes(np.packbits(chosen, bitorder="little").tobytes(), "little")

    where = {x: bits(place[letters == ord(x)]) for x in set(text)}
    full, lowest = bits(place), bits(starts * 8)
    rises, falls = full, 0
    for y in text:
        same = where[y]
        diagonal = (((same & rises) + rises) ^ rises) | same | falls
        up, down = (falls | full & ~(diagonal | rises)) << 1 | lowest, (rises & diagonal) << 1
        rises, falls = (down | ~(diagonal | up)) & full, up & diagonal & full
    rises, falls = (x.to_bytes(int(widths.sum()), "little") for x in (rises, falls))
    return [len(text) + int.from_bytes(rises[i:i + n], "little").bit_count() - int.from_bytes(falls[i:i + n], "little").bit_count()
            for i, n in zip(starts.tolist(), widths.tolist(), strict=True)]


def _word_edits(a: str, b: str, most: float = float("inf")) -> int:
    """Letters to edit if both texts go on at the next few words they share: quick to find, never below the edit distance.

    Once it exceeds ``most``, the search stops.
    """
    edits = i = j = 0
    while edits <= most:
        step = 16
        while step:  # past what they share from here
            if i + step <= len(a) and a[i:i + step] == b[j:j + step]:
                i, j, step = i + step, j + step, step * 2
            else:
                step //= 2
        for skip in range(0, RESUME_WITHIN, 4):
            piece = a[i + skip:i + skip + RESUME_LETTERS]
            if len(piece) == RESUME_LETTERS and (at := b.find(piece, j, j + RESUME_WITHIN)) >= 0:
                edits += max(skip, at - j)
                i, j = i + skip, at
                break
        else:
            return edits + max(len(a) - i, len(b) - j)
    return edits


def edits_to(text: str, others: list[str], most: np.ndarray) -> np.ndarray:
    """Edits from ``text`` to each of the others: enough ones if ``most`` allows them, or else the fewest."""
    edits = np.array([_word_edits(text, x, m) for x, m in zip(others, most.tolist(), strict=True)], np.int64)
    left, at_once = np.flatnonzero(edits > most), max(1, LETTERS_AT_ONCE // max(1, len(text)))
    for at in range(0, len(left), at_once):
        now = left[at:at + at_once]
        edits[now] = (edit_distances(text, [others[i] for i in now]) if len(now) > 2
                      else [edit_distance(text, others[i]) for i in now])
    return edits


def similar(a: str, b: str, least: float) -> bool:
    """Whether at least the share ``least`` of the longer text is left untouched by the edits."""
    most = (1 - least) * max(len(a), len(b))
    return abs(len(a) - len(b)) <= most and bool(edits_to(a, [b], np.array([most]))[0] <= most)


def compared_text(line: str) -> str:
    """The line as it is compared."""
    return b" ".join(line.encode().translate(COMPARED.tobytes()).split()).decode()


def letter_pairs(texts: list[str]) -> np.ndarray:
    """How often each text has each pair of adjacent letters; pairs share ``PAIR_KINDS`` columns by their hash."""
    size = np.array([len(t) for t in texts])
    letters = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    inner = np.ones(len(letters), bool)
    inner[np.cumsum(size)[size > 0] - 1] = False
    first = np.flatnonzero(inner)
    kind = (letters[first] * np.uint32(0x9E3779B1) + letters[first + 1] * np.uint32(0x85EBCA6B)) >> np.uint32(32 - PAIR_BITS)
    row, counts = np.repeat(np.arange(len(texts)), size)[first], np.zeros((len(texts), PAIR_KINDS), np.uint8)
    cells, n = np.unique(row * PAIR_KINDS + kind, return_counts=True)
    counts.ravel()[cells] = np.minimum(n, 255)
    return counts


def similar_links(texts: list[str], prints: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Links that connect all similar texts: every text found is asked once for those not found yet.

    Two bounds spare most comparisons letter by letter. An edit takes away two pairs
    of adjacent letters at most, and adds two. And a text that is far from one text
    of a group is nearly as far from those close to that one.
    """
    links, waiting, asking = [], np.arange(len(texts)), []
    pairs, size = letter_pairs(texts), np.array([len(t) for t in texts])
    bits = NEAR_BITS + SHORT_LINE_BITS // np.maximum(1, size)
    reach, far = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)  # edits from the group's first text: enough, and needed
    while len(waiting):
        if not asking:
            asking, waiting = [int(waiting[0])], waiting[1:]
            reach[asking], far[:] = 0, 0
        one = asking.pop()
        most, apart = (1 - least) * np.maximum(size[waiting], size[one]), np.abs(size[waiting] - size[one])
        likely = np.flatnonzero((np.bitwise_count(prints[waiting] ^ prints[one]) <= np.maximum(bits[waiting], bits[one]))
                                & (apart <= most) & (far[waiting] - reach[one] <= most))
        near = [likely[:0]]
        for at in range(0, len(likely), PAIRED_AT_ONCE):
            part = likely[at:at + PAIRED_AT_ONCE]
            others = pairs[waiting[part]]
            differing = (np.maximum(others, pairs[one]) - np.minimum(others, pairs[one])).sum(axis=1, dtype=np.int64)
            near.append(part[differing + apart[part] <= 4 * most[part]])
        near = np.concatenate(near)
        asked = waiting[near]
        edits = edits_to(texts[one], [texts[k] for k in asked.tolist()], most[near])
        found = edits <= most[near]
        far[asked] = np.maximum(far[asked], edits - reach[one])
        reach[asked[found]] = reach[one] + edits[found]
        links += [(one, k) for k in asked[found].tolist()]
        asking += asked[found].tolist()
        waiting = np.delete(waiting, near[found])
    return links


def line_links(docs: DataFrame, distinct: DataFrame, min_words: int, least_similarity: float) -> DataFrame:
    """Links ``a, b`` between keys of similar lines; ``distinct`` has ``key, first``."""
    members = saved(near_lines(meeting_points(docs, min_words), least_similarity), "met-lines")
    wanted = (distinct.join(members.select("key").distinct(), "key")
              .groupBy(F.col("first.doc_id").alias("doc_id"), F.col("first.text_id").alias("text_id"))
              .agg(F.collect_list(F.struct("first.line", "key")).alias("lines")))

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for text, lines in zip(texts_of(batch), batch.column("lines").to_pylist(), strict=True):
            own = text.split("\n")
            rows += [(x["key"], compared_text(own[x["line"]])) for x in lines if x["line"] < len(own)]
        keys, texts = zip(*rows, strict=True) if rows else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(texts, pa.string())], names=["key", "compared"])

    texts = map_batches(_told_apart(docs).join(wanted, ["doc_id", "text_id"]), cut, "key long, compared string")

    def link(batches):
        for group in whole_groups(batches, ["meeting"]):
            links = similar_links(group["compared"].to_pylist(), group["print"].to_numpy().view(np.uint64), least_similarity)
            if links:
                keys, (a, b) = group["key"].to_numpy(), np.array(links).T
                yield pa.RecordBatch.from_arrays([pa.array(keys[a]), pa.array(keys[b])], names=["a", "b"])

    return (members.join(texts.dropDuplicates(["key"]), "key").repartition("meeting").sortWithinPartitions("meeting")
            .mapInArrow(link, "a long, b long"))


def repeated_lines(docs: DataFrame, min_words: int = 5, least_similarity: float = 0.8) -> DataFrame:
    """``doc_id, text_id, line`` of the lines to remove (numbered from 0 within their text)."""
    lines = saved(line_table(docs, min_words), "lines")
    distinct = saved(lines.groupBy("key").agg(
        F.min(F.struct("doc_id", "text_id", "line")).alias("first"), F.count("*").alias("n")), "distinct-lines")
    groups = connected_components(line_links(docs, distinct, min_words, least_similarity)).withColumnRenamed("node", "key")
    members = groups.join(distinct.select("key", "first"), "key")
    linked = (members.join(members.groupBy("component").agg(F.min("first").alias("stays")), "component")
              .select("key", "stays"))
    stays = (distinct.join(linked, "key", "left").where("n > 1 OR stays IS NOT NULL")
             .select("key", F.coalesce("stays", "first").alias("stays")))
    return lines.join(stays, "key").where(F.struct("doc_id", "text_id", "line") != F.col("stays")).select("doc_id", "text_id", "line")


def drop_repeated_lines(docs: DataFrame, min_words: int = 5, least_similarity: float = 0.8) -> DataFrame:
    """``docs`` without its repeated lines, and ``lines_removed`` for each row.

    Every row and every other column comes back, even if no line is left; a
    null text stays null. Lines of fewer than ``min_words`` words always stay.
    Rows that agree in ``doc_id`` and text count as one document; texts that only
    share the id are told apart. Rows without an id are left as they are. A column named ``lines_removed`` is replaced.
    """
    docs = docs.drop("lines_removed")
    gone = repeated_lines(docs, min_words, least_similarity).groupBy(
        F.col("doc_id").alias("gone_id"), "text_id").agg(F.collect_set("line").alias("lines_gone"))
    here = docs.alias("d").join(gone.alias("g"), (F.col("d.doc_id") == F.col("g.gone_id")) & (F.xxhash64("d.text") == F.col("g.text_id")), "left")
    joined = here.select("d.*", F.col("g.lines_gone").alias("lines_removed"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    at = docs.columns.index("text")

    def rebuild(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, gone = batch.column("text").to_pylist(), batch.column("lines_removed").to_pylist()
        for i, lines in enumerate(gone):
            if lines:
                lines = set(lines)
                texts[i] = "\n".join(x for k, x in enumerate(texts[i].split("\n")) if k not in lines)
        columns = batch.columns[:-1]
        columns[at] = pa.array(texts, pa.string())
        counts = pa.array([len(x or ()) for x in gone], pa.int64())
        return pa.RecordBatch.from_arrays([*columns, counts], names=batch.schema.names)

    return map_batches(joined, rebuild, f"{fields}, lines_removed long")
