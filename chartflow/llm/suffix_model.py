"""Score texts with a probabilistic suffix tree over words.

The symbols are all words and the end of a text. A context of one or two
preceding symbols is a node of the tree if its next-symbol distribution differs
enough from its parent's: predicting each occurrence from all others must gain
``least_gain`` nats in total. Distributions are smoothed with the parent's, down
to the frequencies of single words, and a word is scored by the longest context
that is a node.

Texts are worked on in blocks. A block asks for the counts of its rarer words, and
of what follows very common words, from the tasks that add them up over all
blocks. Then occurrences are dealt out by their context, so each task grows the
branches of its own contexts and scores what follows them; a text's score is the
sum of what the tasks return. What follows one very common word is never gathered
in one task: it is dealt out by the word before as well, with its counts along.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartflow.llm.byte_words import SLICE_BYTES, hash_words, mixed, text_bytes
from chartflow.llm.common import saved, whole_groups

#: The most frequent words are numbered from 0 on, all others from ``NUMBERS`` on; ``ONCE`` stands for words that teach nothing.
FREQUENT_WORDS = 65_534
ONCE, END = 65_534, 65_535
NUMBERS = 1 << 16
END_KEY = np.uint64(0x5EED0FE7D0F7E87)
#: What follows words with a larger share of all tokens is counted across tasks.
COMMON_SHARE = 0.001
#: Occurrences for one task's branches, and bytes of text that make a block.
BRANCH_TOKENS, BLOCK_BYTES = 2_000_000, 8 << 20
#: Occurrences whose contexts are worked on at once within a task.
CONTEXT_TOKENS = 200_000
#: Texts whose gains a task adds up before it returns them.
HELD_TEXTS = 16 << 20

#: Rows on their way to a part or to a block; a block's own row has a negative ``part``, a part's own row ``block`` -1.
PARCEL = "part long, block long, data binary"
RESULT = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_INSIDE = np.ones(256, bool)
_INSIDE[[0x20, *range(0x09, 0x0E)]] = False


def token_keys(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every token of the texts, each text's end included, and the text it belongs to."""
    n_texts, begin, end = len(offsets) - 1, int(offsets[0]), int(offsets[-1])
    places, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    starts = np.unique(offsets[:-1][np.diff(offsets) > 0])
    at = begin
    while at < end:  # cut between words, so that memory follows the slice and not the text
        cut = min(at + SLICE_BYTES, end)
        while cut < end and _INSIDE[data[cut]]:
            gap = np.flatnonzero(~_INSIDE[data[cut:cut + SLICE_BYTES]])
            cut = cut + int(gap[0]) if len(gap) else min(cut + SLICE_BYTES, end)
        part = data[at:cut]
        own = starts[np.searchsorted(starts, at):np.searchsorted(starts, cut)] - at
        first, found = hash_words(_LOWER[part], _INSIDE[part], own)
        places.append(first + at)
        keys.append(found)
        at = cut
    places, keys = np.concatenate(places), np.concatenate(keys)
    text = np.searchsorted(offsets, places, side="right") - 1
    ends = np.searchsorted(text, np.arange(n_texts), side="right")
    return np.insert(keys, ends, END_KEY), np.insert(text, ends, np.arange(n_texts))


def is_held_out(doc_id: int | None) -> bool:
    """One document in five, by its id; rows without an id are never learnt from."""
    return doc_id is None or zlib.crc32(str(doc_id).encode()) % 5 == 1


def _blocks(batches):
    """Parts of the batches with about ``BLOCK_BYTES`` of text, with their texts' bytes."""
    for batch in batches:
        data, offsets = text_bytes(batch)
        at = 0
        while at < batch.num_rows:
            until = max(at + 1, int(np.searchsorted(offsets, offsets[at] + BLOCK_BYTES, side="right")) - 1)
            ids = batch.column("doc_id").slice(at, until - at).to_pylist()
            yield ids, *token_keys(data, offsets[at:until + 1])
            at = until


@dataclass
class WordFrequencies:
    """Totals of the training tokens, and the most frequent words: sorted keys, their numbers, and counts by number."""

    tokens: int
    distinct: int
    ends: int
    keys: np.ndarray
    places: np.ndarray
    counts: np.ndarray

    @property
    def scale(self) -> float:
        return self.tokens + 0.5 * (self.distinct + 1)

    def numbers(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A number for each token, and the sorted keys of the words that are numbered from ``NUMBERS`` on."""
        at = np.minimum(np.searchsorted(self.keys, keys), max(0, len(self.keys) - 1))
        found = self.keys[at] == keys if len(self.keys) else np.zeros(len(keys), bool)
        number = np.where(keys == END_KEY, END, self.places[at] if len(self.keys) else at)
        rarer = ~found & (keys != END_KEY)
        own, number[rarer] = np.unique(keys[rarer], return_inverse=True)
        number[rarer] += NUMBERS
        return number, own

    def by_number(self) -> np.ndarray:
        out = np.zeros(NUMBERS, np.int64)
        out[:len(self.counts)], out[END] = self.counts, self.ends
        return out

    def chance(self, n: np.ndarray) -> np.ndarray:
        """The chance, without any context, of a word seen ``n`` times."""
        return (n + 0.5) / self.scale


def count_words(docs: DataFrame) -> DataFrame:
    """``key, n`` of every distinct token in the training documents."""
    def run(batches):
        for ids, keys, text in _blocks(batches):
            learnt = ~np.array([is_held_out(i) for i in ids])
            found, n = np.unique(keys[learnt[text]], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n.astype(np.int64))], names=["key", "n"])

    partial = docs.select("doc_id", "text").mapInArrow(run, "key long, n long")
    return saved(partial.groupBy("key").agg(F.sum("n").alias("n")), "word-counts")


def left_out_gain(n_pair: np.ndarray, n: np.ndarray, successors: np.ndarray, given: np.ndarray) -> np.ndarray:
    """Nats that a context gains for one of ``n_pair`` equal occurrences when it is predicted from all others."""
    others = successors - (n_pair == 1)
    alone = (n_pair - 1 + others * given) / np.maximum(n - 1 + others, 1)
    return np.log(np.maximum(alone, 1e-300) / given)


def grow_and_score(w1: np.ndarray, w2: np.ndarray, symbol: np.ndarray, learnt: np.ndarray, chances: np.ndarray,
                   least_gain: float, after_word: np.ndarray | None = None) -> np.ndarray:
    """log10 of each occurrence's chance after its context over its chance without one.

    All occurrences of the contexts at hand must be given; ``learnt`` marks those
    in training documents. Where ``after_word`` is a number, it is the chance after
    the last word alone, and only the contexts of two words must be whole.
    """
    given = chances[symbol]
    for order in (1, 2):
        context = w1.astype(np.int64) if order == 1 else w1.astype(np.int64) << 32 | w2
        _, context = np.unique(context, return_inverse=True)
        pairs, pair = np.unique(context << 32 | symbol, return_inverse=True)
        n = np.bincount(context, learnt)[context]
        of_pair = np.bincount(pair, learnt)
        successors = np.bincount(pairs >> 32, of_pair > 0)[context]
        n_pair = of_pair[pair]
        gain = np.where(learnt, left_out_gain(n_pair, n, successors, given), 0.0)
        node = (np.bincount(context, gain)[context] > least_gain) & (n > 1)
        given = np.where(node, (n_pair + successors * given) / np.maximum(n + successors, 1), given)
        if order == 1 and after_word is not None:
            given = np.where(np.isnan(after_word), given, after_word)
    return np.log10(given / chances[symbol])


def context_gains(w1: np.ndarray, w2: np.ndarray, symbol: np.ndarray, learnt: np.ndarray, chances: np.ndarray,
                  least_gain: float, after_word: np.ndarray | None = None, at_once: int = CONTEXT_TOKENS) -> np.ndarray:
    """``grow_and_score`` over whole contexts, about ``at_once`` occurrences at a time.

    A context's gain needs its own occurrences only, so the working memory follows the
    slice, or the largest single context, and not all that was given.
    """
    after_word = np.full(len(w1), np.nan) if after_word is None else after_word
    context = w1.astype(np.int64) << 32 | np.where(np.isnan(after_word), 0, w2).astype(np.int64)
    order = np.argsort(context, kind="stable")
    context, gains, start = context[order], np.zeros(len(order)), 0
    while start < len(order):
        last = context[min(start + at_once, len(order)) - 1]
        end = int(np.searchsorted(context, last, side="right"))
        own = order[start:end]
        gains[own] = grow_and_score(w1[own], w2[own], symbol[own], learnt[own], chances, least_gain, after_word[own])
        start = end
    return gains


def _frequencies(counts: DataFrame) -> WordFrequencies:
    """The totals and the bounded table of frequent words that every task needs."""
    is_end = F.col("key") == int(END_KEY)
    totals = counts.agg(F.sum("n").alias("tokens"), F.count("*").alias("distinct"),
                        F.sum(F.when(is_end, F.col("n"))).alias("ends")).first()
    top = counts.where(~is_end).orderBy(F.desc("n"), "key").limit(FREQUENT_WORDS).collect()
    keys = np.array([r["key"] for r in top], dtype=np.int64).view(np.uint64)
    places = np.argsort(keys)
    return WordFrequencies(totals["tokens"] or 0, totals["distinct"], totals["ends"] or 0, keys[places], places,
                           np.array([r["n"] for r in top], dtype=np.int64))


def pack(*arrays: np.ndarray) -> bytes:
    """Arrays as compressed bytes, those of equal weight side by side."""
    sizes = np.array([len(x) for x in arrays], np.int64).tobytes()
    planes = [np.ascontiguousarray(x).view(np.uint8).reshape(len(x), x.itemsize).T.tobytes() for x in arrays]
    return zstandard.ZstdCompressor(level=1).compress(sizes + b"".join(planes))


def unpack(data: bytes, types: str) -> list[np.ndarray]:
    """The arrays of ``pack``, whose NumPy type codes are given, separated by spaces."""
    kinds, out = [np.dtype(t) for t in types.split()], []
    whole, at = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8), 8 * len(kinds)
    for kind, size in zip(kinds, whole[:at].view(np.int64).tolist(), strict=True):
        planes = whole[at:at + size * kind.itemsize].reshape(kind.itemsize, size)
        out.append(planes.T.reshape(-1).view(kind))
        at += size * kind.itemsize
    return out


def _parcels(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    part, block, data = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(part, pa.int64()), pa.array(block, pa.int64()), pa.array(data, pa.binary())],
                                      names=["part", "block", "data"])


@dataclass
class Block:
    """The tokens of some texts by number; ``cuts`` tells which of the rarer words each part counts."""

    number: np.ndarray
    cuts: np.ndarray
    sizes: np.ndarray
    ids: np.ndarray
    has_id: np.ndarray

    TYPES = "i4 i8 i4 i8 ?"

    def __post_init__(self) -> None:
        self.text = np.repeat(np.arange(len(self.sizes), dtype=np.int32), self.sizes)
        self.held_out = np.array([is_held_out(i if known else None) for i, known in zip(self.ids.tolist(), self.has_id, strict=True)], bool)
        self.learnt = ~self.held_out[self.text]
        self.w1 = np.append(np.int32(END), self.number[:-1])
        self.w2 = np.append(np.int32(END), self.w1[:-1])

    def packed(self) -> bytes:
        return pack(self.number, self.cuts, self.sizes, self.ids, self.has_id)

    def pairs(self, common: np.ndarray) -> tuple[np.ndarray, ...]:
        """The distinct pairs of a common word and the next, by the part that counts them, and where the parts begin.

        Also the tokens that follow a common word, and each one's pair.
        """
        after = np.flatnonzero(common[np.minimum(self.w1, ONCE + (self.w1 == END))])
        pairs, pair = np.unique(self.w1[after].astype(np.int64) << 32 | self.number[after], return_inverse=True)
        n_parts = len(self.cuts) - 1
        part = np.append(np.arange(NUMBERS) % n_parts, np.repeat(np.arange(n_parts), np.diff(self.cuts)))[pairs & 0xFFFFFFFF]
        order = np.argsort(part, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        return pairs[order], np.searchsorted(part[order], np.arange(n_parts + 1)), after, place[pair]


def _ask(block: int, of: Block, keys: np.ndarray, common: np.ndarray) -> list[tuple[int, int, bytes]]:
    """The block's own row, and its own counts of rarer words and of pairs, one row for each part that adds them up."""
    pairs, pair_cuts, after, pair = of.pairs(common)
    rare = of.number >= NUMBERS
    everywhere = np.bincount(of.number[rare] - NUMBERS, minlength=len(keys))
    learnt = np.bincount(of.number[rare] - NUMBERS, of.learnt[rare], len(keys))
    n_pair, symbol = np.bincount(pair, of.learnt[after], len(pairs)), pairs & 0xFFFFFFFF
    rows = [(-1, block, of.packed())]
    for p, first in enumerate(of.cuts[:-1].tolist()):
        k, q = slice(first, of.cuts[p + 1]), slice(*pair_cuts[p:p + 2])
        if k.start < k.stop or q.start < q.stop:
            own = np.where(symbol[q] >= NUMBERS, symbol[q] - first, symbol[q])  # counted from the row's first key
            rows.append((p, block, pack(keys[k], learnt[k].astype(np.uint32), everywhere[k].astype(np.uint32),
                                        (pairs[q] >> 32).astype(np.uint16), own.astype(np.uint32), n_pair[q].astype(np.uint32))))
    return rows


def _answer(batches, known: np.ndarray, n_parts: int):
    """Add up what all blocks have counted, and number the part's words; each block gets both in the order of its questions.

    The part's own row has, for every pair of a common word and the next, the first
    one, the count of the pair and that of the second.
    """
    for group in whole_groups(batches, ["part"]):
        part, asked = group["part"][0].as_py(), [unpack(x, "u8 u4 u4 u2 u4 u4") for x in group["data"].to_pylist()]
        keys, key = np.unique(np.concatenate([a[0] for a in asked]), return_inverse=True)
        learnt, everywhere = (np.bincount(key, np.concatenate([a[i] for a in asked]), len(keys)).astype(np.int64) for i in (1, 2))
        # A word with one occurrence in all, or with none to learn from, needs no number.
        numbered = (everywhere > 1) & (learnt > 0)
        number = np.full(len(keys), ONCE)
        order = np.lexsort((-everywhere, ~numbered))[:numbered.sum()]
        number[order] = np.arange(len(order)) * n_parts + part + NUMBERS
        starts, symbols = np.cumsum([0] + [len(a[0]) for a in asked]), []
        for a, start in zip(asked, starts, strict=False):
            symbol = a[4].astype(np.int64)
            rare = symbol >= NUMBERS
            symbol[rare] = key[symbol[rare] - NUMBERS + start] + NUMBERS
            symbols.append(symbol)
        pairs, pair = np.unique(np.concatenate([a[3] for a in asked]).astype(np.int64) << 32 | np.concatenate(symbols), return_inverse=True)
        n_pair = np.bincount(pair, np.concatenate([a[5] for a in asked]), len(pairs)).astype(np.int64)
        rows, at = [], 0
        for block, a, start in zip(group["block"].to_pylist(), asked, starts, strict=False):
            own = key[start:start + len(a[0])]
            rows.append((part, block, pack(learnt[own].astype(np.uint32), number[own].astype(np.uint32),
                                           n_pair[pair[at:at + len(a[3])]].astype(np.uint32))))
            at += len(a[3])
        seen = n_pair > 0
        counts = np.append(known, learnt)[pairs[seen] & 0xFFFFFFFF]
        rows.append((part, -1, pack((pairs[seen] >> 32).astype(np.uint16), n_pair[seen].astype(np.uint32), counts.astype(np.uint32))))
        yield _parcels(rows)


@dataclass
class CommonWords:
    """For each common word, by number: its count, how many words follow it, and whether it is a node of the tree."""

    n: np.ndarray
    successors: np.ndarray
    node: np.ndarray

    def chance_after(self, w1: np.ndarray, n_pair: np.ndarray, given: np.ndarray) -> np.ndarray:
        n, successors = self.n[w1], self.successors[w1]
        return np.where(self.node[w1], (n_pair + successors * given) / np.maximum(n + successors, 1), given)


def _common_words(answers: DataFrame, words: WordFrequencies, known: np.ndarray, least_gain: float) -> CommonWords:
    """Test the contexts of one common word; there are fewer than ``1 / COMMON_SHARE`` of them."""
    def total(value) -> np.ndarray:
        def run(batches):
            for batch in batches:
                for data in batch.column("data").to_pylist():
                    w1, n_pair, n = (x.astype(np.int64) for x in unpack(data, "u2 u4 u4"))
                    found, at = np.unique(w1, return_inverse=True)
                    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.bincount(at, value(w1, n_pair, n), len(found)))], names=["w1", "x"])

        out = np.zeros(NUMBERS)
        for r in answers.where("block = -1").select("data").mapInArrow(run, "w1 long, x double").groupBy("w1").agg(F.sum("x").alias("x")).collect():
            out[r["w1"]] = r["x"]
        return out

    successors = total(lambda w1, n_pair, n: np.ones(len(w1)))
    gain = total(lambda w1, n_pair, n: n_pair * left_out_gain(n_pair, known[w1], successors[w1], words.chance(n)))
    return CommonWords(known, successors, (gain > least_gain) & (known > 1))


def _deal(block: int, of: Block, answers: list[bytes], words: WordFrequencies, known: np.ndarray, common: np.ndarray,
          after_common: CommonWords) -> list[tuple[int, int, bytes]]:
    """One row with what the block's texts score by themselves, and one for each part its contexts belong to."""
    pairs, _, after, pair = of.pairs(common)
    told, size, n_parts = [unpack(x, "u4 u4 u4") for x in answers], len(of.sizes), len(of.cuts) - 1
    count = np.concatenate([known, *(t[0] for t in told)])
    name = np.concatenate([np.arange(NUMBERS, dtype=np.uint32), *(t[1] for t in told)])
    n_pair = np.zeros(len(of.number), np.uint32)
    n_pair[after] = np.concatenate([np.zeros(0, np.uint32), *(t[2] for t in told)])[pair]
    n = count[of.number]
    chance = words.chance(n)

    # A context seen fewer than twice is no node, so nothing more can be told about what follows it.
    is_common = np.zeros(len(of.number), bool)
    is_common[after] = True
    gain = np.zeros(len(of.number))
    gain[after] = np.log10(after_common.chance_after(of.w1[after], n_pair[after], chance[after]) / chance[after])
    longer = (count[of.w2] > 1) & (of.w1 != END)  # nothing stands before the start of a text
    sent = np.flatnonzero(np.where(is_common, longer, count[of.w1] > 1))
    gain[sent] = 0
    own = pack(of.ids, of.has_id, of.held_out, of.sizes.astype(np.int64), np.bincount(of.text, n > 0, size).astype(np.int64),
               np.bincount(of.text, np.log10(chance), size), np.bincount(of.text, gain, size))

    w1, w2 = name[of.w1[sent]], np.where(longer[sent], name[of.w2[sent]], np.uint32(ONCE))
    before = np.where(is_common[sent], mixed(w2 + np.uint64(1)), np.uint64(0))
    part = (mixed(w1 + before) % np.uint64(n_parts)).astype(np.int64)
    order = np.lexsort((w1, part))
    w1, w2, sent, cuts = w1[order], w2[order], sent[order], np.searchsorted(part[order], np.arange(n_parts + 1))
    symbol, text = name[of.number[sent]], of.text[sent].astype(np.uint32) << 1 | of.learnt[sent]
    rows = [(-1 - (block ^ block >> 32) % n_parts, block, own)]
    for p in np.flatnonzero(np.diff(cuts)).tolist():
        at = slice(cuts[p], cuts[p + 1])
        rows.append((p, block, pack(w1[at], w2[at], symbol[at], np.diff(text[at], prepend=np.uint32(0)),
                                    n[sent[at]][symbol[at] >= NUMBERS].astype(np.uint32), n_pair[sent[at]][is_common[sent[at]]])))
    return rows


def _part_gains(rows: list[bytes], words: WordFrequencies, known: np.ndarray, common: np.ndarray, after_common: CommonWords,
                least_gain: float) -> list[tuple[np.ndarray, np.ndarray]]:
    """Grow the branches of one part; returns the texts and the gains of each row's occurrences."""
    *columns, texts, counts, n_pair = zip(*(unpack(x, "u4 u4 u4 u4 u4 u4") for x in rows), strict=True)
    texts = [np.cumsum(x, dtype=np.uint32) for x in texts]
    learnt = (np.concatenate(texts) & 1).astype(bool)
    numbers = np.concatenate([x for column in columns for x in column]).astype(np.int64)
    rare = numbers >= NUMBERS
    found, numbers[rare] = np.unique(numbers[rare], return_inverse=True)
    numbers[rare] += NUMBERS
    w1, w2, symbol = np.split(numbers, 3)
    rare, once = symbol >= NUMBERS, symbol == ONCE
    chances = np.concatenate([words.chance(known), np.zeros(len(found)), words.chance(learnt[once].astype(np.int64))])
    chances[symbol[rare]] = words.chance(np.concatenate(counts))
    for x in (w2, symbol):  # they differ from each other
        x[x == ONCE] = NUMBERS + len(found) + np.arange(np.count_nonzero(x == ONCE))
    is_common, after_word = common[np.minimum(w1, ONCE + (w1 == END))], np.full(len(w1), np.nan)
    after_word[is_common] = after_common.chance_after(w1[is_common], np.concatenate(n_pair), chances[symbol[is_common]])
    gains = context_gains(w1, w2, symbol, learnt, chances, least_gain, after_word)
    return list(zip([t >> 1 for t in texts], np.split(gains, np.cumsum([len(t) for t in texts])[:-1]), strict=True))


def _branches(batches, gains_of):
    """Each text's gain from the parts of a task, added up over them; the blocks' own rows pass."""
    held: dict[int, np.ndarray] = {}

    def summed():
        for block, gain in held.items():
            yield _parcels([(0, block, pack(gain))])
        held.clear()

    for group in whole_groups(batches, ["part"]):
        if group["part"][0].as_py() < 0:
            yield from group.to_batches()
            continue
        for block, (text, gain) in zip(group["block"].to_pylist(), gains_of(group["data"].to_pylist()), strict=True):
            total = np.bincount(text, gain)
            before = held.get(block, total[:0])
            longer, shorter = (total, before) if len(total) > len(before) else (before, total)
            longer[:len(shorter)] += shorter
            held[block] = longer
        if sum(map(len, held.values())) > HELD_TEXTS:
            yield from summed()
    yield from summed()


def _scores(batches, train_tokens: int):
    """The rows of each block's texts, from its own row, which comes first, and the gains."""
    for group in whole_groups(batches, ["block"]):
        own, *others = group["data"].to_pylist()
        ids, has_id, held_out, n_tokens, n_known, base, gain = unpack(own, "i8 ? ? i8 i8 f8 f8")
        gain = gain.copy()
        for data in others:
            more = unpack(data, "f8")[0]
            gain[:len(more)] += more
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, mask=~has_id), pa.array(held_out), pa.array(n_tokens), pa.array(n_known),
             pa.array(np.full(len(ids), train_tokens)), pa.array(base), pa.array(base + gain)],
            names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])


def score_texts(docs: DataFrame, least_gain: float = 3.0) -> DataFrame:
    """Score every row of ``docs`` (``doc_id, text``); a null text has only its end.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``: tokens include the end; known ones occur in the training documents;
    ``base_score`` is the log10 probability by word frequency alone, ``score``
    that of the suffix tree.
    """
    words = _frequencies(count_words(docs))
    known = words.by_number()
    common = known > COMMON_SHARE * words.tokens
    n_parts = max(1, -(-words.tokens * 5 // (4 * BRANCH_TOKENS)))

    def ask(batches):
        for at, (ids, keys, text) in enumerate(_blocks(batches)):
            number, own = words.numbers(keys)
            cuts = np.searchsorted((own >> np.uint64(32)) * np.uint64(n_parts) >> np.uint64(32), np.arange(n_parts + 1, dtype=np.uint64))
            of = Block(number.astype(np.int32), cuts, np.bincount(text, minlength=len(ids)).astype(np.int32),
                       np.array([i or 0 for i in ids], np.int64), np.array([i is not None for i in ids], bool))
            yield _parcels(_ask(TaskContext.get().partitionId() << 32 | at, of, own, common))

    asked = saved(docs.select("doc_id", "text").mapInArrow(ask, PARCEL), "token-blocks")
    answers = saved(asked.where("part >= 0").repartition("part").sortWithinPartitions("part", "block")
                    .mapInArrow(lambda batches: _answer(batches, known, n_parts), PARCEL), "token-counts")
    after_common = _common_words(answers, words, known, least_gain)

    def deal(batches):
        for group in whole_groups(batches, ["block"]):
            own, *told = group["data"].to_pylist()
            yield _parcels(_deal(group["block"][0].as_py(), Block(*unpack(own, Block.TYPES)), told, words, known, common, after_common))

    def gains_of(rows: list[bytes]):
        return _part_gains(rows, words, known, common, after_common, least_gain)

    by_block = asked.where("part = -1").unionByName(answers.where("block >= 0")).repartition("block").sortWithinPartitions("block", "part")
    by_part = by_block.mapInArrow(deal, PARCEL).repartition("part").sortWithinPartitions("part", "block")
    gained = by_part.mapInArrow(lambda batches: _branches(batches, gains_of), PARCEL)
    return (gained.repartition("block").sortWithinPartitions("block", "part")
            .mapInArrow(lambda batches: _scores(batches, words.tokens), RESULT))
