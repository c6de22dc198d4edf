"""Toxicity of texts, read through disguises such as ``1d1ot``, ``i d i o t`` or ``idiooot``.

A disguised word is treated as a word sent through a noisy channel. Every
character of a suspicious span stands for the letters it may come from, repeated
characters and blanks between single letters may be dropped, and Viterbi search
finds the most probable reading under a character model of the corpus. The
restored text is then rated by how densely telling runs of four and five
characters stand in it, so that a chance hit in a long text counts for little.

The character model is counted over all documents. The classifier is fitted on a
bounded sample of the labelled ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartflow.llm.common import map_batches, saved, texts_of

#: Letters that a sign may stand for; a star can hide any letter.
DISGUISES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
             "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "*": "abcdefghijklmnopqrstuvwxyz"}
SIGN = r"0-9@$!|+*"
SUSPICIOUS = re.compile(
    rf"(?<![a-z{SIGN}])(?:(?:[a-z{SIGN}][ ._\-]){{3,}}[a-z{SIGN}](?![a-z{SIGN}])"  # single letters apart
    rf"|[a-z]*(?:[{SIGN}]+[a-z]+)+(?:[0-9@$|+]{{1,2}}(?![a-z{SIGN}]))?"  # signs before or between letters
    rf"|[a-z]{{2,}}[0-9@$|+]{{1,2}}(?![a-z{SIGN}])"  # or after them
    rf"|[a-z]*?([a-z])\1\1[a-z]*)")  # a letter three times or more
#: Log chances of the channel: a sign for a letter, a sign as it stands, a repeated or separating character dropped or kept.
SIGN_FOR_LETTER, SIGN_ITSELF, DROPPED, KEPT = -1.0, -7.0, -0.7, -0.7
REMEMBERED = 50_000

#: A byte's class: 1 to 26 for letters, 27 to 63 for bytes of other scripts, 0 for everything else.
CLASSES = np.zeros(256, np.uint8)
CLASSES[ord("a"):ord("z") + 1] = np.arange(1, 27)
CLASSES[128:] = 27 + np.arange(128) % 37
APART = b"     "
#: Runs are counted for this many bytes of text; more than ``MOST`` count no further.
STRETCH, MOST = 300, 3.0
BYTES_AT_ONCE = 1 << 21


def _classes(text: str) -> np.ndarray:
    return CLASSES[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)]


def character_model(docs: DataFrame) -> np.ndarray:
    """Log chances of a character class after two others, from all texts: an array of 64 x 64 x 64."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1 << 18, np.int64)
        for batch in batches:
            for _, joined in _together(t.lower() for t in texts_of(batch)):
                c = CLASSES[joined].astype(np.int32)
                totals += np.bincount(c[:-2] << 12 | c[1:-1] << 6 | c[2:], minlength=1 << 18)
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(totals[seen])], names=["code", "times"])

    rows = docs.select("text").mapInArrow(count, "code int, times long").groupBy("code").agg(F.sum("times").alias("times")).collect()
    counts = np.zeros(1 << 18)
    counts[[r["code"] for r in rows]] = [r["times"] for r in rows]  # at most 64 x 64 x 64 rows
    counts = counts.reshape(64, 64, 64)
    one = (counts.sum((0, 1)) + 1) / (counts.sum() + 64)
    two = (counts.sum(0) + 4 * one) / (counts.sum((0, 2))[:, None] + 4)
    return np.log((counts + 4 * two) / (counts.sum(2, keepdims=True) + 4)).astype(np.float32)


def _together(texts: Iterable[str]) -> Iterator[tuple[list[int], np.ndarray]]:
    """Texts as bytes, several at a time with blanks between; with where each text starts."""
    starts, parts, size = [], [], len(APART)
    for text in texts:
        data = text.encode("utf-8", "replace")
        starts.append(size)
        parts.append(data)
        size += len(data) + len(APART)
        if size > BYTES_AT_ONCE:
            yield starts, np.frombuffer(APART + APART.join(parts) + APART, np.uint8)
            starts, parts, size = [], [], len(APART)
    if parts:
        yield starts, np.frombuffer(APART + APART.join(parts) + APART, np.uint8)


@dataclass
class Restorer:
    """Finds the most probable reading of disguised words; ``remembered`` spares repeated work."""

    language: np.ndarray
    remembered: dict[str, str] = field(default_factory=dict)

    def restore(self, text: str) -> str:
        """The text in lower case, with disguised words read as what they stand for."""
        return SUSPICIOUS.sub(self._read, text.lower())

    def _read(self, match: re.Match) -> str:
        span = match.group()
        found = self.remembered.get(span)
        if found is None:
            found = self.decode(span) if any("a" <= c <= "z" for c in span) else span
            if len(self.remembered) >= REMEMBERED:
                self.remembered.clear()
            self.remembered[span] = found
        return found

    def _meanings(self, span: str) -> Iterator[list[tuple[str, float]]]:
        """For every character what it may stand for, with log chances."""
        before = ""
        for c in span:
            if c in DISGUISES:
                letters = DISGUISES[c]
                meanings = [(x, SIGN_FOR_LETTER - np.log(len(letters))) for x in letters] + [(" ", SIGN_ITSELF)]
            elif c in " ._-":
                meanings = [(" ", KEPT), ("", DROPPED)]
            else:
                meanings = [(c, 0.0)]
            if c == before:
                meanings = [(x, chance + KEPT) for x, chance in meanings] + [("", DROPPED)]
            before = c
            yield meanings

    def decode(self, span: str) -> str:
        """Viterbi search through the meanings of ``span``; the state is the last two letters."""
        best = {(0, 0): (0.0, "")}
        for meanings in [*self._meanings(span), [(" ", 0.0)]]:
            following: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (chance, text) in best.items():
                for letter, cost in meanings:
                    if letter:
                        c = ord(letter) - 96 if letter != " " else 0
                        state, found = (b, c), (chance + cost + float(self.language[a, b, c]), text + letter)
                    else:
                        state, found = (a, b), (chance + cost, text)
                    if state not in following or found > following[state]:
                        following[state] = found
            best = following
        return max(best.values())[1][:-1]


def _runs(joined: np.ndarray) -> list[np.ndarray]:
    """Codes of the five and of the four characters from every place on."""
    c = CLASSES[joined].astype(np.uint32)
    four = c[:-4] << 18 | c[1:-3] << 12 | c[2:-2] << 6 | c[3:-1]
    return [four << 6 | c[4:], four | 1 << 30]


@dataclass
class ToxicityModel:
    """``codes`` are the runs of characters that count, in order, with their ``weights``."""

    language: np.ndarray
    codes: np.ndarray
    weights: np.ndarray
    bias: float

    def densities(self, texts: Iterable[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Which of ``codes`` each restored text holds, as their distinct numbers, and how densely."""
        place = np.full(1 << 16, False)
        place[self.codes & 0xFFFF] = True  # most runs end here
        for starts, joined in _together(texts):
            where, which = [], []
            for runs in _runs(joined):
                hits = np.flatnonzero(place[runs & 0xFFFF])
                number = np.searchsorted(self.codes, runs[hits])
                right = self.codes[np.minimum(number, len(self.codes) - 1)] == runs[hits] if len(self.codes) else np.zeros(0, bool)
                where.append(np.searchsorted(starts, hits[right] + len(APART), side="right") - 1)
                which.append(number[right])
            pairs, times = np.unique(np.concatenate(where) * (len(self.codes) + 1) + np.concatenate(which), return_counts=True)
            texts_at, numbers = np.divmod(pairs, len(self.codes) + 1)
            sizes = np.maximum(np.diff([*starts, len(joined)]), STRETCH)
            dense = np.minimum(times * STRETCH / sizes[texts_at], MOST)
            cuts = np.searchsorted(texts_at, np.arange(1, len(starts)))
            yield from zip(np.split(numbers, cuts), np.split(dense, cuts), strict=True)

    def chances(self, texts: Iterable[str]) -> list[float]:
        """The chance of each text (as it stands) to be toxic."""
        restorer = Restorer(self.language)
        sums = (self.bias + (self.weights[found] * dense).sum() for found, dense in self.densities(restorer.restore(t) for t in texts))
        return [float(1 / (1 + np.exp(-np.clip(s, -50, 50)))) for s in sums]


def fit(texts: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray, n_codes: int, penalty: float = 3e-5,
        steps: int = 1000) -> tuple[np.ndarray, float]:
    """Logistic regression with an L2 penalty, by accelerated gradient steps: the weights and the constant."""
    x = np.zeros((len(texts), n_codes + 1), np.float32)
    x[:, -1] = 1
    for row, (found, dense) in zip(x, texts, strict=True):
        row[found] = dense
    direction = np.ones(n_codes + 1, np.float32)
    for _ in range(20):
        direction = x.T @ (x @ direction)
        size = np.linalg.norm(direction)
        direction /= size
    pace = 1 / (size / 4 / len(x) + penalty)
    weights = ahead = np.zeros(n_codes + 1, np.float32)
    for step in range(steps):
        slope = x.T @ (1 / (1 + np.exp(-np.clip(x @ ahead, -50, 50))) - toxic) / len(x)
        slope[:-1] += penalty * ahead[:-1]
        after = ahead - pace * slope
        weights, ahead = after, after + step / (step + 3) * (after - weights)
    return weights[:-1].astype(np.float64), float(weights[-1])


def train(docs: DataFrame, labels: DataFrame, sample_texts: int = 5000, n_codes: int = 1000, least_texts: int = 3,
          lean: float = 1.0) -> ToxicityModel:
    """Fit on the documents of ``labels`` (``doc_id, toxic``), at most about ``sample_texts`` of each kind.

    The sample follows from a hash of the id. Labels with a null are left out; of
    repeated ids a toxic label counts. The ``n_codes`` runs of characters that tell
    toxic from other texts best, and are in ``least_texts`` of them, get a weight.
    ``lean`` is added to the constant: doubtful texts rather count as toxic.
    Without both kinds of labels every text gets the same chance.
    """
    language = character_model(docs)
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max((F.col("toxic") != 0).cast("int")).alias("toxic"))
    totals = {r["toxic"]: r["n"] for r in known.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_clean, n_toxic = totals.get(0, 0), totals.get(1, 0)
    constant = float(np.log((n_toxic + 0.5) / (n_clean + 0.5)))
    if not n_clean or not n_toxic:
        return ToxicityModel(language, np.zeros(0, np.int64), np.zeros(0), constant)
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    share = {kind: min(1_000_000, 1_000_000 * sample_texts // n) for kind, n in totals.items()}
    sample = known.where(bucket < F.when(F.col("toxic") == 1, share[1]).otherwise(share[0]))

    def restored(batch: pa.RecordBatch) -> pa.RecordBatch:
        restorer = Restorer(language)
        return pa.RecordBatch.from_arrays([pa.array([restorer.restore(t) for t in texts_of(batch)]), batch.column("toxic")], names=["text", "toxic"])

    joined = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # bounded by sample_texts
    texts = saved(map_batches(joined, restored, "text string, toxic int"), "restored")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = np.array(batch.column("toxic").to_pylist())
            found = [np.unique(np.concatenate(_runs(joined))) for t in texts_of(batch) for _, joined in _together([t])]
            for kind in (0, 1):
                codes, times = np.unique(np.concatenate([np.zeros(0, np.uint32), *(f for f, k in zip(found, kinds) if k == kind)]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(codes, pa.int64()), pa.array(times * kind, pa.int64()), pa.array(times * (1 - kind), pa.int64())],
                                                 names=["code", "toxic", "clean"])

    sizes = {r["toxic"]: r["n"] for r in texts.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    in_toxic, in_clean = ((F.col(c) + 0.5) / (sizes.get(k, 0) + 1) for c, k in (("toxic", 1), ("clean", 0)))
    # How far apart two shares are, measured so that shares near 0 and 1 count like those between.
    apart = F.abs(F.asin(F.sqrt(in_toxic)) - F.asin(F.sqrt(in_clean)))
    best = (texts.mapInArrow(count, "code long, toxic long, clean long").groupBy("code").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
            .where(F.col("toxic") + F.col("clean") >= least_texts).orderBy(F.desc(apart), "code").limit(n_codes))
    codes = np.array(sorted(r["code"] for r in best.collect()), dtype=np.int64)
    model = ToxicityModel(language, codes, np.zeros(len(codes)), 0.0)

    def listed(batch: pa.RecordBatch) -> pa.RecordBatch:
        found, dense = zip(*((f.astype("<u2").tobytes(), d.astype("<f4").tobytes()) for f, d in model.densities(texts_of(batch))), strict=True)
        return pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array(dense, pa.binary()), batch.column("toxic")],
                                          names=["found", "dense", "toxic"])

    rows = sorted(map_batches(texts, listed, "found binary, dense binary, toxic int").collect())
    toxic = np.array([r["toxic"] for r in rows], dtype=np.float32)
    weights, bias = fit([(np.frombuffer(r["found"], "<u2"), np.frombuffer(r["dense"], "<f4")) for r in rows], toxic, len(codes))
    # The sample holds more toxic texts than the labels do; the constant makes up for it.
    drawn = np.log((sizes.get(1, 0) + 0.5) / (sizes.get(0, 0) + 0.5))
    return ToxicityModel(language, codes, weights, bias + constant - drawn + lean)


def score(docs: DataFrame, model: ToxicityModel, least_chance: float = 0.7) -> DataFrame:
    """``docs`` with ``score``, the chance that a text is toxic, and ``predicted``: 1 from ``least_chance`` on.

    Every row comes back, repeated ones too, its other columns unchanged; a null
    text is scored as an empty one. Columns of ``docs`` with these names are replaced.
    """
    docs = docs.drop("score", "predicted")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)

    def rated(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.chances(texts_of(batch)), pa.float64())], names=[*batch.schema.names, "score"])

    return map_batches(docs, rated, f"{fields}, score double").withColumn("predicted", (F.col("score") >= least_chance).cast("int"))
