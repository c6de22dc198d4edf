"""Byte-pair encoding as a streaming transducer, and decoding as a state machine.

Merging a word's symbols pair by pair seems to need the whole word, since a
merge far to the right may decide which pair wins here. But its influence only
travels left through merges of ever higher rank, so the merge list itself
bounds how far. A token that ends further than this bound from the last symbol
read can't change any more: it is emitted and forgotten, and memory stays
constant however long the word is.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import re
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from chartflow.llm.common import map_batches, once_per_stage, texts_of

#: Unicode white space is Python's \s without the four separators \x1c to \x1f.
SPACED = re.compile(r"[\S\x1c-\x1f]+")
#: Characters of a text, and symbols of a word, handled at once.
SLICE_CHARS, BLOCK_SYMBOLS = 1 << 20, 1024
#: Encodings remembered by one Python worker, and the longest chunk worth remembering.
MEMORY_CHUNKS, MEMORY_CHARS = 500_000, 48


def byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if it prints in Latin-1, else the next one from U+0100."""
    prints = [33 <= b <= 126 or 161 <= b <= 172 or b >= 174 for b in range(256)]
    return [chr(b) if prints[b] else chr(256 + prints[:b].count(False)) for b in range(256)]


class Bpe:
    """The merges, alphabet and splitting rule of a byte-level tokenizer file with word ends."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        vocabulary, self.end = model["vocab"], model.get("end_of_word_suffix") or ""
        letters = byte_letters()
        self.inner = [vocabulary[x] for x in letters]
        self.last = [vocabulary[x + self.end] for x in letters]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        self.word = regex.compile(_split_pattern(spec["pre_tokenizer"]))
        self.tokens = {i: t for t, i in (vocabulary | self.special).items()}
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            self.merges[vocabulary[a], vocabulary[b]] = (rank, vocabulary[a + b])
        self.lookahead = self._lookahead()
        self.known: dict[str, bytes] = {}

    def _lookahead(self) -> int:
        """Symbols beyond a token's end that can still matter.

        Let two words agree up to a point. A merge ``(x, y)`` whose ``y`` starts
        where they begin to differ moves the difference left by ``x``. It can
        only follow moves by merges of lower rank that ended where ``y`` starts,
        thus whose left part begins ``y``. The longest such chain is the bound.
        """
        length = dict.fromkeys([*self.inner, *self.last], 1)
        born: dict[int, int] = {}
        left_part: dict[int, int] = {}
        furthest: dict[int, int] = {}
        for (x, y), (rank, merged) in self.merges.items():
            if max(born.get(x, -1), born.get(y, -1)) >= rank or merged in born:
                raise ValueError("merges must build each token once, from tokens built before")
            born[merged], left_part[merged], length[merged] = rank, x, length[x] + length[y]
            reach, begins = 0, y
            while begins is not None:
                reach, begins = max(reach, furthest.get(begins, 0)), left_part.get(begins)
            furthest[x] = max(furthest.get(x, 0), length[x] + reach)
        self.length = length
        return max(furthest.values(), default=0)

    def merge(self, symbols: list[int]) -> list[int]:
        """Apply the merges by rank, equal ones from left to right; changes and returns ``symbols``."""
        merges, never = self.merges, (1 << 31, -1)
        found = [merges.get(pair, never) for pair in zip(symbols, symbols[1:], strict=False)]
        while found and (best := min(found)) is not never:
            i = found.index(best)
            symbols[i:i + 2] = [best[1]]
            del found[i]
            if i:
                found[i - 1] = merges.get((symbols[i - 1], symbols[i]), never)
            if i < len(found):
                found[i] = merges.get((symbols[i], symbols[i + 1]), never)
        return symbols

    def transduce(self, word: Iterable[bytes]) -> Iterator[int]:
        """The ids of one word that arrives in pieces, each emitted once it is stable."""
        held = b""
        for piece in word:
            held += piece
            while len(held) > BLOCK_SYMBOLS + self.lookahead + 1:
                part = held[:BLOCK_SYMBOLS + self.lookahead]  # never the word's last byte
                at = 0
                for token in self.merge([self.inner[b] for b in part]):
                    if at + self.length[token] > len(part) - self.lookahead:
                        break
                    at += self.length[token]
                    yield token
                held = held[at:]
        if held:
            yield from self.merge([*(self.inner[b] for b in held[:-1]), self.last[held[-1]]])

    def _chunk(self, chunk: str) -> bytes:
        """The ids of a chunk without white space."""
        ids: list[int] = []
        for word in self.word.finditer(chunk):
            letters = word.group()
            pieces = (letters[i:i + BLOCK_SYMBOLS].encode() for i in range(0, len(letters), BLOCK_SYMBOLS))
            ids.extend(self.transduce(pieces))
        return np.array(ids, dtype="<u4").tobytes()

    def encode(self, text: str) -> Iterator[bytes]:
        """The ids of a text as little-endian 32-bit integers, slice by slice."""
        known, at = self.known, 0
        for special in [*self.special_pattern.finditer(text), None]:
            for part in slices(text, at, special.start() if special else len(text)):
                chunks = SPACED.findall(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
                for chunk in set(chunks).difference(known):
                    if len(chunk) <= MEMORY_CHARS:
                        known[chunk] = self._chunk(chunk)
                yield b"".join([known[c] if c in known else self._chunk(c) for c in chunks])
                if len(known) > MEMORY_CHUNKS:
                    known.clear()
            if special:
                yield np.array([self.special[special.group()]], dtype="<u4").tobytes()
                at = special.end()


def _split_pattern(pre_tokenizer: dict) -> str:
    for step in pre_tokenizer.get("pretokenizers", [pre_tokenizer]):
        if step["type"] == "Split":
            return step["pattern"]["Regex"]
    raise ValueError("the tokenizer has no splitting rule")


def slices(text: str, start: int, end: int) -> Iterator[str]:
    """``text[start:end]`` in parts that are cut at white space only."""
    while start < end:
        space = re.compile(r"[ \n]").search(text, min(start + SLICE_CHARS, end), end)
        cut = space.start() if space else end
        yield text[start:cut]
        start = cut


class Decoder:
    """Turns ids into text, a block at a time.

    ``as_text`` gives the readable text: bytes are decoded as they complete a
    character, the state between blocks being at most an unfinished character
    and a word end. Otherwise tokens come out as they are spelled in the
    vocabulary, with blanks between them, which is what a tokenizer file without
    a decoder asks for.
    """

    def __init__(self, bpe: Bpe, as_text: bool = False):
        self.spelled, self.as_text = bpe.tokens, as_text
        self.started = False
        if as_text:
            of_letter = {letter: b for b, letter in enumerate(byte_letters())}
            special = set(bpe.special.values())
            self.content = {}
            for i, token in bpe.tokens.items():
                ends = bool(bpe.end) and token.endswith(bpe.end)
                letters = token.removesuffix(bpe.end) if ends else token
                self.content[i] = token.encode() if i in special else bytes(map(of_letter.get, letters)) + b" " * ends
            self.characters = codecs.getincrementaldecoder("utf-8")("replace")

    def push(self, ids: bytes) -> str:
        numbers = np.frombuffer(ids, dtype="<u4").tolist()
        if self.as_text:
            return self.characters.decode(b"".join(map(self.content.__getitem__, numbers)))
        out = " ".join(map(self.spelled.__getitem__, numbers))
        if not numbers:
            return out
        out, self.started = " " + out if self.started else out, True
        return out

    def finish(self) -> str:
        return self.characters.decode(b"", final=True) if self.as_text else ""


@once_per_stage
def load_bpe(tokenizer_json: str) -> Bpe:
    """One instance for all tasks of a stage that run in the same Python worker."""
    return Bpe(tokenizer_json)


def round_trip(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Encode every text, decode its ids again, and return digests of both.

    ``docs`` has ``doc_id`` and ``text``; a null text is empty. Returns
    ``doc_id, n_tokens, ids_sha256, decoded_sha256``: SHA-256 in hexadecimal of
    the ids as little-endian unsigned 32-bit integers, and of the decoded text
    in UTF-8.
    """
    def digest(text: str, bpe: Bpe) -> tuple[int, str, str]:
        n, ids_hash, text_hash, decoder = 0, hashlib.sha256(), hashlib.sha256(), Decoder(bpe)
        for ids in bpe.encode(text):
            n += len(ids) // 4
            ids_hash.update(ids)
            text_hash.update(decoder.push(ids).encode())
        text_hash.update(decoder.finish().encode())
        return n, ids_hash.hexdigest(), text_hash.hexdigest()

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        bpe = load_bpe(tokenizer_json)
        n, ids, decoded = zip(*(digest(t, bpe) for t in texts_of(batch)), strict=True)
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), pa.array(n, pa.int64()), pa.array(ids), pa.array(decoded)],
            names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return map_batches(docs.select("doc_id", "text"), run,
                       "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def with_token_ids(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``docs`` with ``n_tokens`` and ``token_ids`` (little-endian 32-bit integers); same-named columns are replaced."""
    docs = docs.drop("n_tokens", "token_ids")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        bpe = load_bpe(tokenizer_json)
        ids = [b"".join(bpe.encode(t)) for t in texts_of(batch)]
        return pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
            names=[*batch.schema.names, "n_tokens", "token_ids"])

    return map_batches(docs, run, f"{fields}, n_tokens long, token_ids binary")
