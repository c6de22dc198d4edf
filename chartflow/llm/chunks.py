"""Byte-level BPE by the tokenizers library, with the encodings of frequent chunks remembered.

A text is cut before every run of white space that follows another character.
The tokenizer's own splitting rule always cuts there too, and nothing it does
on one side depends on the other, so encoding the chunks one by one gives the
ids of the whole text. Natural text repeats its chunks, which makes a small
memory save most of the work.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
from tokenizers import Tokenizer

from chartflow.llm.common import once_per_stage

#: Unicode white space is Python's \s without the four separators \x1c to \x1f.
CHUNK = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")

#: Chunks in each of the two halves of a worker's memory, and the longest one worth remembering.
MEMORY_CHUNKS = 200_000
MEMORY_CHARS = 64

#: Characters of a text taken apart at once.
PIECE_CHARS = 250_000
PIECE_END = re.compile(r"(?<=[\S\x1c-\x1f])(?=[^\S\x1c-\x1f])")


def pieces(text: str) -> Iterator[str]:
    """``text`` in pieces of about ``PIECE_CHARS``, cut only where chunks end."""
    start = 0
    while len(text) - start > PIECE_CHARS and (end := PIECE_END.search(text, start + PIECE_CHARS)):
        yield text[start:end.start()]
        start = end.start()
    yield text[start:]


class ChunkEncoder:
    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks beside this one use the other cores
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        added = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        for token, number in vocabulary.items():  # a letter of an ordinary token stands for one byte
            self.token_bytes[number] = len(token.encode() if token in added else token)

    def _encode(self, chunks: list[str]) -> Iterator[tuple[str, bytes]]:
        """The ids of new chunks; those that are cut off from any neighbour are encoded as one text."""
        joined = [c for c in chunks if c[0] in " \n" and not c[-1].isspace()]
        if len(joined) < len(chunks):
            single = list(set(chunks).difference(joined))
            for chunk, encoded in zip(single, self.tokenizer.encode_batch_fast(single, add_special_tokens=False), strict=True):
                yield chunk, np.array(encoded.ids, dtype="<u4").tobytes()
        ids = np.array(self.tokenizer.encode_batch_fast(["".join(joined)], add_special_tokens=False)[0].ids, dtype="<u4")
        chunk_ends = np.cumsum([len(c.encode()) for c in joined])
        ends = 4 * (np.searchsorted(np.cumsum(self.token_bytes[ids]), chunk_ends) + 1)
        data, start = ids.tobytes(), 0
        for chunk, end in zip(joined, ends.tolist(), strict=True):
            yield chunk, data[start:end]
            start = end

    def ids_of(self, chunks: list[str]) -> list[bytes]:
        """The little-endian 32-bit ids of each chunk."""
        known, older = self.known, self.older
        if fresh := [c for c in set(chunks) if c not in known]:
            known.update((c, older[c]) for c in fresh if c in older)
            known.update(self._encode([c for c in fresh if c not in older]))
        out = [known[c] for c in chunks]
        for chunk in fresh:
            if len(chunk) > MEMORY_CHARS:
                del known[chunk]
        if len(known) > MEMORY_CHUNKS:  # what is still in use comes back from the older half
            self.known, self.older = {}, known
        return out

    def encode(self, text: str) -> bytes:
        """The ids of a whole text as little-endian unsigned 32-bit integers."""
        return b"".join(b"".join(self.ids_of(CHUNK.findall(piece))) for piece in pieces(text))


@once_per_stage
def chunk_encoder(tokenizer_json: str) -> ChunkEncoder:
    """One encoder for all tasks of a stage that run in the same Python worker."""
    return ChunkEncoder(tokenizer_json)
