"""Token counts that follow edits without encoding the whole text again.

Every document keeps a segment tree. Its leaves are runs of consecutive
pre-token chunks with their length in characters and their number of tokens;
every inner node holds the sums of its two children. An edit finds its leaves
by walking down the character sums. Only the text of these leaves is encoded
again: leaves end where a character is followed by white space, so the edit
plus one character on either side is all the context that can matter. The sums
above the changed leaves are then updated.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chartflow.llm.chunks import CHUNK, ChunkEncoder, chunk_encoder
from chartflow.llm.common import texts_of

#: Chunks (roughly words) in a new leaf.
LEAF_CHUNKS = 16


class TokenTree:
    """Sums of characters and tokens over a document's leaves.

    ``nodes`` has two rows (characters, tokens) in heap order: node ``i`` has
    the children ``2i`` and ``2i + 1``, the leaves fill the second half.
    """

    def __init__(self, leaves: np.ndarray):
        self.n_leaves = leaves.shape[1]
        width = 1 << max(0, self.n_leaves - 1).bit_length()
        self.nodes = np.zeros((2, 2 * width), dtype=np.int64)
        self.nodes[:, width:width + self.n_leaves] = leaves
        while width > 1:
            half = width // 2
            self.nodes[:, half:width] = self.nodes[:, width:2 * width:2] + self.nodes[:, width + 1:2 * width:2]
            width = half

    @classmethod
    def of_text(cls, text: str, encoder: ChunkEncoder) -> TokenTree:
        return cls(leaves_of(text, encoder))

    @property
    def width(self) -> int:
        return self.nodes.shape[1] // 2

    @property
    def leaves(self) -> np.ndarray:
        return self.nodes[:, self.width:self.width + self.n_leaves]

    @property
    def n_tokens(self) -> int:
        return int(self.nodes[1, 1])

    def find(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character position, and where that leaf starts."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            left = int(self.nodes[0, node])
            if position >= start + left and self.nodes[0, node + 1]:
                start += left
                node += 1
        return node - self.width, start

    def replace(self, first: int, last: int, leaves: np.ndarray) -> TokenTree:
        """The tree with leaves ``first`` to ``last`` replaced; sums are updated in place where the shape allows."""
        if leaves.shape[1] != last - first + 1:
            return TokenTree(np.concatenate([self.leaves[:, :first], leaves, self.leaves[:, last + 1:]], axis=1))
        low, high = self.width + first, self.width + last
        self.nodes[:, low:high + 1] = leaves
        while low > 1:
            low, high = low // 2, high // 2
            for node in range(low, high + 1):
                self.nodes[:, node] = self.nodes[:, 2 * node] + self.nodes[:, 2 * node + 1]
        return self


def leaves_of(text: str, encoder: ChunkEncoder, n_leaves: int | None = None) -> np.ndarray:
    """Characters and tokens of the text's leaves: ``LEAF_CHUNKS`` chunks each, or ``n_leaves`` even ones."""
    chunks = CHUNK.findall(text)
    if not chunks:
        return np.zeros((2, n_leaves or 1), dtype=np.int64)
    sizes = np.array([[len(c) for c in chunks], [len(ids) // 4 for ids in encoder.ids_of(chunks)]], dtype=np.int64)
    step = LEAF_CHUNKS if n_leaves is None else -(-len(chunks) // n_leaves)
    leaves = np.add.reduceat(sizes, np.arange(0, len(chunks), step), axis=1)
    missing = (n_leaves or 0) - leaves.shape[1]
    return np.pad(leaves, ((0, 0), (0, missing))) if missing > 0 else leaves


def edit(text: str, tree: TokenTree, start: int, length: int, insert: str,
         encoder: ChunkEncoder) -> tuple[str, TokenTree, int]:
    """Replace ``length`` characters at ``start``; returns text, tree and the characters encoded again.

    Positions outside the text are moved to its nearest end.
    """
    start = min(max(start, 0), len(text))
    end = min(start + max(length, 0), len(text))
    first, from_char = tree.find(max(start - 1, 0))
    last, last_start = tree.find(end)
    to_char = last_start + int(tree.leaves[0, last])
    part = text[from_char:start] + insert + text[end:to_char]
    same = last - first + 1
    n_chunks = len(CHUNK.findall(part))
    leaves = leaves_of(part, encoder, same if n_chunks <= 2 * LEAF_CHUNKS * same else None)
    return text[:start] + insert + text[end:], tree.replace(first, last, leaves), len(part)


def count_tokens_through_edits(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Token counts of every document before and after its edits.

    ``docs`` has ``doc_id``, ``text`` and ``edits``, an array of
    ``struct<start int, length int, insert string>`` in characters, applied in
    order; a null text is empty, null edits are none, a null part of an edit is
    0 or empty. Returns ``doc_id, n_tokens, edited_tokens, edited_chars,
    encoded_again`` (characters encoded again for the edits).
    """

    def run(batches):
        encoder = chunk_encoder(tokenizer_json)
        for batch in batches:
            rows = []
            for text, edits in zip(texts_of(batch), batch.column("edits").to_pylist(), strict=True):
                tree = TokenTree.of_text(text, encoder)
                before, again = tree.n_tokens, 0
                for e in edits or ():
                    if e is not None:
                        text, tree, part = edit(text, tree, e["start"] or 0, e["length"] or 0, e["insert"] or "", encoder)
                        again += part
                rows.append((before, tree.n_tokens, len(text), again))
            columns = zip(*rows, strict=True) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), *(pa.array(c, pa.int64()) for c in columns)],
                names=["doc_id", "n_tokens", "edited_tokens", "edited_chars", "encoded_again"])

    return docs.select("doc_id", "text", "edits").mapInArrow(
        run, "doc_id long, n_tokens long, edited_tokens long, edited_chars long, encoded_again long")
