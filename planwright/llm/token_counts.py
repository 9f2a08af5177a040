"""Update token counts incrementally after edits, without re-encoding the full text.

Each document has a segment tree. Its leaves are short runs of pre-tokens, and each node stores the
character and token totals of its subtree. An edit locates the affected leaves by character offset,
re-encodes only those, and updates their ancestors. Trees are serialized as binary values, so they
can be stored with the texts and updated in later jobs. No shuffle is required.
"""

from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planwright.llm import arrays
from planwright.llm.bpe import CHUNK_BOUNDARY, ByteBpeTokenizer
from planwright.llm.frames import with_arrow_columns

LEAF_CHUNKS = 8
# A chunk boundary is a space plus the next character, so an edit can invalidate a boundary that
# starts one character earlier.
CUT_WIDTH = 2


class SegmentTree:
    """Character and token sums in heap order: node 1 is the root, and the leaves come last."""

    def __init__(self, stored: bytes):
        sums = array("i", stored)
        self.chars = sums[: len(sums) // 2]
        self.tokens = sums[len(sums) // 2 :]

    @staticmethod
    def over(char_counts: np.ndarray, token_counts: np.ndarray) -> bytes:
        """Build a serialized tree from per-leaf character and token counts."""
        width = 1 << max(len(char_counts) - 1, 0).bit_length()
        sums = np.zeros((2, 2 * width), np.int32)
        sums[:, width : width + len(char_counts)] = char_counts, token_counts
        while width > 1:
            sums[:, width // 2 : width] = (
                sums[:, width : 2 * width].reshape(2, -1, 2).sum(axis=2)
            )
            width //= 2
        return sums.tobytes()

    def stored(self) -> bytes:
        return (self.chars + self.tokens).tobytes()

    def leaf_at(self, offset: int) -> tuple[int, int]:
        """Return the index and start of the non-empty leaf at or nearest to a character offset."""
        offset = max(0, min(offset, self.chars[1] - 1))
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if offset >= start + self.chars[node]:
                node, start = node + 1, start + self.chars[node]
        return node, start

    def replace(self, first: int, last: int, leaves: list[tuple[int, int]]) -> None:
        """Replace nodes ``first`` through ``last`` with ``leaves``, resizing the tree if needed."""
        capacity = last - first + 1
        if len(leaves) > capacity:
            old_nodes = list(zip(self.chars, self.tokens))
            merged_leaves = [
                leaf
                for leaf in old_nodes[len(old_nodes) // 2 : first]
                + leaves
                + old_nodes[last + 1 :]
                if leaf[0]
            ]
            resized = SegmentTree(self.over(*np.array(merged_leaves).T))
            self.chars, self.tokens = resized.chars, resized.tokens
            return
        for node, leaf in enumerate(
            leaves + [(0, 0)] * (capacity - len(leaves)), first
        ):
            self.chars[node], self.tokens[node] = leaf
        while first > 1:
            first, last = first // 2, last // 2
            for node in range(first, last + 1):
                self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
                self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]


def build_trees(docs: DataFrame, tokenizer: ByteBpeTokenizer) -> DataFrame:
    """Add ``token_tree`` and ``n_tokens`` to every row. A null or empty ``text`` has no tokens."""

    def build_batch_trees(texts: pa.Array) -> tuple:
        chunks = tokenizer.encode(texts)
        lengths = pc.utf8_length(chunks.text.cast(pa.large_string())).to_numpy()
        char_offsets = arrays.lengths_to_offsets(lengths[chunks.places])
        token_offsets = arrays.lengths_to_offsets(chunks.token_counts())
        trees = []
        for start, end in zip(chunks.offsets, chunks.offsets[1:]):
            bounds = np.append(np.arange(start, end, LEAF_CHUNKS), end)
            trees.append(
                SegmentTree.over(
                    np.diff(char_offsets[bounds]), np.diff(token_offsets[bounds])
                )
            )
        return trees, np.diff(token_offsets[chunks.offsets])

    return with_arrow_columns(
        docs, [F.col("text")], "token_tree binary, n_tokens long", build_batch_trees
    )


def apply_edits(
    docs: DataFrame, tokenizer: ByteBpeTokenizer, edits_col: str = "edits"
) -> DataFrame:
    """Apply edits to ``text``, ``token_tree`` and ``n_tokens``, and add ``n_reencoded_chars``.

    ``edits_col`` is dropped from the output. It holds an array of structs with ``start`` (a
    zero-based code point offset), ``length`` and ``replacement``. Each edit applies to the result
    of the previous one, and its range is clamped to the text bounds.

    A null array, edit or start is a no-op. A null length is treated as 0 and a null replacement as
    empty. A null text is treated as empty and stays null unless the result is non-empty. A null
    tree is rebuilt from the text.
    """

    def apply_batch_edits(texts: pa.Array, trees: pa.Array, edits: pa.Array) -> tuple:
        rows = zip(texts.to_pylist(), trees.to_pylist(), edits.to_pylist())
        return tuple(zip(*(_apply_document_edits(*row, tokenizer) for row in rows)))

    inputs = [F.col("text"), F.col("token_tree"), F.col(edits_col)]
    schema = "text string, token_tree binary, n_tokens long, n_reencoded_chars long"
    return with_arrow_columns(docs, inputs, schema, apply_batch_edits, drop=[edits_col])


def _apply_document_edits(
    original: str | None, stored: bytes, edits: list | None, tokenizer: ByteBpeTokenizer
) -> tuple:
    text, n_reencoded = original or "", 0
    if stored is None:
        stored = SegmentTree.over(*np.array(_build_leaves(text, 1, tokenizer)).T)
        n_reencoded = len(text)
    tree = SegmentTree(stored)
    if tree.chars[1] != len(text):
        raise ValueError("a token tree was built for another text")

    for edit in edits or []:
        if edit is None or edit["start"] is None:
            continue
        start, end = (
            max(0, min(offset, len(text)))
            for offset in (edit["start"], edit["start"] + max(edit["length"] or 0, 0))
        )
        first_leaf, region_start = tree.leaf_at(start - CUT_WIDTH)
        last_leaf, last_leaf_start = tree.leaf_at(end)
        region_end = last_leaf_start + tree.chars[last_leaf]
        region = (
            text[region_start:start]
            + (edit["replacement"] or "")
            + text[end:region_end]
        )
        tree.replace(
            first_leaf,
            last_leaf,
            _build_leaves(region, last_leaf - first_leaf + 1, tokenizer),
        )
        text = text[:region_start] + region + text[region_end:]
        n_reencoded += len(region)
    return (
        text or (None if original is None else ""),
        tree.stored(),
        tree.tokens[1],
        n_reencoded,
    )


def _build_leaves(
    region: str, capacity: int, tokenizer: ByteBpeTokenizer
) -> list[tuple[int, int]]:
    """Split a region into leaves and return their character and token counts.

    A leaf may hold up to ``2 * LEAF_CHUNKS`` chunks to fit the region into ``capacity`` leaves.
    """
    chunk_starts = [0, *(match.start() for match in CHUNK_BOUNDARY.finditer(region, 1))]
    leaf_size = -(-len(chunk_starts) // capacity)
    bounds = [
        *chunk_starts[:: leaf_size if leaf_size <= 2 * LEAF_CHUNKS else LEAF_CHUNKS],
        len(region),
    ]
    return [
        (end - start, tokenizer.count(region[start:end]))
        for start, end in zip(bounds, bounds[1:])
    ]
