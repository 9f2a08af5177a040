"""Batched byte-level BPE tokenization using a ranks file in tiktoken format."""

import base64
import os
import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import SparkSession

from planwright.llm import arrays

RANKS_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern that corresponds to the ranks files.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# A space followed by non-whitespace always starts a pre-token, so the two sides of that boundary
# tokenize independently. The text between two boundaries is called a chunk.
CHUNK_BOUNDARY = re.compile(r" (?=\S)")
# Lookup table of bytes that may start a UTF-8 whitespace character.
_MAY_START_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(f"give the path of {name}, or set TOKENIZER_DIR to its folder")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Chunks:
    """Dictionary-encoded chunks. ``places`` indexes the distinct chunks' ``text`` and ``ids``."""

    text: pa.Array
    ids: pa.Array
    places: np.ndarray
    offsets: np.ndarray

    def token_counts(self) -> np.ndarray:
        """Return the token count of each chunk, in text order."""
        return self.ids.value_lengths().to_numpy()[self.places]

    def token_offsets(self) -> np.ndarray:
        """Return the offset of each text in ``tokens``."""
        return arrays.lengths_to_offsets(self.token_counts())[self.offsets]

    def tokens(self) -> np.ndarray:
        return self.ids.take(self.places).flatten().to_numpy()


class ByteBpeTokenizer:
    """A serializable tokenizer. The ranks file is read once on the driver and broadcast.

    Special-token strings are encoded as ordinary text. ``end_of_text`` is the first unused id.
    """

    def __init__(self, spark: SparkSession, ranks_file: str | None = None):
        with open(ranks_file or tokenizer_path(RANKS_FILE), "rb") as lines:
            ranks = {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, lines)
            }
        self.end_of_text = max(ranks.values()) + 1
        self._ranks = spark.sparkContext.broadcast(ranks)

    def __getstate__(self) -> dict:
        return {"end_of_text": self.end_of_text, "_ranks": self._ranks}

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        ranks = self._ranks.value
        return tiktoken.Encoding(
            "ranks", pat_str=PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        sizes = np.zeros(self.end_of_text, np.int32)
        sizes[list(self._ranks.value.values())] = [
            len(token) for token in self._ranks.value
        ]
        return sizes

    def count(self, text: str) -> int:
        return len(self._encoding.encode_ordinary(text))

    def encode(self, texts: pa.Array) -> Chunks:
        """Tokenize texts, encoding each distinct chunk once. Nulls are treated as empty."""
        data, text_offsets = arrays.flatten_to_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[: max(len(data) - 1, 0)] = (
            data[:-1] == ord(" ")
        ) & ~_MAY_START_SPACE[data[1:]]
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks, chunk_indices = arrays.distinct(
            arrays.to_binary_array(data, boundaries)
        )
        offsets = np.searchsorted(boundaries, text_offsets)

        # Chunks can be concatenated for encoding, but a text's first chunk must start a new batch.
        chunk_bytes, byte_offsets = arrays.flatten_to_bytes(chunks)
        first_chunks = np.unique(chunk_indices[offsets[offsets < len(chunk_indices)]])
        batches = arrays.to_binary_array(
            chunk_bytes, np.append(byte_offsets[first_chunks], len(chunk_bytes))
        )
        encoded = [
            self._encoding.encode_to_numpy(batch.decode(), disallowed_special=())
            for batch in batches.to_pylist()
        ]
        ids = np.concatenate([np.empty(0, np.uint32), *encoded])
        id_offsets = np.searchsorted(
            arrays.lengths_to_offsets(self._token_bytes[ids]), byte_offsets
        )
        return Chunks(
            chunks, arrays.to_list_array(ids, id_offsets), chunk_indices, offsets
        )
