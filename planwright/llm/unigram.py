"""SentencePiece encoding by unigram Viterbi search, and decoding (Kudo, 2018).

Each text is segmented into the pieces with the highest total log score. Out-of-vocabulary
characters fall back to byte pieces. Texts are not normalised, so decoding is lossless.
No shuffle is needed: each task deduplicates the words in a batch and encodes them with NumPy.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planwright.llm import arrays
from planwright.llm.bpe import tokenizer_path
from planwright.llm.frames import with_arrow_columns
from planwright.llm.trie import DoubleArrayTrie

MODEL_FILE = "piece_bpe_32k.model"
SPACE_MARKER = "▁"
# SentencePiece's text for an unknown id, and its penalty relative to the lowest piece score.
UNKNOWN_TEXT, UNKNOWN_PENALTY = " ⁇ ", 10.0
# Bytes of input per Viterbi batch. The lattice needs over 100 times as much memory.
GROUP_BYTES = 2**17


class UnigramModel(NamedTuple):
    """A vocabulary of pieces with log scores.

    The trie stores pieces with space markers replaced by spaces, so a literal marker character in
    the input matches no piece and is preserved through byte fallback.
    """

    trie: DoubleArrayTrie
    scores: np.ndarray
    byte_ids: np.ndarray
    surfaces: pa.Array
    unknown_id: int
    pieces_span_words: bool

    @classmethod
    def load(cls, model_file: str | None = None) -> "UnigramModel":
        """Load the vocabulary of a SentencePiece model. Missing byte pieces map to the unknown id.

        A BPE model stores integer merge ranks instead of log scores. Its pieces are listed in
        descending frequency order, so their scores are estimated with Zipf's law.
        """
        processor = sentencepiece.SentencePieceProcessor(
            model_file or tokenizer_path(MODEL_FILE)
        )
        byte_ids = np.full(256, processor.unk_id(), np.int32)
        surfaces, vocab = [], {}
        for piece_id in range(processor.vocab_size()):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                byte_ids[surfaces[-1][0]] = piece_id
            elif processor.is_unknown(piece_id) or processor.is_control(piece_id):
                surfaces.append(
                    UNKNOWN_TEXT.encode() if processor.is_unknown(piece_id) else b""
                )
            else:
                surfaces.append(piece.replace(SPACE_MARKER, " ").encode())
                if not processor.is_unused(piece_id):
                    vocab[surfaces[-1]] = piece_id

        ids = list(vocab.values())
        scores = np.zeros(processor.vocab_size())
        scores[ids] = [processor.get_score(piece_id) for piece_id in ids]
        if (scores == np.round(scores)).all():
            frequencies = 1 / np.arange(1, len(ids) + 1)
            scores[ids] = np.log(frequencies / frequencies.sum())
        pieces_span_words = any(b" " in piece.lstrip(b" ") for piece in vocab)
        surfaces = pa.array(surfaces, pa.large_binary())
        return cls(
            DoubleArrayTrie.build(vocab),
            scores,
            byte_ids,
            surfaces,
            processor.unk_id(),
            pieces_span_words,
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids, prepending a space unless it is empty or null."""
        data, text_offsets = arrays.flatten_to_bytes(texts)
        is_nonempty = np.diff(text_offsets) > 0
        data = np.insert(data, text_offsets[:-1][is_nonempty], ord(" "))
        text_offsets = text_offsets + arrays.lengths_to_offsets(is_nonempty)

        is_boundary = np.zeros(len(data) + 1, bool)
        if not self.pieces_span_words:
            is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words, word_indices = arrays.distinct(
            arrays.to_binary_array(data, word_offsets)
        )
        encoded = self._encode_words(words).take(word_indices)
        token_offsets = arrays.lengths_to_offsets(encoded.value_lengths().to_numpy())
        return arrays.to_list_array(
            encoded.flatten(),
            token_offsets[np.searchsorted(word_offsets, text_offsets)],
        )

    def decode(self, sequences: pa.Array) -> pa.Array:
        """Decode each list of token ids to text, removing the leading space."""
        ids = sequences.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id)
        data, byte_offsets = arrays.flatten_to_bytes(self.surfaces.take(ids))
        token_offsets = arrays.lengths_to_offsets(
            sequences.value_lengths().fill_null(0).to_numpy()
        )
        raw_texts = arrays.to_binary_array(
            data, byte_offsets[token_offsets]
        ).to_pylist()
        return pa.array(
            [raw.removeprefix(b" ").decode(errors="replace") for raw in raw_texts],
            pa.string(),
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word as token ids, in batches of whole words totalling about ``GROUP_BYTES``.

        A batch takes one step per byte of its longest word, so words are batched by length.
        """
        sizes = pc.binary_length(words).to_numpy()
        order = np.argsort(sizes)
        batch_offsets = arrays.run_offsets(
            arrays.lengths_to_offsets(sizes[order])[:-1] // GROUP_BYTES
        )
        batches = (
            words.take(indices) for indices in np.split(order, batch_offsets[1:-1])
        )
        encoded = [
            self._best_paths(*arrays.flatten_to_bytes(batch)) for batch in batches
        ]
        return pa.concat_arrays(encoded).take(np.argsort(order))

    def _lattice(self, data: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start, end, id and score of every matching piece and fallback byte."""
        is_char_start = np.append(data & 0xC0 != 0x80, True)
        byte_to_char = np.cumsum(is_char_start, dtype=np.int32)
        char_starts = np.flatnonzero(is_char_start[:-1]).astype(np.int32)
        matches = zip(*self.trie.matches(data, char_starts, limits[char_starts]))
        starts, ends, ids = map(np.concatenate, matches)

        has_piece = np.zeros(byte_to_char[-1] + 1, bool)
        has_piece[
            byte_to_char[starts[byte_to_char[ends] - byte_to_char[starts] == 1]]
        ] = True
        fallback_starts = np.flatnonzero(~has_piece[byte_to_char[:-1]]).astype(np.int32)
        penalties = is_char_start[fallback_starts] * (
            self.scores.min() - UNKNOWN_PENALTY
        )
        piece_edges = (starts, ends, ids, self.scores[ids])
        fallback_edges = (
            fallback_starts,
            fallback_starts + 1,
            self.byte_ids[data[fallback_starts]],
            penalties,
        )
        return tuple(map(np.concatenate, zip(piece_edges, fallback_edges)))

    def _best_paths(self, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Run Viterbi on all words at once. Step ``k`` relaxes the edges starting at byte ``k``."""
        if not len(data):
            return arrays.to_list_array(np.empty(0, np.int32), offsets)
        byte_to_word = arrays.offsets_to_parent_indices(offsets).astype(np.int32)
        offsets = offsets.astype(np.int32)
        starts, ends, ids, scores = self._lattice(data, offsets[1:][byte_to_word])
        steps = starts - offsets[byte_to_word[starts]]
        order = np.argsort(steps.astype(np.min_scalar_type(steps.max())), kind="stable")
        ids = ids[order]
        scores = scores[order]
        word_indices = byte_to_word[starts[order]]
        # A word of n bytes has n + 1 lattice nodes.
        sources = starts[order] + word_indices
        targets = ends[order] + word_indices
        first_nodes = offsets + np.arange(len(offsets))

        best_scores = np.full(first_nodes[-1], -np.inf)
        best_scores[first_nodes[:-1]] = 0
        backpointers = np.full(len(best_scores), -1, np.int32)
        step_offsets = arrays.run_offsets(steps[order]).tolist()
        for low, high in zip(step_offsets, step_offsets[1:]):
            path_scores = best_scores[sources[low:high]] + scores[low:high]
            (improved,) = (path_scores > best_scores[targets[low:high]]).nonzero()
            nodes = targets[low:high][improved]
            best_scores[nodes], backpointers[nodes] = (
                path_scores[improved],
                improved + low,
            )

        on_path = np.zeros(len(best_scores), bool)
        edges = backpointers[first_nodes[1:] - 1]
        while len(edges):
            on_path[targets[edges]] = True
            edges = backpointers[sources[edges]]
            edges = edges[edges >= 0]
        nodes = np.flatnonzero(on_path)
        return arrays.to_list_array(
            ids[backpointers[nodes]], np.searchsorted(nodes, first_nodes)
        )


def encode(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode back to ``text``).

    Every row is encoded in full, including duplicates. A null or empty text has no ids and passes
    the round-trip check. Ties between segmentations are broken by the longest final piece.
    """

    def encode_batch(texts: pa.Array) -> tuple:
        ids = model.encode(texts)
        return (
            ids,
            ids.value_lengths(),
            pc.equal(model.decode(ids), texts.fill_null("")),
        )

    schema = "token_ids array<int>, n_tokens long, round_trip boolean"
    return with_arrow_columns(docs, [F.col("text")], schema, encode_batch)


def decode(encoded: DataFrame, model: UnigramModel) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column, which is empty for a null or empty list.

    Control ids are skipped, null and unknown ids decode to ``UNKNOWN_TEXT``, and invalid UTF-8
    bytes decode to the replacement character.
    """
    inputs = [F.col("token_ids")]
    return with_arrow_columns(
        encoded, inputs, "text string", lambda ids: (model.decode(ids),)
    )
