"""Write token ids in training order as shards of fixed-length sequences.

Documents are concatenated, each followed by an end-of-text id, and split into sequences. A keyed
permutation assigns each sequence a slot in the epoch without a lookup table or global sort. Each
task writes a range of slots, so a trainer can read shards sequentially and resume at any slot:
with ``n`` sequences per shard, slot ``s`` starts at byte ``s % n * stride`` of shard ``s // n``.

Texts are encoded twice, first to count tokens, so that the tokens are shuffled only once. Offsets
are joined back to the texts, which shuffles the texts if the index is too large to broadcast.
"""

import hashlib
import itertools
import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planwright.llm import arrays
from planwright.llm.bpe import ByteBpeTokenizer
from planwright.llm.files import create_output_folder, open_file, published_file
from planwright.llm.frames import (
    null_safe_join,
    row_key_columns,
    slices,
    get_shuffle_partitions,
)
from planwright.operators.ordering import with_running_aggregates
from planwright.sources.location import Location, literal_path
from planwright.sources.scratch import materialize

MANIFEST_FILE = "manifest.json"
SLOTS_SCHEMA = "slot long, shard long, byte_offset long, sequence_id long, n_tokens long, tokens binary"
FEISTEL_ROUNDS = 6
ORDER_RANGE_BITS = 12
COPIES_PER_BLOCK = 1024
# Larger slices contain more duplicate chunks, and each distinct chunk is encoded only once.
ENCODE_BYTES = 6 * 2**20
READ_BYTES = 4 * 2**20


@dataclass(frozen=True)
class FeistelPermutation:
    """A keyed permutation of the integers 0 to ``size - 1``.

    Uses a balanced Feistel network over the next power of four, with cycle walking for
    out-of-range values (Black and Rogaway, "Ciphers with arbitrary finite domains", 2002).
    """

    size: int
    key: str

    def forward(self, values: np.ndarray) -> np.ndarray:
        return self._walk(values, self._step_keys())

    def inverse(self, values: np.ndarray) -> np.ndarray:
        return self._walk(values, self._step_keys()[::-1])

    def _step_keys(self) -> np.ndarray:
        return np.frombuffer(
            hashlib.shake_128(self.key.encode()).digest(8 * FEISTEL_ROUNDS), "<u8"
        )

    def _walk(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.array(values, np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only 0 to {self.size - 1} can be permuted")
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = np.uint64(2**half_bits - 1)
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (arrays.splitmix64(right + key) & mask)
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


@dataclass(frozen=True)
class ShardLayout:
    """Metadata required to read the shards, stored as ``manifest.json``."""

    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    key: str
    dtype: str
    end_of_text: int

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def token_bytes(self) -> int:
        return np.dtype(self.dtype).itemsize

    @property
    def stride(self) -> int:
        return self.sequence_length * self.token_bytes

    @property
    def permutation(self) -> FeistelPermutation:
        return FeistelPermutation(self.n_sequences, self.key)


def shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


def write_training_order(
    docs: DataFrame,
    folder: str,
    tokenizer: ByteBpeTokenizer,
    sequence_length: int = 2048,
    sequences_per_shard: int = 4096,
    key: str = "epoch-0",
    in_place: bool = False,
) -> ShardLayout:
    """Write the ``documents`` index, the shards and finally the manifest to a new folder.

    The output is deterministic for the same rows and settings, regardless of row order or
    partitioning. Null and empty texts are dropped, null ids are allowed, and duplicate rows are
    preserved. Long texts span multiple sequences, and the last sequence is padded with end-of-text
    ids. Empty input produces a manifest and no shards.

    ``docs`` is first materialized in shared scratch space. Set ``in_place`` to skip this copy if
    ``docs`` returns the same rows on every read.
    """
    if sequence_length < 1 or sequences_per_shard < 1:
        raise ValueError("sequences and shards cannot be empty")
    spark = docs.sparkSession
    target = create_output_folder(spark, folder)
    source = docs if in_place else materialize(docs.select("doc_id", "text"))
    docs = source.select("doc_id", "text").filter(F.octet_length("text") > 0)
    _compute_token_offsets(docs, tokenizer).write.parquet((target / "documents").path)
    index = read_document_index(spark, target.path)
    n_tokens, max_copies = index.agg(
        F.sum(F.col("n_tokens") * F.col("copies")), F.max("copies")
    ).first()

    dtype = "<u2" if tokenizer.end_of_text < 2**16 else "<u4"
    layout = ShardLayout(
        n_tokens or 0,
        sequence_length,
        sequences_per_shard,
        key,
        dtype,
        tokenizer.end_of_text,
    )
    if n_tokens:
        indexed_docs = null_safe_join(docs, row_key_columns(), index, "inner")
        indexed_docs = _explode_copies(indexed_docs) if max_copies > 1 else indexed_docs
        _write_shards(
            _split_into_fragments(indexed_docs, tokenizer, layout), target.path, layout
        )
    (target / MANIFEST_FILE).write_text(json.dumps(asdict(layout), indent=2))
    return layout


def read_document_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``n_tokens``, ``copies`` and pre-permutation ``first_token`` offset."""
    return spark.read.parquet(literal_path(f"{folder}/documents"))


def read_training_order(
    spark: SparkSession, folder: str, first_slot: int = 0
) -> DataFrame:
    """Read sequences starting at ``first_slot``, without reading any earlier bytes.

    Returns ``slot``, ``shard``, ``byte_offset``, ``sequence_id`` (the pre-permutation position),
    ``n_tokens`` (excluding padding) and the raw ``tokens`` bytes.
    """
    url = Location(spark, str(folder)).qualified()
    layout = ShardLayout(
        **json.loads((Location(spark, url) / MANIFEST_FILE).read_text())
    )
    slots_per_shard = layout.sequences_per_shard
    stride = layout.stride

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            end = min((shard + 1) * slots_per_shard, layout.n_sequences)
            batch_size = max(1, READ_BYTES // stride)
            with open_file(f"{url}/{shard_name(shard)}") as stream:
                for start in range(
                    max(shard * slots_per_shard, first_slot), end, batch_size
                ):
                    yield _read_slots(
                        stream, np.arange(start, min(start + batch_size, end)), layout
                    )

    shards = spark.range(max(first_slot, 0) // slots_per_shard, layout.n_shards)
    return shards.mapInArrow(read_partition, SLOTS_SCHEMA)


def _compute_token_offsets(docs: DataFrame, tokenizer: ByteBpeTokenizer) -> DataFrame:
    """Compute each document's start offset in the token stream, ordered by document hash."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", ENCODE_BYTES):
            counts = np.diff(tokenizer.encode(batch["text"]).token_offsets()) + 1
            yield batch.drop_columns("text").append_column("n_tokens", pa.array(counts))

    keyed_docs = docs.select(*row_key_columns(), "text")
    token_counts = materialize(
        keyed_docs.mapInArrow(
            count_tokens, keyed_docs.drop("text").schema.add("n_tokens", "long")
        )
        .groupBy("doc_id", "text_hash", "n_tokens")
        .agg(F.count("*").alias("copies"))
    )
    sort_hash = F.xxhash64("doc_id", "text_hash")
    with_offsets = with_running_aggregates(
        token_counts.withColumns(
            {
                "order": F.struct(sort_hash, "doc_id", "text_hash"),
                "span": F.col("n_tokens") * F.col("copies"),
            }
        ),
        keys=[],
        order="order",
        ranges=F.shiftright(sort_hash, 64 - ORDER_RANGE_BITS),
        totals={"first_token": (F.sum, "span")},
        inclusive=False,
    )
    return with_offsets.select(*token_counts.columns, "first_token").fillna(
        {"first_token": 0}
    )


def _explode_copies(indexed_docs: DataFrame) -> DataFrame:
    """Assign each duplicate row its own offset, spreading copies across tasks to avoid skew."""
    first_copy = F.col("block") * COPIES_PER_BLOCK
    last_copy = F.least(first_copy + COPIES_PER_BLOCK, F.col("copies")) - 1
    n_blocks = F.ceil(F.col("copies") / COPIES_PER_BLOCK)
    duplicates = (
        indexed_docs.filter(F.col("copies") > 1)
        .dropDuplicates(["first_token"])
        .withColumn("block", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .repartition(get_shuffle_partitions(indexed_docs), "first_token", "block")
        .withColumn("copy", F.explode(F.sequence(first_copy, last_copy)))
        .withColumn(
            "first_token", F.col("first_token") + F.col("copy") * F.col("n_tokens")
        )
    )
    return indexed_docs.filter(F.col("copies") == 1).unionByName(
        duplicates.drop("block", "copy")
    )


def _split_into_fragments(
    indexed_docs: DataFrame, tokenizer: ByteBpeTokenizer, layout: ShardLayout
) -> DataFrame:
    """Split documents at sequence boundaries into fragments with a slot and in-sequence offset."""
    seq_len = layout.sequence_length

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", ENCODE_BYTES):
            chunks = tokenizer.encode(batch["text"])
            offsets = chunks.token_offsets()
            tokens = np.insert(
                chunks.tokens().astype(layout.dtype), offsets[1:], layout.end_of_text
            )
            offsets = offsets + np.arange(len(offsets))
            doc_starts = batch["first_token"].to_numpy()
            fragment_offsets = arrays.lengths_to_offsets(
                (doc_starts % seq_len + np.diff(offsets) - 1) // seq_len + 1
            )
            doc_indices = arrays.offsets_to_parent_indices(fragment_offsets)
            sequence_ids = (
                doc_starts[doc_indices] // seq_len
                + np.arange(len(doc_indices))
                - fragment_offsets[doc_indices]
            )
            fragment_starts = np.maximum(
                doc_starts[doc_indices], sequence_ids * seq_len
            )
            bounds = np.append(
                offsets[doc_indices] + fragment_starts - doc_starts[doc_indices],
                len(tokens),
            )
            data = arrays.to_binary_array(
                tokens.view(np.uint8), bounds * layout.token_bytes
            )
            yield pa.record_batch(
                {
                    "slot": layout.permutation.forward(sequence_ids),
                    "place": fragment_starts % seq_len,
                    "tokens": data.cast(pa.binary()),
                }
            )

    texts = indexed_docs.select("text", "first_token")
    return texts.mapInArrow(tokenize_and_split, "slot long, place long, tokens binary")


def _write_shards(fragments: DataFrame, url: str, layout: ShardLayout) -> None:
    """Stream sorted fragments to shard files. Writes are idempotent across task retries."""
    padding_start = layout.n_tokens % layout.sequence_length
    if padding_start:
        slot = int(layout.permutation.forward([layout.n_sequences - 1])[0])
        padding = np.full(
            layout.sequence_length - padding_start, layout.end_of_text, layout.dtype
        )
        single_row = fragments.sparkSession.range(1, numPartitions=1)
        fragments = fragments.union(
            single_row.select(*map(F.lit, (slot, padding_start, padding.tobytes())))
        )
    slots_per_shard = layout.sequences_per_shard
    stride = layout.stride
    token_bytes = layout.token_bytes

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in slices(batches, "tokens")
            for row in zip(*batch.to_pydict().values())
        )
        for shard, shard_rows in itertools.groupby(
            rows, lambda row: row[0] // slots_per_shard
        ):
            bytes_written = 0
            with published_file(f"{url}/{shard_name(shard)}") as stream:
                for slot, offset, tokens in shard_rows:
                    if (
                        bytes_written
                        != slot % slots_per_shard * stride + offset * token_bytes
                    ):
                        raise ValueError(
                            "the documents changed while they were being written"
                        )
                    bytes_written += stream.write(tokens)
            yield pa.record_batch({"n_bytes": [bytes_written]})

    # Slots are contiguous, so they can be range-partitioned without a sampling pass.
    shards_per_task = -(-layout.n_shards // get_shuffle_partitions(fragments))
    partition_id = F.floor(F.col("slot") / (slots_per_shard * shards_per_task)).cast(
        "int"
    )
    partitioned = fragments.repartitionById(
        -(-layout.n_shards // shards_per_task), partition_id
    )
    shard_sizes = partitioned.sortWithinPartitions("slot", "place").mapInArrow(
        write_partition, "n_bytes long"
    )
    if shard_sizes.agg(F.sum("n_bytes")).first()[0] != layout.n_sequences * stride:
        raise ValueError("the documents changed while they were being written")


def _read_slots(
    stream: pa.NativeFile, slots: np.ndarray, layout: ShardLayout
) -> pa.RecordBatch:
    shards, row_indices = np.divmod(slots, layout.sequences_per_shard)
    data = stream.read_at(
        len(slots) * layout.stride, int(row_indices[0]) * layout.stride
    )
    if len(data) != len(slots) * layout.stride:
        raise ValueError(f"{shard_name(shards[0])} is cut short")
    bounds = np.arange(len(slots) + 1) * layout.stride
    sequence_ids = layout.permutation.inverse(slots)
    seq_len = layout.sequence_length
    return pa.record_batch(
        {
            "slot": slots,
            "shard": shards,
            "byte_offset": row_indices * layout.stride,
            "sequence_id": sequence_ids,
            "n_tokens": np.minimum(layout.n_tokens - sequence_ids * seq_len, seq_len),
            "tokens": arrays.to_binary_array(
                np.frombuffer(data, np.uint8), bounds
            ).cast(pa.binary()),
        }
    )
