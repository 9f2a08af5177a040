"""Word shingle sets and exact filters for pruning Jaccard similarity candidates.

If two sets are within Jaccard distance ``e``, at most a fraction ``e`` of either is missing from
the other. A set with a larger fraction of unique shingles therefore has no matches, and matching
sets must share one of their rarest shingles. Pivot-based pruning cannot detect this because
unrelated texts are all at distance 1 from each other.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from planwright.llm import arrays
from planwright.llm.frames import slices
from planwright.llm.memory import with_memory_release
from planwright.operators.components import connected_components

BUCKET_SHINGLES = 2_000_000
MIN_BUCKETS = 64
# Pruning a set requires proving that over a fraction e of its shingles are unique. Sampling this
# multiple of e from the hash space suffices for texts with up to 60% quoted content. The remaining
# texts are compared in full.
PROOF_MARGIN = 2.5


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with offsets.

    ASCII letters are lowercased. A non-empty text shorter than ``width`` words yields one shingle.
    """
    words, doc_indices = arrays.split_words(pc.ascii_lower(texts))
    vocabulary, vocab_indices = arrays.distinct(words)
    word_counts = np.bincount(doc_indices, minlength=len(texts))
    # Zero-pad each text so that no window crosses into the next one.
    padded = np.zeros(len(words) + width * (len(texts) + 1), np.uint64)
    padded[np.arange(len(words)) + width * doc_indices] = arrays.hash_strings(
        vocabulary
    )[vocab_indices]
    hashes = padded[:-width]
    for step in range(1, width):
        hashes = arrays.splitmix64(hashes) + padded[step : step - width]

    starts = arrays.lengths_to_offsets(word_counts + width)
    lengths = np.maximum(word_counts - width + 1, word_counts > 0)
    sorted_hashes = [
        np.sort(hashes[start : start + length])
        for start, length in zip(starts, lengths)
    ]
    sets = [values[arrays.run_offsets(values)[:-1]] for values in sorted_hashes]
    return np.concatenate([hashes[:0], *sets]), arrays.lengths_to_offsets(
        [len(values) for values in sets]
    )


def count_unique_shingles(
    docs: DataFrame, width: int, radius: float, n_shingles: int
) -> DataFrame:
    """Return ``n_private`` per ``doc_id``, a lower bound on the shingles found in no other row.

    Hashes are shuffled in packed rows to buckets of bounded size, based on the corpus total
    ``n_shingles``. A shingle shared by many documents is emitted once per batch slice. Only 32 bits
    of each hash are shuffled; collisions are safe because they can only lower the bound.
    """
    sample_fraction = min(1.0, PROOF_MARGIN * radius)
    n_buckets = max(
        MIN_BUCKETS, math.ceil(sample_fraction * n_shingles / BUCKET_SHINGLES)
    )

    def bucket_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, offsets = shingle_sets(batch["text"], width)
            is_sampled = hashes <= np.uint64(
                min(int(sample_fraction * 2**64), 2**64 - 1)
            )
            doc_indices = arrays.offsets_to_parent_indices(offsets)[is_sampled]
            yield _pack_by_bucket(
                hashes[is_sampled], doc_indices, batch["doc_id"], n_buckets
            )

    packed_schema = (
        "bucket long, hashes array<int>, "
        "doc_ids array<long>, shared array<boolean>, run_lengths array<int>"
    )
    return (
        docs.select(F.col("doc_id").cast("long"), "text")
        .mapInArrow(bucket_shingles, packed_schema)
        .groupBy("bucket")
        .applyInArrow(
            with_memory_release(_count_unique_in_bucket), "doc_id long, n_private long"
        )
        .groupBy("doc_id")
        .agg(F.sum("n_private").alias("n_private"))
    )


def assign_candidate_regions(sets: DataFrame, min_percent: int) -> DataFrame:
    """Assign each ``node`` to a ``region`` containing all its matches.

    Nodes without matches may be omitted. Shingles are ranked by document frequency (``holders``),
    then by the lowest node containing them (``leader``). Matching sets have their rarest common
    shingle in both prefixes, and their overlap is bounded by the suffix starting at that shingle.
    Sets are therefore connected only if their prefixes share a rank and their sizes are compatible.
    A phrase that unrelated texts share by chance rarely passes both filters.
    """
    size = F.col("size")
    rank_columns = ("holders", "leader")
    by_frequency_desc = Window.partitionBy("node").orderBy(*map(F.desc, rank_columns))
    by_size = Window.partitionBy(*rank_columns).orderBy("size", "node")
    # Upper bound on the size of a matching set, scaled by ``min_percent``.
    size_bound = (100 + min_percent) * F.col("suffix") - min_percent * size
    max_prior_bound = F.max(size_bound).over(
        by_size.rowsBetween(Window.unboundedPreceding, -1)
    )
    edges = (
        _ranked_shingles(sets)
        .repartition("node")
        .groupBy("node", "size", *rank_columns)
        .agg(F.sum("count").alias("count"))
        .withColumn("suffix", F.sum("count").over(by_frequency_desc))
        .filter(100 * F.col("suffix") >= min_percent * size)
        .withColumn("gap", max_prior_bound < min_percent * size)
        .withColumn("run", F.count_if("gap").over(by_size))
        .select(
            "node",
            F.min("node").over(Window.partitionBy(*rank_columns, "run")).alias("first"),
        )
    )
    components = connected_components(edges)
    return components.union(components.select("root", "root").distinct()).toDF(
        "node", "region"
    )


def _ranked_shingles(sets: DataFrame) -> DataFrame:
    """Return partial counts of each set's shared shingles, grouped by ``holders`` and ``leader``.

    Hashes are truncated to 32 bits and shuffled once in packed rows. Colliding shingles get the
    same rank, so the ordering remains consistent across all sets.
    """
    n_shingles = sets.agg(F.sum("size")).first()[0] or 0
    n_buckets = max(MIN_BUCKETS, math.ceil(n_shingles / BUCKET_SHINGLES))

    def bucket_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "shingles"):
            hashes = batch["shingles"].flatten().to_numpy()
            node_indices = arrays.offsets_to_parent_indices(
                arrays.lengths_to_offsets(batch["size"].to_numpy())
            )
            keys = (hashes >> 32) % n_buckets * len(batch) + node_indices
            order = np.argsort(keys)
            run_offsets = arrays.run_offsets(keys[order])
            buckets, node_indices = np.divmod(keys[order][run_offsets[:-1]], len(batch))
            row_offsets = arrays.run_offsets(buckets)
            yield pa.record_batch(
                {
                    "bucket": buckets[row_offsets[:-1]],
                    "hashes": pa.ListArray.from_arrays(
                        run_offsets[row_offsets], hashes[order].astype(np.int32)
                    ),
                    "nodes": pa.ListArray.from_arrays(
                        row_offsets, batch["node"].take(node_indices)
                    ),
                    "sizes": pa.ListArray.from_arrays(
                        row_offsets, batch["size"].take(node_indices)
                    ),
                    "run_lengths": pa.ListArray.from_arrays(
                        row_offsets, np.diff(run_offsets).astype(np.int32)
                    ),
                }
            )

    packed_schema = (
        "bucket long, hashes array<int>, "
        "nodes array<long>, sizes array<long>, run_lengths array<int>"
    )
    counts_schema = "node long, size long, holders long, leader long, count long"
    return (
        sets.select("node", "size", "shingles")
        .mapInArrow(bucket_shingles, packed_schema)
        .groupBy("bucket")
        .applyInArrow(with_memory_release(_count_ranks), counts_schema)
    )


def _count_ranks(bucket: pa.Table) -> pa.Table:
    hashes, nodes, sizes, run_lengths = (
        pc.list_flatten(bucket[name]).to_numpy()
        for name in ("hashes", "nodes", "sizes", "run_lengths")
    )
    nodes, first_indices, inverse_indices = np.unique(
        nodes, return_index=True, return_inverse=True
    )
    order = np.argsort(hashes)
    node_indices = np.repeat(inverse_indices, run_lengths)[order]
    run_offsets = arrays.run_offsets(hashes[order])
    doc_freqs = np.diff(run_offsets)
    min_node_indices = np.minimum.reduceat(node_indices, run_offsets[:-1])
    ranks, rank_indices = np.unique(
        doc_freqs * len(nodes) + min_node_indices, return_inverse=True
    )
    keys = np.repeat(rank_indices, doc_freqs) * len(nodes) + node_indices
    keys, counts = np.unique(
        keys[np.repeat(doc_freqs > 1, doc_freqs)], return_counts=True
    )

    rank_indices, node_indices = np.divmod(keys, len(nodes))
    doc_freqs, min_node_indices = np.divmod(ranks[rank_indices], len(nodes))
    columns = [
        nodes[node_indices],
        sizes[first_indices][node_indices],
        doc_freqs,
        nodes[min_node_indices],
        counts,
    ]
    return pa.table(columns, ["node", "size", "holders", "leader", "count"])


def _pack_by_bucket(
    hashes: np.ndarray, doc_indices: np.ndarray, doc_ids: pa.Array, n_buckets: int
) -> pa.RecordBatch:
    """Pack hashes into one row per bucket, grouped into runs by document.

    Hashes found in multiple documents go into a separate run flagged as ``shared``. Only this flag
    distinguishes it from the run of a document with a null id.
    """
    order = np.argsort(hashes)
    run_offsets = arrays.run_offsets(hashes[order])
    first_indices = order[run_offsets[:-1]]
    shared_sentinel = len(doc_ids)
    hashes = hashes[first_indices]
    doc_indices = np.where(
        np.diff(run_offsets) == 1, doc_indices[first_indices], shared_sentinel
    )

    keys = ((hashes >> 32) % n_buckets).astype(np.int64) * (
        shared_sentinel + 1
    ) + doc_indices
    order = np.argsort(keys)
    run_offsets = arrays.run_offsets(keys[order])
    buckets, doc_indices = np.divmod(keys[order][run_offsets[:-1]], shared_sentinel + 1)
    row_offsets = arrays.run_offsets(buckets)
    return pa.record_batch(
        {
            "bucket": buckets[row_offsets[:-1]],
            "hashes": pa.ListArray.from_arrays(
                run_offsets[row_offsets], hashes[order].astype(np.int32)
            ),
            "doc_ids": pa.ListArray.from_arrays(
                row_offsets,
                doc_ids.take(
                    pa.array(doc_indices, mask=doc_indices == shared_sentinel)
                ),
            ),
            "shared": pa.ListArray.from_arrays(
                row_offsets, doc_indices == shared_sentinel
            ),
            "run_lengths": pa.ListArray.from_arrays(
                row_offsets, np.diff(run_offsets).astype(np.int32)
            ),
        }
    )


def _count_unique_in_bucket(bucket: pa.Table) -> pa.Table:
    hashes = pc.list_flatten(bucket["hashes"]).to_numpy()
    order = np.argsort(hashes)
    run_offsets = arrays.run_offsets(hashes[order])
    is_unique = np.zeros(len(hashes), bool)
    is_unique[order[run_offsets[:-1][np.diff(run_offsets) == 1]]] = True
    doc_offsets = arrays.lengths_to_offsets(
        pc.list_flatten(bucket["run_lengths"]).to_numpy()
    )
    counts = np.diff(arrays.lengths_to_offsets(is_unique)[doc_offsets])
    counts_table = pa.table(
        {"doc_id": pc.list_flatten(bucket["doc_ids"]), "n_private": counts}
    )
    is_shared = pc.list_flatten(bucket["shared"]).to_numpy()
    return counts_table.filter(pa.array((counts > 0) & ~is_shared))
