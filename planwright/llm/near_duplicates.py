"""Near-duplicate document detection using an exact Jaccard join on word shingles.

Documents that provably have no match are pruned, and documents with identical shingle sets are
collapsed into one node. Nodes are partitioned into regions that no link crosses, and ``MetricJoin``
finds the links within each. Nothing is sampled or capped; shingles are compared by 64-bit hashes.

Results are joined back on the row key after a Bloom prefilter, so most unmatched texts are never
shuffled. The input is scanned several times and must return the same rows each time.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planwright.llm import arrays
from planwright.llm.bloom import BloomFilter
from planwright.llm.frames import (
    null_safe_join,
    row_key_columns,
    unique_column_name,
    with_arrow_columns,
)
from planwright.llm.metric_join import MetricJoin
from planwright.llm.shingles import (
    assign_candidate_regions,
    count_unique_shingles,
    shingle_sets,
)
from planwright.operators.components import connected_components
from planwright.operators.joins import lookup_join
from planwright.sources.scratch import materialize

IDENTITY_COLUMNS = ("doc_id", "text_hash")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_size: int = 5,
    join: MetricJoin = MetricJoin(min_percent=80),
) -> DataFrame:
    """Return each row's key, ``n_shingles``, ``component_id``, ``n_links`` and ``is_first``.

    ``component_id`` is the minimum ``doc_id`` in the connected component, ``n_links`` counts
    directly linked documents, and ``is_first`` marks the group's representative.

    Null or blank texts have no shingles and no links. Repeated rows are duplicates of each other,
    so at most one is the representative. Rows with null ids are included, but represent a group
    only if all its ids are null, in which case ``component_id`` is null. Different texts with the
    same id are treated as different documents.
    """
    members = _fingerprint_documents(docs, shingle_size, join)
    candidates = members.filter("suspect")
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), *IDENTITY_COLUMNS, "serial"
    )
    classes = materialize(
        candidates.groupBy("fingerprint")
        .agg(F.count("*").alias("copies"), F.min(sort_key).alias("first"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    sets = _class_shingle_sets(docs, classes, shingle_size)
    regions = assign_candidate_regions(sets, join.min_percent)
    links = join.links(null_safe_join(sets, [F.col("node")], regions, "inner"))

    columns = (*IDENTITY_COLUMNS, "n_shingles")
    grouped = lookup_join(
        candidates, _assign_groups(classes, links), ["fingerprint"]
    ).select(
        *columns,
        F.col("first.doc_id").alias("component_id"),
        "n_links",
        (sort_key == F.col("first")).alias("is_first"),
    )
    singletons = members.filter(~F.col("suspect")).select(
        *columns, "doc_id", F.lit(0), F.lit(True)
    )
    return grouped.union(singletons)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_size: int = 5,
    join: MetricJoin = MetricJoin(min_percent=80),
) -> DataFrame:
    """Keep one representative per group, with all its columns. All blank texts are kept.

    Ties between rows with the same id and text are broken arbitrarily.
    """
    duplicate_keys = materialize(
        near_duplicate_groups(docs, shingle_size, join)
        .groupBy(*IDENTITY_COLUMNS)
        .agg(
            F.bool_or("is_first").alias("one_stays"),
            F.bool_and("is_first").alias("all_stay"),
        )
        .filter(~F.col("all_stay"))
    )
    bloom = BloomFilter.of(duplicate_keys, F.xxhash64(*IDENTITY_COLUMNS))
    key_hash = F.xxhash64(*row_key_columns())
    candidates = bloom.probable(docs, key_hash)
    false_positives = null_safe_join(
        candidates,
        row_key_columns(),
        duplicate_keys.select(*IDENTITY_COLUMNS),
        "left_anti",
    )

    representative_keys = duplicate_keys.filter("one_stays").select(*IDENTITY_COLUMNS)
    hash_col = unique_column_name(docs)
    deduplicated = (
        null_safe_join(candidates, row_key_columns(), representative_keys, "left_semi")
        .withColumn(hash_col, F.xxhash64("text"))
        .dropDuplicates(["doc_id", hash_col])
        .drop(hash_col)
    )
    return bloom.impossible(docs, key_hash).union(false_positives).union(deduplicated)


def _fingerprint_documents(
    docs: DataFrame, shingle_size: int, join: MetricJoin
) -> DataFrame:
    """Compute each row's key, serial number, shingle count, fingerprint and candidate flag."""

    def compute_fingerprints(texts: pa.Array) -> tuple:
        hashes, offsets = shingle_sets(texts, shingle_size)
        digests = [
            xxhash.xxh3_128_digest(part.tobytes())
            for part in np.split(hashes, offsets[1:-1])
        ]
        return np.diff(offsets), digests

    keyed = docs.select(
        *row_key_columns(), F.monotonically_increasing_id().alias("serial"), "text"
    )
    schema = "n_shingles long, fingerprint binary"
    members = materialize(
        with_arrow_columns(
            keyed, [F.col("text")], schema, compute_fingerprints, drop=["text"]
        )
    )
    total_shingles = members.agg(F.sum("n_shingles")).first()[0] or 0
    unique_counts = count_unique_shingles(
        docs, shingle_size, join.space.radius, total_shingles
    )

    # The sum over all rows with the same id is an upper bound on each row's shared shingle count.
    shared_counts = (
        members.select("doc_id", "n_shingles")
        .union(unique_counts.select("doc_id", -F.col("n_private")))
        .groupBy("doc_id")
        .agg(F.sum("n_shingles").alias("n_shared"))
    )
    n_shingles = F.col("n_shingles")
    is_candidate = (n_shingles > 0) & (
        100 * F.col("n_shared") >= join.min_percent * n_shingles
    )
    return materialize(
        lookup_join(members, shared_counts, ["doc_id"]).withColumn(
            "suspect", is_candidate
        )
    )


def _class_shingle_sets(
    docs: DataFrame, classes: DataFrame, shingle_size: int
) -> DataFrame:
    """Compute the shingle set of each equivalence class from its representative's text."""

    def compute_shingles(texts: pa.Array) -> tuple:
        hashes, offsets = shingle_sets(texts, shingle_size)
        return np.diff(offsets), arrays.to_list_array(hashes.view(np.int64), offsets)

    representatives = classes.select(
        "first.doc_id", "first.text_hash", "node", "copies"
    )
    bloom = BloomFilter.of(representatives, F.xxhash64(*IDENTITY_COLUMNS))
    candidates = bloom.probable(
        docs.select("doc_id", "text"), F.xxhash64(*row_key_columns())
    )
    texts = null_safe_join(
        candidates, row_key_columns(), representatives, "inner"
    ).dropDuplicates(["node"])
    schema = "size long, shingles array<long>"
    sets = with_arrow_columns(
        texts, [F.col("text")], schema, compute_shingles, drop=["doc_id", "text"]
    )
    return materialize(sets)


def _assign_groups(classes: DataFrame, links: DataFrame) -> DataFrame:
    """Return the group representative and per-document link count for each fingerprint."""
    roots = connected_components(links.select("node", "root"))
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    nodes = classes.join(roots, "node", "left").join(degrees, "node", "left")
    nodes = nodes.withColumns(
        {
            "root": F.coalesce("root", "node"),
            "n_links": F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1,
        }
    )
    representatives = nodes.groupBy("root").agg(F.min("first").alias("first"))
    return lookup_join(
        nodes.select("fingerprint", "root", "n_links"), representatives, ["root"]
    )
