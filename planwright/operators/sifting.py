"""Filter a large table by a list of keys without shuffling its rows.

Intended for keys shared by many rows, such as slice keys. A small key list is broadcast directly.
A large one is broadcast as a Bloom filter of bounded size, and false positives are identified
among the table's distinct keys and removed, so the result is exact. Rows that pass the filter are
shuffled only if there are too many false positives to broadcast.

Key comparison is null-safe. The input is read twice, so it must be deterministic.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planwright.llm.bloom import BloomFilter
from planwright.operators.joins import semi_join, anti_join
from planwright.sources.scratch import BROADCAST_ROWS, broadcast_if_small, materialize


def filter_by_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys occur in ``keys_df``."""
    if keys_df.count() <= BROADCAST_ROWS:
        return semi_join(df, F.broadcast(keys_df), keys)
    return _apply_key_filter(df, keys_df, _unmatched_keys(df, keys_df, keys), keys)


def exclude_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys do not occur in ``keys_df``."""
    if keys_df.count() <= BROADCAST_ROWS:
        return anti_join(df, F.broadcast(keys_df), keys)
    return _apply_key_filter(df, _unmatched_keys(df, keys_df, keys), keys_df, keys)


def _unmatched_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    # Keys compress to a few bytes each on disk. Based on that size estimate, Spark would broadcast
    # even a large key list, or push the join below the distinct.
    return anti_join(
        materialize(df.select(*keys).distinct()), keys_df.hint("merge"), keys
    )


def _apply_key_filter(
    df: DataFrame, included: DataFrame, excluded: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows with keys in ``included``. All other keys in ``df`` must be in ``excluded``."""
    key_hash = F.xxhash64(*keys)
    bloom = BloomFilter(materialize(BloomFilter.of(included, key_hash).blocks))
    false_positives = broadcast_if_small(
        bloom.probable(excluded.select(*keys), key_hash)
    )
    return anti_join(bloom.probable(df, key_hash), false_positives, keys)
