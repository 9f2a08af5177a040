"""Repartition by key, scaling the partition count so task size does not grow with the table."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

MIN_TASK_ROWS, TASK_ROWS = 20_000, 500_000


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> DataFrame:
    """Shuffle ``df`` once for all downstream aggregations and windows whose keys include ``keys``.

    Intended for small groups, where map-side aggregation saves little and holds an entire input
    split in memory, potentially many millions of highly compressed rows. The number of partitions
    scales with ``row_count``, which is computed if not provided.
    """
    row_count = df.count() if row_count is None else row_count
    parallelism = min(
        df.sparkSession.sparkContext.defaultParallelism, row_count // MIN_TASK_ROWS
    )
    # With a single partition, Spark discards the hash partitioning and would shuffle again.
    return df.repartition(max(2, parallelism, math.ceil(row_count / TASK_ROWS)), *keys)


def prepare_shuffle_hash_join(
    df: DataFrame, keys: Sequence[Column | str], row_count: int
) -> DataFrame:
    """Split ``df`` by ``keys`` into small partitions for the build side of a shuffle hash join.

    The probe side is shuffled to the same partitions and streamed. It is never sorted, so it does
    not spill regardless of its size.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(2, parallelism, math.ceil(row_count / TASK_ROWS)), *keys
    ).hint("shuffle_hash")
