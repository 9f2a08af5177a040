"""Exact medians of decimal amounts, for groups of any size."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planwright.functions.amounts import magnitude_bucket, sum_or_zero
from planwright.operators.joins import lookup_join, semi_join, anti_join
from planwright.operators.spreading import repartition_by_keys
from planwright.sources.scratch import broadcast_if_small, materialize

# Each histogram band is about 5% wide.
MAGNITUDES_PER_BAND = 50
WINDOW_ROWS = 100_000


def group_medians(
    rows: DataFrame, keys: Sequence[str], amount_col: str, name: str
) -> DataFrame:
    """Return ``group_rows`` and the median of ``amount_col``, aliased as ``name``, for each key.

    Amounts must not be null. Rows are first counted in histogram bands by magnitude. Only the
    distinct amounts in the median's band are then ranked, so no task processes a whole group.
    """
    banded_df = rows.withColumn(
        "band", F.floor(magnitude_bucket(F.col(amount_col)) / MAGNITUDES_PER_BAND)
    )
    first_rank = F.col("last") - F.col("count") + 1
    last_rank = F.col("last")
    group_window = Window.partitionBy(*keys)
    median_bands_df = broadcast_if_small(
        banded_df.groupBy(*keys, "band")
        .count()
        .withColumn("last", F.sum("count").over(group_window.orderBy("band")))
        .withColumn("group_rows", F.sum("count").over(group_window))
        .filter(_covers_median_rank(first_rank, last_rank))
        .select(*keys, "band", "group_rows", (first_rank - 1).alias("below"))
    )
    band_window = Window.partitionBy(*keys, "band").orderBy(amount_col)
    return (
        lookup_join(
            banded_df.select(*keys, "band", amount_col),
            median_bands_df,
            [*keys, "band"],
            "inner",
        )
        .groupBy(*median_bands_df.columns, amount_col)
        .count()
        .withColumn("last", F.col("below") + F.sum("count").over(band_window))
        .filter(_covers_median_rank(first_rank, last_rank))
        .groupBy(*keys, "group_rows")
        .agg(_midpoint(F.min(amount_col), F.max(amount_col)).alias(name))
    )


def with_median(
    rows: DataFrame, keys: Sequence[str], amount_col: str, name: str
) -> DataFrame:
    """Add ``group_rows`` and the group's median to each row, for groups of any size.

    Groups of up to ``WINDOW_ROWS`` rows are ranked in a window, which needs only one shuffle.
    Larger groups use histogram bands, and their few medians are broadcast-joined to the rows.
    """
    rows = rows.drop("group_rows")
    count = F.col("count")
    sizes_df = materialize(rows.groupBy(*keys).count())
    small_row_count = sum_or_zero(F.when(count <= WINDOW_ROWS, count))
    n_small_rows, n_large_groups = sizes_df.agg(
        small_row_count, F.count_if(count > WINDOW_ROWS)
    ).first()
    if not n_large_groups:
        return _with_ranked_median(
            repartition_by_keys(rows, keys, n_small_rows), keys, amount_col, name
        )

    hot_keys_df = F.broadcast(sizes_df.filter(count > WINDOW_ROWS))
    small_df = repartition_by_keys(
        anti_join(rows, hot_keys_df, keys), keys, n_small_rows
    )
    large_df = semi_join(rows, hot_keys_df, keys)
    medians_df = broadcast_if_small(group_medians(large_df, keys, amount_col, name))
    return _with_ranked_median(small_df, keys, amount_col, name).unionByName(
        lookup_join(large_df, medians_df, keys)
    )


def _with_ranked_median(
    rows: DataFrame, keys: Sequence[str], amount_col: str, name: str
) -> DataFrame:
    rank_window = Window.partitionBy(*keys).orderBy(amount_col)
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank = F.col("_median_rank")
    middle_value = F.when(_covers_median_rank(rank, rank), F.col(amount_col))
    rank_exprs = {
        "group_rows": F.count("*").over(group_window),
        "_median_rank": F.row_number().over(rank_window),
    }
    median = _midpoint(
        F.min(middle_value).over(group_window), F.max(middle_value).over(group_window)
    )
    return rows.withColumns(rank_exprs).withColumn(name, median).drop("_median_rank")


def _covers_median_rank(first: Column, last: Column) -> Column:
    """Return whether the ranks from ``first`` to ``last`` include a median rank of the group."""
    return (last * 2 >= F.col("group_rows")) & ((first - 1) * 2 <= F.col("group_rows"))


def _midpoint(low: Column, high: Column) -> Column:
    return (low + high) * F.lit(Decimal("0.5"))
