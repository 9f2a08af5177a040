"""Adjust landed targets towards the promoted category mix using iterative proportional fitting."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planwright.functions.periods import is_future_period
from planwright.operators.joins import lookup_join, semi_join, anti_join
from planwright.sources import schemas
from planwright.sources.scratch import materialize
from planwright.sources.warehouse import read_table

CELL_KEYS = ["snapshot_period", "customer", "category_code"]
CUSTOMER_KEYS = ["customer", "snapshot_period"]
CATEGORY_KEYS = ["category_code", "snapshot_period"]
DEFAULT_PASSES = 20
TASK_CELLS = 3_000_000


def balance_mix(
    landing: DataFrame, integrated: DataFrame, passes: int = DEFAULT_PASSES
) -> DataFrame:
    """Iteratively scale positive cells to their category's target total, then their customer's.

    A category's target total is its promoted value if positive, otherwise its landed value. A
    customer's target total is its landed value, which every pass restores. Snapshots are
    independent, so one with at most ``TASK_CELLS`` cells is shuffled once and fitted in a single
    task. Larger snapshots are distributed across the cluster, at the cost of two joins per pass.
    """
    landed = (
        landing.filter(is_future_period())
        .dropna(subset=CELL_KEYS)
        .groupBy(*CELL_KEYS)
        .agg(F.sum("gsv").alias("landed_gsv"))
        .filter(F.col("landed_gsv") > 0)
    )
    promoted = integrated.groupBy(*CATEGORY_KEYS).agg(
        F.sum("gsv").cast("double").alias("promoted")
    )
    cells = materialize(
        lookup_join(landed, promoted.filter(F.col("promoted") > 0), CATEGORY_KEYS)
    )
    snapshot_keys = ["snapshot_period"]
    large_snapshots = materialize(
        cells.groupBy(*snapshot_keys).count().filter(F.col("count") > TASK_CELLS)
    )
    if large_snapshots.isEmpty():
        return _balance_in_tasks(cells, passes)
    small_balanced = _balance_in_tasks(
        anti_join(cells, F.broadcast(large_snapshots), snapshot_keys), passes
    )
    return small_balanced.union(
        _balance_by_joins(
            semi_join(cells, F.broadcast(large_snapshots), snapshot_keys), passes
        )
    )


def _balance_in_tasks(cells: DataFrame, passes: int) -> DataFrame:
    passthrough_columns = [*CELL_KEYS, "landed_gsv"]

    def balance_snapshot(snapshot: pa.Table) -> pa.Table:
        category_ids, customer_ids = (
            snapshot[key].combine_chunks().dictionary_encode().indices.to_numpy()
            for key in ("category_code", "customer")
        )
        values, promoted = snapshot["value"].to_numpy(), snapshot["promoted"].to_numpy()
        category_targets, customer_targets = (
            np.bincount(ids, values) for ids in (category_ids, customer_ids)
        )
        has_promoted = ~np.isnan(promoted)
        category_targets[category_ids[has_promoted]] = promoted[has_promoted]
        for ids, targets in [
            (category_ids, category_targets),
            (customer_ids, customer_targets),
        ] * passes:
            values = values * (targets / np.bincount(ids, values))[ids]
        return snapshot.select(passthrough_columns).append_column(
            "balanced_gsv", pa.array(values)
        )

    cells = cells.withColumn("value", F.col("landed_gsv").cast("double"))
    schema = cells.select(
        *passthrough_columns, F.col("value").alias("balanced_gsv")
    ).schema
    return cells.groupBy("snapshot_period").applyInArrow(balance_snapshot, schema)


def _balance_by_joins(cells: DataFrame, passes: int) -> DataFrame:
    """Balance using joins. Each pass updates only category and customer factors, not the cells."""
    value = F.col("landed_gsv").cast("double")

    def compute_factors(
        weighted: DataFrame, keys: list[str], target_total: Column
    ) -> DataFrame:
        """Compute each group's scale factor. The materialised size determines if it is broadcast."""
        factor = target_total / F.sum(value * F.col("factor"))
        return materialize(weighted.groupBy(*keys).agg(factor.alias("factor")))

    customer_weighted = cells.withColumn("factor", F.lit(1.0))
    for _ in range(passes):
        category_factors = compute_factors(
            customer_weighted,
            CATEGORY_KEYS,
            F.coalesce(F.max("promoted"), F.sum(value)),
        )
        customer_factors = compute_factors(
            lookup_join(cells, category_factors, CATEGORY_KEYS),
            CUSTOMER_KEYS,
            F.sum(value),
        )
        customer_weighted = lookup_join(cells, customer_factors, CUSTOMER_KEYS)
    joined = lookup_join(
        customer_weighted,
        category_factors.withColumnRenamed("factor", "by_category"),
        CATEGORY_KEYS,
    )
    balanced = value * F.col("by_category") * F.col("factor")
    return joined.select(*CELL_KEYS, "landed_gsv", balanced.alias("balanced_gsv"))


def balance_target_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust landed targets towards the promoted category mix, preserving each customer's total."""
    return balance_mix(
        read_table(spark, data_dir, schemas.TARGET_LANDING),
        read_table(spark, data_dir, schemas.TARGET_INTEGRATED),
    )
