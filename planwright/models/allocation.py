"""Allocate each pillar's top-down target pro rata to closed sales by the largest remainder method."""

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from planwright.functions.amounts import magnitude_bucket, sum_or_zero
from planwright.operators.joins import lookup_join, semi_join, anti_join
from planwright.operators.ordering import with_running_aggregates
from planwright.operators.targets import closed_values
from planwright.sources.schemas import (
    PRICE_SERIES_KEY,
    SLICE_KEY,
    TARGET_INTEGRATED,
    TARGET_LANDING,
)
from planwright.sources.scratch import broadcast_if_small, materialize
from planwright.sources.warehouse import read_table

GOAL_KEYS = ["snapshot_period", "pillar", "target_period"]
INTEGER_DECIMAL_TYPE = "decimal(38,0)"
RANK_AGGREGATES = {"rank": (F.sum, "one")}

# goal * base can overflow decimal precision, so the goal is processed in eight-digit chunks.
PART_DIGITS, GOAL_DIGITS = 8, 32

# Approximate number of shares ranked per task. A slice with more (goals * recipients) is large.
TASK_SHARES = 100_000

# Large slices rank remainders in range buckets with a relative width of about one third,
# so that no single task sorts all rows of a goal.
MAGNITUDES_PER_BAND = 300


def allocate(integrated_df: DataFrame, landing_df: DataFrame) -> DataFrame:
    """Allocate each positive goal, to the cent, in proportion to closed sales up to its snapshot.

    Shares are rounded down and leftover cents go to the largest remainders, with ties broken by
    ascending customer and category. A goal without recipients keeps its full amount in one row
    with a null customer and category.
    """
    goals = materialize(
        integrated_df.dropna(subset=GOAL_KEYS)
        .groupBy(*GOAL_KEYS)
        .agg(_to_cents(F.round(F.sum("gsv"), 2)).alias("goal"))
        .filter(F.col("goal") > 0)
    )
    recipients = materialize(
        closed_values(landing_df, ["pillar", *PRICE_SERIES_KEY])
        .join(goals.select(*SLICE_KEY).distinct(), "pillar")
        .filter(F.col("target_period") <= F.col("snapshot_period"))
        .groupBy(*SLICE_KEY, *PRICE_SERIES_KEY)
        .agg(F.sum("closed_gsv").cast("decimal(28,2)").alias("base_gsv"))
        .filter(F.col("base_gsv") > 0)
    )
    totals = recipients.groupBy(*SLICE_KEY).agg(
        _total_base_cents().alias("total"), F.count("*").alias("pairs")
    )
    slice_stats = materialize(
        lookup_join(goals.groupBy(*SLICE_KEY).count(), totals, SLICE_KEY)
    )
    share_count = F.col("count") * F.coalesce("pairs", F.lit(1))
    large_slices = broadcast_if_small(
        slice_stats.filter(share_count > TASK_SHARES).select(*SLICE_KEY, "total")
    )
    (small_share_count,) = (
        slice_stats.filter(share_count <= TASK_SHARES)
        .agg(sum_or_zero(share_count))
        .first()
    )

    ranked_small = _rank_small_slices(
        anti_join(goals, large_slices, SLICE_KEY),
        anti_join(recipients, large_slices, SLICE_KEY),
        small_share_count,
    )
    ranked_large = _rank_large_slices(
        lookup_join(goals, large_slices, SLICE_KEY, "inner"),
        semi_join(recipients, large_slices, SLICE_KEY),
    )
    allocated_cents = F.col("share") + (F.col("rank") <= F.col("spare")).cast("int")
    allocated_gsv = (
        allocated_cents.cast(f"decimal({GOAL_DIGITS},0)") * Decimal("0.01")
    ).cast("decimal(32,2)")
    return ranked_small.unionByName(ranked_large).select(
        *GOAL_KEYS,
        "claim.customer",
        "claim.category_code",
        "base_gsv",
        allocated_gsv.alias("allocated_gsv"),
    )


def _rank_small_slices(
    goals: DataFrame, recipients: DataFrame, share_count: int
) -> DataFrame:
    """Return small slices' shares with their ``rank`` and their goal's leftover cents (``spare``).

    ``share_count`` is used to choose the number of partitions. Only goals and recipients are
    shuffled: they are co-partitioned, so the join output is ranked without another shuffle.
    """
    parallelism = goals.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(2, parallelism, math.ceil(share_count / TASK_SHARES))
    total = _total_base_cents().over(Window.partitionBy(*SLICE_KEY))
    bases = recipients.repartition(num_partitions, *SLICE_KEY).withColumn(
        "total", total
    )
    shares = _compute_shares_and_claims(
        goals.repartition(num_partitions, *SLICE_KEY).join(bases, SLICE_KEY, "left")
    )
    leftover_cents = F.col("goal") - F.sum("share").over(Window.partitionBy(*GOAL_KEYS))
    return with_running_aggregates(
        shares, GOAL_KEYS, "claim", None, RANK_AGGREGATES
    ).withColumn("spare", leftover_cents.cast("long"))


def _rank_large_slices(goals: DataFrame, recipients: DataFrame) -> DataFrame:
    """Return large slices' shares with their ``rank`` and their goal's leftover cents (``spare``).

    ``goals`` must include the slice's ``total``. Shares are shuffled once.
    """
    shares = materialize(
        _compute_shares_and_claims(lookup_join(goals, recipients, SLICE_KEY))
    )
    leftover_cents = shares.groupBy(*GOAL_KEYS).agg(
        (F.max("goal") - F.sum("share")).cast("long").alias("spare")
    )
    # The leftover row has a null claim and sorts first, so the running max propagates it to all
    # rows of its goal.
    return with_running_aggregates(
        shares.unionByName(leftover_cents, allowMissingColumns=True),
        GOAL_KEYS,
        "claim",
        F.floor(magnitude_bucket(F.col("claim.smallness")) / MAGNITUDES_PER_BAND),
        RANK_AGGREGATES | {"spare": (F.max, "spare")},
        wanted=F.isnotnull("claim"),
    )


def _compute_shares_and_claims(rows: DataFrame) -> DataFrame:
    """Compute each recipient's ``share`` and ``claim``, the ascending sort key for leftover cents."""
    return _with_share_and_remainder(rows).select(
        *GOAL_KEYS,
        "goal",
        "base_gsv",
        F.coalesce("share", "goal").alias("share"),
        F.struct((-F.col("remainder")).alias("smallness"), *PRICE_SERIES_KEY).alias(
            "claim"
        ),
        F.lit(1).alias("one"),
    )


def _total_base_cents() -> Column:
    return F.sum(_to_cents(F.col("base_gsv")))


def _to_cents(amount: Column) -> Column:
    return (amount * 100).cast(INTEGER_DECIMAL_TYPE)


def _with_share_and_remainder(rows: DataFrame) -> DataFrame:
    """Add the exact ``share`` and ``remainder`` of goal * base / total, using long division."""
    digits = F.lpad(F.col("goal").cast("string"), GOAL_DIGITS, "0")
    radix, total = 10**PART_DIGITS, F.col("total")
    rows = rows.withColumns(
        dict.fromkeys(["share", "remainder"], F.lit(0).cast(INTEGER_DECIMAL_TYPE))
    )
    for start in range(0, GOAL_DIGITS, PART_DIGITS):
        chunk = F.substring(digits, start + 1, PART_DIGITS).cast("int")
        dividend = F.col("remainder") * radix + chunk * _to_cents(F.col("base_gsv"))
        quotient = F.call_function("div", dividend, total)
        rows = rows.withColumns(
            {"share": F.col("share") * radix + quotient, "remainder": dividend % total}
        )
    return rows.drop("total")


def allocate_top_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each pillar's promoted totals to its customers and categories by closed sales."""
    return allocate(
        read_table(spark, data_dir, TARGET_INTEGRATED),
        read_table(spark, data_dir, TARGET_LANDING),
    )
