"""Estimates from bounded-size sketches, for tables too large to count or sort exactly.

Distinct counts use theta sketches. A merged sketch retains the smallest hashes seen, so its
estimate depends only on the set of values, regardless of order or duplicates.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from planwright.functions.digests import row_digest
from planwright.functions.periods import in_snapshot
from planwright.operators.actions import in_planning_module
from planwright.sources import schemas
from planwright.sources.warehouse import Warehouse, read_table

# 2**14 hashes take 128 KiB and give a standard error of 0.8%.
SKETCH_BITS = 14

# Number of input partitions whose sketches are pre-merged before the final single-task merge.
SPLITS_PER_MERGE = 256

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
# The KLL sketch is exact up to this many values; beyond that, its rank error is about 0.01%.
QUANTILE_SKETCH_SIZE = 8192

# Tracking 2,000 members bounds the count error at 0.1% of all rows. A 0.75% threshold therefore
# includes every member with at least 1% of the rows and none with less than 0.5%.
HEAVY_HITTER_DIMENSIONS = ["pillar", "customer", "category_code"]
HEAVY_HITTER_MAX_TRACKED = 2000
HEAVY_HITTER_MIN_SHARE = 0.0075

ACTIVE_WINDOW_DAYS = 28

CARDINALITY_SUMMARY = schemas.unpartitioned(
    "plan_breadth_summary",
    snapshot_period="string",
    row_count="bigint",
    customers="binary",
    product_lines="binary",
)


def _merge_group() -> Column:
    return F.floor(F.spark_partition_id() / SPLITS_PER_MERGE).alias("merge_group")


def _build_sketches(rows: DataFrame, key: str, **values: Column) -> DataFrame:
    """Aggregate ``row_count`` and a theta sketch of each of ``values`` per key."""
    # Hash the values first because sketches ignore empty strings.
    hashes = {
        name: F.when(value.isNotNull(), F.xxhash64(value))
        for name, value in values.items()
    }
    return (
        rows.select("*", _merge_group())
        .groupBy(key, "merge_group")
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.theta_sketch_agg(hashes[name], SKETCH_BITS).alias(name)
                for name in values
            ),
        )
        .groupBy(key)
        .agg(
            F.sum("row_count").alias("row_count"),
            *(_union_sketches(name).alias(name) for name in values),
        )
    )


def _union_sketches(sketch_col: str) -> Column:
    return F.theta_union_agg(sketch_col, SKETCH_BITS)


def summarize_cardinality(landing: DataFrame) -> DataFrame:
    """Compute each snapshot's row count and sketches of its customers and product lines."""
    product_line_keys = ["customer", "category_code", "bag_size", "species"]
    return _build_sketches(
        landing.dropna(subset=["snapshot_period", "customer"]),
        "snapshot_period",
        customers=F.col("customer"),
        product_lines=row_digest(product_line_keys),
    )


def estimate_cardinality(summaries: DataFrame) -> DataFrame:
    """Estimate per-snapshot and cumulative distinct counts. The window has one row per snapshot."""
    sketch_cols = ["customers", "product_lines"]
    running_window = Window.orderBy("snapshot_period").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return summaries.select(
        "snapshot_period",
        "row_count",
        *(F.theta_sketch_estimate(name).alias(name) for name in sketch_cols),
        *(
            F.theta_sketch_estimate(_union_sketches(name).over(running_window)).alias(
                f"{name}_to_date"
            )
            for name in sketch_cols
        ),
    )


def update_plan_breadth(warehouse: Warehouse, snapshot: str | None = None) -> DataFrame:
    """Refresh sketches and estimate distinct customers and product lines per snapshot and to date.

    If ``snapshot`` is given, only that snapshot is recomputed; the rest reuse stored sketches.
    """
    table = warehouse.open(CARDINALITY_SUMMARY)
    if snapshot is None:
        table.overwrite(summarize_cardinality(warehouse.read(schemas.TARGET_LANDING)))
    else:
        refreshed = summarize_cardinality(
            warehouse.read_snapshot(schemas.TARGET_LANDING, snapshot)
        )
        table.overwrite(
            table.read().filter(~in_snapshot(snapshot)).unionByName(refreshed)
        )
    return estimate_cardinality(table.read())


def rehearse_plan_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run ``update_plan_breadth`` for all snapshots, writing to a scratch directory."""
    return update_plan_breadth(Warehouse.scratch(spark, data_dir))


def estimate_quantiles(landing: DataFrame) -> DataFrame:
    """Estimate the ``QUANTILES`` of landing GSV per pillar and product type.

    The sketches store whole cents as 64-bit integers, so amounts lose no precision.
    """
    sketch = F.kll_sketch_agg_bigint(
        (F.col("gsv") * 100).cast("long"), QUANTILE_SKETCH_SIZE
    )

    def get_quantile(probability: float) -> Column:
        cents = F.kll_sketch_get_quantile_bigint(sketch, F.lit(probability))
        return (cents * F.lit(Decimal("0.01"))).cast("decimal(18,2)")

    return (
        landing.filter(F.isnotnull("gsv"))
        .groupBy("pillar", "product_type")
        .agg(
            F.count("*").alias("row_count"),
            *(
                get_quantile(probability).alias(name)
                for name, probability in QUANTILES.items()
            ),
        )
    )


def approx_gsv_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail GSV quantiles for use as upload validation thresholds."""
    return estimate_quantiles(read_table(spark, data_dir, schemas.TARGET_LANDING))


def estimate_heavy_hitters(landing: DataFrame) -> DataFrame:
    """Find dimension members that account for about 1% or more of all rows, in a single pass."""
    top_k = int(1 / HEAVY_HITTER_MIN_SHARE) * 2
    combine_expr = f"approx_top_k_combine(summary, {HEAVY_HITTER_MAX_TRACKED})"
    return (
        landing.select(_merge_group(), *HEAVY_HITTER_DIMENSIONS)
        .unpivot("merge_group", HEAVY_HITTER_DIMENSIONS, "dimension", "member")
        .groupBy("dimension", "merge_group")
        .agg(
            F.count("*").alias("rows"),
            F.expr(
                f"approx_top_k_accumulate(member, {HEAVY_HITTER_MAX_TRACKED})"
            ).alias("summary"),
        )
        .groupBy("dimension")
        .agg(
            F.sum("rows").alias("total_rows"),
            F.expr(f"approx_top_k_estimate({combine_expr}, {top_k})").alias("frequent"),
        )
        .select(
            "dimension",
            F.inline("frequent").alias("member", "estimated_rows"),
            "total_rows",
        )
        .filter(F.isnotnull("member"))
        .filter(F.col("estimated_rows") >= F.col("total_rows") * HEAVY_HITTER_MIN_SHARE)
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent pillars, customers and categories in the landing table."""
    return estimate_heavy_hitters(read_table(spark, data_dir, schemas.TARGET_LANDING))


def estimate_active_planners(
    actions: DataFrame, days: int = ACTIVE_WINDOW_DAYS
) -> DataFrame:
    """Count actions per active date and estimate rolling distinct users and accounts.

    The rolling window covers the last ``days`` days. The log is pre-aggregated by date, so only
    the daily sketches are replicated across the window.
    """
    planning_actions = actions.filter(in_planning_module() & F.isnotnull("created_at"))
    dated_actions = planning_actions.withColumn("day", F.col("created_at").cast("date"))
    daily = _build_sketches(
        dated_actions, "day", planners=F.col("uid"), accounts=F.col("account")
    )
    return (
        daily.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .groupBy(F.date_add("day", "age").alias("activity_date"))
        .agg(
            F.sum(F.when(F.col("age") == 0, F.col("row_count"))).alias("actions"),
            F.theta_sketch_estimate(_union_sketches("planners")).alias("planners"),
            F.theta_sketch_estimate(_union_sketches("accounts")).alias("accounts"),
        )
        .filter(F.isnotnull("actions"))
    )


def approx_active_planners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active planners and accounts for each day over a rolling one-period window."""
    return estimate_active_planners(read_table(spark, data_dir, schemas.ACTION_LOG))
