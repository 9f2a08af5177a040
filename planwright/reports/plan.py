"""Finance and sales reports that aggregate and compare the promoted plan."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from planwright.functions.amounts import magnitude_bucket, safe_divide
from planwright.functions.periods import is_period_label, period_ordinal
from planwright.operators.calendar import label_dates
from planwright.operators.joins import lookup_join
from planwright.operators.ordering import with_running_aggregates
from planwright.operators.promotion import landed_customer
from planwright.operators.spreading import repartition_by_keys
from planwright.operators.targets import closed_values
from planwright.rules import PERIODS_PER_YEAR
from planwright.sources import schemas
from planwright.sources.scratch import materialize
from planwright.sources.warehouse import read_table

HIERARCHY = ["pillar", "customer", "category_code"]
MIX_ATTRIBUTES = ["species", "bag_size", "product_type"]


def roll_up_totals(integrated: DataFrame) -> DataFrame:
    """Totals per snapshot and target period at each ``depth`` of pillar, customer and category."""
    period_cols = ["snapshot_period", "target_period"]
    grouping_sets = [
        period_cols + HIERARCHY[:depth] for depth in range(len(HIERARCHY) + 1)
    ]
    measures = {
        "row_count": F.count("*"),
        "gsv": F.sum("gsv"),
        "volume": F.sum("volume"),
        "rows_without_volume": F.count_if(F.isnull("volume")),
    }
    depth = len(HIERARCHY) - F.bit_count(F.grouping_id())
    return (
        repartition_by_keys(integrated, ["snapshot_period", *HIERARCHY])
        .groupBy(*period_cols, *HIERARCHY)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .groupingSets(grouping_sets, *period_cols, *HIERARCHY)
        .agg(depth.alias("depth"), *(F.sum(name).alias(name) for name in measures))
        .withColumn("gsv", F.col("gsv").cast("decimal(35,6)"))
        .select(*period_cols, "depth", *HIERARCHY, *measures)
    )


def target_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total the promoted value and volume by pillar, customer and category, with subtotals."""
    return roll_up_totals(read_table(spark, data_dir, schemas.TARGET_INTEGRATED))


def compute_mix(integrated: DataFrame) -> DataFrame:
    """Compute each attribute value's share of positive GSV, per pillar and across all pillars."""

    def sum_gsv(df: DataFrame, keys: list[str], alias: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.sum("gsv").alias(alias))

    pillar_keys = ["snapshot_period", "pillar", "attribute"]
    member_keys = ["snapshot_period", "attribute", "member"]
    overall_keys = ["snapshot_period", "attribute"]
    unpivoted = integrated.filter(F.col("gsv") > 0).unpivot(
        ["snapshot_period", "pillar", "gsv"], MIX_ATTRIBUTES, "attribute", "member"
    )
    members = materialize(sum_gsv(unpivoted, [*pillar_keys, "member"], "gsv"))
    member_totals = sum_gsv(members, member_keys, "member_gsv")
    mix = lookup_join(
        member_totals, sum_gsv(members, overall_keys, "all_gsv"), overall_keys
    )
    pillar_mix = lookup_join(
        members, sum_gsv(members, pillar_keys, "pillar_gsv"), pillar_keys
    )
    return lookup_join(pillar_mix, mix, member_keys).select(
        *members.columns,
        safe_divide(F.col("gsv"), F.col("pillar_gsv")).alias("pillar_share"),
        safe_divide(F.col("member_gsv"), F.col("all_gsv")).alias("overall_share"),
    )


def product_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each pillar's GSV by species, bag size and product type."""
    return compute_mix(read_table(spark, data_dir, schemas.TARGET_INTEGRATED))


def compute_yoy_growth(integrated: DataFrame, landing: DataFrame) -> DataFrame:
    """Compare planned GSV per pillar, category and period with prior-year actuals."""
    series_keys = ["pillar", "category_code"]
    group_keys = ["snapshot_period", *series_keys, "target_period"]
    planned = (
        integrated.dropna(subset=group_keys)
        .filter(is_period_label("target_period"))
        .groupBy(*group_keys)
        .agg(F.sum("gsv").alias("planned_gsv"))
        .withColumn("year_before", period_ordinal("target_period") - PERIODS_PER_YEAR)
    )
    actuals = closed_values(landing, series_keys).filter(
        is_period_label("target_period")
    )
    prior_year = actuals.select(
        *series_keys,
        period_ordinal("target_period").alias("year_before"),
        F.col("closed_gsv").alias("prior_gsv"),
    )
    prior_gsv = F.col("prior_gsv")
    growth = F.when(
        prior_gsv > 0, safe_divide(F.col("planned_gsv") - prior_gsv, prior_gsv)
    )
    return planned.join(prior_year, [*series_keys, "year_before"], "left").select(
        *group_keys, "planned_gsv", "prior_gsv", growth.alias("growth")
    )


def target_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare promoted targets with actuals for the same period a year earlier."""
    return compute_yoy_growth(
        read_table(spark, data_dir, schemas.TARGET_INTEGRATED),
        read_table(spark, data_dir, schemas.TARGET_LANDING),
    )


def rank_customers(integrated: DataFrame) -> DataFrame:
    """Rank customers with positive GSV in each snapshot and compute their cumulative share."""
    keys, gsv = ["snapshot_period"], F.col("gsv")
    customers = (
        integrated.dropna(subset=[*keys, "customer"])
        .groupBy(*keys, landed_customer().alias("customer"))
        .agg(F.sum(gsv).alias("gsv"))
        .filter(gsv > 0)
    )
    totals = customers.groupBy(*keys).agg(F.sum(gsv).alias("total"))
    ties = customers.groupBy(*keys, "gsv").agg(
        F.count("*").alias("tied"), F.sum(gsv).alias("tied_gsv")
    )
    running_aggs = {"reached": (F.sum, "tied"), "reached_gsv": (F.sum, "tied_gsv")}
    cumulative = with_running_aggregates(
        ties, keys, "gsv", magnitude_bucket(gsv), running_aggs, descending=True
    )
    return lookup_join(
        lookup_join(customers, cumulative, [*keys, "gsv"]), totals, keys
    ).select(
        *customers.columns,
        (F.col("reached") - F.col("tied") + 1).alias("gsv_rank"),
        safe_divide(gsv, F.col("total")).alias("gsv_share"),
        safe_divide(F.col("reached_gsv"), F.col("total")).alias("cumulative_share"),
    )


def customer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each snapshot's customers by planned GSV to show customer concentration."""
    return rank_customers(read_table(spark, data_dir, schemas.TARGET_INTEGRATED))


def allocate_by_month(integrated: DataFrame, calendar: DataFrame) -> DataFrame:
    """Allocate each slice's GSV to months. Periods missing from the calendar get a null month."""
    period_days = F.sum("count").over(Window.partitionBy("target_period"))
    month_weights = (
        label_dates(calendar)
        .groupBy(
            F.col("current_period").alias("target_period"),
            F.trunc("cal_date", "month").alias("month_start"),
        )
        .count()
        .withColumn("weight", F.col("count") / period_days)
    )
    return (
        integrated.filter(F.isnotnull("gsv"))
        .groupBy("snapshot_period", "pillar", "target_period")
        .agg(F.sum("gsv").cast("double").alias("gsv"))
        .join(F.broadcast(month_weights), "target_period", "left")
        .groupBy("snapshot_period", "pillar", "month_start")
        .agg(F.sum(F.col("gsv") * F.coalesce("weight", F.lit(1.0))).alias("gsv"))
    )


def monthly_phasing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate period targets by calendar month, prorating each period by day count."""
    return allocate_by_month(
        read_table(spark, data_dir, schemas.TARGET_INTEGRATED),
        read_table(spark, data_dir, schemas.FISCAL_CALENDAR),
    )
