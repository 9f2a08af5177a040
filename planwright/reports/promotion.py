"""Previews and data quality checks for promoting landing rows to the integrated table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planwright.functions.amounts import safe_divide, sum_or_zero
from planwright.functions.logic import null_as_false
from planwright.functions.periods import is_future_period, share_period
from planwright.operators.accounts import planning_pillars
from planwright.operators.promotion import (
    fate,
    is_priced,
    is_promoted,
    is_split_customer,
    is_split_row,
    landed_customer,
    loaded_with,
    promote,
    replaced_with,
)
from planwright.operators.targets import CELL_KEYS, LINE_KEYS
from planwright.rules import PROMOTION
from planwright.sources.schemas import (
    ACCOUNT_MAPPING,
    CUSTOMER_SHARE,
    PRICE_KEY,
    PRODUCT_PRICE,
    SLICE_KEY,
    TARGET_INTEGRATED,
    TARGET_LANDING,
    Table,
)
from planwright.sources.warehouse import read_table


def _preview_promotion(
    spark: SparkSession, data_dir: str, predicate: Column, *lookups: Table
) -> DataFrame:
    """Promote matching rows. Tables not in ``lookups`` are left empty to eliminate their joins."""
    prices, shares = (
        read_table(spark, data_dir, table) if table in lookups else table.empty(spark)
        for table in (PRODUCT_PRICE, CUSTOMER_SHARE)
    )
    return promote(
        read_table(spark, data_dir, TARGET_LANDING).filter(predicate), prices, shares
    )


def derive_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the promoted rows whose volume is GSV divided by the list price."""
    return _preview_promotion(
        spark, data_dir, is_priced() & ~is_split_customer(), PRODUCT_PRICE
    )


def passthrough_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the promoted rows that keep the volume entered by the planner."""
    return _preview_promotion(spark, data_dir, ~is_priced())


def split_by_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the two rows produced from each landing row of the split customer."""
    return _preview_promotion(
        spark, data_dir, is_split_customer(), PRODUCT_PRICE, CUSTOMER_SHARE
    )


def compute_impact(
    integrated: DataFrame,
    unsplit: DataFrame,
    split: DataFrame,
    cycle_pillars: DataFrame,
) -> DataFrame:
    """Compute each slice's totals before and after each ``load`` that would change it.

    ``own_pillar`` and ``split_pillar`` represent ``promote_pillar`` called with the slice's own
    pillar or the split pillar. ``cycle`` represents ``run_planning_cycle``, which loads
    ``cycle_pillars``. Incomplete rows have a null GSV or volume, usually because a share or
    price is missing.
    """
    measures = {
        "rows": F.lit(1),
        "gsv": F.col("gsv"),
        "volume": F.col("volume"),
        "incomplete": (F.isnull("gsv") | F.isnull("volume")).cast("int"),
    }
    subtotals = (
        integrated.withColumns(
            {"stored": F.lit(True), "split": null_as_false(is_split_row())}
        )
        .union(unsplit.withColumns({"stored": F.lit(False), "split": F.lit(False)}))
        .union(split.withColumns({"stored": F.lit(False), "split": F.lit(True)}))
        .dropna(subset=SLICE_KEY)
        .groupBy(*SLICE_KEY, "stored", "split")
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .join(cycle_pillars.withColumn("listed", F.lit(True)), "pillar", "left")
    )
    is_stored = F.col("stored")
    is_affected = F.col("moved")

    def is_affected_by(pillar: Column) -> Column:
        removed, added = (
            rule(pillar, F.col("split")) for rule in (replaced_with, loaded_with)
        )
        return F.when(is_stored, removed).otherwise(added)

    split_pillar = F.lit(PROMOTION.split_pillar)
    load_conditions = {
        "own_pillar": is_affected_by(F.col("pillar")),
        "split_pillar": is_affected_by(split_pillar)
        & (F.col("pillar") != split_pillar),
        "cycle": F.isnotnull("listed"),
    }
    totals = {
        f"{name}_{suffix}": sum_or_zero(F.when(condition, F.col(name)))
        for name in measures
        for suffix, condition in (
            ("before", is_stored),
            ("after", is_stored != is_affected),
        )
    }
    effect = (
        F.when(totals["rows_before"] == 0, "created")
        .when(totals["rows_after"] == 0, "emptied")
        .otherwise("replaced")
    )
    return (
        subtotals.withColumns(load_conditions)
        .unpivot(
            [*SLICE_KEY, "stored", *measures], list(load_conditions), "load", "moved"
        )
        .groupBy("snapshot_period", "pillar", "load")
        .agg(
            F.when(F.bool_or(is_affected), effect).alias("effect"),
            *(total.alias(name) for name, total in totals.items()),
        )
        .filter(F.isnotnull("effect"))
    )


def promotion_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run each load and report its impact on each slice."""
    return compute_impact(
        read_table(spark, data_dir, TARGET_INTEGRATED),
        _preview_promotion(spark, data_dir, ~is_split_customer(), PRODUCT_PRICE),
        split_by_share(spark, data_dir),
        planning_pillars(read_table(spark, data_dir, ACCOUNT_MAPPING)),
    )


def find_superseded(landing: DataFrame) -> DataFrame:
    """Summarize each slice's promotable rows that are older versions or duplicates.

    Promotion does not deduplicate, so ``overstatement`` is the fraction by which promoted GSV
    exceeds the GSV of the latest versions.
    """
    promotable = landing.filter(is_promoted())
    line_totals = promotable.groupBy(*LINE_KEYS).agg(
        F.count("*").alias("versions"),
        sum_or_zero("gsv").alias("landed"),
        F.zeroifnull(F.max(F.struct("insert_time", "gsv"))["gsv"]).alias("current"),
    )
    current_gsv = F.sum("current").cast("decimal(28,2)")
    superseded_gsv = (F.sum("landed") - current_gsv).cast("decimal(28,2)")
    return (
        line_totals.groupBy("snapshot_period", "pillar")
        .agg(
            F.count("*").alias("lines"),
            F.sum(F.col("versions") - 1).alias("superseded_rows"),
            current_gsv.alias("current_gsv"),
            superseded_gsv.alias("superseded_gsv"),
            F.when(current_gsv > 0, safe_divide(superseded_gsv, current_gsv)).alias(
                "overstatement"
            ),
        )
        .filter(F.col("superseded_rows") > 0)
    )


def superseded_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plans that promotion inflates by double-counting corrected and duplicate rows."""
    return find_superseded(read_table(spark, data_dir, TARGET_LANDING))


def summarize_line_outcomes(landing: DataFrame) -> DataFrame:
    """Aggregate row count and GSV by slice and outcome (``fate``), covering every landing row."""
    return landing.groupBy("snapshot_period", "pillar", fate().alias("fate")).agg(
        F.count("*").alias("row_count"), sum_or_zero("gsv").alias("gsv")
    )


def promotion_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account for every landing row by how it is promoted or why it is excluded."""
    return summarize_line_outcomes(read_table(spark, data_dir, TARGET_LANDING))


def reconcile(landing: DataFrame, integrated: DataFrame) -> DataFrame:
    """Return cells that are ``missing``, ``orphan`` or ``changed`` in the integrated table."""
    cell_keys = ["snapshot_period", *CELL_KEYS]
    amount = F.coalesce("gsv", F.lit(0))
    landing_amounts = landing.filter(is_promoted()).select(
        *cell_keys, amount.alias("landed")
    )
    integrated_amounts = integrated.withColumn("customer", landed_customer()).select(
        *cell_keys, amount.alias("integrated")
    )
    expected = F.sum("landed")
    actual = F.sum("integrated")
    finding = (
        F.when(actual.isNull(), "missing")
        .when(expected.isNull(), "orphan")
        .when(expected != actual, "changed")
    )
    return (
        landing_amounts.unionByName(integrated_amounts, allowMissingColumns=True)
        .groupBy(*cell_keys)
        .agg(
            finding.alias("finding"),
            expected.alias("landed_gsv"),
            actual.alias("integrated_gsv"),
        )
        .filter(F.isnotnull("finding"))
    )


def reconcile_landing_integrated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the landing and integrated tables."""
    return reconcile(
        read_table(spark, data_dir, TARGET_LANDING),
        read_table(spark, data_dir, TARGET_INTEGRATED),
    )


def _find_coverage_gaps(
    targets: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    value_col: str,
    invalid_reason: Column,
) -> DataFrame:
    """Return the keys in ``targets`` whose lookup row is missing, duplicated or invalid."""
    count_col = f"{value_col}_rows"
    required_keys = targets.groupBy(*keys).agg(
        F.count("*").alias("target_rows"), sum_or_zero("gsv").alias("gsv")
    )
    lookup_stats = lookup.groupBy(*keys).agg(
        F.count("*").alias(count_col), F.max(value_col).alias(value_col)
    )
    problem = (
        F.when(F.col(count_col) == 0, "missing")
        .when(F.col(count_col) > 1, "repeated")
        .when(F.isnull(value_col), f"null_{value_col}")
        .otherwise(invalid_reason)
    )
    return (
        required_keys.join(lookup_stats, keys, "left")
        .fillna({count_col: 0})
        .select(*keys, problem.alias("problem"), count_col, "target_rows", "gsv")
        .filter(F.isnotnull("problem"))
    )


def find_price_gaps(landing: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the price keys used by targets whose price is missing, duplicated or not positive."""
    invalid_reason = F.when(F.col("price") == 0, "zero").when(
        F.col("price") < 0, "negative"
    )
    targets = landing.filter(is_promoted() & is_priced())
    return _find_coverage_gaps(targets, prices, PRICE_KEY, "price", invalid_reason)


def price_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the price keys that would produce invalid promoted volumes, with the affected GSV."""
    return find_price_gaps(
        read_table(spark, data_dir, TARGET_LANDING),
        read_table(spark, data_dir, PRODUCT_PRICE),
    )


def find_share_gaps(landing: DataFrame, shares: DataFrame) -> DataFrame:
    """Return the split customer's periods whose share is missing, duplicated or outside [0, 1]."""
    invalid_reason = F.when(~F.col("share").between(0, 1), "out_of_range")
    targets = landing.filter(is_split_customer() & is_future_period()).withColumn(
        "share_period", share_period()
    )
    keys = ["snapshot_period", "share_period"]
    return _find_coverage_gaps(
        targets, shares.filter(is_split_customer()), keys, "share", invalid_reason
    )


def share_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the periods in which the split customer's GSV would be lost or misallocated."""
    return find_share_gaps(
        read_table(spark, data_dir, TARGET_LANDING),
        read_table(spark, data_dir, CUSTOMER_SHARE),
    )
