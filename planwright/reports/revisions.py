"""Reports on plan revisions between landing snapshots and plan accuracy against actuals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planwright.functions.amounts import safe_divide, sum_or_zero
from planwright.functions.periods import period_ordinal
from planwright.operators.spreading import repartition_by_keys
from planwright.operators.targets import CELL_KEYS, plans_with_outcomes, well_dated
from planwright.sources import schemas
from planwright.sources.warehouse import read_table

TOTAL_TYPE = "decimal(28,2)"


def build_outlook(landing: DataFrame) -> DataFrame:
    """Sum actual and planned GSV per customer and year, using each period's latest snapshot."""
    period_keys = ["pillar", "customer", "target_period"]
    latest = (
        well_dated(landing)
        .dropna(subset=period_keys)
        .groupBy(*period_keys, "snapshot_period")
        .agg(sum_or_zero("gsv").alias("gsv"))
        .withColumn(
            "horizon",
            period_ordinal("target_period") - period_ordinal("snapshot_period"),
        )
        .groupBy(*period_keys)
        .agg(
            F.min_by("gsv", "horizon").alias("gsv"),
            (F.min("horizon") > 0).alias("planned"),
        )
    )
    gsv, is_planned = F.col("gsv"), F.col("planned")
    year = F.substring("target_period", 1, 4).cast("int")
    return latest.groupBy("pillar", "customer", year.alias("target_year")).agg(
        sum_or_zero(F.when(~is_planned, gsv)).cast(TOTAL_TYPE).alias("closed_gsv"),
        sum_or_zero(F.when(is_planned, gsv)).cast(TOTAL_TYPE).alias("planned_gsv"),
        F.sum(gsv).cast(TOTAL_TYPE).alias("outlook_gsv"),
        F.count("*").cast("int").alias("periods"),
    )


def full_year_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each customer's full-year outlook: closed-period actuals plus the latest targets."""
    return build_outlook(read_table(spark, data_dir, schemas.TARGET_LANDING))


def compare_snapshots(landing: DataFrame) -> DataFrame:
    """Count cells added, dropped, changed and unchanged per pillar between consecutive snapshots.

    Only periods that are still in the future in the newer snapshot are compared. Each row is
    exploded into the new side of its own snapshot's comparison and the old side of the next
    snapshot's, so a single aggregation covers all snapshot pairs.
    """
    is_old = F.col("is_old")

    def explode_sides(df: DataFrame) -> DataFrame:
        return (
            well_dated(df)
            .withColumn("is_old", F.explode(F.lit([False, True])))
            .withColumn(
                "number", period_ordinal("snapshot_period") + is_old.cast("int")
            )
        )

    new_snapshot = F.max(F.when(~is_old, F.col("snapshot_period")))
    snapshot_pairs = (
        explode_sides(landing.select("snapshot_period", "target_period").distinct())
        .select("number", "is_old", "snapshot_period")
        .distinct()
        .groupBy("number")
        .agg(new_snapshot.alias("snapshot_period"), F.count("*").alias("sides"))
        .filter(F.col("sides") == 2)
    )

    amount = F.zeroifnull("gsv")
    old_gsv = F.col("old")
    new_gsv = F.col("new")
    cells = (
        explode_sides(
            repartition_by_keys(landing, ["pillar", "customer", "category_code"])
        )
        .filter(period_ordinal("target_period") > F.col("number"))
        .groupBy("number", *CELL_KEYS)
        .agg(
            F.sum(F.when(is_old, amount)).alias("old"),
            F.sum(F.when(~is_old, amount)).alias("new"),
        )
    )
    measures = {
        "added": F.count_if(old_gsv.isNull()),
        "dropped": F.count_if(new_gsv.isNull()),
        "changed": F.count_if(old_gsv != new_gsv),
        "kept": F.count_if(old_gsv == new_gsv),
        "old_gsv": sum_or_zero(old_gsv).cast(TOTAL_TYPE),
        "new_gsv": sum_or_zero(new_gsv).cast(TOTAL_TYPE),
    }
    return (
        cells.groupBy("number", "pillar")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .join(snapshot_pairs, "number")
        .select("snapshot_period", "pillar", *measures)
    )


def snapshot_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each pillar revised its plan from one snapshot to the next."""
    return compare_snapshots(read_table(spark, data_dir, schemas.TARGET_LANDING))


def compute_accuracy(landing: DataFrame) -> DataFrame:
    """Compute weighted absolute percentage error (WAPE) and bias per pillar and horizon."""
    error = F.col("planned_gsv") - F.col("closed_gsv")
    total_actuals = F.sum(F.abs("closed_gsv"))
    return (
        plans_with_outcomes(landing)
        .filter(F.isnotnull("closed_gsv"))
        .groupBy("pillar", "horizon")
        .agg(
            F.count("*").alias("plans"),
            safe_divide(F.sum(F.abs(error)), total_actuals).alias("error_rate"),
            safe_divide(F.sum(error), total_actuals).alias("bias"),
        )
    )


def target_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each pillar's planning error and bias by forecast horizon."""
    return compute_accuracy(read_table(spark, data_dir, schemas.TARGET_LANDING))
