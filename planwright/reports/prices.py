"""Reports on price history and the effect of price changes on sales.

Windows are partitioned by customer and category after aggregating to one row per period, so
partition size is bounded by the number of periods regardless of data volume.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from planwright.functions.amounts import safe_divide
from planwright.functions.periods import PERIOD_CODES, is_period_label, period_ordinal
from planwright.operators.promotion import is_priced, is_promoted
from planwright.operators.targets import period_prices, priced_sales
from planwright.sources import schemas
from planwright.sources.schemas import PRICE_KEY, PRICE_SERIES_KEY
from planwright.sources.warehouse import read_table


def forward_fill_prices(landing: DataFrame, prices: DataFrame) -> DataFrame:
    """For each price key used by targets, return the latest positive price as of its period."""
    required_keys = landing.filter(is_promoted() & is_priced()).select(
        *PRICE_KEY, F.lit(True).alias("needed")
    )
    valid_prices = prices.filter(F.col("price") > 0).select(*PRICE_KEY, "price")
    periods = (
        required_keys.unionByName(valid_prices, allowMissingColumns=True)
        .dropna(subset=PRICE_KEY)
        .filter(F.col("period").isin(*PERIOD_CODES))
        .groupBy(*PRICE_KEY)
        .agg(F.max("needed").alias("needed"), F.max("price").alias("price"))
    )
    price_struct = F.struct(
        "price",
        F.col("fiscal_year").alias("source_year"),
        F.col("period").alias("source_period"),
    )
    period_window = Window.partitionBy(*PRICE_SERIES_KEY).orderBy(
        "fiscal_year", "period"
    )
    latest = F.last(F.when(F.isnotnull("price"), price_struct), ignorenulls=True).over(
        period_window
    )
    return (
        periods.withColumn("latest", latest)
        .filter("needed")
        .select(*PRICE_KEY, "latest.*")
    )


def carry_forward_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the price list for all planned periods with the last known price."""
    return forward_fill_prices(
        read_table(spark, data_dir, schemas.TARGET_LANDING),
        read_table(spark, data_dir, schemas.PRODUCT_PRICE),
    )


def build_price_intervals(prices: DataFrame) -> DataFrame:
    """Merge consecutive periods at the same price into intervals, each with its price ``change``."""
    period_window = Window.partitionBy(*PRICE_SERIES_KEY).orderBy("price_period")
    interval_window = Window.partitionBy(*PRICE_SERIES_KEY).orderBy("valid_from")
    price = F.col("price")
    ordinal = period_ordinal("price_period")
    continues_interval = (F.lag(price).over(period_window) == price) & (
        F.lag(ordinal).over(period_window) == ordinal - 1
    )
    return (
        period_prices(prices)
        .filter(is_period_label("price_period"))
        .withColumn(
            "start", F.when(continues_interval, None).otherwise(F.col("price_period"))
        )
        .withColumn("valid_from", F.max("start").over(period_window))
        .groupBy(*PRICE_SERIES_KEY, "valid_from")
        .agg(
            F.max("price_period").alias("valid_to"),
            F.count("*").cast("int").alias("periods"),
            F.max(price).alias("price"),
        )
        .withColumn(
            "change", (price - F.lag(price).over(interval_window)).cast("decimal(18,2)")
        )
    )


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse per-period prices into validity intervals, with the size of each change."""
    return build_price_intervals(read_table(spark, data_dir, schemas.PRODUCT_PRICE))


def build_price_volume_bridge(landing: DataFrame, prices: DataFrame) -> DataFrame:
    """Decompose the change in actual GSV into volume and price effects per category and period.

    Only customers with GSV and a price in both the current and previous period are included.
    """
    current = F.struct(
        period_ordinal("target_period").alias("number"),
        F.col("closed_gsv").alias("gsv"),
        "price",
        safe_divide(F.col("closed_gsv"), F.col("price")).alias("volume"),
    )
    period_window = Window.partitionBy(*PRICE_SERIES_KEY).orderBy("target_period")

    def delta(field: str):
        return F.col(f"now.{field}") - F.col(f"before.{field}")

    return (
        priced_sales(landing, prices)
        .filter(is_period_label("target_period"))
        .withColumns({"now": current, "before": F.lag(current).over(period_window)})
        .filter(delta("number") == 1)
        .groupBy("category_code", "target_period")
        .agg(
            F.count("*").alias("customers"),
            F.sum(delta("gsv")).cast("decimal(28,2)").alias("gsv_change"),
            F.sum(delta("volume") * F.col("before.price")).alias("volume_effect"),
            F.sum(delta("price") * F.col("now.volume")).alias("price_effect"),
        )
    )


def price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each category's change in actual sales into a price effect and a volume effect."""
    return build_price_volume_bridge(
        read_table(spark, data_dir, schemas.TARGET_LANDING),
        read_table(spark, data_dir, schemas.PRODUCT_PRICE),
    )
