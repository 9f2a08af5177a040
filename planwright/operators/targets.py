"""Base views of the landing table and price list, shared by several reports and models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from planwright.functions.periods import (
    is_closing_period,
    is_future_period,
    is_period_label,
    period_ordinal,
    fiscal_period_label,
)
from planwright.rules import PROMOTION
from planwright.sources.schemas import PRICE_SERIES_KEY

# Business key of a target line. A later upload with the same key supersedes the earlier one.
LINE_KEYS = [
    "snapshot_period",
    "pillar",
    "customer",
    "category_code",
    "bag_size",
    "species",
    "product_type",
    "target_period",
]

# Identifies a product's lines in one snapshot. They arrive together and compress best colocated.
SERIES_KEYS = [name for name in LINE_KEYS if name != "target_period"]

# Grain of a planned value (a cell), independent of the snapshot.
CELL_KEYS = ["pillar", "customer", "category_code", "target_period"]


def well_dated(landing: DataFrame) -> DataFrame:
    """Keep the lines whose snapshot and target periods are both valid labels."""
    return landing.filter(
        is_period_label("snapshot_period") & is_period_label("target_period")
    )


def closed_values(landing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum GSV at period close as ``closed_gsv``, per non-null key and ``target_period``."""
    closing_lines = landing.filter(is_closing_period()).dropna(subset=[*keys, "gsv"])
    return closing_lines.groupBy(*keys, "target_period").agg(
        F.sum("gsv").alias("closed_gsv")
    )


def plans_with_outcomes(landing: DataFrame) -> DataFrame:
    """Return ``planned_gsv`` and ``horizon`` per cell and snapshot, with the cell's ``closed_gsv``.

    ``closed_gsv`` is null until the target period has closed. Each window partition holds one row
    per snapshot that contains the cell.
    """
    totals = (
        well_dated(landing.filter(is_future_period() | is_closing_period()))
        .dropna(subset=[*CELL_KEYS, "gsv"])
        .groupBy(*CELL_KEYS, "snapshot_period")
        .agg(F.sum("gsv").alias("planned_gsv"))
    )
    closed_gsv = F.max(F.when(is_closing_period(), F.col("planned_gsv"))).over(
        Window.partitionBy(*CELL_KEYS)
    )
    horizon = period_ordinal("target_period") - period_ordinal("snapshot_period")
    return totals.withColumns({"closed_gsv": closed_gsv, "horizon": horizon}).filter(
        is_future_period()
    )


def period_prices(prices: DataFrame) -> DataFrame:
    """Return the maximum positive ``price`` per customer, category and ``price_period``."""
    return (
        prices.filter(F.col("price") > 0)
        .withColumn("price_period", fiscal_period_label())
        .dropna(subset=[*PRICE_SERIES_KEY, "price_period"])
        .groupBy(*PRICE_SERIES_KEY, "price_period")
        .agg(F.max("price").alias("price"))
    )


def priced_sales(landing: DataFrame, prices: DataFrame) -> DataFrame:
    """Inner-join the ``closed_gsv`` of priced products to their ``price`` for the same period."""
    sales = landing.filter(F.col("product_type").isin(*PROMOTION.priced_types))
    price_lookup = period_prices(prices).withColumnRenamed(
        "price_period", "target_period"
    )
    return closed_values(sales, PRICE_SERIES_KEY).join(
        price_lookup, [*PRICE_SERIES_KEY, "target_period"]
    )
