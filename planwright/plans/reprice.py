"""Restate promoted volumes after a price list change."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planwright.functions.amounts import volume_from_gsv
from planwright.operators.promotion import is_priced, landed_customer, with_prices
from planwright.sources import schemas
from planwright.sources.schemas import PRICE_KEY
from planwright.sources.warehouse import Warehouse

SKIPPED_KEYS = schemas.unpartitioned(
    "reprice_skipped_keys",
    customer="string",
    category_code="string",
    fiscal_year="int",
    period="string",
    reason="string",
    row_count="bigint",
)


def _resolve_prices(prices: DataFrame) -> DataFrame:
    """Deduplicate prices by key, flagging ``conflicting`` keys and leaving their ``price`` null."""
    has_conflict = F.min("price") != F.max("price")
    return (
        prices.dropna()
        .groupBy(*PRICE_KEY)
        .agg(
            has_conflict.alias("conflicting"),
            F.when(~has_conflict, F.min("price")).alias("price"),
        )
    )


def restate_volumes(integrated: DataFrame, prices: DataFrame) -> DataFrame:
    """Recompute the volume of priced rows whose key has exactly one distinct price."""
    with_original_customer = integrated.withColumns(
        {"label": F.col("customer"), "customer": landed_customer()}
    )
    restated_volume = F.when(
        is_priced() & F.isnotnull("price"),
        volume_from_gsv(F.col("gsv"), F.col("price")),
    )
    return (
        with_prices(with_original_customer, _resolve_prices(prices))
        .withColumns(
            {
                "volume": restated_volume.otherwise(F.col("volume")),
                "customer": F.col("label"),
            }
        )
        .select(integrated.columns)
    )


def find_skipped_keys(integrated: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the keys of priced rows whose price is ``missing`` or ``conflicting``."""
    required_keys = (
        integrated.withColumn("customer", landed_customer())
        .filter(is_priced())
        .groupBy(*PRICE_KEY)
        .agg(F.count("*").alias("row_count"))
    )
    reason = F.when(F.isnull("conflicting"), "missing").otherwise("conflicting")
    skipped = required_keys.join(_resolve_prices(prices), PRICE_KEY, "left").filter(
        F.isnull("price")
    )
    return skipped.select(*PRICE_KEY, reason.alias("reason"), "row_count")


def reprice_integrated(warehouse: Warehouse) -> DataFrame:
    """Restate promoted volumes at current prices without rerunning promotion.

    Rows with a missing or conflicting price keep their volume, and their keys are reported in
    ``reprice_skipped_keys``. Returns the full updated table.
    """
    # The table is fully overwritten, so skip the initial copy if it is not stored yet.
    integrated = warehouse.open(schemas.TARGET_INTEGRATED, copy=False)
    existing, prices = map(
        warehouse.read, (schemas.TARGET_INTEGRATED, schemas.PRODUCT_PRICE)
    )
    warehouse.open(SKIPPED_KEYS).overwrite(find_skipped_keys(existing, prices))
    integrated.overwrite(restate_volumes(existing, prices))
    return integrated.read()


def rehearse_repricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``reprice_integrated`` on a scratch copy of the integrated table."""
    return reprice_integrated(Warehouse.scratch(spark, data_dir))
