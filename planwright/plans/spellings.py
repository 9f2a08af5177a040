"""Standardize the spelling of each promotion key so that exact matching finds all its rows."""

from pyspark.sql import DataFrame, SparkSession

from planwright.operators.spellings import (
    find_noncanonical_spellings,
    standardize_spellings,
)
from planwright.sources import schemas
from planwright.sources.scratch import materialize
from planwright.sources.warehouse import Warehouse

RESPELLED_KEYS = schemas.unpartitioned(
    "respelled_keys", domain="string", spelling="string", preferred="string"
)
PROMOTION_TABLES = (
    schemas.TARGET_INTEGRATED,
    schemas.PRODUCT_PRICE,
    schemas.CUSTOMER_SHARE,
    schemas.TARGET_LANDING,
)


def unify_key_spellings(warehouse: Warehouse) -> DataFrame:
    """Rewrite the plan, price, share and landing tables with canonical promotion key spellings.

    A case-insensitive database promotes ``"vet "`` rows along with ``"VET"``, matches their prices
    and shares, and replaces their stored rows. The exact matching used here would miss them.
    Changes are recorded in ``respelled_keys``. Returns the updated landing table.
    """
    promotion_dfs = [warehouse.read(table) for table in PROMOTION_TABLES]
    account_dfs = [
        warehouse.read(table) for table in (schemas.ACCOUNT_MAPPING, schemas.ACTION_LOG)
    ]
    corrections = materialize(find_noncanonical_spellings(promotion_dfs, account_dfs))

    # Standardizing only makes the canonical spelling more frequent, so a restart picks the same one.
    # Rewrite the plan first: promoting corrected rows alongside its old rows would double-count them.
    warehouse.open(RESPELLED_KEYS).add_missing(
        corrections, list(RESPELLED_KEYS.columns)
    )
    for table, df in zip(PROMOTION_TABLES, promotion_dfs):
        warehouse.open(table, copy=False).overwrite(
            standardize_spellings(df, corrections)
        )
    return warehouse.read(schemas.TARGET_LANDING)


def dry_run_spelling_unification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``unify_key_spellings``, writing to a scratch folder."""
    return unify_key_spellings(Warehouse.scratch(spark, data_dir))
