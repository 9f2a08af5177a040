"""Maintain the latest version of each target line through incremental upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planwright import example
from planwright.arguments import require
from planwright.functions.times import timestamp_literal
from planwright.operators.spreading import repartition_by_keys
from planwright.operators.targets import LINE_KEYS, SERIES_KEYS
from planwright.sources import schemas
from planwright.sources.location import Location
from planwright.sources.schemas import TARGET_LANDING
from planwright.sources.stored import Batch
from planwright.sources.warehouse import Warehouse, read_validated_parquet

CURRENT_LINES = schemas.partitioned_by_slice(
    "target_current",
    **dict.fromkeys(LINE_KEYS, "string"),
    gsv="decimal(18,2)",
    volume="double",
    insert_time="timestamp_ntz",
    versions="bigint",
)


def merge_versions(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each line's latest version across both inputs, with its total ``versions`` count.

    Ties are broken by highest GSV, then volume, so the result is independent of batch order.
    """
    new_versions = CURRENT_LINES.conform(updates.withColumn("versions", F.lit(1)))
    return (
        repartition_by_keys(current.unionByName(new_versions), SERIES_KEYS)
        .groupBy(*LINE_KEYS)
        .agg(
            F.max(F.struct("insert_time", "gsv", "volume")).alias("newest"),
            F.sum("versions").alias("versions"),
        )
        .select(
            *LINE_KEYS, "newest.gsv", "newest.volume", "newest.insert_time", "versions"
        )
    )


def merge_corrections(
    warehouse: Warehouse, updates: DataFrame, batch_name: str
) -> DataFrame:
    """Upsert a batch of landing lines into ``target_current`` and return the stored table.

    Idempotent per ``batch_name``: a batch that was already merged is skipped.
    """
    require(batch_name=batch_name)
    current = warehouse.open(CURRENT_LINES)
    current.rewrite(
        updates, lambda existing: merge_versions(existing, updates), Batch(batch_name)
    )
    return current.read()


def merge_correction_folder(warehouse: Warehouse, folder: str) -> DataFrame:
    """Upsert a folder of landing lines into ``target_current``, unless it was already merged."""
    source = Location(warehouse.spark, folder)
    return merge_corrections(
        warehouse, read_validated_parquet(source, TARGET_LANDING), source.qualified()
    )


def rehearse_correction_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run ``merge_corrections`` on the full landing table: history, then the current cycle."""
    warehouse = Warehouse.scratch(spark, data_dir)
    landing = warehouse.read(TARGET_LANDING)
    is_recent = F.isnotnull("insert_time") & (
        F.col("insert_time") >= timestamp_literal(example.CYCLE_START)
    )
    merge_corrections(warehouse, landing.filter(~is_recent), "history")
    return merge_corrections(warehouse, landing.filter(is_recent), "recent")
