"""Archive old snapshots from the live landing table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planwright import example
from planwright.functions.amounts import sum_or_zero
from planwright.functions.periods import is_valid_label, label_to_ordinal
from planwright.sources.schemas import TARGET_LANDING
from planwright.sources.stored import Batch
from planwright.sources.warehouse import Warehouse

ARCHIVE = TARGET_LANDING.like("target_archive", move_no="int")


class ArchiveMismatchError(RuntimeError):
    """The archived copy does not match the source rows, so the live table was left unchanged."""


def archive_snapshots(warehouse: Warehouse, before: str) -> DataFrame:
    """Move snapshots older than ``before`` from the landing table to ``target_archive``.

    Rows are copied and verified before they are deleted from the live table. The batch number
    (``move_no``) comes from the live table and advances only when the delete commits. A restart
    therefore overwrites the incomplete batch's copy, and late-arriving lines for an archived
    snapshot are added by the next batch. Returns the row count and GSV per snapshot in each table.
    """
    cutoff = label_to_ordinal(before)
    live = warehouse.open(TARGET_LANDING)
    archive = warehouse.open(ARCHIVE, TARGET_LANDING)
    old_partitions = {
        p
        for p in live.partitions
        if is_valid_label(p.period) and label_to_ordinal(p.period) < cutoff
    }
    if old_partitions:
        batch = Batch("archive", live.last_batch("archive") + 1)
        in_batch = F.col("move_no") == batch.number
        source_df = live.read(old_partitions).withColumn("move_no", F.lit(batch.number))

        target_partitions = archive.snapshot_partitions(
            *(partition.period for partition in old_partitions)
        )
        merged_df = (
            archive.read(target_partitions).filter(~in_batch).unionByName(source_df)
        )
        archive.replace(
            target_partitions,
            merged_df,
            audit=lambda df: _verify_copy(source_df, df.filter(in_batch)),
        )
        live.replace(old_partitions, None, batch)

    return _summarize_snapshots(archive.read(), "archive").union(
        _summarize_snapshots(live.read(), "live")
    )


def _summarize_snapshots(df: DataFrame, location: str) -> DataFrame:
    return df.groupBy("snapshot_period").agg(
        F.lit(location).alias("location"),
        F.count("*").alias("row_count"),
        sum_or_zero("gsv").alias("gsv"),
    )


def _verify_copy(source_df: DataFrame, archived_df: DataFrame) -> None:
    summaries = _summarize_snapshots(source_df, "live").union(
        _summarize_snapshots(archived_df, "archive")
    )
    unmatched = (
        summaries.groupBy("snapshot_period", "row_count", "gsv")
        .count()
        .filter(F.col("count") != 2)
    )
    if mismatch := unmatched.first():
        raise ArchiveMismatchError(
            f"the archived count or sum of {mismatch.snapshot_period} differs"
        )


def rehearse_archiving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``archive_snapshots`` on a scratch copy for the years before the worked example."""
    return archive_snapshots(
        Warehouse.scratch(spark, data_dir), example.FIRST_LIVE_SNAPSHOT
    )
