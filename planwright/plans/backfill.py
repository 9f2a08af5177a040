"""Rebuild the integrated table from the full landing history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planwright.functions.periods import is_period_label
from planwright.operators.joins import anti_join
from planwright.operators.promotion import is_promoted, prune_prices, promote
from planwright.sources import schemas
from planwright.sources.schemas import SLICE_KEY, TARGET_LANDING
from planwright.sources.scratch import materialize
from planwright.sources.stored import OTHER_PERIOD, Batch
from planwright.sources.warehouse import Warehouse

REBUILT = schemas.TARGET_INTEGRATED.like("target_rebuilt")
PROGRESS = schemas.unpartitioned(
    "backfill_progress", snapshot_period="string", row_count="bigint", run_name="string"
)
SNAPSHOT_KEYS = ["snapshot_period"]


def backfill_snapshots(
    warehouse: Warehouse, periods_per_step: int = 8, run_name: str | None = None
) -> DataFrame:
    """Promote every pillar of every snapshot into ``target_rebuilt``, resuming if interrupted.

    Snapshots are processed in steps: larger steps scan the price list less often, while smaller
    ones lose less work on failure. Each step checkpoints its snapshots and row counts to
    ``backfill_progress``, and snapshots already recorded under ``run_name`` are skipped. Without a
    name, an incomplete unnamed run is resumed, or else a new one starts. Returns the stored table.
    """
    if periods_per_step < 1:
        raise ValueError("a step needs at least one period")
    landing = warehouse.read(TARGET_LANDING).dropna(subset=SLICE_KEY)
    prices = warehouse.read(schemas.PRODUCT_PRICE)
    shares = warehouse.read(schemas.CUSTOMER_SHARE)
    rebuilt = warehouse.open(REBUILT)
    progress = warehouse.open(PROGRESS)

    unnamed_batch = Batch("unnamed run", progress.last_batch("unnamed run") + 1)
    resolved_name = run_name or f"{unnamed_batch.source} {unnamed_batch.number}"
    snapshots = materialize(landing.select(SNAPSHOT_KEYS).distinct())
    completed = progress.read().filter(F.col("run_name") == resolved_name)
    known_snapshots = snapshots.union(progress.read().select(SNAPSHOT_KEYS))
    pending = rebuilt.periods_of(anti_join(known_snapshots, completed, SNAPSHOT_KEYS))
    while pending:
        periods = pending[:periods_per_step]
        pending = pending[periods_per_step:]
        in_step = _in_period_partitions(periods)

        # The step count and price list both grow with history, so prune prices by period per step.
        lines = landing.filter(in_step & is_promoted())
        promoted = promote(
            lines, prune_prices(lines, prices, ["fiscal_year", "period"]), shares
        )

        # A failure between the two writes leaves rows with no checkpoint. A restart replaces them.
        rebuilt.replace(rebuilt.snapshot_partitions(*periods), promoted)

        written = rebuilt.read(rebuilt.snapshot_partitions(*periods)).select(
            *SNAPSHOT_KEYS, F.lit(1)
        )
        step_progress = (
            snapshots.filter(in_step)
            .withColumn("row_count", F.lit(0))
            .union(written)
            .groupBy(SNAPSHOT_KEYS)
            .agg(F.sum("row_count"), F.lit(resolved_name))
        )
        completion_batch = None if pending or run_name else unnamed_batch
        progress.overwrite(
            progress.read().filter(~in_step).union(step_progress), completion_batch
        )
    return rebuilt.read()


def _in_period_partitions(periods: list[str]) -> Column:
    """Return whether a row is in these period partitions. Malformed labels use ``OTHER_PERIOD``."""
    in_periods = F.col("snapshot_period").isin(periods)
    return (
        in_periods | ~is_period_label("snapshot_period")
        if OTHER_PERIOD in periods
        else in_periods
    )


def rehearse_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``backfill_snapshots``, writing to a scratch directory."""
    return backfill_snapshots(Warehouse.scratch(spark, data_dir))
