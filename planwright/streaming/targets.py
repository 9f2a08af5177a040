"""Streaming jobs that process target lines from the landing table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planwright.functions.amounts import sum_or_zero
from planwright.functions.digests import row_digest
from planwright.functions.logic import null_as_false
from planwright.functions.periods import is_future_period
from planwright.operators.joins import semi_join
from planwright.operators.promotion import fate, is_promoted, prune_prices, promote
from planwright.operators.spreading import repartition_by_keys
from planwright.operators.targets import LINE_KEYS, SERIES_KEYS
from planwright.sources import schemas
from planwright.sources.schemas import SLICE_KEY, TARGET_LANDING
from planwright.sources.scratch import BROADCAST_ROWS, materialize
from planwright.sources.stored import Batch
from planwright.sources.warehouse import Warehouse
from planwright.streaming.feed import Feed

PROMOTED = schemas.TARGET_INTEGRATED.like("target_streamed")
NOT_PROMOTED = TARGET_LANDING.like("target_not_promoted", reason="string")

LINE_CHANGES = schemas.partitioned_by_slice(
    "plan_line_changes",
    **dict.fromkeys(LINE_KEYS, "string"),
    insert_time="timestamp_ntz",
    gsv="decimal(18,2)",
    lines_added="int",
    gsv_added="decimal(19,2)",
)
PLAN_TOTALS = schemas.partitioned_by_slice(
    "plan_totals",
    snapshot_period="string",
    pillar="string",
    lines="bigint",
    gsv="decimal(28,2)",
)


def stream_promotion(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Promote incoming targets using the prices and shares as of job start.

    Promoted rows are appended to ``target_streamed``, which is returned. All other lines go to
    ``target_not_promoted`` with the reason.
    """
    prices = warehouse.read(schemas.PRODUCT_PRICE)
    shares = warehouse.read(schemas.CUSTOMER_SHARE)
    promoted = warehouse.open(PROMOTED)
    not_promoted = warehouse.open(NOT_PROMOTED)
    has_slice_key = F.isnotnull("pillar") & F.isnotnull("snapshot_period")
    is_eligible = null_as_false(has_slice_key & is_promoted())
    reason = F.when(has_slice_key, fate()).otherwise("no_slice")

    def process_batch(lines: DataFrame, batch: Batch) -> None:
        promoted.append(
            promote(lines.filter(has_slice_key), prune_prices(lines, prices), shares),
            batch,
        )
        not_promoted.append(
            lines.filter(~is_eligible).withColumn("reason", reason), batch
        )

    feed.run(
        warehouse,
        "promotion",
        feed.read(warehouse.spark, TARGET_LANDING),
        process_batch,
    )
    return promoted.read()


def replay_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``stream_promotion`` on the full landing table, writing to a scratch directory."""
    warehouse = Warehouse.scratch(spark, data_dir)
    return stream_promotion(warehouse, Feed.replay(warehouse, TARGET_LANDING))


def get_known_versions(
    existing: DataFrame, incoming: DataFrame, incoming_count: int | None = None
) -> DataFrame:
    """Return existing versions of the incoming lines, matched by key hash. May include extra rows.

    If ``incoming`` is too large to broadcast, ``existing`` is returned unfiltered: filtering would
    need a full shuffle, which costs as much as the comparison itself. ``incoming_count`` is
    computed if not provided.
    """
    incoming_count = incoming.count() if incoming_count is None else incoming_count
    if incoming_count > BROADCAST_ROWS:
        return existing
    digest = row_digest(LINE_KEYS).alias("digest")
    incoming_digests = F.broadcast(materialize(incoming.select(digest).distinct()))
    # The result is counted and then compared, so materialize it to avoid a second scan.
    return materialize(
        semi_join(existing.select("*", digest), incoming_digests, ["digest"]).drop(
            "digest"
        )
    )


def find_line_changes(
    existing: DataFrame, incoming: DataFrame, incoming_count: int | None = None
) -> DataFrame:
    """Return new and updated lines with their deltas to the slice totals.

    ``incoming_count`` is the row count of ``incoming`` and is computed if not provided.
    """
    incoming_count = incoming.count() if incoming_count is None else incoming_count
    version = F.struct("insert_time", "gsv")
    before, after = F.col("before"), F.col("after")
    old = existing.select(*LINE_KEYS, version.alias("before"), version.alias("after"))
    new = incoming.select(*LINE_KEYS, version.alias("after"))
    return (
        repartition_by_keys(
            old.unionByName(new, allowMissingColumns=True),
            SERIES_KEYS,
            existing.count() + incoming_count,
        )
        .groupBy(*LINE_KEYS)
        .agg(F.max(before).alias("before"), F.max(after).alias("after"))
        .filter(~before.eqNullSafe(after))
        .select(
            *LINE_KEYS,
            "after.*",
            before.isNull().cast("int").alias("lines_added"),
            (F.zeroifnull(after["gsv"]) - F.zeroifnull(before["gsv"])).alias(
                "gsv_added"
            ),
        )
    )


def stream_plan_totals(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Incrementally update each slice's line count and GSV as corrections replace older versions.

    Each batch appends the latest versions of changed lines to ``plan_line_changes`` and applies
    their deltas to ``plan_totals``, which is returned. Unchanged lines are never rewritten.
    """
    changes = warehouse.open(LINE_CHANGES)
    totals = warehouse.open(PLAN_TOTALS)

    def process_batch(lines: DataFrame, batch: Batch) -> None:
        # Every action rescans the batch's files, so compute its slices and row count in one pass.
        slices = materialize(lines.groupBy(*SLICE_KEY).count())
        (row_count,) = slices.agg(sum_or_zero("count")).first()
        existing = get_known_versions(
            changes.read(changes.partitions_of(slices)), lines, row_count
        )
        changes.append(find_line_changes(existing, lines, row_count), batch)

        # Read the deltas back from the table: recomputing them after a restart would find none.
        deltas = changes.read_batch(batch)
        deltas = deltas.select("snapshot_period", "pillar", "lines_added", "gsv_added")
        sums = F.sum("lines").alias("lines"), F.sum("gsv").alias("gsv")
        totals.rewrite(
            slices,
            lambda stored: stored.union(deltas).groupBy(*SLICE_KEY).agg(*sums),
            batch,
        )

    targets = feed.read(warehouse.spark, TARGET_LANDING).filter(is_future_period())
    feed.run(
        warehouse,
        "plan_totals",
        targets.select(*LINE_KEYS, "insert_time", "gsv"),
        process_batch,
    )
    return totals.read()


def replay_plan_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``stream_plan_totals`` on the full landing table, writing to a scratch directory."""
    warehouse = Warehouse.scratch(spark, data_dir)
    return stream_plan_totals(warehouse, Feed.replay(warehouse, TARGET_LANDING))
