"""Stream the action log into the milestone board, submission gates and hourly counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planwright.functions.times import hour_start
from planwright.operators.accounts import planning_pillars
from planwright.operators.actions import last_milestones, plan_submissions
from planwright.operators.calendar import in_working_snapshot
from planwright.operators.joins import replace_matching
from planwright.operators.runs import is_failure
from planwright.operators.submissions import flags, gate
from planwright.rules import MILESTONES, GateScope
from planwright.sources import schemas
from planwright.sources.schemas import ACTION_LOG, SLICE_KEY, Table
from planwright.sources.scratch import materialize
from planwright.sources.stored import Batch
from planwright.sources.warehouse import Warehouse
from planwright.streaming.feed import Feed

BOARD = Table(
    "milestone_board",
    {
        "pillar": "string",
        **dict.fromkeys(MILESTONES, "timestamp_ntz"),
        "needs_generate": "boolean",
    },
    bucket_column="pillar",
)
GATES = schemas.unpartitioned(
    "submission_gates",
    snapshot_period="string",
    pillars="bigint",
    submitted="bigint",
    flag="boolean",
)
HOURLY_COUNTS = Table(
    "activity_counts",
    {
        "hour_start": "timestamp_ntz",
        "action": "string",
        "actions": "bigint",
        "failures": "bigint",
    },
    period_column="hour_start",
)


def _flag_stale_plans(board_df: DataFrame) -> DataFrame:
    """Add ``needs_generate``, true if targets were uploaded and no plan was generated since."""
    uploaded_at = F.greatest("sa_upload_at", "mkt_upload_at")
    generated_at = F.col("generate_at")
    is_stale = uploaded_at.isNotNull() & (
        generated_at.isNull() | (generated_at < uploaded_at)
    )
    return board_df.withColumn("needs_generate", is_stale)


def update_board(board_df: DataFrame, milestones_df: DataFrame) -> DataFrame:
    """Merge ``milestones_df`` into the board, keeping each pillar's latest timestamps."""
    updates_df = milestones_df.select("pillar", F.struct(*MILESTONES).alias("reached"))
    latest = {name: F.greatest(name, f"reached.{name}") for name in MILESTONES}
    return _flag_stale_plans(
        board_df.join(updates_df, "pillar", "left").withColumns(latest).drop("reached")
    )


def stream_milestone_board(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Incrementally update ``milestone_board`` for all planning pillars and return the table.

    The table is the only state needed, since a batch can only advance its timestamps.
    """
    spark = warehouse.spark
    pillars_df = planning_pillars(warehouse.read(schemas.ACCOUNT_MAPPING)).dropna()
    board = warehouse.open(BOARD)
    initial_df = pillars_df.unionByName(BOARD.empty(spark), allowMissingColumns=True)
    board.add_missing(_flag_stale_plans(initial_df), ["pillar"])

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        milestones_df = last_milestones(batch_df)
        board.rewrite(
            milestones_df, lambda board_df: update_board(board_df, milestones_df), batch
        )

    actions_df = feed.read(spark, ACTION_LOG).select("account", "action", "created_at")
    feed.run(warehouse, "milestone_board", actions_df, process_batch)
    return board.read()


def replay_milestone_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full action log through ``stream_milestone_board`` in a scratch warehouse."""
    warehouse = Warehouse.scratch(spark, data_dir)
    return stream_milestone_board(warehouse, Feed.replay(warehouse, ACTION_LOG))


def stream_submission_gate(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Upsert incoming submissions into the submission table and publish each snapshot's gate.

    Returns the ``submission_gates`` table. Each batch recomputes only the affected snapshots.
    """
    gates = warehouse.open(GATES)

    def compute_gates(df: DataFrame) -> DataFrame:
        return GATES.conform(gate(df, [GateScope("ALL")]))

    def process_batch(slices_df: DataFrame, batch: Batch) -> None:
        # Reopen the table for each batch, since other jobs write to it between batches.
        submission = warehouse.open(schemas.SUBMISSION)
        submitted_df = materialize(flags(slices_df, is_submit=1))
        submission.upsert(submitted_df, SLICE_KEY, batch)
        affected_partitions = submission.snapshot_partitions(
            *submission.periods_of(submitted_df)
        )
        updates_df = compute_gates(submission.read(affected_partitions))
        gates.overwrite(
            replace_matching(gates.read(), updates_df, ["snapshot_period"], updates_df)
        )

    gates.overwrite(compute_gates(warehouse.read(schemas.SUBMISSION)))
    events_df = plan_submissions(feed.read(warehouse.spark, ACTION_LOG))
    with_snapshot_df = in_working_snapshot(
        events_df, "created_at", warehouse.read(schemas.FISCAL_CALENDAR)
    )
    feed.run(
        warehouse, "submission_gate", with_snapshot_df.select(*SLICE_KEY), process_batch
    )
    return gates.read()


def replay_submission_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full action log through ``stream_submission_gate`` in a scratch warehouse."""
    warehouse = Warehouse.scratch(spark, data_dir)
    return stream_submission_gate(warehouse, Feed.replay(warehouse, ACTION_LOG))


def deduplicate_actions(actions_df: DataFrame) -> DataFrame:
    """Deduplicate streamed actions, setting ``is_new`` on those first seen in the current batch.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas an aggregation
    combines them map-side. The batch timestamp, stable across restarts, identifies new rows.
    """
    is_new = F.min("batch_time") == F.max("batch_time")
    return (
        actions_df.filter(F.isnotnull("created_at"))
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(*actions_df.columns)
        .agg(is_new.alias("is_new"))
    )


def _aggregate_by_hour(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy("hour_start", "action").agg(
        F.sum("actions").alias("actions"), F.sum("failures").alias("failures")
    )


def stream_activity_counts(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Update ``activity_counts`` with hourly counts of deduplicated actions and return it."""
    spark = warehouse.spark
    counts = warehouse.open(HOURLY_COUNTS)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        new_actions_df = batch_df.filter("is_new").select(
            hour_start(F.col("created_at")).alias("hour_start"),
            "action",
            F.lit(1).alias("actions"),
            F.when(is_failure("run_status"), 1).otherwise(0).alias("failures"),
        )
        delta_df = materialize(_aggregate_by_hour(new_actions_df), spark)
        counts.rewrite(
            delta_df,
            lambda existing_df: _aggregate_by_hour(existing_df.union(delta_df)),
            batch,
        )

    feed.run(
        warehouse,
        "activity_counts",
        deduplicate_actions(feed.read(spark, ACTION_LOG)),
        process_batch,
    )
    return counts.read()


def replay_activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full action log through ``stream_activity_counts`` in a scratch warehouse."""
    warehouse = Warehouse.scratch(spark, data_dir)
    return stream_activity_counts(warehouse, Feed.replay(warehouse, ACTION_LOG))
