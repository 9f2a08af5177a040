"""Reports on planner activity from the action log."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from planwright import example, rules
from planwright.functions.times import seconds_between, time_bucket
from planwright.operators.accounts import planning_pillars
from planwright.operators.actions import (
    filter_actions,
    last_milestones,
    plan_submissions,
)
from planwright.operators.calendar import in_working_snapshot, working_snapshot_on
from planwright.operators.joins import lookup_join, semi_join
from planwright.operators.ordering import with_position
from planwright.sources import schemas
from planwright.sources.schemas import SLICE_KEY
from planwright.sources.warehouse import read_table

SESSION_GAP = timedelta(minutes=30)


def build_milestone_board(mapping: DataFrame, actions: DataFrame) -> DataFrame:
    """Return the latest time of each milestone per planning pillar, in one pass over the log."""
    return planning_pillars(mapping).join(last_milestones(actions), "pillar", "left")


def milestone_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show when each pillar last uploaded targets, generated its plan and submitted it."""
    return build_milestone_board(
        read_table(spark, data_dir, schemas.ACCOUNT_MAPPING),
        read_table(spark, data_dir, schemas.ACTION_LOG),
    )


def _get_submit_events(actions: DataFrame) -> DataFrame:
    return plan_submissions(actions).select(
        "pillar",
        F.col("action").alias("message"),
        F.col("created_at").alias("event_time"),
        "uid",
    )


def build_timeline(
    runs: DataFrame, actions: DataFrame, calendar: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Return the working snapshot's runs and all submissions, with a ``position`` per pillar.

    Timelines are unbounded, so they are returned as rows rather than one array per pillar.
    """
    is_working_snapshot = F.col("snapshot_period") == working_snapshot_on(
        calendar, as_of
    )
    run_events = runs.filter(is_working_snapshot).select(
        "pillar",
        F.col("status").alias("message"),
        F.col("inserted_at").alias("event_time"),
        "uid",
        "status_code",
    )
    events = run_events.unionByName(
        _get_submit_events(actions).withColumn("status_code", F.lit(""))
    )
    timeline = with_position(
        events, ["pillar"], "event_time", time_bucket(F.col("event_time"))
    )
    return timeline.select(
        "pillar", "position", "message", "event_time", "uid", "status_code"
    )


def activity_timeline(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return a timeline of each pillar's current runs and all its submissions."""
    return build_timeline(
        read_table(spark, data_dir, schemas.RUN_LOG),
        read_table(spark, data_dir, schemas.ACTION_LOG),
        read_table(spark, data_dir, schemas.FISCAL_CALENDAR),
        as_of,
    )


def example_activity_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the activity timelines as of the example date."""
    return activity_timeline(spark, data_dir, example.TODAY)


def find_latest_submits(actions: DataFrame) -> DataFrame:
    """Return the latest submission per pillar, including all ties.

    Any number of rows may tie, so this semi-joins on the latest timestamp instead of ranking:
    a window would shuffle all of a pillar's ties into one task.
    """
    join_keys = ["pillar", "event_time"]
    events = _get_submit_events(actions).dropna(subset=join_keys)
    latest_times = events.groupBy("pillar").agg(F.max("event_time").alias("event_time"))
    return semi_join(events, latest_times, join_keys)


def latest_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each pillar's latest submission and who made it, keeping all ties."""
    return find_latest_submits(read_table(spark, data_dir, schemas.ACTION_LOG))


def build_funnel(actions: DataFrame, calendar: DataFrame) -> DataFrame:
    """Find each milestone's first occurrence at or after the previous one, per pillar and cycle."""
    (first_stage, first_action), *later_stages = rules.MILESTONES.items()
    milestones = filter_actions(actions, *rules.MILESTONES.values()).filter(
        F.isnotnull("pillar")
    )
    deduplicated = milestones.select("pillar", "action", "created_at").distinct()
    events = in_working_snapshot(deduplicated, "created_at", calendar)
    action = F.col("action")
    event_time = F.col("created_at")

    funnel = (
        events.filter(action == first_action)
        .groupBy(*SLICE_KEY)
        .agg(F.min(event_time).alias(first_stage))
    )
    last_stage = first_stage
    for stage, next_action in later_stages:
        stage_time = F.when(
            (action == next_action) & (event_time >= F.col(last_stage)), event_time
        )
        joined = lookup_join(events, funnel, SLICE_KEY, "inner")
        funnel = joined.groupBy(*funnel.columns).agg(F.min(stage_time).alias(stage))
        last_stage = stage
    return funnel.withColumns(
        {
            "stages": F.size(F.array_compact(F.array(*rules.MILESTONES))),
            "lead_seconds": seconds_between(F.col(first_stage), F.col(last_stage)),
        }
    )


def cycle_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the milestones reached and the lead time for each pillar and cycle."""
    return build_funnel(
        read_table(spark, data_dir, schemas.ACTION_LOG),
        read_table(spark, data_dir, schemas.FISCAL_CALENDAR),
    )


def sessionize(actions: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Group each user's distinct actions into sessions, split by inactivity longer than ``gap``.

    Time buckets are as wide as the gap, so no session boundary falls inside one. The window
    therefore runs over a user's buckets, which are bounded by elapsed time, not over their actions.
    """
    bucket_stats = (
        actions.dropna(subset=["uid", "created_at"])
        .distinct()
        .groupBy("uid", time_bucket(F.col("created_at"), gap).alias("slot"), "account")
        .agg(
            F.max("created_at").alias("ended_at"),
            F.count("*").alias("actions"),
            F.bool_or(F.col("action").eqNullSafe(rules.SUBMIT)).alias("submitted"),
        )
    )
    return (
        lookup_join(bucket_stats, _find_session_starts(actions, gap), ["uid", "slot"])
        .groupBy("uid", "started_at")
        .agg(
            F.max("ended_at").alias("ended_at"),
            F.sum("actions").alias("actions"),
            F.count_distinct("account").alias("accounts"),
            F.bool_or("submitted").alias("submitted"),
        )
    )


def _find_session_starts(actions: DataFrame, gap: timedelta) -> DataFrame:
    """Return the session start time for each user and time bucket with activity."""
    buckets = (
        actions.dropna(subset=["uid", "created_at"])
        .groupBy("uid", time_bucket(F.col("created_at"), gap).alias("slot"))
        .agg(
            F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at")
        )
    )
    user_window = Window.partitionBy("uid").orderBy("slot")
    is_same_session = F.col("first_at") <= F.lag("last_at").over(user_window) + gap
    return buckets.withColumn(
        "start", F.when(is_same_session, None).otherwise(F.col("first_at"))
    ).select("uid", "slot", F.max("start").over(user_window).alias("started_at"))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize planner actions to measure the effort spent on a cycle."""
    return sessionize(read_table(spark, data_dir, schemas.ACTION_LOG))
