"""Extract planning cycle events from the action log, where ``account`` identifies the pillar."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planwright import rules


def in_planning_module() -> Column:
    """Match the module name in any case clients send. Unlike ``lower``, ``isin`` is pushed down."""
    case_pairs = zip(rules.PLANNING_MODULE.lower(), rules.PLANNING_MODULE.upper())
    return F.col("module").isin(["".join(letters) for letters in product(*case_pairs)])


def filter_actions(actions_df: DataFrame, *action_types: str) -> DataFrame:
    """Filter the log to the given action types and rename ``account`` to ``pillar``."""
    return actions_df.filter(F.col("action").isin(*action_types)).withColumnRenamed(
        "account", "pillar"
    )


def plan_submissions(actions_df: DataFrame) -> DataFrame:
    """Return submit actions from the planning module only."""
    return filter_actions(actions_df, rules.SUBMIT).filter(in_planning_module())


def run_starts(actions_df: DataFrame) -> DataFrame:
    """Return distinct run requests with non-null ``pillar``, ``uid`` and ``started_at``."""
    requests_df = filter_actions(actions_df, rules.GENERATE).withColumnRenamed(
        "created_at", "started_at"
    )
    return requests_df.select("pillar", "uid", "started_at").dropna().distinct()


def run_ends(actions_df: DataFrame) -> DataFrame:
    """Return run end events: ``pillar``, ``uid``, ``ended_at`` and the reported status and code."""
    return filter_actions(actions_df, rules.RUN_END).select(
        "pillar",
        "uid",
        F.col("created_at").alias("ended_at"),
        F.col("run_status").alias("end_status"),
        F.col("status_code").alias("end_code"),
    )


def last_milestones(actions_df: DataFrame) -> DataFrame:
    """Return the latest timestamp of each milestone per pillar."""
    latest_timestamps = (
        F.max(F.when(F.col("action") == action, F.col("created_at"))).alias(column)
        for column, action in rules.MILESTONES.items()
    )
    milestones_df = filter_actions(actions_df, *rules.MILESTONES.values()).filter(
        F.isnotnull("pillar")
    )
    return milestones_df.groupBy("pillar").agg(*latest_timestamps)
