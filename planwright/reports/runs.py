"""Reports on the status, failures and concurrency of generate runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planwright import rules
from planwright.functions.amounts import safe_divide
from planwright.functions.times import time_bucket
from planwright.operators.actions import run_ends, run_starts
from planwright.operators.ordering import asof_join_forward, with_running_aggregates
from planwright.operators.runs import attempts, is_failure, is_running
from planwright.sources import schemas
from planwright.sources.schemas import RUN_OWNER_KEY, SLICE_KEY
from planwright.sources.warehouse import read_table


def active_runs(
    spark: SparkSession, data_dir: str, pillars: list[str] | None = None
) -> DataFrame:
    """List active runs, optionally filtered by pillar, so callers can avoid overlapping runs."""
    pillar_filter = (
        F.isnotnull("pillar") if pillars is None else F.col("pillar").isin(pillars)
    )
    return read_table(spark, data_dir, schemas.RUN_LOG).filter(
        is_running() & pillar_filter
    )


def compute_reliability(runs: DataFrame) -> DataFrame:
    """Compute distinct run counts by status, failure rate and top failure code per slice."""
    status_filters = {
        "runs": F.lit(True),
        "completed": F.col("status") == rules.COMPLETED,
        "failed": is_failure(),
        "running": is_running(),
    }
    counts_by_code = (
        runs.distinct()
        .groupBy(*SLICE_KEY, F.when(is_failure(), F.col("status_code")).alias("code"))
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in status_filters.items()
            )
        )
    )
    top_code = F.min(F.when(F.isnotnull("code"), F.struct(-F.col("failed"), "code")))[
        "code"
    ]
    return counts_by_code.groupBy(*SLICE_KEY).agg(
        *(F.sum(name).alias(name) for name in status_filters),
        safe_divide(F.sum("failed"), F.sum("failed") + F.sum("completed")).alias(
            "failure_rate"
        ),
        top_code.alias("top_failure_code"),
    )


def run_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the run failure rate and most frequent failure code per pillar and snapshot."""
    return compute_reliability(read_table(spark, data_dir, schemas.RUN_LOG))


def find_failure_streaks(runs: DataFrame, min_failures: int = 2) -> DataFrame:
    """Find streaks of consecutive failures per user and pillar, with their recovery times.

    Failures belong to the same streak exactly when they share the same next successful attempt.
    """
    run_attempts = attempts(runs)
    successes = run_attempts.filter(~F.col("failed")).select(
        *RUN_OWNER_KEY, F.col("inserted_at").alias("recovered_at")
    )
    return (
        asof_join_forward(
            run_attempts.filter("failed"),
            RUN_OWNER_KEY,
            "inserted_at",
            successes,
            "recovered_at",
        )
        .groupBy(*RUN_OWNER_KEY, "recovered_at")
        .agg(
            F.min("inserted_at").alias("first_failed_at"),
            F.max("inserted_at").alias("last_failed_at"),
            F.count("*").alias("failures"),
        )
        .filter(F.col("failures") >= min_failures)
        .select(
            *RUN_OWNER_KEY,
            "first_failed_at",
            "last_failed_at",
            "failures",
            "recovered_at",
        )
    )


def run_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with consecutive failed runs for a pillar, and when they next succeeded."""
    return find_failure_streaks(read_table(spark, data_dir, schemas.RUN_LOG))


def compute_concurrency(actions: DataFrame) -> DataFrame:
    """Compute the daily count of runs started and peak concurrency, measured at run starts.

    Each run contributes +1 at its start and -1 at its end, so a running total over time gives
    the number of active runs. Runs without an end event are excluded.
    """
    ends = run_ends(actions).select(*RUN_OWNER_KEY, "ended_at")
    intervals = asof_join_forward(
        run_starts(actions), RUN_OWNER_KEY, "started_at", ends, "ended_at"
    )
    deltas = (
        intervals.filter(F.isnotnull("ended_at"))
        .select(F.posexplode(F.array("ended_at", "started_at")).alias("is_start", "at"))
        .groupBy("at")
        .agg(
            F.sum("is_start").alias("starts"),
            F.sum(2 * F.col("is_start") - 1).alias("step"),
        )
    )
    concurrency = with_running_aggregates(
        deltas,
        [],
        "at",
        time_bucket(F.col("at")),
        {"open": (F.sum, "step")},
        wanted=F.col("starts") > 0,
    )
    return concurrency.groupBy(F.col("at").cast("date").alias("run_date")).agg(
        F.sum("starts").alias("runs"),
        F.max("open").alias("peak_open"),
        F.min(F.struct(-F.col("open"), "at"))["at"].alias("peak_at"),
    )


def run_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily peak run concurrency to help plan capacity for the period close."""
    return compute_concurrency(read_table(spark, data_dir, schemas.ACTION_LOG))
