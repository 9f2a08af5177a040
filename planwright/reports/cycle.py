"""Reports on planning cycle status: fiscal period, input window and submissions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planwright import example
from planwright.functions.amounts import sum_or_zero
from planwright.functions.logic import null_as_false
from planwright.operators.accounts import planning_managers
from planwright.operators.actions import plan_submissions
from planwright.operators.calendar import (
    in_working_snapshot,
    label_dates,
    labels_on,
    working_snapshot_on,
)
from planwright.operators.joins import lookup_join
from planwright.operators.ordering import asof_join_backward
from planwright.operators.submissions import gate, gate_answer
from planwright.rules import get_gate_scope
from planwright.sources import schemas
from planwright.sources.schemas import SLICE_KEY
from planwright.sources.scratch import materialize
from planwright.sources.warehouse import read_table


def fiscal_period(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return the fiscal period and working snapshot for ``as_of`` (default: today)."""
    return labels_on(read_table(spark, data_dir, schemas.FISCAL_CALENDAR), as_of)


def label_activity_dates(calendar: DataFrame, actions: DataFrame) -> DataFrame:
    """Return every date in the calendar or action log with its labels and ``actions`` count."""
    daily_counts = (
        actions.filter(F.isnotnull("created_at"))
        .groupBy(F.col("created_at").cast("date").alias("cal_date"))
        .agg(F.count("*").alias("actions"))
    )
    return (
        label_dates(calendar)
        .join(daily_counts, "cal_date", "full")
        .fillna({"actions": 0})
    )


def fiscal_period_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label calendar dates and logged activity with their period and working snapshot."""
    return label_activity_dates(
        read_table(spark, data_dir, schemas.FISCAL_CALENDAR),
        read_table(spark, data_dir, schemas.ACTION_LOG),
    )


def check_input_window(
    control: DataFrame, calendar: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Check if the last opened period is the date's working snapshot. Empty if none was opened."""
    last_opened = control.orderBy(F.desc("inserted_at"), F.desc("open_period")).limit(1)
    working_snapshot = working_snapshot_on(calendar, as_of).alias("working_snapshot")
    is_open = null_as_false(F.col("open_period") == F.col("working_snapshot"))
    return last_opened.select("open_period", working_snapshot).withColumn(
        "is_open", is_open
    )


def input_window_open(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Check whether planners may enter data on ``as_of`` (default: today)."""
    return check_input_window(
        read_table(spark, data_dir, schemas.INPUT_CONTROL),
        read_table(spark, data_dir, schemas.FISCAL_CALENDAR),
        as_of,
    )


def example_input_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input window status as of the example date."""
    return input_window_open(spark, data_dir, example.TODAY)


def submission_gate(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Check per snapshot whether all pillars, and all omnichannel pillars, have submitted."""
    working_snapshot = working_snapshot_on(
        read_table(spark, data_dir, schemas.FISCAL_CALENDAR), as_of
    )
    gates = gate(read_table(spark, data_dir, schemas.SUBMISSION))
    return gates.withColumn(
        "is_working", F.col("snapshot_period").eqNullSafe(working_snapshot)
    )


def gate_flag(
    spark: SparkSession, data_dir: str, scope: str, as_of: date | None = None
) -> DataFrame:
    """Check whether a scope has submitted the working snapshot for ``as_of`` (default: today).

    Any scope other than ``OMNI_ALL`` covers all pillars.
    """
    working_snapshot = working_snapshot_on(
        read_table(spark, data_dir, schemas.FISCAL_CALENDAR), as_of
    )
    flags = read_table(spark, data_dir, schemas.SUBMISSION)
    gate_status = gate_answer(
        flags.filter(F.col("snapshot_period") == working_snapshot),
        get_gate_scope(scope),
    )
    return gate_status.select(
        F.lit(scope).alias("scope"), working_snapshot.alias("snapshot_period"), "flag"
    )


def example_submission_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the submission gates as of the example date."""
    return submission_gate(spark, data_dir, example.TODAY)


def find_pending_submissions(mapping: DataFrame, submission: DataFrame) -> DataFrame:
    """Return the known snapshots that each planning pillar has not submitted.

    Each pillar's history is collected into a small array with at most one entry per snapshot.
    Only the missing snapshots are exploded into rows.
    """
    snapshot = F.col("snapshot_period")
    known_snapshots = submission.agg(F.collect_set(snapshot)).scalar()
    pillar_managers = planning_managers(mapping).filter(F.isnotnull("pillar"))
    histories = (
        pillar_managers.withColumn("listed", F.lit(True))
        .unionByName(submission, allowMissingColumns=True)
        .groupBy("pillar")
        .agg(
            F.max("listed").alias("listed"),
            F.count("manager_uid").alias("managers"),
            F.collect_list(snapshot).alias("with_row"),
            F.collect_list(F.when(F.col("is_submit") == 1, snapshot)).alias(
                "submitted"
            ),
        )
    )
    pending_snapshot = F.explode(F.array_except("known", "submitted")).alias(
        "snapshot_period"
    )
    state = F.when(F.array_contains("with_row", snapshot), "not_submitted").otherwise(
        "no_row"
    )
    prior_submissions = F.filter("submitted", lambda label: label < snapshot)
    return (
        histories.filter("listed")
        .withColumn("known", known_snapshots)
        .select("*", pending_snapshot)
        .select(
            snapshot,
            "pillar",
            state.alias("state"),
            "managers",
            F.array_max(prior_submissions).alias("last_submitted"),
        )
    )


def pending_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pillars yet to submit, including those with no submission row, which the gate misses."""
    return find_pending_submissions(
        read_table(spark, data_dir, schemas.ACCOUNT_MAPPING),
        read_table(spark, data_dir, schemas.SUBMISSION),
    )


def _aggregate_submits(actions: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the count and latest timestamp of logged submissions per slice."""
    submit_events = plan_submissions(actions).filter(F.isnotnull("pillar"))
    return (
        in_working_snapshot(submit_events, "created_at", calendar)
        .groupBy(*SLICE_KEY)
        .agg(F.count("*").alias("submits"), F.max("created_at").alias("submitted_at"))
    )


def audit_submissions(
    submission: DataFrame, actions: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return slices that have either ``is_submit = 1`` or a logged submission, but not both."""
    is_flagged = F.col("is_submit").eqNullSafe(1)
    is_logged = F.isnotnull("submits")
    finding = F.when(is_flagged, "flag_without_submit").otherwise("submit_without_flag")
    return (
        submission.join(_aggregate_submits(actions, calendar), SLICE_KEY, "full")
        .filter(is_flagged != is_logged)
        .select(
            *SLICE_KEY,
            finding.alias("finding"),
            "is_submit",
            F.zeroifnull("submits").alias("submits"),
            F.col("submitted_at").alias("last_submit_at"),
        )
    )


def submission_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile gate flags with the action log to find manually set flags and lost submissions."""
    return audit_submissions(
        read_table(spark, data_dir, schemas.SUBMISSION),
        read_table(spark, data_dir, schemas.ACTION_LOG),
        read_table(spark, data_dir, schemas.FISCAL_CALENDAR),
    )


def _aggregate_uploads(landing: DataFrame) -> DataFrame:
    """Aggregate ``landing`` per upload. An upload's rows share a timestamp, so few rows remain."""
    return (
        landing.dropna(subset=["snapshot_period", "insert_time"])
        .groupBy(*SLICE_KEY, "insert_time")
        .agg(F.count("*").alias("lines"), F.sum("gsv").alias("gsv"))
    )


def find_uploads_outside_window(landing: DataFrame, control: DataFrame) -> DataFrame:
    """Summarize rows loaded outside their input window, by slice and the period open at the time."""
    uploads = materialize(_aggregate_uploads(landing).drop("gsv"))
    open_periods = control.select("inserted_at", "open_period")
    period_at_upload = asof_join_backward(
        uploads, [], "insert_time", open_periods, "inserted_at"
    )
    return (
        lookup_join(uploads, period_at_upload, ["insert_time"])
        .filter(~F.col("open_period").eqNullSafe(F.col("snapshot_period")))
        .groupBy(*SLICE_KEY, "open_period")
        .agg(
            F.sum("lines").alias("row_count"),
            F.min("insert_time").alias("first_at"),
            F.max("insert_time").alias("last_at"),
        )
    )


def uploads_outside_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find targets loaded while their snapshot was not open for input."""
    return find_uploads_outside_window(
        read_table(spark, data_dir, schemas.TARGET_LANDING),
        read_table(spark, data_dir, schemas.INPUT_CONTROL),
    )


def find_changes_after_submission(
    actions: DataFrame, calendar: DataFrame, landing: DataFrame
) -> DataFrame:
    """Summarize the rows loaded after each submitted slice's latest submission."""
    return (
        lookup_join(
            _aggregate_uploads(landing),
            _aggregate_submits(actions, calendar),
            SLICE_KEY,
            "inner",
        )
        .filter(F.col("insert_time") > F.col("submitted_at"))
        .groupBy(*SLICE_KEY, "submitted_at")
        .agg(
            F.sum("lines").alias("late_rows"),
            sum_or_zero("gsv").cast("decimal(28,2)").alias("late_gsv"),
            F.max("insert_time").alias("last_change_at"),
        )
    )


def changes_after_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find submitted plans whose targets were uploaded or corrected afterwards."""
    return find_changes_after_submission(
        read_table(spark, data_dir, schemas.ACTION_LOG),
        read_table(spark, data_dir, schemas.FISCAL_CALENDAR),
        read_table(spark, data_dir, schemas.TARGET_LANDING),
    )
