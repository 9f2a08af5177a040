"""Open and close runs, individually or from the action log. Each job returns the full run log."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planwright import example, rules
from planwright.arguments import require
from planwright.functions.periods import in_snapshot
from planwright.operators.actions import run_ends, run_starts
from planwright.operators.calendar import in_working_snapshot, with_working_snapshot
from planwright.operators.runs import (
    close_runs,
    expire_runs,
    is_overdue,
    is_running,
    open_runs,
)
from planwright.sources import schemas
from planwright.sources.schemas import RUN_LOG, RUN_OWNER_KEY
from planwright.sources.scratch import materialize
from planwright.sources.warehouse import Warehouse

REJECTED_STARTS = schemas.unpartitioned(
    "rejected_run_starts",
    pillar="string",
    uid="string",
    started_at="timestamp_ntz",
    reject_reason="string",
)


def start_run(
    warehouse: Warehouse,
    pillar: str,
    user: str,
    snapshot: str,
    now: datetime | None = None,
) -> DataFrame:
    """Log the start of a user's run for a pillar, even if another run is already open."""
    require(pillar=pillar, user=user, snapshot=snapshot)
    run = (pillar, user, rules.RUNNING, None, snapshot, now or datetime.now())
    run_log = warehouse.open(RUN_LOG)
    run_log.append(RUN_LOG.of_rows(warehouse.spark, [run]))
    return run_log.read()


def finish_run(
    warehouse: Warehouse,
    pillar: str,
    user: str,
    snapshot: str,
    status: str,
    status_code: str,
) -> DataFrame:
    """Close all of a user's open runs for a pillar and snapshot with the given status and code."""
    require(pillar=pillar, user=user, snapshot=snapshot, status=status)
    should_close = is_running() & in_snapshot(snapshot, pillar) & (F.col("uid") == user)
    status_updates = {
        name: F.when(should_close, F.lit(value)).otherwise(F.col(name))
        for name, value in (("status", status), ("status_code", status_code))
    }
    run_log = warehouse.open(RUN_LOG)
    runs_to_close = run_log.read_snapshot(snapshot, pillar).filter(should_close)
    run_log.rewrite(runs_to_close, lambda runs: runs.withColumns(status_updates))
    return run_log.read()


def append_run_starts(warehouse: Warehouse) -> DataFrame:
    """Insert a row with running status for each requested run not yet in the run log.

    Requests outside any working snapshot are written to ``rejected_run_starts`` with a reason.
    """
    run_log, requested = warehouse.open_during(
        RUN_LOG, lambda: _requested_runs(warehouse)
    )
    run_log.add_missing(requested, [*RUN_OWNER_KEY, "inserted_at"])
    return run_log.read()


def _requested_runs(warehouse: Warehouse) -> DataFrame:
    """Build run log rows from start events, writing rejected ones to ``rejected_run_starts``."""
    start_events = run_starts(warehouse.read(schemas.ACTION_LOG))
    calendar = warehouse.read(schemas.FISCAL_CALENDAR)
    starts = materialize(with_working_snapshot(start_events, "started_at", calendar))
    warehouse.open(REJECTED_STARTS).overwrite(
        starts.filter(F.isnotnull("reject_reason"))
    )
    return open_runs(starts.filter(F.isnull("reject_reason")))


def rehearse_run_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``append_run_starts`` on a scratch copy of the run log."""
    return append_run_starts(Warehouse.scratch(spark, data_dir))


def apply_run_outcomes(warehouse: Warehouse) -> DataFrame:
    """Close open runs with the status and code from their end events."""
    end_events = run_ends(warehouse.read(schemas.ACTION_LOG))
    ends = in_working_snapshot(
        end_events, "ended_at", warehouse.read(schemas.FISCAL_CALENDAR)
    )
    run_log = warehouse.open(RUN_LOG)
    run_log.rewrite(
        run_log.read().filter(is_running()), lambda runs: close_runs(runs, ends)
    )
    return run_log.read()


def rehearse_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``apply_run_outcomes`` on a scratch copy of the run log."""
    return apply_run_outcomes(Warehouse.scratch(spark, data_dir))


def expire_stuck_runs(
    warehouse: Warehouse, max_hours: int = 24, now: datetime | None = None
) -> DataFrame:
    """Expire overdue open runs with no end event so that they stop blocking their pillar."""
    cutoff = (now or datetime.now()) - timedelta(hours=max_hours)
    end_events = run_ends(warehouse.read(schemas.ACTION_LOG))
    run_log = warehouse.open(RUN_LOG)
    overdue = run_log.read().filter(is_overdue(cutoff))
    run_log.rewrite(overdue, lambda runs: expire_runs(runs, end_events, cutoff))
    return run_log.read()


def rehearse_run_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``expire_stuck_runs`` on a scratch copy of the run log, as of ``example.NOW``."""
    return expire_stuck_runs(Warehouse.scratch(spark, data_dir), now=example.NOW)
