"""Tests for the planning cycle's control jobs and reports, using hand-computed expected results."""

from datetime import date, datetime, timedelta

import pytest

from planwright.plans import archive
from planwright.plans.corrections import merge_correction_folder
from planwright.plans.runs import (
    REJECTED_STARTS,
    append_run_starts,
    apply_run_outcomes,
    expire_stuck_runs,
    finish_run,
    start_run,
)
from planwright.reports.cycle import fiscal_period, input_window_open, submission_gate
from planwright.reports.runs import active_runs
from planwright.sources.schemas import (
    INPUT_CONTROL,
    RUN_LOG,
    SUBMISSION,
    TARGET_INTEGRATED,
    TARGET_LANDING,
)
from planwright.sources.stored import StoredTable
from tests.builders import (
    NOON,
    action_row,
    at,
    flag,
    target_line,
    mapping_row,
    input_control_row,
    price_row,
    run,
    write_rows,
)
from tests.compare import assert_rows, collect_sorted_rows

TODAY = date(2024, 9, 25)


def fail_with(error):
    def fail(*args, **kwargs):
        raise error

    return fail


@pytest.fixture
def cycle_tables():
    return {
        "account_mapping": [
            mapping_row("KA_1"),
            mapping_row("KA_2"),
            mapping_row("KA_3"),
            mapping_row(None),
        ],
        "input_control": [input_control_row("2024P09")],
        "run_log": [run(pillar="KA_2")],
        "target_landing": [
            target_line(),
            target_line(pillar="KA_2"),
            target_line(pillar="UNLISTED"),
        ],
        "target_integrated": [
            target_line(gsv=1),
            target_line(pillar="KA_2", gsv=2),
            target_line(pillar="KA_3", gsv=3),
        ],
        "product_price": [price_row(4)],
    }


def read_run_log(warehouse):
    return warehouse.read(RUN_LOG).select("pillar", "status", "status_code")


@pytest.mark.parametrize(
    ("control", "as_of", "expected"),
    [
        (
            [input_control_row("2024P09"), input_control_row("2024P10", None)],
            TODAY,
            [("2024P09", "2024P09", True)],
        ),
        (
            [input_control_row("2024P09"), input_control_row("2024P10")],
            TODAY,
            [("2024P10", "2024P09", False)],
        ),
        ([input_control_row("2024P09")], date(2000, 1, 1), [("2024P09", None, False)]),
        ([], TODAY, []),
    ],
)
def test_input_window(spark, tables, control, as_of, expected):
    assert_rows(
        input_window_open(spark, tables(input_control=control), as_of), expected
    )


def test_dates_default_to_today(spark, tables):
    nearby_dates = (date.today() + timedelta(days=offset) for offset in (-1, 0, 1))
    calendar = [
        {"cal_date": day, "fiscal_year": 2030, "period_no": 1} for day in nearby_dates
    ]
    data_dir = tables(
        fiscal_calendar=calendar, input_control=[input_control_row("2029P13")]
    )
    assert input_window_open(spark, data_dir).first().is_open
    assert fiscal_period(spark, data_dir).first().current_period == "2030P01"


def test_finish_run_closes_all_active_runs_for_pillar_and_user(spark, warehouse_of):
    warehouse = warehouse_of(
        run_log=[run(), run("failed"), run(uid="u2"), run(pillar="KA_2")]
    )
    start_run(warehouse, "KA_1", "u1", "2024P09")
    assert active_runs(spark, warehouse.root.path, ["KA_1"]).count() == 3

    run_log = finish_run(warehouse, "KA_1", "u1", "2024P09", "completed", "200")
    assert_rows(
        run_log.groupBy("status").count(),
        [("completed", 2), ("failed", 1), ("running", 2)],
    )
    assert collect_sorted_rows(
        finish_run(warehouse, "KA_1", "u1", "2024P09", "failed", "500")
    ) == collect_sorted_rows(run_log)


def test_run_starts_are_deduplicated_and_invalid_ones_rejected(warehouse_of):
    times = [NOON, at(1), at(1), datetime(2000, 1, 1), None]
    warehouse = warehouse_of(
        run_log=[run("completed")],
        action_log=[action_row("PDMR Generate", time) for time in times],
    )
    run_log = append_run_starts(warehouse).select("status", "inserted_at")
    assert_rows(run_log, [("completed", NOON), ("running", at(1))])
    reasons = warehouse.read(REJECTED_STARTS).select("reject_reason")
    assert_rows(reasons, [("date_outside_calendar",)])


def test_each_run_matches_first_outcome_at_or_after_its_start(warehouse_of):
    warehouse = warehouse_of(
        run_log=[run(inserted_at=time) for time in (None, at(10), at(20), at(21))],
        action_log=[
            action_row("run end", at(5), run_status="failed"),
            action_row("run end", at(15)),
            action_row("run end", at(20), run_status="failed", status_code="100"),
            action_row("run end", at(20), run_status="completed"),
            action_row("run end", at(20), run_status="completed", status_code="200"),
        ],
    )
    assert_rows(
        apply_run_outcomes(warehouse).select("inserted_at", "status", "status_code"),
        [
            (None, "failed", None),
            (at(10), "completed", "200"),
            (at(20), "completed", "200"),
            (at(21), "running", None),
        ],
    )


def test_expires_only_stale_runs_without_an_end_event(warehouse_of):
    warehouse = warehouse_of(
        run_log=[run(inserted_at=time) for time in (None, at(-9), at(-1), at(0))],
        action_log=[action_row("run end", at(-9))],
    )
    run_log = expire_stuck_runs(warehouse, now=NOON + timedelta(hours=24))
    assert_rows(run_log.filter("status = 'expired'").select("inserted_at"), [(at(-1),)])


def test_correction_merge_is_order_independent_and_idempotent(warehouse_of, tmp_path):
    write_rows(
        tmp_path / "new/0.parquet",
        TARGET_LANDING,
        [target_line(gsv=None, insert_time=at(1))],
    )
    write_rows(
        tmp_path / "old/0.parquet",
        TARGET_LANDING,
        [target_line(gsv=5), target_line(insert_time=None)],
    )
    warehouse = warehouse_of()
    for folder in ("new", "old", "new"):
        merged = merge_correction_folder(warehouse, str(tmp_path / folder))
    assert_rows(merged.select("gsv", "insert_time", "versions"), [(None, at(1), 3)])


def test_late_arriving_rows_are_appended_to_archived_snapshot(spark, warehouse_of):
    labels = ["2023P13", "2023P13", "2024P01", "2023P9"]
    warehouse = warehouse_of(
        target_landing=[target_line(snapshot_period=label) for label in labels]
    )
    late_rows = warehouse.read_snapshot(TARGET_LANDING, "2023P13")
    archive.archive_snapshots(warehouse, "2024P01")
    warehouse.open(TARGET_LANDING).append(late_rows)
    assert_rows(
        archive.archive_snapshots(warehouse, "2024P01"),
        [
            ("2023P13", "archive", 4, 800),
            ("2024P01", "live", 1, 200),
            ("2023P9", "live", 1, 200),
        ],
    )


def test_live_rows_are_not_deleted_when_archive_is_incomplete(
    warehouse_of, monkeypatch
):
    old_rows = [target_line(snapshot_period="2023P13", gsv=amount) for amount in (1, 2)]
    warehouse = warehouse_of(target_landing=old_rows)
    warehouse.open(TARGET_LANDING)
    original_write = StoredTable._write
    monkeypatch.setattr(
        StoredTable,
        "_write",
        lambda table, rows, batch: original_write(table, rows.filter("gsv > 1"), batch),
    )
    with pytest.raises(archive.ArchiveMismatchError):
        archive.archive_snapshots(warehouse, "2024P01")
    assert warehouse.read(TARGET_LANDING).count() == 2
