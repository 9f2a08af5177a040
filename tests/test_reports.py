"""Test reports against hand-computed results, focusing on edge cases."""

from collections import Counter
from datetime import date
from decimal import Decimal

from planwright.reports import accounts, activity, files, quality, runs
from tests.builders import action_row, at, target_line, mapping_row, read_rows, run
from tests.compare import assert_rows, get_physical_plan


def test_manager_tabs_are_sorted_in_display_order(spark, tables):
    sort_indexes = {"d": 70_000, "b": 5, "a": None, "c": 5}
    manager_rows = [
        mapping_row(account, sort_index=index, mapping_type=2)
        for account, index in sort_indexes.items()
    ]
    data_dir = tables(
        account_mapping=[
            *manager_rows,
            mapping_row("other type"),
            mapping_row("other manager", "u2"),
        ]
    )
    tabs = accounts.tabs_of_manager(spark, data_dir, "u1", mapping_type=2).collect()
    assert [(tab.position, tab.account) for tab in tabs] == [
        (1, "a"),
        (2, "b"),
        (2, "c"),
        (4, "d"),
    ]


def test_account_and_manager_of_the_same_name_are_not_linked(spark, tables):
    mapping_rows = [
        mapping_row("B", "m"),
        mapping_row("C", "m"),
        mapping_row("C", "A"),
        mapping_row("A", None),
    ]
    groups_df = accounts.ownership_groups(spark, tables(account_mapping=mapping_rows))
    assert_rows(groups_df, [("A", "A", 1, 0), ("B", "B", 2, 2), ("C", "B", 2, 2)])


def test_milestone_board_scans_log_once_and_pushes_down_action_filter(spark, small_dir):
    plan = get_physical_plan(activity.milestone_board(spark, small_dir))
    assert plan.count("FileScan") == 2
    assert "PushedFilters: [In(action" in plan


def test_session_continues_after_gap_of_exactly_thirty_minutes(spark, tables):
    log = [action_row("view", at(second)) for second in (0, 0, 1800, 3600, 5400.5)]
    sessions_df = activity.user_sessions(spark, tables(action_log=log))
    expected = [(at(0), at(3600), 3), (at(5400.5), at(5400.5), 1)]
    assert_rows(sessions_df.select("started_at", "ended_at", "actions"), expected)


def test_funnel_ignores_out_of_order_milestones(spark, tables):
    steps = [("MKT Upload", 0), ("SA Upload", 1), ("MKT Upload", 1), ("submit", 9)]
    funnel_df = activity.cycle_funnel(
        spark,
        tables(action_log=[action_row(action, at(second)) for action, second in steps]),
    )
    assert_rows(funnel_df, [("KA_1", "2024P09", at(1), at(1), None, None, 2, None)])


def test_in_progress_runs_do_not_affect_failure_streaks(spark, tables):
    statuses = (
        "failed running failed:x completed failed completed failed failed".split()
    )
    log = [run(status, at(hour * 3600)) for hour, status in enumerate(statuses)]
    streaks_df = runs.run_failure_streaks(spark, tables(run_log=log))
    expected = [(at(0), 2, at(3 * 3600)), (at(6 * 3600), 2, None)]
    assert_rows(
        streaks_df.select("first_failed_at", "failures", "recovered_at"), expected
    )


def test_run_concurrency_treats_end_time_as_exclusive(spark, tables):
    intervals = {"u1": (0, 10), "u2": (10, 30), "u3": (20, 20), "u4": (25, 26)}
    log = [
        action_row(action, at(second), uid=uid)
        for uid, interval in intervals.items()
        for action, second in zip(("PDMR Generate", "run end"), interval)
    ]
    concurrency_df = runs.run_concurrency(spark, tables(action_log=log))
    assert_rows(concurrency_df, [(date(2024, 9, 20), 4, 2, at(25))])


def test_pagination_lists_each_file_exactly_once(spark, awkward_dir):
    pages = files.file_catalog_pages(spark, awkward_dir, page_size=2).collect()
    file_counts = [
        ((*page[:3], name), copies) for page in pages for name, copies in page.files
    ]
    expected = Counter(
        tuple(row.values())[:4] for row in read_rows(awkward_dir, "generated_file")
    )
    assert len(file_counts) == len(expected) and dict(file_counts) == expected
    assert all(1 <= page.page <= page.pages for page in pages)
    assert max(page.pages for page in pages) > 1


def test_value_exactly_ten_mads_from_median_is_not_an_outlier(spark, tables):
    amounts = [0.1, 0.1, 0.1, 0.2, 0.2, 0.3, 0.3, 1.2, 1.21]
    outliers_df = quality.target_outliers(
        spark, tables(target_landing=[target_line(gsv=a) for a in amounts])
    )
    assert_rows(
        outliers_df.select("gsv", "median_gsv", "mad"), [(Decimal("1.21"), 0.2, 0.1)]
    )


def test_key_normalization_folds_unicode_case_and_trims_only_spaces(spark, tables):
    names = ["ΟΔΟΣ", " οδος ", " οδος ", "\tοδος"]
    data_dir = tables(account_mapping=[mapping_row(name) for name in names])
    variants_df = quality.key_spelling_variants(spark, data_dir).select(
        "spelling", "preferred"
    )
    assert_rows(variants_df, [("ΟΔΟΣ", " οδος "), (" οδος ", " οδος ")])
