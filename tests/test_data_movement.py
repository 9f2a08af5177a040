"""Tests for shuffle, sort and write counts, which determine job cost on large tables."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from planwright.models import allocation, balancing
from planwright.operators import medians, promotion
from planwright.plans.backfill import backfill_snapshots, rehearse_backfill
from planwright.plans.corrections import merge_corrections
from planwright.plans.ingest import HEADER, ingest_uploads
from planwright.plans.reprice import rehearse_repricing
from planwright.reports.plan import target_rollup
from planwright.reports.quality import target_outliers
from planwright.reports.revisions import snapshot_revisions
from planwright.session import session_settings, shared_setting
from planwright.sources.csv_files import csv_writer
from planwright.sources.schemas import TARGET_INTEGRATED, TARGET_LANDING
from planwright.sources.warehouse import Warehouse
from planwright.streaming import targets
from tests.builders import closing_line, target_line, price_row
from tests.compare import assert_rows, get_physical_plan, collect_sorted_rows


@pytest.fixture
def writes(monkeypatch) -> dict[str, str]:
    """Capture the physical plan of every Parquet write, keyed by output path."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def capture_plan(writer, path):
        plans[path] = get_physical_plan(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan)
    return plans


@pytest.fixture
def ten_rows_a_task(monkeypatch) -> None:
    monkeypatch.setattr("planwright.operators.spreading.TASK_ROWS", 10)


def count_scanned_rows(df: DataFrame) -> int:
    """Execute a DataFrame and sum the output rows of its scans. Requires a non-adaptive plan."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    row_metrics = (
        leaves.apply(i).metrics().get("numOutputRows") for i in range(leaves.size())
    )
    return sum(metric.get().value() for metric in row_metrics if metric.isDefined())


def count_write_shuffles(table: str, writes: dict[str, str]) -> set[int]:
    """Return the distinct shuffle counts across all writes to a table."""
    plans = [plan for path, plan in writes.items() if f"/{table}/data/" in path]
    return {plan.count("Exchange hashpartitioning") for plan in plans}


def assert_repartitioned_without_grouping(plan: str, tasks: int) -> None:
    """Assert one repartition into `tasks` partitions, with no map-side sort or aggregation."""
    (shuffle,) = re.finditer(
        r"Exchange hashpartitioning\(.*, (\d+)\), REPARTITION_BY_NUM.*", plan
    )
    assert int(shuffle[1]) == tasks
    assert not re.search("Aggregate|Sort", plan[shuffle.end() :].split("FileScan")[0])


def test_only_oversized_snapshots_are_written_in_every_balancing_pass(
    spark, tables, writes, monkeypatch
):
    cells = [("C1", "G1", 10), ("C1", "G2", 30), ("C2", "G1", 5), ("C2", "G2", 7)]
    landing_rows = [
        target_line(
            customer=customer, category_code=category, gsv=gsv, snapshot_period=snapshot
        )
        for snapshot, count in [("2024P08", 3), ("2024P09", 4)]
        for customer, category, gsv in cells[:count]
    ]
    integrated_rows = [
        target_line(gsv=90),
        target_line(gsv=2, snapshot_period="2024P08"),
    ]
    warehouse = Warehouse(
        spark, tables(target_landing=landing_rows, target_integrated=integrated_rows)
    )
    inputs = warehouse.read(TARGET_LANDING), warehouse.read(TARGET_INTEGRATED)
    in_task_result = collect_sorted_rows(balancing.balance_mix(*inputs))
    assert len(in_task_result) == 7 and len(writes) <= 2

    monkeypatch.setattr(balancing, "TASK_CELLS", 3)
    assert_rows(balancing.balance_mix(*inputs), in_task_result)
    assert len(writes) > 2 * balancing.DEFAULT_PASSES


def test_streaming_writes_do_not_shuffle(spark, tables, writes):
    landing_rows = [
        target_line(),
        target_line(snapshot_period="2024P08"),
        target_line(customer=None),
    ]
    data_dir = tables(target_landing=landing_rows, product_price=[price_row(4)])
    assert_rows(
        targets.replay_promotion(spark, data_dir).select("volume"), [(50.0,)] * 2
    )
    assert count_write_shuffles("target_streamed", writes) == {0}
    assert count_write_shuffles("target_not_promoted", writes) == {0}


def test_shared_setting_persists_until_last_context_exits(spark):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    first_context = shared_setting(spark, config_key, "5")
    first_context.__enter__()
    with shared_setting(spark, config_key, "5"):
        first_context.__exit__(None, None, None)
        assert spark.conf.get(config_key) == "5"
    assert spark.conf.get(config_key, None) is None


def test_outliers_shuffle_once_and_do_not_depend_on_group_size(
    spark, tables, monkeypatch
):
    gsv_by_customer = {"C1": [*range(1, 9), 900], None: [*range(1, 12), 700]}
    landing_rows = [
        target_line(customer=key, gsv=gsv)
        for key, values in gsv_by_customer.items()
        for gsv in values
    ]
    data_dir = tables(target_landing=landing_rows)
    columns = ["customer", "gsv", "median_gsv", "mad"]
    expected = [("C1", 900, 5.0, 2.0), (None, 700, 6.5, 3.0)]
    monkeypatch.setattr("planwright.sources.scratch.BROADCAST_ROWS", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        outliers_df = target_outliers(spark, data_dir)
        assert get_physical_plan(outliers_df).count("Exchange") == 1
        assert_rows(outliers_df.select(columns), expected)

    for limit in (10, 0):
        monkeypatch.setattr(medians, "WINDOW_ROWS", limit)
        assert_rows(target_outliers(spark, data_dir).select(columns), expected)


def test_backfill_shuffles_only_price_join_inputs(spark, tables, writes, monkeypatch):
    monkeypatch.setattr("planwright.operators.promotion.BROADCAST_ROWS", 0)
    landing_rows = [target_line(), target_line(snapshot_period="2024P08")]
    rebuilt_df = rehearse_backfill(
        spark, tables(target_landing=landing_rows, product_price=[price_row(4)])
    )
    assert_rows(rebuilt_df.select("volume"), [(50.0,)] * 2)
    assert count_write_shuffles("target_rebuilt", writes) == {2}
    assert not any("REBALANCE" in plan for plan in writes.values())


@pytest.mark.parametrize("tasks_per_core", [1, 3])
def test_backfill_partitions_large_price_table_and_joins_without_sorting(
    spark, tables, writes, ten_rows_a_task, monkeypatch, tasks_per_core
):
    monkeypatch.setattr(promotion, "BROADCAST_ROWS", 1)
    num_tasks = tasks_per_core * max(2, spark.sparkContext.defaultParallelism)
    price_rows = [
        price_row(5),
        *(price_row(4, customer=f"C{i}") for i in range(1, 10 * num_tasks)),
    ]
    landing_rows = [
        target_line(),
        target_line(customer="C2"),
        target_line(category_code=None),
        target_line(product_type="ancp"),
    ]
    rebuilt_df = rehearse_backfill(
        spark, tables(target_landing=landing_rows, product_price=price_rows)
    )
    expected = [("C1", 40.0), ("C1", 50.0), ("C2", 50.0), ("C1", None), ("C1", 9.0)]
    assert_rows(rebuilt_df.select("customer", "volume"), expected)

    (plan,) = (plan for path, plan in writes.items() if "/target_rebuilt/" in path)
    assert "Sort" not in plan
    assert (
        re.findall(r"Exchange hashpartitioning\(.*, (\d+)\), ", plan)
        == [str(num_tasks)] * 2
    )


def test_each_backfill_step_filters_prices_to_its_periods(warehouse_of, monkeypatch):
    periods_by_step = []
    original_with_prices = promotion.with_prices

    def capture_price_periods(lines, prices, rules):
        periods_by_step.append(sorted(row.period for row in prices.collect()))
        return original_with_prices(lines, prices, rules)

    monkeypatch.setattr(promotion, "with_prices", capture_price_periods)
    warehouse = warehouse_of(
        target_landing=[
            target_line("2024P09", snapshot_period="2024P08"),
            target_line("2024P09"),
            target_line(),
        ],
        product_price=[
            price_row(2, "2024P09"),
            price_row(4),
            price_row(5, "2024P11"),
            price_row(8, "2023P10"),
        ],
    )
    rebuilt_df = backfill_snapshots(warehouse, periods_per_step=1)
    assert_rows(rebuilt_df.select("period", "volume"), [("P09", 100.0), ("P10", 50.0)])
    assert periods_by_step == [["P09"], ["P10"]]


def test_change_detection_for_large_batch_shuffles_once(
    warehouse_of, ten_rows_a_task, monkeypatch
):
    monkeypatch.setattr(targets, "BROADCAST_ROWS", 2)
    existing_rows = [target_line(customer=f"C{i}", gsv=10) for i in range(27)]
    batch_rows = [
        target_line(gsv=15),
        target_line(customer="C2", gsv=1),
        target_line(customer=None, gsv=7),
    ]
    existing_df, batch_df = (
        warehouse_of(target_landing=rows).read(TARGET_LANDING)
        for rows in (existing_rows, batch_rows)
    )
    changes_df = targets.find_line_changes(
        targets.get_known_versions(existing_df, batch_df), batch_df
    )
    assert get_physical_plan(changes_df).count("Exchange") == 1
    assert_repartitioned_without_grouping(get_physical_plan(changes_df), tasks=3)
    expected = [("C1", 0, 5), (None, 1, 7)]
    assert_rows(changes_df.select("customer", "lines_added", "gsv_added"), expected)


def test_corrections_shuffle_once_without_map_side_sort(
    spark, tables, writes, ten_rows_a_task
):
    landing_rows = [target_line(customer=f"C{i % 2}", gsv=i) for i in range(30)]
    warehouse = Warehouse.scratch(spark, tables(target_landing=landing_rows))
    current_df = merge_corrections(warehouse, warehouse.read(TARGET_LANDING), "all")
    assert_rows(
        current_df.select("customer", "gsv", "versions"),
        [("C0", 28, 15), ("C1", 29, 15)],
    )
    assert count_write_shuffles("target_current", writes) == {1}
    assert_repartitioned_without_grouping([*writes.values()][-1], tasks=3)


@pytest.mark.parametrize("count", [20, 60])
def test_rollup_partitions_scale_with_row_count(spark, tables, ten_rows_a_task, count):
    integrated_rows = [target_line(customer=f"C{i}") for i in range(count)]
    totals_df = target_rollup(spark, tables(target_integrated=integrated_rows))
    assert_repartitioned_without_grouping(
        get_physical_plan(totals_df), tasks=count // 10
    )
    assert_rows(
        totals_df.filter("depth < 2").select("row_count", "gsv"),
        [(count, 200 * count)] * 2,
    )


@pytest.mark.parametrize("count", [10, 30])
def test_revision_partitions_scale_with_row_count(
    spark, tables, ten_rows_a_task, count
):
    landing_rows = [
        target_line(customer=f"C{i}", snapshot_period=snapshot)
        for i in range(count)
        for snapshot in ("2024P08", "2024P09")
    ]
    revisions_df = snapshot_revisions(spark, tables(target_landing=landing_rows))
    assert_repartitioned_without_grouping(
        get_physical_plan(revisions_df), tasks=count // 5
    )
    assert_rows(
        revisions_df.select("snapshot_period", "changed", "kept"),
        [("2024P09", 0, count)],
    )


def test_repricing_with_small_price_table_shuffles_only_prices(spark, tables, writes):
    integrated_rows = [target_line(), target_line("2024P11"), target_line("2024P12")]
    price_rows = [
        price_row(4),
        price_row(4),
        price_row(5, "2024P11"),
        price_row(8, "2024P11"),
    ]
    repriced_df = rehearse_repricing(
        spark, tables(target_integrated=integrated_rows, product_price=price_rows)
    )
    assert_rows(
        repriced_df.select("period", "volume"),
        [("P10", 50.0), ("P11", 9.0), ("P12", 9.0)],
    )
    assert count_write_shuffles("target_integrated", writes) == {1}


def test_uploads_are_ingested_without_sorting(spark, warehouse_of, writes, tmp_path):
    landing_df = warehouse_of(
        target_landing=[target_line(), target_line(gsv=None)]
    ).read(TARGET_LANDING)
    csv_writer(landing_df).save(str(tmp_path / "uploads"))
    warehouse = Warehouse(spark, tmp_path / "tables")
    ingested_df = ingest_uploads(warehouse, str(tmp_path / "uploads"))
    assert_rows(
        ingested_df.select("gsv", "reject_reason"), [(200, None), (None, "missing_gsv")]
    )
    assert not any("Sort" in plan for plan in writes.values())


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["LF", "CR LF"])
def test_valid_rows_are_rescanned_only_for_final_write(
    spark, tmp_path, monkeypatch, line_end
):
    valid_line = ",".join(map(str, target_line().values()))
    count = 1000
    lines = [HEADER, *[valid_line] * count, valid_line.replace("C1", "")]
    (tmp_path / "uploads").mkdir()
    (tmp_path / "uploads/plan.csv").write_bytes(line_end.join(lines).encode())
    scanned_row_counts = []
    original_write = DataFrameWriter.parquet

    def capture_scanned_row_count(writer, path):
        scanned_row_counts.append(count_scanned_rows(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_scanned_row_count)
    warehouse = Warehouse(spark, tmp_path / "tables")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        ingested_df = ingest_uploads(warehouse, str(tmp_path / "uploads"))
    assert_rows(
        ingested_df.groupBy("reject_reason").count(),
        [(None, count), ("missing_key", 1)],
    )
    assert sum(scanned_row_counts) // count == 2


def get_allocation_plan(spark, tables, pillars: int) -> str:
    """Return the executed plan for `pillars` slices, each with two targets and three recipients."""
    pillar_names = [f"KA_{i}" for i in range(pillars)]
    sales_rows = [
        closing_line("2024P09", 1, pillar=name, customer=key)
        for name in pillar_names
        for key in "ABC"
    ]
    target_rows = [
        target_line(period, pillar=name)
        for name in pillar_names
        for period in ("2024P10", "2024P11")
    ]
    data_dir = tables(target_landing=sales_rows, target_integrated=target_rows)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        allocated_df = allocation.allocate_top_down(spark, data_dir)
        assert len(allocated_df.collect()) == 6 * pillars
    return get_physical_plan(allocated_df)


@pytest.mark.parametrize("tasks_per_core", [1, 3])
def test_allocation_does_not_shuffle_shares_of_small_slices(
    spark, tables, monkeypatch, tasks_per_core
):
    monkeypatch.setattr(allocation, "TASK_SHARES", 6, raising=False)
    num_tasks = tasks_per_core * max(2, spark.sparkContext.defaultParallelism)
    plan = get_allocation_plan(spark, tables, pillars=num_tasks)
    shuffles = re.findall(r"Exchange hashpartitioning\((.*), (\d+)\), ", plan)
    assert [num_partitions for _, num_partitions in shuffles] == [str(num_tasks)] * 2
    assert not any("target_period" in keys for keys, _ in shuffles)


def test_allocation_ranks_shares_of_large_slices_by_range_without_join(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(allocation, "TASK_SHARES", 5, raising=False)
    plan = get_allocation_plan(spark, tables, pillars=1)
    assert re.search(r"Exchange hashpartitioning\(.*_range", plan)
    assert "Join" not in plan
