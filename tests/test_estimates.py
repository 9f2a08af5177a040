"""Tests for sketches and sampling against exact counts and expected probabilities."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from planwright.reports import sketches
from planwright.reports.quality import audit_sample, draw_weighted_sample
from planwright.sources.schemas import TARGET_INTEGRATED, TARGET_LANDING
from planwright.sources.warehouse import read_table
from tests.builders import target_line, read_rows
from tests.compare import assert_rows, get_physical_plan, collect_sorted_rows


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_near(estimate, exact):
    assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_cardinality_estimates_are_close_to_exact_counts(spark, data_dir):
    columns = ("snapshot_period", "customer", "category_code", "bag_size", "species")
    rows = [
        tuple(map(row.get, columns)) for row in read_rows(data_dir, "target_landing")
    ]
    rows = [values for values in rows if None not in values[:2]]
    estimates = sketches.rehearse_plan_breadth(spark, data_dir).collect()

    assert {e.snapshot_period: e.row_count for e in estimates} == Counter(
        v[0] for v in rows
    )
    for estimate in estimates:
        snapshot_keys = {
            values[1:] for values in rows if values[0] == estimate.snapshot_period
        }
        cumulative_keys = {
            values[1:] for values in rows if values[0] <= estimate.snapshot_period
        }
        assert_near(estimate.product_lines, len(snapshot_keys))
        assert_near(estimate.customers, len({values[0] for values in snapshot_keys}))
        assert_near(estimate.product_lines_to_date, len(cumulative_keys))
        assert_near(
            estimate.customers_to_date, len({values[0] for values in cumulative_keys})
        )


def test_saturated_sketches_have_bounded_size_and_ignore_duplicates_and_order(spark):
    column_exprs = {name: F.col("id").cast("string") for name in TARGET_LANDING.columns}
    landing_df = spark.range(150_000).withColumns(
        column_exprs | {"snapshot_period": F.lit("2024P09")}
    )
    estimates = []
    for df in (landing_df.coalesce(1), landing_df.union(landing_df).repartition(7)):
        summaries_df = sketches.summarize_cardinality(df)
        assert summaries_df.select(F.length("customers")).first()[0] < 140_000
        estimates.append(
            sketches.estimate_cardinality(summaries_df).drop("row_count").first()
        )
    assert estimates[0] == estimates[1]
    assert_near(estimates[0].product_lines, 150_000)


def test_new_snapshot_is_added_to_the_stored_summaries(spark, warehouse_of):
    warehouse = warehouse_of(
        target_landing=[target_line(customer="OLD", snapshot_period="2024P08")]
    )
    sketches.update_plan_breadth(warehouse)
    new_snapshot_rows = [tuple(target_line().values())]
    warehouse.open(TARGET_LANDING).overwrite(
        TARGET_LANDING.of_rows(spark, new_snapshot_rows)
    )
    cardinality_df = sketches.update_plan_breadth(warehouse, "2024P09")
    assert_rows(
        cardinality_df.select("customers", "customers_to_date"), [(1, 1), (1, 2)]
    )


def test_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    gsv_by_group = defaultdict(list)
    for row in read_rows(data_dir, "target_landing"):
        if row["gsv"] is not None:
            gsv_by_group[row["pillar"], row["product_type"]].append(row["gsv"])
    estimates = sketches.approx_gsv_quantiles(spark, data_dir).collect()

    assert len(estimates) == len(gsv_by_group)
    for estimate in estimates:
        values = sorted(gsv_by_group[estimate.pillar, estimate.product_type])
        tolerance = 0.002 * len(values) + 1
        assert estimate.row_count == len(values)
        assert estimate.p05 <= estimate.p50 <= estimate.p95 <= estimate.p99
        for name, fraction in sketches.QUANTILES.items():
            min_rank = bisect_left(values, estimate[name]) + 1
            max_rank = bisect_right(values, estimate[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= fraction * len(values)
                <= max_rank + tolerance
            )


def test_quantiles_preserve_precision_of_large_decimals(spark, tables):
    amounts = [Decimal(text) for text in ("1234567890123456.78", "9999999999999999.99")]
    data_dir = tables(
        target_landing=[target_line(pillar=str(gsv), gsv=gsv) for gsv in amounts]
    )
    quantiles_df = sketches.approx_gsv_quantiles(spark, data_dir).select(
        *sketches.QUANTILES
    )
    assert sorted(quantiles_df.collect()) == [(gsv,) * 4 for gsv in amounts]


def assert_heavy_hitters(heavy_hitters, exact_counts, total_rows):
    estimates = {
        (row.dimension, row.member): row.estimated_rows for row in heavy_hitters
    }
    assert {row.total_rows for row in heavy_hitters} == {total_rows}
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * total_rows
    } <= set(estimates)
    for key, estimate in estimates.items():
        assert (
            exact_counts[key] >= 0.005 * total_rows >= abs(estimate - exact_counts[key])
        )


def test_heavy_hitters_include_frequent_keys_and_exclude_rare_keys(spark, data_dir):
    rows = read_rows(data_dir, "target_landing")
    members = (
        (name, row[name]) for row in rows for name in sketches.HEAVY_HITTER_DIMENSIONS
    )
    exact_counts = Counter(member for member in members if member[1] is not None)
    assert_heavy_hitters(
        sketches.approx_heavy_keys(spark, data_dir).collect(), exact_counts, len(rows)
    )


def test_heavy_hitters_are_detected_when_cardinality_exceeds_sketch_capacity(
    spark, monkeypatch
):
    monkeypatch.setattr(sketches, "SPLITS_PER_MERGE", 2)
    row_id = F.col("id")
    repeated_member = F.when(row_id < 2000, "heavy").when(row_id < 2999, "light")
    member = repeated_member.otherwise(row_id.cast("string"))
    landing_df = spark.range(200_000).withColumns(
        dict.fromkeys(sketches.HEAVY_HITTER_DIMENSIONS, member)
    )
    exact_counts = Counter(
        {(name, "heavy"): 2000 for name in sketches.HEAVY_HITTER_DIMENSIONS}
    )
    heavy_hitters = sketches.estimate_heavy_hitters(landing_df.repartition(7)).collect()
    assert_heavy_hitters(heavy_hitters, exact_counts, 200_000)


def test_active_planner_estimates_are_close_to_exact_counts(spark, data_dir):
    actions_by_day = defaultdict(list)
    for row in read_rows(data_dir, "action_log"):
        if row["created_at"] and (row["module"] or "").lower() == "pdmr":
            actions_by_day[row["created_at"].date()].append(row)
    estimates = sketches.approx_active_planners(spark, data_dir).collect()

    assert {e.activity_date: e.actions for e in estimates} == {
        d: len(r) for d, r in actions_by_day.items()
    }
    for estimate in estimates:
        window_days = (
            estimate.activity_date - timedelta(days=offset) for offset in range(28)
        )
        window_actions = [
            row for day in window_days for row in actions_by_day.get(day, [])
        ]
        assert_near(
            estimate.planners, len({row["uid"] for row in window_actions} - {None})
        )
        assert_near(
            estimate.accounts, len({row["account"] for row in window_actions} - {None})
        )


def test_sample_draws_input_rows_without_replacement(spark, data_dir):
    columns = (
        "snapshot_period",
        "pillar",
        "customer",
        "category_code",
        "target_period",
        "gsv",
    )
    strata = defaultdict(list)
    draws_by_stratum = defaultdict(list)
    for row in read_rows(data_dir, "target_integrated"):
        values = tuple(map(row.get, columns))
        if None not in values[:2] and (row["gsv"] or 0) > 0:
            strata[values[:2]].append(values)
    for draw in audit_sample(spark, data_dir).collect():
        draws_by_stratum[draw[:2]].append(draw)

    assert draws_by_stratum.keys() == strata.keys()
    for key, draws in draws_by_stratum.items():
        rows = strata[key]
        assert sorted(draw.draw_no for draw in draws) == list(
            range(1, min(5, len(rows)) + 1)
        )
        assert Counter(
            tuple(draw[name] for name in columns) for draw in draws
        ) <= Counter(rows)
        assert {draw[-2:] for draw in draws} == {
            (len(rows), sum(row[-1] for row in rows))
        }


def test_sample_depends_on_the_seed_and_not_on_row_order(spark, small_dir):
    df = read_table(spark, small_dir, TARGET_INTEGRATED)
    sample_df = draw_weighted_sample(df, size=5, seed=1)
    assert collect_sorted_rows(sample_df) == collect_sorted_rows(
        draw_weighted_sample(df.repartition(5), size=5, seed=1)
    )
    assert collect_sorted_rows(sample_df) != collect_sorted_rows(
        draw_weighted_sample(df, size=5, seed=2)
    )
    assert "row_number(), 5, Partial" in get_physical_plan(sample_df)


def test_duplicate_rows_are_sampled_as_separate_units(spark, tables):
    num_strata = 3000
    rows = [
        target_line(pillar=f"KA_{n}", gsv=gsv)
        for n in range(num_strata)
        for gsv in (1, 1, 1, 3)
    ]
    draws_df = audit_sample(spark, tables(target_integrated=rows)).filter("gsv = 3")
    draw_counts = dict(draws_df.groupBy("draw_no").count().collect())
    for draw_no, prob in enumerate([1 / 2, 3 / 10, 3 / 20, 1 / 20], start=1):
        assert abs(draw_counts[draw_no] - num_strata * prob) < 4 * math.sqrt(
            num_strata * prob * (1 - prob)
        )
