"""Test exact models against brute force and approximate models on held-out accuracy."""

import itertools
import math
import statistics
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest

from planwright.example import BACKTEST_SNAPSHOT, BACKTEST_START
from planwright.functions.periods import is_valid_label, shift_period
from planwright.models import (
    allocation,
    balancing,
    calibration,
    explanation,
    failures,
    forecast,
    prices,
    segments,
)
from planwright.reports.files import latest_forecast_file
from planwright.sources.schemas import TARGET_INTEGRATED, TARGET_LANDING
from planwright.sources.warehouse import Warehouse, read_table
from planwright.statements import load_statement
from tests.builders import closing_line, target_line, price_row, read_rows, run
from tests.compare import assert_rows, collect_sorted_rows, run_sql


def compute_auc(rows, label):
    """Return the ROC AUC: the fraction of positive/negative pairs ranked correctly by risk."""
    positive_scores = [row.risk for row in rows if row[label]]
    negative_scores = [row.risk for row in rows if not row[label]]
    return (np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1) / 2


@pytest.fixture(
    params=[100, 2, 0.5], ids=["small slices", "mixed slices", "large slices"]
)
def any_slice_size(request, monkeypatch):
    monkeypatch.setattr(allocation, "TASK_SHARES", request.param)


def test_allocation_handles_nulls_duplicates_and_ties(spark, tables, any_slice_size):
    actuals = [
        closing_line("2024P08", 1, customer=name)
        for name in ("b", "a", "B", "", "", None)
    ]
    actuals += [closing_line("2024P09", None), closing_line("2024P09", 4, pillar=None)]
    actuals += [
        closing_line("2024P09", 1, pillar="", customer=name) for name in ("y", "x")
    ]
    targets = [
        target_line(gsv="0.04"),
        target_line(gsv="0.04"),
        target_line("2024P11", gsv="0.01"),
        target_line(gsv=None),
    ]
    targets += [
        target_line(pillar=None),
        target_line(None),
        target_line(pillar="", gsv="0.03"),
        target_line(pillar="NEW", gsv=1),
    ]
    data_dir = tables(target_landing=actuals, target_integrated=targets)
    result_df = allocation.allocate_top_down(spark, data_dir)
    expected_cents = {
        ("KA_1", "2024P10"): {"": 3, "B": 2, "a": 2, "b": 1},
        ("KA_1", "2024P11"): {"": 1, "B": 0, "a": 0, "b": 0},
        ("", "2024P10"): {"x": 2, "y": 1},
        ("NEW", "2024P10"): {None: 100},
    }
    assert_rows(
        result_df.select("pillar", "target_period", "customer", "allocated_gsv"),
        [
            (*key, name, Decimal(n) / 100)
            for key in expected_cents
            for name, n in expected_cents[key].items()
        ],
    )


def test_allocation_without_targets_is_empty(spark, tables):
    assert_rows(
        allocation.allocate_top_down(spark, tables(target_landing=[target_line()])), []
    )


def test_allocation_uses_largest_remainder_rounding_at_any_scale(
    spark, tables, any_slice_size
):
    max_gsv = Decimal("9999999999999999.99")
    large_target = Decimal("9999999999999999999.99")
    base_gsv = {
        "A": {"C1": 1, "C2": 1, "C3": 4, "C4": -1},
        "B": {"C1": max_gsv, "C2": max_gsv},
    }
    actuals = [
        closing_line("2024P09", gsv, pillar=pillar, customer=customer)
        for pillar, gsv_by_customer in base_gsv.items()
        for customer, gsv in gsv_by_customer.items()
    ]
    targets = [
        target_line(pillar=name, gsv=gsv)
        for name, gsv in zip("ABCD", ("0.095", large_target, 7, "0.004"))
    ]
    data_dir = tables(
        target_landing=[*actuals, closing_line("2024P10", 5, pillar="C")],
        target_integrated=targets,
    )
    result_df = allocation.allocate_top_down(spark, data_dir).select(
        "pillar", "customer", "allocated_gsv"
    )
    expected = [
        ("A", "C1", "0.02"),
        ("A", "C2", "0.02"),
        ("A", "C3", "0.06"),
        ("C", None, "7"),
    ]
    expected += [
        ("B", "C1", "5000000000000000000.00"),
        ("B", "C2", "4999999999999999999.99"),
    ]
    assert_rows(result_df, [(*key, Decimal(gsv)) for *key, gsv in expected])


def test_balancing_matches_iterative_proportional_fitting(spark, awkward_dir):
    _, landing_totals = run_sql(
        awkward_dir,
        """SELECT snapshot_period, customer, category_code, sum(gsv) AS total FROM target_landing
        WHERE target_period > snapshot_period AND (customer || category_code) IS NOT NULL
        GROUP BY ALL HAVING total > 0""",
    )
    _, integrated_totals = run_sql(
        awkward_dir,
        """SELECT snapshot_period, category_code, sum(gsv) AS total FROM target_integrated
        GROUP BY ALL HAVING total > 0""",
    )
    gsv_by_cell = {cell[:3]: float(cell[3]) for cell in landing_totals}

    def compute_marginals(axis):
        sums = defaultdict(float)
        for cell, value in gsv_by_cell.items():
            sums[cell[0], cell[axis]] += value
        return sums

    targets = {
        2: compute_marginals(2) | {row[:2]: float(row[2]) for row in integrated_totals},
        1: compute_marginals(1),
    }
    for _, axis in itertools.product(range(20), targets):
        factors = {
            key: targets[axis][key] / total
            for key, total in compute_marginals(axis).items()
        }
        gsv_by_cell = {
            cell: value * factors[cell[0], cell[axis]]
            for cell, value in gsv_by_cell.items()
        }
    input_dfs = (
        read_table(spark, awkward_dir, t) for t in (TARGET_LANDING, TARGET_INTEGRATED)
    )
    balanced_df = balancing.balance_mix(*input_dfs)
    assert_rows(
        balanced_df, [(*cell, gsv_by_cell[cell[:3]]) for cell in landing_totals]
    )


@pytest.mark.parametrize("dataset", ["small_dir", "awkward_dir"])
def test_price_index_matches_a_dense_least_squares_fit(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    _, price_rows = run_sql(data_dir, load_statement("operators", "period_prices"))
    observations = [
        (row[:2], row[2], math.log(row[3]))
        for row in price_rows
        if is_valid_label(row[2])
    ]
    pairs, periods = (sorted({row[axis] for row in observations}) for axis in (0, 1))
    design_matrix = [
        [effect in row[:2] for effect in periods[1:] + pairs] for row in observations
    ]
    effects = np.linalg.lstsq(
        np.array(design_matrix, float), [row[2] for row in observations]
    )[0]

    counts = Counter(row[1] for row in observations)
    expected = [
        (p, counts[p], 100 * math.exp(e)) for p, e in zip(periods, [0, *effects])
    ]
    assert_rows(prices.like_for_like_price_index(spark, data_dir), expected)


def test_price_index_chains_linked_periods_and_is_null_for_unlinked_periods(
    spark, tables
):
    prices_by_customer = {
        "A": {1: 10, 2: 11},
        "B": {2: 500, 4: 1000},
        "C": {3: 7, 5: 9},
    }
    price_rows = [
        price_row(amount, f"2024P0{number}", customer=name)
        for name, series in prices_by_customer.items()
        for number, amount in series.items()
    ]
    index_df = prices.like_for_like_price_index(
        spark, tables(product_price=price_rows)
    ).drop("pairs")
    assert_rows(
        index_df,
        zip((f"2024P0{n}" for n in range(1, 6)), [100.0, 110.0, None, 220.0, None]),
    )


def test_price_index_spans_any_number_of_periods(spark, tables):
    labels = [shift_period("1700P01", step) for step in range(3901)]
    price_rows = [
        price_row(100 + step + offset, labels[step + offset], customer=f"C{step}")
        for step, offset in itertools.product(range(3900), (0, 1))
    ]
    index_df = prices.like_for_like_price_index(
        spark, tables(product_price=price_rows)
    ).drop("pairs")
    assert_rows(index_df, [(label, 100.0 + step) for step, label in enumerate(labels)])


def test_price_estimates_are_close_to_known_prices(spark, medium_dir):
    estimates_df = prices.estimate_missing_prices(spark, medium_dir)
    _, medians = run_sql(
        medium_dir,
        """SELECT customer, category_code, median(CAST(price AS DOUBLE)) FILTER (price > 0)
        FROM (SELECT DISTINCT customer, category_code FROM target_landing)
        LEFT JOIN product_price USING (customer, category_code)
        WHERE (customer || category_code) IS NOT NULL GROUP BY ALL""",
    )
    assert_rows(estimates_df.drop("estimated_price"), medians)
    rows = estimates_df.collect()
    assert all(0 < row.estimated_price < math.inf for row in rows)
    errors = [
        abs(row.estimated_price / row.known_price - 1)
        for row in rows
        if row.known_price
    ]
    assert len(errors) >= 200 and statistics.median(errors) <= 0.2


def test_price_estimate_excludes_prices_of_the_same_pair(spark, tables):
    pairs = [
        {"customer": f"C{c}", "category_code": f"G{g}"}
        for c in (1, 2, 3)
        for g in (1, 2)
    ]
    other_prices = [price_row(10 + 7 * i, **pair) for i, pair in enumerate(pairs[1:])]

    def estimate_price(price_rows):
        data_dir = tables(target_landing=[target_line()], product_price=price_rows)
        return prices.estimate_missing_prices(spark, data_dir).first().estimated_price

    assert estimate_price(other_prices) == estimate_price(
        [*other_prices, price_row(999)]
    )
    assert estimate_price([price_row(999)]) is None


def test_forecast_outperforms_naive_baseline_and_is_registered(spark, medium_dir):
    warehouse = Warehouse.scratch(spark, medium_dir)
    rows = forecast.forecast_gsv(warehouse, BACKTEST_SNAPSHOT).collect()
    _, actuals = run_sql(
        medium_dir,
        """SELECT customer, category_code, sum(gsv) FROM target_landing
        WHERE snapshot_period = '2024P06' AND target_period = '2024P06'
            AND (customer || category_code || gsv) IS NOT NULL GROUP BY ALL""",
    )
    last_gsv = {row[:2]: row[2] for row in actuals}
    assert sorted(row[:3] for row in rows) == sorted(
        (*pair, shift_period(BACKTEST_SNAPSHOT, horizon))
        for pair in last_gsv
        for horizon in (1, 2, 3)
    )
    assert all(0 <= row.forecast_gsv < math.inf for row in rows)

    eval_rows = [row for row in rows if row.closed_gsv is not None]
    error = sum(abs(row.forecast_gsv - float(row.closed_gsv)) for row in eval_rows)
    assert error < 0.8 * float(
        sum(abs(last_gsv[row[:2]] - row.closed_gsv) for row in eval_rows)
    )
    forecast_path = latest_forecast_file(spark, warehouse.root.path).first().file_name
    assert spark.read.parquet(forecast_path).count() == len(rows)


def test_forecast_is_robust_to_an_outlier_and_ignores_future_data(warehouse_of):
    history = [
        closing_line(shift_period("2024P06", -lag), 10_000 if lag == 0 else 100)
        for lag in range(6)
    ]
    refund = closing_line("2024P06", -5, customer="C2")
    future_rows = [
        closing_line("2024P07", 5),
        target_line("2024P08", snapshot_period="2024P06", gsv=7),
    ]

    def run_forecast(*rows):
        warehouse = warehouse_of(target_landing=rows)
        return collect_sorted_rows(
            forecast.forecast_gsv(warehouse, "2024P06").drop("closed_gsv")
        )

    baseline = run_forecast(*history, refund)
    assert baseline == run_forecast(*history, refund, *future_rows)
    assert all(
        100 <= row[3] < 120 if row[0] == "C1" else row[3] == 0 for row in baseline
    )


def test_forecast_uses_more_than_one_year_of_history(warehouse_of):
    history = [
        closing_line(shift_period("2024P06", -lag), 10_000 if lag < 13 else 13_000)
        for lag in range(20)
    ]
    history += [closing_line(shift_period("2024P06", -lag), 3_000) for lag in range(3)]
    result_df = forecast.forecast_gsv(warehouse_of(target_landing=history), "2024P06")
    assert result_df.first().forecast_gsv == round(math.sqrt(10_000 * 13_000), 2)


def test_calibration_outperforms_plan_and_meets_interval_coverage(spark, medium_dir):
    warehouse = Warehouse.scratch(spark, medium_dir)
    calibrated_df = calibration.calibrate_targets(warehouse, BACKTEST_SNAPSHOT)
    rows = calibrated_df.collect()
    assert all(
        0 < row.low_gsv <= row.expected_gsv <= row.high_gsv < math.inf for row in rows
    )

    eval_pairs = [
        (row, float(row.closed_gsv)) for row in rows if row.closed_gsv is not None
    ]
    model_error, planning_error = (
        statistics.median(
            abs(float(row[column]) - actual) for row, actual in eval_pairs
        )
        for column in ("expected_gsv", "planned_gsv")
    )
    assert len(eval_pairs) >= 500 and model_error < planning_error
    assert (
        0.7
        <= statistics.mean(
            r.low_gsv <= actual <= r.high_gsv for r, actual in eval_pairs
        )
        <= 0.9
    )

    rescored_df = calibration.calibrate_targets(
        warehouse, BACKTEST_SNAPSHOT, train=False
    )
    assert collect_sorted_rows(rescored_df) == collect_sorted_rows(calibrated_df)


def test_forecast_reports_actuals_for_edge_case_data(spark, awkward_dir):
    _, actuals = run_sql(
        awkward_dir,
        """SELECT customer, category_code, target_period, sum(gsv) FROM target_landing
        WHERE snapshot_period = target_period AND (customer || category_code || gsv) IS NOT NULL
        GROUP BY ALL""",
    )
    actuals_by_key = {row[:3]: row[3] for row in actuals}
    pairs = [key[:2] for key in actuals_by_key if key[2] == "2023P12"]
    keys = [
        (*pair, period)
        for pair in pairs
        for period in ("2023P13", "2024P01", "2024P02")
    ]

    result_df = forecast.forecast_gsv(Warehouse.scratch(spark, awkward_dir), "2023P12")
    assert_rows(
        result_df.drop("forecast_gsv"),
        [(*key, actuals_by_key.get(key)) for key in keys],
    )
    assert all(0 <= row.forecast_gsv < math.inf for row in result_df.collect())


def test_calibration_covers_every_positive_plan_in_edge_case_data(spark, awkward_dir):
    _, plans = run_sql(
        awkward_dir,
        f"""SELECT pillar, customer, category_code, target_period,
            sum(gsv) FILTER (snapshot_period = '2024P01') AS planned,
            sum(gsv) FILTER (snapshot_period = target_period)
        FROM ({load_statement("operators", "well_dated")})
        WHERE target_period > '2024P01' AND (pillar || customer || category_code) IS NOT NULL
        GROUP BY ALL HAVING planned > 0""",
    )
    result_df = calibration.calibrate_targets(
        Warehouse.scratch(spark, awkward_dir), "2024P01"
    )
    assert_rows(result_df.drop("expected_gsv", "low_gsv", "high_gsv"), plans)
    assert all(
        0 < r.low_gsv <= r.expected_gsv <= r.high_gsv < math.inf
        for r in result_df.collect()
    )


def test_calibration_has_no_leakage_from_later_snapshots(spark, small_dir, tables):
    landing_rows = read_rows(small_dir, "target_landing")
    history = [
        row
        for row in landing_rows
        if (row["snapshot_period"] or "") <= BACKTEST_SNAPSHOT
    ]
    full_result, truncated_result = (
        collect_sorted_rows(
            calibration.rehearse_calibration(spark, data_dir).drop("closed_gsv")
        )
        for data_dir in (small_dir, tables(target_landing=history))
    )
    assert full_result == truncated_result


def test_calibration_without_history_falls_back_to_plan(warehouse_of):
    calibrated_df = calibration.calibrate_targets(
        warehouse_of(target_landing=[target_line()]), "2024P09"
    )
    assert_rows(
        calibrated_df.select("low_gsv", "expected_gsv", "high_gsv"),
        [(200.0, 200.0, 200.0)],
    )


def test_segments_are_compact_and_centroids_are_stored(spark, medium_dir):
    periods = [shift_period("2023P09", step) for step in range(13)]
    gsv_by_customer = defaultdict(lambda: np.zeros(13))
    for row in read_rows(medium_dir, "target_landing"):
        period = row["target_period"]
        if (
            period in periods
            and period == row["snapshot_period"]
            and row["customer"] is not None
        ):
            gsv_by_customer[row["customer"]][periods.index(period)] += float(
                row["gsv"] or 0
            )
    profiles = {
        name: gsv / gsv.sum() for name, gsv in gsv_by_customer.items() if gsv.min() > 0
    }

    warehouse = Warehouse.scratch(spark, medium_dir)
    rows = segments.customer_segments(warehouse, periods[-1]).collect()
    centroids = {
        row.segment: row.mean_profile
        for row in warehouse.read(segments.PROFILES).collect()
    }
    assert sorted(row.customer for row in rows) == sorted(profiles) and set(
        centroids
    ) <= {0, 1, 2, 3}
    for segment, centroid in centroids.items():
        members = [profiles[row.customer] for row in rows if row.segment == segment]
        assert np.allclose(centroid, np.mean(members, axis=0))

    min_distances = [
        min(
            math.dist(profiles[r.customer], centroid) for centroid in centroids.values()
        )
        for r in rows
    ]
    assert np.isclose([row.distance for row in rows], min_distances).mean() >= 0.98
    total_sum_of_squares = np.var(list(profiles.values()), axis=0).sum() * len(profiles)
    assert sum(row.distance**2 for row in rows) <= 0.85 * total_sum_of_squares


@pytest.mark.parametrize("customers", [0, 1])
def test_fewer_customers_than_segments(warehouse_of, customers):
    history = [closing_line(shift_period("2024P08", -lag), 10) for lag in range(13)]
    result_df = segments.customer_segments(
        warehouse_of(target_landing=history * customers), "2024P08"
    )
    assert_rows(result_df, [("C1", 130, 0, 0.0)] * customers)


def test_failure_risk_ranks_failures_higher(spark, medium_dir):
    warehouse = Warehouse.scratch(spark, medium_dir)
    scored_df = failures.run_failure_risk(warehouse, BACKTEST_START)
    _, attempts = run_sql(medium_dir, load_statement("operators", "attempts"))
    assert_rows(
        scored_df.drop("risk"), [row for row in attempts if row[2] >= BACKTEST_START]
    )

    rows = scored_df.collect()
    assert all(0 < row.risk < 1 for row in rows) and compute_auc(rows, "failed") >= 0.7
    assert_rows(
        failures.run_failure_risk(warehouse, BACKTEST_START, train=False),
        collect_sorted_rows(scored_df),
    )


def test_failure_risk_has_no_leakage_from_current_or_later_outcomes(
    spark, small_dir, tables
):
    cutoff = datetime(2024, 8, 1)
    log_rows = read_rows(small_dir, "run_log")
    history = [
        row for row in log_rows if row["inserted_at"] and row["inserted_at"] < cutoff
    ]

    def score_runs(status):
        concurrent_runs = [run(status, cutoff), run(status, cutoff, pillar="KA_2")]
        log = [*history, *concurrent_runs, run(status, cutoff + timedelta(seconds=1))]
        scored_df = failures.rehearse_failure_risk(spark, tables(run_log=log)).drop(
            "failed"
        )
        return scored_df.filter(f"inserted_at <= TIMESTAMP_NTZ '{cutoff}'")

    assert_rows(score_runs("failed"), collect_sorted_rows(score_runs("completed")))


def test_failure_risk_without_history_defaults_to_one_half(warehouse_of):
    scored_df = failures.run_failure_risk(
        warehouse_of(run_log=[run("failed")]), BACKTEST_START
    )
    assert_rows(scored_df.select("risk"), [(0.5,)])


def test_explanation_can_segment_by_four_attributes(spark, tables):
    columns = ("pillar", "category_code", "species", "bag_size")
    rows = []
    for combination in itertools.product(
        "AB", ["G1", "G2"], ["cat", "dog"], ["1kg", "2kg"]
    ):
        attributes = dict(zip(columns, combination))
        is_changed = combination == ("A", "G1", "cat", "1kg")
        rows.append(target_line(snapshot_period="2024P08", gsv=100, **attributes))
        rows.append(target_line(gsv=900 if is_changed else 100, **attributes))
    top_segment = explanation.example_plan_changes(
        spark, tables(target_landing=rows)
    ).first()
    assert (top_segment.fixed, top_segment.lines, top_segment.growth) == (
        ", ".join(columns),
        1,
        8.0,
    )


def test_explanation_detects_injected_changes_despite_overall_drift(spark, tables):
    rows, categories = [], ["G1", "G2", "G3", None]
    for pillar, category, species in itertools.product(
        "ABCD", categories, ["cat", "dog"]
    ):
        attributes = {"pillar": pillar, "category_code": category, "species": species}
        new_gsv = (
            400
            if (pillar, species) == ("A", "dog")
            else 60 if category is None else 110
        )
        rows += [
            target_line(snapshot_period="2024P08", gsv=100, **attributes),
            target_line(gsv=new_gsv, **attributes),
        ]
    rows.append(target_line("2024P09", snapshot_period="2024P08", gsv=10**6))

    data_dir = tables(target_landing=rows)
    result_df = explanation.explain_plan_changes(spark, data_dir, "2024P08", "2024P09")
    assert_rows(
        result_df.select(
            "step", "fixed", "pillar", "category_code", "species", "lines", "change"
        ),
        [
            (1, "pillar, species", "A", None, "dog", 4, 1200),
            (2, "category_code", None, None, None, 7, -280),
            (3, "all other lines", None, None, None, 21, 210),
        ],
    )


def test_explanation_selects_the_best_segment_at_each_step(spark, awkward_dir, tables):
    data_dir = tables(target_landing=read_rows(awkward_dir, "target_landing")[:500])
    landing_df = read_table(spark, data_dir, TARGET_LANDING)
    remaining = explanation.changed_lines(landing_df, "2024P08", "2024P09").collect()

    def compute_gain(rows):
        """Return the reduction in squared error from fitting one rate of change to these rows."""
        weight = sum(abs(row.old_gsv) + abs(row.new_gsv) for row in rows)
        return (
            float(sum(row.new_gsv - row.old_gsv for row in rows) ** 2 / weight)
            if weight
            else 0
        )

    def split_rows(columns, reference_row):
        matched = [
            row
            for row in remaining
            if all(row[name] == reference_row[name] for name in columns)
        ]
        return matched, list(set(remaining) - set(matched))

    *top_segments, remainder_row = explanation.example_plan_changes(
        spark, data_dir
    ).collect()
    grouping_sets = [
        c
        for n in range(1, 6)
        for c in itertools.combinations(explanation.ATTRIBUTES, n)
    ]
    assert len(top_segments) == 5
    for segment in top_segments:
        candidates = {
            (columns, *(row[name] for name in columns)): row
            for columns in grouping_sets
            for row in remaining
        }
        best_gain = max(
            sum(map(compute_gain, split_rows(key[0], row)))
            for key, row in candidates.items()
        )
        matched, remaining = split_rows(segment.fixed.split(", "), segment)
        assert compute_gain(matched) + compute_gain(remaining) == pytest.approx(
            best_gain
        )
        assert segment.change == sum(row.new_gsv - row.old_gsv for row in matched)
    assert (remainder_row.lines, remainder_row.old_gsv) == (
        len(remaining),
        sum(row.old_gsv for row in remaining),
    )
