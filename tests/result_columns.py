"""Result schemas that downstream consumers rely on, keyed by query function name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

RESULT_COLUMNS = {
    "actions_without_ownership": (
        "uid string, account string, actions bigint, submits bigint, first_at timestamp_ntz, "
        "last_at timestamp_ntz"
    ),
    "active_runs": (
        "pillar string, uid string, status string, status_code string, snapshot_period string, "
        "inserted_at timestamp_ntz"
    ),
    "allocate_top_down": (
        "snapshot_period string, pillar string, target_period string, customer string, "
        "category_code string, base_gsv decimal(28,2), allocated_gsv decimal(32,2)"
    ),
    "approx_active_planners": (
        "activity_date date, actions bigint, planners bigint, accounts bigint"
    ),
    "approx_gsv_quantiles": (
        "pillar string, product_type string, row_count bigint, p05 decimal(18,2), "
        "p50 decimal(18,2), p95 decimal(18,2), p99 decimal(18,2)"
    ),
    "approx_heavy_keys": (
        "dimension string, member string, estimated_rows bigint, total_rows bigint"
    ),
    "audit_sample": (
        "snapshot_period string, pillar string, draw_no int, customer string, "
        "category_code string, target_period string, gsv decimal(25,6), stratum_rows bigint, "
        "stratum_gsv decimal(35,6)"
    ),
    "balance_target_mix": (
        "snapshot_period string, customer string, category_code string, landed_gsv decimal(28,2), "
        "balanced_gsv double"
    ),
    "carry_forward_prices": (
        "customer string, category_code string, fiscal_year int, period string, "
        "price decimal(18,2), source_year int, source_period string"
    ),
    "changes_after_submission": (
        "pillar string, snapshot_period string, submitted_at timestamp_ntz, late_rows bigint, "
        "late_gsv decimal(28,2), last_change_at timestamp_ntz"
    ),
    "customer_ranking": (
        "snapshot_period string, customer string, gsv decimal(35,6), gsv_rank bigint, "
        "gsv_share double, cumulative_share double"
    ),
    "cycle_funnel": (
        "pillar string, snapshot_period string, sa_upload_at timestamp_ntz, "
        "mkt_upload_at timestamp_ntz, generate_at timestamp_ntz, submit_at timestamp_ntz, "
        "stages int, lead_seconds bigint"
    ),
    "distinct_pillars": "pillar string",
    "estimate_missing_prices": (
        "customer string, category_code string, known_price double, estimated_price double"
    ),
    "example_activity_timeline": (
        "pillar string, position bigint, message string, event_time timestamp_ntz, uid string, "
        "status_code string"
    ),
    "example_input_window": "open_period string, working_snapshot string, is_open boolean",
    "example_submission_gate": (
        "snapshot_period string, scope string, submitted bigint, pillars bigint, flag boolean, "
        "is_working boolean"
    ),
    "file_catalog": (
        "pillar string, fiscal_year int, period string, files array<string>, file_count bigint"
    ),
    "file_catalog_nested": (
        "pillar string, "
        "years array<struct<fiscal_year:int,"
        "periods:array<struct<period:string,files:array<string>>>>>"
    ),
    "fiscal_period_labels": (
        "cal_date date, current_period string, working_snapshot string, actions bigint"
    ),
    "full_year_outlook": (
        "pillar string, customer string, target_year int, closed_gsv decimal(28,2), "
        "planned_gsv decimal(28,2), outlook_gsv decimal(28,2), periods int"
    ),
    "generated_file_lineage": (
        "pillar string, file_name string, inserted_at timestamp_ntz, forecast_file string, "
        "forecast_at timestamp_ntz, upload_at timestamp_ntz"
    ),
    "key_spelling_variants": (
        "domain string, spelling string, folded string, row_count bigint, preferred string"
    ),
    "latest_file_per_pillar": (
        "pillar string, fiscal_year int, period string, inserted_at timestamp_ntz, file_name string"
    ),
    "latest_forecast_file": "file_name string, inserted_at timestamp_ntz",
    "latest_submissions": "pillar string, message string, event_time timestamp_ntz, uid string",
    "like_for_like_price_index": "price_period string, pairs bigint, price_index double",
    "manager_portfolio": (
        "manager_uid string, snapshot_period string, accounts bigint, gsv decimal(35,6), "
        "submitted_gsv decimal(35,6)"
    ),
    "manager_tabs": (
        "manager_uid string, mapping_type int, position bigint, account string, tab_name string"
    ),
    "milestone_board": (
        "pillar string, sa_upload_at timestamp_ntz, mkt_upload_at timestamp_ntz, "
        "generate_at timestamp_ntz, submit_at timestamp_ntz"
    ),
    "monthly_phasing": "snapshot_period string, pillar string, month_start date, gsv double",
    "ownership_groups": (
        "account string, group_name string, group_accounts bigint, group_managers bigint"
    ),
    "pending_submissions": (
        "snapshot_period string, pillar string, state string, managers bigint, "
        "last_submitted string"
    ),
    "price_coverage_gaps": (
        "customer string, category_code string, fiscal_year int, period string, problem string, "
        "price_rows bigint, target_rows bigint, gsv decimal(28,2)"
    ),
    "price_elasticity": (
        "category_code string, observations bigint, customers bigint, elasticity double"
    ),
    "price_history": (
        "customer string, category_code string, valid_from string, valid_to string, periods int, "
        "price decimal(18,2), change decimal(18,2)"
    ),
    "price_volume_bridge": (
        "category_code string, target_period string, customers bigint, gsv_change decimal(28,2), "
        "volume_effect double, price_effect double"
    ),
    "product_mix": (
        "snapshot_period string, pillar string, attribute string, member string, "
        "gsv decimal(35,6), pillar_share double, overall_share double"
    ),
    "promotion_row_accounting": (
        "snapshot_period string, pillar string, fate string, row_count bigint, gsv decimal(28,2)"
    ),
    "reconcile_landing_integrated": (
        "snapshot_period string, pillar string, customer string, category_code string, "
        "target_period string, finding string, landed_gsv decimal(28,2), "
        "integrated_gsv decimal(35,6)"
    ),
    "rehearse_archiving": (
        "snapshot_period string, location string, row_count bigint, gsv decimal(28,2)"
    ),
    "rehearse_backfill": (
        "pillar string, customer string, category_code string, bag_size string, species string, "
        "gsv decimal(25,6), product_type string, volume double, fiscal_year int, period string, "
        "target_period string, insert_time timestamp_ntz, snapshot_period string"
    ),
    "rehearse_calibration": (
        "pillar string, customer string, category_code string, target_period string, "
        "planned_gsv decimal(28,2), closed_gsv decimal(28,2), expected_gsv double, low_gsv double, "
        "high_gsv double"
    ),
    "rehearse_case_blind_promotion": (
        "pillar string, customer string, category_code string, bag_size string, species string, "
        "gsv decimal(25,6), product_type string, volume double, fiscal_year int, period string, "
        "target_period string, insert_time timestamp_ntz, snapshot_period string"
    ),
    "rehearse_correction_merge": (
        "snapshot_period string, pillar string, customer string, category_code string, "
        "bag_size string, species string, product_type string, target_period string, "
        "gsv decimal(18,2), volume double, insert_time timestamp_ntz, versions bigint"
    ),
    "rehearse_customer_promotion": (
        "pillar string, customer string, category_code string, bag_size string, species string, "
        "gsv decimal(25,6), product_type string, volume double, fiscal_year int, period string, "
        "target_period string, insert_time timestamp_ntz, snapshot_period string"
    ),
    "rehearse_failure_risk": (
        "pillar string, uid string, inserted_at timestamp_ntz, failed boolean, risk double"
    ),
    "rehearse_forecast": (
        "customer string, category_code string, target_period string, forecast_gsv double, "
        "closed_gsv decimal(28,2)"
    ),
    "rehearse_lateness_risk": "pillar string, snapshot_period string, late boolean, risk double",
    "rehearse_next_cycle": (
        "pillar string, customer string, category_code string, bag_size string, species string, "
        "gsv decimal(25,6), product_type string, volume double, fiscal_year int, period string, "
        "target_period string, insert_time timestamp_ntz, snapshot_period string"
    ),
    "rehearse_pillar_promotion": (
        "pillar string, customer string, category_code string, bag_size string, species string, "
        "gsv decimal(25,6), product_type string, volume double, fiscal_year int, period string, "
        "target_period string, insert_time timestamp_ntz, snapshot_period string"
    ),
    "rehearse_plan_breadth": (
        "snapshot_period string, row_count bigint, customers bigint, product_lines bigint, "
        "customers_to_date bigint, product_lines_to_date bigint"
    ),
    "rehearse_planning_cycle": (
        "pillar string, outcome string, promoted_rows bigint, gsv decimal(35,6), volume double"
    ),
    "rehearse_release": (
        "scope string, snapshot_period string, flag boolean, released_rows bigint, "
        "released_gsv decimal(35,6), withheld_rows bigint"
    ),
    "rehearse_repricing": (
        "pillar string, customer string, category_code string, bag_size string, species string, "
        "gsv decimal(25,6), product_type string, volume double, fiscal_year int, period string, "
        "target_period string, insert_time timestamp_ntz, snapshot_period string"
    ),
    "rehearse_run_expiry": (
        "pillar string, uid string, status string, status_code string, snapshot_period string, "
        "inserted_at timestamp_ntz"
    ),
    "rehearse_run_outcomes": (
        "pillar string, uid string, status string, status_code string, snapshot_period string, "
        "inserted_at timestamp_ntz"
    ),
    "rehearse_run_starts": (
        "pillar string, uid string, status string, status_code string, snapshot_period string, "
        "inserted_at timestamp_ntz"
    ),
    "rehearse_segmentation": (
        "customer string, year_gsv decimal(28,2), segment int, distance double"
    ),
    "rehearse_sheet_export": (
        "pillar string, customer string, category_code string, fiscal_year int, p01 decimal(35,6), "
        "p02 decimal(35,6), p03 decimal(35,6), p04 decimal(35,6), p05 decimal(35,6), "
        "p06 decimal(35,6), p07 decimal(35,6), p08 decimal(35,6), p09 decimal(35,6), "
        "p10 decimal(35,6), p11 decimal(35,6), p12 decimal(35,6), p13 decimal(35,6), "
        "total decimal(35,6)"
    ),
    "rehearse_stale_refresh": (
        "pillar string, customer string, category_code string, bag_size string, species string, "
        "gsv decimal(25,6), product_type string, volume double, fiscal_year int, period string, "
        "target_period string, insert_time timestamp_ntz, snapshot_period string"
    ),
    "rehearse_submission_upsert": "pillar string, is_submit int, snapshot_period string",
    "replay_activity_counts": (
        "hour_start timestamp_ntz, action string, actions bigint, failures bigint"
    ),
    "replay_milestone_board": (
        "pillar string, sa_upload_at timestamp_ntz, mkt_upload_at timestamp_ntz, "
        "generate_at timestamp_ntz, submit_at timestamp_ntz, needs_generate boolean"
    ),
    "replay_missing_files": "pillar string, uid string, ended_at timestamp_ntz",
    "replay_plan_totals": "snapshot_period string, pillar string, lines bigint, gsv decimal(28,2)",
    "replay_promotion": (
        "pillar string, customer string, category_code string, bag_size string, species string, "
        "gsv decimal(25,6), product_type string, volume double, fiscal_year int, period string, "
        "target_period string, insert_time timestamp_ntz, snapshot_period string"
    ),
    "replay_run_tracker": (
        "pillar string, uid string, started_at timestamp_ntz, ended_at timestamp_ntz, "
        "status string, status_code string, seconds bigint"
    ),
    "replay_submission_gate": (
        "snapshot_period string, pillars bigint, submitted bigint, flag boolean"
    ),
    "run_concurrency": "run_date date, runs bigint, peak_open bigint, peak_at timestamp_ntz",
    "run_failure_streaks": (
        "pillar string, uid string, first_failed_at timestamp_ntz, last_failed_at timestamp_ntz, "
        "failures bigint, recovered_at timestamp_ntz"
    ),
    "run_reliability": (
        "pillar string, snapshot_period string, runs bigint, completed bigint, failed bigint, "
        "running bigint, failure_rate double, top_failure_code string"
    ),
    "share_coverage_gaps": (
        "snapshot_period string, share_period string, problem string, share_rows bigint, "
        "target_rows bigint, gsv decimal(28,2)"
    ),
    "snapshot_revisions": (
        "snapshot_period string, pillar string, added bigint, dropped bigint, changed bigint, "
        "kept bigint, old_gsv decimal(28,2), new_gsv decimal(28,2)"
    ),
    "target_accuracy": "pillar string, horizon int, plans bigint, error_rate double, bias double",
    "target_growth": (
        "snapshot_period string, pillar string, category_code string, target_period string, "
        "planned_gsv decimal(35,6), prior_gsv decimal(28,2), growth double"
    ),
    "target_outliers": (
        "snapshot_period string, pillar string, customer string, category_code string, "
        "bag_size string, target_period string, gsv decimal(18,2), median_gsv double, mad double"
    ),
    "target_rollup": (
        "snapshot_period string, target_period string, depth int, pillar string, customer string, "
        "category_code string, row_count bigint, gsv decimal(35,6), volume double, "
        "rows_without_volume bigint"
    ),
    "unmapped_accounts": (
        "account string, finding string, landing_rows bigint, action_rows bigint, run_rows bigint, "
        "submitted_rows bigint"
    ),
    "uploads_outside_window": (
        "pillar string, snapshot_period string, open_period string, row_count bigint, "
        "first_at timestamp_ntz, last_at timestamp_ntz"
    ),
    "user_sessions": (
        "uid string, started_at timestamp_ntz, ended_at timestamp_ntz, actions bigint, "
        "accounts bigint, submitted boolean"
    ),
}


def assert_declared_columns(query: Callable, result: DataFrame) -> None:
    actual_schema = ", ".join(f"{name} {dtype}" for name, dtype in result.dtypes)
    assert actual_schema == RESULT_COLUMNS.get(query.__name__, actual_schema)
