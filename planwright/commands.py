"""Registry of CLI commands, in the order they appear in the help output."""

from planwright.models import (
    allocation,
    balancing,
    calibration,
    explanation,
    failures,
    forecast,
    lateness,
    segments,
)
from planwright.models import prices as price_models
from planwright.plans import (
    archive,
    backfill,
    corrections,
    ingest,
    promote,
    release,
    reprice,
    sheets,
    spellings,
    submissions,
    sync,
    workbook,
)
from planwright.plans import cycle as cycle_jobs
from planwright.plans import runs as run_jobs
from planwright.reports import (
    accounts,
    activity,
    cycle,
    files,
    plan,
    prices,
    promotion,
    quality,
    revisions,
    runs,
    sketches,
)
from planwright.sources.warehouse import show_table
from planwright.streaming import activity as activity_streams
from planwright.streaming import runs as run_streams
from planwright.streaming import targets as target_streams

JOBS = (
    ingest.ingest_uploads,
    corrections.merge_correction_folder,
    spellings.unify_key_spellings,
    promote.promote_pillar,
    promote.promote_case_blind,
    promote.promote_customers,
    promote.refresh_stale_slices,
    backfill.backfill_snapshots,
    reprice.reprice_integrated,
    cycle_jobs.run_planning_cycle,
    cycle_jobs.open_next_cycle,
    submissions.submit_pillars,
    submissions.upsert_submission,
    release.release_submitted_plan,
    run_jobs.start_run,
    run_jobs.finish_run,
    run_jobs.append_run_starts,
    run_jobs.apply_run_outcomes,
    run_jobs.expire_stuck_runs,
    sheets.export_plan_sheets,
    workbook.generate_workbooks,
    archive.archive_snapshots,
    sync.sync_planning_database,
    show_table,
)

REPORTS = (
    cycle.fiscal_period,
    cycle.fiscal_period_labels,
    cycle.input_window_open,
    cycle.submission_gate,
    cycle.gate_flag,
    cycle.pending_submissions,
    cycle.submission_audit,
    cycle.uploads_outside_window,
    cycle.changes_after_submission,
    accounts.distinct_pillars,
    accounts.manager_tabs,
    accounts.tabs_of_manager,
    accounts.manager_portfolio,
    accounts.unmapped_accounts,
    accounts.actions_without_ownership,
    accounts.ownership_groups,
    activity.milestone_board,
    activity.activity_timeline,
    activity.latest_submissions,
    activity.cycle_funnel,
    activity.user_sessions,
    runs.active_runs,
    runs.run_reliability,
    runs.run_failure_streaks,
    runs.run_concurrency,
    files.file_catalog,
    files.file_catalog_nested,
    files.file_catalog_pages,
    files.latest_file_per_pillar,
    files.latest_forecast_file,
    files.generated_file_lineage,
    promotion.derive_volume,
    promotion.passthrough_volume,
    promotion.split_by_share,
    promotion.promotion_impact,
    promotion.promotion_row_accounting,
    promotion.superseded_targets,
    promotion.reconcile_landing_integrated,
    promotion.price_coverage_gaps,
    promotion.share_coverage_gaps,
    quality.key_spelling_variants,
    quality.target_outliers,
    quality.audit_sample,
    plan.target_rollup,
    plan.product_mix,
    plan.target_growth,
    plan.customer_ranking,
    plan.monthly_phasing,
    revisions.full_year_outlook,
    revisions.snapshot_revisions,
    revisions.target_accuracy,
    prices.carry_forward_prices,
    prices.price_history,
    prices.price_volume_bridge,
    sketches.update_plan_breadth,
    sketches.approx_gsv_quantiles,
    sketches.approx_heavy_keys,
    sketches.approx_active_planners,
)

STREAMS = (
    target_streams.stream_promotion,
    target_streams.stream_plan_totals,
    activity_streams.stream_milestone_board,
    activity_streams.stream_submission_gate,
    activity_streams.stream_activity_counts,
    run_streams.stream_run_tracker,
    run_streams.stream_missing_files,
)

MODELS = (
    forecast.forecast_gsv,
    calibration.calibrate_targets,
    allocation.allocate_top_down,
    balancing.balance_target_mix,
    explanation.explain_plan_changes,
    price_models.like_for_like_price_index,
    price_models.price_elasticity,
    price_models.estimate_missing_prices,
    segments.customer_segments,
    failures.run_failure_risk,
    lateness.late_submission_risk,
)

COMMANDS = JOBS + REPORTS + STREAMS + MODELS
