"""Release submitted plans to downstream consumers once an entire scope has submitted."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planwright import example, rules
from planwright.arguments import require
from planwright.functions.amounts import sum_or_zero
from planwright.operators.calendar import labels_on
from planwright.operators.joins import lookup_join, semi_join, replace_matching
from planwright.operators.submissions import gate_answer, in_scope
from planwright.sources.schemas import (
    FISCAL_CALENDAR,
    SLICE_KEY,
    SUBMISSION,
    TARGET_INTEGRATED,
)
from planwright.sources.warehouse import Warehouse

RELEASED = TARGET_INTEGRATED.like("target_released")


def release_submitted_plan(
    warehouse: Warehouse, scope: str, as_of: date | None = None
) -> DataFrame:
    """Release a scope's plans for the working snapshot on ``as_of`` if its submission gate passes.

    The submitted pillars' rows atomically replace their previous release in ``target_released``.
    Nothing changes if the gate fails. Any scope other than ``OMNI_ALL`` covers all pillars, and
    ``as_of`` defaults to today. Returns one row with the gate flag and released and withheld totals.
    """
    require(scope=scope)
    gate_scope = rules.get_gate_scope(scope)
    labels = labels_on(warehouse.read(FISCAL_CALENDAR), as_of).first()
    snapshot = labels.working_snapshot if labels else None
    submissions = warehouse.read_snapshot(SUBMISSION, snapshot).filter(
        in_scope(gate_scope)
    )
    gate_passed = gate_answer(submissions, gate_scope).first().flag

    plans = warehouse.read_snapshot(TARGET_INTEGRATED, snapshot).filter(
        in_scope(gate_scope)
    )
    slices = (
        submissions.filter((F.col("is_submit") == 1) & F.lit(bool(gate_passed)))
        .select(*SLICE_KEY)
        .distinct()
    )
    updates = semi_join(plans, slices, SLICE_KEY)
    warehouse.open(RELEASED).rewrite(
        slices, lambda existing: replace_matching(existing, slices, SLICE_KEY, updates)
    )

    is_released = F.isnotnull("released")
    return lookup_join(
        plans, slices.withColumn("released", F.lit(True)), SLICE_KEY
    ).agg(
        F.lit(scope).alias("scope"),
        F.lit(snapshot).cast("string").alias("snapshot_period"),
        F.lit(gate_passed).cast("boolean").alias("flag"),
        F.count_if(is_released).alias("released_rows"),
        sum_or_zero(F.when(is_released, F.col("gsv"))).alias("released_gsv"),
        F.count_if(~is_released).alias("withheld_rows"),
    )


def rehearse_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run ``release_submitted_plan`` per scope, narrowest first, as of the last cycle's end."""
    warehouse = Warehouse.scratch(spark, data_dir)
    scopes = reversed(rules.GATE_SCOPES)
    summaries = [
        release_submitted_plan(warehouse, scope.name, example.LAST_CYCLE_END)
        for scope in scopes
    ]
    return reduce(DataFrame.union, summaries)
