"""Find the few segments that explain most of a plan's change between two snapshots.

A segment filters on any subset of five attributes, such as one pillar's cat food. Its score is the
reduction in squared error from fitting one rate of change to the segment and another to all other
lines. This favours the broadest segment that changed uniformly: including lines that follow the
rest of the plan lowers the score, as does excluding lines that follow the segment. A uniform
change across the whole plan selects no segment. The search is greedy: select the best segment,
exclude its lines, and repeat on the remainder.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from planwright import example
from planwright.functions.amounts import safe_divide, sum_or_zero
from planwright.functions.periods import is_period_label, validate_label, shift_period
from planwright.operators.joins import lookup_join
from planwright.sources import schemas
from planwright.sources.scratch import materialize
from planwright.sources.warehouse import read_table

ATTRIBUTES = ["pillar", "customer", "category_code", "species", "bag_size"]


def changed_lines(
    landing_df: DataFrame, old_snapshot: str, new_snapshot: str
) -> DataFrame:
    """Sum each snapshot's GSV per attribute combination, for periods after both snapshots."""
    snapshot = F.col("snapshot_period")
    is_future = is_period_label("target_period") & (
        F.col("target_period") > max(old_snapshot, new_snapshot)
    )
    return (
        landing_df.filter(snapshot.isin(old_snapshot, new_snapshot) & is_future)
        .groupBy(*ATTRIBUTES)
        .agg(
            sum_or_zero(F.when(snapshot == old_snapshot, F.col("gsv"))).alias(
                "old_gsv"
            ),
            sum_or_zero(F.when(snapshot == new_snapshot, F.col("gsv"))).alias(
                "new_gsv"
            ),
        )
    )


def _segment_totals(lines_df: DataFrame) -> DataFrame:
    """Sum ``change`` and ``size`` per segment. ``free`` is a bitmask of unconstrained attributes.

    Whole cents sum exactly as doubles, so segments covering the same lines tie exactly.
    """
    old_cents, new_cents = (F.col(name) * 100 for name in ("old_gsv", "new_gsv"))
    amounts = {
        "change": new_cents - old_cents,
        "size": F.abs(old_cents) + F.abs(new_cents),
    }
    amounts_df = lines_df.withColumns(
        {name: cents.cast("double") for name, cents in amounts.items()}
    )
    sum_exprs = (F.sum(name).alias(name) for name in amounts)
    return materialize(
        amounts_df.cube(*ATTRIBUTES).agg(F.grouping_id().alias("free"), *sum_exprs)
    )


def _subtract_lines(totals_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Subtract the lines in ``excluded_df`` from the segment totals."""
    deductions_df = _segment_totals(excluded_df).withColumnsRenamed(
        {"change": "less_change", "size": "less_size"}
    )
    remaining = {
        name: F.col(name) - F.zeroifnull(f"less_{name}") for name in ("change", "size")
    }
    return lookup_join(totals_df, deductions_df, [*ATTRIBUTES, "free"]).withColumns(
        remaining
    )


def _best_segment(totals_df: DataFrame) -> dict[str, str | None] | None:
    """Return the top segment's attributes (simplest wins ties), or None if no score is positive."""
    grand_total = totals_df.filter(F.col("free") == 2 ** len(ATTRIBUTES) - 1).first()
    if grand_total is None or not grand_total.size:
        return None

    change, size = F.col("change"), F.col("size")
    rate_diff = safe_divide(change, size) - safe_divide(
        grand_total.change - change, grand_total.size - size
    )
    score = F.round(
        rate_diff
        * rate_diff
        * (size / grand_total.size)
        * (1 - size / grand_total.size),
        12,
    )
    best_row = (
        totals_df.withColumn("score", score)
        .orderBy(F.desc("score"), F.bit_count("free").desc(), "free", *ATTRIBUTES)
        .first()
    )
    return _fixed_values(best_row) if (best_row.score or 0) > 0 else None


def _fixed_values(segment: Row) -> dict[str, str | None]:
    grouping_bits = format(segment.free, f"0{len(ATTRIBUTES)}b")
    return {
        name: segment[name]
        for name, bit in zip(ATTRIBUTES, grouping_bits)
        if bit == "0"
    }


def _in_segment(segment: dict[str, str | None]) -> Column:
    conditions = (F.col(name).eqNullSafe(value) for name, value in segment.items())
    return reduce(operator.and_, conditions, F.lit(True))


def explain_changes(lines_df: DataFrame, segments: int) -> DataFrame:
    """One row per chosen segment, by ``step``, and a last one for all other lines.

    ``fixed`` names the attributes that define a segment, which tells a null value from "any".
    A line counts in the first segment that holds it, so the changes add up to the plan's.
    """
    totals_df = _segment_totals(lines_df)
    selected = []
    while len(selected) < segments:
        covered_df = lines_df.filter(
            reduce(operator.or_, map(_in_segment, selected), F.lit(False))
        )
        if not (
            segment := _best_segment(
                _subtract_lines(totals_df, covered_df) if selected else totals_df
            )
        ):
            break
        selected.append(segment)

    def label_segment(step: int, segment: dict[str, str | None]) -> Column:
        values = (
            F.lit(segment.get(name)).cast("string").alias(name) for name in ATTRIBUTES
        )
        fixed_attributes = F.lit(", ".join(segment) or "all other lines")
        label = F.struct(
            F.lit(step).alias("step"), fixed_attributes.alias("fixed"), *values
        )
        return F.when(_in_segment(segment), label)

    labels = (
        label_segment(step, segment)
        for step, segment in enumerate([*selected, {}], start=1)
    )
    old_gsv, new_gsv = (
        F.sum(name).cast("decimal(28,2)") for name in ("old_gsv", "new_gsv")
    )
    measures = {
        "lines": F.count("*"),
        "old_gsv": old_gsv,
        "new_gsv": new_gsv,
        "change": (new_gsv - old_gsv).cast("decimal(28,2)"),
        "growth": safe_divide(new_gsv - old_gsv, F.abs(old_gsv)),
    }
    return (
        lines_df.groupBy(F.coalesce(*labels).alias("segment"))
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .select("segment.*", *measures)
    )


def explain_plan_changes(
    spark: SparkSession,
    data_dir: str,
    old_snapshot: str,
    new_snapshot: str,
    segments: int = 5,
) -> DataFrame:
    """Find the segments that best explain how the landed plan changed between two snapshots."""
    validate_label(old_snapshot)
    validate_label(new_snapshot)
    landing_df = read_table(spark, data_dir, schemas.TARGET_LANDING)
    lines_df = materialize(changed_lines(landing_df, old_snapshot, new_snapshot))
    return explain_changes(lines_df, segments).orderBy("step")


def example_plan_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain the plan changes between the worked example's snapshot and the previous one."""
    return explain_plan_changes(
        spark, data_dir, shift_period(example.SNAPSHOT, -1), example.SNAPSHOT
    )
