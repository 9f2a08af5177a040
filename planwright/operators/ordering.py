"""Skew-resistant running totals, ranks and as-of joins that avoid sorting a whole key in one task.

A window partitioned by pillar or user would send the hottest key to a single task. Instead, the
sort order is bucketed into ranges, such as hours. One window runs over a key's per-range totals,
and a second runs within each range, starting from the aggregate of the preceding ranges.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planwright.functions.times import time_bucket
from planwright.operators.joins import lookup_join

AggregateFn = Callable[[str], Column]


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    ranges: Column | None,
    totals: Mapping[str, tuple[AggregateFn, str]],
    *,
    descending: bool = False,
    inclusive: bool = True,
    wanted: Column | None = None,
) -> DataFrame:
    """Add running aggregates to ``df``, which must have one row per key and ``order`` value.

    ``ranges`` must be non-decreasing in ``order``. ``totals`` maps each new column to ``F.sum``,
    ``F.min`` or ``F.max`` and the column to aggregate. If ``inclusive`` is false, the current row
    is excluded. All rows are aggregated, but only those matching ``wanted`` are returned.

    Pass ``None`` for ``ranges`` if keys are known to have few rows. Each key then uses a single
    window, so data already partitioned by key is not shuffled.
    """
    direction = F.desc if descending else F.asc
    bucketed_df = df.withColumns(
        {"_range": F.lit(ranges), "_wanted": F.lit(True) if wanted is None else wanted}
        | {name: F.col(source_col) for name, (_, source_col) in totals.items()}
    )
    agg_exprs = {name: agg_fn(name) for name, (agg_fn, _) in totals.items()}

    if ranges is None:
        row_window = Window.partitionBy(*keys).orderBy(direction(order))
    else:
        bucket_window = Window.partitionBy(*keys).orderBy(direction("_range"))
        preceding_window = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
        prefix_totals_df = (
            bucketed_df.groupBy(*keys, "_range")
            .agg(
                F.max("_wanted").alias("_wanted"),
                *(c.alias(n) for n, c in agg_exprs.items()),
            )
            .withColumns(
                {name: expr.over(preceding_window) for name, expr in agg_exprs.items()}
            )
            .filter("_wanted")
            .withColumnRenamed("_wanted", "_carried")
        )
        bucketed_df = bucketed_df.unionByName(
            prefix_totals_df, allowMissingColumns=True
        )
        row_window = Window.partitionBy(*keys, "_range").orderBy(
            F.desc("_carried"), direction(order)
        )

    running_window = row_window.rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1
    )
    return (
        bucketed_df.withColumns(
            {name: expr.over(running_window) for name, expr in agg_exprs.items()}
        )
        .filter("_wanted")
        .drop("_range", "_wanted", "_carried")
    )


def with_position(
    df: DataFrame, keys: Sequence[str], order: str, ranges: Column
) -> DataFrame:
    """Add ``position``: the row's rank within its key, as in SQL ``RANK``, with nulls first."""
    counts_df = df.groupBy(*keys, order).count()
    running_df = with_running_aggregates(
        counts_df, keys, order, ranges, {"before": (F.sum, "count")}, inclusive=False
    )
    position = F.coalesce("before", F.lit(0)) + 1
    return lookup_join(
        df, running_df.select(*keys, order, position.alias("position")), [*keys, order]
    )


def asof_join_backward(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    events_df: DataFrame,
    event_time_col: str,
) -> DataFrame:
    """Match each distinct key and ``time_col`` in ``df`` to the last event at or before that time.

    The result has the keys, ``time_col`` and the event's other columns, which are null if no event
    matches. Timestamp ties go to the greatest event, comparing those columns from left to right
    with nulls lowest. Rows with null keys or timestamps are dropped.
    """
    return _asof_join(df, keys, time_col, events_df, event_time_col, forward=False)


def asof_join_forward(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    events_df: DataFrame,
    event_time_col: str,
) -> DataFrame:
    """Like ``asof_join_backward``, but match the first event at or after; the least wins ties."""
    return _asof_join(df, keys, time_col, events_df, event_time_col, forward=True)


def _asof_join(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    events_df: DataFrame,
    event_time_col: str,
    forward: bool,
) -> DataFrame:
    agg_fn = F.min if forward else F.max
    payload_cols = [
        name for name in events_df.columns if name not in (*keys, event_time_col)
    ]
    left_df = df.select(*keys, time_col, F.lit(True).alias("asked"))
    right_df = events_df.select(
        *keys,
        F.col(event_time_col).alias(time_col),
        F.struct(event_time_col, *payload_cols).alias("event"),
    )
    timeline_df = (
        left_df.unionByName(right_df, allowMissingColumns=True)
        .dropna(subset=[*keys, time_col])
        .groupBy(*keys, time_col)
        .agg(F.max("asked").alias("asked"), agg_fn("event").alias("event"))
    )
    matched_df = with_running_aggregates(
        timeline_df,
        keys,
        time_col,
        time_bucket(F.col(time_col)),
        {"nearest": (agg_fn, "event")},
        descending=forward,
        wanted=F.col("asked"),
    )
    return matched_df.select(*keys, time_col, "nearest.*")
