"""Test operators that distribute skewed keys across tasks against brute-force results."""

import random
import statistics
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from planwright.functions.periods import shift_period
from planwright.functions.times import (
    hour_start,
    timestamp_literal,
    seconds_between,
    time_bucket,
)
from planwright.operators.components import connected_components
from planwright.operators.joins import lookup_join
from planwright.operators.medians import with_median
from planwright.operators.ordering import (
    asof_join_forward,
    asof_join_backward,
    with_running_aggregates,
)
from planwright.session import session_settings
from planwright.sources.schemas import FISCAL_CALENDAR, unpartitioned
from tests.builders import at
from tests.compare import assert_rows, get_physical_plan


def frame(spark, rows, **columns):
    return unpartitioned("test", **columns).of_rows(spark, rows)


def test_shift_period_crosses_year_boundaries_and_rejects_invalid_labels():
    assert [shift_period("2024P13", 1), shift_period("2024P01", -14)] == [
        "2025P01",
        "2022P13",
    ]
    for label in ("2024P14", "2024P9", "2024P09\n", None):
        with pytest.raises(ValueError):
            shift_period(label, 1)


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    before_gap = timestamp_literal(datetime(2024, 3, 10, 1, 30))
    in_gap = timestamp_literal(datetime(2024, 3, 10, 2, 30))
    result_df = spark.range(1).select(
        seconds_between(before_gap, in_gap),
        hour_start(in_gap),
        time_bucket(in_gap) - time_bucket(before_gap),
    )
    assert_rows(result_df, [(3600, datetime(2024, 3, 10, 2), 1)])


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("inclusive", [False, True])
def test_running_total_accumulates_across_buckets(spark, descending, inclusive):
    rng = random.Random(3)
    key_positions = [(key, n) for key in ("a", None) for n in rng.sample(range(99), 40)]
    rows = [(*key_position, rng.randint(-5, 9)) for key_position in key_positions]

    def is_in_window(n, position):
        return inclusive if n == position else (n > position) == descending

    def brute_force_total(key, position):
        window_values = [
            value
            for row_key, n, value in rows
            if row_key == key and is_in_window(n, position)
        ]
        return sum(window_values) if window_values else None

    totals_df = with_running_aggregates(
        frame(spark, rows, key="string", n="int", value="int"),
        ["key"],
        "n",
        F.floor(F.col("n") / 7),
        {"total": (F.sum, "value")},
        descending=descending,
        inclusive=inclusive,
        wanted=F.col("value") > 0,
    )
    assert_rows(
        totals_df, [(*row, brute_force_total(*row[:2])) for row in rows if row[2] > 0]
    )


def test_asof_joins_match_brute_force(spark):
    rng = random.Random(4)

    def sample_key_and_time():
        return rng.choice(["a", "a", "b", None]), at(rng.randrange(30) * 1500)

    probes = [sample_key_and_time() for _ in range(60)] + [
        ("a", None),
        ("lonely", at(0)),
    ]
    events = [(*sample_key_and_time(), rng.choice("xyz")) for _ in range(25)] + [
        ("a", None, "x")
    ]
    probes_df = frame(spark, probes, key="string", asked_at="timestamp_ntz")
    events_df = frame(
        spark, events, key="string", made_at="timestamp_ntz", detail="string"
    )

    def brute_force_join(agg_fn, predicate):
        return [
            (key, time, *agg_fn(matches, default=(None, None)))
            for key, time in set(probes)
            if key and time
            for matches in [
                [
                    e[1:]
                    for e in events
                    if e[0] == key and e[1] and predicate(e[1], time)
                ]
            ]
        ]

    join_args = (probes_df, ["key"], "asked_at", events_df, "made_at")
    assert_rows(asof_join_backward(*join_args), brute_force_join(max, datetime.__le__))
    assert_rows(asof_join_forward(*join_args), brute_force_join(min, datetime.__ge__))


def test_running_total_distributes_hot_key_across_partitions(spark):
    skewed_df = spark.range(200_000).select(
        F.lit("hot").alias("key"),
        (timestamp_literal(at(0)) + F.col("id") * F.lit(timedelta(seconds=5))).alias(
            "time"
        ),
        F.lit(1).alias("one"),
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        totals_df = with_running_aggregates(
            skewed_df,
            ["key"],
            "time",
            time_bucket(F.col("time")),
            {"n": (F.sum, "one")},
        )
        partition_stats = (
            totals_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.max("n"))
            .collect()
        )
    assert max(row[1] for row in partition_stats) < 200_000 / 4
    assert max(row[2] for row in partition_stats) == 200_000


def test_lookup_join_on_aggregate_allows_aqe_skew_join(spark):
    skewed_df = spark.range(90_000, numPartitions=12).withColumn(
        "key", F.least("id", F.lit(30_000))
    )
    skew_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, skew_settings):
        joined_df = lookup_join(
            skewed_df, skewed_df.groupBy("key").count(), ["key"]
        ).agg(F.sum("id"), F.max("count"))
        assert joined_df.collect()[0][1] == 60_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_medians_are_exact(spark):
    rng = random.Random(5)
    cents = [-(10**17), -250, -1, 0, 0, 1, 100, 100, 101, 99_999, 10**18 - 1]
    groups = {
        key: [Decimal(rng.choice(cents)) / 100 for _ in range(size)]
        for key, size in [*((str(size), size) for size in range(1, 12)), (None, 200)]
    }
    rows = [(key, amount) for key, amounts in groups.items() for amount in amounts]
    result_df = with_median(
        frame(spark, rows, key="string", gsv="decimal(18,2)"), ["key"], "gsv", "m"
    )
    expected = [
        (*row, len(groups[row[0]]), statistics.median(groups[row[0]])) for row in rows
    ]
    assert_rows(result_df, expected)


def test_medians_are_exact_above_window_row_limit(spark, monkeypatch):
    monkeypatch.setattr("planwright.operators.medians.WINDOW_ROWS", 0)
    test_medians_are_exact(spark)


def test_connected_components_of_chain_star_and_ring_graphs(spark):
    nodes = [f"n{i:04d}" for i in range(400)]
    random.Random(6).shuffle(nodes)
    chain = nodes[:200]
    star = nodes[200:390]
    ring = nodes[390:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        *zip(ring * 2, ring[1:] + ring),
    ]
    nodes_by_root = defaultdict(set)
    for node, root in connected_components(
        frame(spark, edges, a="string", b="string")
    ).collect():
        nodes_by_root[root] |= {node, root}
    assert nodes_by_root == {
        min(component): set(component) for component in (chain, star, ring)
    }
