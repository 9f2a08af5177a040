import pytest

from planwright.operators import promotion
from planwright.operators.promotion import promote
from planwright.plans.backfill import PROGRESS, REBUILT, backfill_snapshots
from planwright.plans.reprice import SKIPPED_KEYS, reprice_integrated
from planwright.plans.spellings import unify_key_spellings
from planwright.reports.promotion import (
    derive_volume,
    passthrough_volume,
    promotion_impact,
    split_by_share,
)
from planwright.sources.schemas import (
    CUSTOMER_SHARE,
    PRODUCT_PRICE,
    TARGET_INTEGRATED,
    TARGET_LANDING,
)
from planwright.sources.warehouse import read_table
from tests.builders import at, target_line, price_row, share_row
from tests.compare import assert_rows, get_physical_plan

SPLIT, REST = "VET_EVET", "VET_EVET 100%"


def test_promotion_scans_landing_once_and_pushes_down_filters(spark, small_dir):
    input_tables = (TARGET_LANDING, PRODUCT_PRICE, CUSTOMER_SHARE)
    plan = get_physical_plan(
        promote(*(read_table(spark, small_dir, table) for table in input_tables))
    )
    assert plan.count("FileScan") == 3
    assert f"EqualTo(customer,{SPLIT})" in plan


def test_previews_use_only_required_joins(spark, small_dir):
    previews = (passthrough_volume, derive_volume, split_by_share)
    assert [
        get_physical_plan(preview(spark, small_dir)).count("Join")
        for preview in previews
    ] == [0, 1, 2]


@pytest.fixture
def two_pillars(warehouse_of):
    return warehouse_of(
        target_landing=[
            target_line(pillar="VET", gsv=10),
            target_line(gsv=20),
            target_line(customer=SPLIT, gsv=40),
            target_line(pillar="VET", snapshot_period="2024P08", gsv=80),
        ],
        customer_share=[share_row(0.25)],
        target_integrated=[
            target_line(pillar="VET", gsv=1),
            target_line(gsv=2),
            target_line(customer=REST, gsv=3),
            target_line(pillar="VET", snapshot_period="2024P08", gsv=4),
            target_line(pillar=None, customer=None, gsv=5),
            target_line(pillar="GONE", gsv=6),
        ],
    )


def collect_amounts(df):
    return sorted(row.gsv for row in df.collect())


@pytest.fixture
def misspelled(warehouse_of):
    split_keys = {"pillar": "vet", "customer": "vet_evet"}
    return warehouse_of(
        target_landing=[
            target_line("2024p10", pillar="vet", product_type="FG", category_code="g1"),
            target_line("2024p08", **split_keys),
            target_line(**split_keys),
        ],
        target_integrated=[
            target_line(pillar="Vet", snapshot_period="2024p09"),
            target_line(gsv=1),
        ],
        product_price=[price_row(4), price_row(10, customer="Vet_Evet")],
        customer_share=[share_row(0.25, customer="vet_evet", share_period="p10y24")],
    )


def test_prices_are_pruned_only_within_broadcast_limit(warehouse_of, monkeypatch):
    price_rows = [price_row(4), price_row(5, customer="C2")]
    warehouse = warehouse_of(target_landing=[target_line()], product_price=price_rows)
    input_dfs = warehouse.read(TARGET_LANDING), warehouse.read(PRODUCT_PRICE)
    assert promotion.prune_prices(*input_dfs).count() == 1
    monkeypatch.setattr(promotion, "BROADCAST_ROWS", 0)
    assert promotion.prune_prices(*input_dfs).count() == 2


def append_to_landing(warehouse, *rows):
    values = [tuple(row.values()) for row in rows]
    warehouse.open(TARGET_LANDING).append(
        TARGET_LANDING.of_rows(warehouse.spark, values)
    )


def test_second_backfill_includes_new_landing_rows(warehouse_of):
    warehouse = warehouse_of(target_landing=[target_line()])
    backfill_snapshots(warehouse)
    append_to_landing(warehouse, target_line(gsv=5))
    assert collect_amounts(backfill_snapshots(warehouse)) == [5, 200]


def test_backfill_records_progress_and_skips_completed_snapshots(warehouse_of):
    snapshots = ["2024P07", "2024P08", "2024P08", "2024P10", "2023P9", None]
    warehouse = warehouse_of(
        target_landing=[target_line(snapshot_period=label) for label in snapshots]
    )
    assert (
        backfill_snapshots(warehouse, periods_per_step=2, run_name="first").count() == 4
    )
    expected = [("2024P07", 1), ("2024P08", 2), ("2024P10", 0), ("2023P9", 1)]
    assert_rows(warehouse.read(PROGRESS).drop("run_name"), expected)

    version = warehouse.open(REBUILT).version
    backfill_snapshots(warehouse, run_name="first")
    assert warehouse.open(REBUILT).version == version


def test_repricing_reports_skipped_keys(warehouse_of):
    warehouse = warehouse_of(
        target_integrated=[
            target_line(customer=name) for name in ("C1", "C2", "C3", REST)
        ],
        product_price=[
            *(price_row(amount) for amount in (4, 4, None)),
            *(price_row(amount, customer="C2") for amount in (4, 5)),
            price_row(8, customer=SPLIT),
        ],
    )
    volumes_df = reprice_integrated(warehouse).select("customer", "volume")
    assert_rows(volumes_df, [("C1", 50.0), ("C2", 9.0), ("C3", 9.0), (REST, 25.0)])
    skipped_df = warehouse.read(SKIPPED_KEYS).select("customer", "reason")
    assert_rows(skipped_df, [("C2", "conflicting"), ("C3", "missing")])
