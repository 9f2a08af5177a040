from pathlib import Path

import pytest
from pyspark.sql import functions as F
from planwright.reports.cycle import submission_gate
from planwright.sources.schemas import (
    SLICE_KEY,
    SUBMISSION,
    TARGET_INTEGRATED,
    unpartitioned,
)
from planwright.sources.scratch import materialize, short_lived_scratch
from planwright.sources.stored import Batch
from planwright.sources.warehouse import NUM_BUCKETS, SchemaMismatch, Warehouse
from tests.builders import flag, write_rows
from tests.compare import assert_rows


@pytest.fixture
def warehouse(warehouse_of):
    return warehouse_of(
        submission=[flag("A", 0), flag("B", 0), flag("A", 1, "2024P08")]
    )


def make_submission_df(spark, *rows):
    return SUBMISSION.of_rows(spark, rows)


def test_upsert_rewrites_only_the_affected_snapshot(spark, warehouse):
    table = warehouse.open(SUBMISSION)
    folders_before = set(table.folders)
    table.upsert(
        make_submission_df(spark, ("A", 1, "2024P09"), ("C", 1, "2024P09")), SLICE_KEY
    )

    snapshot_df = warehouse.read_snapshot(SUBMISSION, "2024P09").drop("snapshot_period")
    assert_rows(snapshot_df, [("A", 1), ("B", 0), ("C", 1)])
    (rewritten_folder,) = folders_before - set(table.folders)
    assert "2024P09" in rewritten_folder


def test_failed_write_leaves_table_unchanged(warehouse):
    table = warehouse.open(SUBMISSION)
    with pytest.raises(Exception, match="broken"):
        table.overwrite(
            table.read().withColumn("is_submit", F.raise_error(F.lit("broken")))
        )
    assert warehouse.read(SUBMISSION).count() == 3


def test_batch_append_is_idempotent_per_source(spark, warehouse):
    for batch in (
        Batch("a", 0),
        Batch("a", 1),
        Batch("a", 0),
        Batch("a", 1),
        Batch("b", 0),
    ):
        warehouse.open(SUBMISSION).append(
            make_submission_df(spark, ("C", 1, "2024P09")), batch
        )
    assert warehouse.read(SUBMISSION).count() == 3 + 3


def test_round_trip_handles_special_partition_values_and_paths(spark, tables, tmp_path):
    rows = [
        ("A", 1, label)
        for label in (None, "", "other", "a/b=c", "2024P09\n", "x" * 300)
    ]
    warehouse = Warehouse(spark, tables(), tmp_path / "plans [2024] {final} 100%")
    warehouse.open(SUBMISSION).append(make_submission_df(spark, *rows))
    assert_rows(warehouse.read(SUBMISSION), rows)


def test_append_does_not_rewrite_existing_rows(spark, warehouse_of):
    table = warehouse_of().open(SUBMISSION)
    batch_df = make_submission_df(spark, ("C", 1, "2024P09"))
    for batch_id in range(65):
        folders_before = list(table.folders)
        table.append(batch_df, Batch("feed", batch_id))
        assert table.folders[:-1] == folders_before
    assert (table.read().count(), table.read_batch(Batch("feed", 6)).count()) == (65, 1)


def test_reports_reflect_committed_changes(spark, warehouse):
    warehouse.open(SUBMISSION).overwrite(make_submission_df(spark, ("A", 1, "2024P09")))
    gates_df = submission_gate(spark, warehouse.root.path).filter("scope = 'ALL'")
    assert_rows(gates_df.select("snapshot_period", "flag"), [("2024P09", True)])


def test_missing_columns_and_wrong_types_raise_schema_mismatch(warehouse):
    invalid_schema = unpartitioned("submission", pillar="string", is_submit="string")
    write_rows(Path(warehouse.source.path) / "submission.parquet", invalid_schema, [])
    with pytest.raises(
        SchemaMismatch, match="is_submit is string.*snapshot_period is missing"
    ):
        warehouse.read(SUBMISSION)


def test_table_created_empty_is_bucketed_and_preserves_bucket_count(spark, tmp_path):
    Warehouse(spark, tmp_path).open(SUBMISSION).append(make_submission_df(spark))
    table = Warehouse(spark, tmp_path, buckets=1).open(SUBMISSION)
    table.append(
        make_submission_df(spark, *((f"KA_{n}", 1, "2024P09") for n in range(200)))
    )
    assert len(table.partitions) == NUM_BUCKETS


def test_materialize_writes_to_checkpoint_dir(spark):
    (file_uri,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file_uri


def test_short_lived_scratch_removes_only_its_own_results(spark):
    retained_df = materialize(spark.range(3))
    with short_lived_scratch():
        (file_uri,) = materialize(retained_df.coalesce(1)).inputFiles()
    assert not Path(file_uri.removeprefix("file:")).exists()
    assert retained_df.count() == 3
