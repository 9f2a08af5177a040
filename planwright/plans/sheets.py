"""Export each pillar's promoted plan as a CSV sheet with one column per period."""

from datetime import datetime

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from planwright import example
from planwright.functions.periods import PERIOD_CODES, validate_label, split_label
from planwright.functions.times import timestamp_literal
from planwright.operators.joins import lookup_join
from planwright.sources import schemas
from planwright.sources.csv_files import csv_reader, csv_writer
from planwright.sources.exports import (
    folder_name,
    repartition_by_folder,
    publish_export,
)
from planwright.sources.location import literal_path, source_file
from planwright.sources.scratch import materialize
from planwright.sources.warehouse import Warehouse

SHEET_KEY = ["pillar", "customer", "category_code", "fiscal_year"]
AMOUNT_COLUMNS = [*(code.lower() for code in PERIOD_CODES), "total"]

# Larger pillars are split into several files per folder, each well below spreadsheet row limits.
ROWS_PER_FILE = 100_000


def pivot_periods(targets: DataFrame) -> DataFrame:
    """Pivot GSV to one column per period, plus a ``total`` that includes malformed periods."""
    by_period = (F.when(F.col("period") == code, F.col("gsv")) for code in PERIOD_CODES)
    sums = (
        F.sum(amount).alias(name)
        for amount, name in zip([*by_period, "gsv"], AMOUNT_COLUMNS)
    )
    return targets.filter(F.isnotnull("pillar")).groupBy(*SHEET_KEY).agg(*sums)


def register_files(
    warehouse: Warehouse, files: DataFrame, snapshot: str, now: datetime | None
) -> None:
    """Insert each new ``pillar`` and ``file_name`` pair into the generated files table."""
    year, period = split_label(snapshot)
    entries = files.select("pillar", "file_name").distinct()
    metadata = {
        "fiscal_year": F.lit(year),
        "period": F.lit(period),
        "inserted_at": timestamp_literal(now or datetime.now()),
    }
    warehouse.open(schemas.GENERATED_FILE).add_missing(
        entries.withColumns(metadata), entries.columns
    )


def export_plan_sheets(
    warehouse: Warehouse, snapshot: str, now: datetime | None = None
) -> DataFrame:
    """Write a snapshot's plan as CSV, one folder per pillar, and register the files.

    An unchanged plan is neither written nor registered again. Returns the rows as written.
    """
    validate_label(snapshot)
    targets = warehouse.read_snapshot(schemas.TARGET_INTEGRATED, snapshot)
    sheets = materialize(pivot_periods(targets))
    export = publish_export(
        warehouse.root / f"plan_sheets/{snapshot}", sheets, _sheet_writer
    )
    reader = csv_reader(warehouse.spark, sheets.schema.toDDL()).option(
        "recursiveFileLookup", True
    )
    written = reader.load(literal_path(export.path))
    register_files(
        warehouse, written.withColumn("file_name", source_file()), snapshot, now
    )
    return written


def _sheet_writer(sheets: DataFrame) -> DataFrameWriter:
    part_counts = sheets.groupBy("pillar").agg(
        F.ceil(F.count("*") / ROWS_PER_FILE).alias("parts")
    )
    with_folder = lookup_join(sheets, part_counts, ["pillar"]).withColumn(
        "folder", folder_name("pillar")
    )
    bucket = F.pmod(F.xxhash64(*SHEET_KEY), F.col("parts"))
    writer = csv_writer(
        repartition_by_folder(with_folder, SHEET_KEY, bucket).drop("parts")
    )
    return writer.partitionBy("folder").option("maxRecordsPerFile", 2 * ROWS_PER_FILE)


def rehearse_sheet_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``export_plan_sheets`` for the example snapshot, writing to a scratch folder."""
    return export_plan_sheets(
        Warehouse.scratch(spark, data_dir), example.SNAPSHOT, example.NOW
    )
