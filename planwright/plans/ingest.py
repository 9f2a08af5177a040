"""Ingest uploaded target files into the landing table."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from planwright import rules
from planwright.functions.logic import null_as_false
from planwright.functions.periods import is_period_label, fiscal_period_label
from planwright.sources.csv_files import csv_reader
from planwright.sources.location import literal_path, source_file
from planwright.sources.schemas import FILE_REGISTRY, TARGET_LANDING
from planwright.sources.scratch import materialize, materialize_by
from planwright.sources.stored import Batch
from planwright.sources.warehouse import Warehouse
from planwright.streaming.feed import Feed

QUARANTINE = TARGET_LANDING.like(
    "target_quarantine", reject_reason="string", file_name="string", raw_text="string"
)
HEADER = ",".join(TARGET_LANDING.columns)
FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

# monotonically_increasing_id() starts each partition's IDs at a multiple of this value.
RECORDS_PER_TASK = 2**33


def reject_reason() -> Column:
    """Return the reason a parsed line fails validation, or null if it is valid."""
    has_keys = (
        (F.col("pillar") != "")
        & (F.col("customer") != "")
        & (F.col("category_code") != "")
    )
    return (
        F.when(~null_as_false(has_keys), "missing_key")
        .when(
            ~null_as_false(
                is_period_label("snapshot_period") & is_period_label("target_period")
            ),
            "bad_period",
        )
        .when(
            ~null_as_false(F.col("target_period") == fiscal_period_label()),
            "period_mismatch",
        )
        .when(F.isnull("gsv"), "missing_gsv")
    )


def ingest_uploads(
    warehouse: Warehouse,
    upload_dir: str,
    kind: str = rules.SALES_TARGET_FILE,
    files_per_batch: int = 5000,
) -> DataFrame:
    """Incrementally load new CSV files from ``upload_dir``.

    Valid lines are appended to the landing table. Invalid or corrupt lines, and files with a wrong
    header, go to ``target_quarantine``. Loaded files are recorded in the file registry.

    The directory is read as a stream of file paths, and each batch is checkpointed before it is
    written. Each path is processed once, so a corrected file needs a new name. Returns the union
    of the landing and quarantine tables, distinguished by ``reject_reason``.
    """
    spark = warehouse.spark
    landing, quarantine, registry = map(
        warehouse.open, (TARGET_LANDING, QUARANTINE, FILE_REGISTRY)
    )

    def load_batch(new_files: DataFrame, batch: Batch) -> None:
        paths = {row.path for row in new_files.collect()}
        if not paths:
            return
        records = materialize_by(
            _classify_records(_parse_uploads(spark, sorted(paths))), "part"
        )
        headers = materialize(_first_headers(records))
        valid_headers = _collect_valid_headers(records, headers.collect())
        valid_paths = {row.file_name for row in valid_headers}
        null_values = [None] * len(TARGET_LANDING.columns)
        header_errors = [
            (*null_values, "wrong_header", path) for path in sorted(paths - valid_paths)
        ]
        valid_df, invalid_df = _split_records(records, valid_headers)
        rejected_df = _validate_lines(invalid_df, headers).union(
            QUARANTINE.of_rows(spark, header_errors)
        )
        landing.append(valid_df, batch)
        quarantine.append(rejected_df, batch)
        registry_rows = [(path, kind, datetime.now()) for path in sorted(valid_paths)]
        registry.append(FILE_REGISTRY.of_rows(spark, registry_rows), batch)

    feed = Feed(upload_dir, files_per_batch)
    reader = feed.reader(spark, FILE_LISTING_SCHEMA).option(
        "pathGlobFilter", "*.[cC][sS][vV]"
    )
    files = reader.format("binaryFile").load(literal_path(upload_dir))
    feed.run(warehouse, "ingest", files.select("path"), load_batch)

    accepted = landing.read().withColumn("reject_reason", F.lit(None))
    return accepted.union(quarantine.read().select(accepted.columns))


def _parse_uploads(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Parse all records in a single scan of the files. Headers are read as corrupt records."""
    return (
        csv_reader(spark, f"{TARGET_LANDING.ddl}, raw_text string")
        .options(header=False, columnNameOfCorruptRecord="raw_text")
        .load(list(map(literal_path, paths)))
        .withColumns(
            {"file_name": source_file(), "record": F.monotonically_increasing_id()}
        )
    )


def _classify_records(records: DataFrame) -> DataFrame:
    """Add a ``part`` column that partitions the records until each file's header is known.

    ``good`` records are valid, and ``good_if_crlf`` records are valid only if the file uses CRLF
    line endings. ``bad`` records, including headers and blank lines, are never accepted. A trailing
    CR is stripped from ``snapshot_period``, and ``last_field`` keeps the original value.
    """
    last_field = F.col("last_field")
    has_cr = last_field.endswith("\r")
    without_cr = F.when(~has_cr, last_field).when(
        last_field != "\r", F.regexp_replace(last_field, r"\r\z", "")
    )
    is_invalid = F.isnotnull("raw_text") | F.isnotnull(reject_reason())
    partition = F.when(is_invalid, "bad").when(has_cr, "good_if_crlf").otherwise("good")
    return (
        records.withColumn("last_field", F.col("snapshot_period"))
        .withColumn("snapshot_period", without_cr)
        .withColumn("part", partition)
    )


def _first_headers(records: DataFrame) -> DataFrame:
    """Find each file's first record matching the expected header, and whether it ends in CRLF."""
    is_header = F.translate("raw_text", '"\r\n\ufeff', "") == HEADER
    return (
        records.filter((F.col("part") == "bad") & is_header)
        .groupBy("file_name")
        .agg(
            F.min("record").alias("header"),
            F.min_by(F.col("last_field").endswith("\r"), "record").alias("crlf"),
        )
    )


def _collect_valid_headers(records: DataFrame, headers: list[Row]) -> list[Row]:
    """Return the ``headers`` that are the first record of their file."""
    # A header that starts a partition also starts its file, so only the other files need checking.
    files_to_check = [row.file_name for row in headers if row.header % RECORDS_PER_TASK]
    records_to_check = records.filter(F.col("file_name").isin(files_to_check))
    first_record_ids = dict(
        records_to_check.groupBy("file_name").agg(F.min("record")).collect()
    )
    return [
        row
        for row in headers
        if first_record_ids.get(row.file_name, row.header) == row.header
    ]


def _split_records(
    records: DataFrame, valid_headers: list[Row]
) -> tuple[DataFrame, DataFrame]:
    """Split the records of files with ``valid_headers`` into valid and invalid DataFrames."""

    def select_partition(name: str, files: list[str]) -> DataFrame:
        return records.filter((F.col("part") == name) & F.col("file_name").isin(files))

    crlf_files = [row.file_name for row in valid_headers if row.crlf]
    lf_files = [row.file_name for row in valid_headers if not row.crlf]
    valid_df = select_partition("good", crlf_files + lf_files).union(
        select_partition("good_if_crlf", crlf_files)
    )
    return valid_df, select_partition("bad", crlf_files + lf_files).union(
        select_partition("good_if_crlf", lf_files)
    )


def _validate_lines(records: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the non-blank lines after each file's header, with their ``reject_reason``.

    ``headers`` is bounded by the batch size, so it is safe to broadcast.
    """
    snapshot_period = F.when(F.col("crlf"), F.col("snapshot_period")).otherwise(
        F.col("last_field")
    )
    is_blank = F.col("raw_text").rlike(r"^\s*\z")
    reason = F.when(F.isnotnull("raw_text"), "unreadable").otherwise(reject_reason())
    return QUARANTINE.conform(
        records.join(F.broadcast(headers), "file_name")
        .filter((F.col("record") > F.col("header")) & ~null_as_false(is_blank))
        .withColumn("snapshot_period", snapshot_period)
        .withColumn("reject_reason", reason)
    )
