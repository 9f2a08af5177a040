"""Schema definitions for the planning tables.

Only two unique keys are guaranteed: ``fiscal_calendar`` has one row per date, and ``submission``
one per pillar and snapshot. All other columns are nullable, and other tables may have duplicates.
"""

import json
from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Table:
    """A table's name, schema and partitioning.

    ``period_column`` partitions rows by period label, or by month if it is a date or timestamp.
    ``bucket_column`` splits each period into hash buckets for large tables.
    """

    name: str
    columns: dict[str, str]
    period_column: str | None = None
    bucket_column: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    def like(self, name: str, **columns: str) -> "Table":
        """Copy this table definition under a new name, adding or overriding ``columns``."""
        return replace(self, name=name, columns=self.columns | columns)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select, order and cast the columns of ``df`` to match this table's schema."""
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self.columns.items()
            )
        )

    def of_rows(self, spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
        """Build a small literal DataFrame, which needs no Python worker and has a known size."""
        records = [dict(zip(self.columns, row)) for row in rows]
        json_col = F.lit(json.dumps(records, default=_to_string))
        parsed = F.from_json(
            json_col, f"array<struct<{self.ddl}>>", {"mode": "FAILFAST"}
        )
        return spark.range(1, numPartitions=1).select(F.inline(parsed))

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame that the optimizer can prune from joins and unions."""
        return self.of_rows(spark, []).limit(0)


def _to_string(value: object) -> str:
    return (
        value.replace(tzinfo=None).isoformat()
        if isinstance(value, datetime)
        else str(value)
    )


def partitioned_by_slice(name: str, **columns: str) -> Table:
    """Define a table that is updated by slice (one pillar in one snapshot)."""
    return Table(name, columns, period_column="snapshot_period", bucket_column="pillar")


def unpartitioned(name: str, **columns: str) -> Table:
    """Define a table that is only appended to or fully overwritten."""
    return Table(name, columns)


TARGET_LANDING = partitioned_by_slice(
    "target_landing",
    pillar="string",
    customer="string",
    category_code="string",
    bag_size="string",
    species="string",
    gsv="decimal(18,2)",
    product_type="string",
    volume="double",
    fiscal_year="int",
    period="string",
    target_period="string",
    insert_time="timestamp_ntz",
    snapshot_period="string",
)

# A decimal scale of 6 avoids rounding when an amount is multiplied by a share.
TARGET_INTEGRATED = TARGET_LANDING.like("target_integrated", gsv="decimal(25,6)")

PRODUCT_PRICE = unpartitioned(
    "product_price",
    customer="string",
    category_code="string",
    fiscal_year="int",
    period="string",
    price="decimal(18,2)",
)

CUSTOMER_SHARE = unpartitioned(
    "customer_share",
    customer="string",
    share_period="string",
    snapshot_period="string",
    share="decimal(5,4)",
)

FISCAL_CALENDAR = unpartitioned(
    "fiscal_calendar", cal_date="date", fiscal_year="int", period_no="int"
)

ACCOUNT_MAPPING = unpartitioned(
    "account_mapping",
    account="string",
    tab_name="string",
    manager_uid="string",
    mapping_type="int",
    sort_index="int",
)

SUBMISSION = partitioned_by_slice(
    "submission", pillar="string", is_submit="int", snapshot_period="string"
)

RUN_LOG = partitioned_by_slice(
    "run_log",
    pillar="string",
    uid="string",
    status="string",
    status_code="string",
    snapshot_period="string",
    inserted_at="timestamp_ntz",
)

ACTION_LOG = unpartitioned(
    "action_log",
    account="string",
    action="string",
    module="string",
    created_at="timestamp_ntz",
    uid="string",
    run_status="string",
    status_code="string",
)

GENERATED_FILE = unpartitioned(
    "generated_file",
    pillar="string",
    fiscal_year="int",
    period="string",
    file_name="string",
    inserted_at="timestamp_ntz",
)

FILE_REGISTRY = unpartitioned(
    "file_registry", file_name="string", kind="string", inserted_at="timestamp_ntz"
)

INPUT_CONTROL = unpartitioned(
    "input_control", open_period="string", inserted_at="timestamp_ntz"
)

INPUT_TABLES = (
    TARGET_LANDING,
    TARGET_INTEGRATED,
    PRODUCT_PRICE,
    CUSTOMER_SHARE,
    FISCAL_CALENDAR,
    ACCOUNT_MAPPING,
    SUBMISSION,
    RUN_LOG,
    ACTION_LOG,
    GENERATED_FILE,
    FILE_REGISTRY,
    INPUT_CONTROL,
)

SLICES = unpartitioned("slices", pillar="string", snapshot_period="string")

SLICE_KEY = ["pillar", "snapshot_period"]
PRICE_SERIES_KEY = ["customer", "category_code"]
PRICE_KEY = [*PRICE_SERIES_KEY, "fiscal_year", "period"]
RUN_OWNER_KEY = ["pillar", "uid"]
