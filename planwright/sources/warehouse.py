"""Locate, read and open the planning tables.

A data directory holds each table either as read-only Parquet (``<name>.parquet``) or as a stored
table (``<name>/``). The stored table takes precedence if both exist.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from planwright.functions.periods import in_snapshot
from planwright.session import run_concurrently
from planwright.sources.location import Location, literal_path
from planwright.sources.schemas import Table
from planwright.sources.scratch import scratch_folder
from planwright.sources.stored import StoredTable

NUM_BUCKETS = 16


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read the current version of a table from ``data_dir`` using its declared schema."""
    root = Location(spark, str(data_dir))
    stored = StoredTable.find(root, table.name)
    return (
        stored.read()
        if stored
        else _read_parquet(_parquet_location(root, table), table)
    )


def read_validated_parquet(location: Location, table: Table) -> DataFrame:
    """Read plain Parquet after validating it against the declared schema.

    Without validation, a missing column would read as nulls and a job could wipe out valid data.
    """
    actual_types = location.spark.read.parquet(literal_path(location.path)).dtypes
    _validate_columns(table, {name.lower(): dtype for name, dtype in actual_types})
    return _read_parquet(location, table)


class Warehouse:
    """Read and write access to a job's tables.

    Writes go to ``store_dir``, which defaults to ``data_dir``. A table is copied there from
    ``data_dir`` when it is first opened for writing. Each period of a new table is hashed by
    pillar into ``buckets`` buckets, so updating one pillar rewrites only one bucket.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        store_dir: str | None = None,
        buckets: int = NUM_BUCKETS,
    ):
        if buckets < 1:
            raise ValueError("a table needs at least one bucket")
        self.spark, self.buckets = spark, buckets
        self.source = Location(spark, str(data_dir))
        self.root = Location(spark, str(store_dir or data_dir))

    @classmethod
    def scratch(
        cls, spark: SparkSession, data_dir: str, buckets: int = 1
    ) -> "Warehouse":
        """Create a dry-run warehouse that writes to temporary copies, deleted at session end."""
        scratch_dir = scratch_folder(spark, "rehearsal")
        scratch_dir.make_folder()
        scratch_dir.remove_when_session_ends()
        return cls(spark, data_dir, scratch_dir.path, buckets)

    def read(self, table: Table) -> DataFrame:
        """Read the current version of a table, validated against its declared schema."""
        stored = self._find(table, self.root, self.source)
        return (
            stored.read()
            if stored
            else read_validated_parquet(_parquet_location(self.source, table), table)
        )

    def read_snapshot(
        self, table: Table, snapshot: str, pillar: str | None = None
    ) -> DataFrame:
        """Like ``read``, but filtered to one snapshot and optionally one pillar."""
        if stored := self._find(table, self.root, self.source):
            return stored.read_snapshot(snapshot, pillar)
        return self.read(table).filter(in_snapshot(snapshot, pillar))

    def open(self, table: Table, copy: bool = True) -> StoredTable:
        """Open a table for writing. If ``copy`` is false, a new table starts empty."""
        if stored := self._find(table, self.root):
            return stored
        stored = StoredTable(
            self.root, table, self.buckets if table.bucket_column else 1
        )
        if copy and (
            _parquet_location(self.source, table).exists()
            or self._find(table, self.source)
        ):
            stored.append(self.read(table))
        return stored

    def open_during(
        self, table: Table, prepare: Callable[[], DataFrame]
    ) -> tuple[StoredTable, DataFrame]:
        """Open a table and run ``prepare`` concurrently, since opening may require a copy."""
        stored, df = run_concurrently(self.spark, lambda: self.open(table), prepare)
        return stored, df

    def _find(self, table: Table, *roots: Location) -> StoredTable | None:
        for root in roots:
            if stored := StoredTable.find(root, table.name):
                _validate_columns(table, stored.table.columns)
                return stored
        return None


def show_table(warehouse: Warehouse, table: str) -> DataFrame:
    """Read any stored table by name, such as a job's auxiliary report table."""
    stored = StoredTable.find(warehouse.root, table)
    if stored is None:
        raise FileNotFoundError(f"{warehouse.root.path} holds no stored table {table}")
    return stored.read()


def _parquet_location(root: Location, table: Table) -> Location:
    return root / f"{table.name}.parquet"


def _read_parquet(location: Location, table: Table) -> DataFrame:
    return location.spark.read.schema(table.ddl).parquet(literal_path(location.path))


def _validate_columns(table: Table, actual_types: dict[str, str]) -> None:
    mismatches = [
        f"{name} is {actual_types.get(name, 'missing')}, not {expected_type}"
        for name, expected_type in table.columns.items()
        if actual_types.get(name) != expected_type
    ]
    if mismatches:
        raise SchemaMismatch(f"{table.name}: {'; '.join(mismatches)}")
