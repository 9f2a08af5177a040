"""Versioned Parquet tables with atomic commits.

An in-place Parquet overwrite deletes before it writes and cannot truncate a partition. Instead,
each commit writes to a new folder and then publishes a small manifest listing the table's data
folders and the last batch applied from each source. The highest-numbered manifest is the current
version, so a job that fails before publishing leaves the table unchanged::

    <table>/data/<write id>/in_period=2024P09/in_bucket=0/*.parquet
    <table>/versions/0000000007.json

Each table supports only one writer at a time. This is not enforced here.
"""

import hashlib
import json
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planwright.functions.periods import in_snapshot, is_period_label, is_valid_label
from planwright.operators.joins import replace_matching, anti_join
from planwright.session import shared_setting
from planwright.sources.location import Location, literal_path
from planwright.sources.schemas import SLICES, Table

# Default partition for rows without a valid period, so bad labels cannot add extra partitions.
OTHER_PERIOD = "other"

# A task writes up to OPEN_FILES partitions concurrently and falls back to sorting beyond that.
# Each open file buffers a row group in memory.
OPEN_FILES, ROW_GROUP_BYTES = 40, 8 * 2**20
_MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


class Partition(NamedTuple):
    period: str
    bucket: int


class Batch(NamedTuple):
    """Idempotency key for a write. Batch numbers increase monotonically per source."""

    source: str
    number: int = 0


class StoredTable:
    """A table pinned to the version that this instance opened or last committed."""

    def __init__(self, root: Location, table: Table, buckets: int = 1):
        """Initialize an uncommitted table under ``root``. Use ``find`` to open an existing one."""
        self.table = table
        self.location = root / table.name
        self.buckets = buckets
        self.version = 0
        self.folders: list[str] = []
        self._batches: dict[str, int] = {}

    @classmethod
    def find(cls, root: Location, name: str) -> "StoredTable | None":
        """Open the latest version of a table under ``root``, or return None if there is none."""
        manifest_paths = (root / name).find("versions/*.json", last=1)
        if not manifest_paths:
            return None
        manifest = json.loads((root / name / manifest_paths[0]).read_text())
        stored = cls(
            root, Table(**manifest["table"] | {"name": name}), manifest["buckets"]
        )
        stored._adopt(manifest)
        return stored

    @property
    def partitions(self) -> set[Partition]:
        return set(map(_parse_partition, self.folders))

    def snapshot_partitions(self, *snapshots: str) -> set[Partition]:
        """Return the partitions that may contain rows for the given snapshots."""
        if self.table.period_column != "snapshot_period":
            return self.partitions
        periods = {
            label if is_valid_label(label) else OTHER_PERIOD for label in snapshots
        }
        return {
            partition for partition in self.partitions if partition.period in periods
        }

    def slice_partitions(self, snapshot: str, pillar: str | None) -> set[Partition]:
        """Return candidate partitions for a snapshot and optional pillar without a table scan."""
        partitions = self.snapshot_partitions(snapshot)
        if pillar is None or self.buckets == 1:
            return partitions
        slice_df = SLICES.of_rows(self.location.spark, [(pillar, snapshot)])
        return partitions & self.partitions_of(slice_df)

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Collect the partitions that ``df`` maps to, bounded by periods times buckets."""
        partitions_df = df.select(self._period(), self._bucket()).distinct()
        return {Partition(*row) for row in partitions_df.collect()}

    def periods_of(self, df: DataFrame) -> list[str]:
        """Return the sorted partition periods that ``df`` maps to."""
        return sorted(row[0] for row in df.select(self._period()).distinct().collect())

    def last_batch(self, source: str) -> int:
        """Return the last batch number applied from ``source``, or -1 if there is none."""
        return self._batches.get(source, -1)

    def has_applied(self, batch: Batch | None) -> bool:
        return batch is not None and batch.number <= self.last_batch(batch.source)

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the given partitions (all by default). Later commits do not affect the result."""
        selected = self.partitions if partitions is None else partitions
        return self._read(
            [folder for folder in self.folders if _parse_partition(folder) in selected]
        )

    def read_snapshot(self, snapshot: str, pillar: str | None = None) -> DataFrame:
        """Read a snapshot, optionally filtered to one pillar, with partition pruning."""
        partitions = self.slice_partitions(snapshot, pillar)
        return self.read(partitions).filter(in_snapshot(snapshot, pillar))

    def read_batch(self, batch: Batch) -> DataFrame:
        """Read the folders written by ``batch``. Only valid for append-only tables."""
        return self._read(
            [
                folder
                for folder in self.folders
                if folder.startswith(_batch_folder_prefix(batch))
            ]
        )

    def replace(
        self,
        partitions: Collection[Partition],
        df: DataFrame | None,
        batch: Batch | None = None,
        audit: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Atomically drop ``partitions`` and append ``df``, whose rows may map to any partition.

        ``audit`` receives the written rows before the commit. If it raises, nothing is published.
        """
        if self.has_applied(batch):
            return
        new_folders = [] if df is None else self._write(df, batch)
        if audit:
            audit(self._read(new_folders))
        retained_folders = [
            folder
            for folder in self.folders
            if _parse_partition(folder) not in partitions
        ]
        if batch or retained_folders + new_folders != self.folders or not self.version:
            self._publish(retained_folders + new_folders, batch)

    def overwrite(self, df: DataFrame, batch: Batch | None = None) -> None:
        self.replace(self.partitions, df, batch)

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        self.replace((), df, batch)

    def add_missing(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append the rows of ``df`` whose keys are not already in the table."""
        self.append(anti_join(df, self.read().select(*keys).distinct(), keys))

    def rewrite(
        self,
        affected_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        batch: Batch | None = None,
    ) -> None:
        """Rewrite the partitions that ``affected_df`` maps to by applying ``transform``."""
        if not self.has_applied(batch) and (
            partitions := self.partitions_of(affected_df)
        ):
            self.replace(partitions, transform(self.read(partitions)), batch)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], batch: Batch | None = None
    ) -> None:
        """Upsert ``df`` on ``keys``, which must determine each row's partition."""
        df = self.table.conform(df)
        self.rewrite(
            df, lambda existing_df: replace_matching(existing_df, df, keys, df), batch
        )

    def _period(self) -> Column:
        column = self.table.period_column
        if column is None:
            return F.lit(OTHER_PERIOD)
        if self.table.columns[column] == "string":
            return F.when(is_period_label(column), F.col(column)).otherwise(
                OTHER_PERIOD
            )
        return F.coalesce(
            F.date_format(F.col(column).cast("date"), "yyyy-MM"), F.lit(OTHER_PERIOD)
        )

    def _bucket(self) -> Column:
        column = self.table.bucket_column
        return F.pmod(F.xxhash64(column), F.lit(self.buckets)) if column else F.lit(0)

    def _read(self, folders: list[str]) -> DataFrame:
        spark = self.location.spark
        if not folders:
            return self.table.empty(spark)
        paths = (literal_path((self.location / folder).path) for folder in folders)
        return spark.read.schema(self.table.ddl).parquet(*paths)

    def _write(self, df: DataFrame, batch: Batch | None) -> list[str]:
        folder = _batch_folder_prefix(batch) + uuid.uuid4().hex
        partition_cols = {"in_period": self._period(), "in_bucket": self._bucket()}
        output_df = self.table.conform(df).withColumns(partition_cols)
        if self.buckets > 1:
            # Rebalance so that tasks do not each write a small file to every period and bucket.
            # This coalesces small partitions and splits skewed ones across tasks.
            output_df = output_df.hint("rebalance", *partition_cols)
        writer = output_df.write.partitionBy(*partition_cols).option(
            "parquet.block.size", ROW_GROUP_BYTES
        )
        with shared_setting(
            output_df.sparkSession, _MAX_FILE_WRITERS_CONF, str(OPEN_FILES)
        ):
            writer.parquet((self.location / folder).path)
        return self.location.find(f"{folder}/in_period=*/in_bucket=*")

    def _publish(self, folders: list[str], batch: Batch | None) -> None:
        manifest = {
            "table": asdict(self.table),
            "buckets": self.buckets,
            "version": self.version + 1,
            "folders": folders,
            "batches": self._batches | ({batch.source: batch.number} if batch else {}),
        }
        staging_file = self.location / f"versions/{uuid.uuid4().hex}.draft"
        staging_file.write_text(json.dumps(manifest))
        staging_file.publish_as(
            self.location / f"versions/{manifest['version']:010d}.json"
        )
        self._adopt(manifest)

    def _adopt(self, manifest: dict) -> None:
        self.version, self.folders = manifest["version"], manifest["folders"]
        self._batches = manifest["batches"]


def _batch_folder_prefix(batch: Batch | None) -> str:
    """Return the path prefix of the data folders written by ``batch``."""
    if batch is None:
        return "data/"
    return (
        f"data/{hashlib.sha256(batch.source.encode()).hexdigest()[:16]}-{batch.number}-"
    )


def _parse_partition(folder: str) -> Partition:
    period, bucket = (part.split("=")[1] for part in folder.split("/")[-2:])
    return Partition(period, int(bucket))
