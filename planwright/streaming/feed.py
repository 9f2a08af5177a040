"""Streaming file sources and micro-batch writes to stored tables.

Rows may arrive weeks late and must not be dropped, so these streams have no watermark. Each table
records the last batch it committed, which makes writes idempotent: a batch replayed after a
restart is applied only to the tables that have not committed it yet.
"""

import hashlib
import math
import threading
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from planwright.session import session_settings
from planwright.sources.location import Location, literal_path
from planwright.sources.schemas import Table
from planwright.sources.scratch import short_lived_scratch
from planwright.sources.stored import Batch
from planwright.sources.warehouse import Warehouse

ApplyBatch = Callable[[DataFrame, Batch], None]

# By default, the file source ignores files more than a week older than the newest it has seen.
UNLIMITED_FILE_AGE = "36500d"

# Split each replayed batch into at least this many files so that it is read in parallel.
REPLAY_FILES_PER_BATCH = 4

_STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Serialize query startup, since each query copies the session settings when it starts.
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Feed:
    """A streaming file source. Each table's Parquet files land in ``<inbox>/<table name>/``.

    ``every`` is a trigger interval such as ``"1 minute"``. If set, the job runs until stopped;
    otherwise it processes the available files and returns. ``state_partitions`` is fixed on the
    job's first run and defaults to the session's shuffle partition count.
    """

    inbox: str
    files_per_batch: int = 1000
    every: str | None = None
    state_partitions: int | None = None

    @classmethod
    def replay(
        cls, warehouse: Warehouse, *tables: Table, num_batches: int = 3
    ) -> "Feed":
        """Create a feed that replays existing tables unchanged, roughly preserving row order."""
        inbox = warehouse.root / "replay"
        for table in tables:
            if not (inbox / table.name).exists():
                df = warehouse.read(table)
                staging_dir = inbox / f"_unfinished-{uuid.uuid4().hex}"
                rows_per_file = math.ceil(
                    df.count() / (num_batches * REPLAY_FILES_PER_BATCH)
                )
                df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                    staging_dir.path
                )
                staging_dir.publish_as(inbox / table.name)
        max_files = max(len(inbox.find(f"{table.name}/*.parquet")) for table in tables)
        return cls(inbox.path, math.ceil(max_files / num_batches))

    def reader(self, spark: SparkSession, schema: str) -> DataStreamReader:
        limits = {
            "maxFilesPerTrigger": self.files_per_batch,
            "maxFileAge": UNLIMITED_FILE_AGE,
        }
        return spark.readStream.schema(schema).options(**limits)

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        """Read a table's incoming files as a stream using its declared schema."""
        folder = Location(spark, self.inbox) / table.name
        df = self.reader(spark, table.ddl).parquet(literal_path(folder.path))
        return df.filter(_reject_glob_paths())

    def run(
        self,
        warehouse: Warehouse,
        job: str,
        stream_df: DataFrame,
        process_batch: ApplyBatch,
    ) -> None:
        """Pass new and updated rows to ``process_batch``, resuming from the job's checkpoint."""
        url = Location(warehouse.spark, self.inbox).qualified()
        source = f"{job}-{hashlib.sha256(url.encode()).hexdigest()[:12]}"

        def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived_scratch():
                process_batch(batch_df, Batch(source, batch_id))

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .option(
                "checkpointLocation", (warehouse.root / f"checkpoints/{source}").path
            )
            .trigger(**trigger)
            .foreachBatch(apply_batch)
        )
        with _START_LOCK, session_settings(
            warehouse.spark, self._state_settings(warehouse.spark)
        ):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _state_settings(self, spark: SparkSession) -> dict[str, str]:
        """Use RocksDB unless a provider is set, as state without a watermark outgrows the heap."""
        settings = {
            _STATE_STORE_CONF: spark.conf.get(_STATE_STORE_CONF, None)
            or _ROCKSDB_PROVIDER
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        return settings


def _reject_glob_paths() -> Column:
    """Fail on paths with glob characters, which make the file source read the whole batch twice."""
    path = F.col("_metadata.file_path")
    is_valid = (F.col("_metadata.row_index") > 0) | ~path.rlike(
        r"\*|%(3F|5[BCD]|7[BD])"
    )
    message = F.concat(
        F.lit("a streamed file's path may hold none of []{}*?\\: "), path
    )
    return F.assert_true(is_valid, message).isNull()
