"""Materialize intermediate results in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planwright.session import shared_setting
from planwright.sources.location import Location, literal_path
from planwright.sources.stored import OPEN_FILES, ROW_GROUP_BYTES

BROADCAST_ROWS = 100_000

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def scratch_folder(spark: SparkSession, purpose: str) -> Location:
    """Return a unique scratch location accessible to all executors."""
    return (
        Location(spark, _shared_folder(spark))
        / f"planwright-{purpose}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a new scratch folder on shared storage and read it back.

    The result survives executor loss, has no lineage, and has accurate size statistics, so Spark
    broadcasts it only if it is actually small. ``spark`` is the session used to read it back. The
    folder is deleted when the enclosing ``short_lived_scratch`` exits, or else at session end.
    """
    spark = spark or df.sparkSession
    folder = scratch_folder(spark, "step")
    df.write.parquet(folder.path)
    if cleanup := _cleanup_stack.get():
        cleanup.callback(folder.remove)
    else:
        folder.remove_when_session_ends()
    return spark.read.schema(df.schema).parquet(literal_path(folder.path))


def materialize_by(df: DataFrame, partition_column: str) -> DataFrame:
    """Like ``materialize``, but partition by a low-cardinality column without sorting.

    Filters on ``partition_column`` then benefit from partition pruning.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark, "step")
    writer = df.write.partitionBy(partition_column).option(
        "parquet.block.size", ROW_GROUP_BYTES
    )
    with shared_setting(
        spark, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FILES)
    ):
        writer.parquet(folder.path)
    if cleanup := _cleanup_stack.get():
        cleanup.callback(folder.remove)
    else:
        folder.remove_when_session_ends()
    return spark.read.schema(df.schema).parquet(literal_path(folder.path))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if it has at most ``BROADCAST_ROWS`` rows."""
    df = materialize(df)
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete data materialized in the block on exit, so long-running jobs do not fill the disk."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup))
        yield


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _local_scratch_folder()


@cache
def _local_scratch_folder() -> str:
    """Create a fallback checkpoint directory for local mode without changing session settings."""
    return tempfile.mkdtemp(prefix="planwright-")
