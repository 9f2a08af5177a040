"""User-facing file exports, staged and then published atomically under a deterministic name."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from planwright.functions.digests import fingerprint
from planwright.sources.location import Location, literal_path


def folder_name(column: str) -> Column:
    """Build a path-safe folder name: a sanitized prefix plus a hash to avoid collisions."""
    prefix = F.regexp_replace(F.left(F.col(column), F.lit(40)), "[^A-Za-z0-9_]", "_")
    return F.concat_ws("-", prefix, F.hex(F.xxhash64(column)))


def repartition_by_folder(
    df: DataFrame, order: Sequence[str], split_key: Column | None = None
) -> DataFrame:
    """Repartition by ``folder`` and an optional ``split_key``, sorting each folder by ``order``.

    File creation dominates the cost of writing small files. The partition count is therefore set
    explicitly, as AQE would coalesce by size and leave one task writing thousands of files.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ["folder"] if split_key is None else ["folder", split_key]
    return df.repartition(num_partitions, *keys).sortWithinPartitions("folder", *order)


def publish_export(
    parent: Location,
    df: DataFrame,
    writer_factory: Callable[[DataFrame], DataFrameWriter],
) -> Location:
    """Write ``df`` to a content-addressed folder under ``parent`` and return its location.

    Output is written to a staging folder and renamed once complete. The write is skipped if the
    target exists, since the same rows have already been published.
    """
    content_hash = int(df.agg(fingerprint(df.columns)).first()[0] or 0) % 2**64
    export_dir = parent / f"edition-{content_hash:016x}"
    if not export_dir.exists():
        staging_dir = parent / f"_unfinished-{uuid.uuid4().hex}"
        try:
            writer_factory(df).save(staging_dir.path)
            staging_dir.publish_as(export_dir)
        finally:
            staging_dir.remove_when_session_ends()
    return export_dir


def list_files(export_dir: Location) -> DataFrame:
    """List the ``folder`` and full ``file_name`` of each exported file without opening it."""
    reader = export_dir.spark.read.format("binaryFile").option(
        "recursiveFileLookup", True
    )
    return reader.load(literal_path(export_dir.path)).select(
        F.regexp_extract("path", "/folder=([^/]*)/[^/]*$", 1).alias("folder"),
        F.col("path").alias("file_name"),
    )
