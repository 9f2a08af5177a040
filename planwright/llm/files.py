"""Direct binary file I/O from Spark tasks, on any filesystem that PyArrow supports."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from planwright.sources.location import Location
from planwright.sources.scratch import scratch_folder


def create_output_folder(spark: SparkSession, path: str) -> Location:
    """Create an output folder and return its fully qualified location. Raise if it is not empty."""
    folder = Location(spark, Location(spark, str(path)).qualified())
    if folder.find("*"):
        raise FileExistsError(f"{path} is not empty")
    folder.make_folder()
    return folder


def create_session_temp_folder(spark: SparkSession, purpose: str) -> str:
    """Create a session-scoped folder in shared scratch space and return its fully qualified URL."""
    folder = scratch_folder(spark, purpose)
    folder.make_folder()
    folder.remove_when_session_ends()
    return folder.qualified()


@contextmanager
def published_file(url: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temp file and rename it on success, so readers never see a partial file."""
    filesystem, path = _resolve_filesystem(url)
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_file(url: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(url)
    return filesystem.open_input_file(path)


def _resolve_filesystem(url: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URL for PyArrow. Hadoop omits percent-encoding and uses ``s3a`` for S3."""
    scheme, _, rest = url.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )
