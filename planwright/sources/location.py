"""Path utilities for any Hadoop-compatible file system available to the Spark session."""

import re
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def source_file() -> Column:
    """Return the URL-decoded path of each row's source file."""
    return F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )


@dataclass(frozen=True)
class Location:
    """A file or folder, accessed using the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the normalized, fully qualified URL."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def find(self, pattern: str, last: int | None = None) -> list[str]:
        """Return the sorted relative paths matching a glob, optionally only the ``last`` N."""
        glob_location = Location(self.spark, literal_path(self.path)) / pattern
        matches = self._files.globStatus(glob_location._path) or []
        depth = pattern.count("/") + 1
        indexes = range(len(matches))[-last if last else 0 :]
        paths = (matches[index].getPath().toString() for index in indexes)
        return ["/".join(path.split("/")[-depth:]) for path in paths]

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to a new file. Fails if the file already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_as(self, target: "Location") -> None:
        """Rename a staged file or folder to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._files.rename(self._path, target._path):
            raise OSError(f"cannot rename {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete recursively. Use only on uniquely named folders created by this run."""
        self._files.delete(self._path, True)

    def remove_when_session_ends(self) -> None:
        """Like ``remove``, but deferred until exit, when the folder can no longer be read."""
        self._files.deleteOnExit(self._path)
