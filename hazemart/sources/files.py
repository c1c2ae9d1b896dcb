"""File operations that use the Hadoop FileSystem API to support any URI that Spark can read."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


class StoragePath:
    """A path to a file or directory that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self.file_system = self.path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self.file_system.exists(self.path)

    def qualified(self) -> str:
        """Return the fully qualified absolute path, including its scheme."""
        return self.file_system.makeQualified(self.path).toString()

    def is_same(self, other: StoragePath) -> bool:
        """Return whether both paths refer to the same location."""
        return self.qualified() == other.qualified()

    def children(self) -> Iterator[str]:
        """List the entry names in this directory, excluding those that Spark treats as hidden."""
        names = (
            status.getPath().getName()
            for status in self.file_system.listStatus(self.path)
        )
        return (name for name in names if not name.startswith(("_", ".")))

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the matches, most recently modified first."""
        statuses = self.file_system.globStatus(self.path) or ()
        newest_first = sorted(
            statuses, key=lambda status: -status.getModificationTime()
        )
        return [status.getPath().toString() for status in newest_first]

    def files_and_bytes(self) -> tuple[int, int]:
        """Return the recursive file count and the total size in bytes."""
        summary = self.file_system.getContentSummary(self.path)
        return summary.getFileCount(), summary.getLength()

    def data_file_sizes(self) -> list[int]:
        """Return the size of each file in this directory that Spark does not treat as hidden."""
        statuses = self.file_system.globStatus(self.path.suffix("/[!_.]*")) or ()
        return [status.getLen() for status in statuses]

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self.file_system.mkdirs(self.path)

    def move_to(self, target: StoragePath) -> None:
        """Rename this file or directory to ``target``, which must not already exist."""
        if target.exists() or not self.file_system.rename(self.path, target.path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 text file, overwriting any existing file."""
        with closing(self.file_system.create(self.path, True)) as stream:
            stream.write(text.encode())
