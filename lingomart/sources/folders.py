"""Directory listing and marker file helpers for any Hadoop-compatible file system."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A path accessible from every node. It need not exist yet."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        file_system, path = self._hadoop()
        return file_system.exists(path)

    def require(self) -> None:
        """Raise if the path is missing, so that a typo is not mistaken for empty input."""
        if not self.exists():
            raise FileNotFoundError(f"{self.path} does not exist.")

    def create(self) -> None:
        file_system, path = self._hadoop()
        file_system.mkdirs(path)

    def absolute_path(self) -> str:
        """Return the fully qualified path, including scheme and authority."""
        file_system, path = self._hadoop()
        return file_system.makeQualified(path).toString()

    def uri(self) -> str:
        """Return the fully qualified path as a percent-encoded URI."""
        file_system, path = self._hadoop()
        return file_system.makeQualified(path).toUri().toASCIIString()

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        file_system, path = self._hadoop()
        return file_system.getContentSummary(path).getLength()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries that match a glob."""
        return sorted(status.getPath().getName() for status in self._glob(pattern))

    def first_name(self, pattern: str) -> str | None:
        """Return the first name that matches a glob, or None, without fetching the others."""
        matches = self._glob(pattern)
        return matches[0].getPath().getName() if matches else None

    def partition(self, column: str, value: object) -> Folder:
        return self / f"{column}={value}"

    def partition_values(self, column: str) -> list[str]:
        return [name.removeprefix(f"{column}=") for name in self.names(f"{column}=*")]

    def partition_dates(self, column: str) -> list[date]:
        return [date.fromisoformat(value) for value in self.partition_values(column)]

    def write_note(self, name: str, text: str = "") -> None:
        """Create a marker file. Fails if it exists, so two writers cannot both claim a name."""
        file_system, path = (self / name)._hadoop()
        stream = file_system.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_note(self, name: str, text: str) -> None:
        """Create a marker file atomically, so that folder watchers never see a partial write."""
        self.write_note(f".{name}", text)
        file_system, temp_path = (self / f".{name}")._hadoop()
        if not file_system.rename(temp_path, (self / name)._hadoop()[1]):
            raise OSError(f"Could not create {(self / name).path}.")

    def read_note(self, name: str) -> str:
        file_system, path = (self / name)._hadoop()
        stream = file_system.open(path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def _glob(self, pattern: str):
        file_system, path = (self / pattern)._hadoop()
        return file_system.globStatus(path) or ()

    def _hadoop(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
