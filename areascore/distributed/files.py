"""Access to shared storage through the Hadoop FileSystem API, using the Spark session's Hadoop configuration."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class SharedPath:
    """A file or directory accessible to all executors. Intended only for listings and small metadata files."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        filesystem, path = self.resolve()
        return filesystem.exists(path)

    def names(self) -> list[str]:
        """Return sorted entry names, excluding hidden and marker files. Empty if the directory does not exist."""
        if not self.exists():
            return []
        filesystem, path = self.resolve()
        names = (status.getPath().getName() for status in filesystem.listStatus(path))
        return sorted(name for name in names if not name.startswith((".", "_")))

    def make_folder(self) -> None:
        """Create this directory and any missing parents."""
        filesystem, path = self.resolve()
        filesystem.mkdirs(path)

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        filesystem, path = self.resolve()
        stream = filesystem.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small UTF-8 file. Fails if the file already exists."""
        filesystem, path = self.resolve()
        stream = filesystem.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: SharedPath) -> None:
        """Rename this file to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.uri)
        filesystem, path = self.resolve()
        if not filesystem.rename(path, target.resolve()[1]):
            raise OSError(f"Could not rename {self.uri} to {target.uri}")

    def qualified(self) -> str:
        """Return the fully qualified URI, which includes the scheme and is independent of the working directory."""
        filesystem, path = self.resolve()
        return filesystem.makeQualified(path).toString()

    def resolve(self) -> tuple[Any, Any]:
        """Return the underlying Hadoop ``FileSystem`` and ``Path``."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
