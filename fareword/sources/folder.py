"""Directory operations on any file system Spark supports: local disk, HDFS or an object store."""

import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession


class Folder:
    """Hadoop FileSystem wrapper for metadata operations that DataFrame readers and writers lack."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified, escaped URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._location).toUri().toString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory doesn't exist."""
        if not self._files.exists(self._location):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._files.getContentSummary(self._location).getLength()

    def move(self, names: Iterable[str], target: "Folder") -> None:
        """Move the named entries into ``target``, skipping missing ones and never overwriting."""
        for name in sorted(set(names).intersection(self.names())):
            src, dst = (
                folder._location.suffix(f"/{name}") for folder in (self, target)
            )
            if self._files.exists(dst) or not self._files.rename(src, dst):
                raise OSError(f"could not move {self.path}/{name} to {target.path}")

    def read_note(self, name: str) -> str | None:
        """Read a small text file, or return ``None`` if it doesn't exist."""
        file_path = self._location.suffix(f"/{name}")
        if not self._files.exists(file_path):
            return None
        stream = self._files.open(file_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_note(self, name: str, text: str) -> None:
        """Write a small text file."""
        self.write_file(name, text.encode())

    def write_file(self, name: str, content: bytes) -> None:
        """Write a small file atomically by renaming a temporary file."""
        temp_path = self._location.suffix(f"/{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._location.suffix(f"/{name}")):
            raise OSError(f"could not write {self.path}/{name}")

    def create_child(self, name: str) -> "OwnFolder":
        """Create a new subdirectory, along with any missing parent directories."""
        return OwnFolder(self._spark, f"{self.path}/{name}")


class OwnFolder(Folder):
    """A directory created by the current run. A run may only delete directories it created."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self._files.exists(self._location):
            raise FileExistsError(self.path)
        if not self._files.mkdirs(self._location):
            raise OSError(f"could not create {self.path}")

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._files.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the Spark application exits."""
        self._files.deleteOnExit(self._location)
