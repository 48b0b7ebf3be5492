"""Small-file I/O and directory listings on any file system that Spark supports."""

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

HIDDEN_PREFIXES = ("_", ".")


class Location:
    """A path on a Hadoop file system. For markers, manifests and reports, never for table data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self.file_system = self.hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def qualified(self) -> str:
        """The fully qualified path, including its scheme."""
        return self.file_system.makeQualified(self.hadoop_path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self.file_system.exists(self.hadoop_path)

    def folders(self) -> list[str]:
        """Return the sorted names of non-hidden subdirectories; empty if the path is missing."""
        return sorted(name for name, status in self._entries() if status.isDirectory())

    def files(self) -> list[str]:
        """Return the sorted names of non-hidden files; empty if the path is missing."""
        return sorted(name for name, status in self._entries() if status.isFile())

    def last_match(self, pattern: str) -> str | None:
        """Return the last entry name matching a glob, or None. Fast even for large directories."""
        matches = self.file_system.globStatus((self / pattern).hadoop_path)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Encode ``text`` as UTF-8 and write it with ``publish_bytes``."""
        self.publish_bytes(text.encode())

    def publish_bytes(self, content: bytes) -> None:
        """Atomically create a small file. Never overwrites an existing one."""
        temp_file = Location(
            self.spark, f"{self.path.rpartition('/')[0]}/_draft_{uuid.uuid4().hex}"
        )
        stream = self.file_system.create(temp_file.hadoop_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self.exists() or not self.file_system.rename(
            temp_file.hadoop_path, self.hadoop_path
        ):
            raise FileExistsError(self.path)

    def _entries(self) -> Iterator[tuple]:
        for status in (
            self.file_system.listStatus(self.hadoop_path) if self.exists() else ()
        ):
            name = status.getPath().getName()
            if not name.startswith(HIDDEN_PREFIXES):
                yield name, status
