"""Read and write small text files on any file system Spark is configured to access."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Location:
    """A path on a Hadoop-compatible file system, accessed with the Spark session's credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path exists and is a file."""
        return self.exists() and self._system.getFileStatus(self._path).isFile()

    def names(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._system.listStatus(self._path)
        ]

    def read_text(self) -> str:
        """Return the file's contents as a string."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> bool:
        """Atomically create this file with ``text``. Return False if it already exists."""
        temp_file = Location(
            self._spark, f"{self.qualified()}.{uuid.uuid4().hex}.draft"
        )
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return temp_file.move_to(self.qualified())

    def move_to(self, path: str) -> bool:
        """Rename this file or directory. Return False if the target already exists."""
        target = Location(self._spark, path)
        return not target.exists() and self._system.rename(self._path, target._path)
