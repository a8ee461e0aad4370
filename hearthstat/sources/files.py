"""Small-file I/O on any file system accessible to the Spark session."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the session's Hadoop configuration. ``name`` arguments are relative paths."""

    def __init__(self, spark: SparkSession, location: str):
        self._gateway = spark.sparkContext._gateway
        self._configuration = spark.sparkContext._jsc.hadoopConfiguration()
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._new_path = self._hadoop.Path
        root = self._new_path(str(location))
        self._file_system = root.getFileSystem(self._configuration)
        self.location: str = self._file_system.makeQualified(root).toString()

    def path(self, name: str) -> str:
        return posixpath.join(self.location, name)

    def exists(self, name: str) -> bool:
        return self._file_system.exists(self._new_path(self.path(name)))

    def children(self, name: str) -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        statuses = self._file_system.listStatus(self._new_path(self.path(name)))
        return sorted(status.getPath().getName() for status in statuses)

    def create(self, name: str) -> str:
        """Create a subfolder if it does not exist and return its path."""
        self._file_system.mkdirs(self._new_path(self.path(name)))
        return self.path(name)

    def read(self, name: str) -> bytes:
        stream = self._file_system.open(self._new_path(self.path(name)))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, name: str, content: bytes) -> str:
        """Write to a hidden temporary file and then rename it, so readers never see a partial file."""
        target_path = self._new_path(self.path(name))
        temp_path = self._new_path(
            target_path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._file_system.exists(target_path):
            self._replace(temp_path, target_path)
        elif not self._file_system.rename(temp_path, target_path):
            raise OSError(f"Could not write {self.path(name)}")
        return self.path(name)

    def _replace(self, temp_path, target_path) -> None:
        options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
        options[0] = self._hadoop.Options.Rename.OVERWRITE
        context = self._hadoop.FileContext.getFileContext(
            target_path.toUri(), self._configuration
        )
        context.rename(temp_path, target_path, options)
