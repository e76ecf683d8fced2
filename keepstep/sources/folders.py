"""Basic file operations on any file system supported by the cluster's Hadoop configuration."""

import re

from pyspark.sql import SparkSession


class Folder:
    """A folder on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(self.location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.location}/{name}"

    @property
    def uri(self) -> str:
        """The fully qualified URI, for readers that cannot resolve the default file system."""
        return self._files.makeQualified(self._path(self.location)).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path(self.location))

    def make(self) -> None:
        if self.exists():
            raise FileExistsError(self.location)
        self._files.mkdirs(self._path(self.location))

    def has(self, name: str) -> bool:
        return self._files.exists(self._path(self / name))

    def has_file(self, name: str) -> bool:
        return self._files.isFile(self._path(self / name))

    def names(self, name: str) -> list[str]:
        """List the subfolder's entries, if it exists. Fetch them as one string to avoid a JVM call per entry."""
        if not self.has(name):
            return []
        entries = self._files.listStatus(self._path(self / name))
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        serialized_paths = getattr(
            self._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        return re.findall(rf"/{re.escape(name)}/([^/,}}]+)[,}}]", serialized_paths)

    def touch(self, name: str) -> None:
        """Create an empty file, failing if it already exists."""
        self._files.create(self._path(self / name), False).close()
