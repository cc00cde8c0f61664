"""File operations that Spark has no API for, implemented with Hadoop's FileSystem API."""

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or a local disk. File names are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path().getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, such as ``hdfs://host/data``."""
        return self._files.makeQualified(self._path()).toString()

    def absolute_path(self) -> str:
        """Return the absolute path without the scheme and host."""
        return self._files.makeQualified(self._path()).toUri().getPath()

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._path(name))

    def count(self, pattern: str) -> int:
        """Count the files and directories that match a glob pattern."""
        return len(self._files.globStatus(self._path(pattern)) or [])

    def write(self, name: str, content: bytes, replace: bool = False) -> None:
        """Write a small file. Fails if it already exists, unless ``replace`` is set."""
        stream = self._files.create(self._path(name), replace)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read(self, name: str) -> bytes:
        """Read the contents of a small file."""
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self) -> None:
        self._files.mkdirs(self._path())

    def remove(self) -> None:
        self._files.delete(self._path(), True)

    def _path(self, name: str = ""):
        return self._hadoop_path(f"{self.location}/{name}")
