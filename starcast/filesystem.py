"""Hadoop FileSystem wrappers for file operations that the DataFrame API does not provide."""

from collections.abc import Iterator

from pyspark.sql import SparkSession


class Path:
    """A file or directory accessible to the session on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        sc = spark.sparkContext
        self.location = location
        self._path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(location)
        self._system = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    @classmethod
    def of_uri(cls, spark: SparkSession, uri: str) -> "Path":
        """Create a path from a URI, such as one listed by Spark, decoding percent-escapes."""
        jvm = spark.sparkContext._jvm
        java_uri = getattr(jvm, "java.net.URI")(uri)
        return cls(
            spark, getattr(jvm, "org.apache.hadoop.fs.Path")(java_uri).toString()
        )

    def size(self) -> int:
        return self._system.getFileStatus(self._path).getLen()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def names(self) -> list[str]:
        """Return the components of the absolute path, starting at the root."""
        return (
            self._system.makeQualified(self._path)
            .toUri()
            .getPath()
            .strip("/")
            .split("/")
        )

    def matching_names(self) -> Iterator[str]:
        """Lazily yield the names that match this glob, in descending order."""
        for status in reversed(self._system.globStatus(self._path) or []):
            yield status.getPath().getName()

    def touch(self) -> None:
        """Create an empty file at this path, failing if it already exists."""
        self._system.create(self._path, False).close()

    def write_text(self, text: str) -> None:
        stream = self._system.create(self._path, True)
        stream.write(bytearray(text.encode()))
        stream.close()


class TempDirectory(Path):
    """A newly created directory that is deleted on application exit unless ``keep`` is called."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        if self.exists():
            raise FileExistsError(location)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def keep(self) -> None:
        self._system.cancelDeleteOnExit(self._path)

    def discard(self) -> None:
        self._system.cancelDeleteOnExit(self._path)
        self._system.delete(self._path, True)
