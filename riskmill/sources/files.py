"""I/O for small files, such as model cards and markers, on any file system that Spark supports."""

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system, created on first write."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._file_system = self._hadoop_path(self.path).getFileSystem(
            sc._jsc.hadoopConfiguration()
        )

    def exists(self, name: str = "") -> bool:
        """Return whether the directory, or the named entry in it, exists."""
        return self._file_system.exists(self._entry(name))

    def matching(self, pattern: str) -> list[str]:
        """Return the full paths of the entries that match a glob pattern."""
        return [
            status.getPath().toString()
            for status in self._file_system.globStatus(self._entry(pattern)) or []
        ]

    def first_matching(self, pattern: str) -> str | None:
        """Return the first path that matches a glob pattern, or None if nothing matches."""
        statuses = self._file_system.globStatus(self._entry(pattern))
        return statuses[0].getPath().toString() if statuses else None

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the path, which may be a glob pattern."""
        statuses = self._file_system.globStatus(self._entry("")) or []
        return sum(
            self._file_system.getContentSummary(status.getPath()).getLength()
            for status in statuses
        )

    def read_text(self, name: str) -> str | None:
        """Read a UTF-8 text file, returning None if it does not exist."""
        if not self.exists(name):
            return None
        stream = self._file_system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create or overwrite a UTF-8 text file."""
        stream = self._file_system.create(self._entry(name), True)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()

    def _entry(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
