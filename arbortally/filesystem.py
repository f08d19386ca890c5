"""Hadoop FileSystem wrapper that supports the same URIs and credentials as Spark."""

from pyspark.sql import SparkSession


class Location:
    """A file or directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.isDirectory(self._path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return sorted entry names matching the glob, or [] if the directory does not exist."""
        if not self.exists():
            return []
        glob_filter = self._spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
        statuses = self._system.listStatus(self._path, glob_filter)
        return sorted(status.getPath().getName() for status in statuses)

    def n_bytes(self) -> int:
        return self._system.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def create_empty(self) -> None:
        """Create an empty file and its parent directories; fail if the file exists."""
        self._system.create(self._path, False).close()

    def move_to(self, target: "Location") -> None:
        """Rename to `target`; fail if it already exists."""
        if target.exists():
            raise FileExistsError(target.path)
        self._system.mkdirs(target._path.getParent())
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")
