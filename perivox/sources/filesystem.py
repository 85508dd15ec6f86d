"""File system operations that Spark's readers and writers do not provide."""

from pyspark.sql import SparkSession


class FileSystemPath:
    """A path on any Hadoop-compatible file system accessible to the session."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every machine."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def children(self) -> list[str]:
        """Return the folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def has_children(self) -> bool:
        return self.exists() and self._system.listStatusIterator(self._path).hasNext()

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def make_marker(self) -> None:
        """Create an empty marker file, failing if it already exists."""
        self._system.create(self._path, False).close()


class ManagedFolder(FileSystemPath):
    """A temporary folder that this process creates and owns, and can therefore safely delete."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self.make_folder()
        self._system.deleteOnExit(self._path)

    def remove_file(self, name: str) -> None:
        """Delete a file that this process wrote at the top level of the folder."""
        if "/" in name:
            raise ValueError(f"{name} is no plain file name")
        self._system.delete(self._path.suffix(f"/{name}"), False)

    def remove(self) -> None:
        """Delete the folder now instead of on application exit."""
        self._system.cancelDeleteOnExit(self._path)
        self._system.delete(self._path, True)
