"""Directory listing and marker file utilities for any file system that Spark can write to."""

from py4j.java_collections import JavaArray
from pyspark.sql import SparkSession


class Folder:
    """Wrapper around the Hadoop FileSystem API for one directory. It never deletes anything."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._java = spark.sparkContext._jvm
        self._to_path = self._java.org.apache.hadoop.fs.Path
        self._path = self._to_path(path)
        self._system = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, for use by non-Spark readers."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def qualified(self) -> str:
        """Return the fully qualified path, as it appears in directory listings."""
        return self._system.makeQualified(self._path).toString()

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._system.isFile(self._path)

    def size(self) -> int:
        """Return the total size of all files in bytes."""
        return self._system.getContentSummary(self._path).getLength()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return sorted(path.rpartition("/")[2] for path in self.matches(pattern))

    def matches(self, pattern: str) -> list[str]:
        """Return the paths of the entries that match a glob pattern."""
        return self._paths(self._system.globStatus(self._to_path(self._path, pattern)))

    def files(self) -> list[str]:
        """List all file paths recursively, including hidden files."""
        file_paths, pending_dirs = [], [self.qualified()]
        while pending_dirs:
            statuses = self._system.listStatus(self._to_path(pending_dirs.pop()))
            for index, path in enumerate(self._paths(statuses)):
                (pending_dirs if statuses[index].isDirectory() else file_paths).append(
                    path
                )
        return sorted(file_paths)

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._system.open(self._to_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str = "") -> None:
        """Create a small text file, failing if it already exists."""
        stream = self._system.create(self._to_path(self._path, name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_here(self, source: str, name: str) -> None:
        """Move the file ``source`` into this directory as ``name``, failing if the target exists."""
        target = self._to_path(self._path, name)
        if self._system.exists(target) or not self._system.rename(
            self._to_path(source), target
        ):
            raise OSError(f"Could not move {source} to {target.toString()}")

    def _paths(self, statuses: JavaArray | None) -> list[str]:
        """Fetch the paths of a listing in bulk to avoid several Py4J calls per entry."""
        if not statuses:
            return []
        paths = self._java.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        return (
            self._java.scala.Predef.genericWrapArray(paths).mkString("\0").split("\0")
        )
