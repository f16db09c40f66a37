"""Folder operations on the session's file system: HDFS, an object store or a local disk."""

from contextlib import closing

from pyspark.sql import SparkSession

# Writer options that skip the _SUCCESS marker, for outputs whose completion is tracked elsewhere.
NO_SUCCESS_FILE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


class Folder:
    """Wrapper around Hadoop's FileSystem for file operations that the DataFrame API lacks."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, relative_path: str):
        return self._hadoop_path(f"{self.path}/{relative_path}")

    def qualified_path(self) -> str:
        """Return the absolute path with its scheme, in the format Spark uses for file paths."""
        return self._files.makeQualified(self._root).toString()

    def find(self, pattern: str) -> list[list[str]]:
        """Return the path components of each glob match, relative to this folder."""
        depth = pattern.count("/") + 1
        matches = self._files.globStatus(self._child(pattern)) or []
        return [match.getPath().toString().split("/")[-depth:] for match in matches]

    def make(self, relative_path: str = "") -> None:
        """Create this folder or a subfolder if it does not exist."""
        self._files.mkdirs(self._child(relative_path))

    def has(self, relative_path: str) -> bool:
        """Return whether a file or subfolder exists at the relative path."""
        return self._files.exists(self._child(relative_path))

    def read_text(self, relative_path: str) -> str:
        """Read a small text file in this folder."""
        with closing(self._files.open(self._child(relative_path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, relative_path: str, text: str) -> None:
        """Atomically create a small text file in this folder by renaming a temporary file."""
        temp_path = f"{relative_path}.unfinished"
        with closing(self._files.create(self._child(temp_path), False)) as stream:
            stream.write(text.encode())
        self.rename(temp_path, relative_path)

    def rename(self, source_path: str, target_path: str) -> None:
        """Move a staged file or subfolder to its final path. Both paths are relative to this folder."""
        if not self._files.rename(self._child(source_path), self._child(target_path)):
            raise OSError(f"Cannot create {self.path}/{target_path}")
