"""Folder operations for any file system that Spark can write to."""

from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFolder:
    """Wrapper around Hadoop's ``FileSystem`` for file operations that the DataFrame API lacks."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)

    def uri(self) -> str:
        """Return the folder's fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._root).toString()

    def names(self) -> list[str]:
        """List the names of the folder's entries, or return an empty list if the folder doesn't exist."""
        if not self._files.exists(self._root):
            return []
        return [
            entry.getPath().getName() for entry in self._files.listStatus(self._root)
        ]

    def has_any(self, pattern: str) -> bool:
        """Return whether any entry name matches the glob pattern."""
        return bool(self._files.globStatus(self._child(pattern)))

    def read_text(self, name: str) -> str | None:
        """Return the contents of a small text file, or ``None`` if it doesn't exist."""
        if not self._files.exists(self._child(name)):
            return None
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file by writing to a temporary path and renaming it."""
        temp_path = self._child(f"{name}.unfinished")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._child(name)):
            raise OSError(f"could not create {self.path}/{name}")


class TemporaryFolder(HadoopFolder):
    """A new, randomly named folder under ``parent`` that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/ratewright-{uuid4().hex}")
        if self._files.exists(self._root):
            raise FileExistsError(self.path)
        self._files.mkdirs(self._root)
        self._files.deleteOnExit(self._root)
        self._handed_out: set[str] = set()

    def new_path(self) -> str:
        """Allocate a unique path within the folder."""
        path = f"{self.path}/{uuid4().hex}"
        self._handed_out.add(path)
        return path

    def remove(self, path: str) -> None:
        """Recursively delete a path allocated by :meth:`new_path`. Other paths are ignored."""
        if path in self._handed_out:
            self._handed_out.remove(path)
            self._files.delete(self._hadoop_path(path), True)
