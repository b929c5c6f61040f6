"""Small-file operations on any file system accessible through the session's Hadoop configuration."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on shared storage. All names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        root = self._hadoop_path(str(path))
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._fs.makeQualified(root).toString()
        self._temporary: list = []

    def path(self, name: str) -> str:
        """Return the fully qualified path of an entry, for use with Spark readers and writers."""
        return f"{self.uri}/{name}"

    def matches(self, pattern: str) -> list[str]:
        """Return the names that match a glob pattern, in ascending order."""
        return [self._name(status) for status in self._glob(pattern)]

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last name that matches a glob pattern, if any."""
        statuses = self._glob(pattern)
        return self._name(statuses[len(statuses) - 1]) if len(statuses) else None

    def size(self, name: str) -> int:
        """Return the total size of a file or folder in bytes."""
        return self._fs.getContentSummary(self._entry(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small UTF-8 file atomically by writing and renaming a temporary file."""
        temp_name = f"{name}.{uuid4().hex}.unfinished"
        stream = self._fs.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder, failing if the target already exists."""
        target = self._entry(new_name)
        if self._fs.exists(target):
            raise FileExistsError(self.path(new_name))
        if not self._fs.rename(self._entry(name), target):
            raise OSError(f"could not rename {self.path(name)} to {new_name}")

    def new_temporary_folder(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the Spark application exits."""
        name = f"{prefix}-{uuid4().hex}"
        temp_path = self._entry(name)
        self._fs.mkdirs(temp_path)
        self._fs.deleteOnExit(temp_path)
        self._temporary.append(temp_path)
        return self.path(name)

    def remove_temporary_folders(self) -> None:
        """Delete the subfolders that this instance created with ``new_temporary_folder``."""
        while self._temporary:
            self._fs.delete(temp_path := self._temporary.pop(), True)
            self._fs.cancelDeleteOnExit(temp_path)

    def _entry(self, name: str):
        return self._hadoop_path(self.path(name))

    def _glob(self, pattern: str):
        return self._fs.globStatus(self._entry(pattern)) or []

    def _name(self, status) -> str:
        return status.getPath().toString().removeprefix(f"{self.uri}/")
