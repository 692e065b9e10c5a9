"""File operations missing from the DataFrame API, for any file system that Spark supports."""

import re
from uuid import uuid4

from pyspark.sql import SparkSession

# Spark's readers skip files and directories with these prefixes.
_HIDDEN_PREFIXES = ("_", ".")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([][{}*?\\])", r"\\\1", path)


class HadoopPath:
    """A path on a Hadoop file system, selected by the path's URI scheme."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def data_files(self) -> list[str]:
        """Return the sorted absolute paths of all non-hidden files at or under this path."""

        def list_files(status) -> list[str]:
            if status.isFile():
                return [status.getPath().toString()]
            children = self._files.listStatus(status.getPath())
            visible = (
                child
                for child in children
                if not child.getPath().getName().startswith(_HIDDEN_PREFIXES)
            )
            return [file for child in visible for file in list_files(child)]

        if not self.exists():
            raise FileNotFoundError(self.absolute())
        status = self._files.getFileStatus(self._path)
        if status.isFile() and self._path.getName().startswith(_HIDDEN_PREFIXES):
            raise ValueError(f"Spark does not read the hidden file {self.absolute()}")
        return sorted(list_files(status))

    def size(self) -> int:
        """Return the total size in bytes of this file or directory tree."""
        return self._files.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def set_modified(self, epoch_seconds: int) -> None:
        """Set the modification time, raising OSError if the file system ignores the update."""
        self._files.setTimes(self._path, 1000 * epoch_seconds, -1)
        if (
            self._files.getFileStatus(self._path).getModificationTime()
            != 1000 * epoch_seconds
        ):
            raise OSError(f"cannot set the time of {self._path.toString()}")

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Remove the path when the application exits."""
        self._files.deleteOnExit(self._path)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create(text.encode())

    def create(self, content: bytes) -> None:
        """Create the file atomically. An existing file is never overwritten."""
        temp_path = self._new_path(self._path.getParent(), f".draft-{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self._rename(temp_path, self._path)

    def rename(self, path: str) -> None:
        """Move this file or directory to an unused path on the same file system."""
        self._rename(self._path, self._new_path(path))

    def _rename(self, source, target) -> None:
        if self._files.exists(target) or not self._files.rename(source, target):
            raise FileExistsError(target.toString())
