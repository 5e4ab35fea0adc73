"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

import re
from uuid import uuid4

from pyspark.sql import SparkSession

# Separators and wildcards could escape the directory; Spark ignores names that start with "." or "_".
_FOLDER_NAME_PATTERN = re.compile(r"(?![._])[^/\\:*?\[\]{}]+")


def child_path(root: str, *names: str) -> str:
    """Join ``names`` onto ``root``. They often come from configuration, so each must be a plain directory name."""
    for name in names:
        if not _FOLDER_NAME_PATTERN.fullmatch(name):
            raise ValueError(f"{name!r} cannot be used as a folder name")
    return "/".join([root.rstrip("/"), *names])


class FileSystem:
    """A wrapper around the Hadoop file system for ``root``. Paths passed to its methods are relative to ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = root
        self._files = self._hadoop_path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _path(self, relative_path: str):
        return self._hadoop_path(f"{self._root}/{relative_path}")

    def uri(self) -> str:
        """Return the root as a fully qualified, percent-encoded URI for use with other libraries."""
        return (
            self._files.makeQualified(self._hadoop_path(self._root))
            .toUri()
            .toASCIIString()
        )

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the files and directories matching a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._files.globStatus(self._path(pattern)) or ()
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob pattern, or ``None`` if nothing matches."""
        matches = self._files.globStatus(self._path(pattern))
        return matches[-1].getPath().getName() if matches else None

    def size(self, path: str) -> int:
        """Return the total size of a file or directory in bytes."""
        return self._files.getContentSummary(self._path(path)).getLength()

    def move(self, path: str, destination: str) -> None:
        """Move a file or directory to ``destination``, which must not already exist."""
        self._files.mkdirs(self._path(destination).getParent())
        if self.exists(destination) or not self._files.rename(
            self._path(path), self._path(destination)
        ):
            raise OSError(f"{self._root}/{path} could not be moved to {destination}")

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if the path already exists."""
        temp_path = self._path(f"{path}.{uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self.exists(path) and self._files.rename(temp_path, self._path(path)):
            return
        if self.exists(path):
            raise FileExistsError(
                f"{self._root}/{path} was written by another job in the meantime"
            )
        raise OSError(f"{self._root}/{path} could not be created")
