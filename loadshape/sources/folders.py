"""File listing and small text file I/O on any file system that Spark can access."""

import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system that contains ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._locate = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._locate(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        return self._files.exists(self._locate(path))

    def matching(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern."""
        return [
            status.getPath().toString()
            for status in self._files.globStatus(self._locate(pattern)) or ()
        ]

    def any_file(self, folder: str) -> str | None:
        """Return the path of any entry in ``folder``, or ``None`` if the folder is missing or empty."""
        entries = (
            self._files.listStatus(self._locate(folder)) if self.exists(folder) else ()
        )
        return entries[0].getPath().toString() if len(entries) else None

    def size(self, folder: str) -> int:
        """Return the total size in bytes of all files at or under a path."""
        return self._files.getContentSummary(self._locate(folder)).getLength()

    def uri_path(self, path: str) -> str:
        """Return the absolute, percent-encoded path as it appears in file URIs."""
        return self._files.makeQualified(self._locate(path)).toUri().getRawPath()

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._locate(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        stream = self._files.create(self._locate(path))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, path: str, new_path: str) -> None:
        if not self._files.rename(self._locate(path), self._locate(new_path)):
            raise OSError(f"cannot rename {path} to {new_path}")

    def new_scratch(self, parent: str) -> tuple[str, Callable[[], bool]]:
        """Return a unique scratch path and a callback that deletes it. This class cannot delete any other path."""
        path = f"{parent}/{uuid.uuid4().hex}"
        return path, partial(self._files.delete, self._locate(path), True)
