"""Small-file I/O through the Hadoop FileSystem API, supporting any path Spark can write to."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store; `name` arguments are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._new_path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def uri(self) -> str:
        """Return the directory's fully qualified URI, which resolves the same way on every node."""
        return self._fs.makeQualified(self._new_path(self.path)).toUri().toASCIIString()

    def exists(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._fs.exists(self._resolve(name))

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._fs.isFile(self._new_path(self.path))

    def make(self, name: str = "") -> None:
        """Create the directory or a subdirectory, including any missing parents."""
        self._fs.mkdirs(self._resolve(name))

    def glob(self, pattern: str) -> dict[str, int]:
        """Map the relative paths that match the pattern to their sizes in bytes, sorted by path."""
        depth = pattern.count("/") + 1
        statuses = self._fs.globStatus(self._resolve(pattern)) or []
        entries = (
            ("/".join(status.getPath().toString().split("/")[-depth:]), status.getLen())
            for status in statuses
        )
        return dict(sorted(entries))

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, chunks: Iterable[str]) -> None:
        """Atomically create a UTF-8 file, raising `FileExistsError` if it already exists."""
        self._require_unused(name)
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._resolve(temp_name), False)
        try:
            for chunk in chunks:
                stream.write(chunk.encode())
        finally:
            stream.close()
        self.publish(temp_name, name)

    def publish(self, temp_name: str, name: str) -> None:
        """Rename a fully written file or directory to its final path, which must not already exist."""
        self._require_unused(name)
        self.make(name.rpartition("/")[0])
        if not self._fs.rename(self._resolve(temp_name), self._resolve(name)):
            raise OSError(f"could not create {self.path}/{name}")

    def set_modified(self, name: str, epoch_millis: int) -> None:
        """Set a file's modification time."""
        self._fs.setTimes(self._resolve(name), epoch_millis, -1)

    def remove(self, name: str) -> None:
        """Recursively delete a file or subdirectory; use only on paths the caller created in this run."""
        self._fs.delete(self._resolve(name), True)

    def _require_unused(self, name: str) -> None:
        if self.exists(name):
            raise FileExistsError(f"{self.path}/{name}")

    def _resolve(self, name: str):
        return self._new_path(f"{self.path}/{name}")
