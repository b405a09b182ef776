"""Small-file I/O and listings on any file system Spark supports (HDFS, object stores, local disk)."""

import json
import uuid
from bisect import bisect_left

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API, using the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._folder = self._hadoop_path(self.path)
        self._files = self._folder.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def full_path(self) -> str:
        """The fully qualified URI, independent of the working directory."""
        return self._files.makeQualified(self._folder).toString()

    def _child(self, name: str):
        return self._hadoop_path(self._folder, name)

    def names(self, pattern: str = "*") -> list[str]:
        return sorted(
            status.getPath().getName()
            for status in self._files.globStatus(self._child(pattern)) or []
        )

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def size(self, name: str | None = None) -> int:
        """Return the size in bytes of the named file, or of the whole folder including subfolders."""
        return self._files.getContentSummary(
            self._child(name) if name else self._folder
        ).getLength()

    def create(self) -> None:
        self._files.mkdirs(self._folder)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a file atomically. Raise FileExistsError rather than overwrite an existing file."""
        temp_path = self._child(f"_{uuid.uuid4().hex}.draft")
        target_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name}")

    def delete(self) -> None:
        """Delete the folder recursively. Use only on folders created by this run."""
        self._files.delete(self._folder, True)
        self._files.cancelDeleteOnExit(self._folder)

    def delete_on_exit(self) -> None:
        """Mark the folder for deletion when the application exits. Use only on folders created by this run."""
        self._files.deleteOnExit(self._folder)


class Journal:
    """A single-writer, append-only log of numbered JSON files. The latest entry holds the current state."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self.length = self._count_entries()
        self.last: dict = (
            json.loads(self._folder.read_text(_entry_name(self.length)))
            if self.length
            else {}
        )

    def append(self, entry: dict) -> None:
        """Append an entry, failing if another writer has appended since this journal was opened."""
        self._folder.write_text(_entry_name(self.length + 1), json.dumps(entry))
        self.length += 1
        self.last = entry

    def _count_entries(self) -> int:
        """Count entries by binary search. Streams add one per batch, so listing them all would become slow."""
        upper = 1
        while self._folder.has(_entry_name(upper)):
            upper *= 2
        return bisect_left(
            range(1, upper),
            True,
            upper // 2,
            key=lambda n: not self._folder.has(_entry_name(n)),
        )


def _entry_name(number: int) -> str:
    return f"{number:08d}.json"
