"""Directory and small-file operations on any file system configured in Spark."""

import re
import threading
import uuid

from pyspark.sql import SparkSession

# Paths created by this process. Only these are eligible for deletion.
_made_here: set[str] = set()
# HDFS rejects a rename if the destination exists; on other file systems this lock enforces that within a process.
_naming_lock = threading.Lock()


def literal_path(path: str) -> str:
    """Escape glob characters in a path so that readers do not expand them."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


class HadoopFileSystem:
    """A wrapper around the Hadoop FileSystem API that uses the session's configuration and credentials."""

    def __init__(self, spark: SparkSession):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsc.hadoopConfiguration()

    def _open(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, as Spark reports input files."""
        fs, hadoop_path = self._open(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        fs, hadoop_path = self._open(path)
        return fs.exists(hadoop_path)

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
        fs, hadoop_path = self._open(folder)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def last_name(self, folder: str, pattern: str) -> str | None:
        """Return the lexicographically last name in ``folder`` that matches a glob pattern, if any."""
        fs, glob_path = self._open(f"{literal_path(folder)}/{pattern}")
        matches = fs.globStatus(glob_path)
        return matches[-1].getPath().getName() if matches else None

    def size(self, folder: str) -> int:
        """Return the total size of ``folder`` in bytes."""
        fs, hadoop_path = self._open(folder)
        return fs.getContentSummary(hadoop_path).getLength()

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        fs, hadoop_path = self._open(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> bool:
        """Create a small text file atomically. Return False without changing anything if ``path`` already exists."""
        fs, hadoop_path = self._open(path)
        temp_path = self.new_path(path.rpartition("/")[0], prefix="_draft-")
        stream = fs.create(self._path_class(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        with _naming_lock:
            created = not fs.exists(hadoop_path) and fs.rename(
                self._path_class(temp_path), hadoop_path
            )
        self.discard(temp_path)
        return created

    @staticmethod
    def new_path(parent: str, prefix: str = "") -> str:
        """Generate a unique path under ``parent`` and register it as deletable by this process."""
        path = f"{parent.rstrip('/')}/{prefix}{uuid.uuid4().hex}"
        _made_here.add(path)
        return path

    def written_subfolders(self, folder: str) -> list[str]:
        """List the partition directories in ``folder``, registering them as deletable if this process created it."""
        partition_dirs = [
            f"{folder}/{name}" for name in self.names(folder) if "=" in name
        ]
        if folder in _made_here:
            _made_here.update(partition_dirs)
        return partition_dirs

    def discard(self, path: str) -> None:
        """Delete ``path`` if this process created it; otherwise do nothing."""
        if path in _made_here:
            fs, hadoop_path = self._open(path)
            fs.delete(hadoop_path, True)
            _made_here.discard(path)
