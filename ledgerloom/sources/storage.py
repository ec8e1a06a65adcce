"""File and directory operations via the Hadoop FileSystem API, for any storage Spark supports.

This module only handles metadata and small control files; Spark reads and writes all row data.
Publishing requires atomic renames, as Structured Streaming checkpoints do.
"""

import uuid

from pyspark.sql import SparkSession


class Storage:
    """A wrapper around the Hadoop file system that contains ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path(location).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._files.isFile(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified URI of ``path``, so it resolves the same on every node."""
        return self._files.makeQualified(self._path(path)).toString()

    def names_in(self, path: str) -> list[str]:
        """Return a directory's sorted, non-hidden entry names, or ``[]`` if it does not exist."""
        if not self.exists(path):
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._path(path))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size_of(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._files.getContentSummary(self._path(path)).getLength()

    def make_temporary_folder(self, path: str) -> str:
        """Create a directory that is deleted on exit and return its URI. It must not exist yet."""
        if self.exists(path):
            raise FileExistsError(path)
        temp_dir = self._files.makeQualified(self._path(path))
        self._files.mkdirs(temp_dir)
        self._files.deleteOnExit(temp_dir)
        return temp_dir.toString()

    def publish(self, staging_path: str, path: str) -> None:
        """Atomically rename a staged file or directory to ``path``, which must not exist."""
        if self.exists(path):
            raise FileExistsError(path)
        target = self._path(path)
        self._files.mkdirs(target.getParent())
        if not self._files.rename(self._path(staging_path), target):
            raise OSError(f"could not publish {staging_path} as {path}")

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Atomically create a small text file."""
        staging_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._path(staging_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(staging_path, path)
