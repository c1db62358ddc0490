"""Directory operations on Spark's configured file system: HDFS, an object store or local disk."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from runlens.session import new_workspace_path


@dataclass
class _StagedWrite:
    path: str
    name: str = ""


class Folder:
    """A Hadoop FileSystem wrapper for the operations that Spark's readers and writers don't provide."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._made: set[str] = set()
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def create(self) -> None:
        self._files.mkdirs(self._root)

    def names_descending(self, pattern: str) -> Iterator[str]:
        """List the entry names matching a glob pattern in descending order, fetched from the JVM as one string."""
        entries = self._files.globStatus(self._hadoop_path(self._root, pattern))
        if not entries:
            return iter(())
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        listing = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return (path.rpartition("/")[2] for path in reversed(listing.split("\0")))

    def rename(self, name: str, new_name: str) -> None:
        if not self._files.rename(
            self._hadoop_path(self._root, name), self._hadoop_path(self._root, new_name)
        ):
            raise OSError(f"Could not rename {name} to {new_name} in {self.path}")

    @contextmanager
    def staging(self) -> Iterator[_StagedWrite]:
        """Yield a hidden staging directory and, on success, rename it to the ``name`` set by the caller."""
        staging_name = f"_writing-{uuid.uuid4().hex}"
        staged = _StagedWrite(f"{self.path}/{staging_name}")
        yield staged
        self.rename(staging_name, staged.name)
        self._made.add(staged.name)

    def own_names(self) -> set[str]:
        """Return the names of the subdirectories staged by this instance."""
        return set(self._made)

    def remove_if_own(self, name: str) -> None:
        """Delete a subdirectory only if its parent directory was staged by this instance."""
        parent, _, child = name.partition("/")
        if parent in self._made and child in self.names_descending(f"{parent}/*"):
            self._files.delete(self._hadoop_path(self._root, name), True)

    @classmethod
    @contextmanager
    def temporary(cls, spark: SparkSession, purpose: str) -> Iterator["Folder"]:
        """Create a temporary directory under the shared directory and delete it on exit."""
        folder = cls(spark, new_workspace_path(spark, purpose))
        folder.create()
        try:
            yield folder
        finally:
            folder._files.delete(folder._root, True)
