"""Folder operations for any Hadoop-compatible file system."""

import uuid
from collections.abc import Callable, Collection

from pyspark.sql import SparkSession


class Folder:
    """A folder that may not exist yet. Entry names are relative to its path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(self.path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._created: set[str] = set()

    def path_of(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{name}"

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._root)

    def holds(self, name: str) -> bool:
        """Return whether the folder contains an entry with this name."""
        return self._fs.exists(self._hadoop_path(self.path_of(name)))

    def names(self) -> list[str]:
        """Return the entry names in sorted order."""
        if not self.exists():
            return []
        apache = self._jvm.org.apache
        paths = apache.hadoop.fs.FileUtil.stat2Paths(self._fs.listStatus(self._root))
        # Fetch the listing as "{path,path}" in one Py4J call. A call per entry is much slower.
        listing = apache.commons.lang3.ArrayUtils.toString(paths)[1:-1]
        return sorted(
            f",{listing}".split(f",{self._fs.makeQualified(self._root)}/")[1:]
        )

    def size_of(self, name: str) -> int:
        """Return the total size of an entry in bytes."""
        return self._fs.getContentSummary(
            self._hadoop_path(self.path_of(name))
        ).getLength()

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, raising ``FileExistsError`` if the target already exists."""
        target = self._hadoop_path(self.path_of(new_name))
        if self._fs.exists(target):
            raise FileExistsError(self.path_of(new_name))
        self._fs.mkdirs(target.getParent())
        if not self._fs.rename(self._hadoop_path(self.path_of(name)), target):
            raise OSError(f"Could not rename {self.path_of(name)} to {new_name}.")

    def mark(self, name: str) -> None:
        """Create an empty marker directory."""
        self._fs.mkdirs(self._hadoop_path(self.path_of(name)))

    def create(
        self,
        name: str,
        write: Callable[[str], None],
        should_discard: Callable[[str], bool] | None,
    ) -> None:
        """Call ``write`` on a hidden staging path, then commit the output with a single rename.

        If ``should_discard`` returns true for the staging path, delete the output instead.
        """
        staging_name = f"_staging/{uuid.uuid4().hex}"
        write(self.path_of(staging_name))
        if should_discard and should_discard(self.path_of(staging_name)):
            self._fs.delete(self._hadoop_path(self.path_of(staging_name)), True)
        else:
            self.rename(staging_name, name)
            self._created.add(name)

    def remove_created(self, keep: Collection[str]) -> None:
        """Delete the entries created by this instance, except those in ``keep``."""
        for name in self._created.difference(keep):
            self._fs.delete(self._hadoop_path(self.path_of(name)), True)
            self._created.remove(name)
