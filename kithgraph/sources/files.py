"""Folder operations on any file system that Spark can read."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_FINISHED = "_FINISHED"


class Folder:
    """A folder accessed through the Hadoop FileSystem API. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._system = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._system.makeQualified(self._location).toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._system.exists(self._location)

    def require_absent(self) -> Folder:
        """Return this folder, or raise ``FileExistsError`` if the path already exists."""
        if self.exists():
            raise FileExistsError(f"output folder already exists: {self.path}")
        return self

    def create(self) -> Folder:
        """Create the folder and any missing parents, and return it."""
        if not self._system.mkdirs(self._location):
            raise OSError(f"cannot create {self.path}")
        return self

    def names(self) -> list[str]:
        """Return the sorted names of the direct children, or ``[]`` if the folder is missing."""
        if not self.exists():
            return []
        entries = self._system.listStatus(self._location)
        return sorted(
            entries[index].getPath().getName() for index in range(len(entries))
        )

    def move_into(self, parent: Folder, name: str) -> None:
        """Move the folder to ``parent/name``, which must not exist."""
        target = (parent.create() / name).require_absent()
        if not self._system.rename(self._location, target._location):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def set_aside(self, root: Folder) -> None:
        """Move any output an interrupted run left at this path to ``root/_unfinished``."""
        if self.exists():
            self.move_into(
                root / "_unfinished", f"{self._location.getName()}-{uuid.uuid4().hex}"
            )

    def write_note(self, name: str, text: str) -> None:
        """Write a small text file into the folder."""
        stream = self._system.create(self._location.suffix(f"/{name}"), False)
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()

    def read_note(self, name: str) -> str:
        """Read a small text file from the folder."""
        stream = self._system.open(self._location.suffix(f"/{name}"))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def mark_finished(self) -> None:
        """Write the completion marker. Creating one empty file is atomic on any store."""
        self._system.create(self._location.suffix(f"/{_FINISHED}")).close()

    def is_finished(self) -> bool:
        """Return whether the folder has a completion marker, from this run or an earlier one."""
        return self._system.exists(self._location.suffix(f"/{_FINISHED}"))


class OwnedFolder(Folder):
    """A folder owned by this run. It must not already exist, which makes it safe to delete."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.require_absent()

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Create the folder and register it for deletion when the application's JVM exits."""
        self.create()
        self._system.deleteOnExit(self._location)
