"""Path operations for any Hadoop-compatible file system."""

import uuid
from collections.abc import Callable
from typing import Self

from pyspark.sql import SparkSession


class Folder:
    """A path bound to its Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Self:
        return type(self)(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        return self._files.isFile(self._location)

    def is_local(self) -> bool:
        return self._files.getUri().getScheme() == "file"

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory doesn't exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def holds(self, pattern: str) -> bool:
        """Return whether any entry matches the glob `pattern`. Unlike `names`, this fetches no names from the JVM."""
        return bool(self._files.globStatus((self / pattern)._location))

    def files(self, pattern: str) -> list[str]:
        """Return the fully qualified paths of files matching the glob `pattern`, including hidden files."""
        statuses = self._files.globStatus((self / pattern)._location) or []
        return [status.getPath().toString() for status in statuses if status.isFile()]

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._files.getContentSummary(self._location).getLength()

    def holds_less_than(self, entries: int, size: int) -> bool:
        """Return whether this path has fewer than `entries` entries and totals fewer than `size` bytes."""
        return (
            len(self._files.listStatus(self._location)) < entries and self.size() < size
        )

    def create(self) -> Self:
        self._files.mkdirs(self._location)
        return self

    def read_text(self) -> str:
        stream = self._files.open(self._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write `text` to a new file at this path."""
        stream = self._files.create(self._location, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create_for_this_run(self, prefix: str) -> "OwnFolder":
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        folder = OwnFolder(
            self.spark, f"{self.path}/{prefix}-{uuid.uuid4().hex}"
        ).create()
        self._files.deleteOnExit(folder._location)
        return folder

    def move_to(self, target: "Folder") -> Self:
        """Atomically rename this path to `target` and return the new location."""
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(f"could not move {self.path} to {target.path}")
        return type(self)(self.spark, target.path)

    def publish(self, name: str, write_fn: Callable[[str], None]) -> "OwnFolder":
        """Call `write_fn` on a hidden staging directory, then atomically rename it to `name`.

        Readers never see partial output, and a failed attempt leaves nothing visible.
        """
        staging = OwnFolder(self.spark, f"{self.path}/_pending-{uuid.uuid4().hex}")
        write_fn(staging.path)
        return staging.move_to(self / name)


class OwnFolder(Folder):
    """A directory created by the current run. Only these can be deleted."""

    def remove(self) -> None:
        self._files.delete(self._location, True)
