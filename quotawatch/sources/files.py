"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark supports."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or directory on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._handle = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._handle)

    def is_folder(self) -> bool:
        return self._system.getFileStatus(self._handle).isDirectory()

    def size(self) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._handle).getLength()

    def stamp(self) -> str:
        """Return a fingerprint of modification time and size, used to detect rewritten files."""
        status = self._system.getFileStatus(self._handle)
        return f"{status.getModificationTime()}-{status.getLen()}"

    def names(self) -> list[str]:
        """Return sorted non-hidden entry names, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._handle)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def any_name(self) -> str | None:
        """Return one non-hidden entry name, if any, without listing the whole directory."""
        entries = (
            self._system.listStatusIterator(self._handle) if self.exists() else None
        )
        while entries is not None and entries.hasNext():
            if not (name := entries.next().getPath().getName()).startswith(("_", ".")):
                return name
        return None

    def read_text(self) -> str:
        stream = self._system.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_file(self, name: str, text: str) -> None:
        """Atomically create a file in this directory, without overwriting an existing one."""
        target = self / name
        temp_file = self / f"_{name}.{uuid4().hex}"
        stream = self._system.create(temp_file._handle, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(target)

    def move_to(self, target: Location) -> None:
        """Rename this file or directory to ``target``, which must not already exist."""
        if target.exists() or not self._system.rename(self._handle, target._handle):
            raise FileExistsError(target.path)

    def add_folder(self, prefix: str) -> OwnedFolder:
        """Create a uniquely named subdirectory with the given prefix."""
        return OwnedFolder(self, prefix)


class OwnedFolder(Location):
    """A directory created by this process. The library cannot delete any other kind of location."""

    def __init__(self, parent: Location, prefix: str):
        self.name = f"{prefix}-{uuid4().hex[:16]}"
        super().__init__(parent._spark, f"{parent.path}/{self.name}")
        self._system.mkdirs(self._handle)

    def remove(self) -> None:
        self._system.delete(self._handle, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._handle)
