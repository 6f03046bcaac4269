"""File and folder operations on any file system that Spark supports."""

import os
import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or folder, addressed by any path or URI that Spark's readers and writers accept."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        return self._system.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the folder's entry names, sorted, or an empty list if it doesn't exist."""
        entries = self._system.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def move_to(self, target: "Location") -> None:
        """Move to `target` with a single rename. Raise `FileExistsError` if it already exists."""
        if target.exists():
            raise FileExistsError(target.path)
        self._system.mkdirs(target._path.getParent())
        if not self._system.rename(self._path, target._path):
            error_cls = FileExistsError if target.exists() else OSError
            raise error_cls(f"could not move {self.path} to {target.path}")

    def publish_text(self, text: str) -> None:
        """Create the file atomically. All but one concurrent writer get `FileExistsError`."""
        temp_file = Location(self.spark, f"{self.path}.draft-{uuid.uuid4().hex}")
        temp_file.write_text(text)
        try:
            if self._system.getUri().getScheme() == "file":
                # A local or NFS rename would overwrite a concurrently created file; a hard link fails.
                os.link(temp_file._local_path(), self._local_path())
            else:
                temp_file.move_to(self)
        finally:
            self._system.delete(temp_file._path, False)

    def _local_path(self) -> str:
        return self._system.makeQualified(self._path).toUri().getPath()

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create the file, which must not exist yet."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
