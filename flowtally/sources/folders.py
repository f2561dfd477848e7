"""Path utilities for the Hadoop file system that Spark is configured to use."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

# Spark's readers skip names that begin with an underscore.
STAGING_FOLDER = "_staging"


class Folder:
    """A path wrapper that exposes the Hadoop file system operations used by the jobs."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._handle = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self._handle.getName()

    @property
    def parent(self) -> Folder:
        return Folder(
            self.spark, self._files.makeQualified(self._handle).getParent().toString()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, as required by non-Hadoop libraries."""
        return self._files.makeQualified(self._handle).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._handle)

    def is_file(self) -> bool:
        return self._files.isFile(self._handle)

    def make(self) -> None:
        self._files.mkdirs(self._handle)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._files.getContentSummary(self._handle).getLength()

    def names(self, pattern: str) -> list[str]:
        """Return the names of the entries that match a glob pattern."""
        return [
            entry.getPath().getName()
            for entry in self._files.globStatus((self / pattern)._handle) or ()
        ]

    def read_text(self, name: str) -> str:
        with closing(self._files.open((self / name)._handle)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Write ``text`` to a new file, failing if the file already exists."""
        with closing(self._files.create((self / name)._handle, False)) as stream:
            stream.write(text.encode())

    @contextmanager
    def publishing(self, name: str) -> Iterator[TempFolder]:
        """Yield a staging folder and atomically rename it to the subfolder ``name`` if the block succeeds.

        Readers never see partial output. Nothing is published if the block fails or discards the staging folder.
        """
        target = self / name
        staging = TempFolder(self / STAGING_FOLDER, "draft")
        if target.exists():
            raise FileExistsError(target.path)
        try:
            yield staging
            if staging.is_discarded:
                return
            if target.exists() or not self._files.rename(
                staging._handle, target._handle
            ):
                raise FileExistsError(f"another writer published {target.path} first")
        except Exception:
            staging.discard()
            raise


class TempFolder(Folder):
    """A uniquely named temporary folder. Only this type supports deletion, as it holds only this run's data."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")
        self.is_discarded = False

    def discard(self) -> None:
        self._files.delete(self._handle, True)
        self.is_discarded = True
