"""Small-file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import logging
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

SINGLE_WRITER_CONF = "spark.pricewright.singleWriter"
"""Session config key a caller sets to declare that only one job writes to a store at a time."""

# File systems where rename is atomic and fails if the destination exists.
_EXCLUSIVE_RENAME_SCHEMES = {"hdfs", "webhdfs", "swebhdfs", "abfs", "abfss"}
_REPLACEABLE = "_REPLACEABLE"

log = logging.getLogger(__name__)


class Files:
    """A client for the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        self._settings = spark.conf

    @staticmethod
    def size_of(spark: SparkSession, uris: Iterable[str]) -> list[int]:
        """Return each file's size in bytes, resolving the file system from its URI."""
        path_cls, uri_cls = (
            getattr(spark._jvm, name)
            for name in ("org.apache.hadoop.fs.Path", "java.net.URI")
        )
        hadoop_conf = spark._jsc.hadoopConfiguration()
        paths = (path_cls(uri_cls(uri)) for uri in uris)
        return [
            path.getFileSystem(hadoop_conf).getFileStatus(path).getLen()
            for path in paths
        ]

    def qualified(self, path: str) -> str:
        """Return the fully qualified form of ``path``."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def has_data(self, path: str) -> bool:
        """Return whether ``path`` is a non-hidden file or a directory with non-hidden entries."""
        statuses = self._fs.listStatus(self._path(path))
        return any(
            not status.getPath().getName().startswith((".", "_")) for status in statuses
        )

    def listing(self, path: str) -> Iterator[tuple[str, int, int]]:
        """Yield the path, size and modification time of each non-hidden file at or under ``path``."""
        for status in (
            self._fs.listStatus(self._path(path)) if self.exists(path) else ()
        ):
            entry_path = status.getPath().toString()
            if entry_path.rpartition("/")[2].startswith((".", "_")):
                continue
            if status.isDirectory():
                yield from self.listing(entry_path)
            else:
                yield entry_path, status.getLen(), status.getModificationTime()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def require_safe_commits(self) -> None:
        """Raise unless ``create_once`` is safe for concurrent writers or single-writer mode is set."""
        scheme = self._fs.getUri().getScheme()
        if (
            scheme not in {"file", *_EXCLUSIVE_RENAME_SCHEMES}
            and self._settings.get(SINGLE_WRITER_CONF, "") != "true"
        ):
            raise OSError(
                f"{scheme} cannot keep two writers apart; set {SINGLE_WRITER_CONF} if there is one"
            )

    def create_once(self, path: str, text: str) -> bool:
        """Atomically write ``text`` to ``path`` if it does not exist, and return whether it was created.

        Exactly one concurrent writer succeeds, provided that rename fails when the destination
        exists, as on HDFS. Local file systems overwrite on rename, so a hard link is used instead.
        """
        temp_path = self._path(f"{path}.{uuid4().hex}.pending")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        try:
            if self._fs.getUri().getScheme() == "file":
                return self._link(temp_path, self._path(path))
            return self._rename(temp_path, self._path(path))
        finally:
            self._fs.delete(temp_path, False)

    def move(self, src: str, dst: str) -> None:
        """Move a file or directory, raising ``FileExistsError`` if ``dst`` already exists."""
        self._fs.mkdirs(self._path(dst).getParent())
        if not self._rename(self._path(src), self._path(dst)):
            raise FileExistsError(dst)

    def _link(self, src, dst) -> bool:
        try:
            os.link(src.toUri().getPath(), dst.toUri().getPath())
        except FileExistsError:
            return False
        return True

    def _rename(self, src, dst) -> bool:
        if not self._fs.exists(dst) and self._fs.rename(src, dst):
            return True
        if self._fs.exists(dst):
            return False
        raise OSError(f"could not create {dst.toString()}")


class PrivateFolder(Files):
    """A new, uniquely named directory under ``parent_dir`` that only its creator can remove."""

    def __init__(self, spark: SparkSession, parent_dir: str):
        super().__init__(spark, parent_dir)
        self.name = uuid4().hex
        self.path = f"{parent_dir}/{self.name}"

    def remove(self) -> None:
        """Delete the directory. Failures are only logged, to avoid masking an exception being handled."""
        try:
            self._fs.delete(self._path(self.path), True)
        except Py4JError:
            log.warning("could not remove %s", self.path, exc_info=True)


@contextmanager
def replacing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging directory that replaces ``folder`` if the block completes successfully.

    Output is staged next to ``folder`` and renamed, so readers never see a mix of old and new files.
    Existing data must have been written by this function, and is archived in ``<folder>.earlier``.
    """
    folder = Files(spark, folder).qualified(folder)
    staging = PrivateFolder(spark, f"{folder}.staged")
    if (
        staging.exists(folder)
        and staging.has_data(folder)
        and not staging.exists(f"{folder}/{_REPLACEABLE}")
    ):
        raise FileExistsError(f"{folder} holds other data")
    try:
        yield staging.path
        staging.create_once(f"{staging.path}/{_REPLACEABLE}", "")
    except Exception:
        staging.remove()
        raise
    if staging.exists(folder):
        staging.move(folder, f"{folder}.earlier/{staging.name}")
    staging.move(staging.path, folder)
