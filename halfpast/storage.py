"""Shared file system access and temporary Parquet tables."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Size limit for manifests and model files, which are read fully into memory.
MAX_SMALL_FILE_BYTES = 256 << 20


@dataclass(frozen=True)
class DirectoryEntry:
    """A file or folder in a directory listing."""

    name: str
    path: str
    is_folder: bool


class FileSystem:
    """Thin wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark, self._io = spark, spark._jvm.java.io
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def _path(self, path: str):
        return self._path_type(str(path))

    @cached_property
    def _codecs(self):
        compress = self._spark._jvm.org.apache.hadoop.io.compress
        return compress.CompressionCodecFactory(self._fs.getConf())

    def uri(self, path: str) -> str:
        """Return the path as a full URI, for readers unaware of Hadoop's default file system."""
        return self._fs.makeQualified(self._path(path)).toUri().toASCIIString()

    def qualified(self, path: str) -> str:
        """Return the fully qualified Hadoop path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def entries(self, folder: str) -> Iterator[DirectoryEntry]:
        """List a folder, skipping hidden entries as Spark does. A missing folder yields nothing."""
        if not self.exists(folder):
            return
        for status in self._fs.listStatus(self._path(folder)):
            name = status.getPath().getName()
            if not name.startswith(("_", ".")):
                yield DirectoryEntry(name, f"{folder}/{name}", status.isDirectory())

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files in a folder."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def version(self, path: str) -> tuple[int, int]:
        """Return the size and modification time, used to detect a redelivered file or folder."""
        return (
            self.size(path),
            self._fs.getFileStatus(self._path(path)).getModificationTime(),
        )

    @contextmanager
    def lines(self, path: str) -> Iterator[Iterator[str]]:
        """Lazily read a plain or compressed file as newline-terminated lines."""
        codec = self._codecs.getCodec(self._path(path))
        raw = self._fs.open(self._path(path))
        with closing(raw if codec is None else codec.createInputStream(raw)) as stream:
            reader = self._io.BufferedReader(
                self._io.InputStreamReader(stream, "UTF-8")
            )
            yield (f"{line}\n" for line in iter(reader.readLine, None))

    def read_bytes(self, path: str, max_bytes: int = MAX_SMALL_FILE_BYTES) -> bytes:
        """Read a small file into memory. Raise ``ValueError`` if it exceeds ``max_bytes``."""
        with closing(self._fs.open(self._path(path))) as stream:
            content = bytes(stream.readNBytes(max_bytes + 1))
        if len(content) > max_bytes:
            raise ValueError(f"{path} is larger than {max_bytes} bytes")
        return content

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        with closing(self._fs.create(self._path(path), False)) as stream:
            stream.write(content)

    def read_json(self, path: str) -> Any:
        return json.loads(self.read_bytes(path))

    def write_json(self, path: str, value: object) -> None:
        self.write_bytes(path, json.dumps(value).encode())

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def touch(self, path: str) -> None:
        self._fs.createNewFile(self._path(path))

    def rename(self, source: str, target: str) -> None:
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"cannot rename {source} to {target}")

    def replace(self, source: str, target: str) -> None:
        """Move ``source`` over ``target``, atomically if the file system supports it."""
        jvm = self._spark._jvm
        gateway = self._spark.sparkContext._gateway
        rename_options = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
        overwrite = gateway.new_array(rename_options, 1)
        overwrite[0] = rename_options.OVERWRITE
        paths = self._path(source), self._path(target)
        jvm.org.apache.hadoop.fs.FileUtil.rename(self._fs, *paths, overwrite)

    @contextmanager
    def scratch(
        self, parent: str, keep_on_failure: bool = True, prefix: str = ""
    ) -> Iterator[str]:
        """Create a uniquely named temporary folder and delete it on exit.

        By default, the folder is kept after a failure to allow recovery.
        """
        folder = f"{parent}/{prefix}{uuid.uuid4().hex}"
        succeeded = False
        self.make_folder(folder)
        try:
            yield folder
            succeeded = True
        finally:
            if succeeded or not keep_on_failure:
                self._fs.delete(self._path(folder), True)

    @contextmanager
    def staged(self, target: str) -> Iterator[str]:
        """Yield a staging path and, on success, rename it to ``target``, which must not exist."""
        parent, _, name = self.qualified(target).rpartition("/")
        with self.scratch(parent, keep_on_failure=False, prefix="_staged-") as folder:
            yield f"{folder}/{name}"
            self.rename(f"{folder}/{name}", target)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint folder. Only local mode falls back to a temporary one."""
    folder = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="halfpast-"))
        folder = spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared folder for this application's intermediate tables."""
    return f"{get_checkpoint_root(spark)}/halfpast-{spark.sparkContext.applicationId}"


def new_shared_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary shared folder that is always deleted on exit."""
    parent = get_shared_folder(spark)
    with FileSystem(spark, parent).scratch(parent, keep_on_failure=False) as folder:
        yield folder


def materialize(rows: DataFrame, path: str | None = None, **options: str) -> DataFrame:
    """Truncate lineage by writing a Parquet table to shared storage and reading it back.

    The table survives executor loss, allows column pruning in later passes and gives the
    planner accurate size statistics. ``options`` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    path = path or new_shared_path(spark, "table")
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_tables(
    spark: SparkSession, **options: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a :func:`materialize` wrapper whose tables are deleted on exit."""
    with scratch_folder(spark) as folder:
        yield lambda df: materialize(df, f"{folder}/{uuid.uuid4().hex}", **options)
