"""Small-file I/O and versioned outputs on any Hadoop file system available to the session."""

import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _resolve(spark: SparkSession, path: str):
    """Return the Hadoop file system and the fully qualified path for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, what: str) -> str:
    """Return ``path`` if it exists, otherwise raise ``FileNotFoundError`` with ``what`` in the message."""
    if not exists(spark, path):
        raise FileNotFoundError(f"No {what} at {path}")
    return path


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the name, size and modification time of every file at ``path`` without reading file contents."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    n_files, digest = files_df.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{n_files}-{(digest or 0) % 2**64:016x}"


def write_text(spark: SparkSession, path: str, chunks: Iterable[str]) -> None:
    with _open_atomic_writer(spark, path) as stream:
        for chunk in chunks:
            stream.write(chunk.encode())


def concatenate(spark: SparkSession, head: str, pattern: str, path: str) -> None:
    """Write ``head`` and then all files that match a glob ``pattern``, streaming them through a small buffer."""
    file_system, glob_path = _resolve(spark, pattern)
    with _open_atomic_writer(spark, path) as stream:
        stream.write(head.encode())
        for file_status in file_system.globStatus(glob_path):
            with closing(file_system.open(file_status.getPath())) as source:
                source.transferTo(stream)


@contextmanager
def _open_atomic_writer(spark: SparkSession, path: str) -> Iterator[Any]:
    """Yield a stream to a hidden temp file and rename it on success, so readers never see a partial write."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    file_system, target_path = _resolve(spark, path)
    temp_path = hadoop.Path(target_path.getParent(), f".draft-{uuid.uuid4().hex}")
    with closing(file_system.create(temp_path)) as stream:
        yield stream
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(
        target_path.toUri(), file_system.getConf()
    )
    context.rename(temp_path, target_path, options)


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    write_text(spark, path, [json.dumps(value, indent=2) + "\n"])


def read_json(spark: SparkSession, path: str) -> Any:
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


class VersionedOutput:
    """An output that writes each version to a new folder, with ``current.json`` pointing to the latest.

    The previous version stays readable while a write is in progress or if it is interrupted. If ``keep`` is
    set, this instance retains only that many of the versions it created and deletes the older ones.
    """

    def __init__(self, spark: SparkSession, folder: str, keep: int | None = None):
        self._spark = spark
        self._folder = folder
        self._keep = keep
        self._pointer = f"{folder}/current.json"
        self._made_here: list[str] = []

    def exists(self) -> bool:
        return exists(self._spark, self._pointer)

    def current(self, what: str = "result") -> str:
        """Return the latest committed version's path, or raise ``FileNotFoundError`` with ``what`` in the message."""
        return f"{self._folder}/{read_json(self._spark, require_path(self._spark, self._pointer, what))}"

    def current_or_folder(self) -> str:
        """Return the latest version's path, or the base folder if it is unversioned."""
        return self.current() if self.exists() else self._folder

    @contextmanager
    def new(self) -> Iterator[str]:
        """Yield a new output path, which becomes the current version if the block exits without an error."""
        version_name = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        yield f"{self._folder}/{version_name}"
        write_json(self._spark, self._pointer, version_name)
        self._made_here.append(f"{self._folder}/{version_name}")
        if self._keep is not None and len(self._made_here) > self._keep:
            file_system, oldest_path = _resolve(self._spark, self._made_here.pop(0))
            file_system.delete(oldest_path, True)
