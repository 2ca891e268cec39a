"""Utilities for folders and small files on any Hadoop-compatible file system."""

import json
import logging
import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark import RDD
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder. After this
    call, ``checkpoint()`` works in the session.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        folder = tempfile.mkdtemp(prefix="panelcast-")
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/panelcast/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, name: str
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared folder."""
    folder = output_dir or new_folder_path(spark, name)
    log.info("Writing %s to %s", name, folder)
    return folder


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a location, so it resolves the same way on every node."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, in sorted order."""
    fs, path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or ()]


def find_last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path in sort order that matches a glob pattern, or None if nothing matches."""
    fs, path = _get_fs_and_path(spark, pattern)
    statuses = fs.globStatus(path)
    return statuses[len(statuses) - 1].getPath().toString() if statuses else None


@contextmanager
def new_edition(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a timestamped subfolder (an edition) for a job's plain files, marking it complete only on success.

    Reruns never overwrite earlier output, and an interrupted job never exposes partial results.
    """
    edition_path = f"{folder}/edition-{time.time_ns()}"
    yield edition_path
    publish_text(spark, f"{edition_path}/_COMPLETE", "")
    log.info("Completed %s", edition_path)


def find_latest_edition(spark: SparkSession, folder: str) -> str | None:
    """Return the latest completed subfolder created by :func:`new_edition`, if any."""
    marker_path = find_last_match(spark, f"{folder}/edition-*/_COMPLETE")
    return marker_path and marker_path.rpartition("/")[0]


def read_json(spark: SparkSession, file_path: str) -> Any:
    fs, path = _get_fs_and_path(spark, file_path)
    stream = fs.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def publish_json(spark: SparkSession, file_path: str, content: Any) -> None:
    publish_text(spark, file_path, json.dumps(content, indent=2, default=str) + "\n")


def publish_text(spark: SparkSession, file_path: str, text: str) -> None:
    """Atomically create a small text file. An existing file is never overwritten."""
    fs, path = _get_fs_and_path(spark, file_path)
    _, temp_path = _get_fs_and_path(
        spark, f"{path.getParent().toString()}/_draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(file_path)


class ScratchFolder:
    """A temporary folder for an intermediate table, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession):
        folder = new_folder_path(spark, "scratch")
        self.table_path = f"{folder}/data"
        self._fs, self._path = _get_fs_and_path(spark, folder)
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)


class RollingCheckpoint:
    """Checkpoints an iterative computation, retaining only the latest checkpoint it wrote."""

    def __init__(self, spark: SparkSession):
        get_shared_folder(spark)
        self._spark = spark
        self._written: str | None = None

    def move_to(self, state_rdd: RDD) -> None:
        """Materialize a new, persisted RDD and truncate its lineage. Earlier states can no longer be recomputed."""
        if state_rdd.isCheckpointed():
            raise ValueError("The state already has a checkpoint.")
        state_rdd.checkpoint()
        state_rdd.count()
        self.remove()
        self._written = state_rdd.getCheckpointFile()

    def remove(self) -> None:
        if self._written:
            fs, path = _get_fs_and_path(self._spark, self._written)
            fs.delete(path, True)
            self._written = None


def _get_fs_and_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
