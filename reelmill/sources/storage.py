"""Utilities for storage shared by all executors, built on the Hadoop FileSystem API."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_FINISHED = "_FINISHED"
_SCRATCH_PATH = "_scratch_path"
_scope: ContextVar[ScratchScope | None] = ContextVar("scratch_scope", default=None)


def join_path(folder: str, *names: str) -> str:
    """Join path components onto a folder path."""
    return "/".join([str(folder).rstrip("/"), *names])


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the URI with its scheme and authority, so it resolves the same way on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the unescaped form of ``qualified_uri``, as Spark readers expect."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_same_path(spark: SparkSession, path: str, other_path: str) -> bool:
    """Return whether two paths are equal once fully qualified."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    other_fs, other_hadoop_path = _get_fs_and_path(spark, other_path)
    return fs.makeQualified(hadoop_path).equals(
        other_fs.makeQualified(other_hadoop_path)
    )


def require_folder(spark: SparkSession, folder: str) -> None:
    """Raise unless the folder exists, so that a mistyped root is not silently created."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not (fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()):
        raise FileNotFoundError(f"The folder {folder} does not exist")


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create the folder if it is missing, and return its path."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    return folder


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of non-hidden entries, or an empty list if the folder is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def folder_size_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of the files under a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, overwriting it if it exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def create_atomically(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Create a small file atomically. Raises if the file already exists."""
    temp_path = join_path(folder, f".{name}.{uuid.uuid4().hex}")
    write_text(spark, temp_path, text)
    fs, hadoop_path = _get_fs_and_path(spark, join_path(folder, name))
    if fs.exists(hadoop_path) or not fs.rename(
        _get_fs_and_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(
            f"Another writer has already created {join_path(folder, name)}"
        )


def delete_owned_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a path. Use only for paths the caller named and created in the current run."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def mark_finished(spark: SparkSession, folder: str) -> None:
    """Write a marker file indicating that the folder's output is complete."""
    write_text(spark, join_path(folder, _FINISHED), "")


def is_finished(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has the completion marker written by ``mark_finished``."""
    return exists(spark, join_path(folder, _FINISHED))


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session that runs on a single machine may do without one.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelmill-"))
    return sc.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if given, otherwise a new folder under the checkpoint folder."""
    if output_dir is not None:
        return str(output_dir)
    return make_folder(
        spark, join_path(get_checkpoint_folder(spark), f"{job_name}-{uuid.uuid4().hex}")
    )


def new_scratch_path(spark: SparkSession) -> str:
    """Create a shared scratch folder that is deleted when the current scope or the application ends."""
    path = make_folder(
        spark, join_path(get_checkpoint_folder(spark), f"scratch-{uuid.uuid4().hex}")
    )
    _register_cleanup(spark, path, _scope.get())
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to a scratch table under the checkpoint folder and read them back.

    This truncates the lineage in a way that survives executor loss, and gives Spark accurate size
    statistics for planning later joins. The table is deleted when the application ends, when the
    enclosing ``scratch_scope`` exits, or by ``release``, whichever comes first.
    """
    spark = rows.sparkSession
    path = join_path(get_checkpoint_folder(spark), f"scratch-{uuid.uuid4().hex}")
    rows.write.parquet(path)
    _register_cleanup(spark, path, _scope.get())
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    setattr(materialized_df, _SCRATCH_PATH, path)
    return materialized_df


def release(df: DataFrame | None) -> None:
    """Delete the scratch table backing a ``materialize`` result. No-op for other DataFrames.

    Iterative jobs call this on the previous iteration's table once the next one is written.
    """
    if df is not None and (path := vars(df).get(_SCRATCH_PATH)):
        delete_owned_path(df.sparkSession, path)


class ScratchScope:
    """Tracks the scratch tables created within one ``scratch_scope``."""

    def __init__(self, outer: ScratchScope | None) -> None:
        self.paths: list[str] = []
        self._outer = outer

    def keep(self, df: DataFrame) -> DataFrame:
        """Defer cleanup of a table materialized here to the outer scope or application exit, and return it."""
        path = vars(df)[_SCRATCH_PATH]
        self.paths.remove(path)
        _register_cleanup(df.sparkSession, path, self._outer)
        return df


def _register_cleanup(
    spark: SparkSession, path: str, scope: ScratchScope | None
) -> None:
    if scope is None:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.deleteOnExit(hadoop_path)
    else:
        scope.paths.append(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[ScratchScope]:
    """Track the scratch tables that ``materialize`` creates inside the block, and delete them on exit."""
    scope = ScratchScope(_scope.get())
    token = _scope.set(scope)
    try:
        yield scope
    finally:
        _scope.reset(token)
        for path in scope.paths:
            delete_owned_path(spark, path)
