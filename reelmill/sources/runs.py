"""Numbered run directories under an output root. Readers use only finished runs, so each appears atomically."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import SparkSession

from reelmill.sources import storage

_RUN_PREFIX = "run-"


def _list_run_names(spark: SparkSession, root: str) -> list[str]:
    names = storage.list_folder(spark, root)
    return [
        name
        for name in names
        if name.startswith(_RUN_PREFIX) and name[len(_RUN_PREFIX) :].isdigit()
    ]


def start_run(spark: SparkSession, root: str) -> str:
    """Create an empty directory for the next run, creating ``root`` if needed, and return its path."""
    last_run_no = max(
        (int(name.removeprefix(_RUN_PREFIX)) for name in _list_run_names(spark, root)),
        default=0,
    )
    return storage.make_folder(
        spark, storage.join_path(root, f"{_RUN_PREFIX}{last_run_no + 1:06}")
    )


def finished_runs(spark: SparkSession, root: str) -> Iterator[str]:
    """Return the paths of finished runs, latest first."""
    run_paths = (
        storage.join_path(root, name) for name in reversed(_list_run_names(spark, root))
    )
    return (path for path in run_paths if storage.is_finished(spark, path))


def latest_finished_run(spark: SparkSession, root: str) -> str | None:
    """Return the path of the latest finished run, or ``None`` if there is none."""
    return next(finished_runs(spark, root), None)
