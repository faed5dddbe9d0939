"""The jobs. Each takes ``(spark, data_dir)`` and returns its result as a DataFrame.

A job that writes also takes ``output_dir``. Without one it writes to a new folder under
``spark.checkpoint.dir``.

Where SQL can state a job's result, ``<job>.sql`` lies beside the job's module. It is plain,
single-machine DuckDB SQL over the same tables, and the tests compare the job with it.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_MODULES = (
    "ingest.archives",
    "ingest.files",
    "ingest.dataset",
    "ratings.splits",
    "ratings.reports",
    "recommender.training",
    "recommender.refresh",
    "recommender.promotion",
    "recommender.adoption",
    "recommender.selection",
    "recommender.saved_model",
    "recommender.serving",
    "recommender.evaluation",
    "notes.batch",
    "notes.reconciliation",
    "notes.streams",
    "monitoring.requests",
    "monitoring.series",
    "monitoring.streams",
)


def discover_jobs() -> dict[str, Job]:
    """Every job by name: the public functions whose first parameters are ``spark, data_dir``."""
    jobs = {}
    for module in (import_module(f"{__name__}.{name}") for name in _MODULES):
        for name, function in vars(module).items():
            if inspect.isfunction(function) and function.__module__ == module.__name__:
                takes_tables = list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]
                if takes_tables and not name.startswith("_"):
                    jobs[name] = function
    return jobs


def load_equivalent_sql(job: Job) -> str | None:
    """The SQL that states the job's result with its default parameters, if there is any.

    A line ``-- with: name`` stands for the common table expressions in ``_name.sql``, which several
    jobs of a folder share.
    """
    folder = Path(inspect.getfile(job)).parent
    statement = folder / f"{job.__name__}.sql"
    if not statement.exists():
        return None

    def expand(path: Path) -> str:
        text = path.read_text(encoding="utf-8").rstrip()
        return re.sub(
            r"^-- with: (\w+)$",
            lambda m: expand(folder / f"_{m[1]}.sql"),
            text,
            flags=re.M,
        )

    return expand(statement)
