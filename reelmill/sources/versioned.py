"""Versioned Parquet tables that support reads during writes.

Parquet files are immutable, and overwriting a folder is not atomic. Each write therefore goes to a
new folder, and becomes visible once a numbered commit file references it.
"""

from __future__ import annotations

import json
import uuid
from collections import deque
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelmill.sources import storage

MergeFunction = Callable[[DataFrame], DataFrame]

_MAX_PARTS = 8
# One hour of history for a stream that commits every ten seconds.
RETAINED_VERSIONS = 360


class VersionedTable:
    """A single-writer table with snapshot isolation for readers.

    ``merge`` reduces rows with the same key to one, for example by keeping the latest or summing
    counts. It must be commutative and associative. This lets ``upsert`` write only the changes, so
    its cost scales with the batch size rather than the table size.

    ``properties`` are committed atomically with the rows. Jobs store their progress there, which
    makes reruns idempotent.

    Earlier versions are retained for active readers. A long-running writer expires its own versions
    beyond ``kept_versions``, but never deletes anything written by another run.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge: MergeFunction | None = None,
        kept_versions: int = RETAINED_VERSIONS,
        sorted_by: str | None = None,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._merge = merge or (lambda df: df)
        self._commits = storage.join_path(path, "commits")
        self._kept_versions = kept_versions
        self._sorted_by = sorted_by
        self._own_parts: set[str] = set()
        self._own_commits: deque[dict[str, Any]] = deque()
        self.version = 0
        self.properties: dict[str, Any] = {}
        self._parts: dict[str, int] = {}
        if commit_files := storage.list_folder(spark, self._commits):
            latest_commit = json.loads(
                storage.read_text(
                    spark, storage.join_path(self._commits, commit_files[-1])
                )
            )
            self._adopt(latest_commit)

    def read(
        self, keys: DataFrame | None = None, where: Column | None = None
    ) -> DataFrame:
        """Read the current version, optionally filtered to the given ``keys``.

        Filters run before the merge, so looking up a few keys does not shuffle the whole table. ``where``
        is pushed down to the scan, which skips most data if the table is ``sorted_by`` the filter column.
        """
        df = self._read_parts(list(self._parts))
        if where is not None:
            df = df.filter(where)
        if keys is not None:
            df = df.join(keys, keys.columns, "left_semi")
        return self._merge(df) if len(self._parts) > 1 else df

    def replace(self, df: DataFrame, **properties: Any) -> None:
        """Overwrite the table with ``df``, which must have unique keys."""
        self._commit(self._write_part(df), properties)

    def upsert(self, changes: DataFrame, **properties: Any) -> None:
        """Merge the changes into the table."""
        parts = {**self._parts, **self._write_part(self._merge(changes))}
        self._commit(
            self._compacted(parts) if len(parts) > _MAX_PARTS else parts, properties
        )

    def _compacted(self, parts: dict[str, int]) -> dict[str, int]:
        """Compact small parts. A large part is rewritten only once the smaller ones add up to its size."""
        names = sorted(parts, key=parts.get, reverse=True)
        retained_parts = {}
        while len(names) > 2 and parts[names[0]] > sum(
            parts[name] for name in names[1:]
        ):
            largest = names.pop(0)
            retained_parts[largest] = parts[largest]
        return {
            **retained_parts,
            **self._write_part(self._merge(self._read_parts(names))),
        }

    def _part_folder(self, name: str) -> str:
        return storage.join_path(self._path, "data", name)

    def _read_parts(self, names: list[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            *map(self._part_folder, names)
        )

    def _write_part(self, df: DataFrame) -> dict[str, int]:
        """Write ``df`` to a new part folder and return ``{name: size_in_bytes}``."""
        name = uuid.uuid4().hex
        self._save(
            df.select(*self._schema.names).to(self._schema), self._part_folder(name)
        )
        self._own_parts.add(name)
        return {name: storage.folder_size_bytes(self._spark, self._part_folder(name))}

    def _save(self, df: DataFrame, folder: str) -> None:
        (
            df.sortWithinPartitions(self._sorted_by) if self._sorted_by else df
        ).write.parquet(folder)

    def _commit(self, parts: dict[str, int], properties: dict[str, Any]) -> None:
        commit = {
            "version": self.version + 1,
            "parts": parts,
            "properties": self.properties | properties,
        }
        storage.create_atomically(
            self._spark, self._commits, _commit_file_name(commit), json.dumps(commit)
        )
        self._adopt(commit)
        self._own_commits.append(commit)
        if len(self._own_commits) > self._kept_versions:
            self._expire(self._own_commits.popleft())

    def _adopt(self, commit: dict[str, Any]) -> None:
        self.version, self._parts = commit["version"], commit["parts"]
        self.properties = commit["properties"]

    def _expire(self, commit: dict[str, Any]) -> None:
        storage.delete_owned_path(
            self._spark, storage.join_path(self._commits, _commit_file_name(commit))
        )
        unreferenced_parts = self._own_parts.difference(
            *(retained["parts"] for retained in self._own_commits)
        )
        for name in unreferenced_parts:
            storage.delete_owned_path(self._spark, self._part_folder(name))
        self._own_parts -= unreferenced_parts


def _commit_file_name(commit: dict[str, Any]) -> str:
    return f"{commit['version']:012}.json"
