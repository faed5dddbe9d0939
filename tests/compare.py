"""Helpers for comparing job output with reference SQL results or hand-written expected rows."""

from __future__ import annotations

import contextlib
import io
import math
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reelmill.sources.tables import SCHEMAS, table_path


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with a view for each table in the data directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def _normalize_rows(table: pa.Table) -> list[tuple]:
    """Return the rows in deterministic order, with timestamps cast to integers."""
    columns = [
        pc.cast(column, pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    rows = zip(*(column.to_pylist() for column in columns))

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_timestamp(data_type):
        return "timestamp"
    return (
        f"list<{data_type.value_type}>"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    schemas = [
        [(field.name, _type_name(field.type)) for field in t.schema]
        for t in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"columns {schemas[0]} instead of {schemas[1]}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        _normalize_rows(actual), _normalize_rows(expected)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples sorted with nulls first, selecting only ``columns`` if given."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan, one node per line."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.select("*").explain()
    return stdout.getvalue()


class ShuffleMetrics(NamedTuple):
    """Total rows and bytes written by a query's shuffles."""

    rows: int
    bytes: int


def sum_plan_metric(df: DataFrame, metric_name: str) -> int:
    """Sum a SQL metric over the executed plan. The DataFrame must already have been collected."""
    stack = [df._jdf.queryExecution().executedPlan()]
    total = 0
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.metrics().contains(metric_name):
            total += node.metrics().apply(metric_name).value()
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return total


def measure_shuffles(df: DataFrame) -> ShuffleMetrics:
    """Run the query and return its shuffle write metrics."""
    df.collect()
    return ShuffleMetrics(
        sum_plan_metric(df, "shuffleRecordsWritten"),
        sum_plan_metric(df, "shuffleBytesWritten"),
    )


def get_parquet_mtimes(directory: Path) -> dict[Path, int]:
    """Map each Parquet part file under a directory to its modification time in nanoseconds."""
    return {path: path.stat().st_mtime_ns for path in directory.rglob("part-*.parquet")}
