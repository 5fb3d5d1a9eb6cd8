"""Shared test helpers."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, Row, SparkSession

from tableferry.runtime import create_local_dataframe, create_scratch_schema
from tableferry.sources.catalog import TableDefinition, describe, list_object_names
from tableferry.sources.exports import SCHEMAS


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return rows as a multiset, with NaNs equal and floats rounded to nine significant digits."""
    return Counter(
        map(_normalize_value, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def _normalize_value(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.9g}")
    if isinstance(value, dict):
        return frozenset(map(_normalize_value, value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return value


def have_same_rows(left_df: DataFrame, right_df: DataFrame) -> bool:
    return to_multiset(left_df) == to_multiset(
        right_df.select(*(f"`{name}`" for name in left_df.columns))
    )


def connect_duckdb(directory: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet file in the directory."""
    connection = duckdb.connect()
    for file in Path(directory).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
    return connection


def make_export_df(spark: SparkSession, table: str, *records: dict) -> DataFrame:
    """Build a DataFrame of records with the export table's schema. Omitted columns are null."""
    return create_local_dataframe(spark, records, SCHEMAS[table])


def index_by_object_name(report_df: DataFrame) -> dict[str, Row]:
    return {row.object_name: row for row in report_df.collect()}


def collect_statuses(report_df: DataFrame) -> list[tuple[str, str]]:
    return [(row.object_name, row.status_code) for row in report_df.collect()]


def succeeded(report_df: DataFrame) -> dict[str, Row]:
    """Assert that the report is non-empty and all SUCCESS, and return its rows by object name."""
    rows = index_by_object_name(report_df)
    assert rows
    for row in rows.values():
        assert row.status_code == "SUCCESS", row.status_text
    return rows


def get_data_file_mtimes(location: str | Path) -> dict[str, int]:
    """Map the relative path of each non-hidden file under a local directory to its mtime in ns."""
    root = Path(str(location).removeprefix("file:"))
    relative_paths = (
        file.relative_to(root) for file in root.rglob("*") if file.is_file()
    )
    return {
        str(file): (root / file).stat().st_mtime_ns
        for file in relative_paths
        if not any(part.startswith(("_", ".")) for part in file.parts)
    }


class InjectedFailure(Exception):
    """Raised by tests to simulate a failure."""


def crash(*_, **__):
    raise InjectedFailure("injected by the test")


def fail_on_nth_call(patch, module, function_name, call_number):
    """Patch a function to raise InjectedFailure on the given call only (1-based)."""
    original = getattr(module, function_name)
    calls = []

    def wrapper(*args, **kwargs):
        calls.append(function_name)
        if len(calls) == call_number:
            raise InjectedFailure
        return original(*args, **kwargs)

    patch.setattr(module, function_name, wrapper)


class Warehouse:
    """Two scratch schemas. In names and SQL, ``$s`` expands to the source, ``$t`` to the target."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.source = create_scratch_schema(spark, "old")
        self.target = create_scratch_schema(spark, "new")
        self.route = (spark, self.source.name, self.target.catalog, self.target.name)

    def close(self) -> None:
        self.sql("DROP SCHEMA IF EXISTS $s CASCADE", "DROP SCHEMA IF EXISTS $t CASCADE")

    def name(self, template: str) -> str:
        return template.replace("$s", self.source.name).replace("$t", self.target.name)

    def sql(self, *statements: str) -> DataFrame:
        return [self.spark.sql(self.name(statement)) for statement in statements][-1]

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.name(name))

    def describe(self, name: str) -> TableDefinition:
        return describe(self.spark, self.name(name))

    def files(self, name: str) -> dict[str, int]:
        return get_data_file_mtimes(self.describe(name).location)

    def source_names(self) -> list[str]:
        return list_object_names(self.spark, self.source)

    def target_names(self) -> list[str]:
        return list_object_names(self.spark, self.target)

    def create_loads(
        self, name: str = "$s.loads", clauses: str = "", using: str = "parquet"
    ):
        """Create a small table with a duplicate row, nulls and edge-case partition values."""
        self.sql(
            f"CREATE TABLE {name} (id BIGINT, amount DECIMAL(9,2), area STRING) "
            f"USING {using} {clauses}",
            f"""INSERT INTO {name} BY NAME SELECT /*+ COALESCE(1) */ * FROM VALUES
                (1, 10.50, 'north'), (1, 10.50, 'north'), (2, NULL, 'sea/air=50%'),
                (3, -3.00, NULL), (4, 200.00, '007'), (5, 7.25, "Él's") AS v(id, amount, area)""",
        )
