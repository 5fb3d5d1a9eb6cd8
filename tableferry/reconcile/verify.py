"""Post-migration verification: compare schemas, then row counts, then values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tableferry.errors import VerificationError
from tableferry.functions.rows import digest, row_hash
from tableferry.names import require_non_empty
from tableferry.reconcile.content import fingerprints
from tableferry.reconcile.sides import aggregate_per_side, union_sides
from tableferry.runs import FAILED, SUCCESS, describe_error
from tableferry.runtime import map_concurrently, create_local_dataframe

VERDICT_SCHEMA = """
    pair_name string, verdict string, status string,
    source_rows bigint, target_rows bigint, row_difference bigint, description string
"""

_OBSERVED_HASH_COLUMN = "_witnessed_hash"


def find_schema_difference(
    source: StructType, target: StructType, strict: bool
) -> str | None:
    """Return a message listing the columns that differ, or None if the schemas match.

    Names and types are always compared. Order and nullability are compared only if ``strict``,
    because file-based tables move partition columns to the end and make every column nullable.
    """

    def get_column_signatures(schema: StructType) -> dict[str, object]:
        if strict:
            return {
                f.name: (position, f.dataType, f.nullable)
                for position, f in enumerate(schema)
            }
        return {field.name: field.dataType.simpleString() for field in schema}

    source_cols = get_column_signatures(source)
    target_cols = get_column_signatures(target)
    changed = [
        name
        for name in source_cols | target_cols
        if source_cols.get(name) != target_cols.get(name)
    ]
    return f"columns differ: {', '.join(changed)}" if changed else None


def get_row_counts(
    source: DataFrame,
    target: DataFrame,
    source_rows: int | None = None,
    target_rows: int | None = None,
) -> tuple[int, int]:
    """Count source and target rows in one job that reads no columns, reusing a known count."""
    if source_rows is not None:
        return source_rows, target.count()
    if target_rows is not None:
        return source.count(), target_rows
    counts = union_sides(source.select(), target.select()).agg(
        *aggregate_per_side("rows", F.count_if)
    )
    return tuple(counts.collect()[0])


def assert_copy(
    source: DataFrame,
    target: DataFrame,
    compare_values: bool = False,
    *,
    source_rows: int | None = None,
    target_rows: int | None = None,
) -> int:
    """Return the row count, or raise if columns, counts or, on request, values differ.

    The row count of one side may be given. That side is then only read to compare values.
    """
    assert_same_columns(source.schema, target.schema)
    if compare_values:
        comparison = fingerprints(source, target).collect()[0]
        return _get_verified_count(
            comparison.source_rows, comparison.target_rows, comparison.content_match
        )
    return _get_verified_count(
        *get_row_counts(source, target, source_rows, target_rows), same_values=True
    )


def assert_same_columns(source: StructType, target: StructType) -> None:
    """Raise unless both schemas have the same column names and types, ignoring order."""
    if difference := find_schema_difference(source, target, strict=False):
        raise VerificationError(difference)


class WriteObserver:
    """Collects a row count and an optional content digest during a write.

    This avoids rerunning the source query to verify the copy, which would double its cost and
    produce different values if it uses the current time or random numbers.
    """

    def __init__(self, schema: StructType, compare_values: bool):
        self._schema = schema
        # Skip the hash column when only counting: adding it copies every row before the write.
        self._hash = {_OBSERVED_HASH_COLUMN: row_hash(schema)} if compare_values else {}
        self._seen: Observation | None = None

    @property
    def has_watched(self) -> bool:
        """Whether ``watch`` was called. If not, there are no metrics to verify a copy against."""
        return self._seen is not None

    def watch(self, df: DataFrame) -> DataFrame:
        """Attach the observation. Write the result without a shuffle so each task counts once."""
        self._seen = Observation()
        hashed_df = df.withColumns(self._hash)
        return hashed_df.observe(self._seen, *self._figures()).drop(
            _OBSERVED_HASH_COLUMN
        )

    def assert_copy(self, target: DataFrame) -> int:
        """Return the observed row count, or raise if the target differs. Call after the write."""
        assert_same_columns(self._schema, target.schema)
        (actual,) = target.withColumns(self._hash).agg(*self._figures()).collect()
        expected = self._seen.get
        return _get_verified_count(
            expected["rows"], actual.rows, expected["digest"] == actual.digest
        )

    def _figures(self) -> list[Column]:
        content_digest = digest(_OBSERVED_HASH_COLUMN) if self._hash else F.lit("")
        return [F.count("*").alias("rows"), content_digest.alias("digest")]


def _get_verified_count(source_rows: int, target_rows: int, same_values: bool) -> int:
    if source_rows != target_rows:
        raise VerificationError(
            f"the source has {source_rows} rows, the target {target_rows}"
        )
    if not same_values:
        raise VerificationError("the row counts are equal, but values differ")
    return target_rows


def verify_tables(
    spark: SparkSession, pairs: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Verify named (source, target) table pairs concurrently and independently.

    The verdict is ``schema_mismatch`` if column names, order, types or nullability differ, and
    otherwise ``count_mismatch`` or ``match``. It is ``unreadable`` if either table cannot be read.
    """
    for source, target in pairs.values():
        require_non_empty(source, "source table name")
        require_non_empty(target, "target table name")

    def verify_pair(name: str) -> dict[str, object]:
        try:
            for table in pairs[name]:
                spark.catalog.refreshTable(table)
            result = _compare(*map(spark.table, pairs[name]))
        except Exception as error:
            result = {"verdict": "unreadable", "description": describe_error(error)}
        status = SUCCESS if result["verdict"] == "match" else FAILED
        return {"pair_name": name, "status": status, **result}

    return create_local_dataframe(
        spark, map_concurrently(spark, verify_pair, pairs), VERDICT_SCHEMA
    )


def _compare(source: DataFrame, target: DataFrame) -> dict[str, object]:
    if difference := find_schema_difference(source.schema, target.schema, strict=True):
        return {"verdict": "schema_mismatch", "description": difference}
    source_rows, target_rows = get_row_counts(source, target)
    return {
        "verdict": "match" if source_rows == target_rows else "count_mismatch",
        "source_rows": source_rows,
        "target_rows": target_rows,
        "row_difference": source_rows - target_rows,
    }
