"""Check that a migrated function returns the same results as the original over entire tables.

Pass functions by their SQL name: ``schema.function`` or, for a Python function, the name returned
by ``load_python_function``. Arguments are SQL expressions over the input columns, such as
``"amount, 0.25"``. Table function results are compared like any two tables.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.functions.rows import columns, groupable
from tableferry.names import quote


def compare_scalar_functions(
    df: DataFrame, source_function: str, target_function: str, calls: Mapping[str, str]
) -> DataFrame:
    """Add a target result column per named call and an ``agrees`` flag for matching the source.

    Both functions are evaluated in a single scan with no shuffle.
    """
    if not calls:
        raise ValueError("at least one call is needed to compare two functions")
    result_cols = {
        column: F.struct(
            *(
                F.expr(f"{function}({arguments})").alias(name)
                for name, arguments in calls.items()
            )
        )
        for column, function in (
            ("_source", source_function),
            ("_target", target_function),
        )
    }
    return _with_match_flag(df.withColumns(result_cols), *result_cols).select(
        *columns(df.columns), *(f"_target.{quote(name)}" for name in calls), "agrees"
    )


def compare_aggregate_functions(
    df: DataFrame,
    source_function: str,
    target_function: str,
    arguments: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the row count, both aggregate results and an ``agrees`` flag for each ``by`` group."""
    results = df.groupBy(*columns(by)).agg(
        F.count("*").alias("row_count"),
        F.expr(f"{source_function}({arguments})").alias("source_result"),
        F.expr(f"{target_function}({arguments})").alias("target_result"),
    )
    return _with_match_flag(results, "source_result", "target_result")


def _with_match_flag(results: DataFrame, *result_cols: str) -> DataFrame:
    """Add ``agrees`` using null-safe equality. Spark cannot compare maps, so compare their entries."""
    values = (
        groupable(F.col(name), results.schema[name].dataType) for name in result_cols
    )
    return results.withColumn("agrees", F.equal_null(*values))
