"""Inventories built from the raw command output in an export folder."""

from pyspark.sql import DataFrame, SparkSession

from tableferry.names import SchemaName
from tableferry.runtime import create_scratch_schema
from tableferry.sources import (
    create_statements,
    describe_output,
    function_output,
    job_exports,
)
from tableferry.sources.exports import read_table


def describe_to_inventory(
    spark: SparkSession, data_dir: str, into: str = ""
) -> DataFrame:
    """Return one row per described object, saved to the schema ``into`` or a new scratch schema."""
    schema = (
        SchemaName.parse(into) if into else create_scratch_schema(spark, "inventory")
    )
    return describe_output.save_inventory(
        read_table(spark, data_dir, "describe_lines"),
        inventory_table=schema.child("objects").sql,
        rejects_table=schema.child("incomplete_descriptions").sql,
    )


def describe_to_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every described column with its partitioning and clustering role."""
    return describe_output.parse_column_descriptions(
        read_table(spark, data_dir, "describe_lines")
    )


def ddl_clauses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the clauses of every exported CREATE statement."""
    return create_statements.parse_statement_clauses(
        read_table(spark, data_dir, "create_statements")
    )


def function_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per described UDF."""
    return function_output.parse_function_descriptions(
        read_table(spark, data_dir, "function_lines")
    )


def function_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the parameters and return columns of every described function."""
    return function_output.parse_function_signatures(
        read_table(spark, data_dir, "function_lines")
    )


def unreadable_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the jobs excluded from audits because their latest export cannot be parsed."""
    return job_exports.get_unreadable_jobs(read_table(spark, data_dir, "job_exports"))
