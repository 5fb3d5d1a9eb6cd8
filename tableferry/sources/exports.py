"""Schemas and readers for export tables, each stored as ``<name>.parquet`` in an export folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.functions.joins import lookup

MANAGED = "MANAGED"
EXTERNAL = "EXTERNAL"
VIEW = "VIEW"
SCHEMA = "SCHEMA"
LOCATION = "LOCATION"

OBJECTS_SCHEMA = """
    full_name string, schema_name string, object_name string, object_type string,
    provider string, storage_location string,
    column_defs array<struct<
        col_name: string, data_type: string, is_nullable: boolean, col_comment: string>>,
    partition_columns array<string>, clustering_columns array<string>,
    known_partitions array<string>,
    table_options map<string, string>, table_properties map<string, string>, table_comment string,
    view_text string, view_namespace string, owner_name string, created_at timestamp_ntz
"""

SCHEMAS = {
    "source_objects": OBJECTS_SCHEMA,
    "target_objects": OBJECTS_SCHEMA,
    "mounts": "mount_point string, mount_source string",
    "storage_files": "file_uri string, size_bytes bigint, modified_at timestamp_ntz",
    "describe_lines": """
        describe_id bigint, line_no int, col_name string, data_type string, col_comment string
    """,
    "create_statements": "statement_id bigint, createtab_stmt string",
    "function_lines": "function_id bigint, line_no int, function_desc string",
    "job_exports": """
        job_id bigint, exported_at timestamp_ntz, workspace string, creator string,
        settings_json string
    """,
    "migration_requests": """
        request_id bigint, submitted_at timestamp_ntz, job_kind string,
        source_schema string, source_names string,
        target_catalog string, target_schema string, target_table string, target_location string,
        file_format string, partition_clause string, options_clause string, dry_run string
    """,
    "sync_reports": """
        report_id bigint, request_id bigint, object_type string,
        source_name string, target_name string, provider string,
        status_code string, command_code string, status_text string,
        source_bytes bigint, source_rows bigint, target_rows bigint,
        started_at timestamp_ntz, finished_at timestamp_ntz
    """,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an export table. Metadata tables use a declared schema; other schemas are inferred."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple export tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def is_table(type_column: str = "object_type") -> Column:
    """Return a predicate that matches managed and external tables."""
    return F.col(type_column).isin(MANAGED, EXTERNAL)


def filter_by_type(objects: DataFrame, *object_types: str) -> DataFrame:
    """Filter objects to the given types."""
    return objects.filter(F.col("object_type").isin(*object_types))


def filter_tables(objects: DataFrame) -> DataFrame:
    """Filter objects to managed and external tables."""
    return objects.filter(is_table())


def filter_tables_and_views(objects: DataFrame) -> DataFrame:
    """Filter objects to migratable tables and views, excluding schemas and locations."""
    return filter_by_type(objects, MANAGED, EXTERNAL, VIEW)


def qualify_with_catalog(catalog: str, name: Column | str = "full_name") -> Column:
    """Prefix an object name with its catalog."""
    return F.concat(F.lit(f"{catalog}."), name)


def flag_known(rows: DataFrame, name: str, objects: DataFrame, flag: str) -> DataFrame:
    """Add boolean column ``flag``, true if column ``name`` matches an object's ``full_name``."""
    known_names_df = objects.select(
        F.col("full_name").alias(name), F.lit(True).alias(flag)
    )
    return lookup(rows, known_names_df, name).withColumn(flag, F.col(flag).isNotNull())
