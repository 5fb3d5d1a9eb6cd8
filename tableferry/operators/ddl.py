"""Table DDL helpers shared by the jobs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import SparkSession
from pyspark.sql.types import DataType, StructField, StructType

from tableferry.names import (
    ObjectName,
    format_properties,
    literal,
    format_column_list,
    quote,
)
from tableferry.provenance import STAMP_KEYS, strip_comment_stamp
from tableferry.sources.catalog import TableDefinition
from tableferry.sources.exports import EXTERNAL, MANAGED

# Table-specific properties maintained by the catalog or this library. They do not apply to a copy.
_INTERNAL_PROPERTIES = STAMP_KEYS | {
    "clusteringColumns",
    "COLUMN_STATS_ACCURATE",
    "EXTERNAL",
    "last_modified_by",
    "last_modified_time",
    "numFiles",
    "numRows",
    "rawDataSize",
    "totalSize",
    "transient_lastDdlTime",
}
_INTERNAL_PROPERTY_PREFIXES = ("spark.sql.", "tableferry.")

# Prefix of the table properties that streaming writers use to record their progress.
WRITER_PREFIX = "tableferry.writer."

# Metadata key for the declared type of a CHAR or VARCHAR column, which Spark reads as a string.
_DECLARED_TYPE_KEY = "__CHAR_VARCHAR_TYPE_STRING"

# Spark's metadata keys for a column's current default and its default when it was added.
_CURRENT_DEFAULT = "CURRENT_DEFAULT"
_FIRST_DEFAULT = "EXISTS_DEFAULT"


def get_user_properties(table: TableDefinition) -> dict[str, str]:
    """Return the user-defined table properties, excluding internal ones."""
    return {
        key: value
        for key, value in table.properties.items()
        if key not in _INTERNAL_PROPERTIES
        and not key.startswith(_INTERNAL_PROPERTY_PREFIXES)
    }


def get_clone_properties(table: TableDefinition) -> dict[str, str]:
    """Return the properties a clone inherits: user properties and streaming writer progress."""
    writer_progress = {
        k: v for k, v in table.properties.items() if k.startswith(WRITER_PREFIX)
    }
    return get_user_properties(table) | writer_progress


def derive_table_definition(
    source: TableDefinition, name: ObjectName, location: str | None
) -> TableDefinition:
    """Copy the source definition under a new name: external if given a location, else managed."""
    return replace(
        source,
        name=name,
        object_type=EXTERNAL if location else MANAGED,
        location=location,
        options={
            key: value for key, value in source.options.items() if key.lower() != "path"
        },
        properties=get_user_properties(source),
        comment=strip_comment_stamp(source.comment),
    )


def get_redacted_keys(table: TableDefinition) -> list[str]:
    """Return non-internal option and property keys that are redacted and so cannot be copied."""
    return [key for key in table.withheld if key not in _INTERNAL_PROPERTIES]


def format_redaction_note(source: TableDefinition) -> str:
    """Return a status suffix listing the redacted keys, or an empty string if there are none."""
    redacted_keys = ", ".join(get_redacted_keys(source))
    return (
        redacted_keys
        and f"; set by hand, as the catalog hides their values: {redacted_keys}"
    )


def create_table(
    spark: SparkSession, table: TableDefinition, columns: StructType | None
) -> None:
    """Create the table in its catalog, inferring the schema from its files if ``columns`` is None.

    A column's original default also applies to older files that lack the column, so each column is
    created with its original default and then altered to use the current one.
    """
    spark.sql(_build_create_statement(table, columns))
    for column in columns or ():
        current_default = column.metadata.get(_CURRENT_DEFAULT)
        if current_default != column.metadata.get(_FIRST_DEFAULT):
            clause = (
                "DROP DEFAULT"
                if current_default is None
                else f"SET DEFAULT {current_default}"
            )
            spark.sql(
                f"ALTER TABLE {table.name.sql} ALTER COLUMN {quote(column.name)} {clause}"
            )


def _build_create_statement(table: TableDefinition, columns: StructType | None) -> str:
    is_external = table.object_type == EXTERNAL
    clauses = [f"CREATE {'EXTERNAL ' if is_external else ''}TABLE {table.name.sql}"]
    if columns is not None:
        clauses.append(
            f"({StructType([_restore_declared_type(column) for column in columns]).toDDL()})"
        )
    if table.provider:
        clauses.append(f"USING {'.'.join(map(quote, table.provider.split('.')))}")
    if is_external:
        clauses.append(f"LOCATION {literal(table.location)}")
    if columns is None:
        return "\n".join(clauses)
    if table.options:
        clauses.append(f"OPTIONS {format_properties(table.options)}")
    if partitioning := [*map(quote, table.partition_columns), *table.transforms]:
        clauses.append(f"PARTITIONED BY ({', '.join(partitioning)})")
    elif table.clustering_columns:
        clauses.append(f"CLUSTER BY {format_column_list(table.clustering_columns)}")
    if table.buckets:
        clauses.append(f"CLUSTERED BY {format_column_list(table.buckets.columns)}")
        if table.buckets.sorted_by:
            clauses.append(f"SORTED BY {format_column_list(table.buckets.sorted_by)}")
        clauses.append(f"INTO {table.buckets.count} BUCKETS")
    if table.comment is not None:
        clauses.append(f"COMMENT {literal(table.comment)}")
    if table.collation:
        clauses.append(f"DEFAULT COLLATION {quote(table.collation)}")
    if table.properties:
        clauses.append(f"TBLPROPERTIES {format_properties(table.properties)}")
    return "\n".join(clauses)


def _restore_declared_type(column: StructField) -> StructField:
    declared_type = column.metadata.get(_DECLARED_TYPE_KEY)
    data_type = DataType.fromDDL(declared_type) if declared_type else column.dataType
    metadata = {
        key: value for key, value in column.metadata.items() if key != _CURRENT_DEFAULT
    }
    if _FIRST_DEFAULT in metadata:
        metadata[_CURRENT_DEFAULT] = metadata[_FIRST_DEFAULT]
    return StructField(column.name, data_type, column.nullable, metadata)


def set_properties(
    spark: SparkSession, name: ObjectName, values: Mapping[str, str]
) -> None:
    """Add or update the given table properties, leaving the others unchanged."""
    if values:
        spark.sql(
            f"ALTER TABLE {name.sql} SET TBLPROPERTIES {format_properties(values)}"
        )


def unset_properties(spark: SparkSession, name: ObjectName, *keys: str) -> None:
    """Remove the given table properties if they exist."""
    if keys_sql := ", ".join(map(literal, keys)):
        spark.sql(f"ALTER TABLE {name.sql} UNSET TBLPROPERTIES IF EXISTS ({keys_sql})")


def rename_table(spark: SparkSession, name: ObjectName, new_name: ObjectName) -> None:
    """Rename a table within its schema."""
    spark.sql(
        f"ALTER TABLE {name.sql} RENAME TO {quote(name.schema.name)}.{quote(new_name.name)}"
    )


def drop_table(spark: SparkSession, name: ObjectName) -> None:
    """Drop a table if it exists. The catalog deletes the data files only for managed tables."""
    spark.sql(f"DROP TABLE IF EXISTS {name.sql}")
