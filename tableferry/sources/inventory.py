"""Read live catalog metadata into DataFrames with the same schema as exported metadata.

This lets every report in ``tableferry.plans`` run on either a live catalog or an export.
"""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.names import NameList, SchemaName
from tableferry.runtime import map_concurrently, create_local_dataframe
from tableferry.sources import storage
from tableferry.sources.catalog import (
    TableDefinition,
    select_names,
    discover_objects,
    list_schema_names,
)
from tableferry.sources.exports import OBJECTS_SCHEMA, SCHEMA
from tableferry.sources.routines import discover_functions

FUNCTIONS_SCHEMA = """
    function_name string, kind string, parameters string, returns string, body string,
    deterministic boolean, comment string, class_name string
"""


def inventory(
    spark: SparkSession,
    schema: str | SchemaName,
    names: NameList = None,
    *,
    views: bool | None = None,
    count_rows: bool = False,
    list_partitions: bool = False,
) -> DataFrame:
    """Return one row per object in a schema, optionally filtered by name or to views or tables.

    ``count_rows`` adds a ``row_count`` column, at the cost of one Spark job per object.
    ``known_partitions`` can be large, so it is null unless ``list_partitions`` is set.
    """

    def build_record(table: TableDefinition) -> dict[str, object]:
        return _record(table) | {
            "row_count": spark.table(table.name.sql).count() if count_rows else None,
            "known_partitions": (
                list_registered_partitions(spark, table) if list_partitions else None
            ),
        }

    records = map_concurrently(
        spark, build_record, discover_objects(spark, schema, names, views)
    )
    return create_local_dataframe(
        spark, records, OBJECTS_SCHEMA + (", row_count bigint" if count_rows else "")
    )


def function_inventory(
    spark: SparkSession, schema: str | SchemaName, names: NameList = None
) -> DataFrame:
    """Return one row per UDF in a schema with its full definition, optionally filtered by name."""
    records = (
        asdict(function) | {"function_name": function.name.name}
        for function in discover_functions(spark, schema, names)
    )
    return create_local_dataframe(spark, records, FUNCTIONS_SCHEMA)


def schema_inventory(
    spark: SparkSession, catalog: str, names: NameList = None
) -> DataFrame:
    """Return one row per schema in a catalog with its location, optionally filtered by name."""
    return create_local_dataframe(
        spark, _fetch_schema_records(spark, catalog, names), OBJECTS_SCHEMA
    )


def _fetch_schema_records(
    spark: SparkSession, catalog: str, names: NameList
) -> list[dict[str, str]]:
    def fetch_record(name: str) -> dict[str, str]:
        location = spark.catalog.getDatabase(SchemaName(catalog, name).sql).locationUri
        return {
            "full_name": name,
            "schema_name": name,
            "object_type": SCHEMA,
            "storage_location": location,
        }

    return map_concurrently(
        spark,
        fetch_record,
        select_names(list_schema_names(spark, catalog), names, catalog),
    )


def export_catalog(
    spark: SparkSession, catalog: str, path: str, schemas: NameList = None
) -> DataFrame:
    """Export metadata for all or selected schemas and their objects to a new directory.

    The output can serve as ``source_objects`` or ``target_objects`` in an export folder. Schemas
    are written one at a time to avoid loading the entire metastore into memory.
    """
    if not storage.is_missing_or_empty(spark, path):
        raise ValueError(f"{path} is not empty")
    for schema_record in _fetch_schema_records(spark, catalog, schemas):
        schema = SchemaName(catalog, schema_record["schema_name"])
        objects_df = inventory(spark, schema, list_partitions=True)
        objects_df = objects_df.unionByName(
            create_local_dataframe(spark, [schema_record], OBJECTS_SCHEMA)
        )
        objects_df.hint("rebalance").write.parquet(path, mode="append")
    return spark.read.schema(OBJECTS_SCHEMA).parquet(path)


def column_inventory(objects_df: DataFrame) -> DataFrame:
    """Return one row per top-level column, with partition/clustering flags and table metadata."""

    def is_listed_in(array_column: str) -> Column:
        return F.coalesce(
            F.array_contains(array_column, F.col("column.col_name")), F.lit(False)
        )

    return objects_df.select(
        "*", F.posexplode("column_defs").alias("place", "column")
    ).select(
        "schema_name",
        F.col("object_name").alias("table_name"),
        F.col("column.col_name").alias("column_name"),
        (F.col("place") + 1).alias("ordinal"),
        "column.data_type",
        F.col("column.col_comment").alias("column_comment"),
        is_listed_in("partition_columns").alias("is_partition"),
        is_listed_in("clustering_columns").alias("is_clustering"),
        "provider",
        "table_comment",
        "table_options",
        "table_properties",
    )


def list_registered_partitions(
    spark: SparkSession, table: TableDefinition
) -> list[str]:
    """List the partitions registered in the catalog, as paths such as ``area=north/day=1``."""
    if not table.has_catalog_partitions:
        return []
    return [row[0] for row in spark.sql(f"SHOW PARTITIONS {table.name.sql}").collect()]


def _record(table: TableDefinition) -> dict[str, object]:
    return {
        "full_name": f"{table.name.schema.name}.{table.name.name}",
        "schema_name": table.name.schema.name,
        "object_name": table.name.name,
        "object_type": table.object_type,
        "provider": table.provider,
        "storage_location": table.location,
        "column_defs": [asdict(column) for column in table.columns],
        "partition_columns": table.partition_columns,
        "clustering_columns": table.clustering_columns,
        "table_options": table.options,
        "table_properties": table.properties,
        "table_comment": table.comment,
        "view_text": table.view_text,
        "view_namespace": table.view_context.home and table.view_context.home.name,
        "owner_name": table.owner,
        "created_at": table.created_at,
    }
