"""Operations with no Spark SQL equivalent, implemented through the JVM session catalog.

These calls use internal APIs and do not work over Spark Connect, so they are isolated here.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any
from urllib.parse import unquote

from pyspark.sql import SparkSession

from tableferry.errors import MigrationError
from tableferry.names import SESSION_CATALOG, ObjectName
from tableferry.sources.catalog import TableDefinition


def mark_external(spark: SparkSession, table: ObjectName) -> None:
    """Convert a managed table to an external table, preserving its location and partitions."""
    catalog = _get_external_catalog(spark, table)
    metadata = catalog.getTable(table.schema.name, table.name)
    field_indices = range(metadata.productArity())
    fields = {
        metadata.productElementName(i): metadata.productElement(i)
        for i in field_indices
    }
    table_types = spark._jvm.org.apache.spark.sql.catalyst.catalog.CatalogTableType
    fields["tableType"] = table_types.EXTERNAL()
    catalog.alterTable(metadata.copy(*fields.values()))
    spark.catalog.refreshTable(table.sql)


def get_function_resources(
    spark: SparkSession, function: ObjectName
) -> tuple[tuple[str, str], ...]:
    """Return the type (JAR, FILE or ARCHIVE) and URI of a class-backed function's resources."""
    metadata = _get_external_catalog(spark, function).getFunction(
        function.schema.name, function.name
    )
    jvm_resources = metadata.resources()
    resources = (jvm_resources.apply(i) for i in range(jvm_resources.size()))
    return tuple(
        (item.resourceType().resourceType().upper(), item.uri()) for item in resources
    )


def iter_partition_locations(
    spark: SparkSession, table: TableDefinition
) -> Iterator[tuple[tuple[str | None, ...], str]]:
    """Yield the values and location of every registered partition, using one metastore call."""
    name = table.name
    jvm_partitions = _get_external_catalog(spark, name).listPartitions(
        name.schema.name, name.name, spark._jvm.scala.Option.empty()
    )
    for partition in spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        jvm_partitions
    ):
        values = tuple(map(partition.spec().apply, table.partition_columns))
        location = unquote(partition.location().toString()).replace(":///", ":/", 1)
        yield values, location.rstrip("/")


def count_parameters(spark: SparkSession, parameters: str) -> int:
    """Count the parameters declared in a SQL function's parameter list."""
    parser = spark._jsparkSession.sessionState().sqlParser()
    return parser.parseRoutineParam(parameters).length() if parameters.strip() else 0


def _get_external_catalog(spark: SparkSession, name: ObjectName) -> Any:
    if name.schema.catalog != SESSION_CATALOG:
        raise MigrationError(f"{name} is not in the session catalog")
    return spark._jsparkSession.sharedState().externalCatalog()
