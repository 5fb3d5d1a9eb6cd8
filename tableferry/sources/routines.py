"""Discover the user-defined functions (UDFs) in a live schema and read their definitions.

Spark's catalog cannot store Python functions. Each definition is instead stored as a single-row
view in the same schema, which any session can read and which is replaced in a single operation.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tableferry.names import NameList, ObjectName, SchemaName
from tableferry.sources import catalog, session_catalog

SQL_SCALAR = "sql_scalar"
SQL_TABLE = "sql_table"
PYTHON = "python"
CLASS = "class"

PYTHON_SUFFIX = "python_function"

# The class name Spark registers for SQL functions; also the prefix of their property keys.
_SQL_FUNCTION_PREFIX = "sqlFunction."


@dataclass(frozen=True)
class FunctionDefinition:
    """A UDF definition. ``parameters`` and ``returns`` are SQL declarations, e.g. ``id INT``."""

    name: ObjectName
    kind: str
    parameters: str = ""
    returns: str | None = None
    body: str | None = None
    deterministic: bool | None = None
    comment: str | None = None
    context: catalog.SqlContext = catalog.SqlContext()
    class_name: str | None = None
    resources: tuple[tuple[str, str], ...] = ()


def list_function_names(spark: SparkSession, schema: SchemaName) -> list[str]:
    """List the names of the schema's SQL and class-backed functions, excluding temporary ones."""
    function_names = (
        row[0] for row in spark.sql(f"SHOW USER FUNCTIONS IN {schema.sql}").collect()
    )
    prefix = f"{schema}."
    return sorted(
        name.removeprefix(prefix) for name in function_names if name.startswith(prefix)
    )


def list_python_function_names(spark: SparkSession, schema: SchemaName) -> list[str]:
    """List the names of the Python functions stored in the schema."""
    view_names = [
        name
        for name in catalog.list_object_names(spark, schema)
        if name.endswith(PYTHON_SUFFIX)
    ]
    return [
        view.serves
        for view in catalog.describe_all(spark, schema, view_names)
        if view.serves
    ]


def discover_functions(
    spark: SparkSession, schema: str | SchemaName, names: NameList = None
) -> list[FunctionDefinition]:
    """Return a schema's UDF definitions sorted by name, optionally filtered to ``names``."""
    schema = SchemaName.parse(schema)
    readers = dict.fromkeys(
        list_python_function_names(spark, schema), describe_python_function
    )
    readers |= dict.fromkeys(list_function_names(spark, schema), describe_function)
    selected_names = catalog.select_names(readers, names, schema)
    return [readers[name](spark, schema.child(name)) for name in selected_names]


def describe_function(spark: SparkSession, name: ObjectName) -> FunctionDefinition:
    """Read the definition of a SQL or class-backed function."""
    lines = spark.sql(f"DESCRIBE FUNCTION EXTENDED {name.sql}").collect()
    fields = dict(line[0].partition(": ")[::2] for line in lines)
    if fields["Class"] != _SQL_FUNCTION_PREFIX:
        resources = session_catalog.get_function_resources(spark, name)
        return FunctionDefinition(
            name, CLASS, class_name=fields["Class"], resources=resources
        )

    metadata = json.loads(fields["Usage"])

    def get_properties(prefix: str) -> dict[str, str]:
        return {
            key.removeprefix(prefix): metadata[key]
            for key in metadata
            if key.startswith(prefix)
        }

    properties = get_properties(_SQL_FUNCTION_PREFIX)
    namespace = [
        metadata.get(f"catalogAndNamespace.part.{index}") for index in range(2)
    ]
    return FunctionDefinition(
        name,
        SQL_TABLE if properties["isTableFunc"] == "true" else SQL_SCALAR,
        parameters=properties.get("inputParam", ""),
        returns=properties["returnType"],
        body=properties.get("expression") or properties["query"],
        deterministic={"true": True, "false": False}.get(
            properties.get("deterministic")
        ),
        comment=properties.get("comment"),
        context=catalog.SqlContext(
            SchemaName(*namespace) if all(namespace) else None,
            get_properties("sqlConfig."),
        ),
    )


def describe_python_function(
    spark: SparkSession, name: ObjectName
) -> FunctionDefinition:
    """Read the stored definition of a Python function without executing its code."""
    (definition_row,) = spark.table(name.with_suffix(PYTHON_SUFFIX).sql).collect()
    return FunctionDefinition(name, PYTHON, **definition_row.asDict())
