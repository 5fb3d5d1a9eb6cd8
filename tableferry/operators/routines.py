"""Re-create UDFs in the target: SQL scalar, SQL table-valued, Python and class-backed."""

from __future__ import annotations

import ast
import uuid
from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tableferry.errors import VerificationError
from tableferry.names import (
    NameList,
    ObjectName,
    MigrationRoute,
    format_properties,
    literal,
    quote,
    require_non_empty,
)
from tableferry.operators.repoint import Body, ReferenceRewriter, sort_by_dependencies
from tableferry.runs import Outcome, RunLog, Step, wait_for_previous_steps, run_steps
from tableferry.runtime import current_schema
from tableferry.sources import session_catalog
from tableferry.sources.catalog import build_helper_properties
from tableferry.sources.routines import (
    CLASS,
    PYTHON,
    PYTHON_SUFFIX,
    SQL_TABLE,
    FunctionDefinition,
    describe_function,
    describe_python_function,
    discover_functions,
)

UDF = "UDF"


def migrate_functions(
    spark: SparkSession,
    source_schema: str,
    target_catalog: str,
    target_schema: str,
    *,
    functions: NameList = None,
    target_function: str | None = None,
    moved_schemas: Mapping[str, str] | None = None,
    log: RunLog | None = None,
) -> DataFrame:
    """Create or replace all of a schema's UDFs, or the listed ones, in the target.

    Parameters, defaults, return types, comments, determinism and resources are preserved. SQL
    bodies are rewritten for the target and must not reference migrated source objects. See
    ``migrate_views`` for ``moved_schemas``. Stored Python code is never executed. The run stops at
    the first failure.
    """
    route = MigrationRoute.between(
        source_schema, target_catalog, require_non_empty(target_schema, "target schema")
    )
    sources = discover_functions(spark, route.source, functions)
    steps = build_function_steps(
        spark, ReferenceRewriter.along(route, moved_schemas), sources, target_function
    )
    return run_steps(spark, sort_by_dependencies(steps), log)


def build_function_steps(
    spark: SparkSession,
    repointer: ReferenceRewriter,
    sources: list[FunctionDefinition],
    new_name: str | None = None,
) -> dict[Step, Body]:
    """Build one step per function, mapped to the SQL body used for dependency ordering."""
    steps = {}
    for source, target_name in zip(
        sources, repointer.route.targets([f.name for f in sources], new_name)
    ):
        is_sql = source.kind not in (PYTHON, CLASS)
        target_body = repointer.text(source.body) if is_sql else source.body
        target_definition = replace(source, name=target_name, body=target_body)
        run = partial(_migrate_function, spark, repointer, target_definition)
        source_body = Body(
            source.body if is_sql else "", source.context.home or source.name.schema
        )
        steps[Step(UDF, source.name, target_name, "recreate", run)] = source_body
    return steps


def _migrate_function(
    spark: SparkSession, repointer: ReferenceRewriter, wanted: FunctionDefinition
) -> Outcome:
    wait_for_previous_steps()
    with repointer.like(spark, wanted.context):
        if wanted.kind not in (PYTHON, CLASS):
            _validate_references(spark, repointer, wanted)
        spark.sql(create_statement(wanted))
    read_definition = (
        describe_python_function if wanted.kind == PYTHON else describe_function
    )
    if replace(read_definition(spark, wanted.name), context=wanted.context) != wanted:
        raise VerificationError(f"{wanted.name} does not read back as it was defined")
    return Outcome(f"re-created as a {wanted.kind} function", action="replace")


def _validate_references(
    spark: SparkSession, repointer: ReferenceRewriter, function: FunctionDefinition
) -> None:
    """Validate the function's references by analysing a call to a temporary copy of it."""
    temp_name = f"tableferry_{uuid.uuid4().hex}"
    spark.sql(f"CREATE TEMPORARY FUNCTION {temp_name}{_build_sql_definition(function)}")
    try:
        null_args = ", ".join(
            ["NULL"] * session_catalog.count_parameters(spark, function.parameters)
        )
        query = f"SELECT {'* FROM' if function.kind == SQL_TABLE else ''} {temp_name}({null_args})"
        repointer.check_reads(spark, query)
    finally:
        spark.sql(f"DROP TEMPORARY FUNCTION {temp_name}")


def create_statement(function: FunctionDefinition) -> str:
    """Build the DDL to create or replace a function, or the view storing a Python definition."""
    if function.kind == PYTHON:
        return _build_definition_view_statement(function)
    prefix = f"CREATE OR REPLACE FUNCTION {function.name.sql}"
    if function.kind == CLASS:
        resources = ", ".join(
            f"{kind} {literal(uri)}" for kind, uri in function.resources
        )
        return f"{prefix} AS {literal(function.class_name)}" + (
            resources and f" USING {resources}"
        )
    return prefix + _build_sql_definition(function)


def _build_sql_definition(function: FunctionDefinition) -> str:
    """Build the clauses that follow the name in a SQL function's CREATE FUNCTION statement."""
    return_type = (
        f"TABLE ({function.returns})"
        if function.kind == SQL_TABLE
        else function.returns
    )
    clauses = [f"({function.parameters})", f"RETURNS {return_type}"]
    if function.deterministic is not None:
        clauses.append(
            "DETERMINISTIC" if function.deterministic else "NOT DETERMINISTIC"
        )
    if function.comment is not None:
        clauses.append(f"COMMENT {literal(function.comment)}")
    return "\n".join([*clauses, f"RETURN {function.body}"])


def _build_definition_view_statement(function: FunctionDefinition) -> str:
    string_fields = ("parameters", "returns", "body", "comment")
    values = [
        f"cast({literal(getattr(function, name))} AS string)" for name in string_fields
    ]
    deterministic = "NULL" if function.deterministic is None else function.deterministic
    return (
        f"CREATE OR REPLACE VIEW {function.name.with_suffix(PYTHON_SUFFIX).sql} "
        f"({', '.join(map(quote, string_fields))}, `deterministic`) "
        f"TBLPROPERTIES {format_properties(build_helper_properties(function.name))} "
        f"AS VALUES ({', '.join(values)}, cast({deterministic} AS boolean))"
    )


def define_python_function(
    spark: SparkSession,
    name: str | ObjectName,
    parameters: str,
    returns: str,
    body: str,
    *,
    comment: str | None = None,
    deterministic: bool | None = None,
) -> None:
    """Store a Python function definition in its schema, replacing any existing definition."""
    definition = FunctionDefinition(
        ObjectName.parse(name),
        PYTHON,
        parameters,
        returns,
        body,
        deterministic,
        comment,
    )
    spark.sql(create_statement(definition))


def load_python_function(
    spark: SparkSession, name: str | ObjectName, udf_name: str | None = None
) -> str:
    """Register a stored Python function as a session UDF and return its registered name.

    Queries will execute the stored code, so only load from trusted schemas. Session UDF names
    cannot be qualified, so ``schema.function`` is registered as ``schema_function`` by default.
    """
    definition = describe_python_function(spark, ObjectName.parse(name))
    udf = F.udf(_compile_python_function(definition), definition.returns, useArrow=True)
    if definition.deterministic is False:
        udf = udf.asNondeterministic()
    udf_name = udf_name or f"{definition.name.schema.name}_{definition.name.name}"
    spark.udf.register(udf_name, udf)
    return udf_name


def _compile_python_function(definition: FunctionDefinition) -> Callable[..., object]:
    """Wrap the body in a ``def`` without re-indenting it, which would alter multi-line strings."""
    param_names = (
        StructType.fromDDL(definition.parameters).names
        if definition.parameters.strip()
        else []
    )
    module = ast.parse(f"def stored({', '.join(param_names)}): pass")
    is_indented = definition.body.lstrip("\r\n")[:1].isspace()
    module.body[0].body = ast.parse(
        ("if True:\n" if is_indented else "") + definition.body
    ).body
    namespace: dict[str, Callable[..., object]] = {}
    exec(compile(module, f"<{definition.name}>", "exec"), namespace)
    return namespace["stored"]


def call_table_function(
    spark: SparkSession, name: str | ObjectName, *arguments: object
) -> DataFrame:
    """Call a SQL table function from its own schema, as Spark cannot call it by qualified name."""
    name = ObjectName.parse(name)
    placeholders = ", ".join("?" * len(arguments))
    with current_schema(spark, name.schema):
        return spark.sql(
            f"SELECT * FROM {quote(name.name)}({placeholders})", args=list(arguments)
        )
