"""Write the statements that re-create exported tables and functions in the target catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.mounts import is_internal_path, resolve_mounts
from tableferry.functions.sqltext import escape_sql_string, first_match, replace_catalog
from tableferry.names import SOURCE_CATALOG, TARGET_CATALOG
from tableferry.runs import FAILED, SUCCESS
from tableferry.sources.create_statements import (
    STRING_CONTENT,
    mask_parenthesized_text,
    build_clause_prefix_pattern,
)
from tableferry.sources.exports import qualify_with_catalog
from tableferry.sources.function_output import (
    parse_function_descriptions,
    extract_signature_entries,
)

_IDENTIFIER = r"(?:\w++|`\w++`)"
_CREATE_TABLE = rf"(?s)^CREATE TABLE ({_IDENTIFIER}(?:\.{_IDENTIFIER}){{1,2}})( \(.*)"


def _concat_parts(*parts: Column | str) -> Column:
    """Concatenate string literals and columns. The result is null if any column is null."""
    return F.concat(*(F.lit(part) for part in parts))


def _replace_catalog(catalog: str, name: Column) -> Column:
    return qualify_with_catalog(catalog, F.substring_index(name, ".", -2))


def retarget_table_statements(
    statements: DataFrame,
    mounts: DataFrame | None,
    target_catalog: str = TARGET_CATALOG,
) -> DataFrame:
    """Rewrite the name and storage path in each ``CREATE TABLE``, leaving the rest unchanged.

    Tables on platform-internal storage get a null ``target_ddl`` because their data must be copied.
    """
    ddl_body = F.col("rest")
    location = F.col("location")
    location_pattern = (
        f"(?s)^({build_clause_prefix_pattern('LOCATION')}){STRING_CONTENT}"
    )
    table_name = F.replace(
        F.regexp_extract("createtab_stmt", _CREATE_TABLE, 1), F.lit("`")
    )
    parsed_statements = (
        statements.filter(F.col("createtab_stmt").rlike(_CREATE_TABLE))
        .withColumn("target_name", _replace_catalog(target_catalog, table_name))
        .withColumn("rest", F.regexp_extract("createtab_stmt", _CREATE_TABLE, 2))
        .withColumn("outline", mask_parenthesized_text(ddl_body))
        .withColumn(
            "quote_at", F.length(first_match(F.col("outline"), location_pattern, 1)) + 1
        )
        .withColumn("location", first_match(F.col("outline"), location_pattern, 2))
    )
    if mounts is not None:
        mounts = mounts.select(
            *(escape_sql_string(F.col(name)).alias(name) for name in mounts.columns)
        )
    outcome = (
        F.when(location.isNull(), "no_location")
        .when(F.col("mount_point").isNotNull(), "mounted")
        .when(is_internal_path(location), "needs_copy")
        .otherwise("direct")
    )
    rewritten_body = _concat_parts(
        F.left(ddl_body, F.col("quote_at")),
        F.col("storage_path"),
        F.substr(ddl_body, F.col("quote_at") + F.length(location) + 1),
    )
    statement = _concat_parts(
        "CREATE TABLE ", F.col("target_name"), F.coalesce(rewritten_body, ddl_body)
    )
    return (
        resolve_mounts(parsed_statements, "location", mounts)
        .withColumn("outcome", outcome)
        .withColumn("target_ddl", F.when(F.col("outcome") != "needs_copy", statement))
        .select("statement_id", "target_name", "outcome", "target_ddl")
    )


def build_function_statements(
    lines: DataFrame,
    source_catalog: str = SOURCE_CATALOG,
    target_catalog: str = TARGET_CATALOG,
) -> DataFrame:
    """Build the DDL for each function, marking it FAILED if its description lacks a required field."""
    kind, body = F.col("kind"), F.col("body")
    returns_clause = F.when(
        F.col("function_type") == "TABLE",
        _concat_parts(" RETURNS TABLE (", _format_declarations("returns"), ")"),
    ).otherwise(_concat_parts(" RETURNS ", F.get("returns", 0)))
    characteristics = F.concat_ws(
        "",
        _concat_parts(" COMMENT '", escape_sql_string(F.col("function_comment")), "'"),
        F.when(F.col("is_deterministic"), " DETERMINISTIC"),
        F.when(~F.col("is_deterministic"), " NOT DETERMINISTIC"),
    )
    body_clause = F.when(
        kind == "python", _concat_parts(" LANGUAGE PYTHON AS $$\n", body, "\n$$")
    ).otherwise(
        _concat_parts(" RETURN ", replace_catalog(body, source_catalog, target_catalog))
    )
    definition = F.when(
        kind == "class", _concat_parts(" AS '", F.col("class_name"), "'")
    ).when(
        F.size("returns") > 0,
        _concat_parts(
            "(",
            _format_declarations("input"),
            ")",
            returns_clause,
            characteristics,
            body_clause,
        ),
    )
    target_name = _replace_catalog(target_catalog, F.col("function_name"))
    status = F.when(F.col("statement_text").isNull(), FAILED).otherwise(SUCCESS)
    return (
        parse_function_descriptions(lines)
        .join(_collect_signatures(lines), "function_id", "left")
        .withColumn(
            "statement_text",
            _concat_parts("CREATE OR REPLACE FUNCTION ", target_name, definition),
        )
        .select("function_id", status.alias("status"), "statement_text")
    )


def _collect_signatures(lines: DataFrame) -> DataFrame:
    """Collect ordered ``input`` and ``returns`` arrays per function, bounded in size by its DDL."""

    def collect_entries(section: str) -> Column:
        entry = F.when(F.col("section") == section, F.struct("line_no", "entry_text"))
        return F.sort_array(F.collect_list(entry))["entry_text"].alias(section)

    return (
        extract_signature_entries(lines)
        .groupBy("function_id")
        .agg(collect_entries("input"), collect_entries("returns"))
    )


def _format_declarations(entries_col: str) -> Column:
    """Join entries into a declaration list, restoring the COMMENT keyword that DESCRIBE omits."""
    return F.concat_ws(
        ", ",
        F.transform(
            entries_col,
            lambda text: F.regexp_replace(text, r"(?s)^(.*?) '", "$1 COMMENT '"),
        ),
    )
