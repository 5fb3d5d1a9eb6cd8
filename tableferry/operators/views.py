"""Re-create views in the target so that they reference the migrated tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tableferry.errors import MigrationError
from tableferry.names import (
    STAGING_SUFFIX,
    NameList,
    ObjectName,
    MigrationRoute,
    format_properties,
    literal,
    quote,
)
from tableferry.operators import ddl
from tableferry.operators.repoint import Body, ReferenceRewriter, sort_by_dependencies
from tableferry.reconcile.verify import assert_copy, assert_same_columns
from tableferry.runs import Outcome, RunLog, Step, wait_for_previous_steps, run_steps
from tableferry.sources.catalog import (
    TableDefinition,
    discover_objects,
    find,
    find_helper,
    build_helper_properties,
)
from tableferry.sources.exports import VIEW

# Spark's non-default WITH SCHEMA modes, which control how a view handles upstream schema changes.
_SCHEMA_MODES = ("BINDING", "TYPE EVOLUTION", "EVOLUTION")


def migrate_views(
    spark: SparkSession,
    source_schema: str,
    target_catalog: str,
    target_schema: str | None = None,
    *,
    views: NameList = None,
    moved_schemas: Mapping[str, str] | None = None,
    count_rows: bool = False,
    parallel: int = 1,
    log: RunLog | None = None,
) -> DataFrame:
    """Migrate a schema's views: create missing ones, replace drifted ones and skip those in sync.

    Views are migrated in dependency order, preserving aliases and comments. Each is first validated
    under a staging name: it must not reference migrated source objects and must match the source's
    columns. ``count_rows`` also compares row counts, which executes both views. The run stops at
    the first failure.

    ``moved_schemas`` maps other schemas that the views reference to their targets. Map a schema to
    itself to keep reading from it even though its tables have been copied.
    """
    route = MigrationRoute.between(source_schema, target_catalog, target_schema)
    sources = discover_objects(spark, route.source, views, views=True)
    steps = build_view_steps(
        spark, ReferenceRewriter.along(route, moved_schemas), sources, count_rows
    )
    return run_steps(spark, sort_by_dependencies(steps), log, parallel=parallel)


def build_view_steps(
    spark: SparkSession,
    repointer: ReferenceRewriter,
    sources: list[TableDefinition],
    count_rows: bool,
) -> dict[Step, Body]:
    """Build one step per view, mapped to the SQL body used for dependency ordering."""
    steps = {}
    for view, target_name in zip(
        sources, repointer.route.targets([view.name for view in sources])
    ):
        run = partial(_migrate_view, spark, repointer, view, target_name, count_rows)
        body = Body(view.view_text, view.view_context.home or view.name.schema)
        steps[Step(VIEW, view.name, target_name, "recreate", run)] = body
    return steps


def _migrate_view(
    spark: SparkSession,
    repointer: ReferenceRewriter,
    view: TableDefinition,
    name: ObjectName,
    count_rows: bool,
) -> Outcome:
    existing = find(spark, name)
    if existing and not existing.is_view:
        raise MigrationError(f"{name} exists and is not a view")
    rewritten_sql = repointer.text(view.view_text)
    staging_name = name.with_suffix(STAGING_SUFFIX)
    find_helper(spark, staging_name, name)
    try:
        with repointer.like(spark, view.view_context):
            desired = _align_column_aliases(
                spark, replace(view, view_text=rewritten_sql)
            )
            spark.sql(
                _build_create_statement(
                    replace(
                        desired,
                        name=staging_name,
                        properties=build_helper_properties(name),
                    )
                )
            )
            source_df = spark.table(view.name.sql)
            staging_df = spark.table(staging_name.sql)
        repointer.check_reads(spark, f"TABLE {staging_name.sql}")
        assert_same_columns(source_df.schema, staging_df.schema)
        row_count = assert_copy(source_df, staging_df) if count_rows else None
    finally:
        spark.sql(f"DROP VIEW IF EXISTS {staging_name.sql}")

    reason = _detect_drift(existing, desired, repointer)
    if reason != "in_sync":
        wait_for_previous_steps()
        target_definition = replace(
            desired, name=name, properties=ddl.get_user_properties(view)
        )
        with repointer.like(spark, view.view_context):
            spark.sql(_build_create_statement(target_definition))
    action = {"missing": "create", "in_sync": "none"}.get(reason, "replace")
    return Outcome.verified(
        row_count, "reads nothing that has moved", action=action, reason=reason
    )


def _detect_drift(
    existing: TableDefinition | None,
    desired: TableDefinition,
    repointer: ReferenceRewriter,
) -> str:
    def get_aliases_and_comments(view: TableDefinition) -> list[object]:
        return [
            view.comment,
            *((column.col_name, column.col_comment) for column in view.columns),
        ]

    if existing is None:
        return "missing"
    if existing.view_text != desired.view_text:
        return "text_changed"
    default_schema = existing.view_context.home
    if default_schema and repointer.destination(default_schema) != default_schema:
        return "reads_source"
    return (
        "in_sync"
        if get_aliases_and_comments(existing) == get_aliases_and_comments(desired)
        else "labels_changed"
    )


def _align_column_aliases(
    spark: SparkSession, view: TableDefinition
) -> TableDefinition:
    """Align the view's positional column aliases with the current output of its query.

    The output of ``SELECT *`` changes when a table is repartitioned (column order) or gains
    columns. The view's schema was fixed at creation, so only its original columns are kept.
    """
    output_columns = spark.sql(view.view_text).columns
    columns_by_output = dict(zip(view.view_outputs, view.columns))
    if sorted(columns_by_output) == sorted(output_columns):
        return replace(
            view, columns=tuple(columns_by_output[output] for output in output_columns)
        )
    if columns_by_output and set(columns_by_output) < set(output_columns):
        select_list = ", ".join(map(quote, view.view_outputs))
        return replace(
            view, view_text=f"SELECT {select_list} FROM (\n{view.view_text}\n)"
        )
    return view


def _build_create_statement(view: TableDefinition) -> str:
    def format_comment(comment: str | None) -> str:
        return "" if comment is None else f" COMMENT {literal(comment)}"

    aliases = ", ".join(
        quote(c.col_name) + format_comment(c.col_comment) for c in view.columns
    )
    # Omit the alias list in EVOLUTION mode, as it would stop Spark from adding new columns.
    clauses = "" if view.view_schema_mode == "EVOLUTION" else f"({aliases})"
    clauses += format_comment(view.comment)
    if view.collation:
        clauses += f" DEFAULT COLLATION {quote(view.collation)}"
    if view.view_schema_mode in _SCHEMA_MODES:
        clauses += f" WITH SCHEMA {view.view_schema_mode}"
    if view.properties:
        clauses += f" TBLPROPERTIES {format_properties(view.properties)}"
    return f"CREATE OR REPLACE VIEW {view.name.sql} {clauses} AS {view.view_text}"
