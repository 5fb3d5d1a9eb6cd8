"""Migrate entire schemas in a single run."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tableferry.names import MigrationRoute, SchemaName
from tableferry.operators.clone import CloneOptions, build_clone_steps
from tableferry.operators.register import Registration, build_register_steps
from tableferry.operators.repoint import ReferenceRewriter, sort_by_dependencies
from tableferry.operators.routines import build_function_steps
from tableferry.operators.views import build_view_steps
from tableferry.runs import RunLog, Step, run_steps
from tableferry.sources.catalog import discover_objects
from tableferry.sources.exports import EXTERNAL, MANAGED, VIEW
from tableferry.sources.routines import discover_functions


def migrate_schema(
    spark: SparkSession,
    source_schema: str,
    target_catalog: str,
    target_schema: str | None = None,
    *,
    moved_schemas: Mapping[str, str] | None = None,
    mounts: DataFrame | None = None,
    copy_files: bool = False,
    parallel: int = 1,
    log: RunLog | None = None,
) -> DataFrame:
    """Clone managed tables, register external tables, then re-create functions and views.

    Objects are migrated in dependency order. Tables and views are verified by columns and row
    count. The run stops at the first failure; with a ``log``, the next run resumes from there.
    See ``clone_tables`` for ``copy_files`` and ``migrate_views`` for ``moved_schemas``.
    """
    route = MigrationRoute.between(source_schema, target_catalog, target_schema)
    steps = _steps(
        spark, [ReferenceRewriter.along(route, moved_schemas)], mounts, copy_files
    )
    return run_steps(spark, steps, log, parallel=parallel)


def migrate_schemas(
    spark: SparkSession,
    schemas: Mapping[str, str],
    *,
    mounts: DataFrame | None = None,
    copy_files: bool = False,
    parallel: int = 1,
    log: RunLog | None = None,
) -> DataFrame:
    """Migrate multiple schemas as in ``migrate_schema``, each to a distinct target.

    Views and functions may have cross-schema dependencies in any direction. References to mapped
    schemas are rewritten and all others are left unchanged. A schema mapped to itself is not
    migrated. The order of the mapping does not matter.
    """
    schema_mapping = {
        SchemaName.parse(old): SchemaName.parse(new) for old, new in schemas.items()
    }
    routes = [
        MigrationRoute(source, target)
        for source, target in sorted(schema_mapping.items())
        if source != target
    ]
    if not routes:
        raise ValueError("there is no schema to move")
    ((schema, occurrences),) = Counter(
        [*schema_mapping, *(route.target for route in routes)]
    ).most_common(1)
    if occurrences > 1:
        raise ValueError(f"{schema} is a target twice, or both a source and a target")
    rewriters = [
        ReferenceRewriter(route, schema_mapping, moves_catalog=False)
        for route in routes
    ]
    return run_steps(
        spark, _steps(spark, rewriters, mounts, copy_files), log, parallel=parallel
    )


def _steps(
    spark: SparkSession,
    rewriters: list[ReferenceRewriter],
    mounts: DataFrame | None,
    copy_files: bool,
) -> list[Step]:
    table_steps, sql_steps = [], {}
    for rewriter in rewriters:
        route = rewriter.route
        objects = discover_objects(spark, route.source)
        managed_tables, external_tables, views = (
            [obj for obj in objects if obj.object_type == object_type]
            for object_type in (MANAGED, EXTERNAL, VIEW)
        )
        table_steps += build_clone_steps(
            spark, route, managed_tables, CloneOptions(copy_files)
        )
        table_steps += build_register_steps(
            spark, route, external_tables, Registration.apply, mounts
        )
        sql_steps |= build_function_steps(
            spark, rewriter, discover_functions(spark, route.source)
        )
        sql_steps |= build_view_steps(spark, rewriter, views, count_rows=True)
    return table_steps + sort_by_dependencies(sql_steps)
