"""Identify source tables that can be safely dropped after migration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.functions import graph, paths
from tableferry.functions.joins import lookup
from tableferry.names import SOURCE_CATALOG, TARGET_CATALOG
from tableferry.plans.drift import detect_table_drift
from tableferry.plans.jobs import find_dependent_jobs
from tableferry.plans.locations import with_folder
from tableferry.plans.views import (
    UNRESOLVED,
    extract_function_references,
    detect_view_drift,
    extract_view_references,
)
from tableferry.runtime import store, materialize_result
from tableferry.sources.exports import (
    MANAGED,
    VIEW,
    filter_tables_and_views,
    filter_tables,
)

_DEPENDENT_COUNT_COLUMNS = ("waiting_views", "reading_functions", "running_jobs")


def assess_table_retirement(
    source: DataFrame,
    target: DataFrame,
    mounts: DataFrame | None,
    job_exports: DataFrame,
    function_lines: DataFrame,
    catalog: str = SOURCE_CATALOG,
    target_catalog: str = TARGET_CATALOG,
) -> DataFrame:
    """Return each source table's ``target_state``, dependent counts and ``can_drop`` flag.

    A table can be dropped if its target's format and columns are ``in_sync`` and all of these
    counts are zero:

    - ``waiting_views``: active views that reference it. A target view is active if it references
      the source catalog. A source view is active if it has no in-sync target, or if a function, an
      unpaused job or an active view references it, directly or transitively.
    - ``reading_functions``: SQL functions that reference it. An unqualified name with an unknown
      schema counts toward every table with that name.
    - ``running_jobs``: unpaused jobs that reference it.
    - ``endangered_tables``: other tables in either catalog with files under its folder. This only
      applies to managed tables, since dropping one deletes its folder.
    """
    dependent_counts = materialize_result(
        source.sparkSession,
        lambda: _count_dependents(
            source, target, job_exports, function_lines, catalog, target_catalog
        ),
    )
    tables = with_folder(filter_tables(source), mounts).select(
        "full_name", "object_type", "folder"
    )
    tables_per_folder = (
        tables.select("folder")
        .union(with_folder(filter_tables(target), mounts).select("folder"))
        .select(F.explode(paths.enclosing_folders(F.col("folder"))).alias("folder"))
        .groupBy("folder")
        .agg(F.count("*").alias("residents"))
    )
    at_risk_count = F.when(F.col("object_type") == MANAGED, F.col("residents") - 1)
    blocker_columns = (*_DEPENDENT_COUNT_COLUMNS, "endangered_tables")
    has_no_blockers = F.greatest(*blocker_columns) == 0
    return (
        lookup(tables, tables_per_folder, "folder")
        .withColumn("endangered_tables", at_risk_count)
        .join(detect_table_drift(source, target), "full_name")
        .join(dependent_counts, "full_name", "left")
        .select("full_name", F.col("reason").alias("target_state"), *blocker_columns)
        .fillna(0)
        .withColumn("can_drop", (F.col("target_state") == "in_sync") & has_no_blockers)
    )


def _count_dependents(
    source: DataFrame,
    target: DataFrame,
    job_exports: DataFrame,
    function_lines: DataFrame,
    catalog: str,
    target_catalog: str,
) -> DataFrame:
    """Count the dependent views, functions and jobs for each table or view still in use."""
    view_label, function_label, job_label = map(F.lit, _DEPENDENT_COUNT_COLUMNS)
    objects = filter_tables_and_views(source)
    referenced_name = F.col("referenced_name")
    unqualified_name_lookup = objects.select(
        F.lit(UNRESOLVED).alias("referenced_type"),
        F.lower("object_name").alias("referenced_name"),
        "full_name",
    )
    function_refs = (
        extract_function_references(function_lines, source, target, catalog)
        .join(unqualified_name_lookup, ["referenced_type", "referenced_name"], "left")
        .select(F.coalesce("full_name", referenced_name), function_label, "function_id")
        .distinct()
        .drop("function_id")
    )
    target_view_refs = (
        extract_view_references(target, target_catalog)
        .filter(referenced_name.startswith(f"{catalog}."))
        .select(F.substr(referenced_name, F.lit(len(catalog) + 2)), view_label)
    )
    job_refs = find_dependent_jobs(job_exports, objects, catalog).select(
        "full_name", job_label
    )
    combined_refs = function_refs.union(target_view_refs).union(job_refs)
    direct_refs = store(combined_refs.toDF("full_name", "user")).rows

    source_view_refs = store(extract_view_references(source, catalog)).rows
    unmigrated_views = detect_view_drift(
        source, target, catalog, target_catalog
    ).filter("reason != 'in_sync'")
    active_objects = graph.find_reachable_nodes(
        starts=direct_refs.select("full_name").union(
            unmigrated_views.select("full_name")
        ),
        links=source_view_refs.filter(F.col("referenced_type") == VIEW).select(
            "view_name", referenced_name
        ),
    )
    active_view_refs = lookup(
        source_view_refs, active_objects.toDF("view_name"), "view_name", "left_semi"
    )
    return (
        direct_refs.union(active_view_refs.select(referenced_name, view_label))
        .groupBy("full_name")
        .agg(
            *(
                F.count_if(F.col("user") == kind).alias(kind)
                for kind in _DEPENDENT_COUNT_COLUMNS
            )
        )
    )
