"""Plan view migration: rewrite view SQL, resolve dependencies and determine creation order."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions import graph, sqltext
from tableferry.functions.joins import lookup
from tableferry.functions.rows import digest
from tableferry.names import SOURCE_CATALOG, TARGET_CATALOG
from tableferry.runtime import store, materialize_result
from tableferry.sources.exports import (
    VIEW,
    flag_known,
    is_table,
    filter_by_type,
    filter_tables_and_views,
    filter_tables,
)
from tableferry.sources.function_output import parse_function_descriptions

FOREIGN = "FOREIGN"
MISSING = "MISSING"
UNRESOLVED = "UNRESOLVED"


def rewrite_view_references(
    objects: DataFrame,
    source_catalog: str = SOURCE_CATALOG,
    target_catalog: str = TARGET_CATALOG,
) -> DataFrame:
    """Rewrite each view's SQL for the target catalog and count the replaced references."""
    view_text = F.col("view_text")
    return filter_by_type(objects, VIEW).select(
        "full_name",
        sqltext.replace_catalog(view_text, source_catalog, target_catalog).alias(
            "target_text"
        ),
        sqltext.count_catalog_references(view_text, source_catalog).alias("replaced"),
    )


def detect_view_drift(
    source: DataFrame,
    target: DataFrame,
    source_catalog: str = SOURCE_CATALOG,
    target_catalog: str = TARGET_CATALOG,
) -> DataFrame:
    """Compare each source view with its target and return the required action and the reason."""

    def is_null_or_empty(col_name: str) -> Column:
        return F.col(col_name).isNull() | (F.col(col_name) == "")

    def build_decision(reason: str, action: str) -> Column:
        return F.struct(F.lit(reason).alias("reason"), F.lit(action).alias("action"))

    decision = (
        F.when(
            is_null_or_empty("target_text"), build_decision("no_source_text", "fail")
        )
        .when(F.col("object_type").isNull(), build_decision("missing", "create"))
        .when(F.col("object_type") != VIEW, build_decision("not_a_view", "fail"))
        .when(is_null_or_empty("view_text"), build_decision("no_target_text", "fail"))
        .when(
            F.col("view_text") != F.col("target_text"),
            build_decision("text_changed", "replace"),
        )
        .otherwise(build_decision("in_sync", "none"))
    )
    return (
        rewrite_view_references(source, source_catalog, target_catalog)
        .join(target, "full_name", "left")
        .select("full_name", decision.alias("decision"))
        .select("full_name", "decision.*")
    )


def extract_view_references(
    objects: DataFrame, catalog: str = SOURCE_CATALOG
) -> DataFrame:
    """Return each view's references and their types, including FOREIGN (other catalog) and MISSING."""
    views = filter_by_type(objects, VIEW).select(
        F.col("full_name").alias("view_name"),
        F.col("view_text").alias("text"),
        F.coalesce("view_namespace", "schema_name").alias("home"),
    )
    return _extract_references(views, "view_name", objects, catalog)


def extract_function_references(
    lines: DataFrame,
    source: DataFrame,
    target: DataFrame,
    catalog: str = SOURCE_CATALOG,
) -> DataFrame:
    """Return the objects each SQL function references and whether they exist in the target.

    A function can be re-created only once all its dependencies exist. If its name is missing, its
    default schema is unknown, so unqualified references are returned as written and marked UNRESOLVED.
    """
    schema_name = F.try_element_at(F.split("function_name", r"\."), F.lit(-2))
    functions = (
        parse_function_descriptions(lines)
        .filter(F.col("kind").isin("sql_scalar", "sql_table"))
        .select(
            "function_id",
            F.col("body").alias("text"),
            F.lower(schema_name).alias("home"),
        )
    )
    references = _extract_references(functions, "function_id", source, catalog)
    flagged_references = flag_known(
        references, "referenced_name", filter_tables_and_views(target), "in_target"
    )
    return flagged_references.select(*references.columns, "in_target")


def _extract_references(
    definitions: DataFrame, id_col: str, objects: DataFrame, catalog: str
) -> DataFrame:
    """Extract the references in each SQL ``text``, using ``home`` as the default schema."""
    catalog_pattern = rf"^{re.escape(catalog)}\.(?=\w++\.\w++$)"

    def resolve_reference(name: Column) -> Column:
        stripped_name = F.regexp_replace(name, catalog_pattern, "")
        full_name = F.when(name.contains("."), stripped_name).otherwise(
            F.concat_ws(".", "home", name)
        )
        return F.struct(
            full_name.alias("referenced_name"),
            stripped_name.like("%.%.%").alias("is_foreign"),
        )

    names = F.array_distinct(
        F.transform(sqltext.extract_table_references(F.col("code")), resolve_reference)
    )
    references = definitions.withColumn(
        "code", sqltext.normalize_sql(F.col("text"))
    ).select(id_col, F.inline(names))
    object_types = objects.select(
        F.col("full_name").alias("referenced_name"), "object_type"
    )
    referenced_type = (
        F.when(F.col("is_foreign"), FOREIGN)
        .when(~F.col("referenced_name").contains("."), UNRESOLVED)
        .otherwise(F.coalesce("object_type", F.lit(MISSING)))
    )
    return lookup(references, object_types, "referenced_name").select(
        id_col, "referenced_name", referenced_type.alias("referenced_type")
    )


def build_view_nodes(
    objects: DataFrame, references: DataFrame, level: Column
) -> DataFrame:
    """Build one ``node`` per view, with its upstream views in ``inputs`` (bounded by its SQL length).

    ``level`` is an aggregate expression over the view's references.
    """
    upstream_view = F.when(F.col("referenced_type") == VIEW, F.col("referenced_name"))
    return (
        filter_by_type(objects, VIEW)
        .join(references, F.col("full_name") == F.col("view_name"), "left")
        .groupBy(F.col("full_name").alias("node"))
        .agg(level.alias("level"), F.collect_list(upstream_view).alias("inputs"))
    )


def compute_creation_order(
    objects: DataFrame, catalog: str = SOURCE_CATALOG
) -> DataFrame:
    """Assign each view a creation ``wave`` in topological order, or null if a cycle blocks it."""
    nodes = build_view_nodes(
        objects, extract_view_references(objects, catalog), level=F.lit(1)
    )
    return graph.compute_topological_levels(
        nodes.withColumn("view_inputs", F.size("inputs"))
    ).select(
        F.col("node").alias("full_name"),
        "view_inputs",
        F.col("level").cast("int").alias("wave"),
        F.col("level").isNull().alias("blocked_by_loop"),
    )


def find_view_blockers(
    source: DataFrame, target: DataFrame, catalog: str = SOURCE_CATALOG
) -> DataFrame:
    """Count the unmigrated and unknown tables among each view's transitive dependencies.

    Tables referenced by the same set of views are always reached together, so they are pre-aggregated
    into one leaf. Each view downstream of a view over many tables then needs one row, not one per table.
    """
    dependencies = materialize_result(
        source.sparkSession,
        lambda: _aggregate_table_dependencies(source, target, catalog),
    )
    return (
        filter_by_type(source, VIEW)
        .select("full_name")
        .join(dependencies, "full_name", "left")
        .fillna(0)
        .withColumn("tables_ready", F.col("first_blocker").isNull())
    )


def _aggregate_table_dependencies(
    source: DataFrame, target: DataFrame, catalog: str
) -> DataFrame:
    referenced_type = F.col("referenced_type")
    references = store(extract_view_references(source, catalog)).rows
    table_references = references.filter(
        is_table("referenced_type") | (referenced_type == MISSING)
    )
    view_set_digest = digest("xxhash64(view_name)")
    referenced_tables = store(
        table_references.groupBy("referenced_name", "referenced_type")
        .agg(view_set_digest.alias("leaf"))
        .transform(flag_known, "referenced_name", filter_tables(target), "migrated")
    ).rows

    is_unknown = referenced_type == MISSING
    is_unmigrated = (referenced_type != MISSING) & ~F.col("migrated")
    count_conditions = {
        "base_tables": ~is_unknown,
        "unmigrated_tables": is_unmigrated,
        "unknown_names": is_unknown,
    }
    leaf_stats = referenced_tables.groupBy("leaf").agg(
        *(
            F.count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ),
        F.min(F.when(is_unknown | is_unmigrated, F.col("referenced_name"))).alias(
            "first_blocker"
        ),
    )
    return graph.aggregate_reachable_leaves(
        links=references.filter(referenced_type == VIEW).select(
            "view_name", "referenced_name"
        ),
        leaves=lookup(table_references, referenced_tables, "referenced_name").select(
            "view_name", "leaf"
        ),
        values=leaf_stats,
        aggregates=dict.fromkeys(count_conditions, F.sum) | {"first_blocker": F.min},
    ).withColumnRenamed("node", "full_name")


def find_migration_groups(
    objects: DataFrame, catalog: str = SOURCE_CATALOG
) -> DataFrame:
    """Group tables and views connected by view dependencies so they can be cut over together."""
    edges = (
        extract_view_references(objects, catalog)
        .filter(is_table("referenced_type") | (F.col("referenced_type") == VIEW))
        .select("view_name", "referenced_name")
    )
    members = (
        filter_tables_and_views(objects)
        .join(
            graph.connected_components(edges),
            F.col("full_name") == F.col("node"),
            "left",
        )
        .selectExpr(
            "full_name", "schema_name", "coalesce(component, full_name) AS group_name"
        )
    )
    groups = members.groupBy("group_name").agg(
        F.count("*").alias("group_size"),
        F.count_distinct("schema_name").alias("group_schemas"),
    )
    return lookup(members, groups, "group_name").select(
        "full_name", "group_name", "group_size", "group_schemas"
    )
