"""Resolve table storage paths and report mount usage, external location coverage and overlaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.functions import paths
from tableferry.functions.aggregates import total
from tableferry.functions.joins import lookup
from tableferry.functions.mounts import is_internal_path, resolve_mounts
from tableferry.sources.exports import (
    EXTERNAL,
    LOCATION,
    MANAGED,
    SCHEMA,
    flag_known,
    is_table,
    filter_by_type,
    filter_tables,
)


def resolve_storage_locations(
    objects: DataFrame, mounts: DataFrame | None
) -> DataFrame:
    """Resolve each table and schema to a path the target can use, or report why there is none."""
    location = F.col("storage_location")
    outcome = (
        F.when(location.isNull() | (location == ""), "no_location")
        .when(F.col("mount_point").isNotNull(), "mounted")
        .when(
            is_internal_path(location),
            F.when(is_table(), "needs_copy").otherwise("default"),
        )
        .otherwise("direct")
    )
    resolved_location = F.when(
        F.col("outcome").isin("mounted", "direct"), F.col("storage_path")
    )
    return (
        resolve_mounts(
            filter_by_type(objects, SCHEMA, MANAGED, EXTERNAL),
            "storage_location",
            mounts,
        )
        .withColumn("outcome", outcome)
        .withColumn("resolved_location", resolved_location)
        .select(
            "full_name", "object_type", "outcome", "mount_point", "resolved_location"
        )
    )


def with_folder(objects: DataFrame, mounts: DataFrame | None) -> DataFrame:
    """Add ``mount_point`` and ``folder``, the resolved path normalized to match file listings."""
    return (
        resolve_mounts(objects, "storage_location", mounts)
        .withColumn("folder", paths.strip_trailing_slashes(F.col("storage_path")))
        .drop("storage_path")
    )


def summarize_mount_usage(
    source: DataFrame, target: DataFrame, mounts: DataFrame
) -> DataFrame:
    """Count the tables that depend on each mount and flag mounts with none left to migrate."""
    resolved_tables = resolve_mounts(filter_tables(source), "storage_location", mounts)
    is_pending = ~F.col("migrated")
    usage = (
        flag_known(resolved_tables, "full_name", filter_tables(target), "migrated")
        .groupBy("mount_point")
        .agg(
            F.count("*").alias("table_count"),
            F.count_distinct("schema_name").alias("schema_count"),
            F.count_if(is_pending).alias("pending_tables"),
            F.min(F.when(is_pending, F.col("full_name"))).alias("first_pending"),
        )
    )
    return (
        mounts.select("mount_point")
        .join(usage, "mount_point", "left")
        .fillna(0)
        .withColumn("can_retire", F.col("pending_tables") == 0)
    )


def compute_location_coverage(
    source: DataFrame, target: DataFrame, mounts: DataFrame | None
) -> DataFrame:
    """Find the most specific target external location, if any, covering each reachable table."""
    external_locations = (
        filter_by_type(target, LOCATION)
        .groupBy(paths.strip_trailing_slashes(F.col("storage_location")).alias("root"))
        .agg(F.min("full_name").alias("location_name"))
    )
    is_covered = F.col("location_name").isNotNull()
    return (
        with_folder(filter_tables(source), mounts)
        .filter(~is_internal_path(F.col("folder")))
        .withColumn("root", F.explode(paths.enclosing_folders(F.col("folder"))))
        .transform(lookup, external_locations, "root")
        .groupBy("full_name", "folder")
        .agg(
            F.max_by("location_name", F.when(is_covered, F.length("root"))).alias(
                "location_name"
            )
        )
        .select("full_name", "folder", is_covered.alias("covered"), "location_name")
    )


def find_location_overlaps(objects: DataFrame, mounts: DataFrame | None) -> DataFrame:
    """Find tables whose folder equals, contains or is nested under another table's folder.

    Tables are aggregated per folder first, and each folder is joined only to its few ancestors.
    This avoids a pairwise self-join of tables, however many share a location.
    """
    is_managed = F.col("object_type") == MANAGED
    tables = (
        with_folder(filter_tables(objects), mounts)
        .filter(F.col("folder").isNotNull())
        .select("full_name", "folder", is_managed.cast("long").alias("is_managed"))
    )
    folder_counts = tables.groupBy("folder").agg(
        F.count("*").alias("tables"), F.sum("is_managed").alias("managed")
    )
    ancestors = F.array_remove(
        paths.enclosing_folders(F.col("folder")), F.col("folder")
    )
    ancestor_counts = folder_counts.toDF("outer", "outer_tables", "outer_managed")
    nested_pairs = lookup(
        folder_counts.withColumn("outer", F.explode(ancestors)),
        ancestor_counts,
        "outer",
        "inner",
    )
    bidirectional_overlaps = nested_pairs.selectExpr(
        "stack(2, folder, outer_tables, 0L, outer_managed, outer, 0L, tables, managed)"
        " AS (folder, outer_count, inner_count, managed_nearby)"
    )
    overlap_counts = bidirectional_overlaps.groupBy("folder").agg(
        *(
            total(name).alias(name)
            for name in ("outer_count", "inner_count", "managed_nearby")
        )
    )
    overlapping_folders = (
        folder_counts.join(overlap_counts, "folder", "left")
        .filter((F.col("tables") > 1) | F.col("outer_count").isNotNull())
        .fillna(0)
    )
    return lookup(tables, overlapping_folders, "folder", "inner").select(
        "full_name",
        "folder",
        (F.col("tables") - 1).alias("same_count"),
        "outer_count",
        "inner_count",
        F.expr("managed - is_managed + managed_nearby").alias("managed_overlaps"),
    )
