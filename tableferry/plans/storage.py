"""Derive table sizes, orphan files, partitions and file deltas from a storage listing and the catalogs.

``files`` has the columns ``file_uri``, ``size_bytes`` and ``modified_at`` and may contain duplicates.
Files are aggregated per folder before being joined to tables, so large tables do not skew the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.functions import paths
from tableferry.functions.aggregates import total
from tableferry.functions.joins import lookup
from tableferry.names import TARGET_CATALOG
from tableferry.plans.locations import with_folder
from tableferry.runtime import store
from tableferry.sources.exports import (
    EXTERNAL,
    qualify_with_catalog,
    filter_by_type,
    filter_tables,
)
from tableferry.sources.formats import SELF_DESCRIBING_FORMATS


def _aggregate_by_parent(files: DataFrame) -> DataFrame:
    """Deduplicate the file listing and aggregate it by immediate parent folder."""
    return (
        files.distinct()
        .groupBy(paths.parent(F.col("file_uri")).alias("parent_path"))
        .agg(
            F.count("*").alias("file_count"),
            total("size_bytes").alias("total_bytes"),
            F.count_if(F.col("size_bytes").isNull()).alias("unsized_files"),
            F.max("modified_at").alias("last_modified"),
        )
    )


def _filter_visible_files(files: DataFrame) -> DataFrame:
    return files.filter(~paths.is_hidden(paths.last_segment(F.col("file_uri"))))


def compute_folder_totals(files: DataFrame, include_hidden: bool = False) -> DataFrame:
    """Compute recursive file totals per folder, excluding hidden paths by default."""
    included_files = files if include_hidden else _filter_visible_files(files)
    get_ancestors = paths.enclosing_folders if include_hidden else paths.reading_folders
    return (
        _aggregate_by_parent(included_files)
        .withColumn("folder", F.explode(get_ancestors(F.col("parent_path"))))
        .groupBy("folder")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("file_count", "total_bytes", "unsized_files")
            ),
            F.max("last_modified").alias("last_modified"),
        )
    )


def compute_table_sizes(
    objects: DataFrame, files: DataFrame, mounts: DataFrame | None
) -> DataFrame:
    """Compute the number of data files and bytes to copy for each table."""
    return (
        with_folder(filter_tables(objects), mounts)
        .select("full_name", "folder")
        .transform(lookup, compute_folder_totals(files), "folder")
        .drop("folder")
        .fillna(0)
    )


def find_orphan_files(
    source: DataFrame, target: DataFrame, files: DataFrame, mounts: DataFrame | None
) -> DataFrame:
    """Summarize, per folder, files outside all table locations in both catalogs. Nothing is deleted."""
    tables = filter_tables(source).unionByName(filter_tables(target))
    table_folders = (
        with_folder(tables, mounts)
        .select("folder", F.lit(True).alias("owned"))
        .distinct()
    )
    output_cols = ("parent_path", "file_count", "total_bytes", "last_modified")
    return (
        _aggregate_by_parent(files)
        .withColumn("folder", F.explode(paths.enclosing_folders(F.col("parent_path"))))
        .transform(lookup, table_folders, "folder")
        .groupBy(*output_cols)
        .agg(F.count("owned").alias("owners"))
        .filter(F.col("owners") == 0)
        .select(*output_cols)
    )


def plan_partition_repairs(objects: DataFrame, files: DataFrame) -> DataFrame:
    """Return the partitions to add or drop to sync each external table with storage."""
    is_self_describing = F.coalesce(
        F.lower("provider").isin(*SELF_DESCRIBING_FORMATS), F.lit(False)
    )
    tables = (
        filter_by_type(objects, EXTERNAL)
        .withColumn("folder", paths.strip_trailing_slashes(F.col("storage_location")))
        .filter(
            (F.size("partition_columns") > 0)
            & ~is_self_describing
            & F.col("folder").isNotNull()
        )
    )
    registered_partitions = tables.select(
        "full_name",
        F.explode(F.array_distinct(F.array_compact("known_partitions"))).alias(
            "partition_path"
        ),
        F.lit(True).alias("registered"),
    )
    action = F.when(F.isnull("registered"), "add").when(F.isnull("file_count"), "drop")
    return (
        _discover_partitions(tables, files)
        .join(registered_partitions, ["full_name", "partition_path"], "full")
        .select("full_name", "partition_path", action.alias("action"), "file_count")
        .filter(F.col("action").isNotNull())
        .fillna(0)
    )


def _discover_partitions(tables: DataFrame, files: DataFrame) -> DataFrame:
    """Split paths before each trailing ``name=value`` segment and match the prefixes to table locations."""
    parent_path = F.col("parent_path")
    partition_depth = F.regexp_count(
        F.reverse(parent_path), F.lit(r"\G[^/=]*+=[^/]*+/")
    )
    candidates = (
        _aggregate_by_parent(
            _filter_visible_files(files).filter(~F.col("file_uri").endswith("/"))
        )
        .filter(partition_depth > 0)
        .withColumn("levels", F.explode(F.sequence(F.lit(1), partition_depth)))
        .withColumn(
            "folder",
            paths.leading_segments(
                parent_path, paths.depth(parent_path) - F.col("levels")
            ),
        )
        .withColumn("partition_path", F.substr(parent_path, F.length("folder") + 2))
    )
    segment_matches = F.zip_with(
        F.split("partition_path", "/"),
        "partition_columns",
        lambda segment, column: segment.startswith(F.concat(column, F.lit("="))),
    )
    return (
        tables.withColumn("levels", F.size("partition_columns"))
        .join(candidates, ["folder", "levels"])
        .filter(F.forall(segment_matches, lambda is_match: is_match))
        .select("full_name", "partition_path", "file_count")
    )


def compute_clone_file_deltas(
    source: DataFrame,
    target: DataFrame,
    files: DataFrame,
    mounts: DataFrame | None,
    target_catalog: str = TARGET_CATALOG,
) -> DataFrame:
    """Count the files a refresh would keep, copy and delete for each table stamped as cloned."""
    sources = with_folder(source, mounts).select(
        F.lower(F.try_element_at("table_properties", F.lit("cloned_to"))).alias(
            "clone"
        ),
        F.col("full_name").alias("source_name"),
        F.col("folder").alias("source_folder"),
    )
    targets = with_folder(target, mounts).select(
        qualify_with_catalog(target_catalog).alias("clone"),
        F.col("full_name").alias("target_name"),
        F.col("folder").alias("target_folder"),
    )
    folder_sizes = compute_folder_totals(files).select(
        "folder", "file_count", "total_bytes"
    )
    pairs = sources.dropna().join(targets.dropna(), "clone")
    for side in ("source", "target"):
        side_sizes = folder_sizes.toDF(
            f"{side}_folder", f"{side}_files", f"{side}_bytes"
        )
        pairs = lookup(pairs, side_sizes, f"{side}_folder")
    pairs = store(pairs.fillna(0)).rows
    return (
        lookup(
            pairs,
            _count_matching_files(pairs, files),
            ["source_folder", "target_folder"],
        )
        .fillna(0)
        .selectExpr(
            "source_name",
            "target_name",
            "files_kept",
            "source_files - files_kept AS files_to_copy",
            "target_files - files_matched AS files_to_delete",
            "source_bytes - bytes_kept AS bytes_to_copy",
        )
    )


def _count_matching_files(pairs: DataFrame, files: DataFrame) -> DataFrame:
    """Count the files with the same relative path in both folders of each pair.

    Files from the smaller folder are looked up in the larger one, so a large folder that appears
    in many pairs is not scanned once per pair.
    """
    key_cols = ("source_folder", "target_folder")
    probes = pairs.selectExpr(
        *key_cols,
        "if(source_files <= target_files, source_folder, target_folder) AS smaller",
        "if(source_files <= target_files, target_folder, source_folder) AS larger",
    ).distinct()
    listing = _filter_visible_files(files).select("file_uri", "size_bytes").distinct()
    same_size = F.col("size_bytes") == F.col("twin_bytes")
    return (
        listing.withColumn("parent_path", paths.parent(F.col("file_uri")))
        .withColumn("smaller", F.explode(paths.reading_folders(F.col("parent_path"))))
        .join(probes, "smaller")
        .withColumn(
            "twin_uri",
            F.concat("larger", F.substr("file_uri", F.length("smaller") + 1)),
        )
        .join(listing.toDF("twin_uri", "twin_bytes"), "twin_uri")
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("files_matched"),
            F.count_if(same_size).alias("files_kept"),
            total(F.when(same_size, F.col("size_bytes"))).alias("bytes_kept"),
        )
    )
