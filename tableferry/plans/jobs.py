"""Audit scheduled jobs for security modes, required pauses and parameter changes."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.joins import lookup
from tableferry.functions.mounts import is_internal_path, resolve_mounts
from tableferry.names import SOURCE_CATALOG, TARGET_CATALOG
from tableferry.sources.exports import (
    MANAGED,
    flag_known,
    qualify_with_catalog,
    filter_by_type,
    filter_tables_and_views,
)
from tableferry.sources.job_exports import get_readable_jobs

# Security modes that restrict a cluster to a single user.
SINGLE_USER_MODES = ("SINGLE_USER", "LEGACY_SINGLE_USER")
PAUSED = "PAUSED"


def find_single_user_jobs(job_exports: DataFrame) -> DataFrame:
    """Return one row per job with at least one job cluster in a single-user mode."""
    modes = F.col("settings.job_clusters.new_cluster.data_security_mode")
    single_user_modes = F.filter(modes, lambda mode: mode.isin(*SINGLE_USER_MODES))
    return (
        get_readable_jobs(job_exports)
        .select(
            "job_id",
            "workspace",
            "creator",
            "exported_at",
            F.col("settings.name").alias("job_name"),
            F.size(modes).alias("cluster_count"),
            F.size(single_user_modes).alias("single_user_count"),
        )
        .filter(F.col("single_user_count") > 0)
    )


def summarize_task_security_modes(job_exports: DataFrame) -> DataFrame:
    """Count tasks and jobs by workspace, cluster kind and security mode."""
    task_cluster = F.col("task.new_cluster")
    job_cluster = F.col("shared")
    matching_clusters = F.filter(
        "clusters",
        lambda cluster: cluster["job_cluster_key"] == F.col("task.job_cluster_key"),
    )
    cluster_kind = (
        F.when(task_cluster.isNotNull(), "task_cluster")
        .when(job_cluster.isNotNull(), "job_cluster")
        .when(F.col("task.existing_cluster_id").isNotNull(), "existing")
        .otherwise("unresolved")
    )
    security_mode = F.coalesce(task_cluster, job_cluster["new_cluster"])[
        "data_security_mode"
    ]
    return (
        get_readable_jobs(job_exports)
        .select(
            "job_id",
            "workspace",
            F.col("settings.job_clusters").alias("clusters"),
            F.explode("settings.tasks").alias("task"),
        )
        .withColumn("shared", F.get(matching_clusters, 0))
        .groupBy(
            "workspace",
            cluster_kind.alias("cluster_kind"),
            security_mode.alias("security_mode"),
        )
        .agg(
            F.count("*").alias("task_count"),
            F.count_distinct("job_id").alias("job_count"),
        )
    )


def find_dependent_jobs(
    job_exports: DataFrame, tables: DataFrame, catalog: str = SOURCE_CATALOG
) -> DataFrame:
    """Return one row per table and unpaused job that references it in a task parameter."""

    def get_name_variants(parameter: Column) -> Column:
        return F.array(F.lower(parameter), _strip_catalog(F.lower(parameter), catalog))

    candidate_names = F.array_distinct(
        F.flatten(F.transform("parameters", get_name_variants))
    )
    return (
        get_readable_jobs(job_exports)
        .filter(~F.col("settings.schedule.pause_status").eqNullSafe(PAUSED))
        .withColumn("parameters", F.explode("settings.tasks.parameters"))
        .withColumn("full_name", F.explode(candidate_names))
        .transform(lookup, tables.select("full_name"), "full_name", "inner")
        .groupBy("full_name", "job_id", "workspace", "creator")
        .agg(F.count("*").alias("task_count"))
    )


def find_jobs_to_pause(
    job_exports: DataFrame, objects: DataFrame, catalog: str = SOURCE_CATALOG
) -> DataFrame:
    """Return the jobs to pause before each managed table is swapped for an external one."""
    return find_dependent_jobs(job_exports, filter_by_type(objects, MANAGED), catalog)


def plan_parameter_changes(
    job_exports: DataFrame,
    source: DataFrame,
    target: DataFrame,
    mounts: DataFrame | None,
    source_catalog: str = SOURCE_CATALOG,
    target_catalog: str = TARGET_CATALOG,
) -> DataFrame:
    """Compute new values for task parameters that reference a source object or an internal path.

    A change is ``ready`` if the object exists in the target or the path is under a mount point.
    """
    old_value = F.col("old_value")
    parameters = (
        get_readable_jobs(job_exports)
        .select(
            "job_id", F.posexplode("settings.tasks.parameters").alias("task", "listed")
        )
        .select("job_id", "task", F.posexplode("listed").alias("place", "old_value"))
        .withColumn("name", _strip_catalog(F.lower(old_value), source_catalog))
        .transform(flag_known, "name", filter_tables_and_views(source), "is_object")
        .transform(flag_known, "name", filter_tables_and_views(target), "migrated")
        .filter(F.col("is_object") | is_internal_path(old_value))
    )
    is_object = F.col("is_object")
    is_mounted = F.col("mount_point").isNotNull()
    new_value = F.when(is_object, qualify_with_catalog(target_catalog, "name"))
    return resolve_mounts(parameters, "old_value", mounts).select(
        "job_id",
        (F.col("task") + 1).alias("task_no"),
        (F.col("place") + 1).alias("parameter_no"),
        F.when(is_object, "object").otherwise("path").alias("kind"),
        old_value,
        new_value.when(is_mounted, F.col("storage_path")).alias("new_value"),
        F.when(is_object, F.col("migrated")).otherwise(is_mounted).alias("ready"),
    )


def _strip_catalog(name: Column, catalog: str) -> Column:
    return F.regexp_replace(name, rf"^{re.escape(catalog)}\.", "")
