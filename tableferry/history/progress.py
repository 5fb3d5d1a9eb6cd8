"""Migration progress per request and per schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableferry.history.reports import (
    failed,
    is_successful_migration,
    once,
    rows_copied,
    succeeded,
)
from tableferry.names import SOURCE_CATALOG, TARGET_CATALOG
from tableferry.sources.exports import qualify_with_catalog, filter_tables_and_views


def summarize_requests(requests: DataFrame, reports: DataFrame) -> DataFrame:
    """Summarize each request's outcome, object and row counts, and first failed object."""
    has_count_mismatch = (F.col("source_rows") != F.col("target_rows")).alias(
        "miscounted"
    )
    report_cols = (
        "request_id",
        "status_code",
        "source_name",
        "target_rows",
        "finished_at",
    )
    failure_order = F.when(failed(), F.struct("finished_at", "report_id"))
    totals = (
        once(reports, *report_cols, has_count_mismatch)
        .groupBy("request_id")
        .agg(
            F.count_if(succeeded()).alias("succeeded"),
            F.count_if(failed()).alias("failed"),
            F.min_by("source_name", failure_order).alias("failed_object"),
            rows_copied().alias("rows_copied"),
            F.count_if("miscounted").alias("count_mismatches"),
            F.max("finished_at").alias("last_finished"),
        )
    )
    outcome = (
        F.when(F.col("last_finished").isNull(), "not_started")
        .when(F.col("failed") > 0, "failed")
        .otherwise("no_failure")
    )
    return (
        requests.join(totals, "request_id", "left")
        .select(
            "request_id",
            "succeeded",
            "failed",
            outcome.alias("outcome"),
            "failed_object",
            "rows_copied",
            "count_mismatches",
            "last_finished",
        )
        .fillna(0)
    )


def compute_daily_progress(
    objects: DataFrame, reports: DataFrame, catalog: str = SOURCE_CATALOG
) -> DataFrame:
    """Compute newly migrated, cumulative and remaining object counts per schema and day."""
    first_migrations = (
        reports.filter(is_successful_migration())
        .groupBy("source_name")
        .agg(F.min("finished_at").cast("date").alias("progress_day"))
    )
    daily_counts = (
        filter_tables_and_views(objects)
        .join(
            first_migrations,
            qualify_with_catalog(catalog) == F.col("source_name"),
            "left",
        )
        .groupBy("schema_name", "progress_day")
        .agg(F.count("*").alias("migrated"))
    )
    # Each schema has one row per day. Unmigrated objects are counted in a last row with a null day.
    schema_window = Window.partitionBy("schema_name")
    running_total = F.sum("migrated").over(
        schema_window.orderBy(F.asc_nulls_last("progress_day"))
    )
    return (
        daily_counts.withColumn("migrated_so_far", running_total)
        .withColumn(
            "remaining",
            F.sum("migrated").over(schema_window) - F.col("migrated_so_far"),
        )
        .filter(F.col("progress_day").isNotNull())
    )


def find_missing_targets(
    reports: DataFrame, target_objects: DataFrame, catalog: str = TARGET_CATALOG
) -> DataFrame:
    """Return targets logged as migrated but missing from the catalog, with their latest success.

    A restart relies on the log and would skip them, so they need a new request.
    """
    existing_targets = filter_tables_and_views(target_objects).select(
        qualify_with_catalog(catalog).alias("target_name")
    )
    latest_report = F.max(
        F.struct("finished_at", "report_id", "request_id", "source_name")
    )
    return (
        reports.filter(is_successful_migration())
        .groupBy(F.lower("target_name").alias("target_name"))
        .agg(latest_report.alias("latest"))
        .filter(F.col("target_name").startswith(f"{catalog}."))
        .join(existing_targets, "target_name", "left_anti")
        .select("target_name", "latest.*")
    )
