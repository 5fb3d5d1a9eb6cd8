"""Run planning reports against an export folder. See the underlying functions for details."""

from pyspark.sql import DataFrame, SparkSession

from tableferry.names import SchemaName
from tableferry.plans import (
    assessment,
    cutover,
    drift,
    jobs,
    locations,
    requests,
    retirement,
    statements,
    storage,
    views,
)
from tableferry.runtime import create_scratch_schema
from tableferry.sources.exports import read_table, read_tables

SOURCE = "source_objects"
TARGET = "target_objects"
FILES, MOUNTS = "storage_files", "mounts"
REQUESTS = "migration_requests"
JOBS = "job_exports"


def schema_assessment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the contents and migration progress of each source schema."""
    return assessment.schema_assessment(*read_tables(spark, data_dir, SOURCE, TARGET))


def sync_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which tables can be registered without copying, and what blocks the rest."""
    return assessment.sync_readiness(
        *read_tables(spark, data_dir, SOURCE, TARGET, FILES, MOUNTS)
    )


def provenance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the migration metadata on source tables against the target."""
    return assessment.provenance_audit(*read_tables(spark, data_dir, SOURCE, TARGET))


def resolve_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each table and schema location to its storage path."""
    return locations.resolve_storage_locations(
        *read_tables(spark, data_dir, SOURCE, MOUNTS)
    )


def mount_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which mounts are still needed and which can be retired."""
    return locations.summarize_mount_usage(
        *read_tables(spark, data_dir, SOURCE, TARGET, MOUNTS)
    )


def external_location_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each table is covered by an external location in the target."""
    return locations.compute_location_coverage(
        *read_tables(spark, data_dir, SOURCE, TARGET, MOUNTS)
    )


def location_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables with shared or nested storage locations."""
    return locations.find_location_overlaps(
        *read_tables(spark, data_dir, SOURCE, MOUNTS)
    )


def table_storage_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of files and bytes to copy for each table."""
    return storage.compute_table_sizes(
        *read_tables(spark, data_dir, SOURCE, FILES, MOUNTS)
    )


def orphan_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find folders containing files that do not belong to any table."""
    return storage.find_orphan_files(
        *read_tables(spark, data_dir, SOURCE, TARGET, FILES, MOUNTS)
    )


def partition_repair_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The partitions to add or drop so that the target catalog matches storage."""
    return storage.plan_partition_repairs(*read_tables(spark, data_dir, TARGET, FILES))


def clone_file_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the files that each clone refresh would keep, copy and delete."""
    return storage.compute_clone_file_deltas(
        *read_tables(spark, data_dir, SOURCE, TARGET, FILES, MOUNTS)
    )


def detect_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift and choose an action for each table: create, recreate, refuse or none."""
    return drift.detect_table_drift(*read_tables(spark, data_dir, SOURCE, TARGET))


def schema_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the column differences between each source table and its target."""
    return drift.diff_columns(*read_tables(spark, data_dir, SOURCE, TARGET))


def nested_schema_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the nested field differences in struct, array and map columns."""
    return drift.diff_nested_fields(*read_tables(spark, data_dir, SOURCE, TARGET))


def renamed_table_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables that were probably migrated under another name."""
    return drift.find_rename_candidates(*read_tables(spark, data_dir, SOURCE, TARGET))


def repoint_view_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text of every view, rewritten to read from the target catalog."""
    return views.rewrite_view_references(read_table(spark, data_dir, SOURCE))


def view_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether each target view must be created, replaced or left unchanged."""
    return views.detect_view_drift(*read_tables(spark, data_dir, SOURCE, TARGET))


def view_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables and views that each view references."""
    return views.extract_view_references(read_table(spark, data_dir, SOURCE))


def view_creation_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort views topologically into creation waves and report dependency cycles."""
    return views.compute_creation_order(read_table(spark, data_dir, SOURCE))


def view_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the unmigrated tables that block each view."""
    return views.find_view_blockers(*read_tables(spark, data_dir, SOURCE, TARGET))


def migration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the tables and views that should be cut over together."""
    return views.find_migration_groups(read_table(spark, data_dir, SOURCE))


def ddl_retarget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported CREATE TABLE statements, rewritten for the target catalog."""
    return statements.retarget_table_statements(
        *read_tables(spark, data_dir, "create_statements", MOUNTS)
    )


def function_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statement that re-creates each exported function in the target catalog."""
    return statements.build_function_statements(
        read_table(spark, data_dir, "function_lines")
    )


def function_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables and views that each SQL function requires in the target."""
    tables = read_tables(spark, data_dir, "function_lines", SOURCE, TARGET)
    return views.extract_function_references(*tables)


def job_mode_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs with a job cluster in a single-user security mode."""
    return jobs.find_single_user_jobs(read_table(spark, data_dir, JOBS))


def task_security_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tasks and jobs by workspace, cluster kind and security mode."""
    return jobs.summarize_task_security_modes(read_table(spark, data_dir, JOBS))


def jobs_to_pause(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the jobs to pause before each managed table is swapped."""
    return jobs.find_jobs_to_pause(*read_tables(spark, data_dir, JOBS, SOURCE))


def job_parameter_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the parameter changes needed for jobs to run against the target."""
    return jobs.plan_parameter_changes(
        *read_tables(spark, data_dir, JOBS, SOURCE, TARGET, MOUNTS)
    )


def source_retirement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which source tables can be dropped, and what still depends on the others."""
    tables = read_tables(
        spark, data_dir, SOURCE, TARGET, MOUNTS, JOBS, "function_lines"
    )
    return retirement.assess_table_retirement(*tables)


def validate_requests(spark: SparkSession, data_dir: str, into: str = "") -> DataFrame:
    """Validate queued requests and return their validation errors.

    Valid and rejected requests are written to the schema ``into``, or a scratch schema by default.
    """
    schema = (
        SchemaName.parse(into) if into else create_scratch_schema(spark, "requests")
    )
    return requests.screen_requests(
        *read_tables(spark, data_dir, REQUESTS, SOURCE),
        valid_table=schema.child("valid").sql,
        rejects_table=schema.child("rejected").sql,
    )


def expand_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each request into one work item per object."""
    return requests.build_work_items(*read_tables(spark, data_dir, REQUESTS, SOURCE))


def target_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find target names that multiple source objects map to."""
    return requests.find_target_collisions(
        *read_tables(spark, data_dir, REQUESTS, SOURCE)
    )


def ctas_clause_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the target table definitions for each CTAS request."""
    return requests.plan_rewrites(*read_tables(spark, data_dir, REQUESTS, SOURCE))


def resume_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the remaining work items for each interrupted or unstarted request."""
    return requests.build_resume_worklist(
        *read_tables(spark, data_dir, REQUESTS, SOURCE, "sync_reports")
    )


def cutover_schedule(
    spark: SparkSession, data_dir: str, budget_bytes: int = cutover.DEFAULT_BUDGET_BYTES
) -> DataFrame:
    """Bin-pack all pending objects into cutover windows under a byte budget."""
    tables = read_tables(spark, data_dir, SOURCE, TARGET, FILES, MOUNTS, JOBS)
    return cutover.plan_cutover_windows(*tables, budget_bytes)
