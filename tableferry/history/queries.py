"""Run history queries over an export directory. See the underlying functions for details."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tableferry.history import failures, forecasts, progress
from tableferry.sources.exports import read_table, read_tables

REPORTS = "sync_reports"
REQUESTS = "migration_requests"
SOURCE = "source_objects"


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each request's outcome and first failed object."""
    return progress.summarize_requests(*read_tables(spark, data_dir, REQUESTS, REPORTS))


def migration_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count migrated and remaining objects per schema and day."""
    return progress.compute_daily_progress(
        *read_tables(spark, data_dir, SOURCE, REPORTS)
    )


def lost_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects that were reported as migrated but are not in the target catalog now."""
    return progress.find_missing_targets(
        *read_tables(spark, data_dir, REPORTS, "target_objects")
    )


def failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the causes of migration failures by frequency."""
    return failures.rank_failure_causes(read_table(spark, data_dir, REPORTS))


def failure_message_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failure messages that differ only in identifiers and numbers."""
    return failures.group_failures_by_template(read_table(spark, data_dir, REPORTS))


def copy_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model copy duration as a function of table size for each format."""
    return forecasts.fit_copy_durations(read_table(spark, data_dir, REPORTS))


def failure_risk_model(
    spark: SparkSession, data_dir: str, score_from: date = date(2024, 3, 21)
) -> DataFrame:
    """Predict each attempt's failure probability from ``score_from`` on, training on earlier ones."""
    tables = read_tables(spark, data_dir, REPORTS, REQUESTS, SOURCE)
    return forecasts.predict_failure_risks(*tables, score_from)
