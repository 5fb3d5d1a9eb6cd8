"""Helpers for querying the status log, which may contain duplicate and late-arriving reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.aggregates import total
from tableferry.runs import DRY_RUN_SUCCESS, FAILED, SUCCESS


def succeeded() -> Column:
    """Return whether the attempt succeeded, including as a dry run."""
    return F.col("status_code") == SUCCESS


def failed() -> Column:
    """Return whether the attempt failed."""
    return F.col("status_code") == FAILED


def is_dry_run() -> Column:
    """Return whether the report is from a dry run, which makes no changes."""
    return F.col("command_code").eqNullSafe(DRY_RUN_SUCCESS)


def is_successful_migration() -> Column:
    """Return whether the attempt succeeded and was not a dry run."""
    return succeeded() & ~is_dry_run()


def rows_copied() -> Column:
    """Return the total number of rows written by successful attempts."""
    return total(F.when(succeeded(), F.col("target_rows")))


def once(reports: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate reports, selecting ``columns`` first to avoid shuffling tracebacks."""
    return reports.select("report_id", *columns).distinct()
