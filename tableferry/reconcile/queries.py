"""Reconciliation queries for the ``shipments`` table and its copy in an export folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.reconcile import content, profiles
from tableferry.sources.exports import read_tables
from tableferry.sources.formats import LOSSLESS_OPTIONS

KEY = "shipment_id"
DAY = "ship_day"
AMOUNT = "amount"


def _read_source_and_target(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "shipments", "shipments_copy")


def content_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and target fingerprints for each day."""
    return content.fingerprints(*_read_source_and_target(spark, data_dir), by=[DAY])


def row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differing rows, with their main columns and the full row as JSON."""
    source, target = _read_source_and_target(spark, data_dir)
    row_json = F.to_json(F.struct(*source.columns), LOSSLESS_OPTIONS["json"])
    output_cols = (
        KEY,
        "account_id",
        DAY,
        "updated_at",
        AMOUNT,
        "origin",
        "destination",
        "note",
    )
    return content.differing_rows(source, target).select(
        "side", "surplus", *output_cols, row_json.alias("row_text")
    )


def column_mismatch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mismatches between source and target for each column."""
    return content.column_mismatches(
        *_read_source_and_target(spark, data_dir), key=[KEY]
    )


def sample_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare full rows for a deterministic 10% sample of shipments."""
    return content.sampled_keys(
        *_read_source_and_target(spark, data_dir), key=[KEY], fraction=0.1
    )


def reconcile_account_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts whose row count or total amount differs over the days present in both tables."""
    totals = profiles.differing_totals(
        *_read_source_and_target(spark, data_dir),
        key=["account_id"],
        amount=AMOUNT,
        period=DAY
    )
    amount_cols = ("source_amount", "target_amount", "amount_difference")
    return totals.withColumns(
        {name: F.col(name).cast("decimal(38,2)") for name in amount_cols}
    )


def column_profile_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare null counts, distinct counts and string lengths for each atomic column."""
    return profiles.column_profiles(*_read_source_and_target(spark, data_dir))


def approx_distinct_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct shipments for each table and their union, per day and overall."""
    estimates = profiles.estimated_keys(
        *_read_source_and_target(spark, data_dir), key=[KEY], by=[DAY]
    )
    scope = F.when(F.col("is_total"), "all").otherwise("day")
    return estimates.withColumn("is_total", scope).withColumnRenamed(
        "is_total", "scope"
    )


def approx_quantile_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and target amount distributions for each depot."""
    return profiles.estimated_quantiles(
        *_read_source_and_target(spark, data_dir), value=AMOUNT, by=["depot"]
    )
