"""Assess a migration: object counts per schema, sync readiness and provenance of past runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.aggregates import total
from tableferry.functions.joins import lookup
from tableferry.functions.mounts import is_internal_path
from tableferry.functions.sqltext import first_match
from tableferry.names import TARGET_CATALOG
from tableferry.plans.locations import with_folder
from tableferry.plans.storage import compute_folder_totals
from tableferry.provenance import COMMENT_STAMP_PREFIXES, STAMP_VERBS
from tableferry.runs import FAILED, SUCCESS
from tableferry.sources.exports import (
    EXTERNAL,
    MANAGED,
    SCHEMA,
    VIEW,
    flag_known,
    qualify_with_catalog,
    is_table,
    filter_by_type,
    filter_tables,
)


def schema_assessment(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Count each source schema's objects by type, and how many already exist in the target."""
    object_type = F.col("object_type")
    provider = F.col("format")
    count_exprs = {
        "managed_tables": F.count_if(object_type == MANAGED),
        "external_tables": F.count_if(object_type == EXTERNAL),
        "view_count": F.count_if(object_type == VIEW),
        "delta_tables": F.count_if(provider == "delta"),
        "partitioned_tables": F.count_if(
            is_table() & (F.array_size("partition_columns") > 0)
        ),
        "column_total": total(
            F.when(is_table(), F.array_size("column_defs.is_nullable"))
        ),
        "objects_in_target": F.count_if(
            (is_table() | (object_type == VIEW)) & F.col("in_target")
        ),
    }
    format_counts_df = (
        flag_known(source_df, "full_name", target_df, "in_target")
        .withColumn("format", F.when(is_table(), F.lower("provider")))
        .groupBy("schema_name", "format")
        .agg(
            F.count("*").alias("uses"),
            *(expr.alias(name) for name, expr in count_exprs.items()),
        )
    )
    top_provider = F.min_by(
        provider, F.when(provider.isNotNull(), F.struct(-F.col("uses"), provider))
    )
    *sum_exprs, in_target_count = (F.sum(name).alias(name) for name in count_exprs)
    schema_counts_df = format_counts_df.groupBy("schema_name").agg(
        *sum_exprs, top_provider.alias("top_provider"), in_target_count
    )
    return flag_known(
        schema_counts_df,
        "schema_name",
        filter_by_type(target_df, SCHEMA),
        "schema_in_target",
    )


def sync_readiness(
    source_df: DataFrame,
    target_df: DataFrame,
    files_df: DataFrame,
    mounts: DataFrame | None,
) -> DataFrame:
    """Report whether each table can be registered in place, any blocker, and the bytes to copy."""
    location = F.col("storage_location")
    target_type = F.col("target_type")
    verdict = (
        F.when(location.isNull() | (location == ""), "no_location")
        .when(is_internal_path(location) & F.col("mount_point").isNull(), "needs_copy")
        .when(F.col("object_type") == MANAGED, "convert_first")
        .when(~F.col("has_schema"), "schema_missing")
        .when(target_type != EXTERNAL, "name_taken")
        .when(target_type == EXTERNAL, "registered")
        .otherwise("ready")
    )
    internal_sizes_df = compute_folder_totals(
        files_df.filter(is_internal_path(F.col("file_uri"))), include_hidden=True
    )
    tables_df = with_folder(filter_tables(source_df), mounts)
    status = F.when(F.col("verdict").isin("registered", "ready"), SUCCESS).otherwise(
        FAILED
    )
    bytes_to_move = F.when(F.col("verdict") == "needs_copy", F.col("total_bytes"))
    return (
        flag_known(
            tables_df, "schema_name", filter_by_type(target_df, SCHEMA), "has_schema"
        )
        .join(
            target_df.selectExpr("full_name", "object_type AS target_type"),
            "full_name",
            "left",
        )
        .withColumn("verdict", verdict)
        .transform(lookup, internal_sizes_df, "folder")
        .select(
            "full_name",
            "verdict",
            status.alias("status"),
            bytes_to_move.alias("bytes_to_move"),
        )
        .fillna(0)
    )


def provenance_audit(
    source_df: DataFrame, target_df: DataFrame, target_catalog: str = TARGET_CATALOG
) -> DataFrame:
    """List the provenance stamps on source tables and whether their targets still exist."""
    stamps = F.array(
        *(
            F.coalesce(_parse_property_stamp(verb), _parse_comment_stamp(verb))
            for verb in STAMP_VERBS
        )
    )
    stamps_df = (
        filter_tables(source_df)
        .select("full_name", F.inline(F.array_compact(stamps)))
        .withColumn("stamped_to", F.lower("stamped_to"))
    )
    target_tables_df = filter_tables(target_df).select(
        qualify_with_catalog(target_catalog).alias("full_name")
    )
    return flag_known(
        stamps_df, "stamped_to", target_tables_df, "target_exists"
    ).select(
        *stamps_df.columns,
        "target_exists",
        (F.col("stamped_to") != qualify_with_catalog(target_catalog)).alias("renamed"),
    )


def _build_stamp(
    verb: str, found_in: str, stamped_to: Column, stamped_by: Column, stamped_at: Column
) -> Column:
    fields = {
        "verb": F.lit(verb),
        "found_in": F.lit(found_in),
        "stamped_to": stamped_to,
        "stamped_by": stamped_by,
        "stamped_at": stamped_at,
    }
    return F.when(
        stamped_to.isNotNull(),
        F.struct(*(value.alias(name) for name, value in fields.items())),
    )


def _parse_property_stamp(verb: str) -> Column:
    keys = (F.lit(f"{verb}_{suffix}") for suffix in ("to", "by", "at"))
    return _build_stamp(
        verb, "property", *(F.try_element_at("table_properties", key) for key in keys)
    )


def _parse_comment_stamp(verb: str) -> Column:
    if verb not in COMMENT_STAMP_PREFIXES:
        return F.lit(None)
    pattern = rf"(?s)^{COMMENT_STAMP_PREFIXES[verb]} ([^ ]++) by ([^ ]++) at (.*?) via "
    fields = (
        first_match(F.col("table_comment"), pattern, group) for group in (1, 2, 3)
    )
    return _build_stamp(verb, "comment", *fields)
