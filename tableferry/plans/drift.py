"""Detect drift between source and target table definitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.aggregates import matching_labels
from tableferry.functions.rows import row_hash
from tableferry.functions.similarity import jaccard_similarity_join
from tableferry.functions.type_text import parse_leaf_types
from tableferry.sources.exports import EXTERNAL, is_table, filter_tables


def _column_list() -> Column:
    return F.coalesce("column_defs", F.array())


def detect_table_drift(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return each table's drift reason and action: create, recreate, refuse or none.

    Only external targets are recreated, because dropping them preserves their files. Column lists
    can be very long, so they are hashed before the join.
    """

    def prepare_join_side(objects: DataFrame, prefix: str) -> DataFrame:
        normalized = objects.withColumn("column_defs", _column_list())
        return normalized.select(
            "full_name",
            F.col("object_type").alias(f"{prefix}_type"),
            F.lower("provider").alias(f"{prefix}_format"),
            row_hash([normalized.schema["column_defs"]]).alias(f"{prefix}_columns"),
        )

    reason = (
        F.when(F.col("target_type").isNull(), "missing")
        .when(~is_table("target_type"), "not_a_table")
        .when(~F.equal_null("source_format", "target_format"), "format_changed")
        .when(~F.equal_null("source_columns", "target_columns"), "schema_changed")
        .otherwise("in_sync")
    )
    action = (
        F.when(F.col("reason") == "missing", "create")
        .when(F.col("reason") == "in_sync", "none")
        .when(F.col("target_type") == EXTERNAL, "recreate")
        .otherwise("refuse")
    )
    return (
        prepare_join_side(filter_tables(source), "source")
        .join(prepare_join_side(target, "target"), "full_name", "left")
        .select("full_name", "target_type", reason.alias("reason"))
        .withColumn("action", action)
    )


def _match_columns(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return one row per column name for each table whose source and target columns differ.

    The ``source`` and ``target`` columns hold the first definition with that name, and
    ``*_position`` its 1-based position. Columns are matched within each table's row, so only
    table-level rows are shuffled. A sort-merge join is forced because Spark estimates an array's
    size as one element and could otherwise broadcast a very large side.
    """
    source_tables = filter_tables(source).select(
        "full_name", _column_list().alias("source_columns")
    )
    target_tables = filter_tables(target).select(
        "full_name", _column_list().alias("target_columns")
    )
    pairs = (
        source_tables.join(target_tables.hint("merge"), "full_name")
        .filter(F.col("source_columns") != F.col("target_columns"))
        .withColumn("source_names", F.col("source_columns.col_name"))
        .withColumn("target_names", F.col("target_columns.col_name"))
        .withColumn(
            "col_name", F.explode(F.array_union("source_names", "target_names"))
        )
        .filter(F.col("col_name").isNotNull())
    )
    for side in ("source", "target"):
        position = F.nullif(
            F.array_position(f"{side}_names", F.col("col_name")), F.lit(0)
        )
        pairs = pairs.withColumn(f"{side}_position", position.cast("int")).withColumn(
            side, F.get(f"{side}_columns", F.col(f"{side}_position") - 1)
        )
    return pairs


def diff_columns(source: DataFrame, target: DataFrame) -> DataFrame:
    """Compare source and target schemas, returning one row per column and type of difference."""
    source_position = F.col("source_position")
    target_position = F.col("target_position")

    def has_changed(field: str) -> Column:
        is_equal = F.equal_null(f"source.{field}", f"target.{field}")
        return source_position.isNotNull() & target_position.isNotNull() & ~is_equal

    differences = {
        "missing": target_position.isNull(),
        "extra": source_position.isNull(),
        "type": has_changed("data_type"),
        "nullability": has_changed("is_nullable"),
        "comment": has_changed("col_comment"),
        "position": source_position != target_position,
    }
    return _match_columns(source, target).select(
        "full_name",
        "col_name",
        F.explode(matching_labels(differences)).alias("difference"),
        F.col("source.data_type").alias("source_type"),
        F.col("target.data_type").alias("target_type"),
        source_position,
        target_position,
    )


def diff_nested_fields(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return one row per missing, extra or type-changed field in a struct, array or map column."""
    type_mismatches = _match_columns(source, target).filter(
        "source.data_type != target.data_type"
    )
    leaf_types = F.map_zip_with(
        "source_leaves",
        "target_leaves",
        lambda _, source_type, target_type: F.struct(
            source_type.alias("source_type"), target_type.alias("target_type")
        ),
    )
    source_type = F.col("leaf.source_type")
    target_type = F.col("leaf.target_type")
    difference = (
        F.when(target_type.isNull(), "missing")
        .when(source_type.isNull(), "extra")
        .otherwise("type")
    )
    return (
        type_mismatches.withColumn(
            "source_leaves", parse_leaf_types(F.col("source.data_type"))
        )
        .withColumn("target_leaves", parse_leaf_types(F.col("target.data_type")))
        .select("full_name", "col_name", F.explode(leaf_types).alias("path", "leaf"))
        .filter(~source_type.eqNullSafe(target_type))
        .select(
            "full_name",
            "col_name",
            F.concat("col_name", "path").alias("field_path"),
            difference.alias("difference"),
            source_type,
            target_type,
        )
    )


def find_rename_candidates(
    source: DataFrame, target: DataFrame, threshold: float = 0.75, min_columns: int = 4
) -> DataFrame:
    """Pair unmatched source and target tables by the Jaccard similarity of their column names."""
    if min_columns < 2:
        raise ValueError("tables must have at least two columns to be compared")

    def get_unmatched_tables(objects: DataFrame, other: DataFrame) -> DataFrame:
        column_names = F.array_distinct(F.array_compact("column_defs.col_name"))
        return (
            filter_tables(objects)
            .select("full_name", column_names.alias("tokens"))
            .join(other, "full_name", "left_anti")
            .filter(F.size("tokens") >= min_columns)
            .toDF("name", "tokens")
        )

    pairs = jaccard_similarity_join(
        get_unmatched_tables(source, target),
        get_unmatched_tables(target, source),
        threshold,
    )
    return pairs.toDF("source_name", "target_name", "shared_columns", "similarity")
