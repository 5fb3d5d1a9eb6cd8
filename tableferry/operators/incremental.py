"""Incrementally update an existing table copy, by partition or by key.

New rows for all changed partitions are staged and verified before any existing data is modified.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.errors import MigrationError
from tableferry.functions.aggregates import total
from tableferry.functions.rows import columns, null_safe_join_condition
from tableferry.names import ObjectName
from tableferry.operators import partitions
from tableferry.operators.partitions import (
    StagedRows,
    build_partition_filter,
    iter_partition_batches,
)
from tableferry.operators.publish import TableCopy, read_refreshed_table
from tableferry.provenance import CopyInterval
from tableferry.reconcile.content import fingerprints
from tableferry.reconcile.sides import aggregate_per_side, union_sides
from tableferry.reconcile.verify import assert_copy, find_schema_difference
from tableferry.runs import wait_for_previous_steps
from tableferry.runtime import (
    MaterializedFrame,
    create_scoped_scratch_dir,
    scratch_scope,
    store,
)
from tableferry.sources import storage
from tableferry.sources.catalog import TableDefinition, describe


@dataclass(frozen=True)
class UpdateResult:
    """The changes applied by an update and the resulting verified row count."""

    changes: DataFrame
    partitions_written: int
    rows: int


def refresh_clone(
    spark: SparkSession,
    source_table: str | ObjectName,
    target_table: str | ObjectName,
    last_copy: CopyInterval | None = None,
) -> UpdateResult:
    """Rewrite the partitions of a clone whose contents differ from the source's.

    Both tables are scanned once, and only digests are shuffled. If ``last_copy`` is given, the
    content comparison skips partitions that have no newer files and matching row counts.
    ``changes`` contains the partition columns, ``action`` (added, dropped, kept or rewritten),
    ``rows_before`` and ``rows_after``. Files in unchanged partitions are not modified.
    """
    source = describe(spark, source_table)
    target = describe(spark, target_table)
    partition_cols = target.partition_columns
    if source.partition_columns != partition_cols:
        raise MigrationError(
            f"{source.name} and {target.name} are partitioned differently"
        )
    source_df, target_df = _read_comparable_rows(spark, source, target)
    if last_copy:
        comparison_df = _compare_modified_partitions(
            source_df, target_df, target, last_copy
        )
    else:
        comparison_df = fingerprints(source_df, target_df, partition_cols)
    change_action = _classify_action("added", "dropped", "rewritten")
    action = F.when(F.col("content_match"), "kept").otherwise(change_action)
    is_changed = F.col("_action") != "kept"
    changes = _materialize_changes(
        comparison_df,
        partition_cols,
        action,
        differing=F.count_if(is_changed),
        source_rows=total("rows_after"),
    )
    changed_partitions_df = changes.rows.filter(is_changed).select(
        partitions.partition_values_column(target)
    )

    def build_replacement_rows(partition_filter: Column) -> DataFrame:
        return TableCopy(source, target, source_df.filter(partition_filter)).arranged()

    partitions_written = _exchange(
        source_df, target, changed_partitions_df, build_replacement_rows
    )
    # If no partition changed, the row counts from the comparison are still valid for both tables.
    verified_row_count = (
        None if changes.figures["differing"] else changes.figures["source_rows"]
    )
    return _build_update_result(
        changes.rows, source_df, target, partitions_written, verified_row_count
    )


def _compare_modified_partitions(
    source_df: DataFrame,
    target_df: DataFrame,
    table: TableDefinition,
    last_copy: CopyInterval,
) -> DataFrame:
    """Compare contents only for partitions with newer files or mismatched row counts.

    Source files written during the last copy may have been missed by it, so they count as new.
    """
    partition_cols = columns(table.partition_columns)

    def flag_new_rows(df: DataFrame, since: datetime) -> DataFrame:
        modified_at = df.metadataColumn("_metadata")["file_modification_time"]
        return df.select(*partition_cols, (modified_at >= since).alias("_is_new"))

    summary_df = store(
        union_sides(
            flag_new_rows(source_df, last_copy.began),
            flag_new_rows(target_df, last_copy.ended),
        )
        .groupBy(*partition_cols)
        .agg(
            *aggregate_per_side("rows", F.count_if),
            F.count_if("_is_new").alias("_new_rows"),
        )
        .withColumn(
            "content_match", F.expr("_new_rows = 0 AND source_rows = target_rows")
        )
        .drop("_new_rows")
    ).rows
    candidate_partitions_df = summary_df.filter("NOT content_match").select(
        partitions.partition_values_column(table)
    )
    comparison_dfs = [summary_df.filter("content_match")]
    for batch in iter_partition_batches(candidate_partitions_df):
        partition_filter = build_partition_filter(table, batch)
        fingerprints_df = fingerprints(
            source_df.filter(partition_filter),
            target_df.filter(partition_filter),
            table.partition_columns,
        )
        comparison_dfs.append(
            store(
                fingerprints_df.filter(partition_filter).select(
                    *columns(summary_df.columns)
                )
            ).rows
        )
    return reduce(DataFrame.union, comparison_dfs)


def merge_changes(
    spark: SparkSession,
    source_table: str | ObjectName,
    target_table: str | ObjectName,
    key: Sequence[str],
) -> UpdateResult:
    """Replace the target rows with the source rows for each key whose rows differ.

    Keys need not be unique, and the tables may have different layouts. Only partitions containing
    a changed key are rewritten. ``changes`` contains the key columns, ``action`` (insert, delete or
    replace), ``rows_before`` and ``rows_after``.
    """
    source = describe(spark, source_table)
    target = describe(spark, target_table)
    source_df, target_df = _read_comparable_rows(spark, source, target)
    # Find the changed keys and the affected partitions in a single pass over both tables.
    fingerprints_df = fingerprints(
        source_df, target_df, list(dict.fromkeys([*key, *target.partition_columns]))
    )
    changed_partition = F.when(
        ~F.col("content_match"), partitions.partition_values_column(target)
    )
    changed_keys_df = (
        fingerprints_df.groupBy(*columns(key))
        .agg(
            *(F.sum(name).alias(name) for name in ("source_rows", "target_rows")),
            F.collect_list(changed_partition).alias("_partitions"),
        )
        .filter(F.size("_partitions") > 0)
    )
    # Materializing the keys gives Spark their size, so it broadcasts them only if small enough.
    action = _classify_action("insert", "delete", "replace")
    materialized_df = _materialize_changes(
        changed_keys_df, [*key, "_partitions"], action
    ).rows
    changes_df = materialized_df.drop("_partitions")
    changed_partitions_df = materialized_df.select(F.explode("_partitions")).distinct()

    def join_changed_keys(df: DataFrame, how: str) -> DataFrame:
        return df.join(changes_df, null_safe_join_condition(df, changes_df, key), how)

    def build_merged_rows(partition_filter: Column) -> DataFrame:
        upserts_df = TableCopy(
            source,
            target,
            join_changed_keys(source_df.filter(partition_filter), "left_semi"),
        ).arranged()
        return join_changed_keys(
            target_df.filter(partition_filter), "left_anti"
        ).unionByName(upserts_df)

    return _build_update_result(
        changes_df,
        source_df,
        target,
        _exchange(source_df, target, changed_partitions_df, build_merged_rows),
    )


def _build_update_result(
    changes_df: DataFrame,
    source_df: DataFrame,
    table: TableDefinition,
    partitions_written: int,
    verified_row_count: int | None = None,
) -> UpdateResult:
    """Build the result, verifying the target unless a verified row count is given.

    ``_action`` is renamed last because the table may have its own ``action`` column.
    """
    if verified_row_count is None:
        verified_row_count = assert_copy(
            source_df, read_refreshed_table(source_df.sparkSession, table.name)
        )
    return UpdateResult(
        changes_df.withColumnRenamed("_action", "action"),
        partitions_written,
        verified_row_count,
    )


def _classify_action(only_in_source: str, only_in_target: str, in_both: str) -> Column:
    return (
        F.when(F.col("target_rows") == 0, only_in_source)
        .when(F.col("source_rows") == 0, only_in_target)
        .otherwise(in_both)
    )


def _materialize_changes(
    comparison_df: DataFrame, key_cols: Sequence[str], action: Column, **metrics: Column
) -> MaterializedFrame:
    """Materialize the comparison as a change set before the target table it reads is modified."""
    count_cols = (
        F.col("target_rows").alias("rows_before"),
        F.col("source_rows").alias("rows_after"),
    )
    return store(
        comparison_df.select(*columns(key_cols), action.alias("_action"), *count_cols),
        **metrics,
    )


def _read_comparable_rows(
    spark: SparkSession, source: TableDefinition, target: TableDefinition
) -> tuple[DataFrame, DataFrame]:
    if (
        source.location
        and target.location
        and storage.paths_overlap(source.location, target.location)
    ):
        raise MigrationError(f"{target.name} shares its files with {source.name}")
    source_df = read_refreshed_table(spark, source.name)
    target_df = read_refreshed_table(spark, target.name)
    if schema_diff := find_schema_difference(
        source_df.schema, target_df.schema, strict=False
    ):
        raise MigrationError(f"{target.name} cannot be updated in place: {schema_diff}")
    return source_df, target_df


def _exchange(
    source_df: DataFrame,
    table: TableDefinition,
    changed_partitions_df: DataFrame,
    build_rows: Callable[[Column], DataFrame],
) -> int:
    """Overwrite the changed partitions, drop those left empty, and return the number written.

    ``build_rows`` takes a partition filter and returns the replacement rows. After a round trip
    through the table's file format, they must exactly match the same partitions in ``source_df``.
    """
    spark = source_df.sparkSession
    partitions_written = 0
    with scratch_scope():
        staged_batches = []
        for batch in iter_partition_batches(changed_partitions_df):
            partition_filter = build_partition_filter(table, batch)
            staged = StagedRows(spark, table, create_scoped_scratch_dir(spark).path)
            staged.add(build_rows(partition_filter))
            assert_copy(
                source_df.filter(partition_filter), staged.read(), compare_values=True
            )
            staged_batches.append((batch, staged))
        wait_for_previous_steps()
        for batch, staged in staged_batches:
            staged_df = staged.read()
            staged_partitions = set(batch)
            if table.partition_columns:
                partition_values_df = staged_df.select(
                    partitions.partition_values_column(table)
                ).distinct()
                staged_partitions = {
                    tuple(values) for (values,) in partition_values_df.collect()
                }
            whole_table = not table.partition_columns
            output_df = TableCopy(table, table, staged_df).arranged()
            partitions.overwrite(table, output_df, whole_table=whole_table)
            partitions.drop_partitions(spark, table, set(batch) - staged_partitions)
            partitions_written += len(staged_partitions)
    return partitions_written
