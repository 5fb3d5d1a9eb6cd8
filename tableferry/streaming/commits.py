"""Commit micro-batches to a file-based table exactly once, even after a crash at any point.

Spark may replay a batch after a restart, so each writer records its last batch ID in a table
property, which clones inherit. A batch is written to a staging directory, recorded, and then moved
into the table by Spark tasks. A recorded but incomplete batch is recovered from its staged files.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from tableferry.errors import MigrationError
from tableferry.functions.rows import null_safe_join_condition
from tableferry.names import ObjectName
from tableferry.operators import ddl, file_copy, partitions
from tableferry.operators.partitions import Partition, StagedRows
from tableferry.operators.publish import read_refreshed_table
from tableferry.runtime import ScratchDir, iter_batches, scratch_scope, store
from tableferry.sources.catalog import (
    TableDefinition,
    describe,
    find_helper,
    build_helper_properties,
)
from tableferry.sources.formats import PLAIN_FILE_FORMATS

# Pending operations for staged data: append the rows, or overwrite partitions with them.
_ADD, _REPLACE = "add", "replace"

# Name suffix of the helper table used to overwrite a table's original partition directories.
_HOME_SUFFIX = "home"


@dataclass(frozen=True)
class Appender:
    """Appends the batches of one writer to a table."""

    spark: SparkSession
    table: ObjectName
    writer: str

    def last_batch(self) -> int:
        """Complete any pending commit and return the last committed batch ID, or -1 if none."""
        return self._completed(describe(self.spark, self.table))

    def _completed(self, table: TableDefinition) -> int:
        batch_id, *pending_commit = table.properties.get(self._key, "-1").split()
        if pending_commit:
            operation, encoded_path = pending_commit
            staged = StagedRows(self.spark, table, bytes.fromhex(encoded_path).decode())
            self._commit(table, int(batch_id), [staged.read()], operation)
        return int(batch_id)

    def write(self, batch_id: int, batch_df: DataFrame) -> bool:
        """Apply the batch unless it is already committed. Return whether it was applied."""
        table = describe(self.spark, self.table)
        last_batch_id = self._completed(table)
        if batch_id <= last_batch_id:
            return False
        if batch_id > last_batch_id + 1:
            raise MigrationError(
                f"{self.table} lacks batches {last_batch_id + 1} to {batch_id - 1}; "
                "clone it again from the table that the writer last wrote to"
            )
        with scratch_scope():
            self._apply(table, batch_id, batch_df)
        return True

    def _apply(
        self, table: TableDefinition, batch_id: int, batch_df: DataFrame
    ) -> None:
        self._commit(
            table, batch_id, [partitions.rebalance_by_partition(batch_df, table)], _ADD
        )

    def _commit(
        self,
        table: TableDefinition,
        batch_id: int,
        dfs: list[DataFrame],
        operation: str,
    ) -> None:
        if table.provider not in PLAIN_FILE_FORMATS or table.buckets:
            raise MigrationError(f"{table.name} is not a plain, unbucketed file table")
        # Stage under the table location so that moves are cheap. Readers skip this directory.
        staging_dir = ScratchDir(self.spark, f"{table.location}/_staging")
        staged = StagedRows(self.spark, table, staging_dir.path)
        try:
            for df in dfs:
                staged.add(df)
        except Exception:
            staging_dir.discard()
            raise
        self._note(batch_id, operation, staging_dir.path)
        if operation == _ADD:
            self._move_in(staged)
        elif table.partition_columns:
            self._exchange(staged)
        else:
            partitions.overwrite(table, staged.read(), whole_table=True)
        self._note(batch_id)
        staging_dir.discard()
        self.spark.catalog.refreshTable(table.name.sql)

    def _move_in(self, staged: StagedRows) -> None:
        """Move staged files into the table. A crash leaves exactly the missing files in staging."""
        table = staged.table
        files_df = file_copy.list_files(self.spark, staged.folder)
        for folder_batch in (
            _batch_partition_folders(files_df) if table.partition_columns else ()
        ):
            partitions.add_partitions(
                self.spark,
                table,
                _get_partition_locations(table.location, folder_batch),
            )
        file_copy.move_files(files_df, staged.folder, table.location)

    def _exchange(self, staged: StagedRows) -> None:
        """Overwrite partitions with staged data. Readers never see a partially written partition.

        Partitions point to the staging directories while the originals are overwritten. The write
        uses a helper table at the original location, since the partitions no longer point there.
        """
        table = staged.table
        folder_batches = list(
            _batch_partition_folders(file_copy.list_files(self.spark, staged.folder))
        )
        for folder_batch in folder_batches:
            partitions.point_partitions(
                self.spark, table, _get_partition_locations(staged.folder, folder_batch)
            )

        helper_name = table.name.with_suffix(_HOME_SUFFIX)
        base_definition = ddl.derive_table_definition(
            table, helper_name, table.location
        )
        helper_table = replace(
            base_definition, properties=build_helper_properties(table.name)
        )
        if find_helper(self.spark, helper_name, table.name):
            ddl.drop_table(self.spark, helper_name)
        staged_df = staged.read()
        ddl.create_table(self.spark, helper_table, staged_df.schema)
        partitions.overwrite(helper_table, staged_df, whole_table=False)
        ddl.drop_table(self.spark, helper_name)

        for folder_batch in folder_batches:
            partitions.point_partitions(
                self.spark,
                table,
                _get_partition_locations(table.location, folder_batch),
            )

    def _note(self, batch_id: int, operation: str = "", staging_path: str = "") -> None:
        """Record the commit state. The path is hex-encoded, as Spark redacts values like "url"."""
        commit_state = f"{batch_id} {operation} {staging_path.encode().hex()}".strip()
        ddl.set_properties(self.spark, self.table, {self._key: commit_state})

    @property
    def _key(self) -> str:
        return ddl.WRITER_PREFIX + hashlib.sha256(self.writer.encode()).hexdigest()[:16]


@dataclass(frozen=True)
class Upserter(Appender):
    """Upserts the batches of one writer into a table with one row per key.

    The key must determine the table's partition values. Only partitions containing a key from the
    batch are rewritten, into as few files as their size allows, and only rows with those keys are
    combined.
    """

    key: Sequence[str]
    combine: Callable[[DataFrame], DataFrame]
    """Reduces rows with the table's schema to one per key. Must be commutative and associative."""

    def _apply(
        self, table: TableDefinition, batch_id: int, batch_df: DataFrame
    ) -> None:
        updates_df = store(self.combine(batch_df)).rows
        target_df = read_refreshed_table(self.spark, table.name)

        def merge_partitions(partition_batch: list[Partition]) -> DataFrame:
            old_df, new_df = (
                df.filter(partitions.build_partition_filter(table, partition_batch))
                for df in (target_df, updates_df)
            )
            join_condition = null_safe_join_condition(old_df, new_df, self.key)
            upserted_df = self.combine(
                old_df.join(new_df, join_condition, "left_semi").unionByName(new_df)
            )
            unchanged_df = old_df.join(new_df, join_condition, "left_anti")
            return partitions.rebalance_by_partition(
                unchanged_df.unionByName(upserted_df), table
            )

        affected_partitions_df = updates_df.select(
            partitions.partition_values_column(table)
        ).distinct()
        if merged_dfs := [
            merge_partitions(batch)
            for batch in partitions.iter_partition_batches(affected_partitions_df)
        ]:
            self._commit(table, batch_id, merged_dfs, _REPLACE)
        else:
            self._note(batch_id)


def _batch_partition_folders(files_df: DataFrame) -> Iterator[list[str]]:
    """Return the files' distinct partition directories in batches of bounded size."""
    subfolders_df = files_df.select("subfolder").distinct()
    return iter_batches(row.subfolder for row in subfolders_df.toLocalIterator())


def _get_partition_locations(root: str, subfolders: list[str]) -> dict[Partition, str]:
    return {
        partitions.partition_of_folder(folder): f"{root}/{folder}"
        for folder in subfolders
    }
