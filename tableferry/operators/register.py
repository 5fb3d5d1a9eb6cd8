"""Register external tables in the target catalog without modifying their existing data files."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.errors import MigrationError
from tableferry.functions.mounts import is_internal_path, resolve_mounts
from tableferry.names import NameList, ObjectName, MigrationRoute, require_non_empty
from tableferry.operators import ddl, partitions
from tableferry.operators.publish import (
    TableSwap,
    register_external_table,
    read_refreshed_table,
)
from tableferry.provenance import stamp_provenance
from tableferry.reconcile.verify import assert_copy
from tableferry.runs import (
    DRY_RUN_SUCCESS,
    FAILED,
    SUCCESS,
    Outcome,
    RunLog,
    Step,
    wait_for_previous_steps,
    run_steps,
)
from tableferry.runtime import create_local_dataframe
from tableferry.sources.catalog import (
    TableDefinition,
    discover_objects,
    find,
    find_helper,
    build_helper_properties,
)
from tableferry.sources.exports import EXTERNAL

REJECTION_REASONS = {
    "no_location": "the source has no storage location",
    "needs_copy": "the files lie on storage that the target cannot reach; clone the table instead",
    "managed_source": "dropping the managed source would delete the files; make it external first",
    "schema_missing": "the target schema does not exist",
    "name_taken": "the target name belongs to something that is not an external table",
}


def sync_tables(
    spark: SparkSession,
    source_schema: str,
    target_catalog: str,
    target_schema: str,
    *,
    tables: NameList = None,
    dry_run: bool = True,
    mounts: DataFrame | None = None,
    stamp_comment: bool = False,
    parallel: int = 1,
    log: RunLog | None = None,
) -> DataFrame:
    """Register all external tables in a schema, or only those listed, under the same names.

    A dry run (the default) makes no changes. It assesses every table and reports its ``reason``
    and row count. A real run verifies each table and stops at the first failure.
    With ``stamp_comment``, provenance is also written to the first line of each source's comment.
    """
    route = MigrationRoute.between(
        source_schema, target_catalog, require_non_empty(target_schema, "target schema")
    )
    sources = discover_objects(spark, route.source, tables, views=False)
    operation = Registration.assess if dry_run else Registration.apply
    steps = build_register_steps(
        spark, route, sources, operation, mounts, stamp_comment=stamp_comment
    )
    return run_steps(spark, steps, log, keep_going=dry_run, parallel=parallel)


def align_tables(
    spark: SparkSession,
    source_schema: str,
    target_catalog: str,
    target_schema: str | None = None,
    *,
    tables: NameList = None,
    target_table: str | None = None,
    mounts: DataFrame | None = None,
    stamp_comment: bool = False,
    parallel: int = 1,
    log: RunLog | None = None,
) -> DataFrame:
    """Sync each registered table with its source independently. Intended for scheduled runs.

    Missing targets are created. Targets with format or schema drift are recreated if external and
    rejected otherwise. Targets already in sync only have their partitions updated.
    See ``sync_tables`` for ``stamp_comment``.
    """
    route = MigrationRoute.between(source_schema, target_catalog, target_schema)
    sources = discover_objects(spark, route.source, tables, views=False)
    operation = Registration.align
    steps = build_register_steps(
        spark, route, sources, operation, mounts, target_table, stamp_comment
    )
    return run_steps(spark, steps, log, keep_going=True, parallel=parallel)


def build_register_steps(
    spark: SparkSession,
    route: MigrationRoute,
    sources: list[TableDefinition],
    operation: Callable[[Registration], Outcome],
    mounts: DataFrame | None = None,
    new_name: str | None = None,
    stamp_comment: bool = False,
) -> list[Step]:
    """Build one step per source table that calls ``operation`` on its registration."""
    storage_paths = resolve_accessible_paths(
        spark, (source.location for source in sources), mounts
    )
    steps = []
    for source, name in zip(
        sources, route.targets([table.name for table in sources], new_name)
    ):
        folder = storage_paths.get(source.location)
        run = partial(
            operation, Registration(spark, source, name, folder, mounts, stamp_comment)
        )
        steps.append(
            Step(
                source.object_type, source.name, name, "register", run, source.provider
            )
        )
    return steps


def resolve_accessible_paths(
    spark: SparkSession, locations: Iterable[str | None], mounts: DataFrame | None
) -> dict[str, str]:
    """Map locations to their storage paths, omitting any that the target cannot access."""
    locations_df = create_local_dataframe(
        spark, ({"location": location} for location in locations), "location string"
    )
    accessible_df = resolve_mounts(locations_df, "location", mounts).filter(
        ~is_internal_path(F.col("storage_path"))
    )
    return dict(accessible_df.select("location", "storage_path").collect())


@dataclass(frozen=True)
class Registration:
    """A source table to register, with its target name and resolved storage path."""

    spark: SparkSession
    source: TableDefinition
    name: ObjectName
    folder: str | None
    mounts: DataFrame | None = None
    stamp_comment: bool = False

    def refusal(self) -> Outcome | None:
        """Return a failed outcome for the first unmet precondition, or None if all are met."""
        if self.folder is None:
            reason = "needs_copy" if self.source.location else "no_location"
        elif self.source.object_type != EXTERNAL:
            reason = "managed_source"
        elif not self.spark.catalog.databaseExists(self.name.schema.sql):
            reason = "schema_missing"
        elif (
            existing := find(self.spark, self.name)
        ) and existing.object_type != EXTERNAL:
            reason = "name_taken"
        else:
            return None
        return Outcome(
            REJECTION_REASONS[reason], FAILED, action="refuse", reason=reason
        )

    def assess(self) -> Outcome:
        """Report whether the table can be registered, along with its row count."""
        ready_outcome = Outcome(
            "can be registered", command_code=DRY_RUN_SUCCESS, reason="ready"
        )
        row_count = self.spark.table(self.source.name.sql).count()
        return replace(
            self.refusal() or ready_outcome, action=None, source_rows=row_count
        )

    def apply(self) -> Outcome:
        """Register and verify the table, then record provenance on its source.

        An existing external target is replaced unless its storage definition already matches.
        """
        if rejection := self.refusal():
            return rejection
        source_df = read_refreshed_table(self.spark, self.source.name)
        target = ddl.derive_table_definition(self.source, self.name, self.folder)
        existing = find(self.spark, self.name)
        if existing and existing.is_stored_like(target):
            action = "none"
            row_count = self._catch_up(existing, source_df)
        elif existing:
            action = "recreate"
            row_count = self._recreate(target, source_df)
        else:
            action = "create"
            row_count = self._create(target, source_df)
        method = "registration over the same files"
        stamp_provenance(
            self.spark,
            self.source.name,
            "synced",
            self.name,
            method,
            in_comment=self.stamp_comment,
        )
        message = (
            f"registered over {self.folder}{ddl.format_redaction_note(self.source)}"
        )
        return Outcome.verified(
            row_count, message, command_code=SUCCESS, action=action, reason="ready"
        )

    def align(self) -> Outcome:
        """Register the table only if its target is missing or has drifted."""
        existing = find(self.spark, self.name)
        reason = _detect_drift(self.source, existing)
        if reason != "in_sync":
            return replace(self.apply(), reason=reason)
        row_count = None
        if existing.object_type == EXTERNAL and existing.location == self.folder:
            row_count = self._catch_up(
                existing, read_refreshed_table(self.spark, self.source.name)
            )
        elif existing.object_type == EXTERNAL:
            partitions.sync_with_storage(self.spark, existing)
        return Outcome.verified(
            row_count, "format and columns are equal", action="none", reason=reason
        )

    def _catch_up(self, table: TableDefinition, source_df: DataFrame) -> int:
        """Sync an existing target with the source's partitions, including custom locations."""
        wait_for_previous_steps()
        partitions.sync_with_storage(self.spark, table)
        return self._complete(table, source_df)

    def _recreate(self, table: TableDefinition, source_df: DataFrame) -> int:
        """Recreate the target, testing under a staging name first so failure keeps the old one."""
        staging_name = TableSwap(self.spark, self.name).staging
        if find_helper(self.spark, staging_name, self.name):
            ddl.drop_table(self.spark, staging_name)
        self._create(
            replace(
                table, name=staging_name, properties=build_helper_properties(self.name)
            ),
            source_df,
        )
        ddl.drop_table(self.spark, staging_name)
        ddl.drop_table(self.spark, self.name)
        return self._create(table, source_df)

    def _create(self, table: TableDefinition, source_df: DataFrame) -> int:
        try:
            register_external_table(table, source_df)
            row_count = self._complete(table, source_df)
            wait_for_previous_steps()
            return row_count
        except Exception:
            ddl.drop_table(self.spark, table.name)
            raise

    def _complete(self, table: TableDefinition, source_df: DataFrame) -> int:
        """Add source partitions stored outside the table directory, then verify the target."""
        if missing_locations := partitions.get_missing_partition_locations(
            self.spark, self.source, table
        ):
            storage_paths = resolve_accessible_paths(
                self.spark, missing_locations.values(), self.mounts
            )
            if inaccessible := set(missing_locations.values()) - storage_paths.keys():
                raise MigrationError(
                    f"{min(inaccessible)}: {REJECTION_REASONS['needs_copy']}"
                )
            partition_paths = {
                partition: storage_paths[location]
                for partition, location in missing_locations.items()
            }
            partitions.add_partitions(self.spark, table, partition_paths)
        return assert_copy(source_df, read_refreshed_table(self.spark, table.name))


def _detect_drift(source: TableDefinition, target: TableDefinition | None) -> str:
    """Return the target's drift status. Location, options and properties are not compared."""
    if target is None:
        return "missing"
    if target.is_view:
        return "not_a_table"
    if target.provider != source.provider:
        return "format_changed"
    return "in_sync" if target.columns == source.columns else "schema_changed"
