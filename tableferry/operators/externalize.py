"""Convert managed tables to external tables, either in place or by copying to a new location."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tableferry.errors import VerificationError
from tableferry.names import (
    STAGING_SUFFIX,
    NameList,
    ObjectName,
    MigrationRoute,
    SchemaName,
    normalize_names,
    require_non_empty,
)
from tableferry.operators import ddl
from tableferry.operators.file_copy import table_files
from tableferry.operators.publish import (
    TableCopy,
    TableSwap,
    validate_target_location,
    get_table_location,
    read_refreshed_table,
    find_lenient_read_setting,
)
from tableferry.operators.register import Registration, build_register_steps
from tableferry.provenance import STAMP_KEYS
from tableferry.reconcile.verify import assert_copy
from tableferry.runs import Outcome, RunLog, Step, wait_for_previous_steps, run_steps
from tableferry.sources import catalog, session_catalog
from tableferry.sources.catalog import TableDefinition
from tableferry.sources.exports import EXTERNAL, MANAGED
from tableferry.sources.occupancy import TableLocationIndex


def externalize_in_place(
    spark: SparkSession,
    source_schema: str,
    target_catalog: str,
    target_schema: str,
    *,
    tables: NameList,
    mounts: DataFrame | None = None,
    parallel: int = 1,
    log: RunLog | None = None,
) -> DataFrame:
    """Make the listed tables external without moving data, and register them in the target.

    A table is converted only if it passes all other registration checks. The run stops at the
    first failure.
    """
    route = MigrationRoute.between(
        source_schema, target_catalog, require_non_empty(target_schema, "target schema")
    )
    if not normalize_names(tables):
        raise ValueError("the tables to convert must be listed")
    sources = catalog.discover_objects(spark, route.source, tables, views=False)
    steps = build_register_steps(spark, route, sources, _convert, mounts)
    return run_steps(spark, steps, log, parallel=parallel)


def _convert(planned: Registration) -> Outcome:
    registration = replace(
        planned, source=replace(planned.source, object_type=EXTERNAL)
    )
    if rejection := registration.refusal():
        return rejection
    wait_for_previous_steps()
    if planned.source.object_type == MANAGED:
        session_catalog.mark_external(planned.spark, planned.source.name)
    return registration.apply()


def externalize_by_copy(
    spark: SparkSession,
    source_schema: str,
    location: str,
    *,
    tables: NameList = None,
    staging_suffix: str = STAGING_SUFFIX,
    staging_schema: str | None = None,
    copy_files: bool = False,
    parallel: int = 1,
    log: RunLog | None = None,
) -> DataFrame:
    """Replace managed tables with external tables of the same name, stored under ``location``.

    Each copy is verified value by value before the original is modified, and the original is
    dropped last, so a complete table always exists. Rerun with the same parameters to resume an
    interrupted run. A table is rejected if its directory contains the location of another table
    from any schema. Pause all writers to the tables first. See ``clone_tables`` for
    ``copy_files``.
    """
    schema = SchemaName.parse(source_schema, "source schema")
    root = require_non_empty(location, "location")
    suffix = require_non_empty(staging_suffix, "staging suffix")
    staging_schema_name = SchemaName.parse(staging_schema) if staging_schema else None

    # A table left renamed by an interrupted swap is discovered through its helper tables.
    existing_tables = catalog.describe_all(
        spark, schema, catalog.list_object_names(spark, schema)
    )
    tables_by_name = {table.name.name: table for table in existing_tables}
    steps = []
    location_index = TableLocationIndex(spark, schema)
    for table_name in catalog.select_names(
        {t.serves or t.name.name for t in existing_tables}, tables, schema
    ):
        swap = TableSwap(spark, schema.child(table_name), suffix, staging_schema_name)
        table = tables_by_name.get(table_name) or tables_by_name.get(swap.retired.name)
        if table is None or table.is_view:
            continue
        folder = get_table_location(spark, root, swap.name)
        if (table.object_type, table.location) != (EXTERNAL, folder):
            _check_droppable(table, location_index)
            _check_complete_read(spark, table)
            if overlapping_table := location_index.overlapping(
                folder, besides=[swap.staging]
            ):
                raise ValueError(f"{folder} overlaps the files of {overlapping_table}")
            validate_target_location(spark, folder, [table], owners=[swap.staging])
        run = partial(_run_swap, swap, folder, copy_files)
        steps.append(Step(MANAGED, swap.name, swap.name, "swap", run, table.provider))
    return run_steps(spark, steps, log, parallel=parallel)


def _check_droppable(
    table: TableDefinition, location_index: TableLocationIndex
) -> None:
    """Raise if the table is not managed, has redacted values or contains another table's files."""
    if table.object_type != MANAGED:
        raise ValueError(f"{table.name} is not a managed table")
    if redacted_keys := ddl.get_redacted_keys(table):
        raise ValueError(
            f"{table.name} would lose the hidden {', '.join(redacted_keys)}"
        )
    if nested_table := location_index.inside(table.location, besides=[table.name]):
        raise ValueError(
            f"dropping {table.name} would delete the files of {nested_table}"
        )


def _check_complete_read(spark: SparkSession, table: TableDefinition) -> None:
    """Raise if a read setting could make both the copy and its verification skip the same file."""
    if setting := find_lenient_read_setting(spark, table):
        raise ValueError(f"{table.name} cannot be swapped while {setting} is on")


def build_external_copy(
    spark: SparkSession, name: ObjectName, folder: str
) -> TableCopy:
    """Build a ``TableCopy`` that relocates a table, keeping its provenance stamps and comment."""
    source = catalog.describe(spark, name)
    provenance_properties = {
        key: value for key, value in source.properties.items() if key in STAMP_KEYS
    }
    target = replace(
        ddl.derive_table_definition(source, name, folder),
        properties=ddl.get_clone_properties(source) | provenance_properties,
        comment=source.comment,
    )
    return TableCopy(
        source, target, read_refreshed_table(spark, name), compare_values=True
    ).scanned_once()


def _run_swap(swap: TableSwap, folder: str, copy_files: bool) -> Outcome:
    if swap.is_interrupted():
        wait_for_previous_steps()
        return Outcome.verified(
            swap.finish(), "finished an interrupted swap", action="resume"
        )
    table_copy = build_external_copy(swap.spark, swap.name, folder)
    if table_copy.source.object_type == EXTERNAL:
        swap.clear_marks()
        return Outcome("already external at this location", action="none")
    reuse_staging = _verify_existing_staging(swap, table_copy)
    method = "copied by an earlier run"
    if not reuse_staging:
        method = _stage_copy(swap, table_copy, copy_files)
    wait_for_previous_steps()
    # The copy covers only the files present when it started. An active writer may have added more.
    _assert_copy_current(swap)
    swap.release_name()
    status_text = (
        f"moved to {folder}, {method}{ddl.format_redaction_note(table_copy.source)}"
    )
    return Outcome.verified(
        swap.finish(), status_text, action="resume" if reuse_staging else "replace"
    )


def _stage_copy(swap: TableSwap, table_copy: TableCopy, copy_files: bool) -> str:
    """Stage and verify a new copy, and return a description of the copy method."""
    list_files = partial(table_files, swap.spark, table_copy.source)
    if copy_files:
        return swap.prepare(replace(table_copy, files=list_files(), witness=None))
    initial_fingerprint = list_files().fingerprint() if table_copy.witness else None
    if initial_fingerprint is None:
        return swap.prepare(replace(table_copy, witness=None))
    method = swap.prepare(table_copy)
    # A single source scan is sufficient only if no concurrent writer has changed the files.
    if list_files().fingerprint() != initial_fingerprint:
        _assert_copy_current(swap, compare_values=True)
    return method


def _assert_copy_current(swap: TableSwap, compare_values: bool = False) -> None:
    """Raise if the source table no longer matches its verified staging copy."""
    source_df = read_refreshed_table(swap.spark, swap.name)
    staging_df = swap.spark.table(swap.staging.sql)
    assert_copy(source_df, staging_df, compare_values, target_rows=swap.verified_rows())


def _verify_existing_staging(swap: TableSwap, table_copy: TableCopy) -> bool:
    """Return whether an earlier run left a complete, up-to-date staging table."""
    staging_table = swap.helper(swap.staging)
    if staging_table is None or staging_table.location != table_copy.target.location:
        return False
    try:
        swap.verify(table_copy)
    except VerificationError:
        return False
    return True
