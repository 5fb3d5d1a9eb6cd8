"""Clone tables as independent copies with the same schema, format, layout and properties."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tableferry.names import LOAD_HISTORY_SUFFIX, NameList, ObjectName, MigrationRoute
from tableferry.operators import ddl
from tableferry.operators.file_copy import table_files
from tableferry.operators.incremental import refresh_clone
from tableferry.operators.publish import (
    TableCopy,
    TableSwap,
    validate_target_location,
    get_table_location,
    read_refreshed_table,
    publish,
)
from tableferry.provenance import (
    stamp_provenance,
    get_last_copy_interval,
    stamp_matches_target,
)
from tableferry.runs import Outcome, RunLog, Step, run_steps
from tableferry.sources.catalog import (
    TableDefinition,
    describe,
    discover_objects,
    find,
    find_helper,
    build_helper_properties,
)
from tableferry.sources.exports import MANAGED
from tableferry.sources.formats import PLAIN_FILE_FORMATS
from tableferry.sources.occupancy import TableLocationIndex


@dataclass(frozen=True)
class CloneOptions:
    """Copy and verification options. See ``clone_tables`` for the meaning of each field."""

    copy_files: bool = False
    compare_values: bool = False
    trust_file_times: bool = False


def clone_tables(
    spark: SparkSession,
    source_schema: str,
    target_catalog: str,
    target_schema: str | None = None,
    *,
    tables: NameList = None,
    target_table: str | None = None,
    location: str | None = None,
    copy_files: bool = False,
    compare_values: bool = False,
    trust_file_times: bool = False,
    parallel: int = 1,
    log: RunLog | None = None,
) -> DataFrame:
    """Clone all tables in a schema, or only those listed, and return a status for each.

    Clones are managed by default. If ``location`` is set, they are external, each in a subdirectory
    named after the table. Every copy is verified before its source gets a provenance stamp, and
    ``compare_values`` extends that check to every value. The run stops at the first failure. With
    ``copy_files``, data files are copied directly where possible, which is much cheaper than
    rewriting the rows. The status reports which method was used.

    An existing target is replaced only after the new copy has been verified. If the source's
    provenance stamp identifies the target as an earlier clone, only changed partitions are written.
    ``trust_file_times`` also skips reading partitions with no files modified since the last clone.
    """
    route = MigrationRoute.between(source_schema, target_catalog, target_schema)
    sources = discover_objects(spark, route.source, tables, views=False)
    method = CloneOptions(copy_files, compare_values, trust_file_times)
    steps = build_clone_steps(spark, route, sources, method, target_table, location)
    return run_steps(spark, steps, log, parallel=parallel)


def build_clone_steps(
    spark: SparkSession,
    route: MigrationRoute,
    sources: list[TableDefinition],
    method: CloneOptions,
    new_name: str | None = None,
    location: str | None = None,
) -> list[Step]:
    """Build one step per source, validating all target names and locations before any write."""
    steps = []
    occupancy = TableLocationIndex(spark, route.source, route.target)
    for source, name in zip(
        sources, route.targets([table.name for table in sources], new_name)
    ):
        folder = get_table_location(spark, location, name) if location else None
        if folder:
            validate_target_location(
                spark, folder, sources, owners=[name, TableSwap(spark, name).staging]
            )
        run = partial(_clone_table, spark, source.name, name, folder, method, occupancy)
        steps.append(
            Step(source.object_type, source.name, name, "clone", run, source.provider)
        )
    return steps


def _clone_table(
    spark: SparkSession,
    source_name: ObjectName,
    name: ObjectName,
    folder: str | None,
    method: CloneOptions,
    occupancy: TableLocationIndex,
) -> Outcome:
    """Clone one table, including its streaming progress and load history but not its comment."""
    started_at = datetime.now(UTC)
    source = describe(spark, source_name)
    target = replace(
        ddl.derive_table_definition(source, name, folder),
        comment=None,
        properties=ddl.get_clone_properties(source),
    )
    source_df = read_refreshed_table(spark, source.name)
    table_copy = TableCopy(source, target, source_df, method.compare_values)
    existing = find(spark, name)
    if (
        existing
        and _is_refreshable_clone(existing, table_copy)
        and not TableSwap(spark, name).is_interrupted()
    ):
        outcome = _refresh_clone(table_copy, existing, method.trust_file_times)
    else:
        files = table_files(spark, source)
        source_bytes = files.size_in_bytes()
        action = "replace" if existing else "create"
        table_copy = (
            replace(table_copy, files=files)
            if method.copy_files
            else table_copy.scanned_once()
        )
        publish_result = publish(table_copy, occupancy)
        outcome = Outcome.verified(
            *publish_result, action=action, source_bytes=source_bytes
        )
    _clone_load_history(spark, source.name, name, occupancy)
    stamp_provenance(
        spark,
        source.name,
        "cloned",
        name,
        f"{target.object_type.lower()} clone",
        started_at,
    )
    return replace(
        outcome, status_text=outcome.status_text + ddl.format_redaction_note(source)
    )


def _refresh_clone(
    table_copy: TableCopy, existing: TableDefinition, trust_file_times: bool
) -> Outcome:
    spark = table_copy.rows.sparkSession
    name = existing.name
    last_copy = (
        get_last_copy_interval(table_copy.source.properties, "cloned", name)
        if trust_file_times
        else None
    )
    result = refresh_clone(spark, table_copy.source.name, name, last_copy)
    row_count = table_copy.verify(name) if table_copy.compare_values else result.rows
    stale_keys = (
        ddl.get_clone_properties(existing).keys() - table_copy.target.properties
    )
    ddl.unset_properties(spark, name, *stale_keys)
    ddl.set_properties(spark, name, table_copy.target.properties)
    status_text = f"partitions written: {result.partitions_written}"
    return Outcome.verified(row_count, status_text, action="refresh")


def _clone_load_history(
    spark: SparkSession,
    source: ObjectName,
    target: ObjectName,
    occupancy: TableLocationIndex,
) -> None:
    """Copy the source's load history to the target, or drop the target's if the source has none."""
    name = target.with_suffix(LOAD_HISTORY_SUFFIX)
    source_history = find(spark, source.with_suffix(LOAD_HISTORY_SUFFIX))
    if source_history and source_history.serves:
        properties = ddl.get_clone_properties(source_history) | build_helper_properties(
            target
        )
        target_history = replace(
            ddl.derive_table_definition(source_history, name, None),
            properties=properties,
        )
        find_helper(spark, name, target)
        publish(
            TableCopy(
                source_history,
                target_history,
                read_refreshed_table(spark, source_history.name),
            ),
            occupancy,
        )
    elif (stale_history := find(spark, name)) and stale_history.serves:
        ddl.drop_table(spark, name)


def _is_refreshable_clone(existing: TableDefinition, table_copy: TableCopy) -> bool:
    """Return whether the target is a clone of this source that can be refreshed in place.

    An unpartitioned managed table would need a full rewrite anyway, so a table swap is safer.
    """
    target = table_copy.target
    return (
        stamp_matches_target(table_copy.source.properties, "cloned", existing.name)
        and (bool(target.partition_columns) or target.object_type != MANAGED)
        and target.provider in PLAIN_FILE_FORMATS
        and existing.is_stored_like(target)
    )
