"""Rewrite tables to the target, optionally applying a query or changing the format or layout."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.functions.mounts import is_internal_path, resolve_mounts
from tableferry.names import NameList, ObjectName, MigrationRoute, quote
from tableferry.operators import ddl
from tableferry.operators.publish import (
    TableCopy,
    TableSwap,
    validate_target_location,
    get_table_location,
    read_refreshed_table,
    publish,
)
from tableferry.provenance import stamp_provenance
from tableferry.runs import Outcome, RunLog, Step, run_steps
from tableferry.runtime import current_schema
from tableferry.sources import storage
from tableferry.sources.catalog import TableDefinition, discover_objects
from tableferry.sources.formats import check_codec_supported, with_lossless_defaults
from tableferry.sources.occupancy import TableLocationIndex


@dataclass(frozen=True)
class Overrides:
    """Settings to change during a rewrite. Unset fields are inherited from the source."""

    query: str | Callable[[DataFrame], DataFrame] | None = None
    """A SQL query resolved against the source schema, or a transform of the source DataFrame."""
    file_format: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    """Replaces the source's options instead of merging with them."""
    partition_by: Sequence[str] = ()
    """Replaces all of the source's partitioning or clustering."""


def rewrite_table(
    spark: SparkSession,
    source_table: str,
    target_catalog: str,
    target_schema: str | None = None,
    *,
    target_table: str | None = None,
    overrides: Overrides = Overrides(),
    location: str | None = None,
    stamp_comment: bool = False,
    log: RunLog | None = None,
) -> DataFrame:
    """Rewrite one table and return its status. Set ``location`` to create an external table there.

    The comment and properties are always inherited from the source; the location never is. The
    query runs once and the target is verified against its result, including a value comparison if
    the format or options are overridden. An existing target is replaced, even at the same location.
    ``stamp_comment`` also writes the provenance stamp to the first line of the source's comment.
    """
    source_name = ObjectName.parse(source_table, "source table")
    route = MigrationRoute.between(
        source_name.schema.sql, target_catalog, target_schema
    )
    sources = discover_objects(
        spark, source_name.schema, [source_name.name], views=False
    )
    if not sources:
        raise ValueError(f"{source_name} is not a table")
    (target,) = route.targets([source_name], target_table)
    target_location = storage.qualify_path(spark, location) if location else None
    if target_location:
        validate_target_location(
            spark,
            target_location,
            sources,
            owners=[target, TableSwap(spark, target).staging],
        )
    location_index = TableLocationIndex(spark, route.source, route.target)
    context = _RewriteContext(spark, overrides, stamp_comment, location_index)
    return run_steps(spark, [context.step(sources[0], target, target_location)], log)


def rewrite_tables(
    spark: SparkSession,
    source_schema: str,
    target_catalog: str,
    target_schema: str | None = None,
    *,
    tables: NameList = None,
    target_table: str | None = None,
    overrides: Overrides = Overrides(),
    location: str | None = None,
    stamp_comment: bool = False,
    parallel: int = 1,
    log: RunLog | None = None,
) -> DataFrame:
    """Rewrite all tables in a schema, or the listed ones, with the same overrides.

    If ``location`` is set, each table is written to its own subdirectory under it.
    """
    if isinstance(overrides.query, str):
        raise ValueError(
            "a SQL query names its own tables, so it fits rewrite_table only"
        )
    route = MigrationRoute.between(source_schema, target_catalog, target_schema)
    sources = discover_objects(spark, route.source, tables, views=False)
    targets = route.targets([table.name for table in sources], target_table)
    location_index = TableLocationIndex(spark, route.source, route.target)
    context = _RewriteContext(spark, overrides, stamp_comment, location_index)
    steps = []
    for source, target in zip(sources, targets):
        target_location = (
            get_table_location(spark, location, target) if location else None
        )
        if target_location:
            validate_target_location(
                spark,
                target_location,
                sources,
                owners=[target, TableSwap(spark, target).staging],
            )
        steps.append(context.step(source, target, target_location))
    return run_steps(spark, steps, log, parallel=parallel)


def with_storage_paths(
    rows: DataFrame, column: str, mounts: DataFrame, outcome_column: str
) -> DataFrame:
    """Resolve the mount paths in ``column`` to storage paths, for use as a rewrite query.

    ``outcome_column`` is set to mounted, no_path, unresolved (internal path with no matching mount)
    or direct.
    """
    path = F.col(quote(column))
    outcome = (
        F.when(F.col("_mount_point").isNotNull(), "mounted")
        .when(path.isNull() | (path == ""), "no_path")
        .when(is_internal_path(path), "unresolved")
        .otherwise("direct")
    )
    return (
        resolve_mounts(rows, column, mounts, prefix="_")
        .withColumns({outcome_column: outcome, column: F.col("_storage_path")})
        .drop("_mount_point", "_storage_path")
    )


@dataclass(frozen=True)
class _RewriteContext:
    """Settings and state shared by all tables in a rewrite run."""

    spark: SparkSession
    overrides: Overrides
    stamp_comment: bool
    occupancy: TableLocationIndex

    @property
    def _recodes(self) -> bool:
        return bool(self.overrides.file_format or self.overrides.options)

    def step(
        self, source: TableDefinition, target: ObjectName, location: str | None
    ) -> Step:
        """Build a table's rewrite step, validating its format and options before any step runs."""
        target_definition = ddl.derive_table_definition(source, target, location)
        if self._recodes:
            provider = (self.overrides.file_format or source.provider).strip().lower()
            # Hive table options specify SerDe classes, which do not apply to other providers.
            inherited_options = (
                {}
                if source.provider == "hive" and provider != "hive"
                else target_definition.options
            )
            options = with_lossless_defaults(
                provider, self.overrides.options or inherited_options
            )
            check_codec_supported(provider, options)
            target_definition = replace(
                target_definition, provider=provider, options=options
            )
        run = partial(self._run, source, target_definition)
        return Step(
            source.object_type, source.name, target, "rewrite", run, source.provider
        )

    def _run(
        self, source: TableDefinition, base_definition: TableDefinition
    ) -> Outcome:
        spark, query = self.spark, self.overrides.query
        df = read_refreshed_table(spark, source.name)
        if isinstance(query, str):
            with current_schema(spark, source.name.schema):
                df = spark.sql(query)
        elif query:
            df = query(df)

        target_definition = _with_layout(
            base_definition, df.columns, self.overrides.partition_by
        )
        output_df = _nullify_empty_partition_values(
            df, target_definition.partition_columns
        )
        table_copy = TableCopy(
            source, target_definition, output_df, self._recodes, is_plain_scan=not query
        )
        row_count, _ = publish(table_copy.witnessed(), self.occupancy)
        method = f"rewrite as {target_definition.provider}"
        stamp_provenance(
            spark,
            source.name,
            "upgraded",
            target_definition.name,
            method,
            in_comment=self.stamp_comment,
        )
        return Outcome.verified(
            row_count,
            f"rewritten as {target_definition.provider}{ddl.format_redaction_note(source)}",
        )


def _with_layout(
    table: TableDefinition, available_columns: list[str], partition_by: Sequence[str]
) -> TableDefinition:
    """Apply the requested partitioning, or restrict the existing layout to available columns."""
    columns_by_lower = {name.lower(): name for name in available_columns}

    def resolve_columns(names: Sequence[str]) -> tuple[str, ...]:
        return tuple(
            columns_by_lower[name.lower()]
            for name in names
            if name.lower() in columns_by_lower
        )

    if missing_columns := [
        name for name in partition_by if name.lower() not in columns_by_lower
    ]:
        raise ValueError(
            f"cannot partition by {', '.join(missing_columns)}: no such column"
        )
    if partition_by:
        base_definition = replace(
            table, clustering_columns=(), buckets=None, transforms=()
        )
        return replace(base_definition, partition_columns=resolve_columns(partition_by))
    bucket_columns = (
        (*table.buckets.columns, *table.buckets.sorted_by) if table.buckets else ()
    )
    return replace(
        table,
        partition_columns=resolve_columns(table.partition_columns),
        clustering_columns=resolve_columns(table.clustering_columns),
        buckets=(
            table.buckets
            if len(resolve_columns(bucket_columns)) == len(bucket_columns)
            else None
        ),
    )


def _nullify_empty_partition_values(
    rows: DataFrame, partition_columns: Sequence[str]
) -> DataFrame:
    """Convert empty strings in partition columns to null, as partition paths cannot store them."""
    string_columns = [
        name
        for name, dtype in rows.dtypes
        if name in partition_columns and dtype == "string"
    ]
    return rows.withColumns(
        {name: F.nullif(F.col(quote(name)), F.lit("")) for name in string_columns}
    )
