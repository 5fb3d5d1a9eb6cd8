"""The single workflow for publishing a table copy: write, verify, then swap.

File-based tables cannot be replaced atomically. The new table is therefore built under a staging
name, and the old one is retained until the new one has been read back under the final name.
Progress is recorded in the catalog, so the next run can resume an interrupted one. Writers must be
paused.
"""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import suppress
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from tableferry.errors import MigrationError, VerificationError
from tableferry.functions.rows import columns, row_hash
from tableferry.names import SESSION_CATALOG, STAGING_SUFFIX, ObjectName, SchemaName
from tableferry.operators import ddl, partitions
from tableferry.operators.file_copy import (
    TableFiles,
    are_mounted,
    copy_table_files,
    table_files,
)
from tableferry.reconcile.verify import WriteObserver, assert_copy
from tableferry.runs import wait_for_previous_steps
from tableferry.sources import storage
from tableferry.sources.catalog import (
    HELPER_OWNER_KEY,
    TableDefinition,
    describe,
    find,
    find_helper,
    build_helper_properties,
)
from tableferry.sources.exports import EXTERNAL, MANAGED
from tableferry.sources.formats import (
    PLAIN_FILE_FORMATS,
    SELF_DESCRIBING_FORMATS,
    TEXT_FORMATS,
    check_column_types_supported,
)
from tableferry.sources.occupancy import TableLocationIndex

# Set on a staging table once it has passed verification, until the swap is complete.
VERIFIED_ROWS_KEY = "tableferry.verified_rows"

BY_FILES = "copied file by file"
BY_ROWS = "copied row by row"

# When enabled as table options or session settings, these make scans skip unreadable files.
_LENIENT_READ_OPTIONS = ("ignoreCorruptFiles", "ignoreMissingFiles")


def read_refreshed_table(spark: SparkSession, name: ObjectName) -> DataFrame:
    """Refresh a table before reading it, to avoid stale cached file listings."""
    spark.catalog.refreshTable(name.sql)
    return spark.table(name.sql)


def find_lenient_read_setting(
    spark: SparkSession, table: TableDefinition
) -> str | None:
    """Return the first enabled option or setting that lets a scan skip rows, if any."""
    options = {key.lower(): value for key, value in table.options.items()}
    for name in _LENIENT_READ_OPTIONS:
        if (
            options.get(name.lower(), spark.conf.get(f"spark.sql.files.{name}")).lower()
            == "true"
        ):
            return name
    return None


def register_external_table(table: TableDefinition, rows: DataFrame) -> None:
    """Create an external table over the files containing ``rows`` and register its partitions."""
    schema = None if table.provider in SELF_DESCRIBING_FORMATS else rows.schema
    ddl.create_table(rows.sparkSession, table, schema)
    partitions.sync_with_storage(rows.sparkSession, table)


def get_table_location(spark: SparkSession, root: str, name: ObjectName) -> str:
    """Return the fully qualified location of a table under a shared root directory."""
    return storage.qualify_path(spark, f"{root.rstrip('/')}/{name.name}")


def validate_target_location(
    spark: SparkSession,
    folder: str,
    protected: Iterable[TableDefinition],
    owners: Iterable[ObjectName],
) -> None:
    """Raise if ``folder`` overlaps a protected table, or is non-empty and unused by ``owners``."""
    for table in protected:
        if table.location and storage.paths_overlap(folder, table.location):
            raise ValueError(f"{folder} overlaps the files of {table.name}")
    if storage.is_missing_or_empty(spark, folder):
        return
    if not any(
        table and table.location == folder for table in (find(spark, n) for n in owners)
    ):
        raise ValueError(f"{folder} is not empty")


@dataclass(frozen=True)
class TableCopy:
    """A copy operation that writes rows from ``source`` to ``target``."""

    source: TableDefinition
    target: TableDefinition
    rows: DataFrame
    compare_values: bool = False
    is_plain_scan: bool = True
    """Whether ``rows`` is a direct scan that preserves the source's file layout."""
    files: TableFiles | None = None
    """If set, these source files are copied directly where possible."""
    witness: WriteObserver | None = None
    """If set, the target is verified against observed write metrics instead of a second scan."""
    row_count: int | None = None
    """If set, a freshly computed source row count that verification reuses."""

    def declare(self, table: TableDefinition) -> None:
        """Create the empty table. Drop it and raise if the catalog loses any of its partitioning.

        Nullability inferred from a query is not turned into a NOT NULL constraint.
        """
        spark = self.rows.sparkSession
        schema = (
            self.rows.schema if self.is_plain_scan else self.rows.schema.toNullable()
        )
        check_column_types_supported(table.provider, schema)
        ddl.create_table(spark, table, schema)
        expected = _get_partitioning_signature(table)
        if (
            any(expected)
            and _get_partitioning_signature(describe(spark, table.name)) != expected
        ):
            ddl.drop_table(spark, table.name)
            raise MigrationError(
                f"{table.name.schema.catalog} cannot hold this partitioning"
            )

    def fill(self, table: TableDefinition) -> str:
        """Load the rows into the newly created table and return the copy method used."""
        spark, method = self.rows.sparkSession, BY_ROWS
        if (
            table.provider not in PLAIN_FILE_FORMATS
            and not spark.table(table.name.sql).isEmpty()
        ):
            # Its options point to a table in an external system, which the source also uses.
            raise MigrationError(
                f"a new {table.provider} table has no storage of its own"
            )
        if self.files:
            fallback_reason = copy_table_files(
                spark, self.files, self.source.provider, table.name
            )
            if fallback_reason is None:
                return BY_FILES
            method = f"{BY_ROWS}, because {fallback_reason}"
        partitions.append(table, self._outgoing())
        return method

    def refill(self, table: TableDefinition) -> str:
        """Like ``fill``, but overwrite data left at the location by a previous table."""
        if self.files and not self.files.obstacle:
            partitions.overwrite(table, self.rows.limit(0), whole_table=True)
            return self.fill(table)
        partitions.overwrite(table, self._outgoing(), whole_table=True)
        return BY_ROWS

    def verify(self, name: ObjectName) -> int:
        """Return the table's row count, or raise if it does not match the source rows."""
        target_df = read_refreshed_table(self.rows.sparkSession, name)
        if self.witness and self.witness.has_watched:
            # If the format adds its own shuffle, retried tasks are counted twice. Confirm a
            # mismatch by rereading the source rows.
            with suppress(VerificationError):
                return self.witness.assert_copy(target_df)
        return assert_copy(
            self.rows, target_df, self._by_value, source_rows=self.row_count
        )

    def witnessed(self) -> TableCopy:
        """Return this copy with a write observer attached, so its rows are computed only once."""
        return replace(self, witness=WriteObserver(self.rows.schema, self._by_value))

    def scanned_once(self) -> TableCopy:
        """Return this copy, with a write observer if it is a strict file scan with no shuffle."""
        lenient_setting = find_lenient_read_setting(self.rows.sparkSession, self.source)
        if (
            self.source.provider not in PLAIN_FILE_FORMATS
            or lenient_setting
            or self._is_shuffled
        ):
            return self
        return self.witnessed()

    @property
    def _by_value(self) -> bool:
        """Whether verification compares values as well as row counts.

        Always true for text formats, which can alter values and need a full scan to count anyway.
        """
        return self.compare_values or self.target.provider in TEXT_FORMATS

    @property
    def _is_shuffled(self) -> bool:
        if partition_keys := self.target.partition_columns:
            return not (
                self.is_plain_scan
                and set(partition_keys) <= set(self.source.partition_columns)
            )
        return bool(self.target.clustering_columns)

    def arranged(self) -> DataFrame:
        """Distribute the rows for the target's layout, shuffling only for a new layout."""
        if not self._is_shuffled:
            return self.rows
        if self.target.partition_columns:
            return partitions.rebalance_by_partition(self.rows, self.target)
        # The row hash spreads a skewed key across adjacent files.
        clustering_keys = columns(self.target.clustering_columns)
        repartitioned_df = self.rows.repartitionByRange(
            *clustering_keys, row_hash(self.rows.schema)
        )
        return repartitioned_df.sortWithinPartitions(*clustering_keys)

    def _outgoing(self) -> DataFrame:
        """Return the rows to write, with any observer after the shuffle, or else at the source."""
        if not self.witness:
            return self.arranged()
        if self._is_shuffled:
            return self.witness.watch(self.arranged())
        return replace(self, rows=self.witness.watch(self.rows)).arranged()


def _get_partitioning_signature(table: TableDefinition) -> tuple[int, int, int]:
    """Return the partition column, bucket and transform counts, which any catalog must preserve."""
    num_buckets = table.buckets.count if table.buckets else 0
    return len(table.partition_columns), num_buckets, len(table.transforms)


@dataclass(frozen=True)
class TableSwap:
    """The steps that publish a new table as ``name``. Each is safe to retry after a crash."""

    spark: SparkSession
    name: ObjectName
    suffix: str = STAGING_SUFFIX
    staging_schema: SchemaName | None = None

    @property
    def staging(self) -> ObjectName:
        """The name under which the new table is built."""
        schema = self.staging_schema or self.name.schema
        return schema.child(self.name.name).with_suffix(self.suffix)

    @property
    def retired(self) -> ObjectName:
        """The backup name used for the old table until it is dropped."""
        return self.name.with_suffix(f"{self.suffix}_retired")

    def helper(self, name: ObjectName) -> TableDefinition | None:
        """Return the staging or retired table with the given name, if it exists."""
        return find_helper(self.spark, name, self.name)

    def is_interrupted(self) -> bool:
        """Return whether a run stopped after verifying its copy and retiring the old table."""
        return self.helper(self.retired) is not None

    def stage(self, table_copy: TableCopy) -> str:
        """Write the copy to the staging table, replacing any left by a previous run."""
        stale_staging = self.helper(self.staging)
        if table_copy.target.object_type == EXTERNAL:
            validate_target_location(
                self.spark,
                table_copy.target.location,
                [table_copy.source],
                [self.staging],
            )
        if stale_staging:
            ddl.drop_table(self.spark, self.staging)
        properties = {
            **table_copy.target.properties,
            **build_helper_properties(self.name),
        }
        staging = replace(table_copy.target, name=self.staging, properties=properties)
        table_copy.declare(staging)
        if stale_staging and stale_staging.location == staging.location:
            return table_copy.refill(staging)
        return table_copy.fill(staging)

    def verify(self, table_copy: TableCopy) -> None:
        """Verify the staging table and record its row count in a table property."""
        row_count = table_copy.verify(self.staging)
        ddl.set_properties(
            self.spark, self.staging, {VERIFIED_ROWS_KEY: str(row_count)}
        )

    def verified_rows(self) -> int:
        """Return the row count recorded when the staging table was verified."""
        return int(describe(self.spark, self.staging).properties[VERIFIED_ROWS_KEY])

    def prepare(self, table_copy: TableCopy) -> str:
        """Stage and verify the copy, wait for previous steps, and return the copy method.

        On failure or cancellation, a managed staging table is dropped with its files. An external
        one stays in the catalog, which allows the next run to overwrite its files.
        """
        try:
            method = self.stage(table_copy)
            self.verify(table_copy)
            wait_for_previous_steps()
            return method
        except Exception:
            failed_staging = self.helper(self.staging)
            if failed_staging and failed_staging.object_type == MANAGED:
                ddl.drop_table(self.spark, self.staging)
            raise

    def release_name(self) -> None:
        """Rename the old table to its backup name. Raise if the staging table is unverified."""
        if VERIFIED_ROWS_KEY not in describe(self.spark, self.staging).properties:
            raise MigrationError(f"{self.staging} has not been verified")
        if self._is_name_taken():
            ddl.set_properties(
                self.spark, self.name, build_helper_properties(self.name)
            )
            ddl.rename_table(self.spark, self.name, self.retired)

    def take_name(self) -> None:
        """Promote the staging table to the final name, restoring the old table on failure."""
        if self._is_name_taken():
            return
        if retired := self.helper(self.retired):
            self._follow_files(retired)
        try:
            if self.staging.schema == self.name.schema:
                ddl.rename_table(self.spark, self.staging, self.name)
            else:
                new_table = replace(describe(self.spark, self.staging), name=self.name)
                register_external_table(new_table, self.spark.table(self.staging.sql))
        except Exception:
            if retired and not self._is_name_taken():
                ddl.rename_table(self.spark, self.retired, self.name)
                self.clear_marks()
                self._follow_files(replace(retired, name=self.name))
            raise

    def clean_up(self) -> int:
        """Check the new table's row count before dropping the old table, and return the count."""
        table = describe(self.spark, self.name)
        if VERIFIED_ROWS_KEY not in table.properties:
            raise MigrationError(
                f"{self.name} is not the verified successor of {self.retired}"
            )
        verified_count = int(table.properties[VERIFIED_ROWS_KEY])
        if self.helper(self.retired):
            partitions.sync_with_storage(self.spark, table)
            row_count = read_refreshed_table(self.spark, self.name).count()
            if row_count != verified_count:
                raise VerificationError(
                    f"{self.name} has {row_count} rows, not the {verified_count} verified"
                )
            if self.helper(self.staging):
                ddl.drop_table(self.spark, self.staging)
            ddl.drop_table(self.spark, self.retired)
        self.clear_marks()
        return verified_count

    def clear_marks(self) -> None:
        """Remove the swap's tracking properties from the final table."""
        ddl.unset_properties(self.spark, self.name, HELPER_OWNER_KEY, VERIFIED_ROWS_KEY)

    def finish(self) -> int:
        """Complete the swap after ``release_name`` and return the row count."""
        self.take_name()
        return self.clean_up()

    def _is_name_taken(self) -> bool:
        return self.spark.catalog.tableExists(self.name.sql)

    def _follow_files(self, table: TableDefinition) -> None:
        """Repair a managed table's partition locations after a rename.

        Renaming moves the table directory, but the partitions keep their old paths. Without a
        repair, the table reads as empty, and dropping it deletes the files of whichever table now
        has its old name.
        """
        if table.object_type == MANAGED:
            partitions.sync_with_storage(self.spark, table)


@dataclass(frozen=True)
class _InterimSwap(TableSwap):
    """Frees an external table's location by temporarily swapping in a managed copy.

    The old table becomes the staging table of a regular swap, which can then overwrite its data.
    """

    suffix: str = "interim"

    @property
    def retired(self) -> ObjectName:
        return TableSwap(self.spark, self.name).staging

    def is_interrupted(self) -> bool:
        interim = None if self._is_name_taken() else self.helper(self.staging)
        return interim is not None and VERIFIED_ROWS_KEY in interim.properties

    def finish(self) -> int:
        self.take_name()
        table = describe(self.spark, self.name)
        self._follow_files(table)
        row_count = read_refreshed_table(self.spark, self.name).count()
        if row_count != int(table.properties[VERIFIED_ROWS_KEY]):
            raise VerificationError(
                f"{self.name} has {row_count} rows, not those that were verified"
            )
        self.clear_marks()
        return row_count


def publish(
    table_copy: TableCopy, location_index: TableLocationIndex
) -> tuple[int, str]:
    """Create or replace the target table, verify it, and return its row count and copy method.

    On failure, no partially written table is left under the target name, and any existing table
    remains readable.
    """
    spark = table_copy.rows.sparkSession
    name = table_copy.target.name
    swap = TableSwap(spark, name)
    interim_swap = _InterimSwap(spark, name)
    for pending_swap in (swap, interim_swap):
        if pending_swap.is_interrupted():
            wait_for_previous_steps()
            pending_swap.finish()
    existing = find(spark, name)
    if existing is None and table_copy.target.object_type == MANAGED:
        return _create_managed(table_copy)
    if existing:
        _check_replaceable(existing, table_copy, location_index)
        if _occupies_target_location(existing, table_copy):
            return _publish_via_interim_table(swap, interim_swap, table_copy)
    method = swap.prepare(table_copy)
    swap.release_name()
    return swap.finish(), method


def _create_managed(table_copy: TableCopy) -> tuple[int, str]:
    """Create, load and verify a new managed table directly under its final name.

    Staging is skipped because there is no table to protect, and a rename would move every file.
    """
    table_copy.declare(table_copy.target)
    try:
        method = table_copy.fill(table_copy.target)
        row_count = table_copy.verify(table_copy.target.name)
        wait_for_previous_steps()
        return row_count, method
    except Exception:
        ddl.drop_table(table_copy.rows.sparkSession, table_copy.target.name)
        raise


def _publish_via_interim_table(
    swap: TableSwap, interim_swap: _InterimSwap, table_copy: TableCopy
) -> tuple[int, str]:
    """Swap in a verified managed copy, overwrite the original location from it, then swap back.

    The interim files already have the target format and layout, so where it is safe they are copied
    without re-encoding the rows.
    """
    spark = interim_swap.spark
    managed_target = replace(table_copy.target, object_type=MANAGED, location=None)
    method = interim_swap.prepare(replace(table_copy, target=managed_target))
    if interim_swap.helper(interim_swap.retired):
        ddl.drop_table(spark, interim_swap.retired)
    interim_swap.release_name()
    row_count = interim_swap.finish()
    interim = describe(spark, interim_swap.name)
    can_copy_files = method == BY_FILES or are_mounted(
        interim.location, table_copy.target.location
    )
    files = table_files(spark, interim) if can_copy_files else None
    interim_df = spark.table(interim.name.sql)
    final_copy = TableCopy(
        interim,
        table_copy.target,
        interim_df,
        table_copy.compare_values,
        files=files,
        row_count=row_count,
    )
    final_method = swap.prepare(final_copy)
    swap.release_name()
    return swap.finish(), method if final_method == BY_FILES else final_method


def _occupies_target_location(existing: TableDefinition, table_copy: TableCopy) -> bool:
    same_location = (
        existing.location is not None
        and existing.location == table_copy.target.location
    )
    return same_location and not storage.is_missing_or_empty(
        table_copy.rows.sparkSession, existing.location
    )


def _check_replaceable(
    existing: TableDefinition, table_copy: TableCopy, location_index: TableLocationIndex
) -> None:
    """Raise if replacement is unsupported or would delete another table's files, in any schema."""
    name, folder = existing.name, existing.location
    if existing.is_view:
        raise MigrationError(f"{name} is a view")
    if existing.object_type == MANAGED and folder:
        for table in (table_copy.source, table_copy.target):
            if table.location and storage.paths_overlap(folder, table.location):
                raise MigrationError(f"dropping {name} would delete {table.location}")
        if other_table := location_index.inside(folder, besides=[name]):
            raise MigrationError(
                f"dropping {name} would delete the files of {other_table}"
            )
    elif _occupies_target_location(existing, table_copy):
        if other_table := location_index.overlapping(
            folder, [name, name.with_suffix(STAGING_SUFFIX)]
        ):
            raise MigrationError(f"{folder} overlaps the files of {other_table}")
        are_file_tables = (
            existing.provider in PLAIN_FILE_FORMATS
            and table_copy.target.provider in PLAIN_FILE_FORMATS
        )
        if name.schema.catalog != SESSION_CATALOG or not are_file_tables:
            raise MigrationError(
                f"{name} cannot be replaced in its own folder; give it a new one"
            )
