"""Filter, overwrite and repair table partitions.

Only partition values are handled on the driver, as they are by the catalog. They are batched to
limit the number of partitions referenced by any one statement or filter.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass
from threading import Lock
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.functions.rows import columns
from tableferry.names import (
    SESSION_CATALOG,
    ObjectName,
    format_properties,
    literal,
    quote,
)
from tableferry.runtime import (
    map_concurrently,
    iter_batches,
    create_local_dataframe,
    settings,
)
from tableferry.sources.catalog import TableDefinition, describe
from tableferry.sources.exports import EXTERNAL
from tableferry.sources.formats import PLAIN_FILE_FORMATS, get_writer_options
from tableferry.sources.inventory import list_registered_partitions
from tableferry.sources.storage import literal_path

# Placeholder for a null value in a partition directory name.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# File-based tables read the overwrite mode from the statement's options, unless a legacy setting
# disables those options. Other tables read it from the session config. The lock stops one thread
# from changing that config during another's write, which would delete unrelated partitions.
_CACHE_IGNORE_OPTIONS_CONF = "spark.sql.legacy.readFileSourceTableCacheIgnoreOptions"
_OVERWRITE_MODE_CONF = "spark.sql.sources.partitionOverwriteMode"
_OVERWRITE_MODE_LOCK = Lock()

Partition = tuple[str | None, ...]
"""The values of a table's partition columns, as strings."""


def partition_values_column(table: TableDefinition) -> Column:
    """Return a column with each row's partition values as an array of strings."""
    return F.expr(_partition_values_sql(table))


def _partition_values_sql(table: TableDefinition) -> str:
    values = ", ".join(
        f"cast({quote(name)} AS string)" for name in table.partition_columns
    )
    return f"cast(array({values}) AS array<string>)"


def partition_of_folder(folder: str) -> Partition:
    """Parse the partition values from a relative path such as ``area=north/day=1``."""
    values = (segment.partition("=")[2] for segment in folder.split("/") if segment)
    return tuple(
        None if value == HIVE_DEFAULT_PARTITION else unquote(value) for value in values
    )


def iter_partition_batches(partitions_df: DataFrame) -> Iterator[list[Partition]]:
    """Stream partition values from a single-column DataFrame to the driver in bounded batches."""
    return iter_batches(tuple(values) for (values,) in partitions_df.toLocalIterator())


def build_partition_filter(
    table: TableDefinition, partitions: Collection[Partition]
) -> Column:
    """Build a predicate that matches the given partitions and allows catalog partition pruning."""
    column_types = {column.col_name: column.data_type for column in table.columns}
    conditions = [str(bool(partitions))]
    for name, values in zip(table.partition_columns, map(set, zip(*partitions))):
        predicates = [f"{quote(name)} IS NULL"] if None in values else []
        if literals := [
            f"cast({literal(value)} AS {column_types[name]})"
            for value in values - {None}
        ]:
            predicates.append(f"{quote(name)} IN ({', '.join(literals)})")
        conditions.append(f"({' OR '.join(predicates)})")
    if partitions and len(table.partition_columns) > 1:
        combinations = (
            f"array({', '.join(map(literal, values))})" for values in partitions
        )
        conditions.append(
            f"{_partition_values_sql(table)} IN ({', '.join(combinations)})"
        )
    return F.expr(" AND ".join(conditions))


def rebalance_by_partition(rows: DataFrame, table: TableDefinition) -> DataFrame:
    """Rebalance rows by partition columns. Unlike repartition, this splits skewed partitions."""
    if not table.partition_columns:
        return rows
    return rows.hint("rebalance", *columns(table.partition_columns))


@dataclass(frozen=True)
class StagedRows:
    """Rows staged in a directory using the target table's format and partitioning."""

    spark: SparkSession
    table: TableDefinition
    folder: str

    def add(self, rows: DataFrame) -> None:
        """Append rows to the staging directory, matching columns by name."""
        table_schema = self.spark.table(self.table.name.sql).schema
        provider, options = self._format
        writer = rows.select(*columns(table_schema.names)).to(table_schema).write
        writer = writer.options(**get_writer_options(provider, options), **options)
        writer.save(self.folder, provider, "append", list(self.table.partition_columns))

    def read(self) -> DataFrame:
        """Read the staged rows as they would be read from the target table."""
        provider, options = self._format
        table_schema = self.spark.table(self.table.name.sql).schema
        reader = self.spark.read.options(**options)
        return reader.load(literal_path(self.folder), provider, table_schema)

    @property
    def _format(self) -> tuple[str, dict[str, str]]:
        if self.table.provider not in PLAIN_FILE_FORMATS:
            return "parquet", {}
        options = {
            key: value
            for key, value in self.table.options.items()
            if key.lower() != "path"
        }
        return self.table.provider, options


def append(table: TableDefinition, rows: DataFrame) -> None:
    """Append rows to the table, matching columns by name."""
    _insert("INTO", table, rows, {})


def overwrite(table: TableDefinition, rows: DataFrame, *, whole_table: bool) -> None:
    """Overwrite the whole table, or only the partitions present in ``rows``."""
    _overwrite(table, rows, "static" if whole_table else "dynamic")


def _overwrite(
    table: TableDefinition, rows: DataFrame, mode: str, only: Partition | None = None
) -> None:
    spark = rows.sparkSession
    is_file_table = (
        table.name.schema.catalog == SESSION_CATALOG
        and table.provider in PLAIN_FILE_FORMATS
    )
    if is_file_table and spark.conf.get(_CACHE_IGNORE_OPTIONS_CONF).lower() == "false":
        _insert("OVERWRITE", table, rows, {"partitionOverwriteMode": mode}, only)
        return
    with _OVERWRITE_MODE_LOCK, settings(spark, {_OVERWRITE_MODE_CONF: mode}):
        _insert("OVERWRITE", table, rows, {}, only)


def _insert(
    verb: str,
    table: TableDefinition,
    rows: DataFrame,
    options: dict[str, str],
    only: Partition | None = None,
) -> None:
    """Insert rows in the table's column order. Uses SQL, as only that forwards write options."""
    spark = rows.sparkSession
    static_columns = table.partition_columns if only else ()
    column_names = [
        name
        for name in spark.table(table.name.sql).columns
        if name not in static_columns
    ]
    clauses = [f"INSERT {verb} {table.name.sql}"]
    if options := get_writer_options(table.provider, table.options) | options:
        clauses.append(f"WITH {format_properties(options)}")
    if only:
        clauses.append(_format_partition_spec(table, only))
    statement = " ".join(clauses).replace("{", "{{").replace("}", "}}")
    spark.sql(statement + " TABLE {rows}", rows=rows.select(*columns(column_names)))


def add_partitions(
    spark: SparkSession, table: TableDefinition, folders: Mapping[Partition, str]
) -> None:
    """Register partitions at the given locations, skipping any that already exist."""
    for batch in iter_batches(folders.items() if table.has_catalog_partitions else ()):
        specs = (
            f"{_format_partition_spec(table, key)} LOCATION {literal(path)}"
            for key, path in batch
        )
        spark.sql(f"ALTER TABLE {table.name.sql} ADD IF NOT EXISTS {' '.join(specs)}")


def point_partitions(
    spark: SparkSession, table: TableDefinition, folders: Mapping[Partition, str]
) -> None:
    """Set partition locations, adding any missing partitions. Each switches atomically."""

    def set_location(partition: Partition) -> None:
        clause = f"{_format_partition_spec(table, partition)} SET LOCATION {literal(folders[partition])}"
        spark.sql(f"ALTER TABLE {table.name.sql} {clause}")

    add_partitions(spark, table, folders)
    map_concurrently(spark, set_location, folders)


def drop_partitions(
    spark: SparkSession, table: TableDefinition, partitions: Iterable[Partition]
) -> None:
    """Drop partitions and delete their data.

    External tables keep the files of a dropped partition, so a repair would restore it. To prevent
    this, their partitions are first overwritten with an empty DataFrame.
    """
    for batch in iter_batches(partitions):
        if table.object_type == EXTERNAL:
            empty_df = spark.createDataFrame(
                [], spark.table(table.name.sql).schema
            ).limit(0)
            for partition in batch:
                _overwrite(table, empty_df, "static", partition)
        specs = ", ".join(
            _format_partition_spec(table, partition) for partition in batch
        )
        spark.sql(f"ALTER TABLE {table.name.sql} DROP IF EXISTS {specs}")


def get_missing_partition_locations(
    spark: SparkSession, source: TableDefinition, target: TableDefinition
) -> dict[Partition, str]:
    """Return the location of each source partition that is missing from the target."""

    def get_location(partition: Partition) -> str:
        statement = f"DESCRIBE TABLE EXTENDED {source.name.sql} {_format_partition_spec(source, partition)} AS JSON"
        return json.loads(spark.sql(statement).collect()[0][0])["location"]

    missing_folders = set(list_registered_partitions(spark, source)) - set(
        list_registered_partitions(spark, target)
    )
    missing_partitions = list(map(partition_of_folder, missing_folders))
    return dict(
        zip(
            missing_partitions,
            map_concurrently(spark, get_location, missing_partitions),
        )
    )


def _format_partition_spec(table: TableDefinition, partition: Partition) -> str:
    pairs = zip(table.partition_columns, partition, strict=True)
    values = ", ".join(f"{quote(name)} = {literal(value)}" for name, value in pairs)
    return f"PARTITION ({values})"


def sync_with_storage(spark: SparkSession, table: TableDefinition) -> None:
    """Sync catalog partitions with the directories on storage and refresh cached file listings."""
    if table.has_catalog_partitions:
        spark.sql(f"MSCK REPAIR TABLE {table.name.sql} SYNC PARTITIONS")
    spark.catalog.refreshTable(table.name.sql)


def repair_partitions(spark: SparkSession, table_name: str | ObjectName) -> DataFrame:
    """Sync a table's partition metadata with changes made on storage by other writers.

    Returns the partition columns and ``action``: added, dropped or kept. No files are written.
    """
    table = describe(spark, table_name)
    before = set(list_registered_partitions(spark, table))
    sync_with_storage(spark, table)
    after = set(list_registered_partitions(spark, table))
    folders_by_action = {
        "added": after - before,
        "dropped": before - after,
        "kept": before & after,
    }
    changes_df = create_local_dataframe(
        spark,
        (
            {"values": partition_of_folder(folder), "action": action}
            for action, folders in folders_by_action.items()
            for folder in folders
        ),
        "values array<string>, action string",
    )
    column_types = {column.col_name: column.data_type for column in table.columns}
    typed_columns = (
        F.col("values")[index].cast(column_types[name]).alias(name)
        for index, name in enumerate(table.partition_columns)
    )
    return changes_df.select(*typed_columns, "action")
