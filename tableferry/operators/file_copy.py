"""Copy or move a table's data files directly, without decoding or re-encoding rows.

Spark lists the files and distributes them across tasks by size. Tasks access storage through
Arrow, so they use credentials from the executor environment instead of Spark's Hadoop settings.
"""

from __future__ import annotations

import shutil
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from urllib import parse

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.functions import paths
from tableferry.functions.aggregates import total
from tableferry.functions.rows import digest
from tableferry.names import SESSION_CATALOG, ObjectName
from tableferry.operators import partitions
from tableferry.runtime import map_concurrently, iter_batches, store
from tableferry.sources import session_catalog, storage
from tableferry.sources.catalog import TableDefinition, describe
from tableferry.sources.formats import PLAIN_FILE_FORMATS

_BUFFER_BYTES = 8 * 2**20

# Hadoop URI schemes mapped to their Arrow equivalents, where the names differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


@dataclass(frozen=True)
class TableFiles:
    """A listing of a table's data files, or the reason (``obstacle``) they cannot be listed.

    When scanning the listing, Spark bin-packs files into tasks by size, so a large file gets its
    own task. The ``path`` column is relative to ``root``.
    """

    root: str = ""
    listing: DataFrame | None = None
    obstacle: str | None = None

    def size_in_bytes(self) -> int | None:
        """Return the total file size, or None if the files could not be listed."""
        if self.obstacle:
            return None
        return (
            0
            if self.listing is None
            else self.listing.agg(total("size_bytes")).first()[0]
        )

    def fingerprint(self) -> str | None:
        """Return a digest of all file paths and sizes, or None if there is no listing."""
        if self.listing is None:
            return None
        return self.listing.agg(digest("xxhash64(path, size_bytes)")).first()[0]


def table_files(spark: SparkSession, table: TableDefinition) -> TableFiles:
    """List the files in the table's registered partitions without opening them."""
    if (
        table.name.schema.catalog != SESSION_CATALOG
        or table.provider not in PLAIN_FILE_FORMATS
    ):
        return TableFiles(obstacle="it is not a plain file table")
    folders = [table.location]
    if table.partition_columns:
        partition_locations = dict(
            session_catalog.iter_partition_locations(spark, table)
        )
        if not all(
            _is_default_partition_location(table, *partition)
            for partition in partition_locations.items()
        ):
            return TableFiles(obstacle="it has partitions outside their usual folders")
        folders = list(partition_locations.values())
    options = {key.lower(): value.lower() for key, value in table.options.items()}
    files_df = storage.list_files_in_existing_folders(
        spark, folders, options.get("recursivefilelookup") == "true"
    )
    is_single_file = storage.is_file(spark, table.location)
    root = table.location.rpartition("/")[0] if is_single_file else table.location
    return TableFiles(
        root, None if files_df is None else _with_relative_paths(files_df, root)
    )


def are_mounted(*locations: str) -> bool:
    """Return whether all locations are on mounted file systems (no Hadoop credentials needed)."""
    return all(location.startswith("file:") for location in locations)


def copy_table_files(
    spark: SparkSession,
    files: TableFiles,
    provider: str | None,
    target_name: ObjectName,
) -> str | None:
    """Copy the files, regardless of size, into an empty table with the same format and layout.

    Return None on success. If a file copy is not possible, write nothing and return the reason.
    """
    if files.obstacle:
        return files.obstacle
    target = describe(spark, target_name)
    can_discover_partitions = (
        target.name.schema.catalog == SESSION_CATALOG or not target.partition_columns
    )
    if (
        target.provider != provider
        or not target.location
        or not can_discover_partitions
    ):
        return "its target is not a plain file table"
    storage.make_folder(spark, target.location)
    if files.listing is not None:
        if not (
            _is_arrow_accessible(files.root) and _is_arrow_accessible(target.location)
        ):
            return "its storage can only be reached through Hadoop"
        _transfer(files.listing, files.root, target.location)
    partitions.sync_with_storage(spark, target)
    return None


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the relative ``path`` and ``subfolder`` of non-hidden files under an existing folder.

    The listing is materialized, so it remains readable after files are moved or deleted.
    """
    files_df = _with_relative_paths(
        storage.list_files_in_existing_folders(spark, [folder], recursive=True), folder
    )
    return store(files_df.withColumn("subfolder", paths.parent(F.col("path")))).rows


def move_files(files: DataFrame, source_folder: str, target_folder: str) -> None:
    """Move files within one file system, keeping their relative ``path``. Tasks are safe to retry.

    Tasks cannot access Hadoop-only storage, so in that case the driver moves the files.
    """
    spark = files.sparkSession
    if not _is_arrow_accessible(source_folder):
        for batch in iter_batches(row.path for row in files.toLocalIterator()):
            path_pairs = [
                (f"{source_folder}/{path}", f"{target_folder}/{path}") for path in batch
            ]
            map_concurrently(
                spark, lambda pair: storage.move(spark, *pair), path_pairs, threads=32
            )
        return
    (fs, source_root), (_, target_root) = map(
        _resolve_arrow_path, (source_folder, target_folder)
    )

    def move_file(path: str) -> None:
        target_path = f"{target_root}/{path}"
        fs.create_dir(target_path.rpartition("/")[0])
        try:
            fs.move(f"{source_root}/{path}", target_path)
        except OSError:
            if fs.get_file_info(target_path).type != FileType.File:
                raise

    _for_each_path(files, move_file)


def _with_relative_paths(files_df: DataFrame, root: str) -> DataFrame:
    return files_df.select(
        F.substr("file_uri", F.lit(len(root) + 2)).alias("path"), "size_bytes"
    )


def _is_default_partition_location(
    table: TableDefinition, values: partitions.Partition, location: str
) -> bool:
    """Return whether a partition is stored at the default Hive-style path for its values."""
    partition_spec = zip(table.partition_columns, values)
    expected_segments = [
        f"{name}={value or partitions.HIVE_DEFAULT_PARTITION}"
        for name, value in partition_spec
    ]
    return (
        list(map(parse.unquote, location.removeprefix(f"{table.location}/").split("/")))
        == expected_segments
    )


def _transfer(files: DataFrame, source_folder: str, target_folder: str) -> None:
    """Copy each file to a hidden temp path, then rename it, so tasks can safely fail or retry."""
    (source_fs, source_root), (target_fs, target_root) = map(
        _resolve_arrow_path, (source_folder, target_folder)
    )

    def copy_file(path: str) -> None:
        target_path = f"{target_root}/{path}"
        folder = target_path.rpartition("/")[0]
        temp_path = f"{folder}/.{uuid.uuid4().hex}"
        target_fs.create_dir(folder)
        with (
            source_fs.open_input_stream(
                f"{source_root}/{path}", compression=None
            ) as input_stream,
            target_fs.open_output_stream(temp_path, compression=None) as output_stream,
        ):
            shutil.copyfileobj(input_stream, output_stream, _BUFFER_BYTES)
        target_fs.move(temp_path, target_path)

    _for_each_path(files, copy_file)


def _for_each_path(files: DataFrame, action: Callable[[str], None]) -> None:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                action(path)
            yield batch

    files.select("path").mapInArrow(process_batches, "path string").write.format(
        "noop"
    ).mode("append").save()


def _resolve_arrow_path(location: str) -> tuple[FileSystem, str]:
    scheme, _, rest = location.partition(":")
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{parse.quote(rest, '/@:')}"
    )


def _is_arrow_accessible(location: str) -> bool:
    try:
        fs, path = _resolve_arrow_path(location)
        return fs.get_file_info(path).type != FileType.NotFound
    except (OSError, pa.ArrowException):
        return False
