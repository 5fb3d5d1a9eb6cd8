"""Load each file in a landing folder into a table exactly once, and reject unreadable files.

Files are tracked in the helper table ``<table>_load_history``, which is cloned with the table. Each
load is recorded there before its rows are appended, so an interrupted load is replayed exactly. A
rejected file gets a second entry with its ``error``.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tableferry.functions.running import assign_range_blocks, with_running_total
from tableferry.names import LOAD_HISTORY_SUFFIX, ObjectName
from tableferry.operators import ddl
from tableferry.runtime import (
    map_concurrently,
    create_local_dataframe,
    scratch_scope,
    store,
)
from tableferry.sources.catalog import (
    TableDefinition,
    find_helper,
    build_helper_properties,
)
from tableferry.sources.exports import SCHEMAS
from tableferry.sources.storage import list_files, literal_path
from tableferry.streaming.commits import Appender

_LOADS, _REJECTS = "file loader", "file rejects"

# Spark error classes caused by an input file rather than by the job or the cluster.
_FILE_ERROR_MARKERS = ("[FAILED_READ_FILE", "[PATH_NOT_FOUND")


def get_load_history(spark: SparkSession, table: str | ObjectName) -> DataFrame:
    """Return the files loaded into a table, with their size, modification time and ``load_no``."""
    history_df = _entries(spark, table)
    rejected_df = history_df.filter("error IS NOT NULL")
    return history_df.join(rejected_df, ["file_uri", "load_no"], "left_anti").drop(
        "error"
    )


def get_rejected_files(spark: SparkSession, table: str | ObjectName) -> DataFrame:
    """Return the rejected files that have not been loaded since, each with its ``error``."""
    rejected_df = _entries(spark, table).filter("error IS NOT NULL")
    return rejected_df.join(get_load_history(spark, table), "file_uri", "left_anti")


def load_new_files(
    spark: SparkSession,
    source_dir: str,
    table: str | ObjectName,
    file_format: str,
    files_per_load: int = 50_000,
    retry_rejected: bool = False,
    **options: str,
) -> int:
    """Append files that are not yet in the table and return the number of files loaded.

    Files are read with the table's schema, in batches of at most ``files_per_load``. An unreadable
    file adds no rows and is listed by ``get_rejected_files``. The same applies to a file with a
    malformed record, unless the ``mode`` option overrides this. A rejected file is retried once it
    has changed, or when ``retry_rejected`` is set.
    """
    table_name = ObjectName.parse(table)
    loader = _Loader(
        spark,
        table_name,
        _ensure_history_table(spark, table_name),
        file_format,
        options,
    )
    history_appender = Appender(spark, loader.history, _LOADS)
    last_load_no = history_appender.last_batch()
    loaded_count = 0
    if Appender(spark, table_name, _LOADS).last_batch() < last_load_no:
        loader.append(
            last_load_no,
            get_load_history(spark, table_name).filter(
                F.col("load_no") == last_load_no
            ),
        )

    files_df = list_files(spark, source_dir)
    new_files_df = files_df.join(
        get_load_history(spark, table_name), "file_uri", "left_anti"
    )
    if not retry_rejected:
        new_files_df = new_files_df.join(
            get_rejected_files(spark, table_name), files_df.columns, "left_anti"
        )
    with scratch_scope():
        blocks_df = assign_range_blocks(new_files_df, ["file_uri"])
        numbered_df = with_running_total(
            blocks_df, "count", F.lit(1), order=["file_uri"]
        )
        load_no_col = last_load_no + F.ceil(F.col("count") / files_per_load)
        batched_df = numbered_df.select(*files_df.columns, load_no_col.alias("load_no"))
        pending = store(
            batched_df, last=F.coalesce(F.max("load_no"), F.lit(last_load_no))
        )
        for load_no in range(last_load_no + 1, pending.figures["last"] + 1):
            batch_df = pending.rows.filter(F.col("load_no") == load_no)
            history_appender.write(
                load_no, batch_df.withColumn("error", F.lit(None).cast("string"))
            )
            loaded_count += loader.append(load_no, batch_df)
    return loaded_count


@dataclass(frozen=True)
class _Loader:
    spark: SparkSession
    table: ObjectName
    history: ObjectName
    file_format: str
    options: Mapping[str, str]

    def append(self, load_no: int, files_df: DataFrame) -> int:
        """Append the rows of one load's readable files and return the number of files loaded."""
        data_appender = Appender(self.spark, self.table, _LOADS)
        paths = [row.file_uri for row in files_df.select("file_uri").collect()]
        try:
            data_appender.write(load_no, self._rows(paths))
            return len(paths)
        except (PySparkException, Py4JJavaError) as error:
            if not _extract_file_error(error) or not (
                unreadable_files := self._unreadable(paths)
            ):
                raise
        errors_df = create_local_dataframe(
            self.spark, unreadable_files, "file_uri string, error string"
        )
        rejects_appender = Appender(self.spark, self.history, _REJECTS)
        rejects_appender.write(
            rejects_appender.last_batch() + 1, files_df.join(errors_df, "file_uri")
        )
        readable_paths = sorted(
            set(paths) - {file["file_uri"] for file in unreadable_files}
        )
        data_appender.write(load_no, self._rows(readable_paths))
        return len(readable_paths)

    def _rows(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.options(**{"mode": "FAILFAST", **self.options})
        table_schema = self.spark.table(self.table.sql).schema
        return reader.load(
            list(map(literal_path, paths)), self.file_format, table_schema
        )

    def _unreadable(self, paths: list[str]) -> list[dict[str, str]]:
        """Find the unreadable files by repeatedly bisecting the paths that fail to read."""

        def get_read_error(chunk: list[str]) -> str | None:
            try:
                self._rows(chunk).write.format("noop").mode("append").save()
            except (PySparkException, Py4JJavaError) as error:
                if not _extract_file_error(error):
                    raise
                return _extract_file_error(error)
            return None

        unreadable_files, chunks = [], [paths]
        while chunks:
            results = zip(chunks, map_concurrently(self.spark, get_read_error, chunks))
            chunks = []
            for chunk, error in results:
                if error and len(chunk) == 1:
                    unreadable_files.append({"file_uri": chunk[0], "error": error})
                elif error:
                    chunks += [chunk[::2], chunk[1::2]]
        return unreadable_files


def _extract_file_error(error: Exception) -> str | None:
    """Return the file-related error line from an exception, or None if there is none."""
    lines = str(error).splitlines()
    return next(
        (
            line[line.index(marker) :]
            for line in lines
            for marker in _FILE_ERROR_MARKERS
            if marker in line
        ),
        None,
    )


def _entries(spark: SparkSession, table: str | ObjectName) -> DataFrame:
    return spark.table(ObjectName.parse(table).with_suffix(LOAD_HISTORY_SUFFIX).sql)


def _ensure_history_table(spark: SparkSession, table: ObjectName) -> ObjectName:
    history_table = table.with_suffix(LOAD_HISTORY_SUFFIX)
    if not find_helper(spark, history_table, table):
        definition = TableDefinition(
            history_table, provider="parquet", properties=build_helper_properties(table)
        )
        schema = StructType.fromDDL(
            f"{SCHEMAS['storage_files']}, load_no bigint, error string"
        )
        ddl.create_table(spark, definition, schema)
    return history_table
