"""Session utilities for jobs: shared scratch space, config overrides and small DataFrames."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import dataclass
from itertools import islice
from threading import Lock
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tableferry.names import SESSION_CATALOG, SchemaName, literal

Item = TypeVar("Item")
Result = TypeVar("Result")

# Maximum number of partitions or files per statement, filter or batch of calls.
GROUP_SIZE = 1000

# For jobs with many materialized steps: clean up shuffle files after each step instead of waiting
# for garbage collection, and keep task buffers small (Arrow batches, scan batches and row groups).
LOW_RESOURCE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "1m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "parquet.block.size": str(16 * 2**20),
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``."""
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tableferry-"))
    return sc.getCheckpointDir()


class ScratchDir:
    """A randomly named temporary directory. The library never deletes any other kind of path."""

    def __init__(self, spark: SparkSession, parent: str | None = None):
        self._spark = spark
        self._path = (
            f"{parent or get_checkpoint_dir(spark)}/tableferry-{uuid.uuid4().hex}"
        )

    @property
    def path(self) -> str:
        """The path of the directory, which is created on first write."""
        return self._path

    def discard(self) -> None:
        """Delete the directory recursively."""
        fs, path = self._open()
        fs.cancelDeleteOnExit(path)
        fs.delete(path, True)

    def discard_at_exit(self) -> None:
        """Mark the directory for deletion on application exit. It must already exist."""
        fs, path = self._open()
        fs.deleteOnExit(path)

    def _open(self) -> tuple[Any, Any]:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._path)
        return (
            path.getFileSystem(
                self._spark._jsparkSession.sessionState().newHadoopConf()
            ),
            path,
        )


_SCRATCH_SCOPE: ContextVar[list[ScratchDir]] = ContextVar(
    "scratch folders of the innermost scope"
)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the intermediate data materialized inside the block.

    A result may still depend on that data, so write or collect it inside the block.
    """
    scratch_dirs: list[ScratchDir] = []
    token = _SCRATCH_SCOPE.set(scratch_dirs)
    try:
        yield
    finally:
        _SCRATCH_SCOPE.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.discard()


def create_scoped_scratch_dir(spark: SparkSession) -> ScratchDir:
    """Return a new scratch directory, cleaned up by the enclosing ``scratch_scope``, if any."""
    scratch_dir = ScratchDir(spark)
    _SCRATCH_SCOPE.get([]).append(scratch_dir)
    return scratch_dir


@dataclass(frozen=True)
class MaterializedFrame:
    """A DataFrame backed by a scratch directory, with the metrics observed during the write."""

    rows: DataFrame
    figures: Mapping[str, Any]
    folder: ScratchDir


def store(rows: DataFrame, **figures: Column) -> MaterializedFrame:
    """Materialize a DataFrame by writing it to a scratch directory and reading it back.

    This truncates lineage, protects against executor loss and gives the optimizer accurate size
    statistics. ``figures`` are aggregate metrics computed without an extra pass. The files remain
    until the enclosing ``scratch_scope`` exits or, if there is none, until the application does.
    """
    return _store_in(create_scoped_scratch_dir(rows.sparkSession), rows, figures)


def materialize_result(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Materialize a job's result and delete its intermediate data."""
    scratch_dir = create_scoped_scratch_dir(spark)
    with scratch_scope(), settings(spark, LOW_RESOURCE_SETTINGS):
        return _store_in(scratch_dir, job(), {}).rows


def _store_in(
    scratch_dir: ScratchDir, rows: DataFrame, figures: Mapping[str, Column]
) -> MaterializedFrame:
    observation = Observation()
    if figures:
        rows = rows.observe(
            observation, *(value.alias(name) for name, value in figures.items())
        )
    rows.write.parquet(scratch_dir.path)
    scratch_dir.discard_at_exit()
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(
        scratch_dir.path
    )
    return MaterializedFrame(
        materialized_df, observation.get if figures else {}, scratch_dir
    )


def create_scratch_schema(spark: SparkSession, label: str) -> SchemaName:
    """Create an empty, uniquely named schema under the checkpoint directory."""
    schema = SchemaName(SESSION_CATALOG, f"{label}_{uuid.uuid4().hex[:12]}")
    spark.sql(f"CREATE SCHEMA {schema.sql} LOCATION {literal(ScratchDir(spark).path)}")
    return schema


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for the duration of a block.

    Blocks in different threads may exit in any order. The most recent active override applies,
    and the original value is restored when the last block exits.
    """
    with ExitStack() as stack:
        for key, value in values.items():
            stack.enter_context(_override_conf(spark, key, value))
        yield


# Per session and config key: the original value (keyed by None), then each active override.
_CONF_OVERRIDES: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_CONF_OVERRIDES_LOCK = Lock()


@contextmanager
def _override_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    token = object()
    with _CONF_OVERRIDES_LOCK:
        previous_value = spark.conf.get(key, None)
        spark.conf.set(key, value)
        overrides = _CONF_OVERRIDES.setdefault((spark, key), {None: previous_value})
        overrides[token] = value
    try:
        yield
    finally:
        with _CONF_OVERRIDES_LOCK:
            del overrides[token]
            *earlier_values, latest_value = overrides.values()
            if not earlier_values:
                del _CONF_OVERRIDES[spark, key]
            if latest_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, latest_value)


@contextmanager
def current_schema(spark: SparkSession, schema: SchemaName) -> Iterator[None]:
    """Resolve unqualified names against ``schema`` for the duration of a block."""
    catalog = spark.catalog.currentCatalog()
    database = spark.catalog.currentDatabase()
    spark.sql(f"USE {schema.sql}")
    try:
        yield
    finally:
        spark.catalog.setCurrentCatalog(catalog)
        if database:
            spark.catalog.setCurrentDatabase(database)


def create_local_dataframe(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame of catalog metadata or statuses, using Arrow to avoid a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema)


def iter_batches(items: Iterable[Item]) -> Iterator[list[Item]]:
    """Yield the items in batches of at most ``GROUP_SIZE``."""
    iterator = iter(items)
    while batch := list(islice(iterator, GROUP_SIZE)):
        yield batch


def map_concurrently(
    spark: SparkSession,
    work: Callable[[Item], Result],
    items: Iterable[Item],
    threads: int = 8,
) -> list[Result]:
    """Apply ``work`` to each item in a thread pool to overlap blocking catalog or cluster calls."""
    items = list(items)
    if min(len(items), threads) <= 1:
        return [work(item) for item in items]
    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(work), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
