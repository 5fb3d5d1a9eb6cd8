"""Streaming writers whose target table is chosen per run rather than fixed in the job.

Source offsets are stored in the checkpoint and committed batches are recorded in the table, so a
job stopped on one table can resume on a clone of it without losing or duplicating data.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegralType,
    LongType,
    StructType,
)

from tableferry.errors import MigrationError
from tableferry.functions.rows import columns
from tableferry.names import ObjectName, quote
from tableferry.operators import ddl
from tableferry.operators.clone import clone_tables
from tableferry.runs import SUCCESS
from tableferry.runtime import settings
from tableferry.sources.catalog import TableDefinition
from tableferry.streaming.commits import Appender, Upserter

# Spark disables AQE for stateful streams and then ignores the hint to rebalance rows by
# partition, so every task would write a small file into every partition.
_AQE_CONF = {"spark.sql.adaptive.enabled": "true"}

Sink = Callable[[DataFrame, int, ObjectName, str], bool]
"""Takes a batch, batch ID, target table and writer ID; returns whether it consumed the batch."""


def read_file_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType | str,
    file_format: str = "parquet",
    files_per_batch: int = 1000,
    **options: str,
) -> DataFrame:
    """Stream the files arriving in a directory, at most ``files_per_batch`` per micro-batch."""
    reader = spark.readStream.options(maxFilesPerTrigger=files_per_batch, **options)
    return reader.load(source_dir, file_format, schema)


@dataclass(frozen=True)
class StreamWriter:
    """A stream, its checkpoint, and the sink that writes its batches to a target table."""

    stream: DataFrame
    checkpoint: str
    sink: Sink
    table_schema: StructType
    partition_by: Sequence[str] = ()
    output_mode: str = "append"
    state_settings: Mapping[str, str] = field(default_factory=dict)
    """State store configuration. It cannot change for a checkpoint after the first run."""

    def start(
        self, table: str | ObjectName, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start writing to the table, creating it if needed.

        Without a ``trigger_interval``, the query stops after processing all available input.
        """
        table_name = ObjectName.parse(table)
        ensure_table(
            self.stream.sparkSession, table_name, self.table_schema, self.partition_by
        )

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The query ID is tied to the checkpoint, so batch IDs can safely restart with a new one.
            writer_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            with settings(batch_df.sparkSession, _AQE_CONF):
                was_consumed = self.sink(batch_df, batch_id, table_name, writer_id)
            if not was_consumed:
                # Stateful operators commit their state only when the batch is evaluated.
                batch_df.write.format("noop").mode("append").save()

        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self.stream.writeStream.outputMode(self.output_mode).foreachBatch(
            write_batch
        )
        with settings(self.stream.sparkSession, self.state_settings):
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", self.checkpoint)
                .start()
            )

    def drain(self, table: str | ObjectName) -> None:
        """Write all available input to the table, then stop cleanly."""
        try:
            self.start(table).awaitTermination()
        finally:
            self.stream.sparkSession.catalog.refreshTable(ObjectName.parse(table).sql)

    def cut_over(
        self,
        table: str | ObjectName,
        target_catalog: str,
        target_schema: str | None = None,
    ) -> ObjectName:
        """Clone and verify the table, write pending input to the clone, and return its name.

        The writer must be stopped first.
        """
        source = ObjectName.parse(table)
        spark = self.stream.sparkSession
        report_df = clone_tables(
            spark,
            source.schema.sql,
            target_catalog,
            target_schema,
            tables=[source.name],
        )
        (status,) = report_df.collect()
        if status.status_code != SUCCESS:
            raise MigrationError(f"{source} could not be cloned: {status.status_text}")
        self.drain(status.target_name)
        return ObjectName.parse(status.target_name)


def ensure_table(
    spark: SparkSession,
    table: ObjectName,
    schema: StructType,
    partition_by: Sequence[str] = (),
) -> None:
    """Create a managed Parquet table if it does not already exist."""
    if not spark.catalog.tableExists(table.sql):
        definition = TableDefinition(
            table, provider="parquet", partition_columns=tuple(partition_by)
        )
        ddl.create_table(spark, definition, schema.toNullable())


def build_append_writer(
    stream_df: DataFrame, checkpoint: str, partition_by: Sequence[str] = ()
) -> StreamWriter:
    """Build a writer that appends every row unchanged, including late and duplicate rows."""

    def sink(
        batch_df: DataFrame, batch_id: int, table: ObjectName, writer_id: str
    ) -> bool:
        return Appender(batch_df.sparkSession, table, writer_id).write(
            batch_id, batch_df
        )

    return StreamWriter(stream_df, checkpoint, sink, stream_df.schema, partition_by)


def range_partition_column(key_col: str, width: int) -> Column:
    """Return a range partition column for an integer key, such as a sequential ID.

    The table gains partitions as it grows, and a batch of recent keys rewrites only the last few.
    The width is encoded in the column name to prevent it from being changed later.
    """
    return F.expr(f"{quote(key_col)} DIV {int(width)}").alias(f"range_of_{width}")


def hash_partition_column(key_cols: Sequence[str], num_partitions: int) -> Column:
    """Return a hash partition column for unordered keys.

    The partition count is encoded in the column name to prevent it from being changed later.
    A batch rewrites a partition for nearly every distinct value it contains, so hash a part of the
    key with low cardinality per batch, or use ``range_partition_column``.
    """
    return F.pmod(F.xxhash64(*columns(key_cols)), F.lit(num_partitions)).alias(
        f"shard_of_{num_partitions}"
    )


def build_upsert_writer(
    stream_df: DataFrame,
    checkpoint: str,
    key_cols: Sequence[str],
    partition_col: Column,
    aggregates: Sequence[Column],
) -> StreamWriter:
    """Build a writer that upserts one row per key, merging existing and new rows with ``aggregates``.

    Each aggregate must be aliased to the column it updates. ``partition_col`` is an aliased
    expression of the key; the better it co-locates a batch's keys, the less each batch rewrites.
    """
    partitioned_df = stream_df.select("*", partition_col)
    partition_by = partitioned_df.columns[-1:]

    def merge_rows(candidates_df: DataFrame) -> DataFrame:
        merged_df = candidates_df.groupBy(*columns([*key_cols, *partition_by])).agg(
            *aggregates
        )
        return merged_df.select(*columns(partitioned_df.columns))

    def sink(
        batch_df: DataFrame, batch_id: int, table: ObjectName, writer_id: str
    ) -> bool:
        return Upserter(
            batch_df.sparkSession, table, writer_id, key_cols, merge_rows
        ).write(batch_id, batch_df)

    return StreamWriter(
        partitioned_df, checkpoint, sink, partitioned_df.schema, partition_by
    )


def latest_row_aggregates(
    value_cols: Sequence[str], order: Sequence[str]
) -> list[Column]:
    """Return aggregates that take every column from the latest row by ``order`` (nulls lowest)."""
    latest_row = F.max_by(F.struct(*columns(value_cols)), F.struct(*columns(order)))
    return [latest_row[name].alias(name) for name in value_cols]


def build_latest_version_writer(
    stream_df: DataFrame,
    checkpoint: str,
    key_cols: Sequence[str],
    order: Sequence[str],
    partition_col: Column,
) -> StreamWriter:
    """Build a writer that keeps the latest row per key by ``order``.

    A late-arriving older row never overwrites a newer one.
    """
    value_cols = [name for name in stream_df.columns if name not in key_cols]
    return build_upsert_writer(
        stream_df,
        checkpoint,
        key_cols,
        partition_col,
        latest_row_aggregates(value_cols, order),
    )


def build_running_totals_writer(
    stream_df: DataFrame,
    checkpoint: str,
    key_cols: Sequence[str],
    amount_col: str,
    time_col: str,
    partition_col: Column,
) -> StreamWriter:
    """Build a writer that maintains ``row_count``, ``<amount_col>_sum`` and ``last_update`` per key.

    All state is in the table, so a clone retains the totals and late rows are never dropped.
    """
    sum_col = f"{amount_col}_sum"
    increments_df = stream_df.select(
        *columns(key_cols),
        F.lit(1).cast("long").alias("row_count"),
        F.col(quote(amount_col))
        .cast(_get_sum_type(stream_df.schema[amount_col].dataType))
        .alias(sum_col),
        F.col(quote(time_col)).alias("last_update"),
    )
    aggregates = [
        F.sum("row_count").alias("row_count"),
        F.sum(quote(sum_col)).alias(sum_col),
        F.max("last_update").alias("last_update"),
    ]
    return build_upsert_writer(
        increments_df, checkpoint, key_cols, partition_col, aggregates
    )


def _get_sum_type(data_type: DataType) -> DataType:
    """Return a sum type for ``data_type`` that does not widen under repeated aggregation."""
    if isinstance(data_type, DecimalType):
        return DecimalType(38, data_type.scale)
    return LongType() if isinstance(data_type, IntegralType) else DoubleType()
