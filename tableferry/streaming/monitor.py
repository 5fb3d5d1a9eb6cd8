"""Monitor a running migration through its stream of status reports.

A report may be redelivered in any later batch, and late reports must not be dropped. All reports
seen, one per object and attempt, therefore stay in Spark's state store without a watermark. The
RocksDB state store keeps them on disk across ``num_state_partitions`` tasks, which defaults to the
session's shuffle partition count. That number cannot change after the first run.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.history.reports import failed, is_dry_run, succeeded
from tableferry.names import ObjectName
from tableferry.runtime import scratch_scope, store
from tableferry.streaming.commits import Appender
from tableferry.streaming.writers import (
    StreamWriter,
    ensure_table,
    latest_row_aggregates,
    build_upsert_writer,
)

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_object_status_writer(
    reports: DataFrame,
    checkpoint: str,
    rejects_table: str | ObjectName,
    num_partitions: int = 1024,
    num_state_partitions: int | None = None,
) -> StreamWriter:
    """Build a writer that upserts each object's latest status, attempt count and failure count.

    Dry runs are excluded, and reports with a null ``source_name`` go to ``rejects_table``.
    Migrations process one schema at a time, so the table is hash-partitioned by schema into
    ``num_partitions`` partitions, and a batch rewrites only those of the schemas in progress.
    """
    status_cols = ["report_id", "status_code", "target_name", "finished_at"]
    attempts_df = (
        reports.filter(~is_dry_run())
        .select("source_name", *status_cols)
        .transform(_deduplicate_reports)
        .withColumns(
            {"attempts": F.lit(1).cast("long"), "failures": failed().cast("long")}
        )
    )
    aggregates = [
        *latest_row_aggregates(status_cols, order=["finished_at", "report_id"]),
        *(F.sum(name).alias(name) for name in ("attempts", "failures")),
    ]
    schema_hash = F.xxhash64(F.substring_index("source_name", ".", 2))
    partition_col = F.pmod(schema_hash, F.lit(num_partitions)).alias(
        f"schemas_of_{num_partitions}"
    )
    status_writer = build_upsert_writer(
        attempts_df, checkpoint, ["source_name"], partition_col, aggregates
    )
    rejects_name = ObjectName.parse(rejects_table)
    ensure_table(
        reports.sparkSession, rejects_name, attempts_df.select(*status_cols).schema
    )

    def sink(
        batch_df: DataFrame, batch_id: int, table: ObjectName, writer_id: str
    ) -> bool:
        is_missing_name = F.col("source_name").isNull()
        with scratch_scope():
            materialized_df = store(batch_df).rows
            Appender(batch_df.sparkSession, rejects_name, writer_id).write(
                batch_id, materialized_df.filter(is_missing_name)
            )
            status_writer.sink(
                materialized_df.filter(~is_missing_name), batch_id, table, writer_id
            )
        return True

    return _configure_state_store(
        replace(status_writer, sink=sink), num_state_partitions
    )


def build_hourly_outcomes_writer(
    reports: DataFrame, checkpoint: str, num_state_partitions: int | None = None
) -> StreamWriter:
    """Build a writer that counts reports, failures and copied rows per clock hour and object type."""
    increments_df = (
        reports.select(
            "report_id",
            F.make_timestamp_ntz(
                *(
                    extract("finished_at")
                    for extract in (F.year, F.month, F.day, F.hour)
                ),
                F.lit(0),
                F.lit(0),
            ).alias("hour_start"),
            "object_type",
            F.lit(1).cast("long").alias("reports"),
            failed().cast("long").alias("failures"),
            failed().cast("double").alias("failure_rate"),
            F.coalesce(F.when(succeeded(), F.col("target_rows")), F.lit(0)).alias(
                "rows_copied"
            ),
        )
        .transform(_deduplicate_reports)
        .drop("report_id")
    )
    aggregates = [
        *(F.sum(name).alias(name) for name in ("reports", "failures", "rows_copied")),
        (F.sum("failures") / F.sum("reports")).alias("failure_rate"),
    ]
    month_col = F.trunc(F.col("hour_start").cast("date"), "month").alias("month")
    hourly_writer = build_upsert_writer(
        increments_df, checkpoint, ["hour_start", "object_type"], month_col, aggregates
    )
    return _configure_state_store(hourly_writer, num_state_partitions)


def _deduplicate_reports(reports: DataFrame) -> DataFrame:
    """Deduplicate reports, emitting each one only in the batch where it first appears.

    Unlike ``dropDuplicates``, an aggregation combines large numbers of duplicates before the
    shuffle. In a stream, ``current_timestamp`` is the batch timestamp, so a report is new if it
    has only one distinct batch timestamp.
    """
    return (
        reports.withColumn("batch_time", F.current_timestamp())
        .groupBy(*reports.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def _configure_state_store(
    writer: StreamWriter, num_state_partitions: int | None
) -> StreamWriter:
    shuffle_conf = (
        {"spark.sql.shuffle.partitions": str(num_state_partitions)}
        if num_state_partitions
        else {}
    )
    return replace(
        writer, output_mode="update", state_settings=_ROCKSDB_STATE_CONF | shuffle_conf
    )
