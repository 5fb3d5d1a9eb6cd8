"""Run migration steps, one per object, and report the status of each."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterable
from contextvars import ContextVar
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from itertools import groupby
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.names import ObjectName
from tableferry.runtime import map_concurrently, create_local_dataframe, scratch_scope
from tableferry.sources.exports import EXTERNAL, MANAGED

# The two status codes, and the command code for a dry-run registration.
SUCCESS = "SUCCESS"
FAILED = "FAILED"
DRY_RUN_SUCCESS = "DRY_RUN_SUCCESS"

REPORT_SCHEMA = """
    object_name string, object_type string, source_name string, target_name string,
    provider string, method string, status_code string, command_code string,
    action string, reason string, status_text string,
    source_bytes bigint, source_rows bigint, target_rows bigint,
    started_at timestamp_ntz, finished_at timestamp_ntz
"""

_TABLE = "TABLE"

# Buffer statuses this long to avoid small files. A killed run must redo the unflushed work.
LOG_FLUSH_INTERVAL_SECONDS = 60

logger = logging.getLogger("tableferry")


@dataclass(frozen=True)
class Outcome:
    """The result of migrating one object."""

    status_text: str
    status_code: str = SUCCESS
    command_code: str | None = None
    action: str | None = None
    reason: str | None = None
    source_bytes: int | None = None
    """Set for full copies, so that copy durations can be estimated from the log."""
    source_rows: int | None = None
    target_rows: int | None = None

    @classmethod
    def verified(
        cls, row_count: int, status_text: str, **details: str | int | None
    ) -> Outcome:
        """Create a successful outcome with matching source and target row counts."""
        return cls(status_text, source_rows=row_count, target_rows=row_count, **details)


@dataclass(frozen=True)
class Step:
    """The migration of one object, validated and ready to run."""

    object_type: str
    source: ObjectName
    target: ObjectName
    method: str
    run: Callable[[], Outcome]
    provider: str | None = None
    wave: int = 0
    """Consecutive steps in the same wave are independent and may run concurrently."""

    @property
    def identity(self) -> tuple[str, str, str]:
        """The key that identifies this step in the run log."""
        return (
            _normalize_object_type(self.object_type),
            str(self.source),
            str(self.target),
        )


def _normalize_object_type(object_type: str) -> str:
    """Map managed and external tables to one type, distinct from a function of the same name."""
    return _TABLE if object_type in (MANAGED, EXTERNAL) else object_type


@dataclass(frozen=True)
class RunLog:
    """A table that records a request's statuses so that a later run can resume it."""

    table: str
    request_id: int

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the statuses logged by all runs of this request."""
        return read_log(spark, self.table).filter(
            F.col("request_id") == self.request_id
        )

    def progress(self, spark: SparkSession) -> tuple[int, set[tuple[str, ...]]]:
        """Return the run count and the identities of steps that succeeded outside a dry run."""
        is_not_dry_run = ~F.col("command_code").eqNullSafe(DRY_RUN_SUCCESS)
        objects = (
            self.read(spark)
            .groupBy("object_type", "source_name", "target_name")
            .agg(
                F.max("run_no").alias("last_run"),
                F.bool_or(is_not_dry_run & (F.col("status_code") == SUCCESS)).alias(
                    "done"
                ),
            )
            .collect()
        )
        run_count = max((row.last_run for row in objects), default=0)
        completed = (row for row in objects if row.done)
        return run_count, {
            (_normalize_object_type(row.object_type), row.source_name, row.target_name)
            for row in completed
        }

    def append(self, statuses: DataFrame, run_no: int) -> None:
        """Append a run's statuses to the log table."""
        request_col = F.lit(self.request_id).cast("long")
        run_col = F.lit(run_no)
        log_df = statuses.select(
            F.xxhash64(request_col, run_col, "object_type", "source_name").alias(
                "report_id"
            ),
            request_col.alias("request_id"),
            run_col.alias("run_no"),
            "*",
        )
        log_df.coalesce(1).write.saveAsTable(
            self.table, mode="append", partitionBy="request_id"
        )

    def reject(self, spark: SparkSession, message: str) -> None:
        """Log a run that could not start as a failure with no associated object."""
        outcome = Outcome(message, FAILED, action="refuse", reason="not_started")
        status = asdict(outcome) | dict.fromkeys(
            ("started_at", "finished_at"), utc_now()
        )
        run_count, _ = self.progress(spark)
        self.append(
            create_local_dataframe(spark, [status], REPORT_SCHEMA), run_count + 1
        )


def read_log(spark: SparkSession, table: str) -> DataFrame:
    """Return the statuses of all requests, or an empty DataFrame if the log table is missing."""
    if spark.catalog.tableExists(table):
        return spark.table(table)
    return create_local_dataframe(
        spark, [], f"report_id bigint, run_no int, {REPORT_SCHEMA}, request_id bigint"
    )


def describe_error(error: Exception) -> str:
    """Format an error like the last line of a traceback, as the failure reports expect."""
    return f"{type(error).__name__}: {error}"


class StepCancelled(Exception):
    """Raised in a running step when an earlier step has failed."""


@dataclass
class _StepBarrier:
    """An ordering barrier, released once its step and all earlier steps have finished."""

    over: Event = field(default_factory=Event)
    stops_run: bool = True


_PREVIOUS_BARRIER: ContextVar[_StepBarrier | None] = ContextVar(
    "turn of the step before", default=None
)


def wait_for_previous_steps() -> None:
    """Wait for all earlier steps, and raise ``StepCancelled`` if one has stopped the run.

    A step must call this before its first permanent change. Any work done before the call must be
    reversible.
    """
    if _is_run_stopped(_PREVIOUS_BARRIER.get()):
        raise StepCancelled


def _is_run_stopped(barrier: _StepBarrier | None) -> bool:
    return barrier is not None and barrier.over.wait() and barrier.stops_run


class _StatusBuffer:
    """Buffers the statuses of one run and appends them to the log in batches."""

    def __init__(self, spark: SparkSession, log: RunLog | None, run_no: int):
        self.all: list[dict[str, object]] = []
        self._spark = spark
        self._log = log
        self._run_no = run_no
        self._logged = 0
        self._logged_at = time.monotonic()

    def add(self, status: dict[str, object]) -> None:
        logger.info(
            "%(method)s %(source_name)s -> %(target_name)s: %(status_code)s", status
        )
        self.all.append(status)
        if time.monotonic() - self._logged_at >= LOG_FLUSH_INTERVAL_SECONDS:
            self.flush()

    def flush(self) -> None:
        if self._log and (unflushed := self.all[self._logged :]):
            self._log.append(
                create_local_dataframe(self._spark, unflushed, REPORT_SCHEMA),
                self._run_no,
            )
        self._logged, self._logged_at = len(self.all), time.monotonic()


def run_steps(
    spark: SparkSession,
    steps: Iterable[Step],
    log: RunLog | None = None,
    *,
    keep_going: bool = False,
    parallel: int = 1,
) -> DataFrame:
    """Run the steps in order and return one status per step. Errors are reported as FAILED.

    The run stops at the first failure unless ``keep_going`` is set. Up to ``parallel`` steps copy
    and verify concurrently, so that small tables do not leave the cluster idle, but they commit in
    order: steps after a failure are cancelled and have no status. If ``log`` is given, objects
    already migrated by the request are skipped.
    """
    run_count, completed = log.progress(spark) if log else (0, set())
    pending = [step for step in steps if step.identity not in completed]
    barriers = [_StepBarrier() for _ in pending]
    statuses = _StatusBuffer(spark, log, run_count + 1)
    failed_indices: list[int] = []

    def run_step(index: int) -> None:
        barrier = barriers[index]
        previous_barrier = barriers[index - 1] if index else None
        token = _PREVIOUS_BARRIER.set(None if keep_going else previous_barrier)
        try:
            if min(failed_indices, default=index) < index:
                return
            status = _execute_step(pending[index])
            if should_stop := status["status_code"] == FAILED and not keep_going:
                failed_indices.append(index)
            if not _is_run_stopped(previous_barrier):
                statuses.add(status)
                barrier.stops_run = should_stop
        finally:
            barrier.over.set()
            _PREVIOUS_BARRIER.reset(token)

    try:
        for _, indices in groupby(
            range(len(pending)), lambda index: pending[index].wave
        ):
            map_concurrently(spark, run_step, indices, parallel)
    finally:
        statuses.flush()
    return create_local_dataframe(spark, statuses.all, REPORT_SCHEMA)


def _execute_step(step: Step) -> dict[str, object]:
    started_at = utc_now()
    try:
        with scratch_scope():
            outcome = step.run()
    except Exception as error:
        logger.debug("%s of %s failed", step.method, step.source, exc_info=True)
        outcome = Outcome(describe_error(error), FAILED)
    return {
        "object_name": step.source.name,
        "object_type": step.object_type,
        "source_name": str(step.source),
        "target_name": str(step.target),
        "provider": step.provider,
        "method": step.method,
        "started_at": started_at,
        "finished_at": utc_now(),
        **asdict(outcome),
    }


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as used for status timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)
