"""Process a queue of migration requests, dispatching each to the requested job."""

from __future__ import annotations

import shlex

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tableferry.names import SESSION_CATALOG
from tableferry.operators.clone import clone_tables
from tableferry.operators.externalize import externalize_by_copy, externalize_in_place
from tableferry.operators.register import sync_tables
from tableferry.operators.rewrite import Overrides, rewrite_tables
from tableferry.operators.views import migrate_views
from tableferry.plans.requests import with_validation_errors
from tableferry.runs import RunLog, describe_error, read_log, utc_now
from tableferry.sources.inventory import schema_inventory


def run_requests(
    spark: SparkSession,
    requests_df: DataFrame,
    log_table: str,
    *,
    source_catalog: str = SESSION_CATALOG,
    mounts: DataFrame | None = None,
    parallel: int = 1,
) -> DataFrame:
    """Run queued requests in submission order and return the statuses logged by this run.

    ``requests_df`` has the schema of the ``migration_requests`` export. A request stops at its
    first failure, and one that cannot start logs a single FAILED status with no object. Either way,
    the remaining requests still run. Rerunning with the same log skips completed work.
    """
    run_started_at = F.lit(utc_now().isoformat()).cast("timestamp_ntz")
    validated_df = with_validation_errors(
        requests_df, schema_inventory(spark, source_catalog)
    )
    for request in validated_df.orderBy("submitted_at", "request_id").toLocalIterator():
        log = RunLog(log_table, request.request_id)
        if request.problems:
            log.reject(spark, ", ".join(request.problems))
            continue
        try:
            _dispatch_request(spark, request, source_catalog, mounts, parallel, log)
        except Exception as error:
            log.reject(spark, describe_error(error))
    statuses_df = read_log(spark, log_table).filter(
        F.col("started_at") >= run_started_at
    )
    return statuses_df.join(requests_df, "request_id", "left_semi")


def _dispatch_request(
    spark: SparkSession,
    request: Row,
    source_catalog: str,
    mounts: DataFrame | None,
    parallel: int,
    log: RunLog,
) -> None:
    source_schema = f"{source_catalog}.{request.source_schema}"
    route_args = (spark, source_schema, request.target_catalog, request.target_schema)
    run_kwargs = {"tables": request.source_names, "parallel": parallel, "log": log}
    target_kwargs = {
        "target_table": request.target_table,
        "location": request.target_location,
    }
    match request.job_kind:
        case "clone":
            clone_tables(*route_args, **target_kwargs, **run_kwargs)
        case "ctas":
            rewrite_tables(
                *route_args,
                overrides=_parse_overrides(request),
                **target_kwargs,
                **run_kwargs,
            )
        case "sync":
            apply_changes = (request.dry_run or "").strip().upper() == "N"
            sync_tables(
                *route_args, dry_run=not apply_changes, mounts=mounts, **run_kwargs
            )
        case "convert":
            externalize_in_place(*route_args, mounts=mounts, **run_kwargs)
        case "swap":
            staging_schema = (
                request.target_schema and f"{source_catalog}.{request.target_schema}"
            )
            location = request.target_location
            externalize_by_copy(
                spark,
                source_schema,
                location,
                staging_schema=staging_schema,
                **run_kwargs,
            )
        case "view":
            migrate_views(*route_args, views=request.source_names, log=log)


def _parse_overrides(request: Row) -> Overrides:
    partition_by = (name.strip() for name in request.partition_clause.split(","))
    return Overrides(
        file_format=request.file_format or None,
        options=_parse_options(request.options_clause),
        partition_by=[name for name in partition_by if name],
    )


def _parse_options(clause: str) -> dict[str, str]:
    """Parse an options clause such as ``'header' = 'true', 'sep' = ';'`` into a dict."""
    lexer = shlex.shlex(clause, posix=True)
    lexer.whitespace += ",="
    lexer.whitespace_split, lexer.commenters = True, ""
    tokens = list(lexer)
    if len(tokens) % 2:
        raise ValueError("every option needs a key and a value")
    return dict(zip(tokens[::2], tokens[1::2]))
