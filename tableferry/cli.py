"""Command-line interface: one subcommand per migration job, plus ``compare`` and ``report``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

import tableferry
from tableferry.history import queries as history
from tableferry.names import SESSION_CATALOG, STAGING_SUFFIX
from tableferry.plans import queries as plans
from tableferry.reconcile import content, profiles
from tableferry.reconcile import queries as reconcile
from tableferry.runs import FAILED
from tableferry.sources import queries as sources
from tableferry.sources.storage import list_files

Job = Callable[..., DataFrame]


def get_report_jobs() -> dict[str, Job]:
    """Return all reports that run on an export directory, keyed by name."""
    return {
        name: report
        for module in (sources, plans, history, reconcile)
        for name, report in inspect.getmembers(module, inspect.isfunction)
        if report.__module__ == module.__name__ and not name.startswith("_")
    }


def _report(
    spark: SparkSession, name: str, data_dir: str, **choices: object
) -> DataFrame:
    """Run a report on a directory of exported metadata."""
    report = get_report_jobs()[name]
    report_kwargs = {key: value for key, value in choices.items() if value is not None}
    if (
        unknown_options := report_kwargs.keys()
        - inspect.signature(report).parameters.keys()
    ):
        raise ValueError(f"{name} takes no --{min(unknown_options).replace('_', '-')}")
    return report(spark, data_dir, **report_kwargs)


def _rewrite(
    spark: SparkSession,
    query: str | None,
    file_format: str | None,
    option: list[str],
    partition_by: list[str],
    **parameters: str,
) -> DataFrame:
    """Rewrite a table using a query, or with a different file format or partitioning."""
    options = dict(setting.partition("=")[::2] for setting in option)
    overrides = tableferry.Overrides(query, file_format, options, partition_by)
    return tableferry.rewrite_table(spark, overrides=overrides, **parameters)


def _run(spark: SparkSession, requests_table: str, **parameters: object) -> DataFrame:
    """Run the requests queued in a table, skipping work already logged as completed."""
    return tableferry.run_requests(spark, spark.table(requests_table), **parameters)


def _merge(spark: SparkSession, source: str, target: str, key: list[str]) -> DataFrame:
    """Repair a target table by replacing the rows for keys that differ from the source."""
    return tableferry.merge_changes(spark, source, target, key).changes


def _verify(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Check that a table's schema and row count match its source."""
    results_df = tableferry.verify_tables(spark, {source: (source, target)})
    return results_df.withColumnRenamed("status", "status_code")


def _files(spark: SparkSession, folders: list[str]) -> DataFrame:
    """List the non-hidden files under storage directories, in the schema the reports expect."""
    return list_files(spark, *folders)


def _make_comparison_job(comparison: Job) -> Job:
    """Wrap a DataFrame comparison as a job that takes source and target table names."""

    @wraps(comparison)
    def job(
        spark: SparkSession, source: str, target: str, **parameters: object
    ) -> DataFrame:
        return comparison(spark.table(source), spark.table(target), **parameters)

    return job


class _Pairs(argparse.Action):
    """Parse SOURCE=TARGET arguments into a dict."""

    def __call__(self, parser, namespace, values, option_string=None):
        setattr(
            namespace, self.dest, dict(value.partition("=")[::2] for value in values)
        )


_SCHEMA_MAP = {"nargs": "+", "action": _Pairs, "metavar": "SOURCE=TARGET"}

_ARGUMENTS = {
    "schemas": {**_SCHEMA_MAP, "help": "each schema with its target"},
    "--moved-schemas": {
        **_SCHEMA_MAP,
        "help": "where other schemas that are read have gone",
    },
    "--stamp-comment": {
        "action": "store_true",
        "help": "also stamp the source's comment",
    },
    "source_schema": {"help": "schema or catalog.schema"},
    "source_table": {"help": "schema.table or catalog.schema.table"},
    "name": {
        "choices": sorted(get_report_jobs()),
        "metavar": "name",
        "help": "one of %(choices)s",
    },
    "data_dir": {"help": "the folder that holds the exported tables"},
    "folders": {"nargs": "+"},
    "key": {"nargs": "+", "help": "the columns that identify a row"},
    "amount": {"help": "the column to add up"},
    "period": {
        "help": "a column such as a day; only its values on both sides are compared"
    },
    "value": {"help": "a numeric column"},
    "--source-catalog": {"default": SESSION_CATALOG},
    "--target-schema": {"help": "default: the name of the source schema"},
    "--tables": {"help": "comma-separated names; default: all"},
    "--schemas": {"help": "comma-separated names; default: all"},
    "--views": {"help": "comma-separated names; default: all"},
    "--functions": {"help": "comma-separated names; default: all"},
    "--target-table": {"help": "a new name, for a single table"},
    "--target-function": {"help": "a new name, for a single function"},
    "--location": {"help": "make the target external, at this storage location"},
    "--copy-files": {
        "action": "store_true",
        "help": "copy files as they are, where possible",
    },
    "--compare-values": {
        "action": "store_true",
        "help": "verify every value, not only counts",
    },
    "--trust-file-times": {
        "action": "store_true",
        "help": "skip partitions without newer files",
    },
    "--parallel": {
        "type": int,
        "default": 1,
        "help": "how many objects to handle at once",
    },
    "--count-rows": {
        "action": "store_true",
        "help": "also compare the views' row counts",
    },
    "--apply": {
        "action": "store_false",
        "dest": "dry_run",
        "help": "default: a dry run",
    },
    "--query": {"help": "SQL whose result becomes the target"},
    "--option": {"action": "append", "default": [], "metavar": "KEY=VALUE"},
    "--partition-by": {"nargs": "+", "default": [], "metavar": "COLUMN"},
    "--by": {
        "nargs": "+",
        "default": [],
        "metavar": "COLUMN",
        "help": "one result per value",
    },
    "--fraction": {
        "type": float,
        "default": 0.01,
        "help": "the share of keys to compare",
    },
    "--mounts": {"help": "a table of mount_point and mount_source"},
    "--staging-suffix": {"default": STAGING_SUFFIX},
    "--into": {
        "metavar": "SCHEMA",
        "help": "where a report that writes tables puts them",
    },
    "--budget-bytes": {"type": int, "help": "the most that a cut-over window may move"},
    "--score-from": {
        "type": date.fromisoformat,
        "help": "the first day to give a failure risk",
    },
    "--log": {
        "nargs": 2,
        "metavar": ("TABLE", "REQUEST_ID"),
        "help": "keep the statuses in a table, and skip what this request has done before",
    },
    "--output": {
        "help": "write the result as Parquet to this new folder instead of showing it"
    },
}

_SOURCE_TARGET_ARGS = "source_schema target_catalog --target-schema --log"
_REQUIRED_SOURCE_TARGET_ARGS = "source_schema target_catalog target_schema --log"
_FULL_MIGRATION_ARGS = "--mounts --copy-files --parallel"
_REGISTER_ARGS = "--tables --mounts --stamp-comment --parallel"

# Commands that return statuses, mapped to (job, arguments). A failed status sets the exit code.
_MIGRATION_COMMANDS = {
    "schema": (
        tableferry.migrate_schema,
        f"{_SOURCE_TARGET_ARGS} --moved-schemas {_FULL_MIGRATION_ARGS}",
    ),
    "schemas": (tableferry.migrate_schemas, f"schemas --log {_FULL_MIGRATION_ARGS}"),
    "run": (_run, "requests_table log_table --source-catalog --mounts --parallel"),
    "clone": (
        tableferry.clone_tables,
        f"{_SOURCE_TARGET_ARGS} --tables --target-table --location --parallel "
        "--copy-files --compare-values --trust-file-times",
    ),
    "rewrite": (
        _rewrite,
        "source_table target_catalog --target-schema --log --target-table --location "
        "--query --file-format --option --partition-by --stamp-comment",
    ),
    "sync": (
        tableferry.sync_tables,
        f"{_REQUIRED_SOURCE_TARGET_ARGS} --apply {_REGISTER_ARGS}",
    ),
    "align": (
        tableferry.align_tables,
        f"{_SOURCE_TARGET_ARGS} --target-table {_REGISTER_ARGS}",
    ),
    "convert": (
        tableferry.externalize_in_place,
        f"{_REQUIRED_SOURCE_TARGET_ARGS} tables --mounts --parallel",
    ),
    "swap": (
        tableferry.externalize_by_copy,
        "source_schema location --log --tables --staging-suffix --staging-schema "
        "--copy-files --parallel",
    ),
    "views": (
        tableferry.migrate_views,
        f"{_SOURCE_TARGET_ARGS} --views --moved-schemas --count-rows --parallel",
    ),
    "functions": (
        tableferry.migrate_functions,
        f"{_REQUIRED_SOURCE_TARGET_ARGS} --functions --target-function --moved-schemas",
    ),
    "verify": (_verify, "source target"),
}
_TOOL_COMMANDS = {
    "repair": (tableferry.repair_partitions, "table_name"),
    "merge": (_merge, "source target key"),
    "inventory": (tableferry.inventory, "schema"),
    "export": (tableferry.export_catalog, "catalog path --schemas"),
    "files": (_files, "folders"),
    "report": (_report, "name data_dir --into --budget-bytes --score-from"),
}
_COMPARISON_COMMANDS = {
    "digests": (_make_comparison_job(content.fingerprints), "source target --by"),
    "rows": (_make_comparison_job(content.differing_rows), "source target"),
    "cells": (_make_comparison_job(content.column_mismatches), "source target key"),
    "sample": (
        _make_comparison_job(content.sampled_keys),
        "source target key --fraction",
    ),
    "profiles": (_make_comparison_job(profiles.column_profiles), "source target"),
    "totals": (
        _make_comparison_job(profiles.differing_totals),
        "source target amount period key",
    ),
    "keys": (_make_comparison_job(profiles.estimated_keys), "source target key --by"),
    "quantiles": (
        _make_comparison_job(profiles.estimated_quantiles),
        "source target value --by",
    ),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tableferry", description=tableferry.__doc__)
    add_command = parser.add_subparsers(required=True, metavar="command").add_parser
    _add_commands(add_command, _MIGRATION_COMMANDS, has_statuses=True)
    _add_commands(add_command, _TOOL_COMMANDS)
    compare_parser = add_command(
        "compare", help="Find out where a copy differs from its source."
    )
    _add_commands(
        compare_parser.add_subparsers(required=True, metavar="method").add_parser,
        _COMPARISON_COMMANDS,
    )
    return parser


def _add_commands(
    add_command: Callable[..., argparse.ArgumentParser],
    commands: Mapping[str, tuple[Job, str]],
    has_statuses: bool = False,
) -> None:
    for name, (job, arguments) in commands.items():
        description = inspect.getdoc(job)
        subparser = add_command(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job, has_statuses=has_statuses)
        for argument in [*arguments.split(), "--output"]:
            subparser.add_argument(argument, **_ARGUMENTS.get(argument, {}))


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 1 if a migration or verification failed."""
    parser = _build_parser()
    parameters = vars(parser.parse_args(argv))
    job, has_statuses, output = (
        parameters.pop(key) for key in ("job", "has_statuses", "output")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tableferry").setLevel(logging.INFO)

    spark = (
        SparkSession.getActiveSession() or tableferry.session_builder().getOrCreate()
    )
    if parameters.get("mounts"):
        parameters["mounts"] = spark.table(parameters["mounts"])
    with tableferry.scratch_scope():
        try:
            if log := parameters.get("log"):
                parameters["log"] = tableferry.RunLog(log[0], int(log[1]))
            result = job(spark, **parameters)
        except ValueError as error:
            parser.error(str(error))
        except tableferry.MigrationError as error:
            parser.exit(1, f"{error}\n")
        if output:
            result.write.parquet(output)
        else:
            result.show(100, truncate=100)
        return (
            1
            if has_statuses
            and not result.filter(result.status_code == FAILED).isEmpty()
            else 0
        )
