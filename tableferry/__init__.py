"""Migrate tables, views and functions between Spark catalogs, and verify the results."""

from tableferry.errors import MigrationError, VerificationError
from tableferry.operators.clone import clone_tables
from tableferry.operators.externalize import externalize_by_copy, externalize_in_place
from tableferry.operators.incremental import merge_changes, refresh_clone
from tableferry.operators.partitions import repair_partitions
from tableferry.operators.register import align_tables, sync_tables
from tableferry.operators.requests import run_requests
from tableferry.operators.rewrite import Overrides, rewrite_table, rewrite_tables
from tableferry.operators.routines import (
    call_table_function,
    define_python_function,
    load_python_function,
    migrate_functions,
)
from tableferry.operators.schema import migrate_schema, migrate_schemas
from tableferry.operators.views import migrate_views
from tableferry.reconcile.routines import (
    compare_aggregate_functions,
    compare_scalar_functions,
)
from tableferry.reconcile.verify import verify_tables
from tableferry.runs import RunLog
from tableferry.runtime import scratch_scope
from tableferry.session import session_builder
from tableferry.sources.inventory import export_catalog, inventory

__all__ = [
    "MigrationError",
    "Overrides",
    "RunLog",
    "VerificationError",
    "align_tables",
    "call_table_function",
    "clone_tables",
    "compare_aggregate_functions",
    "compare_scalar_functions",
    "define_python_function",
    "export_catalog",
    "externalize_by_copy",
    "externalize_in_place",
    "inventory",
    "load_python_function",
    "merge_changes",
    "migrate_functions",
    "migrate_schema",
    "migrate_schemas",
    "migrate_views",
    "refresh_clone",
    "repair_partitions",
    "rewrite_table",
    "rewrite_tables",
    "run_requests",
    "scratch_scope",
    "session_builder",
    "sync_tables",
    "verify_tables",
]
