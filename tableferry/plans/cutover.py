"""Bin-pack the objects pending migration into cutover windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.functions import graph
from tableferry.functions.joins import lookup
from tableferry.functions.packing import assign_bins
from tableferry.names import SOURCE_CATALOG
from tableferry.plans.jobs import find_dependent_jobs
from tableferry.plans.storage import compute_table_sizes
from tableferry.plans.views import MISSING, build_view_nodes, extract_view_references
from tableferry.runtime import store, materialize_result
from tableferry.sources.exports import VIEW, filter_by_type, filter_tables

DEFAULT_BUDGET_BYTES = 50 * 2**30

# The window (high bits) and step (low bits) are packed into one integer so that they propagate
# through the view dependency graph as a single level.
_STEP_BITS = 32


def plan_cutover_windows(
    source: DataFrame,
    target: DataFrame,
    files: DataFrame,
    mounts: DataFrame | None,
    job_exports: DataFrame,
    budget_bytes: int = DEFAULT_BUDGET_BYTES,
    catalog: str = SOURCE_CATALOG,
) -> DataFrame:
    """Assign a ``window_no`` and a ``step`` to each table and view missing from the target.

    - Each window stays within the byte budget, except that a table larger than the budget is
      flagged ``over_budget`` and gets a dedicated window.
    - Tables used by the same jobs share a window if they fit in one, so those jobs are paused only
      once. ``job_count`` is the number of jobs to pause for a table.
    - A view is scheduled after all its dependencies, in a later window or a later step of the same
      one. Views flagged ``blocked_by_loop`` (dependency cycle) or, failing that,
      ``blocked_by_missing`` (direct or transitive dependency missing from the source) cannot be
      created as is. They are assigned to a separate final window.
    """
    if budget_bytes <= 0:
        raise ValueError("the byte budget must be positive")
    return materialize_result(
        source.sparkSession,
        lambda: _assign_windows(
            source, target, files, mounts, job_exports, budget_bytes, catalog
        ),
    )


def _assign_windows(
    source: DataFrame,
    target: DataFrame,
    files: DataFrame,
    mounts: DataFrame | None,
    job_exports: DataFrame,
    budget_bytes: int,
    catalog: str,
) -> DataFrame:
    pending_tables = filter_tables(source).join(
        filter_tables(target), "full_name", "left_anti"
    )
    pending_views = filter_by_type(source, VIEW).join(
        filter_by_type(target, VIEW), "full_name", "left_anti"
    )

    job_dependencies = store(
        find_dependent_jobs(job_exports, pending_tables, catalog).select(
            "full_name", "job_id"
        )
    )
    table_sizes = compute_table_sizes(pending_tables, files, mounts).select(
        "full_name", "total_bytes"
    )
    tables = store(
        _assign_bundles(table_sizes, job_dependencies.rows, budget_bytes)
    ).rows
    bundles = tables.groupBy("circle", "bundle").agg(
        F.sum("total_bytes").alias("bytes")
    )
    windows = assign_bins(bundles, "bytes", budget_bytes, order=["circle", "bundle"])
    scheduled_tables = store(
        lookup(tables, windows.selectExpr("bundle", "bin AS window_no"), "bundle"),
        last_window=F.max("window_no"),
    )
    last_window = scheduled_tables.figures["last_window"] or 1

    table_rows = scheduled_tables.rows.join(source, "full_name").select(
        "full_name",
        "object_type",
        "window_no",
        F.lit(0).cast("long").alias("step"),
        "total_bytes",
        "job_count",
        (F.col("total_bytes") > budget_bytes).alias("over_budget"),
    )
    blocked_level = F.lit((last_window + 1) << _STEP_BITS)
    level = F.coalesce("level", blocked_level + 1)
    view_levels = _compute_view_levels(
        source, scheduled_tables.rows, last_window + 1, catalog
    )
    view_rows = pending_views.join(view_levels, "full_name").select(
        "full_name",
        "object_type",
        F.shiftright(level, _STEP_BITS).alias("window_no"),
        (level % (1 << _STEP_BITS)).alias("step"),
        F.col("level").isNull().alias("blocked_by_loop"),
        (F.col("level") > blocked_level).alias("blocked_by_missing"),
    )
    return (
        table_rows.unionByName(view_rows, allowMissingColumns=True)
        .fillna(0)
        .fillna(False)
    )


def _assign_bundles(
    table_sizes: DataFrame, job_dependencies: DataFrame, budget_bytes: int
) -> DataFrame:
    """Assign each table a ``bundle``: the largest of its candidate groups that fits the budget.

    The candidates, in order, are its connected component of tables linked by shared jobs
    (``circle``), the tables with the same lowest job ID, and the table alone.
    """
    first_tables = job_dependencies.groupBy("job_id").agg(
        F.min("full_name").alias("first_table")
    )
    components = graph.connected_components(
        job_dependencies.join(first_tables, "job_id").select("full_name", "first_table")
    )
    job_stats = job_dependencies.groupBy("full_name").agg(
        F.count("*").alias("job_count"), F.min("job_id").alias("first_job")
    )
    tables = store(
        table_sizes.join(job_stats, "full_name", "left")
        .join(components.toDF("full_name", "circle"), "full_name", "left")
        .withColumn("circle", F.coalesce("circle", "full_name"))
        .fillna(0)
    ).rows

    def build_bundles(bundle_column: str, *group_keys: str) -> DataFrame:
        bundle_id = F.when(F.sum("total_bytes") <= budget_bytes, F.min("full_name"))
        return tables.groupBy(*group_keys).agg(bundle_id.alias(bundle_column))

    return (
        lookup(tables, build_bundles("circle_bundle", "circle"), "circle")
        .transform(
            lookup,
            build_bundles("job_bundle", "circle", "first_job"),
            ["circle", "first_job"],
        )
        .withColumn("bundle", F.coalesce("circle_bundle", "job_bundle", "full_name"))
        .select("full_name", "total_bytes", "job_count", "circle", "bundle")
    )


def _compute_view_levels(
    source: DataFrame, scheduled_tables: DataFrame, blocked_window: int, catalog: str
) -> DataFrame:
    """Compute each view's earliest window and step, also traversing already migrated views."""
    windows = scheduled_tables.select(
        F.col("full_name").alias("referenced_name"), "window_no"
    )
    references = lookup(
        extract_view_references(source, catalog), windows, "referenced_name"
    )
    is_missing = F.col("referenced_type") == MISSING
    dependency_window = F.when(is_missing, blocked_window).otherwise(F.col("window_no"))
    earliest_window = F.coalesce(F.max(dependency_window), F.lit(1))
    nodes = build_view_nodes(
        source, references, level=F.shiftleft(earliest_window, _STEP_BITS) + 1
    )
    return graph.compute_topological_levels(nodes).withColumnRenamed(
        "node", "full_name"
    )
