"""Resolve mounted paths to their underlying storage locations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tableferry.functions import paths
from tableferry.names import literal, quote

# URI scheme of the platform's internal file system, where storage is mounted.
MOUNT_SCHEME = "dbfs:"

# Maximum number of mounts to inline in the query. Larger mount tables are joined instead.
INLINE_MOUNTS = 200


def is_internal_path(path: Column, scheme: str = MOUNT_SCHEME) -> Column:
    """Check if the path is on the platform's internal file system, which a target cannot access."""
    return path.startswith(f"{scheme}/")


def resolve_mounts(
    rows: DataFrame,
    column: str,
    mounts: DataFrame | None,
    scheme: str = MOUNT_SCHEME,
    prefix: str = "",
) -> DataFrame:
    """Add ``mount_point`` and ``storage_path``, prefixed with ``prefix``, for paths in ``column``.

    ``mounts`` has the columns ``mount_point`` and ``mount_source``. The longest matching mount is
    used, and ``%20`` in a mounted path is decoded to a space. Other paths are unchanged and have a
    null ``mount_point``. Rows are never duplicated, and small mount tables require no shuffle.
    """
    mount_rows = [] if mounts is None else mounts.limit(INLINE_MOUNTS + 1).collect()
    if len(mount_rows) <= INLINE_MOUNTS:
        matched_df = rows.withColumn(
            "_mount", _longest_mount_expr(column, mount_rows, scheme)
        )
    else:
        matched_df = _join_longest_mount(rows, column, mounts, scheme)

    path = F.col(quote(column))
    mount_point = F.col("_mount.mount_point")
    mount_source = F.col("_mount.mount_source")
    storage_root = F.when(mount_source.endswith("/"), mount_source).otherwise(
        F.concat(mount_source, F.lit("/"))
    )
    relative_path = F.substr(path, F.length(mount_point) + len(scheme) + 2)
    resolved_path = F.replace(
        F.concat(storage_root, relative_path), F.lit("%20"), F.lit(" ")
    )
    new_columns = {
        f"{prefix}mount_point": mount_point,
        f"{prefix}storage_path": F.coalesce(resolved_path, path),
    }
    return matched_df.withColumns(new_columns).drop("_mount")


def _longest_mount_expr(column: str, mounts: list[Row], scheme: str) -> Column:
    if not mounts:
        return F.lit(None).cast("struct<mount_point:string,mount_source:string>")
    branches = " ".join(
        f"WHEN startswith({quote(column)}, {literal(f'{scheme}{mount.mount_point}/')}) "
        f"THEN named_struct('mount_point', {literal(mount.mount_point)}, "
        f"'mount_source', {literal(mount.mount_source)})"
        for mount in sorted(mounts, key=lambda mount: -len(mount.mount_point))
    )
    return F.expr(f"CASE {branches} END")


def _join_longest_mount(
    rows: DataFrame, column: str, mounts: DataFrame, scheme: str
) -> DataFrame:
    """Find the longest matching mount using one equi-join per distinct mount depth."""
    path = F.col(quote(column))
    mounts_by_prefix = mounts.select(
        F.concat(F.lit(scheme), "mount_point").alias("_head"),
        F.struct("mount_point", "mount_source").alias("_match"),
    )
    depths = mounts_by_prefix.select(paths.depth(F.col("_head"))).distinct().collect()
    rows = rows.withColumn("_mount", F.lit(None))
    for (depth,) in sorted(depths, reverse=True):
        path_prefix = F.substring_index(path, "/", depth)
        rows = (
            rows.join(
                mounts_by_prefix,
                (path_prefix == F.col("_head")) & (path_prefix != path),
                "left",
            )
            .withColumn("_mount", F.coalesce("_mount", "_match"))
            .drop("_head", "_match")
        )
    return rows
