"""Find connected components from edges within groups, without materializing all pairs.

Each task receives tiles of bounded size, tests for edges within each, and returns only a spanning
forest. A group too large for one tile is split into blocks, with a few pivots replicated to every
block. Members that reach the same pivot are already connected, so only the remaining pairs are
compared across blocks. A group of near duplicates thus takes linear time, and no edge is missed.

``members_df`` has the columns ``group``, ``node`` (a non-negative integer) and ``weight``.
``payload_df`` has one row per ``node`` with the columns needed to test for an edge.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.functions.graph import connected_components
from tableferry.functions.joins import lookup
from tableferry.runtime import store, materialize_result

# Takes a batch of complete tiles, the tile boundaries, and each row's root (the first row known to
# be connected to it). Returns the updated roots after merging all edges within the tiles.
ConnectFn = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], np.ndarray]

# Sentinel ``side`` value for a member that is not known to be connected to any other.
NO_SIDE = -1

_PIVOTS = 16


class Subgroups(NamedTuple):
    """Smaller, overlapping groups (``group``, ``node``) such that every linked pair shares one."""

    members: DataFrame
    per_node: int


def connect_within_groups(
    members_df: DataFrame,
    payload_df: DataFrame,
    connect_fn: ConnectFn,
    block_capacity: int,
    *,
    disjoint: bool = False,
    subgroups: Subgroups | None = None,
) -> DataFrame:
    """Return each ``node`` that has an edge, with the smallest reachable node as its ``component``.

    ``block_capacity`` is the approximate total weight of a block. Set ``disjoint`` only if no node
    belongs to multiple groups. A group in which few members reach a pivot is searched through its
    ``subgroups`` instead when that replicates fewer rows. This does not change the result.
    """

    def find_cross_block_edges(large_groups_df: DataFrame) -> DataFrame:
        unconnected_blocks = (
            F.sum(F.when(F.col("side") == NO_SIDE, F.col("weight"))) / block_capacity
        )
        use_subgroups = (
            unconnected_blocks > (subgroups.per_node if subgroups else math.inf)
        ).eqNullSafe(True)
        group_flags_df = large_groups_df.groupBy("group").agg(
            use_subgroups.alias("sprawls")
        )
        flagged_members = store(
            lookup(large_groups_df, group_flags_df, "group"),
            sprawling=F.count_if("sprawls"),
        )
        assignments_df = pair_blocks(
            flagged_members.rows.filter("NOT sprawls"), block_capacity
        )
        edges_df = _build_spanning_forest(
            assignments_df.withColumn("pivot", F.lit(False)), payload_df, connect_fn
        ).drop("group")
        if not flagged_members.figures["sprawling"]:
            return edges_df
        weights_df = flagged_members.rows.filter("sprawls").select("node", "weight")
        subgroup_members_df = subgroups.members.join(weights_df, "node")
        return edges_df.union(
            connect_within_groups(
                subgroup_members_df, payload_df, connect_fn, block_capacity
            )
        )

    def compute_components() -> DataFrame:
        group_sizes_df = members_df.groupBy("group").agg(
            F.count("*").alias("size"),
            F.ceil(F.sum("weight") / block_capacity).alias("blocks"),
        )
        sized_members_df = lookup(
            members_df, group_sizes_df.filter("size > 1"), "group", "inner"
        )
        stored_members = store(sized_members_df, large=F.count_if(F.col("blocks") > 1))
        forest_df = _build_spanning_forest(
            _assign_blocks(stored_members.rows), payload_df, connect_fn
        )
        edges_df = forest_df.drop("group")
        if stored_members.figures["large"]:
            pivot_roots_df = forest_df.groupBy("group", "node").agg(
                F.min("root").alias("side")
            )
            large_groups_df = stored_members.rows.filter("blocks > 1").join(
                pivot_roots_df, ["group", "node"], "left"
            )
            edges_df = edges_df.union(
                find_cross_block_edges(large_groups_df.fillna(NO_SIDE, ["side"]))
            )
        components_df = (
            edges_df
            if disjoint and not stored_members.figures["large"]
            else connected_components(edges_df)
        )
        components_df = components_df.toDF("node", "component")
        return components_df.union(
            components_df.select("component", "component").distinct()
        )

    return materialize_result(members_df.sparkSession, compute_components)


def pair_blocks(members_df: DataFrame, block_capacity: int) -> DataFrame:
    """Assign members to tiles (block pairs) so that each pair in a group is compared exactly once.

    Pairs with the same ``side`` are skipped, unless it is ``NO_SIDE``. Two members are compared when
    they share a ``tile`` and either differ in ``block`` or the tile is ``diagonal``.
    """
    num_blocks = F.ceil(F.sum("weight") / block_capacity).alias("parts")
    block_counts_df = store(members_df.groupBy("group", "side").agg(num_blocks)).rows
    block_id = F.xxhash64("side", F.pmod(F.xxhash64("node"), "parts"))
    other_block_id = F.xxhash64("other_side", "other_part")
    return (
        members_df.join(block_counts_df, ["group", "side"])
        .join(block_counts_df.toDF("group", "other_side", "other_parts"), "group")
        .filter(f"side != other_side OR side = {NO_SIDE}")
        .withColumn(
            "other_part", F.explode(F.sequence(F.lit(0), F.col("other_parts") - 1))
        )
        .select(
            F.xxhash64(
                "group",
                F.least(block_id, other_block_id),
                F.greatest(block_id, other_block_id),
            ).alias("tile"),
            block_id.alias("block"),
            (block_id == other_block_id).alias("diagonal"),
            "group",
            "side",
            "node",
        )
    )


def map_tiles(
    df: DataFrame,
    tile_fn: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: str,
    *sort_cols: str,
) -> DataFrame:
    """Call ``tile_fn`` with each sorted batch of complete tiles and its tile boundaries."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            _, tile_starts = np.unique(batch["tile"].to_numpy(), return_index=True)
            yield tile_fn(batch, np.append(tile_starts, len(batch)))

    return (
        df.repartition("tile")
        .sortWithinPartitions("tile", *sort_cols)
        .mapInArrow(process_batches, schema)
    )


def connect_by_offset(
    tile_bounds: np.ndarray,
    roots: np.ndarray,
    has_edge: Callable[[np.ndarray, np.ndarray], np.ndarray],
    tile_mask: np.ndarray | bool = True,
) -> np.ndarray:
    """Connect rows in all tiles selected by ``tile_mask`` at once, comparing at offsets 1, 2, ...

    Already connected pairs are skipped, as is any tile whose rows are all connected.
    """
    tile_starts = tile_bounds[:-1]
    tile_sizes = np.diff(tile_bounds)
    tile_indices = np.arange(len(tile_sizes)).repeat(tile_sizes)
    tile_ends = tile_bounds[1:].repeat(tile_sizes)
    active_rows = np.flatnonzero(
        np.broadcast_to(tile_mask, len(tile_sizes))[tile_indices]
    )
    for offset in count(1):
        active_rows = active_rows[active_rows + offset < tile_ends[active_rows]]
        if not len(active_rows):
            break
        candidates = active_rows[roots[active_rows] != roots[active_rows + offset]]
        if len(matches := candidates[has_edge(candidates, candidates + offset)]):
            roots = union_pairs(roots, matches, matches + offset)
            active_rows = active_rows[
                (np.maximum.reduceat(roots, tile_starts) > tile_starts)[
                    tile_indices[active_rows]
                ]
            ]
    return roots


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge row pairs with union-find and return each row's root, the first row in its component."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed_roots := roots[roots], roots):
            roots = compressed_roots
    return roots


def _assign_blocks(members_df: DataFrame) -> DataFrame:
    """Assign each member to one block of its group, replicating a large group's pivots to all."""
    is_sampled = F.pmod(F.xxhash64("node", "group"), "size") < F.least(
        F.lit(_PIVOTS), F.sqrt("size")
    )
    hashed_block = F.array(F.pmod(F.xxhash64("node"), "blocks"))
    block_ids = F.when(
        F.col("pivot"), F.sequence(F.lit(0), F.col("blocks") - 1)
    ).otherwise(hashed_block)
    return (
        members_df.withColumn("pivot", (F.col("blocks") > 1) & is_sampled)
        .select("group", "node", "pivot", F.explode(block_ids).alias("tile"))
        .withColumns(
            {"tile": F.xxhash64("group", "tile"), "side": F.lit(NO_SIDE).cast("long")}
        )
    )


def _build_spanning_forest(
    assignments_df: DataFrame, payload_df: DataFrame, connect_fn: ConnectFn
) -> DataFrame:
    """Return each tile's ``node`` to ``root`` edges, with ``group`` set if the root is a pivot."""

    def connect_tiles(batch: pa.RecordBatch, tile_bounds: np.ndarray) -> pa.RecordBatch:
        row_indices = np.arange(len(batch))
        sides = batch["side"].to_numpy()
        starts_component = (sides == NO_SIDE) | (sides != np.roll(sides, 1))
        starts_component[tile_bounds[:-1]] = True
        roots = connect_fn(
            batch, tile_bounds, np.maximum.accumulate(row_indices * starts_component)
        )
        root_rows = batch.select(["pivot_of", "node"]).take(roots)
        edges = {
            "group": root_rows["pivot_of"],
            "node": batch["node"],
            "root": root_rows["node"],
        }
        is_pivot = np.asarray(batch["pivot_of"].is_valid())
        return pa.record_batch(edges).filter((roots != row_indices) | is_pivot)

    tiles_df = assignments_df.select(
        "tile",
        "side",
        "node",
        (~F.col("pivot")).alias("plain"),
        F.when(F.col("pivot"), F.col("group")).alias("pivot_of"),
    ).join(payload_df, "node")
    schema = "group long, node long, root long"
    return store(
        map_tiles(tiles_df, connect_tiles, schema, "side", "plain", "node").distinct()
    ).rows


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by tile so that no tile spans multiple batches."""
    pending_batches: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        tile_ids = batch["tile"].to_numpy()
        last_tile_start = int(tile_ids.searchsorted(tile_ids[-1]))
        if last_tile_start or (
            pending_batches and pending_batches[-1]["tile"][0].as_py() != tile_ids[0]
        ):
            yield pa.concat_batches([*pending_batches, batch.slice(0, last_tile_start)])
            pending_batches = []
        pending_batches.append(batch.slice(last_tile_start))
    if pending_batches:
        yield pa.concat_batches(pending_batches)
