"""Iterative algorithms on dependency graphs.

Each iteration consists of joins and aggregations, and materializes its resolved and pending rows in
shared storage before the next one starts. Pointer jumping keeps the number of iterations
logarithmic in the length of a chain. The dependents of a node with high in-degree are never
collected into a single row.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tableferry.functions.joins import fan_out, lookup
from tableferry.runtime import MaterializedFrame, store

# A node shortcuts a neighbour only if its edge count stays within this limit or does not grow.
# Otherwise it keeps the original edge, which takes more iterations but never changes the result.
_MAX_SHORTCUT_EDGES = 256

# In a cycle, distances double every iteration. They are meaningless there, but must not overflow.
_MAX_DEPTH = 2**31

# Number of nodes per block when computing running aggregates along a chain.
_BLOCK_NODES = 4096


def compute_topological_levels(nodes: DataFrame) -> DataFrame:
    """Assign each node the lowest level that is at least its own and above all its input levels.

    ``nodes`` has ``node``, ``level`` and ``inputs``, an array of nodes that must each have a row.
    The output ``level`` is null for nodes in or downstream of a cycle. Other columns are preserved.
    """
    dependencies = F.transform(
        "inputs",
        lambda name: F.struct(name.alias("input"), F.lit(1).cast("long").alias("gap")),
    )
    initial_df = nodes.withColumns(
        {"level": F.col("level").cast("long"), "waits": dependencies}
    ).drop("inputs")
    is_pending = F.size("waits") > 0
    levels = _iterate_pending_rows(initial_df, _propagate_input_levels, is_pending)
    return levels.withColumn("level", F.when(~is_pending, F.col("level"))).drop("waits")


def _can_shortcut(out_degree: Column, neighbour_out_degree: Column) -> Column:
    return (neighbour_out_degree <= 1) | (
        out_degree.cast("long") * neighbour_out_degree <= _MAX_SHORTCUT_EDGES
    )


def _propagate_input_levels(waiting: DataFrame, state: DataFrame) -> DataFrame:
    """Propagate each input's current level, then shortcut to its own inputs where allowed."""
    node_cols = state.drop("level", "waits").columns
    inputs = state.selectExpr(
        "node AS input", "level AS input_level", "waits AS onward"
    )
    original_edge = F.array(F.struct("input", F.lit(0).cast("long").alias("gap")))
    can_shortcut = _can_shortcut(F.col("links"), F.array_size("onward"))
    return (
        waiting.select(
            *node_cols, "level", F.size("waits").alias("links"), F.inline("waits")
        )
        .join(inputs, "input")
        .withColumn(
            "next",
            F.explode_outer(
                F.when(can_shortcut, F.col("onward")).otherwise(original_edge)
            ),
        )
        .select(
            *node_cols,
            F.greatest("level", F.col("input_level") + F.col("gap")).alias("level"),
            "next.input",
            (F.col("gap") + F.col("next.gap")).alias("gap"),
        )
        .repartition("node")
        .groupBy(*node_cols, "input")
        .agg(
            F.max("level").alias("level"),
            F.least(F.max("gap"), F.lit(_MAX_DEPTH)).alias("gap"),
        )
        .groupBy(*node_cols)
        .agg(
            F.max("level").alias("level"),
            F.collect_list(
                F.when(F.isnotnull("input"), F.struct("input", "gap"))
            ).alias("waits"),
        )
    )


def find_reachable_leaves(links: DataFrame, leaves: DataFrame) -> DataFrame:
    """Return the distinct leaves reachable from each node at any depth, as ``node`` and ``leaf``.

    Both inputs have two columns: a node and the node or leaf it points to. Cycles are allowed.
    """
    deltas = [store(leaves.toDF("node", "leaf").distinct(), count=F.count("*"))]
    edges = store(
        links.toDF("node", "via").filter("node != via").distinct(), count=F.count("*")
    )
    while deltas[-1].figures["count"] and edges.figures["count"]:
        known_leaves = _read_iteration_outputs(deltas)
        inherited_leaves = fan_out(
            edges.rows, known_leaves.toDF("via", "leaf"), ["via"], ("node", "leaf")
        )
        deltas.append(
            store(
                inherited_leaves.select("node", "leaf").subtract(known_leaves),
                count=F.count("*"),
            )
        )
        previous_edges = edges
        edges = store(_shortcut_edges(edges.rows), count=F.count("*"))
        previous_edges.folder.discard()
    edges.folder.discard()
    return _read_iteration_outputs(deltas)


def _shortcut_edges(links: DataFrame) -> DataFrame:
    """Replace edges with two-hop shortcuts, except where that would create too many edges."""
    out_degrees = links.groupBy("node").agg(F.count("*").alias("links"))
    edges_with_degrees = lookup(
        lookup(links, out_degrees, "node"),
        out_degrees.toDF("via", "onward"),
        "via",
        "inner",
    )
    can_shortcut = _can_shortcut(F.col("links"), F.col("onward"))
    shortcuts = (
        edges_with_degrees.filter(can_shortcut)
        .join(links.toDF("via", "next"), "via")
        .select("node", "next")
    )
    return (
        edges_with_degrees.filter(~can_shortcut)
        .select("node", "via")
        .union(shortcuts)
        .filter("node != via")
        .distinct()
    )


def find_reachable_nodes(starts: DataFrame, links: DataFrame) -> DataFrame:
    """Return the nodes in the single column of ``starts`` and all nodes reachable from them."""
    reversed_edges = links.select(*reversed(links.columns))
    return find_reachable_leaves(reversed_edges, starts.select("*", F.lit(0))).select(
        "node"
    )


def aggregate_reachable_leaves(
    links: DataFrame,
    leaves: DataFrame,
    values: DataFrame,
    aggregates: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """For each ``node``, aggregate the ``values`` of every distinct reachable ``leaf``.

    ``aggregates`` maps columns of ``values`` to functions that can merge their own partial results,
    such as sum or min. A chain that can only be entered at its head is contracted to a single node,
    which records each leaf once, at the greatest depth it is reachable from. Running aggregates are
    then computed up the chain, so the cost is linear rather than quadratic in its length.
    """
    links = links.toDF("node", "via").filter("node != via")
    leaves = leaves.toDF("node", "leaf")
    nodes = (
        links.select("node")
        .union(links.select("via"))
        .union(leaves.select("node"))
        .distinct()
    )
    chain_positions = store(_decompose_into_chains(nodes, links.distinct())).rows
    chain_heads = chain_positions.filter("depth = 0").select(F.col("node").alias("via"))
    exit_edges = store(
        links.join(chain_heads, "via", "left_semi").join(chain_positions, "node")
    ).rows
    direct_leaves = leaves.join(chain_positions, "node").select("top", "leaf", "depth")

    # Only chains with an incoming edge need to propagate their leaves.
    referenced_heads = exit_edges.select(F.col("via").alias("top"))
    propagated_leaves = find_reachable_leaves(
        exit_edges.join(referenced_heads, "top", "left_semi").select("top", "via"),
        direct_leaves.join(referenced_heads, "top", "left_semi").select("top", "leaf"),
    )
    deepest_exits = exit_edges.groupBy("top", "via").agg(F.max("depth").alias("depth"))
    inherited_leaves = fan_out(
        deepest_exits, propagated_leaves.toDF("via", "leaf"), ["via"], ("top", "leaf")
    )
    grouped_leaves = direct_leaves.union(
        inherited_leaves.select(direct_leaves.columns)
    ).groupBy("top", "leaf")
    leaf_values = lookup(
        grouped_leaves.agg(F.max("depth").alias("depth")), values, "leaf"
    )
    return _aggregate_along_chains(
        leaf_values.unionByName(chain_positions, allowMissingColumns=True), aggregates
    )


def _decompose_into_chains(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return each node's chain head (``top``) and its ``depth`` in that chain.

    A chain extends to one of the successors with in-degree 1. A chain that forms a cycle has no
    head, so each of its nodes becomes a single-node chain.
    """

    def jump_to_ancestor(pending_df: DataFrame, state: DataFrame) -> DataFrame:
        ancestors = state.toDF("top", "next", "steps", "next_is_open")
        return pending_df.join(ancestors, "top").selectExpr(
            "node",
            "next AS top",
            f"least(depth + steps, {_MAX_DEPTH}) AS depth",
            "next_is_open AS is_open",
        )

    parents = (
        links.groupBy("via")
        .agg(F.min("node").alias("parent"), F.count("*").alias("count"))
        .filter("count = 1")
        .groupBy("parent")
        .agg(F.min("via").alias("node"))
    )
    initial_df = nodes.join(parents, "node", "left").selectExpr(
        "node",
        "coalesce(parent, node) AS top",
        "IF(parent IS NULL, 0L, 1L) AS depth",
        "parent IS NOT NULL AS is_open",
    )
    return _iterate_pending_rows(
        initial_df, jump_to_ancestor, F.col("is_open")
    ).selectExpr(
        "node", "IF(is_open, node, top) AS top", "IF(is_open, 0L, depth) AS depth"
    )


def _aggregate_along_chains(
    rows: DataFrame, aggregates: Mapping[str, Callable[[str], Column]]
) -> DataFrame:
    """For each node, aggregate the rows in its chain at the same or a greater depth."""

    def build_agg_exprs(window: WindowSpec | None = None) -> list[Column]:
        exprs = {name: aggregate(name) for name, aggregate in aggregates.items()}
        return [
            (exprs[name].over(window) if window else exprs[name]).alias(name)
            for name in exprs
        ]

    depth_totals = rows.groupBy("top", "depth").agg(
        F.max("node").alias("node"), *build_agg_exprs()
    )
    depth_totals = store(
        depth_totals.withColumn("block", F.expr(f"depth DIV {_BLOCK_NODES}"))
    ).rows
    chain_window = Window.partitionBy("top").orderBy(F.desc("block"))
    block_carries = (
        depth_totals.groupBy("top", "block")
        .agg(*build_agg_exprs())
        .select(
            "top",
            "block",
            *build_agg_exprs(chain_window.rowsBetween(Window.unboundedPreceding, -1)),
        )
    )
    block_window = Window.partitionBy("top", "block").orderBy(
        F.desc_nulls_first("depth")
    )
    return (
        depth_totals.unionByName(block_carries, allowMissingColumns=True)
        .select("node", *build_agg_exprs(block_window))
        .filter("node IS NOT NULL")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each connected node to its component's minimum node, as ``node`` and ``component``.

    ``edges`` has two columns. The minimum nodes themselves have no output row. Uses the algorithm
    from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    """
    src_col, dst_col = edges.columns
    oriented_edges = edges.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    checksum = F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
    stars = _iterate_until_converged(
        oriented_edges, lambda links: _small_star(_large_star(links)), checksum
    )
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = links.groupBy("high").agg(F.min("low")).toDF("low", "least")
    return lookup(links, min_neighbours, "low").select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = links.groupBy("high").agg(F.min("low").alias("least"))
    relinked_node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        lookup(links, min_neighbours, "high")
        .select(relinked_node, "least")
        .toDF("high", "low")
        .distinct()
    )


def _iterate_until_converged(
    initial_df: DataFrame, step: Callable[[DataFrame], DataFrame], measure: Column
) -> DataFrame:
    """Apply ``step`` until the aggregate ``measure`` is zero, null or unchanged."""
    current = store(initial_df, measure=measure)
    while current.figures["measure"]:
        previous = current
        current = store(step(current.rows), measure=measure)
        previous.folder.discard()
        if current.figures == previous.figures:
            break
    return current.rows


def _iterate_pending_rows(
    initial_df: DataFrame,
    step: Callable[[DataFrame, DataFrame], DataFrame],
    is_pending: Column,
) -> DataFrame:
    """Apply ``step`` to pending rows until no more resolve. Resolved rows are written only once."""
    iterations = [store(initial_df, open=F.count_if(is_pending))]
    previous_pending_count = None
    while True:
        pending_df = iterations[-1].rows.filter(is_pending)
        pending_count = iterations[-1].figures["open"]
        state = (
            _read_iteration_outputs(iterations)
            .filter(~is_pending)
            .unionByName(pending_df)
        )
        if pending_count in (0, previous_pending_count):
            return state
        iterations.append(store(step(pending_df, state), open=F.count_if(is_pending)))
        previous_pending_count = pending_count


def _read_iteration_outputs(iterations: list[MaterializedFrame]) -> DataFrame:
    first_df = iterations[0].rows
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *(output.folder.path for output in iterations)
    )
