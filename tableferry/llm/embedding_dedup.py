"""Near-duplicate detection for embeddings: bucket vectors by cap filter, then verify candidates.

Postings carry a sketch instead of the vector, so the cost of the join on filters is independent of
the dimension. Full vectors are shuffled for verification only if their sketches are similar within
some bucket.

Verified links define the connected components. Each link is then counted in the first group that
contains both endpoints. A component's core consists of the vectors within half the threshold angle
of its representative. These are all linked to each other and need no comparison, so neither exact
duplicates nor tight clusters of any size are ever expanded into pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.joins import lookup, split_by_bloom_filter
from tableferry.llm.batches import list_array_from_offsets, derive_columns, get_offsets
from tableferry.llm.cap_filters import EXPECTED_FILTERS_PER_CODE, CapFilters
from tableferry.llm.linking import (
    NO_SIDE,
    connect_within_groups,
    map_tiles,
    union_pairs,
    pair_blocks,
    connect_by_offset,
)
from tableferry.llm.sign_sketches import WORD_BITS, SignSketches
from tableferry.runtime import store, materialize_result

# Number of vectors and of sketches that a task compares at once.
BLOCK_VECTORS, BLOCK_SKETCHES = 1024, 4096

_MIN_CODEWORDS = 1024
# Fraction of the false negative budget allocated to the sketches.
_SKETCH_MISS_FRACTION = 0.01
# Number of postings sampled per full block to detect skewed buckets.
_PROBES_PER_BLOCK = 16
# Tiles with at least this many rows are compared with a dedicated matrix multiplication.
_MATRIX_ROWS = 32
_GROUP_BATCH_SIZE = 2048


def find_near_duplicate_vectors(
    embeddings: DataFrame, *, threshold: float = 0.95, miss: float = 1e-4, seed: int = 0
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input vector.

    Two rows are linked if the cosine similarity of their ``embedding``, in double precision, is at
    least ``threshold``. There are no false positives. The false negative rate is about ``miss`` at
    the threshold and far lower for more similar pairs. ``n_links`` is the number of other rows
    linked directly, ``component_id`` is the smallest id in the connected component, and ``kept`` is
    true if that is the row's own id.

    Vectors that are null, empty, all zero, or contain a null or non-finite element have no links,
    and vectors of different dimensions are never linked. Null ids sort last. Duplicate rows are
    linked to each other and get the same result. Other columns are ignored; empty input gives
    empty output.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    vector = F.when(_is_valid_vector(F.col("embedding")), F.col("embedding"))
    input_df = embeddings.select(F.col("vec_id").cast("long"), vector).toDF(
        "vec_id", "vector"
    )

    def build_result() -> DataFrame:
        indexed = store(
            input_df.withColumn("row", F.monotonically_increasing_id())
        ).rows
        distinct = store(
            indexed.filter("vector IS NOT NULL")
            .groupBy("vector")
            .agg(F.min("row"), F.min("vec_id"), F.count("*"))
            .toDF("vector", "node", "first_id", "copies"),
            count=F.count("*"),
        )
        count = distinct.figures["count"]
        find_candidates = partial(
            _find_candidates, distinct.rows, count, threshold, miss, seed
        )
        candidates = materialize_result(embeddings.sparkSession, find_candidates)
        linked = connect_within_groups(
            _postings(candidates),
            candidates.select("node", "vector"),
            partial(_connect_similar_vectors, threshold),
            BLOCK_VECTORS,
        )
        node_stats = distinct.rows.join(
            _count_links(linked, candidates, threshold), "node", "left"
        )
        component_id = F.coalesce("component_id", "first_id", "vec_id")
        return lookup(indexed, node_stats, "vector").select(
            "vec_id",
            F.coalesce("n_links", F.col("copies") - 1, F.lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        )

    return materialize_result(embeddings.sparkSession, build_result)


def normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Return valid vectors as L2-normalized matrix rows, zero-padding the shorter ones."""
    lengths = np.diff(get_offsets(vectors))
    matrix = np.zeros((len(vectors), lengths.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = np.asarray(
        vectors.flatten()
    )
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _is_valid_vector(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return is_finite & F.exists(vector, lambda x: x != 0)


def _find_candidates(
    vectors: DataFrame, count: int, threshold: float, miss: float, seed: int
) -> DataFrame:
    """Return the candidates among ``count`` vectors, with the ``groups`` to verify them in.

    Similar sketches in a filter's bucket form a group keyed by their minimum node. A bucket too
    large for one task is assigned in full to the group of its minimum sampled node. Either way,
    near-duplicates that share many filters end up in few groups. Sampling only selects which path a
    bucket takes; every posting goes through one of the two.
    """
    # Balance the codewords scored per vector against its number of random collisions.
    num_codewords = max(
        round(math.cbrt(EXPECTED_FILTERS_PER_CODE**2 * count)), _MIN_CODEWORDS
    )
    # Two sketch words handle one random collision per bucket; each extra word handles 32x more.
    expected_collisions = max(EXPECTED_FILTERS_PER_CODE * count / num_codewords**2, 1)
    num_bits = WORD_BITS * (2 + math.ceil(math.log(expected_collisions, 32)))
    sketches = SignSketches(num_bits, threshold, miss * _SKETCH_MISS_FRACTION, seed)

    def build_filters(dimension: int) -> CapFilters:
        return CapFilters(
            dimension,
            num_codewords,
            threshold,
            miss * (1 - _SKETCH_MISS_FRACTION),
            seed,
        )

    signatures = store(
        _compute_filters_and_sketches(vectors, build_filters, sketches)
    ).rows
    postings = signatures.select(F.explode("filters").alias("tile"), "node", "sketch")
    sample = postings.filter(
        F.xxhash64("node") % (BLOCK_SKETCHES // _PROBES_PER_BLOCK) == 0
    )
    stats = sample.groupBy("tile").agg(
        F.count("*").alias("count"), F.min("node").alias("least")
    )
    hot_keys = store(stats.filter(F.col("count") > _PROBES_PER_BLOCK)).rows
    skewed, regular = split_by_bloom_filter(postings, hot_keys, "tile")
    screened = map_tiles(regular, sketches.screen, "group long, node long", "node")
    unscreened = lookup(skewed, hot_keys, "tile").select(
        F.coalesce("least", "tile"), "node"
    )
    groups = (
        screened.union(unscreened)
        .groupBy("node")
        .agg(F.collect_set("group").alias("groups"))
    )
    return vectors.join(groups, "node")


def _compute_filters_and_sketches(
    vectors: DataFrame,
    build_filters: Callable[[int], CapFilters],
    sketches: SignSketches,
) -> DataFrame:
    """Return each ``node`` with the ``filters`` that its vector passes and its ``sketch``."""
    filters_by_dim: dict[int, CapFilters] = {}

    def process_batch(batch: pa.ListArray) -> list[pa.Array]:
        unit_vectors = normalize_vectors(batch)
        dims = np.diff(get_offsets(batch))
        matches = []
        for dim in np.unique(dims).tolist():
            if dim not in filters_by_dim:
                filters_by_dim[dim] = build_filters(dim)
            indices = np.flatnonzero(dims == dim)
            rows, keys = filters_by_dim[dim].passed(unit_vectors[indices, :dim])
            matches.append((indices[rows], keys))
        rows, keys = map(np.concatenate, zip(*matches))
        order = np.argsort(rows)
        offsets = rows[order].searchsorted(np.arange(len(batch) + 1))
        return [
            list_array_from_offsets(keys[order], offsets),
            sketches.of(unit_vectors),
        ]

    schema = "filters array<long>, sketch binary"
    return derive_columns(
        vectors, F.col("vector"), process_batch, schema, keep=["node"]
    )


def _postings(vectors: DataFrame, *extra_columns: Column) -> DataFrame:
    group = F.explode("groups").alias("group")
    weight = F.lit(1).alias("weight")
    return vectors.select(group, "node", weight, *extra_columns)


def _connect_similar_vectors(
    threshold: float, rows: pa.RecordBatch, bounds: np.ndarray, firsts: np.ndarray
) -> np.ndarray:
    """Connect the vectors in each tile whose cosine similarity is at least ``threshold``."""
    unit_vectors = normalize_vectors(rows["vector"])
    is_small = np.diff(bounds) < _MATRIX_ROWS
    for start, end in zip(bounds[:-1][~is_small], bounds[1:][~is_small]):
        adjacency = unit_vectors[start:end] @ unit_vectors[start:end].T >= threshold
        np.fill_diagonal(adjacency, True)
        roots = union_pairs(
            firsts[start:end] - start, np.arange(end - start), adjacency.argmax(1)
        )
        firsts[start:end] = start + union_pairs(
            roots, *np.nonzero(adjacency & (roots[:, None] < roots))
        )
    return connect_by_offset(
        bounds,
        firsts,
        lambda a, b: np.vecdot(unit_vectors[a], unit_vectors[b]) >= threshold,
        is_small,
    )


def _count_links(linked: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """Return ``node``, ``component_id`` and ``n_links`` for each vector linked to another."""
    cos_half_angle = math.sqrt((1 + threshold) / 2) + 1e-9

    @F.arrow_udf("boolean")
    def is_in_core(vector: pa.Array, centre: pa.Array) -> pa.Array:
        return pa.array(
            np.vecdot(normalize_vectors(vector), normalize_vectors(centre))
            > cos_half_angle
        )

    centres = vectors.select(
        F.col("node").alias("component"), F.col("vector").alias("centre")
    )
    members = store(
        linked.join(vectors, "node")
        .join(centres, "component")
        .withColumn("in_core", is_in_core("vector", "centre"))
        .drop("centre")
    ).rows
    components = members.groupBy("component").agg(
        F.min("first_id").alias("component_id"),
        F.sum(F.expr("IF(in_core, copies, 0)")).alias("core_copies"),
        F.bool_and("in_core").alias("is_all_core"),
    )
    to_compare = lookup(
        members, components.filter("NOT is_all_core"), "component", "left_semi"
    )
    # Cores of different components are never linked, so put all cores on one side to skip them.
    postings = _postings(to_compare, F.expr(f"IF(in_core, 0L, {NO_SIDE}) AS side"))
    tile_rows = (
        pair_blocks(postings, BLOCK_VECTORS)
        .join(members.select("node", "vector", "copies", "groups"), "node")
        .withColumn(
            "groups", F.filter("groups", lambda group_id: group_id < F.col("group"))
        )
    )
    counts = map_tiles(
        tile_rows, partial(_count_links_in_tiles, threshold), "node long, links long"
    )
    n_links = F.expr("IF(in_core, core_copies, copies) - 1 + coalesce(links, 0)")
    return (
        lookup(members, components, "component")
        .join(counts.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .select("node", "component_id", n_links.alias("n_links"))
    )


def _count_links_in_tiles(
    threshold: float, rows: pa.RecordBatch, bounds: np.ndarray
) -> pa.RecordBatch:
    """Count the links in each tile, skipping pairs that share one of their earlier ``groups``."""
    unit_vectors = normalize_vectors(rows["vector"])
    link_counts = np.zeros(len(rows), np.int64)
    copies = rows["copies"].to_numpy()
    side_ids = np.where(np.asarray(rows["diagonal"]), rows["node"], rows["block"])
    for tile in (slice(*span) for span in pairwise(bounds)):
        adjacency = (unit_vectors[tile] @ unit_vectors[tile].T >= threshold) & (
            side_ids[tile, None] != side_ids[tile]
        )
        if adjacency.any():
            link_counts[tile] = (
                adjacency & ~_pairwise_overlap(rows["groups"][tile])
            ) @ copies[tile]
    return pa.record_batch({"node": rows["node"], "links": link_counts})


def _pairwise_overlap(lists: pa.ListArray) -> np.ndarray:
    """Return a boolean matrix marking the pairs of lists that share a value."""
    rows = np.arange(len(lists)).repeat(np.diff(get_offsets(lists)))
    values, columns = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    overlaps = np.zeros((len(lists), len(lists)), bool)
    for start in range(0, len(values), _GROUP_BATCH_SIZE):
        in_batch = (columns >= start) & (columns < start + _GROUP_BATCH_SIZE)
        incidence = np.zeros(
            (len(lists), min(len(values), _GROUP_BATCH_SIZE)), np.float32
        )
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        overlaps |= incidence @ incidence.T > 0
    return overlaps
