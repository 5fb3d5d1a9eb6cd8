import math

import numpy as np
import pyarrow as pa
import pytest

from tableferry.llm import embedding_dedup, queries
from tableferry.llm.cap_filters import CapFilters, ProductCode
from tableferry.llm.embedding_dedup import find_near_duplicate_vectors
from tableferry.llm.sign_sketches import SignSketches
from tests.llm.support import (
    find_connected_components,
    make_df,
    add_conflicting_columns,
)
from tests.support import to_multiset, connect_duckdb

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(matrix):
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def brute_force_dedup(rows):
    ids = [row[0] for row in rows]
    unit_vectors = l2_normalize(np.array([row[1] for row in rows], float))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(len(rows), dtype=bool)
    components = find_connected_components(
        ids, [(ids[a], ids[b]) for a, b in zip(*np.nonzero(adjacency))]
    )
    return [
        (n, int(neighbors.sum()), components[n], components[n] == n)
        for n, neighbors in zip(ids, adjacency)
    ]


def test_decode_returns_exactly_the_matching_filters():
    rng = np.random.default_rng(1)
    code = ProductCode(33, 40, rng)
    unit_vectors = l2_normalize(rng.normal(size=(300, 33)))
    directions = [
        np.append(left, right)
        for left in code.halves[0].T
        for right in code.halves[1].T
    ]
    matches = unit_vectors @ code.rotation @ np.transpose(directions) >= code.height
    assert sorted(zip(*code.decode(unit_vectors))) == sorted(zip(*np.nonzero(matches)))
    assert 4 < matches.sum(1).mean() < 16


def test_pairs_at_threshold_share_a_filter():
    planes = np.linalg.qr(np.random.default_rng(2).normal(size=(3000, 96, 2)))[0]
    filters = CapFilters(96, 1024, 0.95, 1e-4, seed=0)
    matches = [
        set(zip(*filters.passed(planes @ coords)))
        for coords in ([1, 0], [0.95, math.sqrt(0.0975)])
    ]
    assert len({row for row, _ in matches[0] & matches[1]}) >= 2997


@pytest.mark.parametrize("bits", [128, 320])
def test_sketches_keep_pairs_at_threshold_and_reject_dissimilar_pairs(bits):
    planes = np.linalg.qr(np.random.default_rng(4).normal(size=(5000, 48, 2)))[0]
    sketches = SignSketches(bits, 0.95, 1e-6, seed=0)

    def count_candidate_pairs(cosine):
        unit_vectors = np.hstack(
            [planes @ [1, 0], planes @ [cosine, math.sqrt(1 - cosine**2)]]
        )
        columns = {
            "node": np.arange(10_000),
            "sketch": sketches.of(unit_vectors.reshape(10_000, 48)),
        }
        return (
            len(sketches.screen(pa.record_batch(columns), np.arange(0, 10_001, 2))) // 2
        )

    assert count_candidate_pairs(0.95) == 5000
    assert count_candidate_pairs(0.3) < 10
    assert sketches.of(planes[..., 0]) == sketches.of(
        np.pad(planes[..., 0], [(0, 0), (0, 9)])
    )


@pytest.mark.parametrize("block_sketches", [32, embedding_dedup.BLOCK_SKETCHES])
def test_clusters_exceeding_block_size_match_brute_force(
    spark, monkeypatch, block_sketches
):
    monkeypatch.setattr(embedding_dedup, "BLOCK_SKETCHES", block_sketches)
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", 30)
    rng = np.random.default_rng(3)
    clusters = [
        rng.normal(size=24) + stddev * rng.normal(size=(count, 24))
        for count, stddev in [
            (100, 0.02),
            (100, 0.13),
            (100, 0.27),
            (5, 0),
            (3, 0.2),
            (60, 9),
        ]
    ]
    random_walk = rng.normal(size=24) + np.cumsum(
        0.25 * rng.normal(size=(40, 24)), axis=0
    )
    vectors = np.concatenate([*clusters, clusters[1][:20], random_walk]).tolist()
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors))
    assert to_multiset(
        find_near_duplicate_vectors(make_df(spark, rows, VECTORS_SCHEMA))
    ) == to_multiset(brute_force_dedup(rows))


def test_candidates_limit_dense_cluster_fanout_and_exclude_most_unrelated_vectors(
    spark, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "BLOCK_SKETCHES", 64)
    rng = np.random.default_rng(5)
    dense_cluster = rng.normal(size=64) + 0.03 * rng.normal(size=(1000, 64))
    rows = list(
        enumerate(np.vstack([dense_cluster, rng.normal(size=(2000, 64))]).tolist())
    )
    vectors_df = make_df(spark, rows, "node long, vector array<double>")
    candidates = embedding_dedup._find_candidates(
        vectors_df, len(rows), 0.95, 1e-4, seed=0
    ).collect()
    group_counts = {row.node: len(row.groups) for row in candidates}
    assert sum(group_counts.pop(node) for node in range(len(dense_cluster))) < 10 * len(
        dense_cluster
    )
    assert len(group_counts) < 20


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    cases = [
        ((100 + n, vector), (0, 100 + n, True))
        for n, vector in enumerate(invalid_vectors)
    ] + [
        ((2, [1e300, 0.0]), (4, 1, False)),
        ((1, [1e-300, -0.0]), (4, 1, True)),
        ((None, [1.0, 0.1]), (4, 1, False)),
        ((3, [1.0, 0.0]), (4, 1, False)),
        ((3, [1.0, -0.0]), (4, 1, False)),
        ((4, [1.0, 0.0, 0.0]), (0, 4, True)),
        ((None, [-1.0, 0.0]), (0, None, True)),
        ((5, [1.0] * 300), (1, 5, True)),
        ((6, [2.0] * 300), (1, 5, False)),
    ]
    vectors_df = add_conflicting_columns(
        make_df(spark, [row for row, _ in cases], VECTORS_SCHEMA), "vector", "kept"
    )
    assert to_multiset(find_near_duplicate_vectors(vectors_df)) == to_multiset(
        (row[0], *expected) for row, expected in cases
    )


def test_empty_table(spark):
    assert (
        find_near_duplicate_vectors(make_df(spark, [], VECTORS_SCHEMA)).collect() == []
    )


def test_query_matches_brute_force(spark, data_root):
    sf_dir = f"{data_root}/sf0.1"
    rows = (
        connect_duckdb(sf_dir)
        .sql("SELECT vec_id, embedding FROM embeddings")
        .fetchall()
    )
    assert to_multiset(queries.near_duplicate_vectors(spark, sf_dir)) == to_multiset(
        brute_force_dedup(rows)
    )
