import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tableferry.llm import minhash, queries
from tableferry.llm.linking import Subgroups
from tableferry.llm.minhash import drop_near_duplicates, find_near_duplicates
from tableferry.llm.shingles import compute_shingle_sets
from tableferry.llm.signatures import MinHashScheme
from tests.llm.support import (
    conflicting_columns_preserved,
    find_connected_components,
    make_documents_df,
    add_conflicting_columns,
    words,
)
from tests.support import to_multiset, connect_duckdb


def make_shingles(text, width):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(tokens) - width + 1, bool(tokens)))
    return {tuple(tokens[start : start + width]) for start in starts}


def brute_force_dedup(rows, width):
    shingles = {doc_id: make_shingles(text, width) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    ]
    return [
        (n, len(shingles[n]), root, n == root)
        for n, root in find_connected_components(shingles, edges).items()
    ]


def generate_near_duplicates(seed):
    """Generate text clusters and edit chains with many pairs near the similarity threshold."""
    rng, texts = random.Random(seed), []
    cluster_specs = [(40, 90, False), (60, 40, True), (12, 30, False), (200, 9, True)]
    for length, cluster_size, is_chain in cluster_specs:
        base_tokens = words(rng, length)
        for _ in range(cluster_size):
            tokens = list(base_tokens)
            for _ in range(rng.randrange(4)):
                tokens[rng.randrange(length)] = words(rng, 1, 3)[0]
            base_tokens = tokens if is_chain else base_tokens
            texts.append(" ".join(tokens))
    texts += [" ".join(words(rng, rng.randrange(30), 6)) for _ in range(60)]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@settings(deadline=None)
@given(
    st.lists(st.text("aAbÉé \n\x0b\x1c\xa0", max_size=20), min_size=1),
    st.integers(1, 5),
)
def test_shingle_set_sizes_and_overlaps_match_reference(texts, width):
    actual = [
        set(shingles) for shingles in compute_shingle_sets(pa.array(texts), width)
    ]
    expected = [make_shingles(text, width) for text in texts]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_minhash_values_collide_independently_at_jaccard_rate():
    scheme = MinHashScheme(1, 0.8, 128, 1e-6)
    num_pairs = 3000
    texts = [
        " ".join(f"{pair}.{word}" for word in range(shift, shift + 18))
        for pair in range(num_pairs)
        for shift in (0, 2)
    ]
    postings = np.reshape(
        scheme.sign(pa.array(texts))[2].flatten(), (num_pairs, 2, 128)
    )
    collisions = (postings[:, 0] == postings[:, 1]).sum(1)
    assert collisions.mean() == pytest.approx(128 * 0.8, rel=0.005)
    assert collisions.var() == pytest.approx(128 * 0.8 * 0.2, rel=0.1)
    assert 64 < scheme.matches <= collisions.min()


@pytest.mark.parametrize("list_by_list", [False, True])
def test_groups_exceeding_block_size_match_brute_force(
    spark, monkeypatch, list_by_list
):
    monkeypatch.setattr(minhash, "TEXT_BLOCK", 8)
    if list_by_list:
        monkeypatch.setattr(minhash, "Subgroups", lambda lists, _: Subgroups(lists, 1))
    else:
        monkeypatch.setattr(minhash, "LIST_BLOCK", 8)
    rows = generate_near_duplicates(1)
    assert to_multiset(
        find_near_duplicates(make_documents_df(spark, rows), width=2)
    ) == to_multiset(brute_force_dedup(rows, 2))


def test_edge_case_rows(spark):
    long_text = " ".join(f"w{n}" for n in range(100_000))
    cases = [
        ((1, None), (0, 1, True)),
        ((2, ""), (0, 2, True)),
        ((3, " \n"), (0, 3, True)),
        ((5, "One"), (1, 4, False)),
        ((4, " one\t"), (1, 4, True)),
        ((None, "ONE"), (1, 4, False)),
        ((None, "no id"), (1, None, True)),
        ((6, "a b c d e"), (4, 6, True)),
        ((6, "a b c d e"), (4, 6, True)),
        ((7, "a b c d e f"), (5, 6, False)),
        ((8, "a b c d"), (3, 8, True)),
        ((10, long_text), (99_999, 9, False)),
        ((9, f"{long_text} more"), (100_000, 9, True)),
        ((11, f"{long_text} {long_text.replace('w', 'v')}"), (199_999, 11, True)),
    ]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, [row for row, _ in cases]), "size", "kept"
    )
    assert to_multiset(find_near_duplicates(docs_df, width=2)) == to_multiset(
        (row[0], *expected) for row, expected in cases
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = " ".join(f"w{n}" for n in range(60))
    rows = [
        (2, text),
        (2, text),
        (2, f"{text} tied"),
        (3, f"{text} later"),
        (None, text),
    ]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, [*rows, (4, None), (5, None), (6, "other")]), "stays"
    )
    result_df = drop_near_duplicates(docs_df)
    deduped_rows = result_df.collect()
    assert (result_df.columns, sorted(row.doc_id for row in deduped_rows)) == (
        docs_df.columns,
        [2, 4, 5, 6],
    )
    assert conflicting_columns_preserved(deduped_rows)


def test_empty_table(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_root):
    sf_dir = f"{data_root}/sf0.001"
    rows = connect_duckdb(sf_dir).sql("SELECT doc_id, text FROM documents").fetchall()
    assert to_multiset(queries.near_duplicate_documents(spark, sf_dir)) == to_multiset(
        brute_force_dedup(rows, 2)
    )
