import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tableferry.llm import queries
from tableferry.llm.bin_plan import best_fit_decreasing, plan_bins, reduce_by_dominance
from tableferry.llm.bpe import get_tokenizer_path
from tableferry.llm.packing import assemble_sequences, pack_documents, assign_sequences
from tests.llm.support import (
    conflicting_columns_preserved,
    make_documents_df,
    make_df,
    add_conflicting_columns,
)
from tests.support import to_multiset, connect_duckdb

PIECES_SCHEMA = "doc_id long, piece int, length long"


def find_min_bin_count(items, capacity, loads=()):
    """Return the minimum number of bins, found by exhaustive search."""
    if not items:
        return len(loads)
    item, *remaining = items
    next_states = {
        tuple(sorted([*loads[:i], bin_load + item, *loads[i + 1 :]]))
        for i, bin_load in enumerate([*loads, 0])
        if bin_load + item <= capacity
    }
    return min(find_min_bin_count(remaining, capacity, state) for state in next_states)


def load(pattern):
    return sum(size * count for size, count in pattern.content.items())


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path()))
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(token_ids), capacity)):
            piece_tokens = token_ids[start : start + capacity]
            yield doc_id, piece, start, len(piece_tokens), np.array(
                piece_tokens, "<u4"
            ).tobytes()


def validate_and_count_sequences(rows, capacity):
    """Assert that sequences are contiguous from offset 0 and within capacity; return the count."""
    lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert max(lengths.values()) <= capacity
    assert sorted(lengths) == list(range(len(lengths)))
    return len(lengths)


@settings(deadline=None, max_examples=400)
@given(st.lists(st.integers(3, 20) | st.integers(1, 30), max_size=8))
def test_dominance_reduction_preserves_optimal_bin_count(items):
    fixed_patterns, remaining = reduce_by_dominance(Counter(items), 30)
    remaining_bins = find_min_bin_count(list(Counter(remaining).elements()), 30)
    assert sum(
        pattern.bins for pattern in fixed_patterns
    ) + remaining_bins == find_min_bin_count(items, 30)


def test_dominance_reduction_packs_singles_pairs_and_triples():
    fixed_patterns, remaining = reduce_by_dominance(
        {99: 2, 70: 5, 30: 5, 51: 3, 26: 3, 22: 3}, 100
    )
    assert fixed_patterns == [
        (2, {99: 1}),
        (5, {70: 1, 30: 1}),
        (3, {51: 1, 26: 1, 22: 1}),
    ]
    assert remaining == {}


@given(st.lists(st.integers(1, 40), max_size=80))
def test_histogram_best_fit_matches_per_item_best_fit(items):
    loads = []
    for item in sorted(items, reverse=True):
        best_load = max(
            (bin_load for bin_load in loads if bin_load + item <= 40), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + item)
    patterns = best_fit_decreasing(Counter(items), 40)
    assert sorted(load(p) for p in patterns for _ in range(p.bins)) == sorted(loads)


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 10**11)))
def test_plan_packs_all_items_with_bounded_pattern_count(histogram):
    patterns = plan_bins(histogram, 64)
    packed_counts = Counter()
    for pattern in patterns:
        assert load(pattern) <= 64
        packed_counts.update(
            {size: count * pattern.bins for size, count in pattern.content.items()}
        )
    assert packed_counts == histogram
    assert len(patterns) <= 5 * len(histogram)


def test_edge_case_rows_are_packed_without_token_loss(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, "a " * 15),
    ]
    rows += [(5, "a " * 16), (6, "very long " * 3000)]
    docs_df = add_conflicting_columns(make_documents_df(spark, rows), "length", "ids")
    packed_df = pack_documents(docs_df, get_tokenizer_path(), capacity=16)
    pieces = packed_df.collect()
    assert to_multiset(row[:5] for row in pieces) == to_multiset(
        expected_pieces(rows, 16)
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert validate_and_count_sequences(pieces, 16) == len(sequences)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in pieces
    )


def test_sequence_assignment_is_independent_of_partitioning(spark):
    pieces_df = make_df(
        spark, [(n, 0, 3 if n % 3 else n % 10 + 1) for n in range(600)], PIECES_SCHEMA
    )
    baseline = assign_sequences(add_conflicting_columns(pieces_df), 10).collect()
    assert to_multiset(baseline) == to_multiset(
        assign_sequences(add_conflicting_columns(pieces_df.repartition(5)), 10)
    )
    assert validate_and_count_sequences(baseline, 10)
    assert conflicting_columns_preserved(baseline)


def test_empty_table_and_invalid_lengths(spark):
    assert (
        pack_documents(make_documents_df(spark, []), get_tokenizer_path()).collect()
        == []
    )
    with pytest.raises(ValueError, match="3 pieces"):
        assign_sequences(
            make_df(spark, [(1, 0, n) for n in (None, 0, 10, 11)], PIECES_SCHEMA), 10
        )


def test_query_matches_reference_with_high_packing_efficiency(spark, data_root):
    sf_dir = f"{data_root}/sf0.01"
    rows = connect_duckdb(sf_dir).sql("SELECT doc_id, text FROM documents").fetchall()
    pieces = queries.packed_pieces(spark, sf_dir).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected_pieces(rows, 4096)
    ]
    assert to_multiset(row[:5] for row in pieces) == to_multiset(expected)
    assert (
        validate_and_count_sequences(pieces, 4096)
        <= 1.01 * sum(row.length for row in pieces) / 4096 + 1
    )
