import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tableferry.llm.line_dedup import drop_duplicate_lines
from tableferry.llm.line_variants import (
    to_code_points,
    variant_keys,
    is_within_edit_distance,
)
from tests.llm.support import (
    conflicting_columns_preserved,
    make_documents_df,
    add_conflicting_columns,
)
from tests.support import to_multiset


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def brute_force_dedup(rows, max_edits, min_chars):
    def is_duplicate(line, seen_line):
        is_candidate = (
            min(len(line), len(seen_line)) >= min_chars
            and abs(len(line) - len(seen_line)) <= max_edits
        )
        return line == seen_line or (
            is_candidate and edit_distance(line, seen_line) <= max_edits
        )

    seen = set()
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), []
        for line_index, line in enumerate(map(str.strip, lines)):
            if line and any(is_duplicate(line, seen_line) for seen_line in seen):
                removed.append(line_index)
            seen.add(line)
        yield doc_id, "\n".join(
            raw_line for i, raw_line in enumerate(lines) if i not in removed
        ), removed


def apply_random_edits(rng, line):
    for _ in range(rng.randrange(4)):
        pos = rng.choice([0, len(line), *(rng.randint(0, len(line)) for _ in range(2))])
        line = line[:pos] + rng.choice(["", "a", "😀"]) + line[pos + rng.randrange(2) :]
    return line


@settings(deadline=None, max_examples=300)
@given(st.text("ab\0", max_size=6), st.text("ab\0", max_size=6), st.integers(1, 3))
def test_lines_share_variant_key_iff_within_edit_distance(left, right, max_edits):
    left_keys, right_keys = (
        set(variant_keys(to_code_points(line), max_edits, 9, 9))
        for line in (left, right)
    )
    expected = edit_distance(left, right) <= max_edits
    assert (
        bool(left_keys & right_keys),
        is_within_edit_distance(left, right, max_edits),
    ) == (expected, expected)


@pytest.mark.parametrize("edits", [0, 1, 2])
def test_drop_duplicate_lines_matches_brute_force(spark, edits):
    rng = random.Random(edits)
    base_lines = [
        "".join(rng.choices("abcé", k=size))
        for size in (2, 6, 8, 16, 24, 32, 47, 64, 97)
    ]
    rows = [
        (
            doc_id,
            "\n".join(
                apply_random_edits(rng, rng.choice(base_lines)) for _ in range(4)
            ),
        )
        for doc_id in rng.sample(range(1000), 40)
    ]
    result_df = drop_duplicate_lines(
        make_documents_df(spark, rows), max_edits=edits, min_chars=6
    )
    assert to_multiset(result_df) == to_multiset(brute_force_dedup(rows, edits, 6))


def test_edge_case_rows(spark):
    long_line = "0123456789" * 30_000
    notice = "All rights reserved in 2023"
    repeated_lines = "\n".join(["again"] * 20_000)
    cases = [
        ((1, None), None, []),
        ((2, ""), "", []),
        ((3, f"{notice}\n\n \n\t{notice}\r"), f"{notice}\n\n ", [3]),
        ((None, "last\nPage 1\nAll rights reserved in 2024"), "Page 1", [0, 2]),
        ((4, "last\nPage 2"), "last\nPage 2", []),
        ((5, "twice\ntwice"), "twice", [1]),
        ((5, "twice\ntwice"), "twice", [1]),
        ((5, "same id"), "same id", []),
        (
            (
                6,
                f"{long_line}a{long_line}\n{long_line}{long_line}\n{long_line}bc{long_line}",
            ),
            f"{long_line}a{long_line}\n{long_line}bc{long_line}",
            [1],
        ),
        ((7, repeated_lines), "again", list(range(1, 20_000))),
    ]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, [case[0] for case in cases]), "removed_lines", "line"
    )
    result = drop_duplicate_lines(docs_df).collect()
    actual = to_multiset((row.doc_id, row.text, row.removed_lines) for row in result)
    assert actual == to_multiset(
        (row[0], text, removed) for row, text, removed in cases
    )
    assert conflicting_columns_preserved(result)


def test_empty_table(spark):
    assert drop_duplicate_lines(make_documents_df(spark, [])).collect() == []
