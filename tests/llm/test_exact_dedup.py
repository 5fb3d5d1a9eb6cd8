from pyspark.sql import functions as F

from tableferry.expected import load_expected_sql
from tableferry.llm import exact_dedup, queries
from tableferry.llm.exact_dedup import drop_exact_duplicates, mark_duplicates
from tests.llm.support import (
    conflicting_columns_preserved,
    make_documents_df,
    add_conflicting_columns,
)
from tests.support import to_multiset, connect_duckdb

LONG_TEXT = "word " * 200_000
CASES = [
    ((3, "a  b"), (1, 3, False)),
    ((1, "a\t\r\n\x0b\x0cb"), (1, 3, True)),
    ((None, "a b"), (1, 3, False)),
    ((4, "a b "), (4, 1, True)),
    ((5, "a\xa0b"), (5, 1, True)),
    ((6, None), (6, 2, True)),
    ((7, ""), (6, 2, False)),
    ((8, "twice"), (8, 2, True)),
    ((8, "twice"), (8, 2, False)),
    ((8, "same id"), (8, 1, True)),
    ((None, "no id"), (None, 1, True)),
    ((9, LONG_TEXT + "x"), (9, 2, True)),
    ((10, LONG_TEXT + "y"), (10, 1, True)),
    ((11, LONG_TEXT + "\nx"), (9, 2, False)),
]


def collect_duplicate_flags(spark):
    marked_df = mark_duplicates(make_documents_df(spark, [row for row, _ in CASES]))
    return to_multiset(marked_df.drop("text"))


def test_edge_case_rows(spark):
    assert collect_duplicate_flags(spark) == to_multiset(
        (row[0], *expected) for row, expected in CASES
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "content_hash", lambda content: F.length(content) % 2
    )
    assert collect_duplicate_flags(spark) == to_multiset(
        (row[0], *expected) for row, expected in CASES
    )


def test_drop_exact_duplicates_preserves_columns(spark):
    docs_df = add_conflicting_columns(
        make_documents_df(spark, [(2, "a\nb"), (3, "a b"), (4, None)]), "kept"
    )
    result_df = drop_exact_duplicates(docs_df)
    rows = result_df.collect()
    assert result_df.columns == docs_df.columns
    assert {(row.doc_id, row.text, row.kept) for row in rows} == {
        (2, "a\nb", "mine"),
        (4, None, "mine"),
    }
    assert conflicting_columns_preserved(rows)


def test_empty_table(spark):
    assert mark_duplicates(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, data_root):
    sf_dir = f"{data_root}/sf0.01"
    expected = (
        connect_duckdb(sf_dir).sql(load_expected_sql(queries.exact_copies)).fetchall()
    )
    assert to_multiset(queries.exact_copies(spark, sf_dir)) == to_multiset(expected)
