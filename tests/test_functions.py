"""Tests for shared functions, against Python reference implementations or hand-computed results."""

import random
from collections import defaultdict
from itertools import accumulate, chain

import pytest
from pyspark.sql import functions as F

from tableferry.functions import mounts as mount_functions
from tableferry.functions import sqltext
from tableferry.functions.packing import assign_bins
from tableferry.functions.rows import row_hash
from tableferry.functions.running import assign_range_blocks, with_running_total
from tableferry.functions.similarity import _compute_signatures, jaccard_similarity_join
from tableferry.functions.type_text import parse_leaf_types
from tableferry.names import literal
from tableferry.runtime import create_local_dataframe, settings
from tableferry.sources.create_statements import parse_statement_clauses
from tableferry.sources.exports import read_tables
from tests.support import to_multiset, make_export_df

SETS_SCHEMA = "name int, tokens array<int>"


def evaluate(spark, expression, text):
    return (
        create_local_dataframe(spark, [{"text": text}], "text string")
        .select(expression)
        .first()[0]
    )


def test_literals_round_trip_through_sql(spark):
    text = 'it\'s \\ a "test"\n${spark.app.name} {x} :y ? \\u0041 é'
    assert spark.sql(f"SELECT {literal(text)}").first()[0] == text


def test_mount_resolution_is_unchanged_above_the_inline_limit(
    spark, export_folder, monkeypatch
):
    objects_df, mounts_df = read_tables(
        spark, export_folder, "source_objects", "mounts"
    )
    paths_df = objects_df.select("full_name", "storage_location")
    inlined_result = to_multiset(
        mount_functions.resolve_mounts(paths_df, "storage_location", mounts_df)
    )
    monkeypatch.setattr(mount_functions, "INLINE_MOUNTS", 2)

    assert (
        to_multiset(
            mount_functions.resolve_mounts(paths_df, "storage_location", mounts_df)
        )
        == inlined_result
    )


def test_replace_catalog_changes_only_leading_qualifiers(spark):
    text = (
        "OLD.a.b `old`.c x.old.d old_id.e 'old.f' -- old.g\n/* old.h */ old .i \"old.j"
    )
    expected = (
        "new.a.b `new`.c x.old.d old_id.e 'old.f' -- old.g\n/* old.h */ old .i \"old.j"
    )

    assert (
        evaluate(spark, sqltext.replace_catalog(F.col("text"), "old", "new"), text)
        == expected
    )
    assert (
        evaluate(spark, sqltext.count_catalog_references(F.col("text"), "old"), text)
        == 2
    )


def test_multi_megabyte_sql_is_fully_parsed(spark):
    text = "x - 'a\\'b' /* * */ " * 100_000 + "'" + "\\'" * 200_000 + "' FROM old.a.b"
    column = F.col("text")

    assert evaluate(
        spark, sqltext.replace_catalog(column, "old", "new"), text
    ).endswith("new.a.b")
    assert evaluate(
        spark, sqltext.extract_table_references(sqltext.normalize_sql(column)), text
    ) == ["old.a.b"]


def test_clauses_after_a_very_long_column_list_are_parsed(spark):
    columns = ", ".join(
        f"c{n} DECIMAL(9,2) COMMENT 'LOCATION \\')'" for n in range(20_000)
    )
    statement = {
        "statement_id": 1,
        "createtab_stmt": f"CREATE TABLE a.b ({columns}) LOCATION 'x'",
    }
    clauses = parse_statement_clauses(
        make_export_df(spark, "create_statements", statement)
    ).first()

    assert (clauses.column_list, clauses.storage_location, clauses.table_comment) == (
        columns,
        "x",
        None,
    )


@pytest.mark.parametrize(
    ("text", "leaves"),
    [
        ("decimal(9,2)", {"": "decimal(9,2)"}),
        (
            "struct<a:decimal(9,2),b:array<int>>",
            {".a": "decimal(9,2)", ".b.element": "int"},
        ),
        ("map<string,struct<a:int,a:date>>", {".key": "string", ".value.a": "int"}),
        ("array<a>,b<c>", {"": "array<a>,b<c>"}),
        ("array<" * 2000 + "int" + ">" * 2000, {".element" * 2000: "int"}),
        ("struct<a:map<x>,f(1):array<y>z>", {".a": "map<x>", ".f(1)": "array<y>z"}),
        ("array<struct<a:int,b>>", {".element": "struct<a:int,b>"}),
    ],
    ids=[
        "plain",
        "nested",
        "repeated",
        "ill-formed",
        "deep",
        "odd members",
        "unnamed member",
    ],
)
def test_parse_leaf_types(spark, text, leaves):
    assert evaluate(spark, parse_leaf_types(F.col("text")), text) == leaves


@pytest.mark.parametrize(
    ("first", "second", "equal"),
    [
        (
            "struct('a', cast(NULL AS string))",
            "struct(cast(NULL AS string), 'a')",
            False,
        ),
        ("struct('ab', '')", "struct('a', 'b')", False),
        ("struct(array(1), array(2))", "struct(array(1, 2), array())", False),
        ("array(array(1), array())", "array(array(), array(1))", False),
        ("array(1, NULL)", "array(NULL, 1)", False),
        ("array(1L, NULL, 2L)", "array(1L, 2L, NULL)", False),
        ("array('', NULL)", "array(NULL, '')", False),
        ("array(cast(NULL AS int))", "array()", False),
        ("cast(array() AS array<int>)", "NULL", False),
        ("map('a', NULL, 'b', 'c')", "map('a', 'b', 'c', NULL)", False),
        ("map('a', 1, 'b', NULL)", "map('b', NULL, 'a', 1)", True),
        ("array('a' COLLATE UTF8_LCASE)", "array('A' COLLATE UTF8_LCASE)", False),
        ("struct(cast(NULL AS int))", "NULL", False),
        ("map('a', 1, 'b', 2)", "map('a', 2, 'b', 1)", False),
        ("'a' COLLATE UTF8_LCASE", "'A' COLLATE UTF8_LCASE", False),
        ("parse_json('[1]')", "parse_json('[2]')", False),
        ("array(map('a', 1, 'b', NULL))", "array(map('b', NULL, 'a', 1))", True),
        ("array(0.0d, double('NaN'))", "array(-0.0d, -double('NaN'))", True),
    ],
)
def test_row_hash_is_consistent_with_exact_equality(spark, first, second, equal):
    df = spark.sql(f"SELECT {first} AS `a.b` UNION ALL SELECT {second}")
    first_hash, second_hash = df.select(row_hash(df.schema)).collect()
    assert (first_hash == second_hash) is equal


def test_running_totals_carry_across_block_boundaries(spark):
    df = spark.range(3000).selectExpr(
        "if(id < 2500, 0, id % 7) AS owner", "id", "id % 5 AS size"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partitioned_df = assign_range_blocks(df, ["owner", "id"])
    totals_df = with_running_total(
        partitioned_df, "total", F.col("size"), group=["owner"], order=["id"]
    )
    rows = sorted(totals_df.select("owner", "id", "size", "total", "block").collect())

    assert len({row.block for row in rows if row.owner == 0}) > 3
    for owner in range(7):
        owner_rows = [row for row in rows if row.owner == owner]
        assert [row.total for row in owner_rows] == list(
            accumulate(row.size for row in owner_rows)
        )


@pytest.mark.parametrize("threshold", [0.6, 0.75, 1.0])
def test_jaccard_similarity_join_matches_brute_force(spark, threshold):
    rng = random.Random(5)
    templates = [
        rng.sample(range(900), size) for size in [*range(2, 40), 64, 70, 128, 140, 600]
    ]

    def generate_variants():
        sets = []
        for template in templates * 3:
            sampled_tokens = rng.sample(
                template, max(2, len(template) - rng.randint(0, len(template) // 4))
            )
            sets.append(
                set(sampled_tokens + rng.sample(range(20), rng.choice([0, 0, 1, 3])))
            )
        return sets

    left = generate_variants()
    right = generate_variants()
    expected = [
        (i, j, len(a & b), len(a & b) / len(a | b))
        for i, a in enumerate(left)
        for j, b in enumerate(right)
        if len(a & b) / len(a | b) >= threshold
    ]
    input_dfs = (
        create_local_dataframe(
            spark,
            ({"name": n, "tokens": list(s)} for n, s in enumerate(sets)),
            SETS_SCHEMA,
        )
        for sets in (left, right)
    )
    assert expected
    assert to_multiset(jaccard_similarity_join(*input_dfs, threshold)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("capacity", [5, 1000, 2**62])
def test_bin_packing_is_complete_within_capacity_and_near_optimal(spark, capacity):
    rng = random.Random(capacity)
    sizes = [
        0,
        1000,
        1001,
        10**9,
        *(int(2 ** rng.uniform(-2, 10)) for _ in range(3000)),
    ]
    items_df = create_local_dataframe(
        spark,
        ({"id": index, "size": size} for index, size in enumerate(sizes)),
        "id int, size long",
    )
    bins = defaultdict(list)
    for item in assign_bins(items_df, "size", capacity, order=["id"]).collect():
        bins[item.bin].append(item.size)

    assert sorted(chain(*bins.values())) == sorted(sizes)
    assert sorted(bins) == list(range(1, len(bins) + 1))
    assert all(
        sum(item_sizes) <= capacity or len(item_sizes) == 1
        for item_sizes in bins.values()
    )
    assert len(bins) <= 1.05 * sum(min(size, capacity) for size in sizes) / capacity + 1


def test_sets_sharing_only_frequent_tokens_are_not_candidate_pairs(spark):
    rare_tokens_first_df = spark.range(2000).selectExpr(
        "id AS set_id",
        "id < 1000 AS is_left",
        "array(-id - 1, id + 9, 1, 2, 3, 4, 5, 6) AS tokens",
    )
    side_counts_df = (
        _compute_signatures(rare_tokens_first_df, 0.75)
        .groupBy("signature")
        .agg(F.count_distinct("is_left"))
    )
    assert {row[1] for row in side_counts_df.collect()} == {1}
