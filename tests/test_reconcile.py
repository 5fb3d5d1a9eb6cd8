"""Tests for reconciliation results that are not fully specified, against exact DuckDB results."""

import json
import math

import pytest

from tableferry import (
    compare_aggregate_functions,
    compare_scalar_functions,
    verify_tables,
)
from tableferry.reconcile import content, profiles, queries
from tableferry.sources.exports import read_tables
from tests.support import to_multiset, connect_duckdb

BOTH_SIDES_SQL = """(
    SELECT 'source' AS side, * FROM shipments UNION ALL SELECT 'target', * FROM shipments_copy)"""
ROW_COUNTS_SQL = f"""(
    SELECT * EXCLUDE (side) REPLACE (list_sort(map_entries(attrs)) AS attrs),
           count(*) FILTER (side = 'source') AS here, count(*) FILTER (side = 'target') AS there
    FROM {BOTH_SIDES_SQL} GROUP BY ALL)"""


def query_duckdb(folder, sql):
    return connect_duckdb(folder).sql(sql).fetchall()


def read_source_and_target(spark, folder):
    return read_tables(spark, folder, "shipments", "shipments_copy")


def build_comparison_sql(key):
    aggregates = "sum(here), sum(there), bool_and(here = there)"
    return f"SELECT {key}, {aggregates} FROM {ROW_COUNTS_SQL} GROUP BY {key}"


def test_fingerprints_match_if_and_only_if_rows_match(spark, export_folder):
    rows = queries.content_fingerprint(spark, export_folder).collect()

    assert {row.content_match for row in rows} == {True, False}
    assert to_multiset(
        (r.ship_day, r.source_rows, r.target_rows, r.content_match) for r in rows
    ) == to_multiset(query_duckdb(export_folder, build_comparison_sql("ship_day")))
    for row in rows:
        assert (row.source_digest == row.target_digest) == row.content_match
        assert (row.target_digest is None) == (row.target_rows == 0)


def test_fingerprints_ignore_row_and_column_order(spark, awkward_folder):
    source_df, _ = read_source_and_target(spark, awkward_folder)
    shuffled_df = source_df.repartition(5).select(*reversed(source_df.columns))
    assert content.fingerprints(source_df, shuffled_df).first().content_match


def test_row_diff_lists_extra_rows_on_each_side(spark, export_folder):
    diff_df = queries.row_diff(spark, export_folder)
    select_list = ", ".join(diff_df.columns[2:-1])
    expected_sql = f"""SELECT if(here > there, 'source', 'target'), abs(here - there), {select_list}
                   FROM {ROW_COUNTS_SQL} WHERE here <> there"""
    rows = diff_df.collect()

    assert to_multiset(row[:-1] for row in rows) == to_multiset(
        query_duckdb(export_folder, expected_sql)
    )
    assert all(
        json.loads(row.row_text)["shipment_id"] == row.shipment_id for row in rows
    )


def test_row_diff_is_unchanged_when_filter_is_saturated(spark, awkward_folder):
    source_df, target_df = read_source_and_target(spark, awkward_folder)
    saturated_diff_df = content.differing_rows(source_df, target_df, filter_words=1)

    assert to_multiset(saturated_diff_df) == to_multiset(
        content.differing_rows(source_df, target_df)
    )
    assert content.differing_rows(source_df, source_df).isEmpty()


def test_row_diff_preserves_nested_maps(spark):
    source_df = spark.sql("""SELECT explode(array(
               named_struct('maps', array(map('b', map(1, 2), 'a', map(1, NULL)), NULL)),
               named_struct('maps', NULL),
               NULL)) AS deep""")
    assert to_multiset(
        content.differing_rows(source_df, source_df.limit(0)).select("deep")
    ) == to_multiset(source_df)


def test_sample_is_exact_deterministic_and_about_ten_percent(spark, export_folder):
    population = to_multiset(
        query_duckdb(export_folder, build_comparison_sql("shipment_id"))
    )
    sample = to_multiset(queries.sample_verify(spark, export_folder))
    repartitioned_dfs = (
        df.repartition(3) for df in read_source_and_target(spark, export_folder)
    )

    assert sample <= population
    assert (
        abs(len(sample) - len(population) / 10) <= 1.5 * math.sqrt(len(population)) + 1
    )
    assert (
        to_multiset(content.sampled_keys(*repartitioned_dfs, ["shipment_id"], 0.1))
        == sample
    )


def test_distinct_counts_are_exact_at_low_cardinality(spark, export_folder):
    expected_sql = f"""
        SELECT if(grouping(ship_day) = 1, 'all', 'day'), ship_day,
               count(*) FILTER (side = 'source'), count(*) FILTER (side = 'target'),
               count(DISTINCT shipment_id) FILTER (side = 'source'),
               count(DISTINCT shipment_id) FILTER (side = 'target'), count(DISTINCT shipment_id)
        FROM {BOTH_SIDES_SQL} GROUP BY ROLLUP (ship_day)"""
    counts_df = queries.approx_distinct_compare(spark, export_folder)
    assert to_multiset(counts_df) == to_multiset(
        query_duckdb(export_folder, expected_sql)
    )


def test_high_cardinality_estimates_are_accurate_and_ignore_duplicates(spark):
    def estimate_distinct_keys(source_df):
        target_df = spark.range(300_000, 900_000).selectExpr("id", "id % 2 AS day")
        estimates_df = profiles.estimated_keys(source_df, target_df, ["id"], ["day"])
        return sorted(estimates_df.drop("day", "source_rows", "target_rows").collect())

    source_df = spark.range(600_000).selectExpr("id", "id % 2 AS day")
    baseline = estimate_distinct_keys(source_df)

    assert baseline[-1][1:] == pytest.approx((600_000, 600_000, 900_000), rel=0.03)
    assert (
        estimate_distinct_keys(source_df.union(source_df).repartition(13)) == baseline
    )


def test_approximate_quantiles_are_within_rank_tolerance(spark, export_folder):
    amounts_sql = f"""SELECT side, depot, list(amount ORDER BY amount) FROM {BOTH_SIDES_SQL}
                 WHERE amount IS NOT NULL GROUP BY ALL"""
    amounts = {
        (side, depot): values
        for side, depot, values in query_duckdb(export_folder, amounts_sql)
    }
    rows = queries.approx_quantile_compare(spark, export_folder).collect()

    assert len(rows) == len(amounts)
    for row in rows:
        values = amounts[row.side, row.depot]
        assert row.value_count == len(values)
        assert (row.min_amount, row.max_amount) == (values[0], values[-1])
        for probability, quantile in {
            0.5: row.p50,
            0.9: row.p90,
            0.99: row.p99,
        }.items():
            min_rank = max(math.floor((probability - 0.005) * len(values)), 1)
            assert (
                quantile
                in values[min_rank - 1 : math.ceil((probability + 0.005) * len(values))]
            )


def test_empty_tables_still_report_every_column(spark, awkward_folder):
    empty_dfs = [df.limit(0) for df in read_source_and_target(spark, awkward_folder)]

    assert to_multiset(
        content.column_mismatches(*empty_dfs, ["shipment_id"]).select("compared")
    ) == {(0,): 17}
    assert to_multiset(profiles.column_profiles(*empty_dfs).select("same_profile")) == {
        (True,): 14
    }
    assert to_multiset(
        profiles.estimated_keys(*empty_dfs, ["shipment_id"], ["depot"])
    ) == {(True, None, 0, 0, 0, 0, 0): 1}


def test_verification_checks_schema_then_row_count_for_each_pair_independently(
    spark, house
):
    house.create_loads()
    variants = {
        "repriced": "SELECT id, -amount AS amount, area FROM $s.loads",
        "short": "SELECT * FROM $s.loads WHERE id > 1",
        "reordered": "SELECT amount, id, area FROM $s.loads WHERE id > 1",
        "stricter": "SELECT coalesce(id, 0) AS id, amount, area FROM $s.loads",
    }
    house.sql(
        *(f"CREATE VIEW $t.{name} AS {query}" for name, query in variants.items())
    )
    pairs = {
        n: (house.name("$s.loads"), house.name(f"$t.{n}"))
        for n in ["absent", *variants]
    }

    assert to_multiset(
        verify_tables(spark, pairs).select("pair_name", "verdict", "row_difference")
    ) == to_multiset(
        [
            ("absent", "unreadable", None),
            ("repriced", "match", 0),
            ("short", "count_mismatch", 2),
            ("reordered", "schema_mismatch", None),
            ("stricter", "schema_mismatch", None),
        ]
    )
    with pytest.raises(ValueError, match="target table name"):
        verify_tables(spark, {"blank": (house.name("$s.loads"), " ")})


def test_column_mismatches_joins_on_a_composite_key(spark):
    source_df = spark.sql(
        "VALUES (1, NULL, 'a'), (1, 2, 'b'), (2, 1, 'c') AS v(day, id, note)"
    )
    target_df = spark.sql(
        "VALUES (1, NULL, 'a'), (1, 2, NULL), (2, 1, 'C') AS v(day, id, note)"
    )

    mismatches_df = content.column_mismatches(source_df, target_df, ["day", "id"])
    assert to_multiset(mismatches_df) == {("note", 3, 2, 1, 0, (1, 2)): 1}


def test_scalar_functions_match_only_if_all_calls_match(house):
    house.sql(
        "CREATE FUNCTION $s.f(x INT) RETURN map('a', x, 'b', 0)",
        "CREATE FUNCTION $t.f(x INT) RETURN map('b', 0, 'a', abs(x))",
    )
    df = house.sql("VALUES (NULL), (5), (0), (-1) AS v(x)")
    calls = {"plain": "x", "one less": "x - 1"}
    comparison_df = compare_scalar_functions(
        df, house.name("$s.f"), house.name("$t.f"), calls
    )

    assert comparison_df.columns == ["x", "plain", "one less", "agrees"]
    assert to_multiset(
        comparison_df.selectExpr("x", "plain.a", "agrees")
    ) == to_multiset([(None, None, True), (5, 5, True), (0, 0, False), (-1, 1, False)])


def test_aggregate_functions_are_compared_per_group(spark):
    df = spark.sql("VALUES (1, 7), (1, 7), (2, 1), (2, 3), (NULL, NULL) AS v(day, x)")

    assert to_multiset(
        compare_aggregate_functions(df, "min", "max", "x", by=["day"])
    ) == to_multiset(
        [(1, 2, 7, 7, True), (2, 2, 1, 3, False), (None, 1, None, None, True)]
    )
