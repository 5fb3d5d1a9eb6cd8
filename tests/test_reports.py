"""Tests that reports with reference SQL match DuckDB and that no report uses a cross join."""

from pathlib import Path

import pytest

from tableferry.cli import get_report_jobs
from tableferry.expected import load_expected_sql
from tests.support import to_multiset, connect_duckdb

REPORTS_WITH_EXPECTED_SQL = sorted(
    name for name, report in get_report_jobs().items() if load_expected_sql(report)
)


def assert_joins_on_keys_only(df, capsys):
    df.explain()
    plan = capsys.readouterr().out
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"):
        assert operator not in plan


@pytest.mark.parametrize("name", REPORTS_WITH_EXPECTED_SQL)
def test_report_matches_reference_sql(spark, export_folder, name, capsys):
    report = get_report_jobs()[name]
    result_df = report(spark, export_folder)
    expected = connect_duckdb(export_folder).sql(load_expected_sql(report))
    rows = to_multiset(result_df)

    assert result_df.columns == list(expected.columns)
    assert rows
    assert rows == to_multiset(expected.fetchall())
    assert_joins_on_keys_only(result_df, capsys)


@pytest.mark.parametrize(
    "name", sorted(get_report_jobs().keys() - REPORTS_WITH_EXPECTED_SQL)
)
def test_report_without_reference_sql_uses_only_equi_joins(
    spark, data_root, name, capsys
):
    assert_joins_on_keys_only(
        get_report_jobs()[name](spark, f"{data_root}/sf0.001"), capsys
    )


def test_every_report_is_documented():
    docs = (Path(__file__).parents[1] / "docs" / "reports.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in get_report_jobs() if f"| `{name}` |" not in docs] == []
