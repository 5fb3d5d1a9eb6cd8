"""Tests for processing the migration request queue against a live catalog."""

from datetime import datetime, timedelta

from tableferry import run_requests
from tests.support import to_multiset, make_export_df, have_same_rows


def run(house, *requests):
    """Run the requests with descending IDs, so ordering must come from ``submitted_at``."""
    route = {
        "source_schema": house.source.name,
        "target_catalog": house.target.catalog,
        "target_schema": house.target.name,
    }
    request_rows = (
        {
            "request_id": -position,
            "submitted_at": datetime(2024, 3, 1) + timedelta(position),
        }
        | route
        | request
        for position, request in enumerate(requests, 1)
    )
    requests_df = make_export_df(house.spark, "migration_requests", *request_rows)
    return run_requests(house.spark, requests_df, house.name("$t.log"))


def collect_outcomes(status_df):
    return to_multiset(
        status_df.selectExpr("-request_id", "object_name", "status_code")
    )


def test_each_request_kind_runs_its_job_once(house, tmp_path):
    for name in "abcd":
        house.create_loads(f"$s.{name}")
    house.sql("CREATE VIEW $s.v AS SELECT * FROM $s.d")
    requests = [
        {"job_kind": " Clone", "source_names": "A, a", "target_table": "first"},
        {
            "job_kind": "ctas",
            "source_names": "b",
            "file_format": "CSV",
            "partition_clause": " Area,",
            "options_clause": "'header' = 'true', 'sep' = ',', comment '#'",
            "target_location": f"{tmp_path}/Rewritten/",
        },
        {"job_kind": "convert", "source_names": "c"},
        {
            "job_kind": "swap",
            "source_names": "d",
            "target_location": f"{tmp_path}/swapped",
        },
        {"job_kind": "sync", "source_names": "d", "dry_run": "n "},
        {"job_kind": "view"},
    ]

    expected = [
        (position, name, "SUCCESS") for position, name in enumerate("abcddv", 1)
    ]
    assert collect_outcomes(run(house, *requests)) == to_multiset(expected)
    assert house.target_names() == ["b", "c", "d", "first", "log", "v"]
    rewritten = house.describe("$t.b")
    assert (rewritten.provider, rewritten.partition_columns) == ("csv", ("area",))
    assert rewritten.location == f"file:{tmp_path}/Rewritten/b"
    assert {
        "header": "true",
        "sep": ",",
        "comment": "#",
    }.items() < rewritten.options.items()
    assert have_same_rows(house.table("$s.v"), house.table("$t.v"))
    assert run(house, *requests).isEmpty()


def test_invalid_requests_are_logged_without_stopping_the_queue(house, tmp_path):
    house.create_loads(clauses=f"LOCATION '{tmp_path}/loads'")
    status_df = run(
        house,
        {"job_kind": "teleport", "source_schema": "nowhere"},
        {"job_kind": "clone", "source_names": "unknown"},
        {"job_kind": "ctas", "options_clause": "'header'"},
        {"job_kind": "clone", "target_location": "unknown://storage"},
        {"job_kind": "sync"},
    )

    failures = [(position, None, "FAILED") for position in (1, 2, 3, 4)]
    assert collect_outcomes(status_df) == to_multiset(
        [*failures, (5, "loads", "SUCCESS")]
    )
    assert ("unknown_kind, unknown_source_schema",) in to_multiset(
        status_df.select("status_text")
    )
    assert house.target_names() == ["log"]


def test_empty_queue_returns_no_statuses(house):
    assert run(house).isEmpty()


def test_blank_source_name_list_fails_without_modifying_tables(house, tmp_path):
    house.create_loads()
    request = {
        "job_kind": "swap",
        "source_names": " , ",
        "target_location": str(tmp_path),
    }

    assert collect_outcomes(run(house, request)) == {(1, None, "FAILED"): 1}
    assert house.describe("$s.loads").object_type == "MANAGED"
