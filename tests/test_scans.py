"""Tests that table copies minimize scans without weakening verification."""

import re
from collections import Counter
from functools import partial

import pytest

from tableferry import clone_tables, externalize_by_copy, rewrite_tables, runtime
from tableferry.operators import file_copy, partitions, publish
from tableferry.operators.publish import TableCopy, TableSwap
from tableferry.runtime import settings
from tests.support import (
    to_multiset,
    crash,
    have_same_rows,
    collect_statuses,
    succeeded,
)

PARTITION_BY_AREA = "PARTITIONED BY (area)"


@pytest.fixture
def scans(spark, house, monkeypatch):
    """Count scans per table in the optimized plans of collect, count, insert and store calls."""
    scan_counts = Counter()
    schema_aliases = {house.source.name: "$s", house.target.name: "$t"}
    df_class = type(spark.range(0))

    def track_scans(action):
        def wrapper(*args):
            (df,) = (arg for arg in args if isinstance(arg, df_class))
            plan = df._jdf.queryExecution().optimizedPlan().toString()
            for schema, table in re.findall(
                r"Relation spark_catalog\.(\w+)\.(\w+)\[", plan
            ):
                scan_counts[f"{schema_aliases[schema]}.{table}"] += 1
            return action(*args)

        return wrapper

    actions = {
        "collect": df_class,
        "count": df_class,
        "_insert": partitions,
        "_store_in": runtime,
    }
    for name, owner in actions.items():
        monkeypatch.setattr(owner, name, track_scans(getattr(owner, name)))
    return scan_counts


def inject_write_corruption(patch, corrupt):
    original_append = partitions.append
    patch.setattr(
        partitions, "append", lambda table, df: original_append(table, corrupt(df))
    )


@pytest.mark.parametrize("compare_values", [False, True])
def test_clone_scans_source_once(house, scans, compare_values):
    house.create_loads(clauses=PARTITION_BY_AREA)
    report = succeeded(clone_tables(*house.route, compare_values=compare_values))

    assert scans == {"$s.loads": 1, "$t.loads": 1}
    assert report["loads"].target_rows == 6
    assert have_same_rows(house.table("$s.loads"), house.table("$t.loads"))


@pytest.mark.parametrize(
    ("clauses", "lenient"),
    [
        ("CLUSTER BY (id)", "false"),
        ("OPTIONS (ignoreMissingFiles 'true')", "false"),
        ("", "true"),
    ],
)
def test_clone_rescans_source_after_shuffle_or_lenient_read(
    spark, house, scans, clauses, lenient
):
    house.create_loads(clauses=clauses)
    with settings(spark, {"spark.sql.files.ignoreCorruptFiles": lenient}):
        succeeded(clone_tables(*house.route))

    assert scans == {"$s.loads": 2, "$t.loads": 1}


@pytest.mark.parametrize(
    ("damage", "compare_values", "message"),
    [
        (lambda df: df.distinct(), False, "the source has 6 rows, the target 5"),
        (lambda df: df.fillna("", "area"), True, "values differ"),
    ],
)
def test_clone_fails_when_duplicates_or_nulls_are_lost(
    house, monkeypatch, damage, compare_values, message
):
    house.create_loads()
    inject_write_corruption(monkeypatch, damage)

    assert (
        message
        in clone_tables(*house.route, compare_values=compare_values).first().status_text
    )
    assert house.target_names() == []


def test_refresh_recounts_target_only_after_change(house, scans):
    house.create_loads(clauses=PARTITION_BY_AREA)
    succeeded(clone_tables(*house.route))
    scans.clear()

    assert succeeded(clone_tables(*house.route))["loads"].target_rows == 6
    assert scans == {"$s.loads": 1, "$t.loads": 1}
    assert (
        succeeded(clone_tables(*house.route, trust_file_times=True))[
            "loads"
        ].target_rows
        == 6
    )

    house.sql("ALTER TABLE $s.loads DROP PARTITION (area = 'north')")
    scans.clear()
    assert succeeded(clone_tables(*house.route))["loads"].target_rows == 4
    assert scans["$t.loads"] == 2


@pytest.mark.parametrize("layout", ["", PARTITION_BY_AREA])
def test_empty_source_replaces_then_refreshes_target(house, tmp_path, layout):
    house.sql(f"CREATE TABLE $s.loads (id INT, area STRING) USING parquet {layout}")
    house.create_loads("$t.loads", f"LOCATION '{tmp_path}/loads'")

    for action in ("replace", "refresh"):
        status = succeeded(clone_tables(*house.route, location=str(tmp_path)))["loads"]
        assert (
            status.action,
            status.target_rows,
            to_multiset(house.table("$t.loads")),
        ) == (action, 0, {})


def test_in_place_replacement_counts_each_table_once_per_name(house, scans, tmp_path):
    house.create_loads(clauses=PARTITION_BY_AREA)
    house.create_loads("$t.loads", f"LOCATION '{tmp_path}/loads'")
    succeeded(clone_tables(*house.route, location=str(tmp_path)))

    assert scans == {
        "$s.loads": 1,
        "$t.loads_interim": 1,
        "$t.loads_temporary": 1,
        "$t.loads": 2,
    }
    assert have_same_rows(house.table("$s.loads"), house.table("$t.loads"))


def test_incorrectly_reloaded_location_is_not_published(house, monkeypatch, tmp_path):
    house.create_loads(clauses=PARTITION_BY_AREA)
    house.create_loads("$t.loads", f"LOCATION '{tmp_path}/loads'")

    def refill_deduplicated(table_copy, table):
        partitions.overwrite(table, table_copy.rows.distinct(), whole_table=True)

    monkeypatch.setattr(TableCopy, "refill", refill_deduplicated)
    status = clone_tables(*house.route, location=str(tmp_path)).first()

    assert "the source has 6 rows, the target 5" in status.status_text
    assert have_same_rows(house.table("$s.loads"), house.table("$t.loads"))


@pytest.mark.parametrize(
    ("job", "using", "text"),
    [
        (clone_tables, "parquet", "copied row by row"),
        (rewrite_tables, "json", "rewritten as json"),
    ],
)
def test_mounted_location_reuses_files_from_interim_copy(
    house, monkeypatch, tmp_path, job, using, text
):
    house.create_loads(clauses=PARTITION_BY_AREA, using=using)
    house.create_loads("$t.loads", f"PARTITIONED BY (id) LOCATION '{tmp_path}/loads'")
    original_refill = TableCopy.refill
    interim_files = set()

    def refill_spy(table_copy, table):
        interim_files.update(house.files("$t.loads"))
        return original_refill(table_copy, table)

    monkeypatch.setattr(TableCopy, "refill", refill_spy)

    assert (
        succeeded(job(*house.route, location=str(tmp_path)))["loads"].status_text
        == text
    )
    assert house.files("$t.loads").keys() == interim_files
    assert have_same_rows(house.table("$s.loads"), house.table("$t.loads"))


def test_file_transfer_fails_safely_and_is_skipped_for_unmounted_storage(
    house, monkeypatch, tmp_path
):
    house.create_loads(clauses=PARTITION_BY_AREA)
    house.create_loads("$t.loads", f"LOCATION '{tmp_path}/loads'")
    monkeypatch.setattr(file_copy, "_transfer", crash)

    assert collect_statuses(clone_tables(*house.route, location=str(tmp_path))) == [
        ("loads", "FAILED")
    ]
    assert have_same_rows(house.table("$s.loads"), house.table("$t.loads"))

    monkeypatch.setattr(
        publish, "are_mounted", partial(file_copy.are_mounted, "s3a://bucket")
    )
    succeeded(clone_tables(*house.route, location=str(tmp_path)))
    assert house.target_names() == ["loads"]
    assert have_same_rows(house.table("$s.loads"), house.table("$t.loads"))


def run_externalize_by_copy(house, location):
    return externalize_by_copy(*house.route[:2], str(location))


def test_swap_scans_source_once_to_copy_and_once_to_count(house, scans, tmp_path):
    house.create_loads(clauses=PARTITION_BY_AREA)
    original_rows = to_multiset(house.table("$s.loads"))
    scans.clear()
    succeeded(run_externalize_by_copy(house, tmp_path))

    # The third scan of $s.loads counts the copy after it is renamed to the source table's name.
    assert scans == {"$s.loads": 3, "$s.loads_temporary": 1}
    assert to_multiset(house.table("$s.loads")) == original_rows


def test_restart_scans_existing_staged_copy_once(house, scans, monkeypatch, tmp_path):
    house.create_loads(clauses=PARTITION_BY_AREA)
    with monkeypatch.context() as patch:
        patch.setattr(TableSwap, "verify", crash)
        run_externalize_by_copy(house, tmp_path)
    scans.clear()
    status = succeeded(run_externalize_by_copy(house, tmp_path))["loads"]

    assert (status.action, status.target_rows) == ("resume", 6)
    assert scans == {"$s.loads": 3, "$s.loads_temporary": 1}


def test_swap_detects_concurrent_overwrite_of_source(house, monkeypatch, tmp_path):
    house.create_loads(clauses=PARTITION_BY_AREA)
    original_stage = TableSwap.stage

    def stage_then_overwrite_source(*args):
        original_stage(*args)
        house.sql("INSERT OVERWRITE $s.loads PARTITION (area = '007') VALUES (4, 0)")

    monkeypatch.setattr(TableSwap, "stage", stage_then_overwrite_source)

    assert (
        "values differ" in run_externalize_by_copy(house, tmp_path).first().status_text
    )
    assert to_multiset(house.table("$s.loads").filter("id = 4")) == {(4, 0, "007"): 1}


def test_swap_keeps_original_table_when_nulls_are_lost(house, monkeypatch, tmp_path):
    house.create_loads()
    inject_write_corruption(monkeypatch, lambda df: df.fillna("", "area"))

    assert (
        "values differ" in run_externalize_by_copy(house, tmp_path).first().status_text
    )
    assert house.describe("$s.loads").object_type == "MANAGED"


def test_empty_tables_are_swapped(house, tmp_path):
    house.sql(
        f"CREATE TABLE $s.no_file (id INT, area STRING) USING parquet {PARTITION_BY_AREA}",
        "CREATE TABLE $s.empty_file USING parquet AS SELECT * FROM $s.no_file",
    )

    assert [
        row.target_rows
        for row in succeeded(run_externalize_by_copy(house, tmp_path)).values()
    ] == [0, 0]
