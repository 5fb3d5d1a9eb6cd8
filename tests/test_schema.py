"""Tests for schema migration, the run log and the CLI."""

import pytest

from tableferry import RunLog, clone_tables, migrate_schema, sync_tables
from tableferry.cli import main
from tableferry.history.progress import summarize_requests
from tests.support import (
    to_multiset,
    make_export_df,
    have_same_rows,
    collect_statuses,
    succeeded,
)


def test_schema_with_mixed_object_types_migrates_in_one_run(spark, house, tmp_path):
    house.create_loads("$s.managed", "PARTITIONED BY (area)")
    house.create_loads("$s.outside", f"LOCATION '{tmp_path}'")
    house.sql(
        "CREATE VIEW $s.prices AS SELECT amount FROM $s.outside",
        "CREATE FUNCTION $s.highest() RETURN (SELECT max(amount) FROM $s.prices)",
        "CREATE VIEW $s.best AS SELECT id FROM $s.managed WHERE amount = $s.highest()",
    )
    log = RunLog(house.name("$t.statuses"), request_id=1)
    report = succeeded(migrate_schema(*house.route, log=log))

    assert [(name, row.method, row.target_rows) for name, row in report.items()] == [
        ("managed", "clone", 6),
        ("outside", "register", 6),
        ("prices", "recreate", 6),
        ("highest", "recreate", None),
        ("best", "recreate", 1),
    ]
    assert log.read(spark).count() == 5
    assert migrate_schema(*house.route, log=log).isEmpty()
    house.sql("DROP SCHEMA $s CASCADE")
    assert to_multiset(house.table("$t.best")) == {(4,): 1}


def test_restart_resumes_request_from_failed_table(spark, house, tmp_path):
    for name in "ac":
        house.create_loads(f"$s.{name}")
    house.create_loads("$s.b", f"LOCATION '{tmp_path}'")
    # Add a deliberately corrupt Parquet file so that cloning table b fails.
    (corrupt_file := tmp_path / "broken.parquet").write_text("not Parquet")
    log = RunLog(house.name("$t.statuses"), request_id=7)

    assert collect_statuses(clone_tables(*house.route, log=log)) == [
        ("a", "SUCCESS"),
        ("b", "FAILED"),
    ]
    assert house.target_names() == ["a", "statuses"]
    first_run_files = house.files("$t.a")
    corrupt_file.unlink()
    assert collect_statuses(clone_tables(*house.route, log=log)) == [
        ("b", "SUCCESS"),
        ("c", "SUCCESS"),
    ]

    assert house.files("$t.a") == first_run_files
    assert all(
        have_same_rows(house.table(f"$s.{n}"), house.table(f"$t.{n}")) for n in "abc"
    )
    assert to_multiset(log.read(spark).select("run_no", "object_name")) == to_multiset(
        [(1, "a"), (1, "b"), (2, "b"), (2, "c")]
    )
    requests_df = make_export_df(spark, "migration_requests", {"request_id": 7})
    summary = summarize_requests(requests_df, log.read(spark)).first()
    assert (summary.succeeded, summary.failed, summary.rows_copied) == (3, 1, 18)


def test_logged_dry_run_is_not_treated_as_completed(house, tmp_path):
    house.create_loads(clauses=f"LOCATION '{tmp_path}'")
    log = RunLog(house.name("$t.statuses"), request_id=1)
    sync_tables(*house.route, log=log)
    assert collect_statuses(sync_tables(*house.route, dry_run=False, log=log)) == [
        ("loads", "SUCCESS")
    ]


def test_cli_commands_return_expected_exit_codes(spark, house, tmp_path, data_root):
    house.create_loads("$s.a", "PARTITIONED BY (area)")
    house.create_loads("$s.b")
    house.sql(
        "CREATE VIEW $s.v AS SELECT * FROM $s.a",
        "CREATE FUNCTION $s.f() RETURN 1",
        "CREATE VIEW $t.mounts AS SELECT '/mnt/a' AS mount_point, 's3://a' AS mount_source",
    )
    exit_codes = {
        "verify $s.a $t.a": 1,
        "sync $s spark_catalog $t": 1,
        "clone $s spark_catalog --target-schema $t --tables a --target-table c --log $t.log 1": 0,
        "verify $s.a $t.c": 0,
        "rewrite $s.b spark_catalog --target-schema $t --target-table d --file-format csv "
        "--option header=true --partition-by area": 0,
        "merge $s.a $t.d id": 0,
        "convert $s spark_catalog $t a": 0,
        f"swap $s {tmp_path}/new --tables b": 0,
        "sync $s spark_catalog $t --apply --mounts $t.mounts": 0,
        "align $s spark_catalog --target-schema $t": 0,
        "repair $t.a": 0,
        "functions $s spark_catalog $t": 0,
        "views $s spark_catalog --target-schema $t --count-rows": 0,
        "schema $s spark_catalog --target-schema $t": 0,
        "schemas $s=$t default=default --parallel 2": 0,
        "inventory $t": 0,
        f"files {tmp_path}/new": 0,
        f"report sync_readiness {data_root}/sf0.001 --output {tmp_path}/out": 0,
    }
    assert {
        command: main(house.name(command).split()) for command in exit_codes
    } == exit_codes
    assert house.target_names() == ["a", "b", "c", "d", "log", "mounts", "v"]
    assert spark.read.parquet(f"{tmp_path}/out").count() > 0
    with pytest.raises(SystemExit):
        main(house.name("clone $s spark_catalog --tables nowhere").split())


@pytest.mark.parametrize(
    ("command", "rows"),
    [
        ("digests $s.loads $t.loads --by area", 5),
        ("rows $s.loads $t.loads", 2),
        ("cells $s.loads $t.loads id", 2),
        ("sample $s.loads $t.loads id area --fraction 1", 5),
        ("profiles $s.loads $t.loads", 3),
        ("totals $s.loads $t.loads amount id area", 1),
        ("keys $s.loads $t.loads id", 1),
        ("quantiles $s.loads $t.loads amount", 2),
    ],
)
def test_compare_subcommands_run_on_live_tables(spark, house, tmp_path, command, rows):
    house.create_loads()
    house.sql(
        "CREATE VIEW $t.loads AS SELECT id, abs(amount) AS amount, area FROM $s.loads"
    )

    assert main(house.name(f"compare {command} --output {tmp_path}/out").split()) == 0
    assert spark.read.parquet(f"{tmp_path}/out").count() == rows


def test_report_accepts_only_its_own_options(spark, house, data_root):
    export_dir = f"{data_root}/sf0.001"
    into_args = ["--into", house.target.name]

    assert main(["report", "validate_requests", export_dir, *into_args]) == 0
    assert house.target_names() == ["rejected", "valid"]
    with pytest.raises(SystemExit):
        main(["report", "run_summary", export_dir, *into_args])
