import os
from datetime import datetime
from pathlib import Path

import pytest

from tableferry import (
    MigrationError,
    RunLog,
    clone_tables,
    merge_changes,
    refresh_clone,
    repair_partitions,
    runtime,
)
from tableferry.operators import ddl, partitions
from tableferry.operators.publish import TableCopy, TableSwap
from tableferry.sources.exports import read_table
from tests.support import (
    to_multiset,
    crash,
    get_data_file_mtimes,
    fail_on_nth_call,
    have_same_rows,
    collect_statuses,
    succeeded,
)

PARTITION_BY_AREA = "PARTITIONED BY (area)"


def test_clone_preserves_all_values_after_source_is_dropped(
    spark, house, export_folder
):
    shipments_df = read_table(spark, export_folder, "shipments")
    shipments_df.write.saveAsTable(house.name("$s.shipments"), partitionBy="depot")
    report = succeeded(clone_tables(*house.route, target_table="Loads"))
    house.sql("DROP TABLE $s.shipments")

    assert report["shipments"].target_rows == shipments_df.count()
    assert have_same_rows(shipments_df, house.table("$t.loads"))


def test_clone_copies_definition_except_table_comment_and_audit_properties(house):
    house.sql(
        """CREATE TABLE $s.loads (
               id INT COMMENT 'it\\'s (the) key', code VARCHAR(3) DEFAULT 'x', d INT)
           USING orc OPTIONS (compression 'zlib') PARTITIONED BY (d)
           CLUSTERED BY (id) SORTED BY (code) INTO 2 BUCKETS
           COMMENT 'raw' TBLPROPERTIES (team = 'freight', synced_to = 'elsewhere')""",
        "INSERT INTO $s.loads VALUES (1, 'a', 1), (2, 'b', NULL)",
    )
    succeeded(clone_tables(*house.route, compare_values=True))
    source = house.describe("$s.loads")
    target = house.describe("$t.loads")

    for attr in ("columns", "provider", "options", "partition_columns", "buckets"):
        assert getattr(target, attr) == getattr(source, attr)
    assert house.table("$t.loads").schema == house.table("$s.loads").schema
    assert (target.comment, target.properties, source.comment) == (
        None,
        {"team": "freight"},
        "raw",
    )
    assert source.properties["cloned_to"] == str(target.name)
    assert {"cloned_by", "cloned_at", "cloned_type"} < source.properties.keys()


@pytest.mark.parametrize(
    ("using", "line"),
    [
        ("csv", " a ,2024-03-01T10:00:00.123456"),
        ("json", '{"note": " a ", "seen": "2024-03-01T10:00:00.123456"}'),
    ],
)
def test_text_formats_preserve_whitespace_and_microseconds_without_new_options(
    house, tmp_path, using, line
):
    (tmp_path / "rows").write_text(f"{line}\n")
    columns = "(note STRING, seen TIMESTAMP_NTZ)"
    house.sql(f"CREATE TABLE $s.loads {columns} USING {using} LOCATION '{tmp_path}'")
    succeeded(clone_tables(*house.route))

    assert to_multiset(house.table("$t.loads")) == {
        (" a ", datetime(2024, 3, 1, 10, 0, 0, 123456)): 1
    }
    assert house.describe("$t.loads").options == {}


def test_clone_fails_when_text_values_do_not_round_trip(house, tmp_path):
    (tmp_path / "rows").write_text('" a "\n')
    options = f"OPTIONS (ignoreLeadingWhiteSpace 'true') LOCATION '{tmp_path}'"
    house.sql(f"CREATE TABLE $s.loads (note STRING) USING csv {options}")
    (status,) = clone_tables(*house.route).collect()

    assert "values differ" in status.status_text
    assert house.target_names() == []


def test_clone_fails_when_target_shares_source_storage(house, monkeypatch):
    house.create_loads(
        using="org.apache.spark.sql.execution.datasources.orc.OrcFileFormat"
    )
    succeeded(clone_tables(*house.route, target_table="apart"))
    # Simulate a table backed by an external system: the copied definition points to the same data.
    shared_storage_ddl = f"CREATE TABLE $t.loads USING orc LOCATION '{house.describe('$s.loads').location}'"
    monkeypatch.setattr(TableCopy, "declare", lambda *_: house.sql(shared_storage_ddl))
    (status,) = clone_tables(*house.route).collect()

    assert "no storage of its own" in status.status_text
    assert (house.target_names(), house.table("$s.loads").count()) == (["apart"], 6)


def test_redacted_properties_are_reported_instead_of_copied(house):
    # The password is a dummy value.
    house.create_loads(clauses="TBLPROPERTIES (password = 'made-up')")
    report = succeeded(clone_tables(*house.route))

    assert "password" in report["loads"].status_text
    assert house.describe("$t.loads").withheld == ()


def test_external_clones_use_separate_directories_and_can_be_refreshed(house, tmp_path):
    for name in ("loads", "tokens", "unlisted"):
        house.create_loads(f"$s.{name}", PARTITION_BY_AREA if name == "loads" else "")

    def run_clone():
        location = f"{tmp_path}/a b"
        return succeeded(
            clone_tables(*house.route, tables="Loads, tokens", location=location)
        )

    run_clone()
    house.sql("INSERT INTO $s.tokens VALUES (9, 1, 'west')")
    assert [row.action for row in run_clone().values()] == ["refresh", "refresh"]
    assert house.target_names() == ["loads", "tokens"]
    assert have_same_rows(house.table("$s.tokens"), house.table("$t.tokens"))
    house.sql("DROP TABLE $t.loads")
    assert get_data_file_mtimes(tmp_path / "a b" / "loads")


def test_invalid_parameters_are_rejected_before_any_write(spark, house, tmp_path):
    house.create_loads("$s.a")
    house.create_loads("$s.b")
    (tmp_path / "b").mkdir()
    (tmp_path / "b" / "foreign").write_text("someone else's file")
    invalid_cases = {
        "has no c": {"tables": "a,c"},
        "exactly one source": {"target_table": "both"},
        "is not empty": {"location": str(tmp_path)},
        "overlaps": {"location": house.describe("$s.b").location},
    }
    for message, kwargs in invalid_cases.items():
        with pytest.raises(ValueError, match=message):
            clone_tables(*house.route, **kwargs)
    with pytest.raises(ValueError, match="target catalog"):
        clone_tables(spark, house.source.name, "")
    with pytest.raises(ValueError, match="onto itself"):
        clone_tables(spark, house.source.name, "spark_catalog")
    assert house.target_names() == []


def test_replace_updates_rows_and_definition_and_cleans_up(house):
    house.create_loads(clauses=PARTITION_BY_AREA)
    house.create_loads("$t.loads", PARTITION_BY_AREA, using="orc")
    house.sql("INSERT INTO $t.loads VALUES (9, 1, 'west')")

    for action in ("replace", "refresh"):
        assert succeeded(clone_tables(*house.route))["loads"].action == action
        assert have_same_rows(house.table("$s.loads"), house.table("$t.loads"))
    schema_dir = house.describe("$t.loads").location.rpartition("/")[0]
    assert house.target_names() == ["loads"]
    assert house.describe("$t.loads").properties == {}
    assert all(
        f.startswith("loads/") and f.endswith(".parquet")
        for f in get_data_file_mtimes(schema_dir)
    )


def test_failed_copy_preserves_existing_target_and_stops_run(house, monkeypatch):
    house.create_loads("$s.a")
    house.create_loads("$s.b")
    house.sql("CREATE TABLE $t.a USING orc AS SELECT 'old' AS state")
    monkeypatch.setattr(TableCopy, "verify", crash)

    assert collect_statuses(clone_tables(*house.route)) == [("a", "FAILED")]
    assert collect_statuses(clone_tables(*house.route, tables="b")) == [("b", "FAILED")]
    assert house.target_names() == ["a"]
    assert to_multiset(house.table("$t.a")) == {("old",): 1}
    assert house.describe("$s.a").properties == {}


def test_retry_overwrites_failed_external_copy(house, monkeypatch, tmp_path):
    house.create_loads(clauses=PARTITION_BY_AREA)
    with monkeypatch.context() as patch:
        patch.setattr(TableCopy, "verify", crash)
        clone_tables(*house.route, location=str(tmp_path))
    assert house.target_names() == ["loads_temporary"]

    succeeded(clone_tables(*house.route, location=str(tmp_path)))
    assert house.target_names() == ["loads"]
    assert have_same_rows(house.table("$s.loads"), house.table("$t.loads"))


@pytest.mark.parametrize("stage", ["release_name", "take_name", "clean_up"])
def test_retry_completes_interrupted_replace(house, monkeypatch, stage):
    house.create_loads(clauses=PARTITION_BY_AREA)
    house.create_loads("$t.loads", PARTITION_BY_AREA, using="orc")
    with monkeypatch.context() as patch:
        patch.setattr(TableSwap, stage, crash)
        assert collect_statuses(clone_tables(*house.route)) == [("loads", "FAILED")]

    succeeded(clone_tables(*house.route))
    assert house.target_names() == ["loads"]
    assert have_same_rows(house.table("$s.loads"), house.table("$t.loads"))


def test_replace_refuses_to_delete_data_of_other_tables(house):
    house.create_loads("$t.under_source")
    house.create_loads("$s.loads")
    house.create_loads("$t.loads")
    house.create_loads("$t.loads_temporary")
    location = house.describe("$t.under_source").location
    house.sql(f"CREATE TABLE $s.under_source USING parquet LOCATION '{location}'")

    for name, message in {
        "loads": "is in the way",
        "under_source": "would delete",
    }.items():
        assert message in clone_tables(*house.route, tables=name).first().status_text
    assert [house.table(f"$t.{name}").count() for name in house.target_names()] == [
        6,
        6,
        6,
    ]


@pytest.mark.parametrize(
    ("layout", "purged"),
    [
        ("area", ["area = NULL", "area = '007'"]),
        (
            "amount, area",
            ["amount = '-3.00', area = NULL", "amount = '200.00', area = '007'"],
        ),
    ],
)
def test_refresh_writes_only_changed_partitions(spark, house, layout, purged):
    house.create_loads(clauses=f"PARTITIONED BY ({layout})")
    succeeded(clone_tables(*house.route))
    files_before = house.files("$t.loads")
    house.sql(
        "INSERT INTO $s.loads VALUES (8, NULL, 'sea/air=50%'), (9, 10.50, 'west')",
        *(f"ALTER TABLE $s.loads DROP PARTITION ({partition})" for partition in purged),
    )
    refresh_args = (spark, house.name("$s.loads"), house.name("$t.loads"))
    changes_df = refresh_clone(*refresh_args).changes.select(
        "area", "action", "rows_before", "rows_after"
    )
    files_after = house.files("$t.loads")

    assert to_multiset(changes_df) == to_multiset(
        [
            ("north", "kept", 2, 2),
            ("Él's", "kept", 1, 1),
            ("sea/air=50%", "rewritten", 1, 2),
            ("west", "added", 0, 1),
            ("007", "dropped", 1, 0),
            (None, "dropped", 1, 0),
        ]
    )
    assert have_same_rows(house.table("$s.loads"), house.table("$t.loads"))
    assert sorted(files_before.items() & files_after.items()) == sorted(
        item for item in files_before.items() if "north" in item[0] or "Él" in item[0]
    )
    assert refresh_clone(*refresh_args).partitions_written == 0
    assert house.files("$t.loads") == files_after


def test_trust_file_times_skips_only_partitions_that_appear_unchanged(house):
    house.create_loads(clauses=PARTITION_BY_AREA, using="csv")
    succeeded(clone_tables(*house.route))
    source_dir = Path(house.describe("$s.loads").location.removeprefix("file:"))
    # Simulate a change that cannot be detected from modification times or row counts.
    (tampered_file,) = (source_dir / "area=007").glob("*.csv")
    tampered_file = tampered_file.rename(tampered_file.with_name("forged.csv"))
    tampered_file.write_text("4,0.01\n")
    os.utime(tampered_file, (0, 0))
    next((source_dir / "area=north").glob("*.csv")).unlink()
    house.sql(
        "INSERT OVERWRITE $s.loads PARTITION (area = 'sea/air=50%') VALUES (2, 1)"
    )

    def clone_and_get_status(**kwargs):
        return succeeded(clone_tables(*house.route, **kwargs))["loads"].status_text

    assert clone_and_get_status(trust_file_times=True) == "partitions written: 1"
    assert to_multiset(house.table("$t.loads").exceptAll(house.table("$s.loads"))) == {
        (4, 200, "007"): 1
    }
    assert clone_and_get_status() == "partitions written: 1"
    assert have_same_rows(house.table("$s.loads"), house.table("$t.loads"))


def test_trust_file_times_detects_partition_overwritten_during_clone(
    house, monkeypatch
):
    house.create_loads(clauses=PARTITION_BY_AREA)
    original_verify = TableCopy.verify

    def verify_with_concurrent_write(copy, name):
        result = original_verify(copy, name)
        house.sql("INSERT OVERWRITE $s.loads PARTITION (area = '007') VALUES (4, 0)")
        return result

    with monkeypatch.context() as patch:
        patch.setattr(TableCopy, "verify", verify_with_concurrent_write)
        succeeded(clone_tables(*house.route))
    succeeded(clone_tables(*house.route, trust_file_times=True))

    assert have_same_rows(house.table("$s.loads"), house.table("$t.loads"))


def test_text_format_clone_is_refreshed_by_partition(house):
    house.create_loads(clauses=PARTITION_BY_AREA, using="csv")
    succeeded(clone_tables(*house.route))
    unchanged_files = {
        file: mtime
        for file, mtime in house.files("$t.loads").items()
        if "north" not in file
    }
    house.sql("INSERT INTO $s.loads VALUES (9, 9, 'north')")
    succeeded(clone_tables(*house.route))

    assert have_same_rows(house.table("$s.loads"), house.table("$t.loads"))
    assert unchanged_files.items() < house.files("$t.loads").items()


def test_parallel_clone_and_refresh_copy_all_tables(spark, house):
    names = [f"t{i}" for i in range(5)]
    for name in names:
        house.create_loads(f"$s.{name}", PARTITION_BY_AREA)

    for request_id in (1, 2):
        house.sql(*(f"INSERT INTO $s.{name} VALUES (9, 1, '{name}')" for name in names))
        log = RunLog(house.name("$t.statuses"), request_id)
        assert list(succeeded(clone_tables(*house.route, parallel=4, log=log))) == names
        assert log.read(spark).count() == len(names)
        assert all(
            have_same_rows(house.table(f"$s.{n}"), house.table(f"$t.{n}"))
            for n in names
        )


@pytest.mark.parametrize("layout", [None, "ship_day"])
def test_merge_syncs_target_and_is_idempotent(spark, house, awkward_folder, layout):
    source_df, target_df = (
        read_table(spark, awkward_folder, n) for n in ("shipments", "shipments_copy")
    )
    source_df.filter("NOT ship_day <=> '2024-03-07'").write.saveAsTable(
        house.name("$s.loads")
    )
    target_df.write.saveAsTable(house.name("$t.loads"), partitionBy=layout)
    files_before = house.files("$t.loads")
    merge_args = (
        spark,
        house.name("$s.loads"),
        house.name("$t.loads"),
        ["shipment_id"],
    )
    actions = {row.action for row in merge_changes(*merge_args).changes.collect()}

    assert actions == {"insert", "replace", "delete"}
    assert have_same_rows(house.table("$s.loads"), house.table("$t.loads"))
    assert files_before != (files_after := house.files("$t.loads"))
    assert not any("2024-03-07" in file for file in files_after)
    assert merge_changes(*merge_args).changes.isEmpty()


def test_merge_on_nullable_key_leaves_other_partitions_unchanged(spark, house):
    house.create_loads()
    house.create_loads("$t.loads", PARTITION_BY_AREA)
    house.sql("INSERT INTO $t.loads VALUES (7, NULL, 'north')")
    unchanged_files = {
        f: mtime for f, mtime in house.files("$t.loads").items() if "007" in f
    }
    result = merge_changes(
        spark, house.name("$s.loads"), house.name("$t.loads"), ["amount"]
    )

    assert to_multiset(result.changes) == {(None, "replace", 2, 1): 1}
    assert have_same_rows(house.table("$s.loads"), house.table("$t.loads"))
    assert unchanged_files.items() < house.files("$t.loads").items()


def test_refresh_rejects_schema_mismatch(spark, house):
    house.create_loads()
    house.sql("CREATE TABLE $t.loads USING parquet AS SELECT id FROM $s.loads")
    with pytest.raises(MigrationError, match="columns differ: amount, area"):
        refresh_clone(spark, house.name("$s.loads"), house.name("$t.loads"))


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        ("STRING", "'buy', 'kept', NULL"),
        ("BOOLEAN", "true, false, NULL"),
        (
            "TIMESTAMP",
            "timestamp'2024-03-01 10:00:00.5', timestamp'2024-03-10 03:00:00', NULL",
        ),
    ],
)
def test_refresh_and_merge_support_any_partition_column_name_and_type(
    spark, house, kind, values
):
    for schema, amount in (("$s", 1), ("$t", 2)):
        house.sql(
            f"CREATE TABLE {schema}.loads (`a.b c` INT, action {kind}) PARTITIONED BY (action)",
            f"INSERT INTO {schema}.loads SELECT {amount}, explode(array({values}))",
        )
    names = house.name("$s.loads"), house.name("$t.loads")

    assert refresh_clone(spark, *names).partitions_written == 3
    house.sql("INSERT INTO $t.loads SELECT 3, max(action) FROM $s.loads")
    assert merge_changes(spark, *names, key=["action"]).partitions_written == 1
    assert have_same_rows(house.table("$s.loads"), house.table("$t.loads"))


@pytest.mark.parametrize("is_earlier_clone", [False, True])
@pytest.mark.parametrize("is_external", [False, True])
def test_failed_verification_leaves_target_with_same_layout_unchanged(
    house, monkeypatch, tmp_path, is_external, is_earlier_clone
):
    clone_kwargs = {"location": str(tmp_path)} if is_external else {}
    house.create_loads(clauses=PARTITION_BY_AREA)
    if is_earlier_clone:
        succeeded(clone_tables(*house.route, **clone_kwargs))
    else:
        house.create_loads(
            "$t.loads",
            PARTITION_BY_AREA + f" LOCATION '{tmp_path}/loads'" * is_external,
        )
    rows = to_multiset(house.table("$t.loads"))
    files = house.files("$t.loads")
    house.sql("INSERT INTO $s.loads VALUES (9, 9, 'north')")
    monkeypatch.setattr(TableCopy, "arranged", lambda copy: copy.rows.filter("id != 1"))

    assert collect_statuses(clone_tables(*house.route, **clone_kwargs)) == [
        ("loads", "FAILED")
    ]
    assert (to_multiset(house.table("$t.loads")), house.files("$t.loads")) == (
        rows,
        files,
    )


def test_repair_does_not_restore_partitions_dropped_by_refresh(
    spark, house, tmp_path, monkeypatch
):
    monkeypatch.setattr(runtime, "GROUP_SIZE", 2)
    house.create_loads(clauses=PARTITION_BY_AREA)
    succeeded(clone_tables(*house.route, location=str(tmp_path)))
    for value in ("NULL", "'sea/air=50%'", "'007'"):
        house.sql(f"ALTER TABLE $s.loads DROP PARTITION (area = {value})")
    house.sql("INSERT INTO $s.loads VALUES (8, 8, '{new}'), (9, 9, 'north')")

    report = succeeded(clone_tables(*house.route, location=str(tmp_path)))
    assert report["loads"].action == "refresh"
    assert to_multiset(
        repair_partitions(spark, house.name("$t.loads")).select("action")
    ) == {("kept",): 3}
    assert have_same_rows(
        house.table("$s.loads"), spark.read.parquet(f"{tmp_path}/loads")
    )


@pytest.mark.parametrize(
    ("module", "step", "number"),
    [
        (None, None, 0),
        (ddl, "rename_table", 2),
        (partitions, "overwrite", 1),
        (ddl, "rename_table", 4),
    ],
    ids=[
        "undisturbed",
        "without a name",
        "before the folder is emptied",
        "in the last swap",
    ],
)
def test_external_clone_keeps_location_when_definition_changes(
    spark, house, tmp_path, monkeypatch, module, step, number
):
    clone_kwargs = {"location": str(tmp_path), "copy_files": True}
    house.create_loads(clauses=PARTITION_BY_AREA)
    succeeded(clone_tables(*house.route, **clone_kwargs))
    house.sql("DROP TABLE $s.loads")
    house.sql(
        "CREATE TABLE $s.loads PARTITIONED BY (day) AS SELECT 'new' AS note, 1 AS day"
    )
    if module:
        with monkeypatch.context() as patch:
            fail_on_nth_call(patch, module, step, number)
            assert collect_statuses(clone_tables(*house.route, **clone_kwargs)) == [
                ("loads", "FAILED")
            ]
        assert house.table("$t.loads").count() in (6, 1)
    succeeded(clone_tables(*house.route, **clone_kwargs))

    target = house.describe("$t.loads")
    assert (house.target_names(), target.location) == (
        ["loads"],
        f"file:{tmp_path}/loads",
    )
    assert (
        get_data_file_mtimes(tmp_path / "loads").keys()
        == house.files("$s.loads").keys()
    )
    assert to_multiset(house.table("$t.loads")) == {("new", 1): 1}


@pytest.mark.parametrize("is_external", [False, True])
def test_replace_refuses_to_delete_files_used_by_other_schemas(
    house, next_door, tmp_path, is_external
):
    house.create_loads()
    house.create_loads("$t.loads", f"LOCATION '{tmp_path}/loads'" * is_external)
    target_dir = house.describe("$t.loads").location
    next_door.sql(f"CREATE TABLE $s.guest USING parquet LOCATION '{target_dir}'")
    status = clone_tables(*house.route, location=str(tmp_path) * is_external).first()

    assert status.status_text.endswith(next_door.name("$s.guest"))
    assert next_door.table("$s.guest").count() == 6
