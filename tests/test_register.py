from dataclasses import replace

import pytest

from tableferry import align_tables, repair_partitions, sync_tables
from tableferry.names import MigrationRoute
from tableferry.operators.register import Registration, build_register_steps
from tableferry.runs import run_steps
from tests.support import (
    to_multiset,
    index_by_object_name,
    crash,
    get_data_file_mtimes,
    make_export_df,
    have_same_rows,
    collect_statuses,
    succeeded,
)


@pytest.fixture
def external(house, tmp_path):
    """Return a factory for external sample tables, each stored in a directory named after it."""

    def create_external_table(name, clauses="", using="parquet"):
        house.create_loads(name, f"{clauses} LOCATION '{tmp_path}/{name}'", using)

    return create_external_table


def test_registered_tables_read_the_same_files_with_the_same_options(
    house, external, tmp_path
):
    external("$s.loads", "PARTITIONED BY (area)")
    external("$s.legacy", "OPTIONS (header 'true', sep ';')", using="csv")
    house.sql("CREATE VIEW $s.skipped AS SELECT 1 AS one")
    mtimes_before = get_data_file_mtimes(tmp_path)
    report = succeeded(sync_tables(*house.route, dry_run=False))

    assert [row.command_code for row in report.values()] == ["SUCCESS", "SUCCESS"]
    assert succeeded(sync_tables(*house.route, dry_run=False))["loads"].action == "none"
    assert get_data_file_mtimes(tmp_path) == mtimes_before
    for name in ("legacy", "loads"):
        assert (
            house.describe(f"$t.{name}").location
            == house.describe(f"$s.{name}").location
        )
        assert have_same_rows(house.table(f"$s.{name}"), house.table(f"$t.{name}"))


def test_default_dry_run_assesses_every_table_without_side_effects(house, external):
    house.create_loads("$s.a")
    external("$s.b")
    external("$s.c")
    house.sql("CREATE VIEW $t.b AS SELECT 1 AS one")
    report_df = sync_tables(*house.route)

    assert to_multiset(
        report_df.select("object_name", "reason", "command_code", "source_rows")
    ) == to_multiset(
        [
            ("a", "managed_source", None, 6),
            ("b", "name_taken", None, 6),
            ("c", "ready", "DRY_RUN_SUCCESS", 6),
        ]
    )
    assert collect_statuses(sync_tables(*house.route, dry_run=False)) == [
        ("a", "FAILED")
    ]
    assert house.target_names() == ["b"]
    assert house.describe("$s.c").properties == {}


def test_target_schema_is_required_and_must_exist(house, external):
    external("$s.loads")
    with pytest.raises(ValueError, match="target schema"):
        sync_tables(*house.route[:3], "")
    assert sync_tables(*house.route[:3], "nowhere").first().reason == "schema_missing"


def test_partitions_with_custom_locations_are_registered(house, external):
    external("$s.loads", "PARTITIONED BY (area)")
    external("$s.archive")
    archive_location = house.describe("$s.archive").location
    house.sql(
        f"ALTER TABLE $s.loads ADD PARTITION (area = 'old/far') LOCATION '{archive_location}'"
    )

    report = succeeded(sync_tables(*house.route, tables="loads", dry_run=False))
    assert report["loads"].target_rows == 12


@pytest.mark.parametrize(
    ("location", "message"),
    [
        ("dbfs:/mnt/data/$s.loads", "registered over file:"),
        ("dbfs:/mnt/data/empty", "6 rows, the target 0"),
        ("dbfs:/mnt/gone/$s.loads", "clone the table instead"),
    ],
)
def test_target_is_registered_only_if_mount_resolves_to_source_files(
    spark, house, external, tmp_path, location, message
):
    external("$s.loads")
    (tmp_path / "empty").mkdir()
    mount = {"mount_point": "/mnt/data", "mount_source": f"file:{tmp_path}"}
    mounted_table = replace(house.describe("$s.loads"), location=house.name(location))
    route = MigrationRoute(house.source, house.target)
    mounts_df = make_export_df(spark, "mounts", mount)
    steps = build_register_steps(
        spark, route, [mounted_table], Registration.apply, mounts_df
    )
    status = run_steps(spark, steps).first()

    assert message in status.status_text
    assert house.target_names() == (
        ["loads"] if status.status_code == "SUCCESS" else []
    )


def test_drifted_targets_are_recreated_only_if_external(house, external, tmp_path):
    for name in ("absent", "equal", "managed", "narrow", "other_format"):
        external(f"$s.{name}")
    external("$t.equal")
    external("$t.other_format", using="orc")
    house.sql(
        f"CREATE TABLE $t.narrow USING parquet LOCATION '{tmp_path}/narrow' AS SELECT 1L AS id",
        "CREATE TABLE $t.managed USING parquet AS SELECT 1L AS id",
    )
    mtimes_before = get_data_file_mtimes(tmp_path)

    def align():
        return {
            n: (r.reason, r.action)
            for n, r in index_by_object_name(align_tables(*house.route)).items()
        }

    assert align() == {
        "absent": ("missing", "create"),
        "equal": ("in_sync", "none"),
        "managed": ("schema_changed", "refuse"),
        "narrow": ("schema_changed", "recreate"),
        "other_format": ("format_changed", "recreate"),
    }
    assert {action for _, action in align().values()} == {"none", "refuse"}
    assert get_data_file_mtimes(tmp_path) == mtimes_before
    assert to_multiset(house.table("$t.managed")) == {(1,): 1}
    assert house.describe("$s.narrow").properties["synced_to"] == str(
        house.target.child("narrow")
    )
    assert house.describe("$s.equal").properties == {}


def test_realignment_discovers_new_partitions(house, external):
    external("$s.loads", "PARTITIONED BY (area)")
    succeeded(align_tables(*house.route, target_table="mirror"))
    house.sql("INSERT INTO $s.loads VALUES (9, 1, 'west')")

    assert (
        succeeded(align_tables(*house.route, target_table="mirror"))["loads"].action
        == "none"
    )
    assert have_same_rows(house.table("$s.loads"), house.table("$t.mirror"))


def test_repair_partitions_syncs_metadata_after_an_external_overwrite(
    spark, house, external
):
    external("$s.loads", "PARTITIONED BY (area)")
    assert house.table("$s.loads").count() == 6
    df = house.sql(
        "SELECT 9L id, 1::DECIMAL(9,2) amount, explode(array('a/b', NULL)) area"
    )
    df.write.parquet(
        house.describe("$s.loads").location, mode="overwrite", partitionBy="area"
    )
    files_before = house.files("$s.loads")
    changes = dict(repair_partitions(spark, house.name("$s.loads")).collect())

    assert (changes.pop("a/b"), changes.pop(None)) == ("added", "kept")
    assert changes == dict.fromkeys(["north", "sea/air=50%", "007", "Él's"], "dropped")
    assert have_same_rows(df, house.table("$s.loads"))
    assert house.files("$s.loads") == files_before
    assert to_multiset(
        repair_partitions(spark, house.name("$s.loads")).select("action")
    ) == {("kept",): 2}


def test_failed_registration_preserves_the_existing_target(
    house, tmp_path, monkeypatch
):
    house.create_loads("$s.loads", f"LOCATION '{tmp_path}/new'")
    house.create_loads("$t.loads", f"LOCATION '{tmp_path}/old'", using="orc")
    monkeypatch.setattr("tableferry.operators.register.assert_copy", crash)

    assert collect_statuses(align_tables(*house.route)) == [("loads", "FAILED")]
    assert (house.target_names(), house.describe("$t.loads").provider) == (
        ["loads"],
        "orc",
    )


def test_existing_rows_are_unaffected_by_column_default_changes(house, tmp_path):
    house.create_loads(clauses=f"LOCATION '{tmp_path}/loads'")
    house.sql(
        "ALTER TABLE $s.loads ADD COLUMNS (a INT, b INT DEFAULT 1, c INT DEFAULT 2)",
        "ALTER TABLE $s.loads ALTER COLUMN a SET DEFAULT 8",
        "ALTER TABLE $s.loads ALTER COLUMN b SET DEFAULT 9",
        "ALTER TABLE $s.loads ALTER COLUMN c DROP DEFAULT",
    )
    succeeded(sync_tables(*house.route, dry_run=False))
    house.sql("INSERT INTO $t.loads (id) VALUES (7)")

    assert to_multiset(house.table("$t.loads").select(*"abc")) == {
        (None, 1, 2): 6,
        (8, 9, None): 1,
    }


def test_partition_with_a_custom_location_is_added_to_an_in_sync_target(
    spark, house, external, tmp_path
):
    external("$s.loads", "PARTITIONED BY (area)")
    succeeded(align_tables(*house.route))
    spark.range(2).write.parquet(f"{tmp_path}/elsewhere")
    house.sql(
        f"ALTER TABLE $s.loads ADD PARTITION (area = 'far') LOCATION '{tmp_path}/elsewhere'"
    )
    status = succeeded(align_tables(*house.route))["loads"]

    assert (status.action, status.target_rows) == ("none", 8)
    assert have_same_rows(house.table("$s.loads"), house.table("$t.loads"))
