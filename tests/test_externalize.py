import pytest

from tableferry import externalize_by_copy, externalize_in_place
from tableferry.operators import ddl, partitions
from tableferry.operators.publish import TableCopy, TableSwap
from tableferry.runtime import settings
from tests.support import (
    InjectedFailure,
    to_multiset,
    crash,
    get_data_file_mtimes,
    collect_statuses,
    succeeded,
)

TABLE_CLAUSES = (
    "PARTITIONED BY (area) COMMENT 'raw' TBLPROPERTIES (team = 'a', cloned_to = 'b')"
)


def test_in_place_moves_no_files_and_target_survives_source_drop(house):
    house.create_loads(clauses=TABLE_CLAUSES)
    house.create_loads("$s.unlisted")
    rows = to_multiset(house.table("$s.loads"))
    files = house.files("$s.loads")
    succeeded(externalize_in_place(*house.route, tables="loads"))

    assert house.describe("$s.loads").object_type == "EXTERNAL"
    assert house.describe("$s.unlisted").object_type == "MANAGED"
    house.sql("DROP TABLE $s.loads")
    assert (to_multiset(house.table("$t.loads")), house.files("$t.loads")) == (
        rows,
        files,
    )


def test_in_place_requires_table_list_and_keeps_source_managed_on_conflict(house):
    house.create_loads()
    house.create_loads("$t.loads")

    with pytest.raises(ValueError, match="must be listed"):
        externalize_in_place(*house.route, tables=" , ")
    assert collect_statuses(externalize_in_place(*house.route, tables="loads")) == [
        ("loads", "FAILED")
    ]
    assert house.describe("$s.loads").object_type == "MANAGED"


class SwapScenario:
    """Sets up a managed table, swaps it for an external copy and checks the result."""

    def __init__(self, warehouse, external_dir, **parameters):
        warehouse.create_loads(clauses=TABLE_CLAUSES, using="orc")
        self.house = warehouse
        self.folder = external_dir
        self.parameters = parameters
        self.before = warehouse.describe("$s.loads")
        self.rows = to_multiset(warehouse.table("$s.loads"))

    def run(self):
        return externalize_by_copy(
            *self.house.route[:2], str(self.folder), **self.parameters
        )

    def assert_swapped(self):
        after = self.house.describe("$s.loads")
        assert (self.house.source_names(), self.house.target_names()) == (["loads"], [])
        assert (after.object_type, after.location) == (
            "EXTERNAL",
            f"file:{self.folder}/loads",
        )
        for attr in (
            "provider",
            "columns",
            "partition_columns",
            "comment",
            "properties",
        ):
            assert getattr(after, attr) == getattr(self.before, attr)
        assert to_multiset(self.house.table("$s.loads")) == self.rows
        assert get_data_file_mtimes(self.before.location.rpartition("/")[0]) == {}


@pytest.mark.parametrize("stage_elsewhere", [False, True])
def test_swap_preserves_rows_and_definition_at_new_location(
    house, tmp_path, stage_elsewhere
):
    staging_schema = house.target.name if stage_elsewhere else None
    scenario = SwapScenario(
        house, tmp_path, staging_suffix="next", staging_schema=staging_schema
    )

    for action in ("replace", "none"):
        assert succeeded(scenario.run())["loads"].action == action
        scenario.assert_swapped()


@pytest.mark.parametrize("stage_elsewhere", [False, True])
@pytest.mark.parametrize("changes_allowed", range(8))
def test_swap_recovers_from_failure_at_any_step(
    house, tmp_path, monkeypatch, changes_allowed, stage_elsewhere
):
    staging_schema = house.target.name if stage_elsewhere else None
    scenario = SwapScenario(
        house, tmp_path, tables="loads", staging_schema=staging_schema
    )
    calls = []

    def inject_failure(operation):
        def wrapper(*args, **kwargs):
            calls.append(operation)
            if len(calls) > changes_allowed:
                raise InjectedFailure
            return operation(*args, **kwargs)

        return wrapper

    with monkeypatch.context() as patch:
        for name in (
            "set_properties",
            "unset_properties",
            "rename_table",
            "drop_table",
        ):
            patch.setattr(ddl, name, inject_failure(getattr(ddl, name)))
        for name in ("append", "sync_with_storage"):
            patch.setattr(partitions, name, inject_failure(getattr(partitions, name)))
        assert collect_statuses(scenario.run()) == [("loads", "FAILED")]

    succeeded(scenario.run())
    scenario.assert_swapped()


def test_retry_reuses_staged_copy_unless_stale(house, tmp_path, monkeypatch):
    scenario = SwapScenario(house, tmp_path)
    with monkeypatch.context() as patch:
        patch.setattr(TableSwap, "release_name", crash)
        scenario.run()
        staged_files = get_data_file_mtimes(tmp_path)
        scenario.run()
    assert get_data_file_mtimes(tmp_path) == staged_files

    house.sql("INSERT INTO $s.loads VALUES (9, 1, 'west')")
    scenario.rows = to_multiset(house.table("$s.loads"))
    succeeded(scenario.run())
    scenario.assert_swapped()


def test_swap_preserves_original_on_value_mismatch(house, tmp_path, monkeypatch):
    scenario = SwapScenario(house, tmp_path)
    monkeypatch.setattr(
        TableCopy, "arranged", lambda copy: copy.rows.replace(5, 6, "id")
    )

    assert "values differ" in scenario.run().first().status_text
    assert house.describe("$s.loads") == scenario.before
    assert to_multiset(house.table("$s.loads")) == scenario.rows


def test_swap_rejects_empty_location_and_external_tables(spark, house, tmp_path):
    house.create_loads("$s.a")
    house.create_loads("$s.b", f"LOCATION '{tmp_path}/old'")

    with pytest.raises(ValueError, match="location"):
        externalize_by_copy(spark, house.source.name, "")
    with pytest.raises(ValueError, match="b is not a managed table"):
        externalize_by_copy(spark, house.source.name, f"{tmp_path}/new")
    assert house.describe("$s.a").object_type == "MANAGED"


def test_swap_rejects_nested_table_locations_and_redacted_properties(
    spark, house, tmp_path
):
    house.create_loads("$s.host")
    house.create_loads(
        "$s.guest", f"LOCATION '{house.describe('$s.host').location}/guest'"
    )
    house.create_loads("$s.linked", "TBLPROPERTIES (wiki_url = 'wiki.example')")

    for name, message in {
        "host": "files of .*guest",
        "linked": "hidden wiki_url",
    }.items():
        with pytest.raises(ValueError, match=message):
            externalize_by_copy(spark, house.source.name, str(tmp_path), tables=name)


def test_swap_is_rejected_when_ignore_corrupt_files_is_enabled(spark, house, tmp_path):
    scenario = SwapScenario(house, tmp_path)
    conf = {"spark.sql.files.ignoreCorruptFiles": "true"}

    with settings(spark, conf), pytest.raises(ValueError, match="ignoreCorruptFiles"):
        scenario.run()


def test_swap_detects_concurrent_write(house, tmp_path, monkeypatch):
    scenario = SwapScenario(house, tmp_path)
    original_prepare = TableSwap.prepare

    def prepare_with_concurrent_write(swap, copy):
        original_prepare(swap, copy)
        house.sql("INSERT INTO $s.loads VALUES (9, 9, 'north')")

    monkeypatch.setattr(TableSwap, "prepare", prepare_with_concurrent_write)

    assert collect_statuses(scenario.run()) == [("loads", "FAILED")]
    assert house.table("$s.loads").count() == 7


def test_swap_refuses_to_delete_files_used_by_other_schemas(
    spark, house, next_door, tmp_path
):
    house.create_loads()
    source_dir = house.describe("$s.loads").location
    next_door.sql(f"CREATE TABLE $s.guest USING parquet LOCATION '{source_dir}'")

    with pytest.raises(ValueError, match="would delete the files of .*guest"):
        externalize_by_copy(spark, house.source.name, str(tmp_path))
    assert next_door.table("$s.guest").count() == 6
