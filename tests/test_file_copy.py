"""Tests for cloning tables by copying data files instead of rewriting rows."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tableferry import clone_tables, externalize_by_copy
from tableferry.operators import file_copy
from tableferry.runtime import settings
from tests.support import to_multiset, have_same_rows, succeeded

PARTITION_BY_AREA = "PARTITIONED BY (area)"


def read_file_contents(warehouse, table):
    table_dir = Path(warehouse.describe(table).location.removeprefix("file:"))
    return {name: (table_dir / name).read_bytes() for name in warehouse.files(table)}


def clone_and_compare_files(warehouse, **kwargs):
    """Clone ``loads``, verify its rows, and return whether its files match the source exactly."""
    report = succeeded(
        clone_tables(*warehouse.route, tables="loads", copy_files=True, **kwargs)
    )
    status, target_files, source_files = report["loads"], *(
        read_file_contents(warehouse, f"${s}.loads") for s in "ts"
    )
    assert have_same_rows(warehouse.table("$s.loads"), warehouse.table("$t.loads"))
    if status.status_text == "copied file by file":
        assert status.source_bytes == sum(map(len, target_files.values()))
    else:
        assert status.status_text.startswith("copied row by row, because")
    return target_files == source_files


@pytest.mark.parametrize(
    ("using", "clauses"),
    [
        ("parquet", ""),
        ("parquet", "PARTITIONED BY (amount, area)"),
        (
            "orc",
            f"{PARTITION_BY_AREA} CLUSTERED BY (id) SORTED BY (amount) INTO 2 BUCKETS",
        ),
        ("csv", "OPTIONS (header 'true', compression 'gzip')"),
    ],
)
def test_clone_preserves_file_names_and_contents(house, using, clauses):
    house.create_loads(clauses=clauses, using=using)
    house.sql("INSERT INTO $s.loads VALUES (6, 1, 'a+b c%20#?')")

    assert clone_and_compare_files(house)
    assert to_multiset(house.table("$t.loads").filter("id = 4").select("area")) == {
        ("007",): 1
    }


def test_handles_special_characters_in_paths_and_empty_tables(house, tmp_path):
    house.create_loads(
        clauses=f"{PARTITION_BY_AREA} LOCATION '{tmp_path}/old %41+é[1]'"
    )
    assert clone_and_compare_files(house, location=f"{tmp_path}/new %42#")

    house.sql(
        "DROP TABLE $s.loads",
        f"CREATE TABLE $s.loads (id INT, area INT) {PARTITION_BY_AREA}",
    )
    assert clone_and_compare_files(house)


def test_copies_table_whose_location_is_a_single_file(house):
    house.create_loads("$s.written")
    ((name, content),) = read_file_contents(house, "$s.written").items()
    file_path = f"{house.describe('$s.written').location}/{name}"
    house.sql(f"CREATE TABLE $s.loads USING parquet LOCATION '{file_path}'")
    clone_and_compare_files(house)

    assert read_file_contents(house, "$t.loads") == {name: content}


def test_skips_files_of_dropped_partitions(house, tmp_path):
    house.create_loads(clauses=f"{PARTITION_BY_AREA} LOCATION '{tmp_path}/loads'")
    house.sql("ALTER TABLE $s.loads DROP PARTITION (area = 'north')")
    clone_and_compare_files(house)

    assert (
        read_file_contents(house, "$t.loads").items()
        < read_file_contents(house, "$s.loads").items()
    )


def test_falls_back_to_row_copy_when_partition_path_does_not_match_value(
    house, tmp_path
):
    house.create_loads(clauses=f"{PARTITION_BY_AREA} LOCATION '{tmp_path}/loads'")
    house.sql(
        "ALTER TABLE $s.loads DROP PARTITION (area = 'north')",
        f"ALTER TABLE $s.loads ADD PARTITION (area = 'x') LOCATION '{tmp_path}/loads/area=north'",
    )

    assert not clone_and_compare_files(house)


def test_copies_skewed_files_unchanged_with_dedicated_task_for_large_file(spark, house):
    house.create_loads()
    source_dir = house.describe("$s.loads").location
    large_df = spark.range(0, 200_000, 1, 1).selectExpr("id", "uuid() AS undeclared")
    large_df.write.parquet(source_dir, mode="append", compression="zstd")
    spark.range(0, 6, 1, 6).write.parquet(source_dir, mode="append")
    conf = {
        "spark.sql.files.maxPartitionBytes": "1m",
        "spark.sql.files.openCostInBytes": "1k",
    }

    with settings(spark, conf):
        listing_df = file_copy.table_files(spark, house.describe("$s.loads")).listing
        files_per_task_df = (
            listing_df.groupBy(F.spark_partition_id()).count().select("count")
        )
        assert to_multiset(files_per_task_df) == {(1,): 1, (7,): 1}
        assert clone_and_compare_files(house)


def test_falls_back_to_row_copy_when_arrow_cannot_open_filesystem(house, monkeypatch):
    house.create_loads()
    monkeypatch.setitem(file_copy._ARROW_SCHEMES, "file", "unknown")

    assert not clone_and_compare_files(house)


def test_copy_tasks_are_idempotent(house, monkeypatch):
    house.create_loads(clauses=PARTITION_BY_AREA)
    original_transfer = file_copy._transfer
    monkeypatch.setattr(
        file_copy,
        "_transfer",
        lambda files_df, *args: original_transfer(files_df.union(files_df), *args),
    )

    assert clone_and_compare_files(house)


def test_swap_preserves_file_contents(spark, house, tmp_path):
    house.create_loads(clauses=PARTITION_BY_AREA)
    contents_before = read_file_contents(house, "$s.loads")
    succeeded(
        externalize_by_copy(spark, house.source.name, str(tmp_path), copy_files=True)
    )

    assert house.describe("$s.loads").object_type == "EXTERNAL"
    assert read_file_contents(house, "$s.loads") == contents_before
