"""Tests for migrations in both directions between the session catalog and a plugin catalog."""

import shutil
import subprocess
from pathlib import Path

import pyspark
import pytest

from tableferry import (
    Overrides,
    align_tables,
    clone_tables,
    inventory,
    rewrite_table,
    sync_tables,
)
from tableferry.sources.catalog import BucketSpec
from tests.support import to_multiset, have_same_rows, collect_statuses, succeeded

pytestmark = pytest.mark.skipif(
    not shutil.which("javac"), reason="needs a Java compiler"
)


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    """Compile a plugin catalog, register it in the active session and return its name."""
    folder = tmp_path_factory.mktemp("lake")
    java_source = Path(__file__).parent / "resources" / "FolderCatalog.java"
    jars = Path(pyspark.__file__).parent / "jars" / "*"
    subprocess.run(
        ["javac", "-proc:none", "-cp", jars, "-d", folder / "built", java_source],
        check=True,
    )
    spark.sql(
        f"ADD JAR '{shutil.make_archive(folder / 'catalog', 'zip', folder / 'built')}'"
    )
    spark.conf.set("spark.sql.catalog.lake", "FolderCatalog")
    spark.conf.set("spark.sql.catalog.lake.root", f"file:{folder}/tables")
    spark.sql("SHOW TABLES IN lake.any")
    return "lake"


def test_clone_creates_replaces_and_round_trips_tables(spark, house, lake):
    house.create_loads(
        clauses="OPTIONS (compression 'zstd') TBLPROPERTIES (team = 'freight')"
    )

    for action in ("create", "replace"):
        house.sql("INSERT INTO $s.loads VALUES (9, 1, 'west')")
        assert (
            succeeded(clone_tables(spark, house.source.name, lake))["loads"].action
            == action
        )
    succeeded(clone_tables(spark, house.name(f"{lake}.$s"), *house.route[2:]))
    metadata = house.describe("$t.loads")

    assert to_multiset(
        inventory(spark, house.name(f"{lake}.$s")).select("object_name")
    ) == {("loads",): 1}
    assert (metadata.options, metadata.properties) == (
        {"compression": "zstd"},
        {"team": "freight"},
    )
    assert have_same_rows(house.table("$s.loads"), house.table("$t.loads"))


def test_table_written_from_a_query_is_replaced_by_a_file_copy(spark, house, lake):
    house.create_loads()
    overrides = Overrides("SELECT DISTINCT id FROM loads")
    target_table = f"{lake}.$s.loads"

    succeeded(rewrite_table(spark, house.name("$s.loads"), lake, overrides=overrides))
    assert house.table(target_table).count() == 5
    succeeded(clone_tables(spark, house.source.name, lake, copy_files=True))
    assert house.files(target_table).keys() == house.files("$s.loads").keys()


def test_external_tables_are_registered_and_recreated_on_schema_drift(
    spark, house, lake, tmp_path
):
    house.create_loads(clauses=f"LOCATION '{tmp_path}'")
    route = (spark, house.source.name, lake, house.source.name)
    succeeded(sync_tables(*route, dry_run=False))

    assert succeeded(align_tables(*route))["loads"].action == "none"
    house.sql("ALTER TABLE $s.loads ADD COLUMN added INT")
    assert succeeded(align_tables(*route))["loads"].action == "recreate"
    assert have_same_rows(house.table("$s.loads"), house.table(f"{lake}.$s.loads"))


def test_clone_preserves_partition_transforms_or_fails(spark, house, lake):
    source_schema = house.name(f"{lake}.$s")
    for name, partition_spec in {
        "daily": "days(seen)",
        "bucketed": "area, bucket(4, id)",
    }.items():
        columns = "(id INT, seen TIMESTAMP, area STRING)"
        house.sql(
            f"CREATE TABLE {source_schema}.{name} {columns} USING parquet PARTITIONED BY ({partition_spec})"
        )

    succeeded(clone_tables(spark, source_schema, lake, house.target.name))
    assert house.describe(f"{lake}.$t.daily").transforms == ("days(seen)",)

    report_df = clone_tables(spark, source_schema, *house.route[2:])
    metadata = house.describe("$t.bucketed")
    assert collect_statuses(report_df) == [("bucketed", "SUCCESS"), ("daily", "FAILED")]
    assert (metadata.partition_columns, metadata.buckets) == (
        ("area",),
        BucketSpec(4, ("id",)),
    )
    assert house.target_names() == ["bucketed"]

    assert (
        "cannot hold"
        in clone_tables(spark, source_schema, lake, "forgetful").first().status_text
    )
    assert inventory(spark, f"{lake}.forgetful").isEmpty()
