from functools import partial

import pytest
from pyspark.sql import functions as F

from tableferry import Overrides, RunLog, rewrite_table, rewrite_tables
from tableferry.operators.rewrite import with_storage_paths
from tableferry.reconcile.verify import WriteObserver
from tableferry.runtime import create_local_dataframe, settings
from tableferry.sources.exports import read_table
from tests.support import to_multiset, make_export_df, have_same_rows, succeeded


def run_rewrite(house, table="loads", **kwargs):
    spark, schema, *target = house.route
    return rewrite_table(spark, f"{schema}.{table}", *target, **kwargs)


def test_rewrite_inherits_all_metadata_except_location(house, tmp_path):
    house.create_loads(
        using="orc",
        clauses=f"""OPTIONS (compression 'zlib') PARTITIONED BY (area) LOCATION '{tmp_path}'
                    COMMENT "carrier's (raw)" TBLPROPERTIES (team = 'freight')""",
    )
    succeeded(run_rewrite(house))
    source = house.describe("$s.loads")
    target = house.describe("$t.loads")

    for attribute in ("provider", "options", "partition_columns", "comment"):
        assert getattr(target, attribute) == getattr(source, attribute)
    assert (target.object_type, target.properties) == ("MANAGED", {"team": "freight"})
    assert source.properties["upgraded_to"] == str(target.name)
    assert have_same_rows(house.table("$s.loads"), house.table("$t.loads"))


def test_overrides_fully_replace_format_options_and_layout(house, tmp_path):
    house.create_loads(
        using="csv", clauses="OPTIONS (header 'true', sep ';') CLUSTER BY (id)"
    )
    overrides = Overrides(None, "Parquet", {"compression": "zstd"}, ["AREA"])
    succeeded(
        run_rewrite(
            house, overrides=overrides, location=str(tmp_path), target_table="typed"
        )
    )
    target = house.describe("$t.typed")

    assert (target.provider, target.options) == ("parquet", {"compression": "zstd"})
    assert (target.partition_columns, target.clustering_columns) == (("area",), ())
    assert (target.object_type, target.location) == ("EXTERNAL", f"file:{tmp_path}")
    assert have_same_rows(house.table("$s.loads"), house.table("$t.typed"))


@pytest.mark.parametrize("file_format", ["orc", "json", "csv"])
def test_format_conversion_preserves_values(spark, house, export_folder, file_format):
    source_df = read_table(spark, export_folder, "shipments")
    if file_format == "csv":
        source_df = source_df.drop("seal", "tags", "attrs", "parcel")
    source_df.write.saveAsTable(house.name("$s.loads"))
    succeeded(run_rewrite(house, overrides=Overrides(file_format=file_format)))

    assert have_same_rows(source_df, house.table("$t.loads"))


def test_csv_preserves_quotes_separators_and_line_breaks(spark, house):
    values = ['a"b', '"', "a,b;c", "a\\", '\\"', "x\r\ny", "x\ry", "\n", " a ", "#"]
    values += ["null", "\\N", "", None]
    source_df = create_local_dataframe(
        spark, ({"a": value, "b": value} for value in values), "a string, b string"
    )
    source_df.write.saveAsTable(house.name("$s.loads"))
    succeeded(
        run_rewrite(
            house, overrides=Overrides(file_format="csv", options={"header": "true"})
        )
    )

    assert have_same_rows(source_df, house.table("$t.loads"))


@pytest.mark.parametrize(
    ("overrides", "message"),
    [
        (Overrides(file_format="csv"), "csv cannot hold the columns tags"),
        (
            Overrides(None, "json", {"timestampNTZFormat": "yyyy-MM-dd"}),
            "values differ",
        ),
        (Overrides(partition_by=["nowhere"]), "cannot partition by nowhere"),
        (Overrides("SELECT nowhere FROM loads"), "UNRESOLVED_COLUMN"),
    ],
)
def test_invalid_or_lossy_rewrite_fails_without_side_effects(house, overrides, message):
    house.sql(
        """CREATE TABLE $s.loads USING parquet AS
           SELECT array(1) AS tags, TIMESTAMP_NTZ'2024-03-10 02:30:00.000001' AS seen"""
    )
    status = run_rewrite(house, overrides=overrides).first()

    assert (status.status_code, message in status.status_text) == ("FAILED", True)
    assert house.target_names() == []
    assert house.describe("$s.loads").properties == {}


def test_query_override_is_verified_against_query_result(spark, house):
    house.create_loads(clauses="PARTITIONED BY (area) COMMENT 'raw'")
    query = "SELECT id, count(*) AS copies FROM loads WHERE amount > 10 GROUP BY id"
    report = succeeded(run_rewrite(house, overrides=Overrides(query)))

    assert report["loads"].target_rows == 2
    assert to_multiset(house.table("$t.loads")) == to_multiset([(1, 2), (4, 1)])
    assert house.describe("$t.loads").comment == "raw"
    assert spark.catalog.currentDatabase() == "default"


@pytest.mark.parametrize("file_format", ["orc", "json"])
@pytest.mark.parametrize(
    ("condition", "rows"), [("true", 6), ("id < 0", 0), ("false", 0)]
)
def test_nondeterministic_query_is_evaluated_once(house, file_format, condition, rows):
    house.create_loads()
    query = (
        f"SELECT *, uuid() AS ticket, now() AS moved_at FROM loads WHERE {condition}"
    )
    overrides = Overrides(query, file_format, partition_by=["area"])

    assert (
        succeeded(run_rewrite(house, overrides=overrides))["loads"].target_rows == rows
    )


def test_empty_string_becomes_null_in_partition_column(house):
    house.sql("CREATE TABLE $s.loads USING parquet AS SELECT 1 AS id, '' AS area")
    succeeded(
        run_rewrite(
            house, overrides=Overrides(file_format="orc", partition_by=["area"])
        )
    )
    assert to_multiset(house.table("$t.loads")) == {(1, None): 1}


def test_clustering_range_partitions_files_and_splits_skewed_key(spark, house):
    house.sql(
        "CREATE TABLE $s.loads (id BIGINT, account BIGINT) USING parquet CLUSTER BY (account)",
        "INSERT INTO $s.loads SELECT id, if(id % 2 = 0, 50, id * 7 % 100) FROM range(8000)",
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        succeeded(run_rewrite(house))
    per_file = house.table("$t.loads").groupBy("_metadata.file_name")
    ranges = sorted(
        row[1:] for row in per_file.agg(F.min("account"), F.max("account")).collect()
    )

    assert house.describe("$t.loads").clustering_columns == ("account",)
    assert all(
        previous[1] <= current[0] for previous, current in zip(ranges, ranges[1:])
    )
    assert sum(low <= 50 <= high for low, high in ranges) >= 3


def test_each_table_is_rewritten_to_its_own_directory(house, tmp_path):
    house.create_loads("$s.a")
    house.create_loads("$s.b")
    overrides = Overrides(lambda df: df.distinct(), file_format="xml")
    report = succeeded(
        rewrite_tables(*house.route, overrides=overrides, location=str(tmp_path))
    )

    assert [row.target_rows for row in report.values()] == [5, 5]
    assert house.describe("$t.b").location == f"file:{tmp_path}/b"


def test_restart_skips_completed_table_directories(house, tmp_path):
    kwargs = {"location": str(tmp_path), "log": RunLog(house.name("$t.log"), 1)}
    house.create_loads("$s.a")
    succeeded(rewrite_tables(*house.route, **kwargs))
    house.create_loads("$s.b")

    assert list(succeeded(rewrite_tables(*house.route, **kwargs))) == ["b"]


def test_rewrite_resolves_mount_paths_in_column_values(spark, house):
    house.sql("""CREATE TABLE $s.loads USING parquet AS SELECT * FROM VALUES
           ('dbfs:/mnt/a/eu/x%20y+z'), ('dbfs:/mnt/a2/x'), ('s3://b/x%20y'), (''), (NULL)
           AS v(scan)""")
    mounts_df = make_export_df(
        spark,
        "mounts",
        {"mount_point": "/mnt/a", "mount_source": "s3://a/"},
        {"mount_point": "/mnt/a/eu", "mount_source": "s3://eu"},
    )
    query = partial(
        with_storage_paths, column="scan", mounts=mounts_df, outcome_column="outcome"
    )
    succeeded(run_rewrite(house, overrides=Overrides(query)))

    assert to_multiset(house.table("$t.loads")) == to_multiset(
        [
            ("s3://eu/x y+z", "mounted"),
            ("dbfs:/mnt/a2/x", "unresolved"),
            ("s3://b/x%20y", "direct"),
            ("", "no_path"),
            (None, "no_path"),
        ]
    )


def test_double_counted_observed_rows_do_not_fail_valid_copy(house, monkeypatch):
    house.create_loads()
    original_watch = WriteObserver.watch

    def observe_rows_twice(observer, df):
        original_watch(observer, df.union(df)).collect()
        return df

    monkeypatch.setattr(WriteObserver, "watch", observe_rows_twice)
    assert succeeded(run_rewrite(house))["loads"].target_rows == 6


def test_external_rewrite_can_rerun_at_same_location(spark, house, tmp_path):
    house.create_loads()
    for partition_column in ("area", "id"):
        overrides = Overrides(partition_by=[partition_column])
        succeeded(run_rewrite(house, overrides=overrides, location=str(tmp_path)))

    assert (house.target_names(), spark.read.parquet(str(tmp_path)).count()) == (
        ["loads"],
        6,
    )
    assert have_same_rows(house.table("$s.loads"), house.table("$t.loads"))


def test_inherited_codec_unsupported_by_target_format_fails_fast(house):
    house.create_loads(using="orc", clauses="OPTIONS (compression 'zlib')")
    with pytest.raises(ValueError, match="parquet has no codec zlib"):
        run_rewrite(house, overrides=Overrides(file_format="parquet"))


def test_upgrade_notice_is_prepended_once_to_source_comment_only(house):
    house.create_loads(clauses='COMMENT "carrier\'s\\nloads"')
    for target in ("first", "second"):
        succeeded(run_rewrite(house, target_table=target, stamp_comment=True))
    notice, _, original_comment = house.describe("$s.loads").comment.partition("\n")

    assert notice.startswith(house.name("Upgraded to spark_catalog.$t.second by "))
    assert original_comment == house.describe("$t.second").comment == "carrier's\nloads"
