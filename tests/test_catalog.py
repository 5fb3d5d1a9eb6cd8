import json

import pytest
from pyspark.sql import functions as F

from tableferry import export_catalog, inventory
from tableferry.names import ObjectName, MigrationRoute, normalize_names
from tableferry.plans.drift import detect_table_drift
from tableferry.plans.queries import schema_assessment
from tableferry.plans.storage import compute_table_sizes
from tableferry.sources import catalog
from tableferry.sources.inventory import column_inventory
from tableferry.sources.storage import list_files
from tests.support import to_multiset


def test_names_are_normalized_and_validated():
    assert normalize_names(" B,a , ,b") == ["a", "b"]
    assert str(ObjectName.parse("Sales.Orders")) == "spark_catalog.sales.orders"
    assert str(MigrationRoute.between("old.sales", "lake", " ").target) == "lake.sales"
    with pytest.raises(ValueError, match="schema"):
        ObjectName.parse("orders")


def test_names_support_quoting_and_case_insensitive_session_catalog():
    name = ObjectName.parse("`my.lake`.`a``b`.Orders")
    assert (name.schema.catalog, name.schema.name, name.name) == (
        "my.lake",
        "a`b",
        "orders",
    )
    assert ObjectName.parse(name.sql) == name
    with pytest.raises(ValueError, match="onto itself"):
        MigrationRoute.between("sales", "SPARK_CATALOG", None).targets(
            [ObjectName.parse("sales.orders")]
        )
    for invalid_name in ("a..b", "a.b.", "a.b.c.d", "`a.b"):
        with pytest.raises(ValueError, match="must be written as"):
            ObjectName.parse(invalid_name)


def test_discovery_filters_by_type_and_name_and_skips_temporary_views(spark, house):
    house.create_loads()
    house.sql(
        "CREATE VIEW $s.big AS SELECT 1 AS one",
        "CREATE TEMPORARY VIEW passing AS SELECT 1",
    )

    def discover_names(*args, **kwargs):
        return [
            table.name.name
            for table in catalog.discover_objects(spark, house.source, *args, **kwargs)
        ]

    assert discover_names() == ["big", "loads"]
    assert discover_names(views=True) == ["big"]
    assert discover_names(" Loads,big", views=False) == ["loads"]
    with pytest.raises(ValueError, match="has no passing"):
        discover_names("loads, passing")
    with pytest.raises(ValueError, match="must not be empty"):
        inventory(spark, " ")
    with pytest.raises(ValueError, match="no schema"):
        inventory(spark, "nowhere")
    spark.catalog.dropTempView("passing")


def test_columns_preserve_types_and_are_not_parsed_as_table_metadata(spark, house):
    house.sql("""CREATE TABLE $s.odd (
            Location STRING COMMENT 'a column (really)', `net(eur)` DECIMAL(12,2), seen TIMESTAMP,
            wait INTERVAL DAY TO SECOND, deep MAP<STRING, ARRAY<STRUCT<a: INT, b: DATE>>>
        ) USING parquet CLUSTER BY (seen)""")
    columns = column_inventory(inventory(spark, house.source)).collect()

    assert [(c.column_name, c.data_type) for c in columns] == house.table(
        "$s.odd"
    ).dtypes
    assert [c.column_name for c in columns if c.is_clustering] == ["seen"]
    assert (columns[0].column_comment, columns[0].table_comment) == (
        "a column (really)",
        None,
    )


def test_describe_text_output_matches_json_output(spark, house):
    house.create_loads(
        clauses="PARTITIONED BY (area) COMMENT 'raw' TBLPROPERTIES (team = 'a, b')"
    )
    text_metadata = catalog.describe_from_text(spark, house.source.child("loads"))
    json_metadata = json.loads(
        house.sql("DESCRIBE TABLE EXTENDED $s.loads AS JSON").first()[0]
    )

    for key in (
        "type",
        "provider",
        "location",
        "comment",
        "partition_columns",
        "table_properties",
    ):
        assert text_metadata[key] == json_metadata[key]


def test_planning_reports_run_on_live_inventories(spark, house):
    house.create_loads(clauses="PARTITIONED BY (area)")
    house.create_loads("$t.loads", using="orc")
    source_df = inventory(spark, house.source, count_rows=True, list_partitions=True)
    target_df = inventory(spark, house.target).withColumn(
        "full_name", F.lit(house.name("$s.loads"))
    )
    files_df = list_files(spark, house.describe("$s.loads").location)

    assert to_multiset(source_df.select("row_count", F.size("known_partitions"))) == {
        (6, 5): 1
    }
    assert detect_table_drift(source_df, target_df).first()[2:] == (
        "format_changed",
        "refuse",
    )
    assert compute_table_sizes(source_df, files_df, None).first().file_count == len(
        house.files("$s.loads")
    )


def test_reports_run_on_exported_catalog(spark, house, tmp_path):
    house.create_loads()
    house.sql("CREATE VIEW $s.all_loads AS SELECT * FROM $s.loads")
    for table, schemas in {"source_objects": "$s", "target_objects": "$s, $t"}.items():
        export_catalog(
            spark, "spark_catalog", f"{tmp_path}/{table}.parquet", house.name(schemas)
        )
    (assessment,) = schema_assessment(spark, str(tmp_path)).collect()

    assert (
        assessment.managed_tables,
        assessment.view_count,
        assessment.objects_in_target,
    ) == (1, 1, 2)
    assert assessment.schema_in_target
    with pytest.raises(ValueError, match="not empty"):
        export_catalog(spark, "spark_catalog", str(tmp_path))
