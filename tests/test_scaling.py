"""Tests for query plan properties that only matter on large or skewed data."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tableferry.functions.joins import fan_out, lookup, bloom_semi_join
from tableferry.operators import partitions
from tableferry.operators.publish import TableCopy
from tableferry.plans import queries as plans
from tableferry.plans import views
from tableferry.reconcile import queries as reconcile
from tableferry.runtime import (
    map_concurrently,
    scratch_scope,
    settings,
    get_checkpoint_dir,
    store,
)
from tableferry.sources.storage import is_missing_or_empty
from tests.support import InjectedFailure, to_multiset, make_export_df

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_max_partition_fraction(df):
    """Return the fraction of rows in the largest Spark partition."""
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_lookup_against_aggregate_splits_skewed_key(spark):
    skewed_df = spark.range(0, 90_000, 1, 16).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id)"
    )
    counts_df = skewed_df.groupBy("key").count()

    with settings(spark, NO_BROADCAST_CONF):
        assert get_max_partition_fraction(skewed_df.join(counts_df, "key")) > 0.33
        assert get_max_partition_fraction(lookup(skewed_df, counts_df, "key")) < 0.1


def test_fan_out_matches_inner_join_and_balances_partitions(spark):
    left_df = spark.range(200).selectExpr(
        "if(id < 100, 0, nullif(id, 150)) AS key", "id AS a"
    )
    right_df = spark.range(300).selectExpr(
        "if(id < 120, 0, nullif(id, 160)) AS key", "id AS b"
    )

    with settings(spark, NO_BROADCAST_CONF):
        joined_df = fan_out(left_df, right_df, ["key"], ("a", "b"), part_rows=20)
        assert to_multiset(joined_df) == to_multiset(left_df.join(right_df, "key"))
        assert get_max_partition_fraction(joined_df) < 0.2


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000).selectExpr(
        "id < 10000 AS is_wanted", "xxhash64(id) AS hashed"
    )
    filtered_df = bloom_semi_join(df, df.filter("is_wanted"), "hashed", words=1000)
    counts = dict(filtered_df.groupBy("is_wanted").count().collect())

    assert counts[True] == 10_000
    assert counts[False] < 90_000 / 12


def test_simple_arrays_and_maps_are_hashed_without_lambdas(spark, data_root, plan_of):
    assert "lambda" not in plan_of(
        reconcile.content_fingerprint(spark, f"{data_root}/sf0.001")
    )


def test_dependents_of_wide_view_are_not_joined_to_its_base_tables(spark, monkeypatch):
    def make_object(name, object_type, view_text=None):
        name_fields = {"full_name": f"s.{name}", "schema_name": "s"}
        return name_fields | {"object_type": object_type, "view_text": view_text}

    source_df = make_export_df(
        spark,
        "source_objects",
        make_object("wide", "VIEW", " ".join(f"JOIN t{n}" for n in range(300))),
        *(make_object(f"t{n}", "MANAGED") for n in range(300)),
        *(make_object(f"v{n}", "VIEW", "FROM wide") for n in range(300)),
    )
    join_row_counts = []
    original_fan_out = views.graph.fan_out

    def fan_out_spy(*args):
        join_row_counts.append(original_fan_out(*args).count())
        return original_fan_out(*args)

    monkeypatch.setattr(views.graph, "fan_out", fan_out_spy)
    blockers_df = views.find_view_blockers(source_df, source_df.limit(0))

    assert to_multiset(blockers_df.select("unmigrated_tables")) == {(300,): 301}
    assert join_row_counts == [300]


def test_copy_shuffles_only_when_partitioning_changes(house, plan_of):
    house.create_loads(clauses="PARTITIONED BY (area)")
    table = house.describe("$s.loads")
    df = house.table("$s.loads")
    table_by_id = replace(table, partition_columns=("id",))

    assert "Exchange" not in plan_of(TableCopy(table, table, df).arranged())
    assert "REBALANCE_PARTITIONS_BY_COL" in plan_of(
        TableCopy(table, table_by_id, df).arranged()
    )


def test_partition_filter_uses_catalog_partition_pruning(house, plan_of):
    house.create_loads(clauses="PARTITIONED BY (amount, area)")
    partition_values = {
        ("10.50", "north"),
        ("-3.00", None),
        ("200.00", "north"),
        (None, "007"),
    }
    predicate = partitions.build_partition_filter(
        house.describe("$s.loads"), partition_values
    )
    filtered_df = house.table("$s.loads").filter(predicate)

    assert ") Filter" not in plan_of(filtered_df)
    assert sorted(row.id for row in filtered_df.collect()) == [1, 1, 3]


def test_reports_avoid_unnecessary_reads_and_shuffles(spark, data_root, plan_of):
    export_dir = f"{data_root}/sf0.001"
    quantiles_plan = plan_of(reconcile.approx_quantile_compare(spark, export_dir))
    locations_plan = plan_of(plans.resolve_locations(spark, export_dir))

    assert "ReadSchema: struct<depot:int,amount:decimal(12,2)>" in quantiles_plan
    assert "PushedFilters: [In(object_type" in locations_plan
    assert "Exchange" not in locations_plan
    assert (
        plan_of(reconcile.content_fingerprint(spark, export_dir)).count(") Exchange")
        == 1
    )


def test_store_writes_to_checkpoint_directory(spark):
    checkpoint = store(spark.range(3), count=F.count("*"))

    assert checkpoint.figures == {"count": 3}
    assert (
        get_checkpoint_dir(spark).removeprefix("file:")
        in checkpoint.rows.inputFiles()[0]
    )


def test_scratch_scope_deletes_only_checkpoints_created_by_its_threads(spark):
    outer_checkpoint = store(spark.range(1))
    with pytest.raises(InjectedFailure), scratch_scope():
        inner_checkpoints = map_concurrently(
            spark, lambda size: store(spark.range(size)), [1, 2]
        )
        raise InjectedFailure

    assert all(
        is_missing_or_empty(spark, checkpoint.folder.path)
        for checkpoint in inner_checkpoints
    )
    assert outer_checkpoint.rows.count() == 1
