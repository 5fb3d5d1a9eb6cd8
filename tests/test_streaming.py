from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tableferry import MigrationError, clone_tables
from tableferry.operators import ddl, file_copy, partitions
from tableferry.runtime import create_local_dataframe
from tableferry.sources import storage
from tableferry.sources.exports import SCHEMAS
from tableferry.streaming import monitor, writers
from tableferry.streaming.commits import Appender, Upserter
from tableferry.streaming.loader import (
    get_load_history,
    load_new_files,
    get_rejected_files,
)
from tests.support import InjectedFailure, to_multiset, fail_on_nth_call, succeeded

LOADS_SCHEMA = "id bigint, amount decimal(9,2), seen int"


class LandingFolder:
    """A streaming source directory where each delivery writes one file, read as one micro-batch."""

    def __init__(self, spark, base_dir, schema=LOADS_SCHEMA):
        self.spark, self.schema = spark, schema
        self.folder = base_dir / "landing"
        self.checkpoint = str(base_dir / "checkpoint")
        self.folder.mkdir()
        self.stream = writers.read_file_stream(
            spark, str(self.folder), schema, files_per_batch=1
        )

    def deliver(self, *rows):
        records = (
            r if isinstance(r, dict) else dict(zip(self.stream.columns, r))
            for r in rows
        )
        rows = create_local_dataframe(self.spark, records, self.schema)
        rows.coalesce(1).write.parquet(str(self.folder), mode="append")


def cut_over(writer, house):
    return writer.cut_over(house.name("$s.loads"), *house.route[2:])


def fail_after_each_batch(writer):
    def failing_sink(*args):
        writer.sink(*args)
        raise InjectedFailure

    return replace(writer, sink=failing_sink)


def test_append_writer_resumes_on_clone_without_modifying_source(
    spark, house, tmp_path
):
    feed = LandingFolder(spark, tmp_path)
    writer = writers.build_append_writer(
        feed.stream, feed.checkpoint, partition_by=["seen"]
    )
    feed.deliver((1, None, 1), (1, None, 1))
    writer.drain(house.name("$s.loads"))
    feed.deliver((1, None, 1), (2, None, None))
    with pytest.raises(StreamingQueryException):
        fail_after_each_batch(writer).drain(house.name("$s.loads"))
    feed.deliver((3, None, 0))
    source_files = house.files("$s.loads")
    cut_over(writer, house)

    assert to_multiset(house.table("$t.loads")) == {
        (1, None, 1): 3,
        (2, None, None): 1,
        (3, None, 0): 1,
    }
    assert house.files("$s.loads") == source_files


@pytest.mark.parametrize("resume_on", ["$s.loads", "$t.loads"])
@pytest.mark.parametrize(
    ("module", "step", "number"),
    [
        (ddl, "set_properties", 1),
        (file_copy, "move_files", 1),
        (storage, "move", 3),
        (ddl, "set_properties", 2),
    ],
    ids=["before the note", "before the files", "between files", "after the files"],
)
def test_append_is_exactly_once_after_failure_at_any_step(
    spark, house, monkeypatch, module, step, number, resume_on
):
    house.create_loads(clauses="PARTITIONED BY (area)")
    house.create_loads("$s.batch")
    batch_df = house.table("$s.batch")
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        fail_on_nth_call(patch, module, step, number)
        if module is storage:
            patch.setitem(file_copy._ARROW_SCHEMES, "file", "only for Hadoop")
        Appender(spark, house.source.child("loads"), "writer").write(0, batch_df)
    succeeded(clone_tables(*house.route, tables="loads"))
    for _ in range(2):
        Appender(spark, house.describe(resume_on).name, "writer").write(0, batch_df)

    assert to_multiset(house.table(resume_on)) == to_multiset(batch_df) + to_multiset(
        batch_df
    )


@pytest.mark.parametrize(
    ("is_external", "module", "step", "number"),
    [
        (False, ddl, "set_properties", 1),
        (False, partitions, "point_partitions", 1),
        (False, partitions, "overwrite", 1),
        (False, partitions, "point_partitions", 2),
        (False, ddl, "set_properties", 2),
        (True, partitions, "overwrite", 1),
        (True, ddl, "set_properties", 2),
    ],
)
def test_upsert_is_exactly_once_after_failure_at_any_step(
    spark, house, monkeypatch, tmp_path, is_external, module, step, number
):
    location_clause = f"LOCATION '{tmp_path}/source'" if is_external else ""
    house.sql(
        f"CREATE TABLE $s.loads (id INT, total LONG) USING orc PARTITIONED BY (odd INT) {location_clause}",
        "INSERT INTO $s.loads VALUES (1, 10, 1), (3, 30, 1), (2, 20, 0)",
    )
    values_sql = "(1, 1L, 1), (1, 1L, 1), (5, 5L, 1), (NULL, 4L, NULL)"
    batch_df = house.sql(f"VALUES {values_sql} AS v(id, total, odd)")

    def build_upserter(schema):
        def sum_totals(df):
            return df.groupBy("id", "odd").agg(F.sum("total").alias("total"))

        return Upserter(spark, schema.child("loads"), "writer", ["id"], sum_totals)

    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        fail_on_nth_call(patch, module, step, number)
        build_upserter(house.source).write(0, batch_df)
    succeeded(
        clone_tables(
            *house.route, location=f"{tmp_path}/clone" if is_external else None
        )
    )
    even_files = {
        file: mtime
        for file, mtime in house.files("$t.loads").items()
        if "odd=0" in file
    }
    build_upserter(house.target).write(0, batch_df)

    expected_totals = [(1, 12), (2, 20), (3, 30), (5, 5), (None, 4)]
    assert to_multiset(house.table("$t.loads").drop("odd")) == to_multiset(
        expected_totals
    )
    assert even_files.items() < house.files("$t.loads").items()
    build_upserter(house.source).write(0, batch_df)
    assert to_multiset(house.table("$s.loads").drop("odd")) == to_multiset(
        expected_totals
    )
    assert house.source_names() == ["loads"]


def test_upsert_rewrites_only_affected_partition_and_keeps_rows_visible(
    spark, house, monkeypatch
):
    initial_df = spark.range(1000).select(
        "id", F.lit(0).alias("version"), writers.range_partition_column("id", 100)
    )
    initial_df.write.saveAsTable(house.name("$s.loads"), partitionBy="range_of_100")
    files_before = house.files("$s.loads")
    row_counts = []

    def record_row_count_after(func):
        def wrapper(*args, **kwargs):
            func(*args, **kwargs)
            row_counts.append(spark.newSession().table(house.name("$s.loads")).count())

        return wrapper

    def get_latest_versions(df):
        return df.groupBy("id", "range_of_100").agg(F.max("version").alias("version"))

    for name in ("add_partitions", "point_partitions", "overwrite"):
        monkeypatch.setattr(
            partitions, name, record_row_count_after(getattr(partitions, name))
        )
    batch_df = initial_df.filter("id >= 996").withColumn("version", F.lit(1))
    Upserter(
        spark, house.source.child("loads"), "writer", ["id"], get_latest_versions
    ).write(0, batch_df)

    files_after = house.files("$s.loads")
    changed_partitions = {
        file.partition("/")[0] for file, _ in files_before.items() ^ files_after.items()
    }
    assert (set(row_counts), changed_partitions) == ({1000}, {"range_of_100=9"})
    assert house.table("$s.loads").filter("version = 1").count() == 4


def test_file_moves_run_in_tasks_and_are_idempotent(spark, house, monkeypatch):
    house.create_loads(clauses="PARTITIONED BY (area)")
    house.create_loads("$s.batch")
    move_files = file_copy.move_files
    monkeypatch.delattr(storage, "move")
    monkeypatch.setattr(
        file_copy,
        "move_files",
        lambda files, *args: move_files(files.union(files), *args),
    )
    Appender(spark, house.source.child("loads"), "writer").write(
        0, house.table("$s.batch")
    )

    assert house.table("$s.loads").count() == 12


def test_append_rejects_clone_with_missing_batches(spark, house):
    house.create_loads()
    succeeded(clone_tables(*house.route))
    batch_df = house.table("$t.loads")
    Appender(spark, house.source.child("loads"), "writer").write(0, batch_df)
    clone_appender = Appender(spark, house.target.child("loads"), "writer")

    with pytest.raises(MigrationError, match="lacks batches 0 to 0"):
        clone_appender.write(1, batch_df)
    succeeded(clone_tables(*house.route))
    assert clone_appender.last_batch() == 0


def test_late_arriving_older_version_is_ignored_after_cutover(spark, house, tmp_path):
    feed = LandingFolder(spark, tmp_path)
    partition_col = writers.hash_partition_column(["id"], 2)
    order_by = ["seen", "amount"]
    writer = writers.build_latest_version_writer(
        feed.stream, feed.checkpoint, ["id"], order_by, partition_col
    )
    feed.deliver((1, None, 5), (2, Decimal(1), 1), (None, Decimal(1), None))
    writer.drain(house.name("$s.loads"))
    feed.deliver((1, Decimal(9), 4), (2, Decimal(2), 1), (2, None, 1), (None, None, 0))
    cut_over(writer, house)

    latest_df = house.table("$t.loads").drop("shard_of_2")
    assert to_multiset(latest_df) == to_multiset(
        [(1, None, 5), (2, 2, 1), (None, None, 0)]
    )


def test_running_totals_are_not_double_counted_after_cutover(spark, house, tmp_path):
    feed = LandingFolder(spark, tmp_path)
    partition_col = F.expr("id div 10").alias("block")
    writer = writers.build_running_totals_writer(
        feed.stream, feed.checkpoint, ["id"], "amount", "seen", partition_col
    )
    feed.deliver((1, Decimal("9999999.99"), 5), (20, None, None), (None, Decimal(1), 1))
    with pytest.raises(StreamingQueryException):
        fail_after_each_batch(writer).drain(house.name("$s.loads"))
    feed.deliver((1, Decimal("0.01"), 2), (None, None, 3))
    cut_over(writer, house)

    totals_df = house.table("$t.loads").drop("block")
    assert to_multiset(totals_df) == to_multiset(
        [(1, 2, 10_000_000, 5), (20, 1, None, None), (None, 2, 1, 3)]
    )


def report(report_id, name, status, hour, **extra_fields):
    return {
        "report_id": report_id,
        "source_name": name,
        "status_code": status,
        "finished_at": datetime(2024, 3, 10, hour, 30),
        **extra_fields,
    }


def test_status_writer_counts_each_report_once_after_failure(spark, house, tmp_path):
    feed = LandingFolder(spark, tmp_path, SCHEMAS["sync_reports"])
    writer = monitor.build_object_status_writer(
        feed.stream, feed.checkpoint, house.name("$t.rejects")
    )
    latest_report = report(2, "a", "SUCCESS", 5)
    invalid_report = report(3, None, "FAILED", 1)
    dry_run_report = report(4, "a", "SUCCESS", 9, command_code="DRY_RUN_SUCCESS")
    feed.deliver(latest_report, latest_report, invalid_report, dry_run_report)
    with pytest.raises(StreamingQueryException):
        fail_after_each_batch(writer).drain(house.name("$t.statuses"))
    feed.deliver(latest_report, invalid_report, report(1, "a", "FAILED", 4))
    writer.drain(house.name("$t.statuses"))

    statuses_df = house.table("$t.statuses").select(
        "source_name", "report_id", "attempts", "failures"
    )
    assert to_multiset(statuses_df) == {("a", 2, 2, 1): 1}
    assert to_multiset(house.table("$t.rejects").select("report_id")) == {(3,): 1}


def test_writes_one_file_per_shard_across_tasks_and_batches(spark, house, tmp_path):
    feed = LandingFolder(spark, tmp_path, SCHEMAS["sync_reports"])
    for start in (0, 100):
        feed.deliver(
            *(report(n, f"table {n}", "SUCCESS", 1) for n in range(start, start + 100))
        )
    writer = monitor.build_object_status_writer(
        feed.stream, feed.checkpoint, house.name("$t.rejects"), 3
    )
    writer.drain(house.name("$t.statuses"))

    assert (house.table("$t.statuses").count(), len(house.files("$t.statuses"))) == (
        200,
        3,
    )


def test_hourly_outcomes_include_late_reports_and_drop_duplicates(
    spark, house, tmp_path
):
    feed = LandingFolder(spark, tmp_path, SCHEMAS["sync_reports"])
    duplicate_report = report(1, "a", "SUCCESS", 2, target_rows=7)
    feed.deliver(duplicate_report, report(2, "b", "SUCCESS", 23))
    feed.deliver(duplicate_report, report(3, "c", "FAILED", 2, target_rows=100))
    feed.deliver(duplicate_report)
    monitor.build_hourly_outcomes_writer(feed.stream, feed.checkpoint).drain(
        house.name("$t.hourly")
    )

    assert to_multiset(house.table("$t.hourly").drop("month")) == to_multiset(
        [
            (datetime(2024, 3, 10, 2), None, 2, 1, 0.5, 7),
            (datetime(2024, 3, 10, 23), None, 1, 0, 0.0, 0),
        ]
    )


@pytest.fixture
def landing(house, tmp_path):
    """Create an empty ``$s.loads`` table and return a function that writes one-row JSON files."""
    house.sql("CREATE TABLE $s.loads (id INT) USING parquet")

    def write_json_files(*file_names):
        for name in file_names:
            (tmp_path / name).write_text('{"id": 1}\n')

    return write_json_files


def test_clone_preserves_load_history(spark, house, landing, tmp_path):
    def load(table):
        return load_new_files(
            spark, str(tmp_path), house.name(table), "json", files_per_load=2
        )

    landing("a.json", "b [1] 100%+.json")
    assert load("$s.loads") == 2
    assert list(succeeded(clone_tables(*house.route, target_table="moved"))) == [
        "loads"
    ]
    landing("c.json", "d*.json", "de.json")

    assert [load("$t.moved"), load("$t.moved")] == [3, 0]
    assert (house.table("$s.loads").count(), house.table("$t.moved").count()) == (2, 5)
    history_df = get_load_history(spark, house.name("$t.moved"))
    assert to_multiset(history_df.select("load_no")) == {(0,): 2, (1,): 2, (2,): 1}


def test_failed_load_is_retried_on_clone(spark, house, landing, tmp_path, monkeypatch):
    landing("a.json", "b.json")
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        fail_on_nth_call(patch, Appender, "write", 2)
        load_new_files(spark, str(tmp_path), house.name("$s.loads"), "json")
    succeeded(clone_tables(*house.route))
    load_new_files(spark, str(tmp_path), house.name("$t.loads"), "json")

    assert (house.table("$s.loads").count(), house.table("$t.loads").count()) == (0, 2)


def test_malformed_file_is_rejected_until_modified(spark, house, landing, tmp_path):
    def load(**kwargs):
        table = house.name("$s.loads")
        loaded_count = load_new_files(spark, str(tmp_path), table, "json", **kwargs)
        rejected_files = {
            row.file_uri[-6:] for row in get_rejected_files(spark, table).collect()
        }
        return (
            loaded_count,
            rejected_files,
            get_load_history(spark, table).count(),
            spark.table(table).count(),
        )

    landing("a.json", "c.json")
    # Synthetic test data with a deliberately truncated record.
    (tmp_path / "b.json").write_text('{"id": 1}\n{"id": ')

    assert load() == (2, {"b.json"}, 2, 2)
    assert load() == load(retry_rejected=True) == (0, {"b.json"}, 2, 2)
    landing("b.json")
    assert load() == (1, set(), 3, 3)
