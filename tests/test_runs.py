"""Tests for concurrent step execution, side effects and cleanup."""

from contextlib import ExitStack
from pathlib import Path
from threading import Barrier

import pytest

from tableferry import (
    RunLog,
    clone_tables,
    externalize_by_copy,
    externalize_in_place,
    runtime,
)
from tableferry.operators import partitions, register
from tableferry.operators.publish import TableCopy
from tableferry.runs import Outcome, Step, wait_for_previous_steps, run_steps
from tests.support import InjectedFailure, have_same_rows, collect_statuses, succeeded


@pytest.fixture
def second_fails(house, monkeypatch):
    """Create three managed tables and make the copy or registration of ``b`` fail verification."""
    for name in "abc":
        house.create_loads(f"$s.{name}")
    original_verify = TableCopy.verify
    original_complete = register.Registration._complete

    def inject_failure(method):
        def wrapper(operation, *args):
            if operation.source.name.name == "b":
                raise InjectedFailure
            return method(operation, *args)

        return wrapper

    monkeypatch.setattr(TableCopy, "verify", inject_failure(original_verify))
    monkeypatch.setattr(
        register.Registration, "_complete", inject_failure(original_complete)
    )


@pytest.mark.parametrize("job", ["clone", "convert", "swap"])
def test_steps_after_failure_are_not_committed(
    spark, house, second_fails, tmp_path, job
):
    original_metadata = house.describe("$s.c")
    if job == "swap":
        report = externalize_by_copy(
            spark, house.source.name, str(tmp_path), parallel=3
        )
    else:
        run_job = clone_tables if job == "clone" else externalize_in_place
        report = run_job(*house.route, tables="a, b, c", parallel=3)

    assert collect_statuses(report) == [("a", "SUCCESS"), ("b", "FAILED")]
    assert house.target_names() == ([] if job == "swap" else ["a"])
    assert house.describe("$s.c") == original_metadata


def test_steps_run_concurrently_but_commit_in_order(spark, house):
    start_barrier = Barrier(4, timeout=30)
    commit_order = []

    def make_step(name):
        def run():
            start_barrier.wait()
            wait_for_previous_steps()
            commit_order.append(name)
            return Outcome("done")

        return Step(
            "MANAGED", house.source.child(name), house.target.child(name), "test", run
        )

    assert (
        list(succeeded(run_steps(spark, map(make_step, "abcd"), parallel=4)))
        == commit_order
        == [*"abcd"]
    )


def test_run_log_does_not_accumulate_small_files(spark, house):
    names = [house.source.child(f"t{i}") for i in range(300)]
    steps = [
        Step("MANAGED", name, name, "test", lambda: Outcome("done")) for name in names
    ]
    log = RunLog(house.name("$t.statuses"), request_id=1)
    run_steps(spark, steps, log, parallel=4)

    assert (log.read(spark).count(), len(house.files("$t.statuses"))) == (300, 1)


def test_partition_and_full_table_overwrites_run_concurrently(
    spark, house, monkeypatch
):
    write_barrier = Barrier(2, timeout=30)
    original_insert = partitions._insert

    def insert_after_barrier(*args):
        write_barrier.wait()
        original_insert(*args)

    def overwrite(name):
        north_df = house.table("$s.loads").filter("area = 'north'")
        partitions.overwrite(
            house.describe(f"$t.{name}"), north_df, whole_table=name == "whole"
        )

    for name in ("$s.loads", "$t.part", "$t.whole"):
        house.create_loads(name, "PARTITIONED BY (area)")
    monkeypatch.setattr(partitions, "_insert", insert_after_barrier)
    runtime.map_concurrently(spark, overwrite, ["part", "whole"])

    assert have_same_rows(house.table("$s.loads"), house.table("$t.part"))
    assert house.table("$t.whole").count() == 2


def test_materialized_result_survives_intermediate_checkpoint_cleanup(spark):
    checkpoints = []

    def job():
        checkpoints.append(runtime.store(spark.range(3)))
        return checkpoints[0].rows

    assert runtime.materialize_result(spark, job).count() == 3
    assert not Path(checkpoints[0].folder.path.removeprefix("file:")).exists()


def test_overlapping_jobs_keep_their_settings_and_restore_original(spark):
    key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(key)
    with ExitStack() as first, ExitStack() as second:
        first.enter_context(runtime.settings(spark, {key: "3"}))
        second.enter_context(runtime.settings(spark, {key: "5"}))
        first.close()
        assert spark.conf.get(key) == "5"

    assert spark.conf.get(key) == original_value
