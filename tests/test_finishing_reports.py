"""Tests for the reports that finalize a migration, using hand-written expected results."""

import json
from datetime import datetime

import pytest

from tableferry.history.progress import find_missing_targets
from tableferry.plans.jobs import plan_parameter_changes
from tableferry.plans.requests import build_work_items
from tableferry.plans.retirement import assess_table_retirement
from tableferry.plans.views import extract_function_references
from tableferry.sources.job_exports import get_readable_jobs, get_unreadable_jobs
from tests.support import to_multiset, make_export_df


def table(name, columns="ab", object_type="MANAGED", **others):
    return {
        "full_name": f"s.{name}",
        "schema_name": "s",
        "object_name": name,
        "object_type": object_type,
        "provider": "parquet",
        "column_defs": [{"col_name": column, "data_type": "int"} for column in columns],
        **others,
    }


def view(name, from_table):
    return table(name, object_type="VIEW", view_text=f"SELECT * FROM {from_table}")


def make_job_record(job_id, *parameters, paused=False, text=None):
    settings = {
        "schedule": {"pause_status": "PAUSED" if paused else "UNPAUSED"},
        "tasks": [{"parameters": parameters}],
    }
    settings_json = json.dumps(settings) if text is None else text
    return {
        "job_id": job_id,
        "exported_at": datetime(2024, 3, 1),
        "settings_json": settings_json,
    }


def make_function_records(function_id, *lines):
    return [
        {"function_id": function_id, "line_no": line_no, "function_desc": line}
        for line_no, line in enumerate(lines)
    ]


@pytest.fixture
def functions(spark):
    return make_export_df(
        spark,
        "function_lines",
        *make_function_records(
            1,
            "Function: s.f",
            "Body: SELECT 1 FROM called JOIN s.for_function JOIN gone",
        ),
        *make_function_records(2, "Body: SELECT 1 FROM maybe_called"),
        *make_function_records(
            3, "Function: s.p", "Language: Python", "Body: from free import x"
        ),
    )


def test_table_is_retirable_only_if_in_sync_without_blocking_dependents(
    spark, functions
):
    names = "free deep called maybe_called behind_function run behind_job still_named host".split()
    views = [
        view("done", "free"),
        view("inner", "deep"),
        view("middle", "inner"),
        view("for_function", "behind_function"),
        view("for_job", "behind_job"),
    ]
    source = [table(name, storage_location=f"s3://old/{name}") for name in names]
    source += [table("absent"), table("narrowed"), *views, view("unmigrated", "middle")]
    target = [*map(table, names), table("narrowed", "a"), *views]
    target += [view("stray", "hive_metastore.s.still_named")]
    target += [
        table("guest", object_type="EXTERNAL", storage_location="s3://old/host/guest")
    ]
    jobs = [
        make_job_record(1, "s.run", "hive_metastore.s.for_job"),
        make_job_record(2, "s.free", paused=True),
    ]
    report_df = assess_table_retirement(
        make_export_df(spark, "source_objects", *source),
        make_export_df(spark, "target_objects", *target),
        None,
        make_export_df(spark, "job_exports", *jobs),
        functions,
    )

    assert {row[0]: row[1:] for row in report_df.collect()} == {
        "s.free": ("in_sync", 0, 0, 0, 0, True),
        "s.absent": ("missing", 0, 0, 0, 0, False),
        "s.narrowed": ("schema_changed", 0, 0, 0, 0, False),
        "s.deep": ("in_sync", 1, 0, 0, 0, False),
        "s.called": ("in_sync", 0, 1, 0, 0, False),
        "s.maybe_called": ("in_sync", 0, 1, 0, 0, False),
        "s.behind_function": ("in_sync", 1, 0, 0, 0, False),
        "s.run": ("in_sync", 0, 0, 1, 0, False),
        "s.behind_job": ("in_sync", 1, 0, 0, 0, False),
        "s.still_named": ("in_sync", 1, 0, 0, 0, False),
        "s.host": ("in_sync", 0, 0, 0, 1, False),
    }


def test_function_references_are_extracted_even_without_a_function_name(
    spark, functions
):
    source_df = make_export_df(
        spark, "source_objects", table("called"), view("for_function", "called")
    )
    target_df = make_export_df(spark, "target_objects", table("called"))

    assert to_multiset(
        extract_function_references(functions, source_df, target_df)
    ) == to_multiset(
        [
            (1, "s.called", "MANAGED", True),
            (1, "s.for_function", "VIEW", False),
            (1, "s.gone", "MISSING", False),
            (2, "maybe_called", "UNRESOLVED", False),
        ]
    )


def test_job_settings_must_be_a_single_valid_json_object(spark):
    # Synthetic settings that are deliberately malformed.
    malformed = [
        '{"name":"a"}]',
        '{"name":"a"}] junk',
        '{},{"name":"b"}]',
        '{"name":',
        "{} {}",
    ]
    malformed += ["[]", ""]
    jobs = [
        make_job_record(job_id, text=text)
        for job_id, text in enumerate([" {} ", *malformed])
    ]
    exports_df = make_export_df(
        spark, "job_exports", *jobs, make_job_record(99) | {"settings_json": None}
    )

    assert to_multiset(get_readable_jobs(exports_df).select("job_id")) == {(0,): 1}
    assert to_multiset(
        get_unreadable_jobs(exports_df).select("job_id", "problem")
    ) == to_multiset(
        [
            *((index + 1, "invalid_json") for index in range(len(malformed))),
            (99, "no_settings"),
        ]
    )


def test_job_parameters_map_to_post_migration_values(spark):
    parameters = [
        "--quiet",
        "Hive_Metastore.s.moved",
        "s.waiting",
        "dbfs:/mnt/a/x",
        "dbfs:/tmp/x",
    ]
    changes_df = plan_parameter_changes(
        make_export_df(spark, "job_exports", make_job_record(1, *parameters)),
        make_export_df(spark, "source_objects", table("moved"), table("waiting")),
        make_export_df(spark, "target_objects", table("moved")),
        make_export_df(
            spark, "mounts", {"mount_point": "/mnt/a", "mount_source": "s3://a"}
        ),
    )

    assert to_multiset(
        changes_df.select("parameter_no", "kind", "new_value", "ready")
    ) == to_multiset(
        [
            (2, "object", "lake.s.moved", True),
            (3, "object", "lake.s.waiting", False),
            (4, "path", "s3://a/x", True),
            (5, "path", None, False),
        ]
    )


def test_target_is_reported_missing_only_after_a_successful_migration(spark):
    attempts = [
        ("lake.s.there", "SUCCESS", None),
        ("lake.s.gone", "SUCCESS", None),
        ("Lake.s.Gone", "SUCCESS", "SUCCESS"),
        ("lake.s.failed", "FAILED", None),
        ("lake.s.tried", "SUCCESS", "DRY_RUN_SUCCESS"),
        ("other.s.gone", "SUCCESS", None),
    ]
    reports = (
        dict(zip(("target_name", "status_code", "command_code"), attempt))
        | {"report_id": day, "finished_at": datetime(2024, 3, day)}
        for day, attempt in enumerate(attempts, 1)
    )
    target_df = make_export_df(spark, "target_objects", table("there"))
    missing_df = find_missing_targets(
        make_export_df(spark, "sync_reports", *reports), target_df
    )

    assert to_multiset(missing_df.select("target_name", "report_id")) == {
        ("lake.s.gone", 3): 1
    }


def test_objects_with_null_names_are_deduplicated_into_one_work_item(spark):
    objects = [table("a"), table("c", object_name=None), table("b", object_name=None)]
    request = {"request_id": 1, "job_kind": "clone", "source_schema": "s"}
    work_items_df = build_work_items(
        make_export_df(spark, "migration_requests", request),
        make_export_df(spark, "source_objects", *objects),
    )

    assert to_multiset(
        work_items_df.select("object_name", "source_name")
    ) == to_multiset([("a", "hive_metastore.s.a"), (None, "hive_metastore.s.b")])
