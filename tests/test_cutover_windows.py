from collections import Counter, defaultdict

import pytest

from tableferry.expected import load_expected_sql
from tableferry.plans import queries
from tableferry.plans.cutover import plan_cutover_windows
from tableferry.plans.jobs import find_dependent_jobs
from tableferry.sources.exports import read_tables, filter_tables
from tests.support import connect_duckdb

INPUT_TABLES = (
    "source_objects",
    "target_objects",
    "storage_files",
    "mounts",
    "job_exports",
)
PENDING_OBJECTS_SQL = """
    SELECT full_name FROM source_objects AS s LEFT JOIN target_objects AS t USING (full_name)
    WHERE s.object_type = 'VIEW' AND t.object_type IS DISTINCT FROM 'VIEW'
       OR s.object_type IN ('MANAGED', 'EXTERNAL')
          AND coalesce(t.object_type, '') NOT IN ('MANAGED', 'EXTERNAL')
"""


class Schedule:
    """Cutover plan for an export directory, with a per-window budget of 1/12 of pending bytes."""

    def __init__(self, spark, export_dir):
        self.duck = connect_duckdb(export_dir)
        self.pending = {
            name for (name,) in self.duck.sql(PENDING_OBJECTS_SQL).fetchall()
        }
        size_rows = self.stated(queries.table_storage_size)
        self.sizes = {row[0]: row[2] for row in size_rows if row[0] in self.pending}
        self.budget = sum(self.sizes.values()) // 12
        input_dfs = read_tables(spark, export_dir, *INPUT_TABLES)
        self.rows = plan_cutover_windows(*input_dfs, self.budget).collect()
        self.place = {row.full_name: (row.window_no, row.step) for row in self.rows}
        self.uses = find_dependent_jobs(
            input_dfs[-1], filter_tables(input_dfs[0])
        ).collect()

    def stated(self, report):
        return self.duck.sql(load_expected_sql(report)).fetchall()


@pytest.fixture(scope="module")
def schedule(spark, export_folder):
    return Schedule(spark, export_folder)


def test_each_pending_object_has_one_window_and_no_window_is_empty(schedule):
    windows = {row.window_no for row in schedule.rows}

    assert sorted(row.full_name for row in schedule.rows) == sorted(schedule.pending)
    assert windows == set(range(1, len(windows) + 1))
    assert len(windows) <= 2 * 12 + 2


def test_only_a_single_oversized_table_exceeds_the_budget(schedule):
    sizes_by_step = defaultdict(list)
    for name, size in schedule.sizes.items():
        sizes_by_step[schedule.place[name]].append(size)

    assert all(
        sum(sizes) <= schedule.budget or len(sizes) == 1
        for sizes in sizes_by_step.values()
    )
    for row in schedule.rows:
        assert row.total_bytes == schedule.sizes.get(row.full_name, 0)
        assert row.over_budget == (row.total_bytes > schedule.budget)


def test_views_are_scheduled_after_transitive_dependencies(schedule):
    direct_deps = defaultdict(set)
    references = schedule.stated(queries.view_references)
    for view, name, _ in references:
        direct_deps[view].add(name)
    missing = {name for _, name, object_type in references if object_type == "MISSING"}
    cycle_blocked = {
        row[0] for row in schedule.stated(queries.view_creation_order) if row[3]
    }

    def get_transitive_deps(view):
        return direct_deps[view].union(*map(get_transitive_deps, direct_deps[view]))

    assert {
        r.full_name for r in schedule.rows if r.blocked_by_loop
    } == cycle_blocked & schedule.pending
    broken_views = {
        view
        for view in schedule.pending - cycle_blocked
        if get_transitive_deps(view) & missing
    }
    assert (
        {r.full_name for r in schedule.rows if r.blocked_by_missing}
        == broken_views
        != set()
    )
    for view in schedule.pending - cycle_blocked:
        for name in get_transitive_deps(view) & schedule.pending:
            assert schedule.place[name] < schedule.place[view]


def test_tables_connected_by_jobs_share_a_window_when_within_budget(schedule):
    tables_by_job = defaultdict(set)
    for dependency in schedule.uses:
        if dependency.full_name in schedule.sizes:
            tables_by_job[dependency.job_id].add(dependency.full_name)
    components = []
    for tables in tables_by_job.values():
        merged = tables.union(
            *(component for component in components if component & tables)
        )
        components = [
            component for component in components if not component & tables
        ] + [merged]
    within_budget = [
        c
        for c in components
        if sum(schedule.sizes[name] for name in c) <= schedule.budget
    ]
    job_counts = Counter(name for tables in tables_by_job.values() for name in tables)

    assert any(len(component) > 1 for component in within_budget)
    assert all(
        len({schedule.place[name] for name in component}) == 1
        for component in within_budget
    )
    assert all(row.job_count == job_counts[row.full_name] for row in schedule.rows)
