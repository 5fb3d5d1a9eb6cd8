import zipfile
from dataclasses import replace
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tableferry import (
    call_table_function,
    clone_tables,
    define_python_function,
    load_python_function,
    migrate_functions,
    migrate_schemas,
    migrate_views,
)
from tableferry.names import MigrationRoute, SchemaName
from tableferry.operators.repoint import Body, ReferenceRewriter, sort_by_dependencies
from tableferry.runs import Step
from tableferry.runtime import current_schema, settings
from tableferry.sources.routines import discover_functions
from tests.support import to_multiset, collect_statuses, succeeded


@pytest.fixture
def both_have_loads(house):
    house.create_loads("$s.loads")
    house.create_loads("$t.loads")


@pytest.mark.parametrize(
    ("written", "repointed"),
    [
        (
            "FROM old.sales.orders o JOIN Sales.Orders",
            "FROM lake.shop.orders o JOIN shop.Orders",
        ),
        (
            "`old`.`sales`.`orders`.id, sales.orders.*",
            "`lake`.`shop`.`orders`.id, shop.orders.*",
        ),
        (
            "old.hr.staff, hr.staff, sea.sales.orders",
            "lake.hr.staff, hr.staff, sea.sales.orders",
        ),
        ("sales.amount, old.amount, x.sales.orders, presales.orders", None),
        (
            '\'sales.orders\' "it\\"s sales.orders" /* sales.orders */ -- sales.orders',
            None,
        ),
        ("r'\\' FROM sales.orders", "r'\\' FROM shop.orders"),
        ("FROM Identifier( 'sales.orders' ) o", "FROM Identifier( 'shop.orders' ) o"),
        ("identifier('sales.orders x'), my_identifier('sales.orders')", None),
        ("SELECT sales.region FROM sales.sales", "SELECT sales.region FROM shop.sales"),
        ("FROM VALUES (1), (2) v(x), sales.a", "FROM VALUES (1), (2) v(x), shop.a"),
        ("SELECT sales.home.city, sales.* FROM orders AS sales", None),
        (
            "SELECT extract(day FROM sales.day), 1 IS DISTINCT FROM sales.id FROM x sales",
            None,
        ),
        (
            "SELECT sales.f(a, sales.b) FROM (sales.a JOIN b ON c), sales.d ORDER BY e, sales.f",
            "SELECT shop.f(a, sales.b) FROM (shop.a JOIN b ON c), shop.d ORDER BY e, sales.f",
        ),
    ],
)
def test_rewrites_only_catalog_and_schema_qualifiers(written, repointed):
    rewriter = ReferenceRewriter(MigrationRoute.between("old.sales", "lake", "shop"))
    assert rewriter.text(written) == (repointed or written)


@given(
    st.lists(
        st.sampled_from([*"'\"`\\. \n", "--", "/*", "*/", "old", "sales", "orders"])
    )
)
def test_reference_rewriting_is_idempotent(tokens):
    rewriter = ReferenceRewriter(MigrationRoute.between("old.sales", "lake", "shop"))
    rewritten_sql = rewriter.text("".join(tokens))
    assert rewriter.text(rewritten_sql) == rewritten_sql


def test_views_are_created_in_dependency_order_and_read_only_from_target(
    spark, house, both_have_loads
):
    with current_schema(spark, house.source):
        house.sql(
            """CREATE VIEW north (key COMMENT "load's key", all_north, origin)
               COMMENT 'cold' TBLPROPERTIES (team = 'a')
               AS SELECT id, amount, '$s.loads' FROM spark_catalog.$s.loads WHERE area = 'north'""",
            "CREATE VIEW all_north AS SELECT origin FROM loads, north WHERE id = key",
        )
    expected_rows = to_multiset(house.table("$s.all_north"))
    report = succeeded(migrate_views(*house.route, count_rows=True))
    source = house.describe("$s.north")
    target = house.describe("$t.north")

    assert [(n, row.target_rows) for n, row in report.items()] == [
        ("north", 2),
        ("all_north", 4),
    ]
    assert target.columns == source.columns
    assert (target.comment, target.properties) == ("cold", {"team": "a"})
    assert {row.action for row in succeeded(migrate_views(*house.route)).values()} == {
        "none"
    }
    assert spark.catalog.currentDatabase() == "default"
    house.sql("DROP SCHEMA $s CASCADE")
    assert to_multiset(house.table("$t.all_north")) == expected_rows


def test_replaces_views_that_changed_or_reference_source(spark, house, both_have_loads):
    with current_schema(spark, house.source):
        house.sql(
            *(f"CREATE VIEW {s}.bare AS SELECT id FROM loads" for s in ("$s", "$t"))
        )
    house.sql(
        *(f"CREATE VIEW {s}.equal AS SELECT id FROM {s}.loads" for s in ("$s", "$t")),
        "CREATE VIEW $s.stale AS SELECT id FROM $s.loads WHERE id > 4",
        "CREATE VIEW $t.stale AS SELECT id FROM $t.loads",
    )
    report = succeeded(migrate_views(*house.route))

    assert [row.reason for row in report.values()] == [
        "reads_source",
        "in_sync",
        "text_changed",
    ]
    assert house.table("$t.stale").count() == 1


def test_view_results_are_preserved_across_column_order_and_time_zone(spark, house):
    house.sql(
        "CREATE TABLE $s.ab USING parquet AS SELECT 'left' AS a, 'right' AS b",
        "CREATE TABLE $t.ab USING parquet PARTITIONED BY (a) AS SELECT * FROM $s.ab",
    )
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        house.sql(
            "CREATE VIEW $s.v (x, y, z) AS SELECT *, hour(timestamp_seconds(0)) h FROM $s.ab"
        )
    succeeded(migrate_views(*house.route))

    assert house.table("$t.v").first().asDict() == {"x": "left", "y": "right", "z": 9}


def test_preserves_view_schema_mode(spark, house, both_have_loads):
    house.sql(
        "CREATE VIEW $s.open WITH SCHEMA EVOLUTION AS SELECT * FROM IDENTIFIER('$s.loads')",
        "CREATE VIEW $s.strict WITH SCHEMA BINDING AS SELECT * FROM $s.loads",
    )
    succeeded(migrate_views(*house.route))
    house.sql("ALTER TABLE $t.loads ADD COLUMN extra INT")

    assert house.table("$t.open").columns == ["id", "amount", "area", "extra"]
    assert house.table("$t.strict").columns == ["id", "amount", "area"]
    assert house.describe("$t.strict").view_schema_mode == "BINDING"


def test_preserves_view_columns_after_column_is_added_to_base_table(
    house, both_have_loads
):
    house.sql(
        "CREATE VIEW $s.every (a, b, c) AS SELECT * FROM $s.loads -- all of them",
        *(
            f"ALTER TABLE {schema}.loads ADD COLUMN extra INT"
            for schema in ("$s", "$t")
        ),
    )

    for action in ("create", "none"):
        assert succeeded(migrate_views(*house.route))["every"].action == action
    assert to_multiset(house.table("$t.every")) == to_multiset(house.table("$s.every"))


def test_preserves_view_collation(house):
    house.sql(
        "CREATE VIEW $s.alike DEFAULT COLLATION UTF8_LCASE AS SELECT 'a' = 'A' AS same"
    )
    succeeded(migrate_views(*house.route))

    assert to_multiset(house.table("$t.alike")) == {(True,): 1}


def test_view_name_conflict_preserves_table_and_aborts_run(spark, house):
    house.sql(*(f"CREATE VIEW $s.{name} AS SELECT 1 AS one" for name in "abc"))
    house.create_loads("$t.b")

    assert collect_statuses(migrate_views(*house.route)) == [
        ("a", "SUCCESS"),
        ("b", "FAILED"),
    ]
    assert (house.target_names(), house.table("$t.b").count()) == (["a", "b"], 6)


def test_renamed_scalar_function_preserves_signature(spark, house):
    house.sql("""CREATE FUNCTION $s.net(
               amount DECIMAL(9,2), rate DECIMAL(3,2) DEFAULT 0.05 COMMENT "fee's")
           RETURNS DECIMAL(12,4) DETERMINISTIC COMMENT "clerk's \\\\ rate"
           RETURN amount * (1 - rate)""")
    (source,) = discover_functions(spark, house.source)
    succeeded(
        migrate_functions(*house.route, functions="NET", target_function="after_fee")
    )
    house.sql("DROP FUNCTION $s.net")
    (target,) = discover_functions(spark, house.target)

    assert replace(target, name=source.name) == source
    assert (target.comment, target.deterministic) == ("clerk's \\ rate", True)
    assert house.sql("SELECT $t.after_fee(10)").first()[0] == Decimal("9.5")


def test_sql_functions_reference_target_and_replace_existing(
    spark, house, both_have_loads
):
    house.sql(
        "INSERT INTO $t.loads VALUES (9, 1, 'north')",
        "CREATE FUNCTION $s.twice(x BIGINT) RETURN x * 2",
        "CREATE FUNCTION $t.twice(x BIGINT) RETURNS INT RETURN NULL",
        "CREATE FUNCTION $s.last_id() RETURN (SELECT max(id) FROM $s.loads)",
        """CREATE FUNCTION $s.loads_in(wanted STRING)
           RETURNS TABLE (doubled BIGINT COMMENT 'id * 2')
           RETURN SELECT $s.twice(id) FROM $s.loads WHERE area = wanted""",
    )
    for _ in range(2):
        assert list(succeeded(migrate_functions(*house.route))) == [
            "last_id",
            "twice",
            "loads_in",
        ]
    house.sql("DROP SCHEMA $s CASCADE")

    north_df = call_table_function(spark, house.name("$t.loads_in"), "north")
    assert to_multiset(north_df) == {(2,): 2, (18,): 1}
    assert house.sql("SELECT $t.last_id()").first()[0] == 9


def test_python_function_migrates_unchanged_and_requires_explicit_load(spark, house):
    body = '    banner = """a\n b"""\n    return None if n is None else f"${n} {token} {banner}"\n'
    define_python_function(
        spark, house.name("$s.label"), "n INT, token STRING", "STRING", body
    )
    succeeded(migrate_functions(*house.route))
    (target,) = discover_functions(spark, house.target)

    assert (target.kind, target.body) == ("python", body)
    assert migrate_views(*house.route).isEmpty()
    assert not spark.catalog.functionExists(house.name("$t_label"))
    udf_name = load_python_function(spark, target.name)
    assert house.sql(f"SELECT {udf_name}(1, 'x'), {udf_name}(NULL, 'x')").first() == (
        "$1 x a\n b",
        None,
    )


def test_jvm_function_preserves_class_name_and_resources(spark, house, tmp_path):
    jar_path = tmp_path / "functions.jar"
    zipfile.ZipFile(jar_path, "w").close()
    resources = f"JAR '{jar_path}', FILE '{jar_path}'"
    house.sql(f"CREATE FUNCTION $s.custom AS 'example.Custom' USING {resources}")
    succeeded(migrate_functions(*house.route))
    (target,) = discover_functions(spark, house.target)

    assert target.class_name == "example.Custom"
    assert target.resources == (("JAR", str(jar_path)), ("FILE", str(jar_path)))


def test_migrate_functions_validates_arguments(house):
    with pytest.raises(ValueError, match="target schema"):
        migrate_functions(*house.route[:3], " ")
    with pytest.raises(ValueError, match="has no nowhere"):
        migrate_functions(*house.route, functions="nowhere")


def test_view_over_another_migrated_schema_requires_schema_mapping(house, next_door):
    next_door.create_loads()
    succeeded(clone_tables(*next_door.route))
    house.sql(f"CREATE VIEW $s.v AS SELECT id FROM {next_door.source.name}.loads")
    old_schema = next_door.source.name
    new_schema = next_door.target.name

    assert "would still read" in migrate_views(*house.route).first().status_text
    assert house.target_names() == []
    succeeded(migrate_views(*house.route, moved_schemas={old_schema: old_schema}))
    succeeded(migrate_views(*house.route, moved_schemas={old_schema: new_schema}))
    next_door.sql("DROP SCHEMA $s CASCADE")
    assert house.table("$t.v").count() == 6


@pytest.mark.parametrize(
    "definition",
    [
        "VIEW $s.v AS SELECT (SELECT max(id) FROM {}) AS top",
        "FUNCTION $s.f(n INT DEFAULT 1) RETURN n + (SELECT max(id) FROM {})",
        "FUNCTION $s.f() RETURNS TABLE RETURN SELECT id FROM {}",
    ],
)
def test_rejects_objects_with_transitive_dependency_on_source(
    house, next_door, both_have_loads, definition
):
    intermediate_view = f"{next_door.source.name}.detour"
    house.sql(f"CREATE VIEW {intermediate_view} AS SELECT * FROM $s.loads")
    house.sql(f"CREATE {definition.format(intermediate_view)}")
    migrate = migrate_views if definition.startswith("VIEW") else migrate_functions

    assert (
        migrate(*house.route)
        .first()
        .status_text.endswith(house.name("read spark_catalog.$s.loads"))
    )
    assert (house.target_names(), discover_functions(house.spark, house.target)) == (
        ["loads"],
        [],
    )


def test_replaces_view_when_column_aliases_differ(house):
    house.sql(
        *(
            f"CREATE VIEW {view} AS SELECT 1 AS one"
            for view in ("$s.v (new)", "$t.v (old)")
        )
    )

    assert succeeded(migrate_views(*house.route))["v"].reason == "labels_changed"
    assert house.table("$t.v").columns == ["new"]


def test_failed_verification_preserves_existing_view(house, both_have_loads):
    house.sql(
        "INSERT INTO $t.loads VALUES (9, 1, 'west')",
        "CREATE VIEW $s.v AS SELECT id FROM $s.loads",
        "CREATE VIEW $t.v AS SELECT 'old' AS state",
    )

    assert collect_statuses(migrate_views(*house.route, count_rows=True)) == [
        ("v", "FAILED")
    ]
    assert (house.target_names(), to_multiset(house.table("$t.v"))) == (
        ["loads", "v"],
        {("old",): 1},
    )


def test_migrates_interdependent_schemas_together(spark, house, next_door):
    schema_a = house.source.name
    schema_b = next_door.source.name
    house.create_loads()
    house.sql(
        f"CREATE FUNCTION {schema_b}.top() RETURN (SELECT max(id) FROM {schema_a}.loads)",
        f"CREATE VIEW {schema_a}.same AS SELECT id FROM {schema_a}.loads WHERE id < {schema_b}.top()",
        f"CREATE VIEW {schema_b}.same AS SELECT {schema_a}.id FROM {schema_a}.same AS {schema_a}",
        *(
            f"CREATE VIEW {schema_a}.last_{n} AS SELECT * FROM {schema_b}.same"
            for n in range(3)
        ),
    )
    schema_mapping = {schema_b: next_door.target.name, schema_a: house.target.name}
    succeeded(migrate_schemas(spark, schema_mapping, parallel=3))
    house.sql(*(f"DROP SCHEMA {schema} CASCADE" for schema in schema_mapping))

    assert [house.table(f"$t.last_{n}").count() for n in range(3)] == [5, 5, 5]
    with pytest.raises(ValueError, match="both a source and a target"):
        migrate_schemas(spark, {"a": "b", "b": "c"})


def test_sorts_long_view_chain_in_dependency_order():
    schema = SchemaName.parse("sales")
    view_names = [schema.child(f"v{i}") for i in range(20_000)]
    bodies = {
        Step("VIEW", name, name, "recreate", print): Body(
            f"SELECT * FROM v{i + 1}", schema
        )
        for i, name in enumerate(view_names)
    }
    assert [step.source for step in sort_by_dependencies(bodies)] == view_names[::-1]
