"""Generate an export folder of small edge-case tables. All rows are synthetic, from a fixed seed.

Values are sampled from short lists so that nulls, duplicates, near-matches and cycles often
occur together.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tableferry.plans.requests import JOB_KINDS
from tableferry.sources.exports import SCHEMAS

SHIPMENTS_SCHEMA = """
    shipment_id bigint, account_id bigint, ship_day date, depot int, carrier string, stage string,
    updated_at timestamp_ntz, insured boolean, amount decimal(12,2), weight double, origin string,
    destination string, note string, scan_path string, seal binary, tags array<string>,
    attrs map<string,int>, parcel struct<pieces:int,kind:string>
"""

MOUNTS = {
    "/mnt/a": "s3://one",
    "/mnt/a/x": "s3://two/$x/",
    "/mnt/a2": "s3://one/",
    "/mnt/é.b": "gs://three/p%20q",
    "/mnt/unused": "gs://four/",
}
ROOTS = [
    "dbfs:/mnt/a",
    "dbfs:/mnt/a2",
    "dbfs:/mnt/é.b",
    "dbfs:/mnt/éxb",
    "dbfs:/user",
    "s3://one",
]
STORAGE_ROOTS = ["s3://one", "s3://one", "s3://two/$x", "gs://three/p q", "dbfs:/user"]
SEGMENTS = ["x", "x", "y", "x_old", "a%20b+c", "a b+c", "_hidden", ""]
PARTITION_SEGMENTS = ["d=1", "d=2", "e=1", "d=a=b", "de=1", ".tmp", "x"]
SCHEMA_NAMES = ["sa", "sb", "sc"]
OBJECT_NAMES = [f"t{number}" for number in range(150)]
SQL_NOISE = [
    *(" ", " ", "\n", ".", ",", "-", "/", "*", "é", "x", "(", ")"),
    *("'from sa.t1'", '"hive_metastore.x"', "'it\\'s join t2'", "`a'b`", "`--`"),
    *("-- from sa.t3 'x\n", "/* hive_metastore.sa.t4 * / */", "/**/"),
    *("hive_metastore", "HIVE_metastore.", "`Hive_Metastore`."),
    *("hive_metastore_id.", "x.hive_metastore."),
    *(" t1 AS (", " t2 as\n("),
]
UNTERMINATED_SQL = [
    "",
    "",
    "",
    "",
    "' from sa.t5",
    "/* join t6",
    "`hive_metastore.",
    '"x\\',
]
DDL_CLAUSES = [
    *("USING parquet", "USING\nCSV", "using orc", "XUSING json"),
    *("COMMENT 'it\\'s (LOCATION \\'x\\')'", "COMMENT ''", "OPTIONS (\n 'a' = ')' )"),
    *("PARTITIONED BY (bucket(4, (`a)`)))", "CLUSTER BY(a)", "TBLPROPERTIES ()"),
    *("LOCATION 'dbfs:/mnt/a/x/a%20b'", "LOCATION 'dbfs:/mnt/a'", "LOCATION ''"),
    *(
        "LOCATION 's3://one/a%20b'",
        "LOCATION",
        "`LOCATION` 'no'",
        "AS SELECT 1",
        "ALIAS",
    ),
]
START_TIME = datetime(2024, 3, 9, 23)


class ExportGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def one(self, *choices):
        return self.random.choice(choices)

    def some(self, choices, max_count: int, min_count: int = 0) -> list:
        return self.random.choices(choices, k=self.random.randint(min_count, max_count))

    def times(self, factory, max_count: int) -> list:
        return [factory() for _ in range(self.random.randint(0, max_count))]

    def untidy(self, rows: list[dict]) -> list[dict]:
        """Return the rows shuffled, with some of them duplicated."""
        rows = rows + self.random.choices(rows, k=len(rows) // 5)
        return self.random.sample(rows, len(rows))

    def moment(self) -> datetime:
        return START_TIME + timedelta(
            hours=self.one(0, 3, 4, 30, 300), microseconds=self.one(0, 1)
        )

    def location(self) -> str | None:
        path = "/".join([self.one(*ROOTS), *self.some(SEGMENTS, 2)]) + self.one(
            "", "", "/", "//"
        )
        return self.one(None, "", "/", *[path] * 12)

    def type_text(self, depth: int = 3) -> str:
        if not depth:
            return self.one(
                "int", "decimal(9,2)", "struct<>", "map<int>", "array<int", "struct<a>"
            )
        first_type = self.type_text(depth - 1)
        second_type = self.type_text(self.one(0, depth - 1))
        return self.one(
            f"array<{first_type}>",
            f"map<{first_type},{second_type}>",
            *[
                f"struct<{self.one('a', 'b')}:{first_type},{self.one('a', 'b', 'a.b')}:{second_type}>"
            ]
            * 3,
        )

    def column(self) -> dict | None:
        column_def = {
            "col_name": self.one(None, "A", *"abcdefg"),
            "data_type": self.one(None, "int", self.type_text(self.one(1, 2, 3))),
            "is_nullable": self.one(True, True, False, None),
            "col_comment": self.one(None, None, "", "note"),
        }
        return self.one(None, *[column_def] * 15)

    def sql_text(self) -> str | None:
        def make_table_reference() -> str:
            schema = self.one(*SCHEMA_NAMES)
            qualifier = self.one(
                *("", f"{schema}.", f"`{schema}`.", f"Hive_Metastore.{schema}."),
                *("a.b.", "hive_metastore."),
            )
            keyword = self.one(" FROM ", " join\n", " from/**/", " xfrom ")
            return f"{keyword}{qualifier}{self.one(*OBJECT_NAMES)} "

        fragments = self.some(SQL_NOISE, 8) + self.times(make_table_reference, 5)
        self.random.shuffle(fragments)
        return self.one(
            None, "", *["".join(fragments) + self.one(*UNTERMINATED_SQL)] * 15
        )

    def catalog_object(self, schema: str, name: str) -> dict:
        target_name = f"{self.one('lake', 'LAKE', 'sea')}.{schema}.{self.one(name, *OBJECT_NAMES[:3])}"
        properties = {
            "cloned_to": self.one(target_name, target_name, None),
            "synced_to": target_name,
            "synced_by": "kim",
        }
        return {
            "full_name": f"{schema}.{name}",
            "schema_name": schema,
            "object_name": name,
            "object_type": self.one(
                "MANAGED", "EXTERNAL", "EXTERNAL", "VIEW", "VIEW", "LOCATION"
            ),
            "provider": self.one(None, "parquet", "Parquet", "parquet", "DELTA", "csv"),
            "storage_location": self.location(),
            "column_defs": self.one(None, *[self.times(self.column, 9)] * 6),
            "partition_columns": self.one(
                None, [], ["d"], ["d"], ["d", "e"], ["d=a"], [None]
            ),
            "clustering_columns": self.one(None, [], ["c", None, "b"]),
            "known_partitions": self.one(
                None, self.some(["d=1", "d=9", "d=1/e=1", None], 4)
            ),
            "table_options": self.one(
                None, {}, {"sep": ";", "Header": None, "sep2": "", "é": "x"}
            ),
            "table_properties": self.one(
                None, dict(self.some(list(properties.items()), 5))
            ),
            "table_comment": self.one(
                None,
                "",
                f"Upgraded to {target_name} by kim at noon\nsharp via a via b",
                f"Synced to {target_name} by kim at  via x",
                f"Synced to {target_name} by kim lee at noon via x",
            ),
            "view_text": self.sql_text(),
            "view_namespace": self.one(None, *SCHEMA_NAMES),
        }

    def catalog(self, like: list[dict] = ()) -> list[dict]:
        """Generate a catalog that reuses some of the objects in ``like``."""
        existing_by_name = {item["full_name"]: item for item in like}
        objects = [
            {"full_name": schema, "schema_name": schema, "object_type": "SCHEMA"}
            | {"storage_location": self.location()}
            for schema in self.random.sample(SCHEMA_NAMES, 2)
        ]
        for schema in SCHEMA_NAMES:
            for name in self.random.sample(OBJECT_NAMES, 125):
                generated = self.catalog_object(schema, name)
                objects.append(
                    self.one(
                        generated,
                        generated,
                        generated,
                        existing_by_name.get(f"{schema}.{name}", generated),
                    )
                )
        return objects

    def storage_files(self) -> list[dict]:
        def make_uri() -> str:
            folders = self.some(SEGMENTS, 2) + self.some(PARTITION_SEGMENTS, 2)
            file_name = self.one("f", "g", "_ok", ".crc", "")
            return "/".join([self.one(*STORAGE_ROOTS), *folders, file_name])

        return self.untidy(
            [
                {"file_uri": uri, "size_bytes": self.one(None, 5, 5, 70)}
                | {"modified_at": self.one(None, self.moment())}
                for uri in sorted(
                    {make_uri() for _ in range(1500)} | {"bare", "/top", "d=1/f"}
                )
            ]
        )

    def line_numbers(self, count: int) -> list[int]:
        """Generate ascending line numbers, sometimes so sparse that a description spans many blocks."""
        bound = self.one(30, 300_000)
        return sorted(self.random.sample(range(-bound, bound), count))

    def describe_lines(self) -> list[dict]:
        labels = [
            *(
                "a",
                "b",
                "a",
                "Table",
                "Type",
                "Table",
                "Type",
                "Provider",
                "Location",
                "View Text",
            ),
            *("", "# col_name", "# Partition Information", "# Clustering Information"),
            "# Detailed Table Information",
        ]
        return self.untidy(
            [
                {
                    "describe_id": describe_id,
                    "line_no": line_no,
                    "col_name": self.one(*labels),
                }
                | {
                    "data_type": self.one(None, "", "Int"),
                    "col_comment": self.one(None, "c"),
                }
                for describe_id in range(80)
                for line_no in self.line_numbers(self.one(1, 8, 30))
            ]
        )

    def function_lines(self) -> list[dict]:
        def make_line() -> str | None:
            return self.one(
                *(
                    None,
                    "",
                    "   ",
                    "   b INT 'x' 'y' ",
                    "  ()",
                    "\tc INT",
                    "Configs: x",
                ),
                *("Function:f", "Function: c.s.f", "Function:\n f\nmore"),
                *("Type: TABLE", "Type: table", "Comment: ", "Input: ()"),
                *(
                    "Input:a  INT 'it'",
                    "Input:",
                    "Returns: INT",
                    "Returns: r INT 'why'",
                ),
                *(
                    "Deterministic: TRUE",
                    "Deterministic: no",
                    "Comment: it's a \\ $1\r",
                    "Class:",
                ),
                *("Language: Python", f"Body:  {self.sql_text()}", "Body: x\nClass: y"),
                self.one("Class: a.B", "Owner: kim", "Owner: lee"),
            )

        return self.untidy(
            [
                {
                    "function_id": function_id,
                    "line_no": line_no,
                    "function_desc": make_line(),
                }
                for function_id in range(120)
                for line_no in self.line_numbers(self.one(1, 12, 25))
            ]
        )

    def create_statement(self) -> str | None:
        object_type = self.one("TABLE", "TABLE", "TABLE", "VIEW", "table")
        name = self.one(
            "s.t", "`hive_metastore`.`s`.t", "hive_metastore.s.t", "t", "s.`a (b`"
        )
        columns = (
            "\n a DECIMAL(9,2) COMMENT 'USING x) \\\\', `b(` STRUCT<c: CHAR((3))> "
        )
        clauses = "".join(
            self.one(" ", "\n") + clause for clause in self.some(DDL_CLAUSES, 6)
        )
        ddl = f"CREATE {object_type} {name} ({self.one('', columns, columns)}){clauses}"
        return self.one(
            None, "error", ddl[: self.random.randrange(len(ddl))], *[ddl] * 5
        )

    def job_settings(self) -> str | None:
        def make_cluster() -> dict | None:
            modes = (
                "SINGLE_USER",
                "LEGACY_SINGLE_USER",
                "single_user",
                "SINGLE_USER_X",
                None,
            )
            return self.one(
                None, {}, *({"data_security_mode": m, "num_workers": 2} for m in modes)
            )

        def make_parameter() -> str | None:
            name = f"sa.{self.one(*OBJECT_NAMES)}"
            name_variant = self.one(
                name, name.upper(), f"hive_metastore.{name}", f"lake.{name}"
            )
            return self.one(self.location(), name_variant, name_variant, name_variant)

        def make_job_cluster() -> dict | None:
            job_cluster = {
                "job_cluster_key": self.one(None, "a", "b"),
                "new_cluster": make_cluster(),
            }
            return self.one(None, job_cluster, job_cluster, job_cluster)

        def make_task() -> dict | None:
            task = {
                "job_cluster_key": self.one(None, "a", "b", "A"),
                "new_cluster": self.one(None, None, make_cluster()),
                "existing_cluster_id": self.one(None, ""),
                "parameters": self.one(None, self.times(make_parameter, 4) * 2),
            }
            return self.one(None, *[task] * 5)

        settings = {
            "name": self.one(None, "SINGLE_USER é"),
            "schedule": self.one(
                None, {}, {"pause_status": "PAUSED"}, {"pause_status": "paused"}
            ),
            "job_clusters": self.one(None, *[self.times(make_job_cluster, 4)] * 3),
            "tasks": self.one(None, *[self.times(make_task, 4)] * 3),
            "unknown": [{"x": 1}],
        }
        text = json.dumps(settings, indent=self.one(None, 1))
        malformed = (
            None,
            "",
            "null",
            text[:-1],
            f"{text} x",
            f"[{text}]",
            f"{text},{{}}",
            "{'a': 1}",
        )
        return self.one(self.one(*malformed), text, text, f" {text}\n")

    def job_exports(self) -> list[dict]:
        return self.untidy(
            [
                {
                    "job_id": job_id,
                    "exported_at": exported_at,
                    "settings_json": self.job_settings(),
                }
                | {
                    "workspace": self.one(None, "w", "W"),
                    "creator": self.one(None, "kim"),
                }
                for job_id in range(200)
                for exported_at in sorted({self.moment(), self.moment()})
            ]
        )

    def request(self, request_id: int) -> dict:
        blanks = (None, "", " ")
        source_names = ",".join(
            self.some([*OBJECT_NAMES[:8], " T1 ", "", "nowhere"], 4)
        )
        return {
            "request_id": request_id,
            "submitted_at": self.moment(),
            "job_kind": self.one(None, "move", " CTAS", *JOB_KINDS),
            "source_schema": self.one(None, "nowhere", " SA ", *SCHEMA_NAMES),
            "source_names": self.one(*blanks, ",", *[source_names] * 6),
            "target_catalog": self.one(None, "lake", " Lake", "lake"),
            "target_schema": self.one(*blanks, "sa", "New"),
            "target_table": self.one(*blanks, *blanks, "T1"),
            "target_location": self.one(*blanks, " s3://New//", "/"),
            "file_format": self.one(*blanks, "ORC "),
            "partition_clause": self.one(*blanks, " A, b"),
            "options_clause": self.one(*blanks, "'K' = 'v'"),
        }

    def report(self, report_id: int) -> dict:
        error_lines = (
            *(
                "ValueError: no",
                "  KeyError: indented",
                "a.b.MyException: [SOME_CODE] x",
                "Error:",
            ),
            *(
                "OSError:[TIGHT]",
                "OSError: [lower]",
                "Errors: no",
                "x\rTypeError: same line",
                "",
            ),
        )
        return {
            "report_id": report_id,
            "request_id": self.random.randrange(160),
            "source_name": self.one(
                None, *(f"hive_metastore.sa.t{n}" for n in range(12))
            ),
            "target_name": self.one(
                None, "sea.sa.t1", f"Lake.sa.{self.one(*OBJECT_NAMES)}"
            ),
            "provider": self.one(None, "orc", "ORC", self.one("orc", "orc", "rare")),
            "status_code": self.one(
                "SUCCESS", "SUCCESS", "FAILED", "FAILED", "success"
            ),
            "command_code": self.one(None, "SUCCESS", "DRY_RUN_SUCCESS"),
            "status_text": self.one(None, "\n".join(self.some(error_lines, 4))),
            "source_bytes": self.one(None, 0, 10, 1000, 70_000),
            "source_rows": self.one(None, 1, 2),
            "target_rows": self.one(None, 1, 2),
            "started_at": self.one(None, self.moment(), START_TIME),
            "finished_at": self.moment(),
        }

    def shipment(self) -> dict:
        string_cols = ("carrier", "stage", "origin", "destination", "note", "scan_path")
        return {
            name: self.one(None, "", "a", "A", "a ", "𝄞\n") for name in string_cols
        } | {
            "shipment_id": self.random.randrange(400),
            "account_id": self.one(None, 1, 2, 3),
            "ship_day": self.one(None, *(date(2024, 3, day) for day in range(1, 25))),
            "depot": self.one(None, 1, 2),
            "updated_at": self.one(None, self.moment()),
            "insured": self.one(None, True, False),
            "amount": self.one(
                None, Decimal("9999999999.99"), Decimal("-0.01"), Decimal(5)
            ),
            "weight": self.one(None, 0.0, -0.0, float("nan"), float("inf")),
            "seal": self.one(None, b"", b"\0"),
            "tags": self.one(None, [], [None], ["a", None], [None, "a"], ["a"]),
            "attrs": self.one(
                None, {}, {"a": None, "b": 1}, {"b": 1, "a": None}, {"a": 1, "b": None}
            ),
            "parcel": self.one(
                None, {"pieces": None, "kind": None}, {"pieces": 1, "kind": ""}
            ),
        }

    def careless_copy(self, shipments: list[dict]) -> list[dict]:
        def make_copies(row: dict) -> list[dict]:
            corrupted_row = row | dict(self.some(list(self.shipment().items()), 2))
            keep_intact = row["ship_day"] and row["ship_day"].day < 6
            return (
                [row]
                if keep_intact
                else self.one([], [row] * 3, [row], *[[corrupted_row]] * 5)
            )

        filtered_rows = (
            row for row in shipments if row["ship_day"] != date(2024, 3, 24)
        )
        return [copy for row in filtered_rows for copy in make_copies(row)]


def write_exports(output_dir: Path, seed: int) -> str:
    """Write all tables to ``output_dir``. Requires an active Spark session to parse the schemas."""
    generator = ExportGenerator(seed)
    source_objects = generator.catalog()
    shipments = generator.untidy([generator.shipment() for _ in range(400)])
    tables = {
        "source_objects": source_objects,
        "target_objects": generator.catalog(like=source_objects),
        "mounts": [
            {"mount_point": point, "mount_source": source}
            for point, source in MOUNTS.items()
        ],
        "storage_files": generator.storage_files(),
        "describe_lines": generator.describe_lines(),
        "function_lines": generator.function_lines(),
        "create_statements": [
            {"statement_id": n, "createtab_stmt": generator.create_statement()}
            for n in range(400)
        ],
        "job_exports": generator.job_exports(),
        "migration_requests": [
            generator.request(request_id) for request_id in range(150)
        ],
        "sync_reports": generator.untidy(
            [generator.report(report_id) for report_id in range(600)]
        ),
        "shipments": shipments,
        "shipments_copy": generator.careless_copy(shipments),
    }
    for name, rows in tables.items():
        schema = to_arrow_schema(
            StructType.fromDDL(SCHEMAS.get(name, SHIPMENTS_SCHEMA))
        )
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
