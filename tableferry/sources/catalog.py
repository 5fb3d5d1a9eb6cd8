"""Discover the tables and views of a live catalog and read their definitions."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tableferry.errors import MigrationError
from tableferry.names import (
    NameList,
    ObjectName,
    SchemaName,
    normalize_names,
    quote,
    unquote,
)
from tableferry.runtime import map_concurrently
from tableferry.sources.exports import MANAGED, VIEW
from tableferry.sources.formats import SELF_DESCRIBING_FORMATS

# Spark's placeholder for an option or property value that looks like a secret.
REDACTED = "*********(redacted)"

# Table property that tags one of this library's helper objects, such as a staging table, with the
# name of its owning object. The name is hex-encoded because Spark redacts names like "tokens".
HELPER_OWNER_KEY = "tableferry.serves"

# Maps Hive storage metadata keys to the table options that recreate them.
_HIVE_STORAGE_KEYS = {
    "serde_library": "serde",
    "inputformat": "inputFormat",
    "outputformat": "outputFormat",
}


@dataclass(frozen=True)
class ColumnDefinition:
    """A top-level column and its Spark type string."""

    col_name: str
    data_type: str
    is_nullable: bool = True
    col_comment: str | None = None


@dataclass(frozen=True)
class BucketSpec:
    """The bucket count, bucket columns and sort columns of a bucketed table."""

    count: int
    columns: tuple[str, ...]
    sorted_by: tuple[str, ...] = ()


@dataclass(frozen=True)
class SqlContext:
    """The creation-time session state needed to preserve the semantics of a stored SQL body."""

    home: SchemaName | None = None
    """The default schema for resolving unqualified names."""
    settings: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class TableDefinition:
    """The definition of a table or view, either read from a catalog or yet to be created."""

    name: ObjectName
    object_type: str = MANAGED
    columns: tuple[ColumnDefinition, ...] = ()
    provider: str | None = None
    location: str | None = None
    partition_columns: tuple[str, ...] = ()
    clustering_columns: tuple[str, ...] = ()
    buckets: BucketSpec | None = None
    transforms: tuple[str, ...] = ()
    """Partition transforms other than identity or bucket, such as ``days(seen)``."""
    options: Mapping[str, str] = field(default_factory=dict)
    properties: Mapping[str, str] = field(default_factory=dict)
    comment: str | None = None
    collation: str | None = None
    """The default collation for new string columns, or for strings in a view's query."""
    view_text: str | None = None
    view_context: SqlContext = SqlContext()
    view_outputs: tuple[str, ...] = ()
    """The output column names of the view's query at creation time."""
    view_schema_mode: str | None = None
    """How the view handles upstream schema changes, such as EVOLUTION."""
    owner: str | None = None
    created_at: datetime | None = None
    withheld: tuple[str, ...] = ()
    """The keys of options and properties whose values are redacted."""

    @property
    def is_view(self) -> bool:
        """Whether the object is a view rather than a table."""
        return self.object_type == VIEW

    @property
    def has_catalog_partitions(self) -> bool:
        """Whether partitions are tracked by the catalog rather than by the table format."""
        return (
            bool(self.partition_columns)
            and self.provider not in SELF_DESCRIBING_FORMATS
        )

    def is_stored_like(self, other: TableDefinition) -> bool:
        """Return whether type, columns, format, options, layout and external location match."""
        attrs = ["object_type", "columns", "provider", "options"]
        attrs += ["partition_columns", "clustering_columns", "buckets", "transforms"]
        attrs += [] if self.object_type == MANAGED else ["location"]
        return all(getattr(self, attr) == getattr(other, attr) for attr in attrs)

    @property
    def serves(self) -> str | None:
        """The name of the owning object if this is one of the library's helpers, else None."""
        owner_name = bytes.fromhex(self.properties.get(HELPER_OWNER_KEY, "")).decode()
        return owner_name if owner_name not in ("", self.name.name) else None


def build_helper_properties(owner: ObjectName) -> dict[str, str]:
    """Build the property that tags an object as ``owner``'s helper and hides it from discovery."""
    return {HELPER_OWNER_KEY: owner.name.encode().hex()}


def list_schema_names(spark: SparkSession, catalog: str) -> list[str]:
    """Return the names of the schemas in a catalog."""
    return [
        unquote(row[0])
        for row in spark.sql(f"SHOW SCHEMAS IN {quote(catalog)}").collect()
    ]


def list_object_names(spark: SparkSession, schema: SchemaName) -> list[str]:
    """Return the sorted names of the schema's persistent tables and views."""
    if not spark.catalog.databaseExists(schema.sql):
        raise ValueError(f"there is no schema {schema}")
    tables = spark.sql(f"SHOW TABLES IN {schema.sql}").collect()
    # Also check the namespace: a temp view dropped during the listing is not flagged as temporary.
    return sorted(
        row.tableName.lower() for row in tables if row.namespace and not row.isTemporary
    )


def select_names(
    available: Iterable[str], requested: NameList, namespace: SchemaName | str
) -> list[str]:
    """Return the requested names, or all available names if ``requested`` is None or blank.

    Unknown names raise an error. So does a list with no names, which must never mean "all".
    """
    names = normalize_names(requested)
    if (
        not names
        and requested is not None
        and (not isinstance(requested, str) or requested.strip())
    ):
        raise ValueError(f"the list {requested!r} holds no name")
    if unknown := sorted(set(names) - set(available)):
        raise ValueError(f"{namespace} has no {', '.join(unknown)}")
    return names or sorted(available)


def describe_all(
    spark: SparkSession, schema: SchemaName, names: Iterable[str]
) -> list[TableDefinition]:
    """Fetch the definitions of the named objects concurrently."""
    return map_concurrently(
        spark, lambda name: describe(spark, schema.child(name)), names
    )


def discover_objects(
    spark: SparkSession,
    schema: str | SchemaName,
    names: NameList = None,
    views: bool | None = None,
) -> list[TableDefinition]:
    """Return a schema's non-helper tables and views, optionally filtered by name and type."""
    schema = SchemaName.parse(schema)
    definitions = describe_all(
        spark, schema, select_names(list_object_names(spark, schema), names, schema)
    )
    return [
        item
        for item in definitions
        if not item.serves and views in (None, item.is_view)
    ]


def find(spark: SparkSession, name: ObjectName) -> TableDefinition | None:
    """Return the definition of a table or view, or None if it does not exist."""
    return describe(spark, name) if spark.catalog.tableExists(name.sql) else None


def find_helper(
    spark: SparkSession, name: ObjectName, owner: ObjectName
) -> TableDefinition | None:
    """Return the named table, or None if missing. Raise if it is not a helper of ``owner``."""
    table = find(spark, name)
    if table and table.serves != owner.name:
        raise MigrationError(
            f"{name} is in the way: it is not a helper table of {owner}"
        )
    return table


def describe(spark: SparkSession, name: str | ObjectName) -> TableDefinition:
    """Return the definition of a table or view without listing or reading data files."""
    name = ObjectName.parse(name)
    try:
        metadata = json.loads(
            spark.sql(f"DESCRIBE TABLE EXTENDED {name.sql} AS JSON").collect()[0][0]
        )
    except AnalysisException as error:
        if error.getCondition() != "NOT_SUPPORTED_COMMAND_FOR_V2_TABLE":
            raise
        metadata = describe_from_text(spark, name)
    return _parse_table_definition(name, metadata)


def describe_from_text(spark: SparkSession, name: ObjectName) -> dict[str, Any]:
    """Parse plain ``DESCRIBE`` output into the ``AS JSON`` format, which V2 catalogs lack."""
    sections: dict[str, dict[str, str]] = {}
    section: dict[str, str] = {}
    for label, value, _ in spark.sql(f"DESCRIBE TABLE EXTENDED {name.sql}").collect():
        if label.startswith("# ") and label != "# col_name":
            section = sections.setdefault(label, {})
        elif label and label != "# col_name":
            section[label] = value
    details = sections["# Detailed Table Information"]
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {name.sql}").collect())
    # Spark passes each option to a V2 catalog as two properties, with and without this prefix.
    options = {
        key.removeprefix("option."): value
        for key, value in properties.items()
        if key.startswith("option.")
    }
    transforms = sections.get("# Partitioning", {}).values()
    labels = ("Type", "Provider", "Location", "Comment", "Owner")
    return {label.lower(): details[label] for label in labels if details.get(label)} | {
        "columns": [
            {
                "name": column.name,
                "type": {"name": column.dataType.simpleString()},
                "nullable": column.nullable,
                "comment": column.metadata.get("comment"),
            }
            for column in spark.table(name.sql).schema
        ],
        **_parse_partitioning(sections.get("# Partition Information") or transforms),
        "clustering_columns": list(sections.get("# Clustering Information", ())),
        "storage_properties": options,
        "table_properties": {
            key: value
            for key, value in properties.items()
            if key.removeprefix("option.") not in options
        },
    }


def _parse_partitioning(expressions: Iterable[str]) -> dict[str, Any]:
    """Parse partition expressions into partition columns, buckets and other transforms."""

    def parse_column_names(text: str | None) -> list[str]:
        return [
            unquote(name) for name in re.findall(r"`(?:[^`]|``)+`|[^, ]+", text or "")
        ]

    metadata: dict[str, Any] = {"partition_columns": [], "transforms": []}
    for expr in expressions:
        bucket = re.fullmatch(
            r"bucket\((\d+), (.+)\)|sorted_bucket\((.+), (\d+), (.+)\)", expr
        )
        if bucket and "num_buckets" not in metadata:
            metadata["num_buckets"] = int(bucket[1] or bucket[4])
            metadata["bucket_columns"] = parse_column_names(bucket[2] or bucket[3])
            metadata["sort_columns"] = parse_column_names(bucket[5])
        elif re.fullmatch(r"\w+\(.*\)", expr):
            metadata["transforms"].append(expr)
        else:
            metadata["partition_columns"].append(unquote(expr))
    return metadata


def _parse_table_definition(
    name: ObjectName, metadata: Mapping[str, Any]
) -> TableDefinition:
    raw_provider = metadata.get("provider", "")
    provider = (
        raw_provider if "." in raw_provider else raw_provider.lower() or None
    )  # Class names are case-sensitive.
    options = dict(metadata.get("storage_properties", {}))
    if provider == "hive":
        options |= {
            option: metadata[key]
            for key, option in _HIVE_STORAGE_KEYS.items()
            if key in metadata
        }
    properties = metadata.get("table_properties", {})

    def drop_redacted(values: Mapping[str, str]) -> dict[str, str]:
        return {key: value for key, value in values.items() if value != REDACTED}

    def get_tuple(key: str) -> tuple[str, ...]:
        return tuple(metadata.get(key, ()))

    num_buckets = metadata.get("num_buckets")
    created_time = metadata.get("created_time")
    view_namespace = metadata.get("view_catalog_and_namespace", "")
    return TableDefinition(
        name=name,
        object_type=metadata["type"],
        columns=tuple(
            ColumnDefinition(
                c["name"], _format_data_type(c["type"]), c["nullable"], c.get("comment")
            )
            for c in metadata["columns"]
        ),
        provider=provider,
        location=metadata.get("location", "").rstrip("/") or None,
        partition_columns=get_tuple("partition_columns"),
        clustering_columns=get_tuple("clustering_columns"),
        buckets=num_buckets
        and BucketSpec(
            num_buckets, get_tuple("bucket_columns"), get_tuple("sort_columns")
        ),
        transforms=get_tuple("transforms"),
        options=drop_redacted(options),
        properties=drop_redacted(properties),
        comment=metadata.get("comment"),
        collation=metadata.get("collation"),
        view_text=metadata.get("view_text"),
        view_context=SqlContext(
            (
                SchemaName.parse(view_namespace)
                if view_namespace.count(".") == 1
                else None
            ),
            drop_redacted(metadata.get("view_creation_spark_configuration", {})),
        ),
        view_outputs=get_tuple("view_query_output_columns"),
        view_schema_mode=metadata.get("view_schema_mode"),
        owner=metadata.get("owner"),
        created_at=created_time
        and datetime.fromisoformat(created_time).replace(tzinfo=None),
        withheld=tuple(
            key for key, value in (options | properties).items() if value == REDACTED
        ),
    )


def _format_data_type(type_json: Mapping[str, Any]) -> str:
    """Format a JSON type description as a Spark type string, such as ``map<string,int>``."""
    match type_json:
        case {"element_type": element}:
            return f"array<{_format_data_type(element)}>"
        case {"key_type": key, "value_type": value}:
            return f"map<{_format_data_type(key)},{_format_data_type(value)}>"
        case {"fields": fields}:
            members = (
                f"{member['name']}:{_format_data_type(member['type'])}"
                for member in fields
            )
            return f"struct<{','.join(members)}>"
        case {"precision": precision, "scale": scale}:
            return f"decimal({precision},{scale})"
        case {"name": type_name, "length": length}:
            return f"{type_name}({length})"
        case {"start_unit": start, "end_unit": end}:
            return f"interval {start}" if start == end else f"interval {start} to {end}"
        case {"collation": collation} if collation != "UTF8_BINARY":
            return f"string collate {collation}"
        case {"name": "timestamp_ltz"}:
            return "timestamp"
    return type_json["name"]
