"""Qualified schema and object names, and helpers for quoting SQL identifiers and literals."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

SESSION_CATALOG = "spark_catalog"

# Default catalog names used in exported metadata.
SOURCE_CATALOG = "hive_metastore"
TARGET_CATALOG = "lake"

# Table name suffix used while a replacement table is being written.
STAGING_SUFFIX = "temporary"

# Name suffix of the table that tracks which files were loaded into a target table.
LOAD_HISTORY_SUFFIX = "load_history"

_NAME_PART = r"`(?:[^`]|``)+`|[^.`]+"

NameList = str | Iterable[str] | None


def quote(identifier: str) -> str:
    """Quote an identifier with backticks for safe use in SQL."""
    return "`" + identifier.replace("`", "``") + "`"


def literal(text: str | None) -> str:
    """Format text as a SQL literal. ``${`` is also escaped to block Spark variable substitution."""
    if text is None:
        return "NULL"
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\u007b")
        + "'"
    )


def format_column_list(names: Iterable[str]) -> str:
    """Format a parenthesized list of quoted column names for table layout clauses."""
    return f"({', '.join(map(quote, names))})"


def format_properties(properties: Mapping[str, str]) -> str:
    """Format a parenthesized list of key-value pairs for OPTIONS or TBLPROPERTIES."""
    pairs = (f"{literal(key)} = {literal(value)}" for key, value in properties.items())
    return f"({', '.join(pairs)})"


def require_non_empty(value: str | None, param_name: str) -> str:
    """Return the trimmed value of a required parameter, raising if it is None or blank."""
    if value is None or not value.strip():
        raise ValueError(f"{param_name} must not be empty")
    return value.strip()


def normalize_names(names: NameList) -> list[str]:
    """Return sorted, distinct, lowercase names from an iterable or a comma-separated string."""
    parts = names.split(",") if isinstance(names, str) else names or ()
    return sorted({part.strip().lower() for part in parts} - {""})


def unquote(part: str) -> str:
    """Remove backtick quoting and escaping from a name part, if it is quoted."""
    return part[1:-1].replace("``", "`") if part.startswith("`") else part


def _split_qualified_name(
    text: str | None, param_name: str, expected_format: str
) -> list[str]:
    """Split a qualified name of the expected format into parts. The leading catalog is optional."""
    text = require_non_empty(text, param_name)
    num_parts = expected_format.count(".") + 1
    parts = re.findall(_NAME_PART, text)
    if ".".join(parts) != text or len(parts) not in (num_parts - 1, num_parts):
        raise ValueError(
            f"{param_name} must be written as {expected_format}, not as {text}"
        )
    catalog, *names = [SESSION_CATALOG, *(unquote(part.strip()) for part in parts)][
        -num_parts:
    ]
    # In Spark, the session catalog name is case-insensitive, but other catalog names are not.
    return [SESSION_CATALOG if catalog.lower() == SESSION_CATALOG else catalog, *names]


@dataclass(frozen=True, order=True)
class SchemaName:
    """A catalog-qualified schema name."""

    catalog: str
    name: str

    @classmethod
    def parse(
        cls, text: str | SchemaName | None, param_name: str = "schema"
    ) -> SchemaName:
        """Parse ``schema`` or ``catalog.schema``, defaulting to the session catalog."""
        if isinstance(text, SchemaName):
            return text
        catalog, name = _split_qualified_name(text, param_name, "[catalog.]schema")
        return cls(catalog, name.lower())

    @property
    def sql(self) -> str:
        """The quoted name for use in SQL statements."""
        return f"{quote(self.catalog)}.{quote(self.name)}"

    def child(self, name: str) -> ObjectName:
        """Return the qualified name of an object in this schema."""
        return ObjectName(self, require_non_empty(name, "object name").lower())

    def __str__(self) -> str:
        return f"{self.catalog}.{self.name}"


@dataclass(frozen=True, order=True)
class ObjectName:
    """The fully qualified name of a table, view or function."""

    schema: SchemaName
    name: str

    @classmethod
    def parse(
        cls, text: str | ObjectName | None, param_name: str = "table name"
    ) -> ObjectName:
        """Parse ``schema.name`` or ``catalog.schema.name``."""
        if isinstance(text, ObjectName):
            return text
        catalog, schema, name = _split_qualified_name(
            text, param_name, "[catalog.]schema.name"
        )
        return SchemaName(catalog, schema.lower()).child(name)

    @property
    def sql(self) -> str:
        """The quoted name for use in SQL statements."""
        return f"{self.schema.sql}.{quote(self.name)}"

    def with_suffix(self, suffix: str) -> ObjectName:
        """Return a suffixed name for a helper object in the same schema."""
        return self.schema.child(f"{self.name}_{suffix}")

    def __str__(self) -> str:
        return f"{self.schema}.{self.name}"


@dataclass(frozen=True)
class MigrationRoute:
    """The source and target schemas of a migration."""

    source: SchemaName
    target: SchemaName

    @classmethod
    def between(
        cls, source_schema: str, target_catalog: str, target_schema: str | None
    ) -> MigrationRoute:
        """Check a job's parameters. Without a target schema the source's name is used."""
        source = SchemaName.parse(source_schema, "source schema")
        catalog = require_non_empty(target_catalog, "target catalog")
        schema = (target_schema or "").strip() or quote(source.name)
        return cls(source, SchemaName.parse(f"{catalog}.{schema}", "target schema"))

    def targets(
        self, sources: list[ObjectName], new_name: str | None = None
    ) -> list[ObjectName]:
        """Return the target name for each source. ``new_name`` requires exactly one source."""
        new_name = (new_name or "").strip()
        if new_name and len(sources) != 1:
            raise ValueError(f"a new name needs exactly one source, not {len(sources)}")
        targets = [self.target.child(new_name or source.name) for source in sources]
        if conflicts := set(sources) & set(targets):
            raise ValueError(f"{min(conflicts)} cannot be migrated onto itself")
        return targets
