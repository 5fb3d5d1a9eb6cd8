"""Rewrite references in view and function SQL to point at the target, and resolve dependencies."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from threading import Lock
from typing import NamedTuple

from pyspark.sql import SparkSession

from tableferry.errors import MigrationError
from tableferry.names import ObjectName, MigrationRoute, SchemaName, quote
from tableferry.operators.sql_names import (
    CALL,
    OTHER,
    RELATION,
    NameToken,
    extract_names,
)
from tableferry.provenance import STAMP_VERBS
from tableferry.runs import Step
from tableferry.runtime import current_schema, settings
from tableferry.sources.catalog import SqlContext, find
from tableferry.sources.exports import VIEW

# Match the analysed plan nodes that reference tables, views and table functions.
_IDENTIFIER = r"(?:\w+|(?:`[^`]*`)+)"
_PLAN_REFERENCE_PATTERN = re.compile(
    rf"(?m)^[ :+-]*(?:SubqueryAlias|SQLFunctionNode) ({_IDENTIFIER}\.{_IDENTIFIER}\.{_IDENTIFIER})$"
)

# The current schema and SQL config are session-wide, so changes to them need a lock.
_SESSION_LOCK = Lock()


class Body(NamedTuple):
    """The SQL of a view or function, and the default schema for its unqualified names."""

    sql: str
    home: SchemaName


@dataclass(frozen=True)
class ReferenceRewriter:
    """Rewrites catalog and schema qualifiers, leaving strings, comments and other SQL unchanged."""

    route: MigrationRoute
    others: Mapping[SchemaName, SchemaName] = field(default_factory=dict)
    """Source-to-target mapping for other schemas. Map a schema to itself to keep referencing it."""
    moves_catalog: bool = True
    """Whether unmapped source catalog schemas map to the same name in the target catalog."""

    @classmethod
    def along(
        cls, route: MigrationRoute, moved_schemas: Mapping[str, str] | None
    ) -> ReferenceRewriter:
        """Create a rewriter from a route and an optional mapping of other schemas."""
        schema_pairs = (
            map(SchemaName.parse, pair) for pair in (moved_schemas or {}).items()
        )
        return cls(route, dict(schema_pairs))

    def destination(self, schema: SchemaName) -> SchemaName:
        """Return the schema that the given schema maps to."""
        source = self.route.source
        target = self.route.target
        use_target_catalog = self.moves_catalog and schema.catalog == source.catalog
        fallback = (
            SchemaName(target.catalog, schema.name) if use_target_catalog else schema
        )
        return target if schema == source else self.others.get(schema, fallback)

    def text(self, sql: str) -> str:
        """Return the SQL with its references rewritten for the target."""
        tokens = extract_names(sql)
        relations = {token.words[-2:] for token in tokens if token.role == RELATION}
        # The last part of a name is a table, alias or column, and shadows a schema of that name.
        shadowing_names = {token.words[-1] for token in tokens}
        fragments, position = [], 0
        for token in tokens:
            parts = token.words
            if (
                token.role != OTHER
                or parts[0] not in shadowing_names
                or {parts[:2], parts[1:3]} & relations
            ):
                if rewritten := self._moved(token):
                    fragments += [sql[position : token.start], rewritten]
                    position = token.end
        return "".join(fragments) + sql[position:]

    @contextmanager
    def like(self, spark: SparkSession, context: SqlContext) -> Iterator[None]:
        """Temporarily apply a definition's SQL config and switch to its mapped default schema.

        A definition records a default schema even if all its names are qualified, so the mapped
        schema may not exist. In that case, fall back to the route's target.
        """
        default_schema = self.destination(context.home or self.route.source)
        if not spark.catalog.databaseExists(default_schema.sql):
            default_schema = self.route.target
        modifiable_conf = {
            k: v for k, v in context.settings.items() if spark.conf.isModifiable(k)
        }
        with _SESSION_LOCK, current_schema(spark, default_schema), settings(
            spark, modifiable_conf
        ):
            yield

    def check_reads(self, spark: SparkSession, query: str) -> None:
        """Raise if the analysed plan references a migrated source object, directly or transitively.

        This covers any object in a schema being migrated, and any table in an unmapped schema that
        has a provenance stamp.
        """
        explain_output = spark.sql(f"EXPLAIN EXTENDED {query}").collect()[0][0]
        if "== Analyzed Logical Plan ==" not in explain_output:
            raise MigrationError(f"it cannot be analysed: {explain_output}")
        for name in sorted(
            map(ObjectName.parse, set(_PLAN_REFERENCE_PATTERN.findall(explain_output)))
        ):
            if self.destination(name.schema) != name.schema:
                raise MigrationError(f"it would still read {name}")
            if name.schema in (self.route.target, *self.others, *self.others.values()):
                continue
            properties = table.properties if (table := find(spark, name)) else {}
            if migrated_to := [
                properties[f"{verb}_to"]
                for verb in STAMP_VERBS
                if f"{verb}_to" in properties
            ]:
                raise MigrationError(
                    f"it would still read {name}, which has gone to {migrated_to[0]}; "
                    f"map {name.schema} to its target, or to itself to keep reading it"
                )

    def _moved(self, token: NameToken) -> str | None:
        """Return the name with rewritten qualifiers, or None if they are unchanged."""
        parts, source = token.words, self.route.source
        catalogs = {
            schema.catalog.lower(): schema.catalog for schema in (source, *self.others)
        }
        if len(parts) > 2 and parts[0] in catalogs:
            old_schema = SchemaName(catalogs[parts[0]], parts[1])
            qualifier_count = 2
        elif len(parts) > 2 if token.role == OTHER else len(parts) == 2:
            old_schema = SchemaName(source.catalog, parts[0])
            qualifier_count = 1
        else:
            return None
        new_schema = self.destination(old_schema)
        implicit_catalogs = (old_schema.catalog, self.route.target.catalog)
        needs_catalog = (
            qualifier_count == 2 or new_schema.catalog not in implicit_catalogs
        )
        new_qualifiers = (
            (new_schema.catalog, new_schema.name)
            if needs_catalog
            else (new_schema.name,)
        )
        if new_qualifiers == parts[:qualifier_count]:
            return None
        is_unquoted = token.parts[0][0] != "`"
        formatted = (
            q if is_unquoted and re.fullmatch(r"\w+", q, re.ASCII) else quote(q)
            for q in new_qualifiers
        )
        return ".".join([*formatted, *token.parts[qualifier_count:]])


def sort_by_dependencies(bodies: Mapping[Step, Body]) -> list[Step]:
    """Topologically sort steps into numbered waves by what they read or call, in linear time.

    A name that is also used other than as a relation or call may be local, such as a CTE name, so
    it is only a possible dependency. To break a cycle, a step with only such dependencies left is
    scheduled first.
    """
    steps_by_key = {_get_dependency_key(step): step for step in bodies}
    pending: dict[Step, dict[Step, bool]] = {}
    dependents = defaultdict(list)
    for step, (sql, default_schema) in bodies.items():
        tokens = extract_names(sql)
        local_names = {token.words for token in tokens if token.role == OTHER}
        pending[step] = {
            dependency: token.words not in local_names
            for token in tokens
            if (
                dependency := steps_by_key.get(
                    (token.role, *(default_schema.name, *token.words)[-2:]), step
                )
            )
            != step
        }
        for dependency in pending[step]:
            dependents[dependency].append(step)

    ordered: list[Step] = []
    wave = [step for step, dependencies in pending.items() if not dependencies]
    while pending:
        wave = wave or [min(pending, key=lambda step: any(pending[step].values()))]
        wave_number, next_wave = len(ordered) + 1, []
        for step in wave:
            del pending[step]
            ordered.append(replace(step, wave=wave_number))
            for dependent in filter(pending.__contains__, dependents[step]):
                del pending[dependent][step]
                if not pending[dependent]:
                    next_wave.append(dependent)
        wave = next_wave
    return ordered


def _get_dependency_key(step: Step) -> tuple[str, str, str]:
    role = RELATION if step.object_type == VIEW else CALL
    return role, step.source.schema.name, step.source.name
