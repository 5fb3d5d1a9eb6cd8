"""Look up tables by storage location across schemas."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Collection
from threading import Lock

from pyspark.errors import AnalysisException
from pyspark.sql import Row, SparkSession

from tableferry.names import SESSION_CATALOG, ObjectName, SchemaName
from tableferry.runtime import map_concurrently
from tableferry.sources.catalog import find, list_schema_names

# Describing a schema fails if one of its tables, or a temporary view, is dropped concurrently.
_MAX_ATTEMPTS = 10


class TableLocationIndex:
    """Index of all table locations in the session catalog and the given schemas' catalogs.

    Locations are loaded lazily, with one statement per schema, and cached. Partition directories
    outside their table's location are not indexed.
    """

    def __init__(self, spark: SparkSession, *schemas: SchemaName):
        self._spark, self._schemas = spark, set(schemas)
        self._lock = Lock()
        self._sorted: list[tuple[str, ObjectName]] | None = None

    def inside(self, path: str, besides: Collection[ObjectName]) -> ObjectName | None:
        """Find a table located at or under ``path``, excluding those in ``besides``."""
        return self._first_between(f"{path}/", f"{path}0", besides)

    def overlapping(
        self, path: str, besides: Collection[ObjectName]
    ) -> ObjectName | None:
        """Find a table located at, under or above ``path``, excluding those in ``besides``."""
        ancestors = (path[: slash.end()] for slash in re.finditer("/", path))
        matches = (
            self._first_between(ancestor, f"{ancestor}\0", besides)
            for ancestor in ancestors
        )
        return self.inside(path, besides) or next(filter(None, matches), None)

    def _first_between(
        self, low: str, high: str, besides: Collection[ObjectName]
    ) -> ObjectName | None:
        entries = self._entries()
        for location, name in entries[
            bisect_left(entries, (low,)) : bisect_left(entries, (high,))
        ]:
            table = None if name in besides else find(self._spark, name)
            if table and f"{table.location}/" == location:
                return name
        return None

    def _entries(self) -> list[tuple[str, ObjectName]]:
        with self._lock:
            if self._sorted is None:
                catalogs = {
                    SESSION_CATALOG,
                    *(schema.catalog for schema in self._schemas),
                }
                schemas = self._schemas.union(*map(self._schemas_of, catalogs))
                entries_per_schema = map_concurrently(
                    self._spark, self._locations_in, schemas
                )
                self._sorted = sorted(
                    entry for entries in entries_per_schema for entry in entries
                )
            return self._sorted

    def _schemas_of(self, catalog: str) -> list[SchemaName]:
        try:
            return [
                SchemaName(catalog, name)
                for name in list_schema_names(self._spark, catalog)
            ]
        except AnalysisException as error:
            if "does not support namespaces" not in str(error):
                raise
            return []

    def _locations_in(self, schema: SchemaName) -> list[tuple[str, ObjectName]]:
        return [
            (f"{location.rstrip('/')}/", schema.child(table.tableName))
            for table in self._described(schema, _MAX_ATTEMPTS)
            for location in re.findall(r"(?m)^Location: (.*)$", table.information)
        ]

    def _described(self, schema: SchemaName, remaining_attempts: int) -> list[Row]:
        try:
            return self._spark.sql(
                f"SHOW TABLE EXTENDED IN {schema.sql} LIKE '*'"
            ).collect()
        except AnalysisException as error:
            if error.getCondition() == "SCHEMA_NOT_FOUND":
                return []
            if (
                error.getCondition() == "TABLE_OR_VIEW_NOT_FOUND"
                and remaining_attempts > 1
            ):
                return self._described(schema, remaining_attempts - 1)
            raise
