"""Provenance stamps that record a migration's target, user, time and method on the source table."""

from __future__ import annotations

import re
from collections.abc import Mapping
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import SparkSession

from tableferry.names import ObjectName, format_properties, literal
from tableferry.sources.catalog import describe

# Property key prefixes for clone, rewrite and registration stamps, respectively.
STAMP_VERBS = ("cloned", "upgraded", "synced")
STAMP_KEYS = frozenset(
    f"{verb}_{suffix}" for verb in STAMP_VERBS for suffix in ("to", "by", "at", "type")
)

# Prefixes of the stamp line in a table comment. Clones do not stamp the comment.
COMMENT_STAMP_PREFIXES = {"upgraded": "Upgraded to", "synced": "Synced to"}
_COMMENT_STAMP = re.compile(
    rf"(?:{'|'.join(COMMENT_STAMP_PREFIXES.values())}) \S+ by \S+ at .*? via .*\n?"
)


class CopyInterval(NamedTuple):
    """The interval from when a copy started reading its source until it was verified."""

    began: datetime
    ended: datetime


def stamp_provenance(
    spark: SparkSession,
    source: ObjectName,
    verb: str,
    target: ObjectName,
    method: str,
    start_time: datetime | None = None,
    *,
    in_comment: bool = False,
) -> None:
    """Set the ``<verb>_to``, ``_by``, ``_at`` and ``_type`` properties on the source table.

    If ``in_comment`` is set, also write these details as the first line of the table comment,
    replacing any previous stamp. The rest of the comment is preserved.
    """
    properties = {
        f"{verb}_to": str(target),
        f"{verb}_by": spark.sql("VALUES (current_user())").collect()[0][0],
        f"{verb}_at": datetime.now(UTC).isoformat(sep=" "),
        f"{verb}_type": method,
    }
    if start_time:
        properties[_start_time_key(verb)] = start_time.isoformat(sep=" ")
        properties[_target_key(verb)] = str(target).encode().hex()
    spark.sql(
        f"ALTER TABLE {source.sql} SET TBLPROPERTIES {format_properties(properties)}"
    )
    if in_comment:
        user = properties[f"{verb}_by"]
        timestamp = properties[f"{verb}_at"]
        stamp_line = f"{COMMENT_STAMP_PREFIXES[verb]} {target} by {user} at {timestamp} via {method}"
        comment = "\n".join(
            filter(
                None, [stamp_line, strip_comment_stamp(describe(spark, source).comment)]
            )
        )
        spark.sql(f"COMMENT ON TABLE {source.sql} IS {literal(comment)}")


def strip_comment_stamp(comment: str | None) -> str | None:
    """Remove the leading provenance stamp from a table comment, if present."""
    match = _COMMENT_STAMP.match(comment or "")
    return (comment[match.end() :] or None) if match else comment


def stamp_matches_target(
    properties: Mapping[str, str], verb: str, target: ObjectName
) -> bool:
    """Return whether a table's stamp refers to ``target``, even if the catalog redacts that name."""
    if f"{verb}_to" in properties:
        return properties[f"{verb}_to"] == str(target)
    return properties.get(_target_key(verb)) == str(target).encode().hex()


def get_last_copy_interval(
    properties: Mapping[str, str], verb: str, target: ObjectName
) -> CopyInterval | None:
    """Return the last copy interval for ``target``, or None without a matching timezone-aware stamp."""
    keys = (_start_time_key(verb), f"{verb}_at")
    try:
        interval = CopyInterval(
            *(datetime.fromisoformat(properties.get(key, "")) for key in keys)
        )
    except ValueError:
        return None
    is_tz_aware = all(timestamp.tzinfo for timestamp in interval)
    return (
        interval
        if is_tz_aware and stamp_matches_target(properties, verb, target)
        else None
    )


def _start_time_key(verb: str) -> str:
    return f"tableferry.{verb}_began"


def _target_key(verb: str) -> str:
    return f"tableferry.{verb}_target"
