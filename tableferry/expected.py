"""Independent DuckDB reference queries used to test report output.

Each query is named after its report and stored in the adjacent ``sql`` directory. ``{{name}}``
includes a query from the same directory, and ``{{package/name}}`` one from another package.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path


def load_expected_sql(report: Callable[..., object]) -> str | None:
    """Return a report's reference query, or None if its result cannot be expressed in SQL."""
    sql_path = Path(inspect.getfile(report)).parent / "sql" / f"{report.__name__}.sql"
    return _expand_includes(sql_path) if sql_path.exists() else None


def _expand_includes(sql_path: Path) -> str:
    def resolve_include(match: re.Match[str]) -> str:
        package, name = match.groups()
        sql_dir = sql_path.parents[2] / package / "sql" if package else sql_path.parent
        return f"(\n{_expand_includes(sql_dir / f'{name}.sql')})"

    return re.sub(
        r"\{\{(?:(\w+)/)?(\w+)\}\}",
        resolve_include,
        sql_path.read_text(encoding="utf-8"),
    )
