r"""Expressions that extract and rewrite identifiers in SQL, skipping string literals and comments.

The patterns scan from left to right: ``\G`` anchors each match to the end of the previous one, so
no match can start inside a string literal. All repetition is possessive, which keeps matching time
linear and stack depth constant regardless of input length.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# SQL token patterns. An unterminated token extends to the end of the input.
SINGLE_QUOTED = r"'(?:[^'\\]++|\\.?)*+'?"
DOUBLE_QUOTED = r'"(?:[^"\\]++|\\.?)*+"?'
COMMENT = r"--[^\n]*+|/\*(?:[^*]++|\*(?!/))*+(?:\*/)?"
BACKTICKED = r"`[^`]*+`?"
WORD = r"\w++"
STRING_OR_COMMENT = f"{SINGLE_QUOTED}|{DOUBLE_QUOTED}|{COMMENT}"


def replace_catalog(text: Column, source: str, target: str) -> Column:
    """Replace the catalog ``source`` with ``target`` wherever it starts a qualified name."""
    replacement = target.replace("\\", "\\\\").replace("$", "\\$")
    return F.regexp_replace(
        text,
        _catalog_qualifier_pattern(source),
        "${before}${tick}" + replacement + "${tick}",
    )


def count_catalog_references(text: Column, catalog: str) -> Column:
    """Count the qualified names that start with ``catalog``."""
    return F.coalesce(
        F.regexp_count(text, F.lit(_catalog_qualifier_pattern(catalog))), F.lit(0)
    )


def _catalog_qualifier_pattern(catalog: str) -> str:
    name = re.escape(catalog)
    qualifier = rf"(?<!\.)(?:{name}|`{name}`)\."
    other_token = f"(?!{qualifier})(?:{STRING_OR_COMMENT}|{BACKTICKED}|{WORD}|.)"
    return rf"(?si)\G(?<before>(?:{other_token})*+)(?<tick>`?){name}\k<tick>"


def normalize_sql(text: Column) -> Column:
    """Lowercase SQL, replace each string literal and comment with a space, and remove backticks."""
    code_pattern = rf"""(?:[^'"`/-]++|{BACKTICKED}|-(?!-)|/(?!\*))*+"""
    stripped_sql = F.regexp_replace(
        F.lower(text), rf"(?s)\G({code_pattern})(?:{STRING_OR_COMMENT})", "$1 "
    )
    return F.replace(stripped_sql, F.lit("`"))


def extract_table_references(normalized_sql: Column) -> Column:
    """Extract the distinct names after FROM or JOIN in normalized SQL, excluding CTE names."""
    table_pattern = r"(?<!\w)(?:from|join)\s++(?=(\w++(?:\.\w++)*+))"
    cte_pattern = r"(?<!\w)(\w++)(?=\s++as\s*+\()"
    return F.array_except(
        F.regexp_extract_all(normalized_sql, F.lit(table_pattern), 1),
        F.regexp_extract_all(normalized_sql, F.lit(cte_pattern), 1),
    )


def escape_sql_string(text: Column) -> Column:
    """Escape text for use in a single-quoted SQL string literal."""
    return F.regexp_replace(text, r"['\\]", r"\\$0")


def unescape_sql_string(text: Column) -> Column:
    """Remove the escaping backslashes from the contents of a single-quoted string literal."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def first_match(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract a group from the first match. Unlike ``regexp_extract``, return null on no match."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), group), 0)
