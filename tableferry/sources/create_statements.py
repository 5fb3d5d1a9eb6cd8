"""Parse the clauses of exported ``CREATE TABLE`` and ``CREATE VIEW`` statements.

Clause keywords can also appear in comments, and parentheses in data types. Clauses are therefore
matched against a masked copy of the text (the outline), with all parenthesized content blanked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.sqltext import (
    BACKTICKED,
    SINGLE_QUOTED,
    WORD,
    first_match,
    unescape_sql_string,
)

_CREATE_HEADER_PATTERN = r"^CREATE (TABLE|VIEW) ((?:`[^`]*+`|[^\s()`'])++) (?=\()"

# Matches a complete single-quoted string literal and captures its content.
STRING_CONTENT = r"'((?:[^'\\]++|\\.)*+)'"

# Clauses that take a parenthesized list or a string literal, mapped to their output columns.
LIST_CLAUSES = {
    "PARTITIONED BY": "partitioned_by",
    "CLUSTER BY": "cluster_by",
    "OPTIONS": "options_text",
    "TBLPROPERTIES": "properties_text",
}
STRING_CLAUSES = {"COMMENT": "table_comment", "LOCATION": "storage_location"}


def mask_parenthesized_text(text: Column) -> Column:
    """Replace text inside top-level parentheses with spaces, truncating after an unclosed one."""
    tokens = F.regexp_extract_all(
        text, F.lit(rf"(?s)[()]|(?:[^()'`]++|{SINGLE_QUOTED}|{BACKTICKED})++"), 0
    )

    def make_state(depth: Column, masked_length: Column, output: Column) -> Column:
        return F.struct(
            depth.alias("depth"), masked_length.alias("hidden"), output.alias("shown")
        )

    def consume_token(acc: Column, token: Column) -> Column:
        depth_delta = F.when(token == "(", 1).when(token == ")", -1).otherwise(0)
        depth = F.greatest(acc["depth"] + depth_delta, F.lit(0))
        output = F.concat(acc["shown"], F.repeat(F.lit(" "), acc["hidden"]), token)
        return F.when(
            (acc["depth"] > 0) & (depth > 0),
            make_state(depth, acc["hidden"] + F.length(token), acc["shown"]),
        ).otherwise(make_state(depth, F.lit(0), output))

    return F.aggregate(
        tokens, make_state(F.lit(0), F.lit(0), F.lit("")), consume_token
    )["shown"]


def build_clause_prefix_pattern(keywords: str, unless_after: str | None = None) -> str:
    """Build a regex matching masked text up to and including the first ``keywords`` occurrence."""
    keyword_pattern = r"\s++".join(keywords.split()) + r"(?!\w)"
    stop_pattern = (
        rf"{keyword_pattern}|{unless_after}(?!\w)" if unless_after else keyword_pattern
    )
    return rf"(?:(?!{stop_pattern})(?:\s++|{SINGLE_QUOTED}|{BACKTICKED}|{WORD}|.))*+{keyword_pattern}\s*+"


def parse_statement_clauses(statements: DataFrame) -> DataFrame:
    """Parse each statement into a row of name, columns, format, layout, options and properties.

    A statement is readable if it has a valid ``CREATE`` header and a closed column list. Missing
    and truncated clauses are null, and anything after ``AS`` is ignored.
    """
    text = F.col("text")
    body = F.col("rest")
    masked_body = F.col("outline")

    def build_prefix(keywords: str) -> str:
        return build_clause_prefix_pattern(keywords, unless_after="AS")

    def extract_list(prefix: str) -> Column:
        start = F.length(first_match(masked_body, rf"(?s)^({prefix}\() *+\)"))
        length = F.instr(F.substr(masked_body, start + 1), ")") - 1
        return F.trim(F.substr(body, start + 1, length))

    clauses = {
        "object_kind": F.regexp_extract(text, _CREATE_HEADER_PATTERN, 1),
        "object_name": F.replace(
            F.regexp_extract(text, _CREATE_HEADER_PATTERN, 2), F.lit("`")
        ),
        "provider": first_match(masked_body, rf"(?s)^{build_prefix('USING')}({WORD})"),
        "column_list": extract_list(""),
    }
    for keywords, column in LIST_CLAUSES.items():
        clauses[column] = extract_list(build_prefix(keywords))
    for keywords, column in STRING_CLAUSES.items():
        clauses[column] = unescape_sql_string(
            first_match(masked_body, f"(?s)^{build_prefix(keywords)}{STRING_CONTENT}")
        )

    return (
        statements.withColumn(
            "text", F.replace("createtab_stmt", F.lit("\n"), F.lit(" "))
        )
        .withColumn(
            "rest", F.regexp_extract(text, f"(?s){_CREATE_HEADER_PATTERN}(.*)", 3)
        )
        .withColumn("outline", mask_parenthesized_text(body))
        .withColumn(
            "readable", F.coalesce(masked_body.rlike(r"^\( *+\)"), F.lit(False))
        )
        .select(
            "statement_id",
            "readable",
            *(
                F.when(F.col("readable"), value).alias(name)
                for name, value in clauses.items()
            ),
        )
    )
