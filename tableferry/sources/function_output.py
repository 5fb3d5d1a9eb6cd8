"""Parse exported ``DESCRIBE FUNCTION`` output into definitions and signatures.

The input has one row per output line: ``function_id``, ``line_no`` and ``function_desc``. Lines
may be null, duplicated or out of order. A multiline function body occupies a single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.functions.aggregates import first_where
from tableferry.sources.sections import extract_section_lines, with_ordinal

# Map DESCRIBE FUNCTION labels to output columns and sections.
FIELDS = {
    "Function": "function_name",
    "Class": "class_name",
    "Type": "function_type",
    "Language": "language_name",
    "Deterministic": "deterministic",
    "Comment": "function_comment",
    "Body": "body",
}
SECTIONS = {"Input:": "input", "Returns:": "returns"}
NO_PARAMETERS = "()"


def parse_function_descriptions(lines_df: DataFrame) -> DataFrame:
    """Return one row per function: name, kind, class, language, determinism, comment and body."""
    label, text = F.col("label"), F.col("text")
    labelled_df = lines_df.select(
        "function_id",
        "line_no",
        F.substring_index("function_desc", ":", 1).alias("label"),
        F.regexp_extract("function_desc", r"(?s)^\w++:\s++(.*)", 1).alias("text"),
    ).withColumn(
        "text",
        F.when(label == "Body", text).otherwise(F.substring_index(text, "\n", 1)),
    )
    fields_df = labelled_df.groupBy("function_id").agg(
        *(
            first_where(text, (label == field_label) & (text != ""), "line_no").alias(
                column
            )
            for field_label, column in FIELDS.items()
        )
    )
    kind = (
        F.when(F.col("class_name").isNotNull(), "class")
        .when(F.lower("language_name") == "python", "python")
        .when(F.col("function_type") == "TABLE", "sql_table")
        .otherwise("sql_scalar")
    )
    return fields_df.select(
        "function_id",
        "function_name",
        kind.alias("kind"),
        "class_name",
        "function_type",
        "language_name",
        (F.lower("deterministic") == "true").alias("is_deterministic"),
        "function_comment",
        "body",
    )


def extract_signature_entries(lines_df: DataFrame) -> DataFrame:
    """Extract each function's parameters and return columns, with ``section`` and ``line_no``."""
    text = F.col("function_desc")
    section_lines_df = extract_section_lines(
        lines_df,
        "function_id",
        ends_section=text.isNull() | ~text.startswith(" "),
        openers={
            section: text.startswith(label) for label, section in SECTIONS.items()
        },
    )
    entry = F.col("entry_text")
    return (
        section_lines_df.withColumn(
            "entry_text", F.trim(F.regexp_replace(text, r"^\w++:", ""))
        )
        .filter(
            (entry != "") & ~((F.col("section") == "input") & (entry == NO_PARAMETERS))
        )
        .drop("function_desc")
    )


def parse_function_signatures(lines_df: DataFrame) -> DataFrame:
    """Return one row per parameter and return column, with a 1-based ordinal per section."""
    return with_ordinal(extract_signature_entries(lines_df), "function_id").select(
        "function_id", F.col("section").alias("section_name"), "ordinal", "entry_text"
    )
