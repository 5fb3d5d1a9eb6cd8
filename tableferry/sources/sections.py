"""Split line-numbered command output into sections, for all described objects at once.

Each object's lines are processed in blocks of consecutive line numbers, so even a very long
description is distributed across tasks. Line numbers are 32-bit: a block has at most 2^16 distinct
lines and an object at most 2^16 blocks, which bounds the size of every array collected here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableferry.functions.running import with_running_total

BLOCK_BITS = 16


def extract_section_lines(
    lines_df: DataFrame,
    id_column: str,
    *,
    ends_section: Column,
    openers: dict[str, Column],
    preamble: str | None = None,
) -> DataFrame:
    """Return the deduplicated lines that belong to a section, with its name in ``section``.

    A section starts at the first line matching its predicate in ``openers`` and ends just before
    the next line matching ``ends_section``. Opening lines must also match ``ends_section``. Lines
    before the first such boundary are assigned to the section named by ``preamble``.
    """
    line_no = F.col("line_no")
    block_lines_df = lines_df.withColumn("block", F.shiftright(line_no, BLOCK_BITS))

    def find_section_end(section: str) -> Column:
        return F.array_min(F.filter("ends", lambda end: end > F.col(section)))

    block_bounds_df = block_lines_df.groupBy(id_column, "block").agg(
        F.collect_set(F.when(ends_section, line_no)).alias("ends"),
        *(
            F.min(F.when(is_start, line_no)).alias(section)
            for section, is_start in openers.items()
        ),
    )
    object_window = Window.partitionBy(id_column)
    candidate_ends = F.array(F.array_min("ends"), *map(find_section_end, openers))
    section_bounds_df = block_bounds_df.select(
        id_column,
        "block",
        F.flatten(F.collect_list(candidate_ends).over(object_window)).alias("ends"),
        *(F.min(section).over(object_window).alias(section) for section in openers),
    ).select(
        id_column,
        "block",
        *openers,
        F.array_min("ends").alias("first_end"),
        *(find_section_end(section).alias(f"{section}_end") for section in openers),
    )

    def is_before(end_column: str) -> Column:
        return F.col(end_column).isNull() | (line_no < F.col(end_column))

    section_name = F.when(is_before("first_end"), F.lit(preamble))
    for section in openers:
        section_name = section_name.when(
            (line_no >= F.col(section)) & is_before(f"{section}_end"), section
        )
    return (
        block_lines_df.distinct()
        .join(section_bounds_df, [id_column, "block"])
        .select(*block_lines_df.columns, section_name.alias("section"))
        .filter(F.col("section").isNotNull())
    )


def with_ordinal(lines_df: DataFrame, id_column: str) -> DataFrame:
    """Add a 1-based ``ordinal`` within each section to the output of ``extract_section_lines``."""
    numbered_df = with_running_total(
        lines_df, "ordinal", F.lit(1), group=[id_column, "section"], order=["line_no"]
    )
    return numbered_df.withColumn("ordinal", F.col("ordinal").cast("int"))
