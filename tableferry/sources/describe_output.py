"""Parse the exported ``DESCRIBE`` output of an entire metastore into object and column metadata.

The input has one row per output line: ``describe_id``, ``line_no``, ``col_name``, ``data_type``
and ``col_comment``. Rows may be duplicated and in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.functions.aggregates import first_where
from tableferry.functions.joins import lookup
from tableferry.runtime import scratch_scope, store
from tableferry.sources.sections import extract_section_lines, with_ordinal

# Section headings in DESCRIBE output, and its detail labels mapped to output columns.
COLUMN_HEADING = "# col_name"
PARTITION_HEADING = "# Partition Information"
CLUSTERING_HEADING = "# Clustering Information"
DETAIL_HEADING = "# Detailed Table Information"
DETAIL_COLUMNS = {
    "Catalog": "catalog_name",
    "Database": "schema_name",
    "Table": "object_name",
    "Type": "object_type",
    "Provider": "provider",
    "Location": "storage_location",
    "Comment": "table_comment",
    "View Text": "view_text",
}


def parse_object_descriptions(lines: DataFrame) -> DataFrame:
    """Return one row of object details per ``describe_id``, with nulls for missing details.

    Details are read only below the detail heading, so a column named ``Location`` is ignored.
    """
    label = F.col("col_name")
    line_no = F.col("line_no")
    headings = lines.groupBy("describe_id").agg(
        F.min(F.when(label == DETAIL_HEADING, line_no)).alias("details_at"),
        F.min(F.when(label == PARTITION_HEADING, line_no)).alias("partitions_at"),
    )
    details = (
        lookup(lines.filter(label.isin(*DETAIL_COLUMNS)), headings, "describe_id")
        .filter(line_no > F.col("details_at"))
        .groupBy("describe_id")
        .agg(
            *(
                first_where(F.col("data_type"), label == detail_label, "line_no").alias(
                    column
                )
                for detail_label, column in DETAIL_COLUMNS.items()
            )
        )
    )
    is_partitioned = F.coalesce(
        F.col("partitions_at") < F.col("details_at"), F.lit(False)
    )
    return (
        headings.join(details, "describe_id", "left")
        .select(
            "describe_id",
            *DETAIL_COLUMNS.values(),
            is_partitioned.alias("is_partitioned"),
        )
        .withColumns(
            {"object_type": F.upper("object_type"), "provider": F.lower("provider")}
        )
    )


def save_inventory(
    lines: DataFrame, inventory_table: str, rejects_table: str
) -> DataFrame:
    """Write the described objects as a table, and those without a name or type as another."""
    is_valid = F.col("object_name").isNotNull() & F.col("object_type").isNotNull()
    with scratch_scope():
        objects = store(parse_object_descriptions(lines)).rows
        objects.filter(is_valid).write.saveAsTable(inventory_table, mode="overwrite")
        objects.filter(~is_valid).write.saveAsTable(rejects_table, mode="overwrite")
    return lines.sparkSession.table(inventory_table)


def parse_column_descriptions(lines: DataFrame) -> DataFrame:
    """Return one row per column of each object, with its partition and clustering ordinals."""
    label = F.col("col_name")
    is_heading = (label == "") | label.startswith("#")
    section_lines = extract_section_lines(
        lines.filter(label != COLUMN_HEADING),
        "describe_id",
        ends_section=is_heading,
        openers={
            "partition": label == PARTITION_HEADING,
            "clustering": label == CLUSTERING_HEADING,
        },
        preamble="columns",
    )
    entries = with_ordinal(store(section_lines.filter(~is_heading)).rows, "describe_id")
    section = F.col("section")
    layout_ordinals = (
        entries.filter(section != "columns")
        .groupBy("describe_id", "col_name")
        .agg(
            F.min(F.when(section == "partition", F.col("ordinal"))).alias(
                "partition_ordinal"
            ),
            F.min(F.when(section == "clustering", F.col("ordinal"))).alias(
                "clustering_ordinal"
            ),
        )
    )
    return (
        entries.filter(section == "columns")
        .join(layout_ordinals, ["describe_id", "col_name"], "left")
        .select(
            "describe_id",
            "ordinal",
            "col_name",
            "data_type",
            "col_comment",
            "partition_ordinal",
            "clustering_ordinal",
        )
    )
