"""Exact deduplication: group by a 128-bit hash, then compare the bytes within each group.

Only hashes are shuffled for all rows. Text is shuffled only for rows with a duplicate hash, and
map-side aggregation combines duplicates first, so even a text shared by a third of all rows does not
cause skew.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.joins import lookup, split_by_bloom_filter
from tableferry.llm.frames import (
    get_stashed_name,
    stash_columns,
    place,
    restore_columns,
    text_or_empty,
)
from tableferry.runtime import store, materialize_result


def collapse_white_space(text: Column) -> Column:
    """Replace each run of ASCII whitespace with a single space."""
    # A single space does not match, which avoids a replacement for nearly every word.
    return F.regexp_replace(text, r"[ \x09-\x0D](?:[ \x09-\x0D]+|(?<! ))", " ")


def content_hash(content: Column) -> Column:
    """Return the 128-bit hash used as the grouping key. Collisions do not affect correctness."""
    return F.unhex(F.md5(content))


def mark_duplicates(
    rows: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    normalise: Callable[[Column], Column] = collapse_white_space,
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to every row.

    Rows form a duplicate group if their normalized texts are byte-identical. Exactly one row per
    group is marked as kept: the one with the smallest id, which becomes the group's ``keep_id``.

    Null text is treated as empty, and empty texts form a group like any other. Texts of any length
    are compared in full. Null ids sort last. If several rows tie on the smallest id, as fully
    duplicated rows do, only one is kept. Empty input gives empty output. Other columns pass
    through, but the three output columns overwrite existing columns of the same name.
    """
    id_col = get_stashed_name(rows, id_column)
    text = text_or_empty(get_stashed_name(rows, text_column))
    content = normalise(text)
    hashed_df = stash_columns(rows).withColumn("text_hash", F.xxhash64(text))
    duplicate_hashes = materialize_result(
        rows.sparkSession, lambda: _find_duplicate_hashes(hashed_df, content)
    )
    candidates, unique_df = split_by_bloom_filter(
        hashed_df, duplicate_hashes, "text_hash"
    )

    indexed = store(candidates.withColumn("row", F.monotonically_increasing_id())).rows
    members = indexed.withColumn("content", content)
    members = members.withColumn("hash", content_hash(F.col("content")))
    sort_key = F.struct(place(id_col), "text_hash", "row", F.col(id_col).alias("id"))
    groups = members.groupBy("hash", "content").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("size")
    )
    marked_candidates = restore_columns(
        lookup(members, groups, ["hash", "content"]),
        rows,
        keep_id=F.col("first.id"),
        group_size=F.col("size"),
        kept=F.col("row") == F.col("first.row"),
    )
    marked_unique = restore_columns(
        unique_df, rows, keep_id=F.col(id_col), group_size=F.lit(1), kept=F.lit(True)
    )
    return marked_candidates.union(marked_unique)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the documents that ``mark_duplicates`` marks as kept, with all columns unchanged."""
    column_args = {
        "id_column": get_stashed_name(docs, "doc_id"),
        "text_column": get_stashed_name(docs, "text"),
    }
    return restore_columns(
        mark_duplicates(stash_columns(docs), **column_args).filter("kept"), docs
    )


def _find_duplicate_hashes(df: DataFrame, content: Column) -> DataFrame:
    hashes = store(df.select("text_hash", content_hash(content).alias("hash"))).rows
    duplicates = hashes.groupBy("hash").count().filter("count > 1").select("hash")
    return lookup(hashes, duplicates, "hash", "left_semi").select("text_hash")
