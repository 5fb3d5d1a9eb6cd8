"""DataFrame helpers for document keys and for isolating input columns from internal ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.joins import lookup, split_by_bloom_filter

# Composite key that identifies and orders documents, even when ids are null or duplicated.
DOC_KEY_COLUMNS = ["place", "text_hash"]


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def place(col_name: str = "doc_id") -> Column:
    """Convert an id column to a sort key that orders nulls last."""
    return F.coalesce(F.col(col_name).cast("long"), F.lit(2**63 - 1))


def select_texts(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with the empty string."""
    return docs_df.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def select_keyed_texts(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, and add the ``DOC_KEY_COLUMNS``."""
    return select_texts(docs_df).withColumns(_key_columns())


def stash_columns(rows: DataFrame, **working_cols: Column) -> DataFrame:
    """Add working columns and give the input columns positional names to avoid collisions."""
    stashed_names = [
        _stashed_name_at(position) for position in range(len(rows.columns))
    ]
    return rows.select("*", *working_cols.values()).toDF(*stashed_names, *working_cols)


def get_stashed_name(original_df: DataFrame, col_name: str) -> str:
    """Return the name that ``stash_columns`` assigns to a column of ``original_df``."""
    return _stashed_name_at(
        [column.lower() for column in original_df.columns].index(col_name.lower())
    )


def restore_columns(
    rows: DataFrame, original_df: DataFrame, **result_cols: Column
) -> DataFrame:
    """Undo ``stash_columns``. Each result replaces the column of the same name, or is appended."""
    restored_cols = [
        result_cols.pop(name.lower(), F.col(_stashed_name_at(position))).alias(name)
        for position, name in enumerate(original_df.columns)
    ]
    return rows.select(
        *restored_cols, *(value.alias(name) for name, value in result_cols.items())
    )


def join_annotations(
    docs_df: DataFrame, annotations_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Left-join annotations, using a Bloom filter to avoid shuffling unannotated documents.

    ``annotations_df`` must have at most one row per ``DOC_KEY_COLUMNS`` key. Returns the joined
    documents and those that bypassed the join, both with their input columns stashed.
    """
    candidates_df, unmatched_df = split_by_bloom_filter(
        stash_columns(docs_df, **_key_columns()), annotations_df, "text_hash"
    )
    return lookup(candidates_df, annotations_df, DOC_KEY_COLUMNS), unmatched_df


def _key_columns() -> dict[str, Column]:
    return {"place": place(), "text_hash": F.xxhash64(text_or_empty())}


def _stashed_name_at(position: int) -> str:
    return f"carried_{position}"
