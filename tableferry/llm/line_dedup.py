"""Remove exact and near-duplicate lines, keeping the first occurrence.

Exact duplicates are removed first using a 128-bit hash. The distinct lines are then joined on
their deletion variants (see ``line_variants``), and each candidate pair is verified.

A line has twice as many variants as characters, and nearly all of them have no match. Two lossless
filters prune those before the shuffle: ``k`` edits leave one of a line's ``k + 1`` segments intact,
and another line must share a variant's prefix (before its first gap) and suffix (after its last).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.arrays import let
from tableferry.functions.joins import lookup, bloom_semi_join
from tableferry.llm.batches import to_list_array, split_batches
from tableferry.llm.frames import (
    DOC_KEY_COLUMNS,
    get_stashed_name,
    select_keyed_texts,
    restore_columns,
    join_annotations,
)
from tableferry.llm.line_variants import (
    AFFIX_STEP,
    to_code_points,
    affix_keys,
    variant_keys,
    is_within_edit_distance,
)
from tableferry.runtime import store, materialize_result

# Segment widths are multiples of this, so lines of similar length usually get the same width.
_WIDTH_UNIT = 4


def drop_duplicate_lines(
    docs_df: DataFrame, *, max_edits: int = 1, min_chars: int = 20
) -> DataFrame:
    """Remove duplicate lines from ``text`` and list their line numbers in ``removed_lines``.

    Lines are ordered by ``doc_id``, then zero-based line number. A line is removed if an earlier
    line is identical, or is within Levenshtein distance ``max_edits`` and both have at least
    ``min_chars`` characters. Surrounding whitespace is ignored and blank lines are kept. Lines are
    compared in full, and each additional edit multiplies the variant count by the line length.

    Every row is returned, with null and empty texts unchanged. Null ids sort last, and rows that
    share an id are ordered by text hash. Rows with the same id and text count as one document and
    get the same result. Empty input gives an empty result. Other columns pass through, but an
    existing ``removed_lines`` column is overwritten.
    """
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")

    def find_lines_to_remove() -> DataFrame:
        duplicates_df = _find_duplicate_lines(
            _explode_lines(docs_df), max_edits, min_chars
        ).select("at.*")
        return duplicates_df.groupBy(*DOC_KEY_COLUMNS).agg(
            F.sort_array(F.collect_set("number")).alias("removed")
        )

    annotated_df, unmatched_df = join_annotations(
        docs_df, materialize_result(docs_df.sparkSession, find_lines_to_remove)
    )
    text = F.col(get_stashed_name(docs_df, "text"))
    removed = F.col("removed")
    return restore_columns(
        annotated_df.unionByName(unmatched_df, allowMissingColumns=True),
        docs_df,
        text=F.when(removed.isNull(), text).otherwise(_remove_lines(text, removed)),
        removed_lines=F.coalesce(removed, F.array()),
    )


def _explode_lines(docs_df: DataFrame) -> DataFrame:
    """Return one row per trimmed, non-blank ``line``, with its position in the ``at`` struct."""
    lines_df = select_keyed_texts(docs_df).select(
        *DOC_KEY_COLUMNS, F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    trimmed = F.btrim("line", F.lit(" \t\v\f\r")).alias("line")
    return lines_df.select(
        F.struct(*DOC_KEY_COLUMNS, "number").alias("at"), trimmed
    ).filter("line != ''")


def _find_duplicate_lines(
    lines_df: DataFrame, max_edits: int, min_chars: int
) -> DataFrame:
    """Return the positions of lines that are exact or near duplicates of an earlier line."""
    blocking_keys = F.when(
        F.lit(max_edits > 0) & (F.col("chars") >= min_chars), _segment_keys(max_edits)
    )
    hashed_df = store(
        lines_df.withColumn("chars", F.length("line")).select(
            "at", F.unhex(F.md5("line")).alias("hash"), blocking_keys.alias("keys")
        )
    ).rows
    distinct_df = store(
        hashed_df.groupBy("hash", "keys").agg(
            F.min("at").alias("at"), F.count("*").alias("count")
        )
    ).rows
    first_occurrences_df = distinct_df.filter("count > 1").select(
        "hash", F.col("at").alias("first")
    )
    exact_duplicates_df = (
        lookup(hashed_df.drop("keys"), first_occurrences_df, "hash", "inner")
        .filter("at != first")
        .select("at")
    )
    if not max_edits:
        return exact_duplicates_df

    candidates_df = store(_find_shared_keys(distinct_df).select("at").distinct()).rows
    lines_df, candidates_df = (
        df.withColumn("hash", F.xxhash64("at")) for df in (lines_df, candidates_df)
    )
    candidate_lines_df = bloom_semi_join(lines_df, candidates_df, "hash").join(
        candidates_df, "hash", "left_semi"
    )
    return exact_duplicates_df.union(
        _find_near_duplicate_lines(
            store(candidate_lines_df.drop("hash").distinct()).rows, max_edits
        )
    )


def _segment_keys(max_edits: int) -> Column:
    """Build blocking keys such that any two lines within ``max_edits`` share at least one.

    The shorter line determines the segment width. The first segment is a prefix, the last is a
    suffix, and the middle segments may be shifted by up to ``max_edits`` positions.
    """

    def get_segment_width(line_length: Column) -> Column:
        return (line_length / (_WIDTH_UNIT * (max_edits + 1))).cast("int") * _WIDTH_UNIT

    def hash_segments(width: Column) -> Column:
        segments = [(0, F.left("line", width)), (max_edits, F.right("line", width))] + [
            (
                index,
                F.substring(
                    "line", F.greatest(width * index + shift, F.lit(0)) + 1, width
                ),
            )
            for index in range(1, max_edits)
            for shift in range(-max_edits, max_edits + 1)
        ]
        return F.array(
            *(F.xxhash64(F.lit(index), segment) for index, segment in segments)
        )

    max_width = get_segment_width(F.col("chars"))
    min_width = get_segment_width(F.col("chars") - max_edits)
    return F.array_union(
        hash_segments(max_width),
        F.when(max_width == min_width, F.array()).otherwise(hash_segments(min_width)),
    )


def _find_near_duplicate_lines(lines_df: DataFrame, max_edits: int) -> DataFrame:
    """Given distinct lines, return the positions of those within ``max_edits`` of an earlier one."""
    shared_affixes_df = _find_shared_keys(
        _compute_blocking_keys(
            lines_df, lambda row: affix_keys(to_code_points(row["line"]))
        )
    )
    affix_counts_df = shared_affixes_df.groupBy("at").agg(
        F.count_if(F.col("key") % 2 == 0).alias("heads"),
        F.count_if(F.col("key") % 2 != 0).alias("tails"),
    )

    def compute_variant_keys(row: dict) -> np.ndarray:
        max_prefix, max_suffix = (
            AFFIX_STEP * (row[count_col] or 0) + AFFIX_STEP - 1
            for count_col in ("heads", "tails")
        )
        return variant_keys(
            to_code_points(row["line"]), max_edits, max_prefix, max_suffix
        )

    @F.arrow_udf("boolean")
    def is_near_duplicate(later_lines: pa.Array, earlier_lines: pa.Array) -> pa.Array:
        pairs = zip(later_lines.to_pylist(), earlier_lines.to_pylist())
        return pa.array(
            [is_within_edit_distance(*pair, max_edits) for pair in pairs], pa.bool_()
        )

    matches_df = _find_shared_keys(
        _compute_blocking_keys(
            lines_df.join(affix_counts_df, "at", "left"), compute_variant_keys
        )
    )
    return (
        matches_df.filter("at != first")
        .select("at", "first")
        .distinct()
        .join(lines_df, "at")
        .join(lines_df.toDF("first", "earlier"), "first")
        .select("at", is_near_duplicate("line", "earlier").alias("verified"))
        .filter("verified")
        .select("at")
    )


def _compute_blocking_keys(
    lines_df: DataFrame, key_fn: Callable[[dict], np.ndarray]
) -> DataFrame:
    """Apply ``key_fn`` to each line and materialize its position (``at``) and blocking ``keys``."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "line"):
            keys = to_list_array(
                [key_fn(row) for row in batch.drop_columns(["at"]).to_pylist()]
            )
            yield pa.record_batch({"at": batch["at"], "keys": keys})

    schema = f"at {lines_df.schema['at'].dataType.simpleString()}, keys array<long>"
    return store(lines_df.mapInArrow(process_batches, schema)).rows


def _find_shared_keys(lines_df: DataFrame) -> DataFrame:
    """Return one row per line and shared ``key``, with the key's earliest position as ``first``."""
    postings_df = lines_df.select("at", F.explode("keys").alias("key"))
    shared_keys_df = store(
        postings_df.groupBy("key").count().filter("count > 1").select("key")
    ).rows
    candidates_df = bloom_semi_join(postings_df, shared_keys_df, "key")
    first_occurrences_df = candidates_df.groupBy("key").agg(
        F.min("at").alias("first"), F.count("*").alias("count")
    )
    return lookup(
        candidates_df, first_occurrences_df.filter("count > 1"), "key", "inner"
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return let(F.split(text, "\n"), join_remaining_lines)
