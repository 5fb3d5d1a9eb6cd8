"""Exact content comparisons at the partition, key, row and cell level.

Rows are hashed map-side. Only the hashes are shuffled, except for the rows that
``differing_rows`` needs to return.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tableferry.functions.joins import BLOOM_FILTER_WORDS, bloom_semi_join
from tableferry.functions.rows import (
    columns,
    digest,
    groupable,
    is_atomic_type,
    restored,
    row_hash,
)
from tableferry.names import quote
from tableferry.reconcile.sides import (
    SIDE_FILTERS,
    aggregate_per_side,
    side_name,
    union_sides,
)


def fingerprints(
    source: DataFrame, target: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compare source and target row counts and digests for each ``by`` group.

    ``content_match`` means both sides contain the same rows, including duplicate counts.
    """
    counts_match = F.col("source_rows") == F.col("target_rows")
    return (
        union_sides(source, target)
        .withColumn("_hash", row_hash(source.schema))
        .groupBy(*columns(by))
        .agg(
            *aggregate_per_side("rows", F.count_if),
            *(
                digest("_hash", side_filter).alias(f"{side}_digest")
                for side, side_filter in SIDE_FILTERS.items()
            ),
        )
        .withColumns(
            {
                "counts_match": counts_match,
                "content_match": counts_match
                & F.equal_null("source_digest", "target_digest"),
            }
        )
    )


def sampled_keys(
    source: DataFrame,
    target: DataFrame,
    key: Sequence[str],
    fraction: float,
    seed: int = 0,
) -> DataFrame:
    """Compare all rows for a deterministic, hash-based sample of keys."""
    if not 0 < fraction <= 1:
        raise ValueError("the sampled fraction must be above 0 and at most 1")
    key_hash = F.shiftrightunsigned(
        row_hash((source.schema[name] for name in key), seed), 32
    )
    is_sampled = key_hash < int(fraction * 2**32)
    return fingerprints(
        source.filter(is_sampled), target.filter(is_sampled), key
    ).select(
        *columns(key),
        "source_rows",
        "target_rows",
        F.col("content_match").alias("matches"),
    )


def differing_rows(
    source: DataFrame, target: DataFrame, filter_words: int = BLOOM_FILTER_WORDS
) -> DataFrame:
    """Return each distinct row that occurs more often on one ``side``, with its ``surplus`` count.

    A first pass compares counts by two hashes: a cheap hash of the atomic columns and a full-row
    hash. Cheap hashes with mismatched counts populate a Bloom filter, and only rows that pass it are
    shuffled and compared. Larger diffs produce more false positives, which then cancel out.
    """
    atomic_fields = [field for field in source.schema if is_atomic_type(field.dataType)]
    rows = union_sides(source, target).withColumn(
        "_plain", row_hash(atomic_fields, seed=1)
    )

    def find_count_mismatches(df: DataFrame, *group_cols: Column | str) -> DataFrame:
        count_diff = F.sum(F.when(F.col("_is_source"), 1).otherwise(-1))
        return df.groupBy(*group_cols).agg(count_diff.alias("_net")).filter("_net != 0")

    def convert_columns(convert: Callable[[Column, DataType], Column]) -> list[Column]:
        return [
            convert(F.col(quote(f.name)), f.dataType).alias(f.name)
            for f in source.schema
        ]

    mismatched_hashes = find_count_mismatches(rows, "_plain", row_hash(source.schema))
    candidates = bloom_semi_join(rows, mismatched_hashes, "_plain", filter_words)
    return find_count_mismatches(
        candidates, "_plain", *convert_columns(groupable)
    ).select(
        side_name(F.col("_net") > 0),
        F.abs("_net").alias("surplus"),
        *convert_columns(restored),
    )


def column_mismatches(
    source: DataFrame, target: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Count mismatches per column, including how many values changed to or from null.

    Only keys with exactly one row on each side are compared. Values are shuffled as 64-bit hashes.
    ``first_id`` is the smallest mismatched key, returned as a struct for composite keys.
    """
    fields = [field for field in source.schema if field.name not in key]
    key_expr = F.struct(*columns(key)) if len(key) > 1 else columns(key)[0]
    cell_hashes = [
        F.when(F.col(quote(field.name)).isNotNull(), row_hash([field])).alias(
            f"cell{index}"
        )
        for index, field in enumerate(fields)
    ]
    hash_pairs = [
        F.struct(
            *aggregate_per_side(
                "cell",
                lambda side_filter, i=index: F.max(
                    F.when(side_filter, F.col(f"cell{i}"))
                ),
            )
        )
        for index in range(len(fields))
    ]

    def build_mismatch_stats(index: int, name: str) -> Column:
        source_hash, target_hash = (
            F.col("cells")[index][f"{side}_cell"] for side in SIDE_FILTERS
        )
        is_mismatch = ~source_hash.eqNullSafe(target_hash)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("compared"),
            F.count_if(is_mismatch).alias("mismatches"),
            F.count_if(is_mismatch & target_hash.isNull()).alias("became_null"),
            F.count_if(is_mismatch & source_hash.isNull()).alias("was_null"),
            F.min(F.when(is_mismatch, F.col("key"))).alias("first_id"),
        )

    mismatch_stats = [
        build_mismatch_stats(index, field.name) for index, field in enumerate(fields)
    ]
    return (
        union_sides(source, target)
        .select(key_expr.alias("key"), "_is_source", *cell_hashes)
        .groupBy("key")
        .agg(
            *aggregate_per_side("rows", F.count_if), F.array(*hash_pairs).alias("cells")
        )
        .filter("source_rows = 1 AND target_rows = 1")
        .agg(F.array(*mismatch_stats).alias("tallies"))
        .select(F.inline("tallies"))
    )
