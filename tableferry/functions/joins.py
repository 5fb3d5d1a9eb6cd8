"""Join helpers for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum Bloom filter size in words. Each is broadcast as two 64-bit integers, so 32 MiB in total.
BLOOM_FILTER_WORDS = 2**21


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may be skewed, to a lookup ``table`` with few rows per key.

    Adaptive query execution (AQE) broadcasts the table if it is small, and otherwise splits a hot
    key across tasks. However, it only splits joins whose shuffles are not shared with another
    operator, and a table aggregated by the join key would share them. Also joining on the key's
    hash gives the join its own shuffles. The key types must match on both sides.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    left, right = (
        df.withColumn("_key_hash", F.xxhash64(*join_keys)) for df in (rows, table)
    )
    return left.join(right, ["_key_hash", *join_keys], how).drop("_key_hash")


def fan_out(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    ids: tuple[str, str],
    part_rows: int = 1000,
) -> DataFrame:
    """Inner join with hot keys salted, for joins whose output may be far larger than the inputs.

    AQE measures skew by input size, so it would process such a key in a single task. Instead, each
    side of a hot key is split into salt buckets by its column in ``ids``, and each pair of buckets
    can be joined in a separate task. Rows for other keys are not replicated.
    """

    def count_salt_buckets(is_left: bool) -> Column:
        return F.ceil(F.count_if(F.col("_is_left") == is_left) / part_rows)

    keys = left.select(*on, F.lit(True).alias("_is_left")).union(
        right.select(*on, F.lit(False))
    )
    hot_keys = (
        keys.groupBy(*on)
        .agg(
            count_salt_buckets(True).alias("_left"),
            count_salt_buckets(False).alias("_right"),
        )
        .filter("_left * _right > 1")
    )

    def add_salt(
        rows: DataFrame, id_col: str, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        return (
            lookup(rows, hot_keys, on)
            .fillna(1, [salt_col, other_salt_col])
            .withColumn(salt_col, F.pmod(F.xxhash64(id_col), salt_col))
            .withColumn(
                other_salt_col,
                F.explode(F.sequence(F.lit(0), F.col(other_salt_col) - 1)),
            )
            .repartition(*on, "_left", "_right")
        )

    salted_dfs = add_salt(left, ids[0], "_left", "_right"), add_salt(
        right, ids[1], "_right", "_left"
    )
    return (
        salted_dfs[0]
        .join(salted_dfs[1], [*on, "_left", "_right"])
        .drop("_left", "_right")
    )


def bloom_semi_join(
    rows: DataFrame, keys_df: DataFrame, hash_col: str, words: int = BLOOM_FILTER_WORDS
) -> DataFrame:
    """Return all rows whose 64-bit hash in ``hash_col`` is in ``keys_df``, plus false positives.

    This approximate semi-join does not shuffle ``rows``. It builds a Bloom filter of at most
    ``words`` rows from ``keys_df``, which bounds the broadcast size regardless of the key count.
    With ten hashes per word, the false positive rate is about 1 in 16.
    """
    return split_by_bloom_filter(rows, keys_df, hash_col, words)[0]


def split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, hash_col: str, words: int = BLOOM_FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches (see ``bloom_semi_join``) and definite non-matches."""
    word_index = F.pmod(F.shiftright(hash_col, 18), F.lit(words))
    bit_mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(({hash_col} >> {shift}) & 63))" for shift in (0, 6, 12)
        )
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bit_mask) == bit_mask
    )
    broadcast_filter = F.broadcast(bloom_filter)
    return rows.join(broadcast_filter, might_contain, "left_semi"), rows.join(
        broadcast_filter, might_contain, "left_anti"
    )
