"""An exact Jaccard similarity join between two collections of sets.

Uses prefix filtering: with tokens sorted by ascending frequency, the prefixes of similar sets must
overlap (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). Sets are
joined on pairs of prefix tokens (Wang et al., "Local Similarity Search for Unstructured Text",
2016), which are far more selective than single tokens. Tokens that occur in nearly every set
generate no candidates, and identical sets are deduplicated before comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.joins import fan_out, lookup
from tableferry.runtime import store


def jaccard_similarity_join(
    left: DataFrame, right: DataFrame, threshold: float
) -> DataFrame:
    """Return all pairs whose Jaccard similarity is at least ``threshold``.

    Both inputs have ``name`` and ``tokens``, an array of two or more distinct values. The result
    has ``left_name``, ``right_name``, ``shared`` and ``similarity``.
    """
    if not 0.5 <= threshold <= 1:
        raise ValueError("the similarity threshold must be between 0.5 and 1")
    combined = left.withColumn("is_left", F.lit(True)).unionByName(
        right.withColumn("is_left", F.lit(False))
    )
    set_json = F.to_json(F.struct("is_left", F.sort_array("tokens")))
    named_sets = store(combined.withColumn("set_id", F.md5(set_json))).rows
    distinct_sets = named_sets.select(
        "set_id", "is_left", F.sort_array("tokens").alias("tokens")
    ).distinct()
    sorted_sets = store(_sort_tokens_by_frequency(distinct_sets)).rows

    def select_side(df: DataFrame, side: str, *column_names: str) -> DataFrame:
        side_df = df.filter(F.col("is_left") == (side == "left")).drop("is_left")
        return side_df.withColumnsRenamed(
            {name: f"{side}_{name}" for name in ("set_id", *column_names)}
        )

    signatures = store(_compute_signatures(sorted_sets, threshold)).rows
    size_cols = ("left_size", "right_size")
    id_cols = ("left_set_id", "right_set_id")
    signatures_by_side = select_side(signatures, "left", "size"), select_side(
        signatures, "right", "size"
    )
    candidates = (
        fan_out(*signatures_by_side, ["signature"], id_cols)
        .filter(
            F.least(*size_cols)
            >= _ceil_with_tolerance(F.greatest(*size_cols) * threshold)
        )
        .select(*id_cols)
        .distinct()
    )
    union_size = F.size("left_tokens") + F.size("right_tokens") - F.col("shared")
    pairs = (
        candidates.join(select_side(sorted_sets, "left", "tokens"), "left_set_id")
        .join(select_side(sorted_sets, "right", "tokens"), "right_set_id")
        .withColumn("shared", F.size(F.array_intersect("left_tokens", "right_tokens")))
        .withColumn("similarity", F.col("shared") / union_size)
        .filter(F.col("similarity") >= threshold)
        .select(*id_cols, "shared", "similarity")
    )
    # Guard against skew: any number of names may share a set, putting all their pairs on one join key.
    for side, pair_id_col in (("left", "right_set_id"), ("right", "left_name")):
        names = select_side(named_sets.drop("tokens"), side, "name")
        pairs = fan_out(
            store(pairs).rows, names, [f"{side}_set_id"], (pair_id_col, f"{side}_name")
        )
    return pairs.select("left_name", "right_name", "shared", "similarity")


def _sort_tokens_by_frequency(sets: DataFrame) -> DataFrame:
    """Sort each set's tokens by the number of sets that contain them, rarest first."""
    tokens = sets.select("set_id", "is_left", F.explode("tokens").alias("token"))
    sorted_tokens = F.sort_array(F.collect_list(F.struct("count", "token")))
    return (
        lookup(tokens, tokens.groupBy("token").count(), "token")
        .groupBy("set_id", "is_left")
        .agg(sorted_tokens["token"].alias("tokens"))
    )


def _compute_signatures(sets: DataFrame, threshold: float) -> DataFrame:
    """Compute hash signatures such that similar sets from opposite sides share at least one.

    Each set emits signatures once as the smaller set of a pair, which needs a higher overlap ratio,
    and once as the larger set for each token class count that a smaller set could use.
    """
    size = F.size("tokens")

    def build_prefix(
        left_is_smaller: Column, overlap_ratio: float, num_classes: Column
    ) -> Column:
        # By the pigeonhole principle, two of the first num_classes + 1 shared tokens have the same class.
        prefix_length = (
            size - _ceil_with_tolerance(size * overlap_ratio) + num_classes + 1
        )
        return F.struct(
            left_is_smaller.alias("left_is_smaller"),
            num_classes.alias("classes"),
            F.slice("tokens", 1, prefix_length).alias("front"),
        )

    smaller_set_prefix = build_prefix(
        F.col("is_left"), 2 * threshold / (1 + threshold), _token_class_count(size)
    )
    larger_set_prefixes = F.transform(
        F.array_distinct(
            F.array(
                _token_class_count(_ceil_with_tolerance(size * threshold)),
                _token_class_count(size),
            )
        ),
        lambda num_classes: build_prefix(~F.col("is_left"), threshold, num_classes),
    )
    tokens_by_class = F.transform(
        F.sequence(F.lit(0), F.col("classes") - 1),
        lambda class_id: F.filter(
            "front", lambda token: F.pmod(F.hash(token), "classes") == class_id
        ),
    )
    following_tokens = F.slice("alike", F.col("place") + 2, F.size("alike"))
    set_cols = ("set_id", "is_left", "size")
    return (
        sets.withColumn("size", size)
        .select(
            *set_cols,
            F.inline(F.concat(F.array(smaller_set_prefix), larger_set_prefixes)),
        )
        .select(*set_cols, "left_is_smaller", F.explode(tokens_by_class).alias("alike"))
        .select("*", F.posexplode("alike").alias("place", "first"))
        .select(
            *set_cols,
            "left_is_smaller",
            "first",
            F.explode(following_tokens).alias("second"),
        )
        .select(
            *set_cols,
            F.xxhash64("left_is_smaller", "first", "second").alias("signature"),
        )
    )


def _token_class_count(size: Column) -> Column:
    """Return a power of two near ``size / 8``. Pairing within classes keeps the pair count linear."""
    return F.pow(2, F.greatest(F.length(F.bin(size)) - 4, F.lit(0))).cast("int")


def _ceil_with_tolerance(value: Column) -> Column:
    """Round up, ignoring floating-point error that leaves a value just above an integer."""
    return F.ceil(value - 1e-9).cast("int")
