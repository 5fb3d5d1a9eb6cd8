"""Compare source and target using totals and statistics, without row-level matching."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tableferry.functions.aggregates import total
from tableferry.functions.joins import lookup
from tableferry.functions.rows import columns, is_atomic_type, row_hash
from tableferry.names import quote
from tableferry.reconcile.sides import (
    SIDE_FILTERS,
    aggregate_per_side,
    side_name,
    union_sides,
)
from tableferry.runtime import create_local_dataframe


def compare_totals(
    source: DataFrame, target: DataFrame, by: Sequence[str], amount: str
) -> DataFrame:
    """Compare source and target row counts and ``amount`` totals for each ``by`` group."""
    (amount_col,) = columns([amount])
    totals_match = F.expr(
        "source_rows = target_rows AND source_amount <=> target_amount"
    )
    return (
        union_sides(source, target)
        .groupBy(*columns(by))
        .agg(
            *aggregate_per_side("rows", F.count_if),
            *aggregate_per_side(
                "amount", lambda side_filter: F.sum(F.when(side_filter, amount_col))
            ),
        )
        .withColumn("agrees", totals_match)
    )


def differing_totals(
    source: DataFrame, target: DataFrame, key: Sequence[str], amount: str, period: str
) -> DataFrame:
    """Return the keys whose row count or total amount differs over the periods present on both sides."""
    shared_periods = (
        union_sides(source, target)
        .groupBy(F.col(quote(period)).alias("_period"))
        .agg((F.min("_is_source") != F.max("_is_source")).alias("_on_both_sides"))
        .filter("_on_both_sides")
    )
    period_totals = compare_totals(
        source, target, [*key, period], amount
    ).withColumnRenamed(period, "_period")
    metric_cols = [
        f"{side}_{name}" for name in ("rows", "amount") for side in SIDE_FILTERS
    ]
    return (
        lookup(period_totals, shared_periods, "_period", "inner")
        .groupBy(*columns(key))
        .agg(*(total(name).alias(name) for name in metric_cols))
        .withColumn("row_difference", F.col("source_rows") - F.col("target_rows"))
        .withColumn(
            "amount_difference", F.col("source_amount") - F.col("target_amount")
        )
        .filter("row_difference != 0 OR amount_difference != 0")
    )


def column_profiles(source: DataFrame, target: DataFrame) -> DataFrame:
    """Compute null count, exact distinct count and total string length per atomic column and side.

    Binary and nested columns are skipped. All columns are profiled in one scan: they are unpivoted
    into one value column per data type, and equal values are partially aggregated before the shuffle.
    """
    fields = [field for field in source.schema if is_atomic_type(field.dataType)]
    types = list(dict.fromkeys([StringType(), *(field.dataType for field in fields)]))
    value_cols = ["text", *(f"slot{index}" for index in range(1, len(types)))]
    stack_args = ", ".join(
        ", ".join(
            [str(index), *(quote(f.name) if f.dataType == t else "NULL" for t in types)]
        )
        for index, f in enumerate(fields)
    )
    is_null = F.expr(" AND ".join(f"{name} IS NULL" for name in value_cols))

    def build_metrics(side: str) -> list[Column]:
        frequency = F.col(f"{side}_times")
        return [
            F.sum(F.when(is_null, frequency)).alias(f"{side}_nulls"),
            F.count_if(~is_null & (frequency > 0)).alias(f"{side}_distinct"),
            F.sum(F.length("text") * frequency).alias(f"{side}_chars"),
        ]

    profiles = (
        union_sides(source, target)
        .selectExpr(
            "_is_source",
            f"stack({len(fields)}, {stack_args}) AS (place, {', '.join(value_cols)})",
        )
        .groupBy("place", *value_cols)
        .agg(*aggregate_per_side("times", F.count_if))
        .groupBy("place")
        .agg(*build_metrics("source"), *build_metrics("target"))
    )
    column_metadata = create_local_dataframe(
        source.sparkSession,
        (
            {
                "place": index,
                "column_name": field.name,
                "is_text": field.dataType == types[0],
            }
            for index, field in enumerate(fields)
        ),
        "place int, column_name string, is_text boolean",
    )
    match_condition = " AND ".join(
        f"source_{name} = target_{name}" for name in ("nulls", "distinct", "chars")
    )
    return (
        column_metadata.join(profiles, "place", "left")
        .fillna(0)
        .selectExpr(
            "column_name",
            *(
                f"{side}_{name}"
                for name in ("nulls", "distinct")
                for side in SIDE_FILTERS
            ),
            *(
                f"if(is_text, {side}_chars, NULL) AS {side}_chars"
                for side in SIDE_FILTERS
            ),
            f"{match_condition} AS same_profile",
        )
    )


def estimated_keys(
    source: DataFrame,
    target: DataFrame,
    key: Sequence[str],
    by: Sequence[str] = (),
    precision_bits: int = 14,
) -> DataFrame:
    """Estimate distinct key counts for each side and their union, per ``by`` group and overall.

    ``is_total`` marks the grand total row. Theta sketches keep the smallest 2^precision_bits hashes.
    They are exact up to that many keys, within 0.8% (one standard error) beyond, and ignore duplicates.
    """
    key_hash = row_hash(source.schema[name] for name in key)

    def build_sketch(side_filter: Column) -> Column:
        return F.theta_sketch_agg(F.when(side_filter, key_hash), precision_bits)

    def merge_sketches(side: str) -> Column:
        return F.theta_union_agg(f"{side}_sketch", precision_bits)

    def estimate_cardinality(sketch: Column, name: str) -> Column:
        return F.theta_sketch_estimate(sketch).alias(f"{name}_keys")

    sketches = (
        union_sides(source, target)
        .groupBy(*columns(by))
        .agg(
            *aggregate_per_side("rows", F.count_if),
            *aggregate_per_side("sketch", build_sketch),
        )
    )
    grand_total = sketches.agg(
        *(total(f"{side}_rows").alias(f"{side}_rows") for side in SIDE_FILTERS),
        *(merge_sketches(side).alias(f"{side}_sketch") for side in SIDE_FILTERS),
        F.lit(True).alias("is_total"),
    )
    return (
        sketches.withColumn("is_total", F.lit(False))
        .unionByName(grand_total, allowMissingColumns=True)
        .filter(F.col("is_total") | F.lit(bool(by)))
        .select(
            "is_total",
            *columns(by),
            "source_rows",
            "target_rows",
            *(
                estimate_cardinality(F.col(f"{side}_sketch"), side)
                for side in SIDE_FILTERS
            ),
            estimate_cardinality(
                F.theta_union("source_sketch", "target_sketch", precision_bits), "union"
            ),
        )
    )


def estimated_quantiles(
    source: DataFrame,
    target: DataFrame,
    value: str,
    by: Sequence[str] = (),
    percents: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute approximate quantiles and the exact count, min and max per side and ``by`` group."""
    (value_col,) = columns([value])
    probabilities = [percent / 100 for percent in percents]
    quantiles = F.percentile_approx(value_col, probabilities, int(1 / rank_error))
    return (
        union_sides(source, target)
        .filter(value_col.isNotNull())
        .groupBy(side_name(F.col("_is_source")), *columns(by))
        .agg(
            F.count("*").alias("value_count"),
            F.min(value_col).alias(f"min_{value}"),
            F.max(value_col).alias(f"max_{value}"),
            *(
                quantiles[index].alias(f"p{percent}")
                for index, percent in enumerate(percents)
            ),
        )
    )
