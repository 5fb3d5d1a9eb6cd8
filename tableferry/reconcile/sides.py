"""Union source and target so they can be compared in a single aggregation.

Unlike a join, this allows partial aggregation before the shuffle, so even a heavily skewed key
produces only one row per task. Null keys also need no special handling.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIDE_FILTERS = {"source": "_is_source", "target": "NOT _is_source"}


def union_sides(source: DataFrame, target: DataFrame) -> DataFrame:
    """Union source and target by column name, tagging each row with ``_is_source``."""
    return source.withColumn("_is_source", F.lit(True)).unionByName(
        target.withColumn("_is_source", F.lit(False))
    )


def aggregate_per_side(name: str, agg_func: Callable[[Column], Column]) -> list[Column]:
    """Build ``source_<name>`` and ``target_<name>`` by calling ``agg_func`` with each side's filter."""
    return [
        agg_func(F.expr(side_filter)).alias(f"{side}_{name}")
        for side, side_filter in SIDE_FILTERS.items()
    ]


def side_name(is_source: Column) -> Column:
    """Return a ``side`` column that labels each row as source or target."""
    return F.when(is_source, "source").otherwise("target").alias("side")
