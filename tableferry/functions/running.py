"""Running totals over groups of any size.

A window function processes each group in a single task. To avoid that, groups are split into
ordered blocks: the window runs per block, and only block totals are combined to compute offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableferry.runtime import store


def assign_range_blocks(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition the rows evenly by ``order`` and add the partition ID as ``block``.

    Range boundaries are sampled, so the result is materialized to give every consumer the same
    blocks, even after an executor is lost.
    """
    return store(
        df.repartitionByRange(*order).withColumn("block", F.spark_partition_id())
    ).rows


def with_running_total(
    df: DataFrame,
    output_col: str,
    value: Column,
    *,
    order: Sequence[Column | str],
    group: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative sum of ``value`` within each group, including the current row.

    ``df`` must have a ``block`` column that is non-decreasing along ``order``. Neither ``block``
    nor the group columns may be null.
    """
    block_keys = [*group, "block"]
    within_block = (
        Window.partitionBy(*block_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_blocks = (
        Window.partitionBy(*group)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        df.groupBy(*block_keys)
        .agg(F.sum(value).alias("_total"))
        .select(*block_keys, F.sum("_total").over(preceding_blocks).alias("_offset"))
        .filter(F.col("_offset").isNotNull())
    )
    return (
        df.withColumn(output_col, F.sum(value).over(within_block))
        .join(offsets, block_keys, "left")
        .withColumn(output_col, F.col(output_col) + F.coalesce("_offset", F.lit(0)))
        .drop("_offset")
    )
