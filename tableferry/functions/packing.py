"""Distributed bin packing with a fixed capacity, without a single-partition pass over all items.

Items are split by cumulative size into groups (``stretch``) of about 32 bins. Adjacent small items
are combined into batches (``lot``) of about 1/64 of a bin, so a group has at most a few thousand
batches regardless of its item count. Each group is then packed independently with first-fit
decreasing, which uses at most about 11/9 of the optimal number of bins (Johnson, "Near-Optimal Bin
Packing Algorithms", 1973).
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.functions.joins import lookup
from tableferry.functions.running import assign_range_blocks, with_running_total
from tableferry.runtime import store

_UNITS_PER_BIN = 64
_UNITS_PER_GROUP = 32 * _UNITS_PER_BIN


def assign_bins(
    items: DataFrame, size_col: str, capacity: int, order: Sequence[str]
) -> DataFrame:
    """Add a ``bin`` column, numbered consecutively from 1. Each oversized item gets its own bin.

    ``order`` must uniquely identify each item. Small items close in that order tend to share a bin.
    """
    batched_items = store(_group_into_batches(items, size_col, capacity, order)).rows
    batches = batched_items.groupBy("stretch", "lot").agg(
        F.sum("needed").alias("needed")
    )
    packed_batches = store(_first_fit_decreasing(batches, capacity)).rows

    group_bin_counts = (
        packed_batches.groupBy("stretch")
        .agg(F.max("place").alias("bins"))
        .withColumn("block", F.shiftright("stretch", 16))
    )
    cumulative_bin_counts = with_running_total(
        group_bin_counts, "through", F.col("bins"), order=["stretch"]
    )
    bins = lookup(packed_batches, cumulative_bin_counts, "stretch").selectExpr(
        "lot", "through - bins + place AS bin"
    )
    return lookup(batched_items, bins, "lot").select(*items.columns, "bin")


def _group_into_batches(
    items: DataFrame, size_col: str, capacity: int, order: Sequence[str]
) -> DataFrame:
    """Batch small items whose start offsets fall in the same unit. Large items are batched alone."""
    unit_size = capacity // _UNITS_PER_BIN
    item_size = F.greatest(size_col, F.lit(0))
    capped_size = F.least(item_size, F.lit(capacity))
    return (
        with_running_total(
            assign_range_blocks(items, order), "end", capped_size, order=order
        )
        .withColumn("start", F.col("end") - capped_size)
        .withColumn("grain_no", F.expr(f"start div {max(unit_size, 1)}"))
        .select(
            *items.columns,
            item_size.alias("needed"),
            F.expr(f"grain_no div {_UNITS_PER_GROUP}").alias("stretch"),
            F.when(item_size > unit_size, F.col("start"))
            .otherwise(-1 - F.col("grain_no"))
            .alias("lot"),
        )
    )


def _first_fit_decreasing(batches: DataFrame, capacity: int) -> DataFrame:
    """Add ``place``, each batch's bin number within its group, using first-fit decreasing."""

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("needed", "descending"), ("lot", "descending")])
        remaining_capacity, bin_numbers = [], []
        for batch_size in group["needed"].to_pylist():
            bin_index = next(
                (i for i, free in enumerate(remaining_capacity) if batch_size <= free),
                len(remaining_capacity),
            )
            if bin_index == len(remaining_capacity):
                remaining_capacity.append(capacity)
            remaining_capacity[bin_index] -= batch_size
            bin_numbers.append(bin_index + 1)
        return group.append_column("place", pa.array(bin_numbers, pa.int64()))

    schema = "stretch long, lot long, needed long, place long"
    return batches.groupBy("stretch").applyInArrow(pack_group, schema)
