"""Helpers for building array expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to a value that is computed once, even if ``body`` uses it inside a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an integer array using ``combine``, starting from zero.

    ``combine`` must be associative, with zero as its identity. Appending to an array copies it,
    so the scan runs in blocks to stay efficient on long arrays.
    """

    def scan_from_zero(items: Column) -> Column:
        return F.aggregate(
            items,
            F.array(F.lit(0)),
            lambda acc, x: F.array_append(acc, combine(F.element_at(acc, -1), x)),
        )

    def scan_blocks(items: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(_BLOCK_SIZE)
        )
        return F.transform(
            starts, lambda start: scan_from_zero(F.slice(items, start, _BLOCK_SIZE))
        )

    def apply_carry(block: Column, carry: Column) -> Column:
        return F.transform(F.slice(block, 2, _BLOCK_SIZE), lambda x: combine(carry, x))

    def merge_blocks(blocks: Column) -> Column:
        carries = scan_from_zero(
            F.transform(blocks, lambda block: F.element_at(block, -1))
        )
        return F.flatten(
            F.zip_with(blocks, F.slice(carries, 1, F.size(blocks)), apply_carry)
        )

    return let(let(values, scan_blocks), merge_blocks)
