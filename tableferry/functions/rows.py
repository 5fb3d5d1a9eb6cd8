"""Exact, order-independent digests of rows of any schema.

Equality is defined so that null equals null, NaN equals NaN, 0.0 equals -0.0, arrays are compared
in order and maps regardless of order. Spark's built-in hash is not sufficient for this: it skips
nulls, flattens nested arrays and rejects maps. These expressions add the missing markers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from tableferry.names import quote

# Sum each 64-bit hash as four 16-bit chunks, so that no sum overflows below 2^47 rows.
_HASH_CHUNK_SHIFTS = (0, 16, 32, 48)

# Arbitrary constant hashed after each array element, so that the position of a null affects the hash.
_SEPARATOR = 7_395_120_846_213_570_961


def columns(names: Iterable[str]) -> list[Column]:
    """Return top-level columns by name, even if a name contains dots or spaces."""
    return [F.col(quote(name)) for name in names]


def is_atomic_type(data_type: DataType) -> bool:
    """Return whether the type is a scalar numeric, string, datetime or boolean type."""
    non_atomic_types = (BinaryType, ArrayType, MapType, StructType, VariantType)
    return not isinstance(data_type, non_atomic_types)


def null_safe_join_condition(
    left: DataFrame, right: DataFrame, join_keys: Iterable[str]
) -> Column:
    """Build an equi-join condition that treats nulls as equal."""
    return reduce(
        and_, (left[quote(name)].eqNullSafe(right[quote(name)]) for name in join_keys)
    )


def row_hash(fields: Iterable[StructField], seed: int = 0) -> Column:
    """Return a 64-bit hash of the given columns. Different seeds give independent hashes."""
    hash_inputs = [
        expr
        for field in fields
        for expr in _hash_input_exprs(quote(field.name), field.dataType)
    ]
    return F.expr(f"xxhash64({', '.join([str(seed), *hash_inputs])})")


def digest(hash_expr: str, condition: str = "true") -> Column:
    """Aggregate row hashes into a short string that is independent of row order and partitioning.

    Both arguments are SQL expressions. Hashes are summed, so duplicate rows change the digest.
    The result is null if no rows match.
    """
    chunk_sums = " || ':' || ".join(
        f"sum(if({condition}, shiftrightunsigned({hash_expr}, {shift}) & 65535, NULL))"
        for shift in _HASH_CHUNK_SHIFTS
    )
    return F.expr(f"md5({chunk_sums})")


def groupable(value: Column, data_type: DataType) -> Column:
    """Convert a value to a grouping key: maps become sorted entry arrays, variants become JSON.

    Spark 4.1 accepts maps as grouping keys, but replaces their numeric nulls with arbitrary values.
    """
    if isinstance(data_type, VariantType):
        return F.to_json(value)
    converted = _transform_nested(value, data_type, groupable)
    return (
        F.sort_array(F.map_entries(converted))
        if isinstance(data_type, MapType)
        else converted
    )


def restored(value: Column, data_type: DataType) -> Column:
    """Convert the output of ``groupable`` back to its original type."""
    if isinstance(data_type, VariantType):
        return F.parse_json(value)
    rebuilt = F.map_from_entries(value) if isinstance(data_type, MapType) else value
    return _transform_nested(rebuilt, data_type, restored)


def _transform_nested(
    value: Column, data_type: DataType, convert: Callable[[Column, DataType], Column]
) -> Column:
    """Convert struct fields, array elements or map values if any contains a map or variant."""
    if not any(
        type_name in data_type.simpleString()[1:] for type_name in ("map<", "variant")
    ):
        return value
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: convert(element, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        return F.transform_values(
            value, lambda _, map_value: convert(map_value, data_type.valueType)
        )
    fields = (
        convert(value[field.name], field.dataType).alias(field.name)
        for field in data_type
    )
    return F.when(value.isNotNull(), F.struct(*fields))


def _hash_input_exprs(value: str, data_type: DataType, depth: int = 0) -> list[str]:
    """Return SQL expressions that together distinguish ``value`` from all others of its type.

    Arrays and maps of simple values avoid lambdas, which would disable code generation for the
    whole row hash.
    """
    lambda_var = f"_item{depth}"
    if isinstance(data_type, StructType):
        exprs = [
            expr
            for field in data_type
            for expr in _hash_input_exprs(
                f"{value}.{quote(field.name)}", field.dataType, depth
            )
        ]
    elif isinstance(data_type, ArrayType) and _are_natively_hashable(
        data_type.elementType
    ):
        exprs = _delimited_array_exprs(value, f"size({value})")
    elif isinstance(data_type, MapType) and _are_natively_hashable(
        data_type.keyType, data_type.valueType
    ):
        exprs = _delimited_array_exprs(
            f"sort_array(map_entries({value}))", f"size({value})"
        )
    elif isinstance(data_type, ArrayType):
        hash_args = ", ".join(
            _hash_input_exprs(lambda_var, data_type.elementType, depth + 1)
        )
        exprs = [
            f"size({value})",
            f"transform({value}, {lambda_var} -> xxhash64({hash_args}))",
        ]
    elif isinstance(data_type, MapType):
        hash_args = ", ".join(
            _hash_input_exprs(f"{lambda_var}.key", data_type.keyType, depth + 1)
            + _hash_input_exprs(f"{lambda_var}.value", data_type.valueType, depth + 1)
        )
        entry_hashes = (
            f"transform(map_entries({value}), {lambda_var} -> xxhash64({hash_args}))"
        )
        exprs = [f"size({value})", f"sort_array({entry_hashes})"]
    elif isinstance(data_type, VariantType):
        exprs = [f"to_json({value})"]
    elif _is_collated(data_type):
        exprs = [f"cast({value} AS binary)"]
    else:
        exprs = [value]
    return [f"isnull({value})", *exprs]


def _delimited_array_exprs(array_expr: str, size_expr: str) -> list[str]:
    return [
        size_expr,
        f"arrays_zip({array_expr}, array_repeat({_SEPARATOR}, {size_expr}))",
    ]


def _are_natively_hashable(*data_types: DataType) -> bool:
    """Return whether Spark's built-in hash distinguishes all non-null values of these types."""
    nested_types = (ArrayType, MapType, StructType, VariantType)
    return not any(
        isinstance(data_type, nested_types) or _is_collated(data_type)
        for data_type in data_types
    )


def _is_collated(data_type: DataType) -> bool:
    return isinstance(data_type, StringType) and not data_type.isUTF8BinaryCollation()
