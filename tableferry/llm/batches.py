"""Work on Arrow batches inside tasks, in portions of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tableferry.llm.frames import stash_columns, restore_columns

# Splitting and hashing a portion of text takes some twenty times its size.
CHUNK_BYTES = 2**19


def derive_columns(
    rows: DataFrame,
    source: Column | str,
    compute: Callable[[pa.Array], Sequence],
    schema: str,
    *,
    keep: Sequence[str],
) -> DataFrame:
    """The columns ``keep``, and those of ``schema`` as computed from ``source``, row for row.

    ``source`` holds strings, bytes or lists. It is an expression, or the name of a kept column,
    which then travels only once. ``compute`` gets it in portions and returns one Arrow array, NumPy
    array or list for each column of ``schema``.
    """
    added = StructType.fromDDL(schema)
    types = to_arrow_schema(added).types
    shape = rows.drop(*(name for name in rows.columns if name not in keep))
    extra = {} if isinstance(source, str) else {"source": source}
    every = stash_columns(rows, **extra)
    wanted = [own for own, name in zip(every.columns, rows.columns) if name in keep]
    work = stash_columns(every.select(*wanted, *extra))
    position = len(wanted) if extra else shape.columns.index(source)
    result = StructType(work.schema.fields[: len(wanted)] + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for portion in split_batches(batches, position):
            made = map(_to_arrow_array, compute(portion.column(position)), types)
            yield pa.record_batch(
                [*portion.columns[: len(wanted)], *made], names=result.names
            )

    return restore_columns(
        work.mapInArrow(run, result), shape, **{n: F.col(n) for n in added.names}
    )


def columns_except(rows: DataFrame, name: str) -> list[str]:
    """The names of all columns but one."""
    return [column for column in rows.columns if column.lower() != name]


def split_batches(
    batches: Iterator[pa.RecordBatch], column: int | str
) -> Iterator[pa.RecordBatch]:
    """Cut batches by the total length of one column. No row is ever cut.

    A worker process lives on between tasks, so what it has freed is handed back after each batch.
    """
    for batch in batches:
        starts = get_offsets(batch.column(column))[:-1]
        _, cuts = np.unique(starts // CHUNK_BYTES, return_index=True)
        for start, end in pairwise([*cuts, len(batch)]):
            yield batch.slice(start, end - start)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()


def _to_arrow_array(values: Sequence, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


def get_offsets(values: pa.Array) -> np.ndarray:
    """Where each string, byte string or list starts in their concatenation, and where that ends."""
    offsets = _get_raw_offsets(values).astype(np.int64)
    return offsets - offsets[0]


def get_data_buffer(values: pa.Array) -> np.ndarray:
    """The concatenation of an array of strings or byte strings, without a copy."""
    offsets = _get_raw_offsets(values)
    return np.frombuffer(values.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]


def _get_raw_offsets(values: pa.Array) -> np.ndarray:
    width = (
        np.int64 if values.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    count = values.offset + len(values) + 1
    return np.frombuffer(values.buffers()[1], width, count)[values.offset :]


def binary_array_from_offsets(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType = pa.binary()
) -> pa.Array:
    """The byte strings, or strings, between consecutive offsets of ``data``."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def list_array_from_offsets(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """The lists between consecutive offsets of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """One list for each of at least one array."""
    return list_array_from_offsets(
        np.concatenate(arrays), np.cumsum([0, *map(len, arrays)])
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``arange(start, start + length)`` for each start and length."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Map unsigned 64-bit integers one to one onto random-looking ones (SplitMix64's mixer)."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
