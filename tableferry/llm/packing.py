"""Pack documents into fixed-length sequences, splitting only those that exceed that length.

The whole corpus is a single bin-packing problem. Spark counts the chunks of each length,
``bin_plan`` turns that histogram into bin patterns, and each chunk is assigned a slot by its rank
among chunks of the same length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.functions.running import with_running_total
from tableferry.llm.batches import (
    get_data_buffer,
    binary_array_from_offsets,
    list_array_from_offsets,
    derive_columns,
    get_offsets,
    concat_ranges,
)
from tableferry.llm.bin_plan import BinPattern, plan_bins
from tableferry.llm.bpe import ID_BYTES, SharedCodec, token_count
from tableferry.llm.frames import stash_columns, restore_columns, select_texts
from tableferry.runtime import (
    LOW_RESOURCE_SETTINGS,
    create_local_dataframe,
    settings,
    store,
)

MAX_SEQUENCE_TOKENS = 4096

# Minimum block count and approximate token limit per block when ranking equal-length chunks.
_FEWEST_BLOCKS, _BLOCK_TOKENS = 64, 2**21

_SLOTS_SCHEMA = "length long, first_rank long, slots long, each long, first_sequence long, offset long"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    *,
    capacity: int = MAX_SEQUENCE_TOKENS,
    end_id: int = 1,
) -> DataFrame:
    """Tokenize, chunk and pack all documents using ``chunk_documents`` and ``assign_sequences``."""
    return assign_sequences(
        chunk_documents(docs, tokenizer_path, capacity=capacity, end_id=end_id),
        capacity,
    )


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    *,
    capacity: int = MAX_SEQUENCE_TOKENS,
    end_id: int = 1,
) -> DataFrame:
    """Return one row per chunk: ``doc_id``, ``piece``, ``start``, ``length`` and packed ``ids``.

    ``end_id`` is appended to each document's token ids, so a null or empty text is one token long.
    Documents longer than ``capacity`` tokens are split into full chunks and a remainder. Each row
    is a separate document, even if its id is null or duplicated. Other columns are ignored, and
    empty input produces no chunks.
    """
    codec = SharedCodec(docs.sparkSession, tokenizer_path)

    def chunk_batch(texts: pa.Array) -> list[pa.Array]:
        encoded = codec.get().encode(texts)
        offsets = get_offsets(encoded) // ID_BYTES
        ids = np.insert(get_data_buffer(encoded).view("<u4"), offsets[1:], end_id)
        offsets += np.arange(len(offsets))
        counts = -(-np.diff(offsets) // capacity)
        starts = (
            np.repeat(offsets[:-1], counts)
            + concat_ranges(np.zeros_like(counts), counts) * capacity
        )
        chunks = binary_array_from_offsets(ids, np.append(starts, len(ids)) * ID_BYTES)
        return [list_array_from_offsets(chunks, np.append(0, np.cumsum(counts)))]

    chunked = derive_columns(
        select_texts(docs),
        F.col("text"),
        chunk_batch,
        "pieces array<binary>",
        keep=["doc_id"],
    )
    return chunked.select(
        "doc_id", F.posexplode("pieces").alias("piece", "ids")
    ).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        token_count(F.col("ids")).alias("length"),
        "ids",
    )


def assign_sequences(
    chunks: DataFrame, capacity: int = MAX_SEQUENCE_TOKENS
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Equal-length chunks are
    assigned by ``doc_id`` and ``piece``, so the result does not depend on partitioning; duplicate
    rows each get a slot. Raises ``ValueError`` if a length is null or outside 1 to ``capacity``.
    Other columns pass through; existing ``sequence_id`` and ``offset`` columns are overwritten.
    """
    length = F.col("length").cast("long")
    with settings(chunks.sparkSession, LOW_RESOURCE_SETTINGS):
        stored = store(
            stash_columns(chunks, length=length, order=F.struct("doc_id", "piece")),
            misfits=F.count_if(~F.coalesce(length, F.lit(0)).between(1, capacity)),
        )
    if stored.figures["misfits"]:
        raise ValueError(
            f"{stored.figures['misfits']} pieces are not 1 to {capacity} tokens long"
        )

    # The histogram and plan sizes are bounded by the capacity, regardless of corpus size.
    histogram = dict(stored.rows.groupBy("length").count().collect())
    slots = create_local_dataframe(
        chunks.sparkSession,
        _iter_slot_runs(plan_bins(histogram, capacity)),
        _SLOTS_SCHEMA,
    )

    blocks_per_length = (
        histogram.get(size, 0) * size // _BLOCK_TOKENS for size in range(capacity + 1)
    )
    num_blocks = F.expr(
        f"greatest(array{tuple(blocks_per_length)}[int(length)], {_FEWEST_BLOCKS})"
    )
    salted = stored.rows.withColumn("block", F.pmod(F.xxhash64("order"), num_blocks))
    ranked = with_running_total(
        salted, "rank", F.lit(1), order=["order"], group=["length"]
    )
    assigned = (
        ranked.join(F.broadcast(slots), "length")
        .withColumn("slot", F.expr("rank - first_rank"))
        .filter("slot >= 0 AND slot < slots")
    )
    return restore_columns(
        assigned,
        chunks,
        sequence_id=F.expr("first_sequence + slot DIV each"),
        offset=F.expr("offset + slot % each * length"),
    )


def assemble_sequences(assigned_chunks: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` and chunk ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        assigned_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _iter_slot_runs(patterns: list[BinPattern]) -> Iterator[dict[str, int]]:
    """Yield the range of ranks that fills the slots for each chunk length in each pattern."""
    assigned_counts: Counter[int] = Counter()
    first_sequence = 0
    for num_bins, length_counts in patterns:
        offset = 0
        for length, chunks_per_bin in length_counts.items():
            yield {
                "length": length,
                "first_rank": assigned_counts[length] + 1,
                "slots": num_bins * chunks_per_bin,
                "each": chunks_per_bin,
                "first_sequence": first_sequence,
                "offset": offset,
            }
            assigned_counts[length] += num_bins * chunks_per_bin
            offset += length * chunks_per_bin
        first_sequence += num_bins
