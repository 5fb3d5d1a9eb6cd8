"""Word shingle sets, with each shingle represented as a 64-bit hash."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tableferry.llm.batches import get_offsets, mix64


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``width`` words produces a single shingle, and a text with no words produces none.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().cast(pa.binary())
    is_word = np.diff(get_offsets(words)) > 0
    encoded = words.dictionary_encode()
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
    )
    offsets = np.cumulative_sum(is_word, include_initial=True)[get_offsets(word_lists)]

    # Zero-pad each text so short texts fill a shingle and no shingle crosses a text boundary.
    padded = np.insert(
        vocab_hashes[encoded.indices.to_numpy()[is_word]],
        offsets[1:].repeat(width - 1),
        0,
    )
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for shift in range(width):
        hashes = mix64(hashes + padded[shift : shift + len(hashes)])

    starts = offsets[:-1] + (width - 1) * np.arange(len(texts))
    word_counts = np.diff(offsets)
    ends = starts + np.maximum(word_counts - width + 1, word_counts > 0)
    return [
        _deduplicate_sorted(hashes[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Return the intersection size of two sorted, non-empty sets."""
    return int(
        np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)
    )


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
