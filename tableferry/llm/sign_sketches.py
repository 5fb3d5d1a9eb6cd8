"""Sign sketches (SimHash): locality-sensitive hashing with random hyperplanes (Charikar, 2002).

Two vectors differ in each bit with probability angle / pi, regardless of dimension. A few bytes
are therefore enough to separate chance filter collisions from pairs worth comparing exactly.
"""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np
import pyarrow as pa

from tableferry.llm.batches import get_data_buffer, binary_array_from_offsets
from tableferry.llm.linking import connect_by_offset

WORD_BITS = 64


class SignSketches:
    """Compute and compare sketches of ``num_bits`` bits, a multiple of ``WORD_BITS``.

    For a pair at the similarity threshold, the Hamming distance exceeds ``most_differences`` with
    probability at most ``false_negative_rate``.
    """

    def __init__(
        self, num_bits: int, threshold: float, false_negative_rate: float, seed: int
    ):
        mismatch_prob = math.acos(threshold) / math.pi
        reversed_pmf = (
            math.comb(num_bits, n)
            * mismatch_prob**n
            * (1 - mismatch_prob) ** (num_bits - n)
            for n in range(num_bits, 0, -1)
        )
        self.most_differences = num_bits - sum(
            tail_prob <= false_negative_rate for tail_prob in accumulate(reversed_pmf)
        )
        self._bits, self._seed = num_bits, seed

    def of(self, unit_vectors: np.ndarray) -> pa.BinaryArray:
        """Compute the sketch of each row. Trailing zero padding does not affect the result."""
        hyperplanes = np.random.default_rng(self._seed).normal(
            size=(unit_vectors.shape[1], self._bits)
        )
        offsets = np.arange(len(unit_vectors) + 1) * self._bits // 8
        return binary_array_from_offsets(
            np.packbits(unit_vectors @ hyperplanes > 0), offsets
        )

    def screen(self, batch: pa.RecordBatch, tile_offsets: np.ndarray) -> pa.RecordBatch:
        """Connect rows in each tile whose ``sketch`` values are within the Hamming distance limit.

        Returns each matched ``node``, with the first node of its connected component as ``group``.
        """
        words = (
            get_data_buffer(batch["sketch"])
            .view(np.uint64)
            .reshape(len(batch), -1)
            .T.copy()
        )

        def are_close(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            word_distances = [
                np.bitwise_count(word[left] ^ word[right]) for word in words
            ]
            return (
                np.sum(word_distances, axis=0, dtype=np.uint16) <= self.most_differences
            )

        roots = connect_by_offset(tile_offsets, np.arange(len(batch)), are_close)
        components = pa.record_batch(
            {"group": batch["node"].take(roots), "node": batch["node"]}
        )
        return components.filter(np.bincount(roots)[roots] > 1)
