"""MinHash signatures and the task-local processing of their posting lists."""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash

from tableferry.llm.batches import (
    get_data_buffer,
    binary_array_from_offsets,
    list_array_from_offsets,
    concat_ranges,
    mix64,
)
from tableferry.llm.linking import connect_by_offset
from tableferry.llm.shingles import intersection_size, compute_shingle_sets

# A posting packs a signature coordinate (high bits) and its MinHash value (low bits) into an int.
_COORDINATE_BITS, _VALUE_BITS = 9, 40
POSTING_BITS = _COORDINATE_BITS + _VALUE_BITS

_SHINGLE_BATCH_SIZE = 4096
_PROBE_ROUNDS = 3


class MinHashScheme:
    """Computes MinHash signatures and finds shingle sets with similarity of at least ``threshold``.

    Two signatures collide at a coordinate with probability equal to the Jaccard similarity of their
    sets. ``matches`` is the required number of collisions: the largest value for which a pair
    exactly at the threshold is missed with probability at most ``false_negative_rate``.
    """

    SIGNED = "size long, digest binary, postings array<long>, sketch binary"

    def __init__(
        self, width: int, threshold: float, coordinates: int, false_negative_rate: float
    ):
        if (
            width < 1
            or not 0 < threshold <= 1
            or not 0 < coordinates <= 2**_COORDINATE_BITS
        ):
            raise ValueError("width, threshold or coordinates is out of range")
        self.width, self.coordinates = width, coordinates
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        binomial_pmf = (
            math.comb(coordinates, n)
            * threshold**n
            * (1 - threshold) ** (coordinates - n)
            for n in range(coordinates)
        )
        self.matches = sum(
            cdf <= false_negative_rate for cdf in accumulate(binomial_pmf)
        )
        if not self.matches:
            raise ValueError("this threshold needs more coordinates")
        self.prefix = coordinates - self.matches + 1
        seeds = mix64(np.arange(1, coordinates + 1, dtype=np.uint64))
        self._factors = seeds.astype(np.uint32)[:, None] | 1

    def sign(self, texts: pa.Array) -> list:
        """Compute the ``SIGNED`` columns for each text. The sketch has one byte per posting."""
        shingle_sets = compute_shingle_sets(texts, self.width)
        postings = np.concatenate(
            [self._postings(shingles) for shingles in shingle_sets]
        )
        offsets = self.coordinates * np.cumsum(
            [0, *(len(shingles) > 0 for shingles in shingle_sets)]
        )
        return [
            [len(shingles) for shingles in shingle_sets],
            [
                xxhash.xxh3_128_digest(shingles) if len(shingles) else None
                for shingles in shingle_sets
            ],
            list_array_from_offsets(postings, offsets),
            binary_array_from_offsets(postings.astype(np.uint8), offsets),
        ]

    def screen(
        self, batch: pa.RecordBatch, offsets: np.ndarray, roots: np.ndarray
    ) -> np.ndarray:
        """Connect posting list members whose sketches have at least ``matches`` collisions.

        Equal postings have equal sketch bytes, so sketches never underestimate the collision count.
        """
        sizes = batch["size"].to_numpy()
        sketches = get_data_buffer(batch["sketch"]).reshape(
            len(batch), self.coordinates
        )

        def is_candidate_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            mask = self._sizes_allow(sizes[left], sizes[right])
            collisions = sketches[left[mask]] == sketches[right[mask]]
            mask[mask] = collisions.sum(1, dtype=np.uint16) >= self.matches
            return mask

        return connect_by_offset(offsets, roots, is_candidate_pair)

    def confirm(
        self, batch: pa.RecordBatch, offsets: np.ndarray, roots: np.ndarray
    ) -> np.ndarray:
        """Connect texts in each tile that pass the collision count and exact Jaccard checks."""
        for start, end in pairwise(offsets):
            shingle_sets = compute_shingle_sets(batch["text"][start:end], self.width)
            tile_roots = roots[start:end]
            for doc, candidates in self._colliding(shingle_sets, tile_roots):
                while len(candidates):
                    candidate = candidates[0]
                    candidates = candidates[1:]
                    if self._is_similar(shingle_sets[doc], shingle_sets[candidate]):
                        min_root, max_root = sorted(
                            (tile_roots[doc], tile_roots[candidate])
                        )
                        tile_roots[tile_roots == max_root] = min_root
                        candidates = candidates[tile_roots[candidates] != min_root]
        return roots

    def _colliding(
        self, shingle_sets: list[np.ndarray], roots: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each set's candidates among earlier sets in other components, best match first.

        Uses prefix filtering: only a set's shortest posting lists are merged, since any match must
        appear in one of them. Longer lists are only probed per candidate, and a candidate is pruned
        once it cannot reach the threshold (Li, Lu and Lu, "Efficient merging and filtering", 2008).
        """
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        signatures = np.stack([self._postings(shingles) for shingles in shingle_sets])
        _, list_ids, lengths = np.unique(
            signatures, return_inverse=True, return_counts=True
        )
        inverted_index = (
            np.argsort(list_ids, axis=None, kind="stable") // self.coordinates
        )
        starts = np.cumsum(lengths) - lengths
        for doc in range(1, len(shingle_sets)):
            eligible = (roots[:doc] != roots[doc]) & self._sizes_allow(
                sizes[:doc], sizes[doc]
            )
            if not eligible.any():
                continue
            order = np.argsort(lengths[list_ids[doc]])
            prefix_ids = list_ids[doc, order[: self.prefix]]
            remaining = self.matches - 1
            counts = np.bincount(
                inverted_index[concat_ranges(starts[prefix_ids], lengths[prefix_ids])]
            )[:doc]
            candidates = np.flatnonzero(eligible & (counts > 0))
            for probed in np.array_split(order[self.prefix :], _PROBE_ROUNDS):
                counts[candidates] += (
                    list_ids[np.ix_(candidates, probed)] == list_ids[doc, probed]
                ).sum(1)
                remaining -= len(probed)
                candidates = candidates[counts[candidates] + remaining >= self.matches]
            yield doc, candidates[np.argsort(-counts[candidates])]

    def _postings(self, shingles: np.ndarray) -> np.ndarray:
        if not len(shingles):
            return np.empty(0, np.int64)
        values = (self._least(shingles) >> 64 - _VALUE_BITS).astype(np.int64)
        return np.arange(self.coordinates) << _VALUE_BITS | values

    def _least(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum shingle under each coordinate's permutation."""
        if len(shingles) > _SHINGLE_BATCH_SIZE:
            chunks = np.array_split(shingles, -(-len(shingles) // _SHINGLE_BATCH_SIZE))
            return self._least(np.concatenate([self._least(chunk) for chunk in chunks]))
        return shingles[(self._factors * shingles.astype(np.uint32)).argmin(1)]

    def _sizes_allow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._reaches(np.minimum(left, right), np.maximum(left, right))

    def _is_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        overlap = intersection_size(left, right)
        return self._reaches(overlap, len(left) + len(right) - overlap)

    def _reaches(
        self, numerator: np.ndarray | int, denominator: np.ndarray | int
    ) -> np.ndarray | bool:
        return (
            numerator * self._threshold.denominator
            >= denominator * self._threshold.numerator
        )
