"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction, and a vector passes it if their inner product exceeds the cap height. A
code's directions are the Cartesian product of two codebooks, one for each half of a randomly rotated
space, so scoring ``2 * words`` codewords evaluates ``words ** 2`` filters.
"""

from __future__ import annotations

import math

import numpy as np

from tableferry.llm.batches import concat_ranges, mix64

# The cap height is chosen so that a vector passes this many filters per code on average.
EXPECTED_FILTERS_PER_CODE = 8

# Lower-dimensional vectors are embedded in this dimension so that caps are evenly populated.
_MIN_DIMENSION = 64
_TRIAL_PAIRS = 1000
_SCORE_BATCH_SIZE = 2**20


class ProductCode:
    """A random product code with ``words ** 2`` filters for unit vectors of a given dimension."""

    def __init__(self, dimension: int, words: int, rng: np.random.Generator):
        padded_dim = _padded_dimension(dimension)
        self.rotation = np.linalg.qr(rng.normal(size=(padded_dim, dimension)))[
            0
        ].T.astype(np.float32)
        codebooks = rng.standard_normal((2, padded_dim // 2, words), np.float32)
        self.halves = codebooks / (
            np.linalg.norm(codebooks, axis=1, keepdims=True) * math.sqrt(2)
        )
        self.height = _cap_height(padded_dim, EXPECTED_FILTERS_PER_CODE / words**2)
        self.words = words

    def decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and filter ids for every filter that each vector passes."""
        step = max(_SCORE_BATCH_SIZE // self.words, 1)
        batches = [
            self._decode(unit_vectors[i : i + step], i)
            for i in range(0, len(unit_vectors), step)
        ]
        return tuple(map(np.concatenate, zip(*batches)))

    def _decode(
        self, unit_vectors: np.ndarray, row_offset: int
    ) -> tuple[np.ndarray, np.ndarray]:
        rotated = np.hsplit(unit_vectors.astype(np.float32) @ self.rotation, 2)
        left = rotated[0] @ self.halves[0]
        right = rotated[1] @ self.halves[1]
        # Prune codewords that cannot reach the cap height even with the other half's best score.
        rows, left_ids = np.nonzero(left >= self.height - right.max(1, keepdims=True))
        right_rows, right_ids = np.nonzero(
            right >= self.height - left.max(1, keepdims=True)
        )
        starts, ends = (
            right_rows.searchsorted(rows, side) for side in ("left", "right")
        )
        right_ids = right_ids[concat_ranges(starts, ends - starts)]
        rows, left_ids = rows.repeat(ends - starts), left_ids.repeat(ends - starts)
        in_cap = left[rows, left_ids] + right[rows, right_ids] >= self.height
        return rows[in_cap] + row_offset, (left_ids * self.words + right_ids)[in_cap]


class CapFilters:
    """Enough product codes to limit the false negative rate at ``threshold`` to ``miss``.

    Each code is randomly rotated, so a pair's collision probability depends only on its angle. That
    probability is estimated from random pairs and reduced by two standard errors.
    """

    def __init__(
        self, dimension: int, words: int, threshold: float, miss: float, seed: int
    ):
        rng = np.random.default_rng([seed, dimension])
        recall = _estimate_collision_rate(
            _padded_dimension(dimension), words, threshold, rng
        )
        recall -= 2 * math.sqrt(recall * (1 - recall) / _TRIAL_PAIRS) + 1 / _TRIAL_PAIRS
        if recall <= 0:
            raise ValueError(
                f"filters cannot find pairs at a cosine as low as {threshold}"
            )
        num_codes = math.ceil(math.log(miss) / math.log1p(-recall))
        self.codes = [ProductCode(dimension, words, rng) for _ in range(num_codes)]
        self._salts = rng.integers(2**63, size=num_codes, dtype=np.uint64)

    def passed(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and 64-bit keys of the filters each vector passes, across all codes."""
        rows, filter_ids = zip(*(code.decode(unit_vectors) for code in self.codes))
        keys = [
            ids.astype(np.uint64) + salt for ids, salt in zip(filter_ids, self._salts)
        ]
        return np.concatenate(rows), mix64(np.concatenate(keys)).view(np.int64)


def _padded_dimension(dimension: int) -> int:
    return max(dimension + dimension % 2, _MIN_DIMENSION)


def _cap_height(dimension: int, area_fraction: float) -> float:
    """Return the height above which ``area_fraction`` of the unit sphere's surface lies."""
    heights = np.linspace(1, -1, 4001)[1:-1]
    area = np.cumsum((1 - heights**2) ** ((dimension - 3) / 2))
    return float(heights[area.searchsorted(area_fraction * area[-1])])


def _estimate_collision_rate(
    dimension: int, words: int, cosine: float, rng: np.random.Generator
) -> float:
    planes = np.linalg.qr(rng.normal(size=(_TRIAL_PAIRS, dimension, 2)))[0]
    code = ProductCode(dimension, words, rng)
    matches = (
        code.decode(planes @ coords)
        for coords in ([1, 0], [cosine, math.sqrt(1 - cosine**2)])
    )
    collisions = np.intersect1d(
        *(filter_ids * _TRIAL_PAIRS + rows for rows, filter_ids in matches)
    )
    return len(np.unique(collisions % _TRIAL_PAIRS)) / _TRIAL_PAIRS
