"""Hash a line's deletion neighbourhood to 64-bit keys, and verify matches by edit distance.

A variant is a line with at most ``k`` characters deleted and ``k`` gaps marked: one per deleted
character, and the rest where another line might have a deletion. Two lines share a variant if and
only if their edit distance is at most ``k``. All lines with the same key are therefore near
duplicates of each other, and each only needs to be compared with the earliest.
"""

from __future__ import annotations

from os.path import commonprefix

import numpy as np

from tableferry.llm.batches import mix64

# Prefixes and suffixes are hashed at multiples of this length: 32, 64, 96, ... characters.
AFFIX_STEP = 32


def to_code_points(line: str) -> np.ndarray:
    """Convert a line to the array of Unicode code points that the hashing functions expect."""
    return np.frombuffer(line.encode("utf-32-le"), "<u4").astype(np.uint64)


def affix_keys(code_points: np.ndarray) -> np.ndarray:
    """Hash prefixes to even keys and suffixes to odd keys, at each multiple of ``AFFIX_STEP``."""
    prefix_keys, suffix_keys = (
        _prefix_hashes(sequence, 0)[AFFIX_STEP::AFFIX_STEP] << 1
        for sequence in (code_points, code_points[::-1])
    )
    return np.concatenate([prefix_keys, suffix_keys | 1]).view(np.int64)


def variant_keys(
    code_points: np.ndarray, max_edits: int, max_prefix: int, max_suffix: int
) -> np.ndarray:
    """Return the distinct keys of a line's deletion variants.

    Only variants with at most ``max_prefix`` characters before the first gap and ``max_suffix``
    after the last are included.
    """
    return np.unique(
        _hash_variants(code_points, max_edits, max_prefix, max_suffix)
    ).view(np.int64)


def _hash_variants(
    code_points: np.ndarray, num_gaps: int, max_prefix: int, max_suffix: int
) -> np.ndarray:
    """Hash variants without building them, by summing the hashes of the segments between gaps."""
    prefix_hashes = _prefix_hashes(code_points[:max_prefix], num_gaps)
    if num_gaps > 1:
        return np.concatenate(
            [
                prefix_hashes[gap]
                + _hash_variants(
                    code_points[next_start:], num_gaps - 1, len(code_points), max_suffix
                )
                for gap in range(len(prefix_hashes))
                for next_start in (gap, gap + 1)
            ]
        )
    suffix_hashes = _prefix_hashes(code_points[::-1][:max_suffix], 0)
    keys = []
    for variant_length in (len(code_points), len(code_points) - 1):
        prefix_lengths = np.arange(
            max(variant_length - max_suffix, 0), min(variant_length, max_prefix) + 1
        )
        keys.append(
            prefix_hashes[prefix_lengths]
            + suffix_hashes[variant_length - prefix_lengths]
        )
    return np.concatenate(keys)


def _prefix_hashes(code_points: np.ndarray, seed: int) -> np.ndarray:
    """Hash every prefix, including the empty one. Each segment of a variant uses its own ``seed``."""
    position_bits = np.arange(1, len(code_points) + 1, dtype=np.uint64) << 21
    return np.cumulative_sum(
        mix64(code_points | position_bits | seed << 56), include_initial=True
    )


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Check whether the Levenshtein distance is at most ``max_edits``, in time linear in length."""
    if left == right:
        return True
    if not max_edits or abs(len(left) - len(right)) > max_edits:
        return False
    prefix_length = len(commonprefix([left, right]))
    return any(
        is_within_edit_distance(
            left[prefix_length + left_skip :],
            right[prefix_length + right_skip :],
            max_edits - 1,
        )
        for left_skip, right_skip in ((1, 1), (1, 0), (0, 1))
    )
