"""Gradient-boosted trees over binary features, trained on aggregated counts and scored in SQL."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tableferry.llm.calibration import Sigmoid

_LEARNING_RATE = 0.4
_RIDGE = 1.0
_LEAST_GAIN = 1.0


class Split(NamedTuple):
    """An internal node that splits on one feature bit. Leaves are plain floats."""

    bit: int
    absent: Split | float
    present: Split | float


Tree = Split | float


def fit_trees(
    features: np.ndarray,
    positives: np.ndarray,
    totals: np.ndarray,
    *,
    trees: int,
    depth: int,
) -> list[Tree]:
    """Fit trees by Newton boosting on logistic loss, given sample counts per feature bitmask."""
    bits = (features[:, None] >> np.arange(63) & 1).astype(float)
    ensemble, margin = [], np.zeros(len(features))
    for _ in range(trees):
        probs = Sigmoid()(margin)
        tree = _grow_tree(
            bits, positives - totals * probs, totals * probs * (1 - probs), depth
        )
        margin += predict_margins([tree], features)
        ensemble.append(tree)
    return ensemble


def _grow_tree(
    bits: np.ndarray, residual: np.ndarray, hessian: np.ndarray, depth: int
) -> Tree:
    total_residual = residual.sum()
    total_hessian = hessian.sum() + _RIDGE
    if depth:
        present_residual = residual @ bits
        present_hessian = hessian @ bits
        gain = (
            present_residual**2 / (present_hessian + _RIDGE)
            + (total_residual - present_residual) ** 2
            / (total_hessian - present_hessian)
            - total_residual**2 / total_hessian
        )
        bit = int(gain.argmax())
        if gain[bit] >= _LEAST_GAIN:
            masks = (bits[:, bit] == bit_value for bit_value in (0, 1))
            return Split(
                bit,
                *(
                    _grow_tree(bits[m], residual[m], hessian[m], depth - 1)
                    for m in masks
                ),
            )
    return round(float(_LEARNING_RATE * total_residual / total_hessian), 6)


def predict_margins(trees: list[Tree], features: np.ndarray) -> np.ndarray:
    """Return the margin (sum of leaf values, in log-odds) for each feature bitmask."""

    def predict_tree(tree: Tree) -> np.ndarray | float:
        if not isinstance(tree, Split):
            return tree
        return np.where(
            features >> tree.bit & 1,
            predict_tree(tree.present),
            predict_tree(tree.absent),
        )

    return sum(map(predict_tree, trees), np.zeros(len(features)))


def margin_sql(trees: list[Tree], features: str) -> str:
    """Build the Spark SQL form of ``predict_margins`` over the column or variable ``features``."""

    def to_sql(tree: Tree) -> str:
        if not isinstance(tree, Split):
            return f"{tree:.6f}D"
        is_set = f"getbit({features}, {tree.bit}) = 1Y"
        return f"IF({is_set}, {to_sql(tree.present)}, {to_sql(tree.absent)})"

    return f"aggregate(array({', '.join(map(to_sql, trees))}), 0D, (total, leaf) -> total + leaf)"
