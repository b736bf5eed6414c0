"""Sparse logistic regression with non-negative weights and a logit pairing penalty."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tickerloom.llm.arrays import counts_to_offsets

_MAX_ITERATIONS = 100
_TOLERANCE = 1e-3


@dataclass(frozen=True)
class SparseMatrix:
    """Sparse matrix in coordinate (COO) format, with nonzero entries in row-major order."""

    shape: tuple[int, int]
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return self.shape[0]

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], len(self))

    def __sub__(self, other: SparseMatrix) -> SparseMatrix:
        packed_coords = [
            matrix.rows.astype(np.int64) << 32 | matrix.columns
            for matrix in (self, other)
        ]
        coords, inverse = np.unique(np.concatenate(packed_coords), return_inverse=True)
        sums = np.bincount(inverse, np.concatenate([self.values, -other.values]))
        coords = coords[sums != 0]
        values = sums[sums != 0].astype(self.values.dtype)
        return SparseMatrix(self.shape, coords >> 32, coords.astype(np.int32), values)

    def by_column(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the row indices and values of each column's nonzero entries."""
        offsets = counts_to_offsets(np.bincount(self.columns, minlength=self.shape[1]))
        order = np.argsort(self.columns, kind="stable")
        rows = self.rows[order]
        values = self.values[order].astype(np.float32)
        return [
            (rows[start:stop], values[start:stop]) for start, stop in pairwise(offsets)
        ]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    examples: SparseMatrix,
    labels: np.ndarray,
    changes: SparseMatrix,
    lasso: np.ndarray,
    ridge: float,
    pairing: float,
) -> tuple[np.ndarray, float]:
    """Fit the weights and intercept by coordinate descent with clipped Newton steps.

    Minimizes the total log loss plus three penalties: L1 with per-feature strengths `lasso`, L2
    scaled by `ridge / 2`, and the squared logits of `changes` scaled by `pairing / 2`. Each row of
    `changes` is the feature difference between two texts that should score similarly. The
    intercept is fit with an extra pseudo-example labeled 0.5, which keeps it finite.
    """
    weights = np.zeros(examples.shape[1])
    logit_diffs = np.zeros(len(changes))
    intercept = math.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    logits = np.full(len(labels), intercept)
    columns = list(zip(examples.by_column(), changes.by_column()))
    for _ in range(_MAX_ITERATIONS):
        previous_params = np.append(weights, intercept)
        for feature, ((rows, values), (pair_rows, deltas)) in enumerate(columns):
            probs = sigmoid(logits[rows])
            gradient = (probs - labels[rows]) @ values + pairing * (
                logit_diffs[pair_rows] @ deltas
            )
            gradient += lasso[feature] + ridge * weights[feature]
            hessian = (
                (probs * (1 - probs)) @ values**2 + pairing * (deltas @ deltas) + ridge
            )
            if step := max(_newton_step(gradient, hessian), -weights[feature]):
                weights[feature] += step
                logits[rows] += step * values
                logit_diffs[pair_rows] += step * deltas

        probs = sigmoid(np.append(logits, intercept))
        step = _newton_step(probs.sum() - labels.sum() - 0.5, probs @ (1 - probs))
        intercept += step
        logits += step
        if np.abs(np.append(weights, intercept) - previous_params).max() < _TOLERANCE:
            break
    return weights, float(intercept)


def _newton_step(gradient: float, hessian: float) -> float:
    """Return a Newton step clipped to [-1, 1], as log loss is far from quadratic beyond that."""
    return -gradient / max(hessian, abs(gradient), 1e-12)
