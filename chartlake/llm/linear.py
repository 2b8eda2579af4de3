"""Logistic regression on a bounded sample of labelled documents."""

from __future__ import annotations

from math import sqrt
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from chartlake.functions.numbers import hashed_uniform
from chartlake.llm.sparse_rows import SparseRows

# Default maximum number of labelled documents used to fit a model.
TRAINING_ROWS = 20_000

_MAX_STEPS = 200


class LinearModel(NamedTuple):
    """A model that predicts log odds as a weighted sum of features."""

    weights: np.ndarray
    intercept: float

    def log_odds(self, features: np.ndarray | SparseRows) -> np.ndarray:
        """Return the log odds for each row of ``features``."""
        return features @ self.weights + self.intercept


def sample_training_rows(labelled: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows deterministically, using a hash of ``doc_id``.

    Rows are prefiltered by hash; otherwise every task would return a full-size sample.
    """
    sample_key = hashed_uniform("training", "doc_id")
    oversample_fraction = (max_rows + 10 * sqrt(max_rows) + 10) / max(
        labelled.count(), 1
    )
    return (
        labelled.filter(sample_key < oversample_fraction)
        .orderBy(sample_key, "doc_id")
        .limit(max_rows)
    )


def probability(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_logistic(
    features: np.ndarray | SparseRows,
    labels: np.ndarray,
    counts: np.ndarray,
    initial_model: LinearModel | None = None,
    penalty: float = 1.0,
) -> LinearModel:
    """Minimise the log loss plus ``penalty / 2`` times the squared weights, by Newton's method.

    ``counts`` is the number of documents each row represents. The intercept is only weakly
    regularised, which keeps it finite if all labels are the same and makes it 0 for empty input.
    The minimum is unique, so a warm start from ``initial_model`` only speeds up convergence.
    """
    if isinstance(features, SparseRows):
        design = features.with_column(np.ones(features.shape[0]))
    else:
        design = _SparseMatrix(
            np.column_stack([features, np.ones(len(features), features.dtype)])
        )
    penalties = np.append(np.full(features.shape[1], penalty), 1e-2)

    def loss(weights: np.ndarray) -> float:
        log_odds = design.row_sums(weights)
        return (
            counts @ (np.logaddexp(0, log_odds) - labels * log_odds)
            + penalties @ weights**2 / 2
        )

    weights = (
        np.zeros(len(penalties)) if initial_model is None else np.append(*initial_model)
    )
    for _ in range(_MAX_STEPS):
        predicted = probability(design.row_sums(weights))
        gradient = (
            design.column_sums(counts * (predicted - labels)) + penalties * weights
        )
        step = _newton_step(
            design, counts * predicted * (1 - predicted), penalties, gradient
        )
        if gradient @ step < 1e-6:
            return LinearModel(weights[:-1], float(weights[-1]))
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    raise RuntimeError("logistic regression did not converge")


class _SparseMatrix:
    """A sparse matrix in coordinate (COO) format that supports matrix-vector products."""

    def __init__(self, dense: np.ndarray) -> None:
        self._height, self._width = dense.shape
        self._rows, self._columns = map(np.ascontiguousarray, np.nonzero(dense))
        self._values = dense[self._rows, self._columns].astype(float)

    def row_sums(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._rows, self._values * vector[self._columns], self._height
        )

    def column_sums(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._columns, self._values * vector[self._rows], self._width
        )


def _newton_step(
    design: _SparseMatrix,
    variances: np.ndarray,
    penalties: np.ndarray,
    gradient: np.ndarray,
) -> np.ndarray:
    """Approximately solve ``Hessian @ step = gradient`` with the conjugate gradient method."""
    step = np.zeros(len(gradient))
    residual = gradient
    direction = gradient
    while (residual_norm_sq := residual @ residual) > 0.01 * (gradient @ gradient):
        hessian_product = (
            design.column_sums(variances * design.row_sums(direction))
            + penalties * direction
        )
        step_size = residual_norm_sq / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        direction = residual + direction * (residual @ residual) / residual_norm_sq
    return step
