"""In-memory logistic regression with a penalty on pairwise score differences."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The fit has converged when neither the bias nor any weight changes by more than this in one sweep.
_TOLERANCE = 2e-3


@dataclass(frozen=True)
class SparseRows:
    """Sparse matrix of the given ``shape`` in coordinate (COO) format, with ``values`` at (``rows``, ``columns``)."""

    shape: tuple[int, int]
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def indicators(
        cls, index_lists: pa.Array | pa.ChunkedArray, width: int
    ) -> "SparseRows":
        """Build a multi-hot matrix with one row per list of column indices."""
        columns = np.asarray(pc.list_flatten(index_lists), np.int64)
        rows = np.repeat(
            np.arange(len(index_lists)),
            np.asarray(pc.list_value_length(index_lists), np.int64),
        )
        return cls((len(index_lists), width), rows, columns, np.ones(len(rows)))

    def __sub__(self, other: "SparseRows") -> "SparseRows":
        parts = (
            (self.rows, other.rows),
            (self.columns, other.columns),
            (self.values, -other.values),
        )
        return SparseRows(self.shape, *map(np.concatenate, parts))

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def by_column(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the row indices and values of each column."""
        order = np.argsort(self.columns, kind="stable")
        split_points = np.cumsum(np.bincount(self.columns, minlength=self.shape[1]))[
            :-1
        ]
        return list(
            zip(
                np.split(self.rows[order], split_points),
                np.split(self.values[order], split_points),
            )
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_paired_logistic(
    features: SparseRows,
    labels: np.ndarray,
    counts: np.ndarray,
    differences: SparseRows,
    pair_weights: np.ndarray,
    lasso: float = 0.1,
    ridge: float = 0.02,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias to binary ``features``, using ``counts`` as sample weights.

    Uses cyclic coordinate descent to minimize the total log loss, plus ``pair_weights`` times half the squared score
    of each row of ``differences``, plus an elastic net penalty. ``labels`` must contain both classes.
    """
    weights, bias = np.zeros(features.shape[1]), 0.0
    logits, score_diffs = np.zeros(features.shape[0]), np.zeros(differences.shape[0])
    columns = list(enumerate(zip(features.by_column(), differences.by_column())))

    def newton_step(
        rows: np.ndarray | slice, penalty_grad: float = 0.0, penalty_hess: float = 0.0
    ) -> float:
        probs = sigmoid(logits[rows])
        step = -(counts[rows] @ (probs - labels[rows]) + penalty_grad) / (
            counts[rows] @ (probs * (1 - probs)) + penalty_hess
        )
        # The log loss curvature grows at most exponentially along a step, so this damped step guarantees descent.
        return np.sign(step) * np.log1p(abs(step))

    max_step = np.inf
    while max_step > _TOLERANCE:
        step = newton_step(slice(None))
        bias, max_step = bias + step, abs(step)
        logits += step
        for column, ((rows, _), (pairs, signs)) in columns:
            penalty_grad = (
                lasso
                + ridge * weights[column]
                + pair_weights[pairs] @ (signs * score_diffs[pairs])
            )
            step = max(
                newton_step(rows, penalty_grad, ridge + pair_weights[pairs].sum()),
                -weights[column],
            )
            if step:
                weights[column] += step
                logits[rows] += step
                score_diffs[pairs] += step * signs
                max_step = max(max_step, abs(step))
    return weights, float(bias)
