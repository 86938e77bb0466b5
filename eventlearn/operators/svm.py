"""A linear support vector classifier with the squared hinge loss.

MLlib's LinearSVC uses the non-smooth hinge loss, so its solver stalls about 1% above the minimum however long it runs.
The squared hinge loss is smooth, so L-BFGS converges in a few dozen passes, and the gradient norm confirms convergence.
"""

from collections import deque
from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.classification import LinearSVCModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame

from eventlearn.operators.sparse_blocks import Block, sum_partitions, cached, to_blocks

_MAX_PASSES, _REMEMBERED_STEPS = 1_000, 50

# Maximum relative gap between the objective and its minimum at convergence.
_TOLERANCE = 1e-5


class SquaredHingeSVC(Estimator):
    """Fits a linear SVC on the ``label`` and sparse ``features`` columns.

    The objective is ``c`` times the total squared hinge loss plus half the squared L2 norm of the weights.
    The intercept is not regularized. The result is a standard MLlib ``LinearSVCModel``.
    """

    def __init__(self, c: float = 1.0):
        super().__init__()
        self.c = c

    def _fit(self, dataset: DataFrame) -> LinearSVCModel:
        width = dataset.first().features.size
        l2_mask = np.arange(width + 1) < width
        with cached(to_blocks(dataset)) as blocks:

            def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
                sums = self.c * sum_partitions(
                    blocks.map(partial(_gradient_and_loss, weights))
                )
                return (
                    sums[-1] + weights[l2_mask] @ weights[l2_mask] / 2,
                    sums[:-1] + l2_mask * weights,
                )

            hessian_diag = 1 + self.c * sum_partitions(
                blocks.map(partial(_sum_of_squares, width))
            )
            *weights, intercept = _minimize(objective, hessian_diag).tolist()
        java_class = "org.apache.spark.ml.classification.LinearSVCModel"
        return LinearSVCModel(
            LinearSVCModel._new_java_obj(
                java_class, self.uid, Vectors.dense(weights), intercept
            )
        )


def _sum_of_squares(width: int, block: Block) -> np.ndarray:
    """Return each feature's sum of squares, treating the intercept as a final feature that is always 1."""
    return np.append(
        np.bincount(block.positions, block.values**2, width), len(block.labels)
    )


def _gradient_and_loss(weights: np.ndarray, block: Block) -> np.ndarray:
    signed_labels = 2.0 * block.labels - 1
    margins = weights[-1] + np.bincount(
        block.rows, block.values * weights[block.positions], len(signed_labels)
    )
    hinge_loss = np.maximum(1 - signed_labels * margins, 0)
    margin_gradients = -2 * signed_labels * hinge_loss
    gradient = np.bincount(
        block.positions, block.values * margin_gradients[block.rows], len(weights) - 1
    )
    return np.append(gradient, [margin_gradients.sum(), np.square(hinge_loss).sum()])


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    hessian_diag: np.ndarray,
) -> np.ndarray:
    """Minimize ``objective`` with L-BFGS from zero weights, preconditioned by an approximate Hessian diagonal."""
    weights = np.zeros(len(hessian_diag))
    history = deque(maxlen=_REMEMBERED_STEPS)
    step = None
    loss, gradient = objective(weights)
    for _ in range(_MAX_PASSES):
        # The L2 penalty alone provides enough curvature for the gradient norm to bound the optimality gap.
        if gradient @ gradient / 2 <= _TOLERANCE * max(loss, 1):
            return weights
        step = (
            -_newton_step(gradient, history, hessian_diag) if step is None else step / 4
        )
        new_loss, new_gradient = objective(weights + step)
        if new_loss <= loss + 1e-4 * (gradient @ step):
            if step @ (new_gradient - gradient) > 0:
                history.append((step, new_gradient - gradient))
            weights = weights + step
            loss = new_loss
            gradient = new_gradient
            step = None
    raise ArithmeticError(
        f"The support vector classifier has not converged after {_MAX_PASSES} passes"
    )


def _newton_step(
    gradient: np.ndarray, history: deque, hessian_diag: np.ndarray
) -> np.ndarray:
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    direction /= hessian_diag
    if history:
        step, grad_delta = history[-1]
        direction *= step @ grad_delta / (grad_delta @ (grad_delta / hessian_diag))
    for step, grad_delta in history:
        direction += step * (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        )
    return direction
