"""A factorization machine over binary features (Rendle, ICDM 2010).

The logit of a feature set is the sum of a bias, the feature weights and the pairwise dot products
of the factor vectors. The pairwise term equals half the difference between the squared sum and the
sum of squares, so it can be computed in linear time.
"""

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from itertools import cycle, pairwise
from typing import NamedTuple

import numpy as np

_FIRST_DECAY, _SECOND_DECAY = 0.9, 0.95
_MIN_SCALE = 0.1
# Batch gradients are accumulated over chunks of this many examples to bound temporary array sizes.
_EXAMPLES_PER_CHUNK = 1024


@dataclass(frozen=True)
class FactorizationMachine:
    """Model with one `parameters` column per feature: its weight in row 0, then its factors."""

    bias: float
    parameters: np.ndarray

    def _forward(
        self, offsets: np.ndarray, features: np.ndarray, map_fn: Callable = map
    ) -> tuple[np.ndarray, np.ndarray]:
        weights = self.parameters[0]
        factors = self.parameters[1:]
        unary_terms = weights - np.einsum("ij,ij->j", factors, factors) / 2
        non_empty = np.flatnonzero(np.diff(offsets))
        sums = np.zeros((len(self.parameters), len(offsets) - 1))

        def sum_by_example(row: np.ndarray) -> np.ndarray:
            return np.add.reduceat(row[features], offsets[non_empty])

        sums[:, non_empty] = list(map_fn(sum_by_example, [unary_terms, *factors]))
        logits = self.bias + sums[0] + (sums[1:] ** 2).sum(axis=0) / 2
        return np.exp(-np.logaddexp(0, -logits)), sums[1:]

    def slopes(
        self,
        offsets: np.ndarray,
        features: np.ndarray,
        labels: np.ndarray,
        map_fn: Callable = map,
    ) -> tuple[float, list[np.ndarray]]:
        """Compute `gradient` for `features` split at `offsets`; `map_fn` maps over parameter rows."""
        predictions, factor_sums = self._forward(offsets, features, map_fn)
        errors = predictions - labels

        def sum_by_feature(example_grads: np.ndarray) -> np.ndarray:
            sums = np.zeros_like(self.parameters[0])
            np.add.at(
                sums,
                features,
                np.repeat(example_grads.astype(sums.dtype), np.diff(offsets)),
            )
            return sums

        grads = list(map_fn(sum_by_feature, [errors, *errors * factor_sums]))
        for grad, factors in zip(grads[1:], self.parameters[1:]):
            grad -= grads[0] * factors
        return errors.sum(), grads

    def predict(
        self, example_indices: np.ndarray, features: np.ndarray, n_examples: int
    ) -> np.ndarray:
        """Return the probability of label 1 for `n_examples` examples, given as distinct
        (example index, feature) pairs sorted by example index."""
        return self._forward(
            np.searchsorted(example_indices, np.arange(n_examples + 1)), features
        )[0]

    def gradient(
        self, example_indices: np.ndarray, features: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the gradient of the summed log loss with respect to the bias and the parameters."""
        offsets = np.searchsorted(example_indices, np.arange(len(labels) + 1))
        bias_grad, grads = self.slopes(offsets, features, labels)
        return bias_grad, np.array(grads)


class Examples(NamedTuple):
    """Training examples, each with its feature indices and label."""

    features: list[np.ndarray]
    labels: np.ndarray

    def read(self, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets and concatenated features of the examples in `[start, end)`."""
        arrays = [np.empty(0, np.int32), *self.features[start:end]]
        return np.cumsum(list(map(len, arrays))), np.concatenate(arrays)


class _AdamOptimizer:
    """Adam optimizer that updates a single array in place."""

    def __init__(self, values: np.ndarray, steps: int, learning_rate: float) -> None:
        self._values = values
        self._steps = steps
        self._rate = learning_rate
        self._mean = np.zeros_like(values)
        self._square = np.zeros_like(values)

    def descend(self, step: int, grads: np.ndarray | float) -> np.ndarray:
        """Apply update number `step` (1-based) and return the step size of each value."""
        self._mean += (1 - _FIRST_DECAY) * (grads - self._mean)
        self._square += (1 - _SECOND_DECAY) * (grads**2 - self._square)
        scale = np.sqrt(self._square / (1 - _SECOND_DECAY**step)) + _MIN_SCALE
        step_sizes = self._rate * (1 - (step - 1) / self._steps) / scale
        self._values -= step_sizes * self._mean / (1 - _FIRST_DECAY**step)
        return step_sizes


def fit_factorization_machine(
    examples: Examples,
    penalties: np.ndarray,
    dropout: float = 0.2,
    steps: int = 400,
    learning_rate: float = 0.5,
    batch_size: int = 4096,
) -> FactorizationMachine:
    """Minimize the summed log loss with Adam, applying proximal shrinkage after each step.

    The examples must already be in random order.
    `penalties` has the same shape as the parameters. It sets the L1 penalty on the weights, which
    drives most of them to exactly zero, and the L2 penalty (half the square) on the factors, which
    therefore grow only where the weights leave large residuals. Each step masks a `dropout` fraction
    of the features, so that features that usually co-occur also become predictive on their own.
    """
    rng = np.random.default_rng(0)
    labels = examples.labels
    positive_rate = (labels.sum() + 0.5) / (len(labels) + 1)
    bias = np.array([np.log(positive_rate / (1 - positive_rate))])
    parameters = 0.01 * rng.standard_normal(penalties.shape, np.float32)
    bias_optimizer, *row_optimizers = (
        _AdamOptimizer(values, steps, learning_rate) for values in (bias, *parameters)
    )
    n_batches = max(1, math.ceil(len(labels) / batch_size))

    def update_row(step: int, row: int, grads: np.ndarray) -> None:
        shrinkage = (
            row_optimizers[row].descend(step, n_batches * grads) * penalties[row]
        )
        if row == 0:
            parameters[0] -= np.clip(parameters[0], -shrinkage, shrinkage)
        else:
            parameters[row] /= 1 + shrinkage

    def compute_gradient(
        batch_start: int, batch_end: int, map_fn: Callable
    ) -> tuple[float, np.ndarray]:
        model = FactorizationMachine(bias[0], parameters)
        bias_grad = 0.0
        total_grads = np.zeros_like(parameters)
        for start, stop in pairwise(
            [*range(batch_start, batch_end, _EXAMPLES_PER_CHUNK), batch_end]
        ):
            offsets, features = examples.read(start, stop)
            active_indices = np.flatnonzero(
                rng.random(len(features), np.float32) >= dropout
            )
            offsets = np.searchsorted(active_indices, offsets)
            features = features[active_indices].astype(np.intp)
            chunk_bias_grad, chunk_grads = model.slopes(
                offsets, features, labels[start:stop], map_fn
            )
            bias_grad += chunk_bias_grad
            list(map_fn(np.add, total_grads, chunk_grads, total_grads))
        return bias_grad, total_grads

    batches = pairwise(np.linspace(0, len(labels), n_batches + 1).astype(int))
    # Use one thread per parameter row (the weights and each factor) to sum gradients and update.
    with ThreadPoolExecutor(len(parameters)) as pool:
        for step, (batch_start, batch_end) in zip(range(1, steps + 1), cycle(batches)):
            bias_grad, grads = compute_gradient(batch_start, batch_end, pool.map)
            bias_optimizer.descend(step, n_batches * bias_grad)
            list(pool.map(partial(update_row, step), range(len(grads)), grads))
    return FactorizationMachine(bias[0], parameters)
