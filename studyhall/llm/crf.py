"""A binary linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

Sequences are concatenated: sequence n spans ``offsets[n]:offsets[n + 1]``. Each position is a row of active feature
indices. The score of a label sequence is the sum of the feature weights at all positions labelled true, plus one
transition weight for each pair of adjacent labels.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np

from studyhall.llm.arrays import ranges

# Training has converged when a step's relative decrease in loss falls below this threshold.
_TOLERANCE = 1e-6
_LBFGS_HISTORY_SIZE = 10


@dataclass(frozen=True)
class Crf:
    """A CRF model: feature weights and a transition matrix indexed by previous and next label."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most likely labels for each sequence using Viterbi decoding. Ties resolve to true."""
        (stay_false, to_true), (to_false, stay_true) = self.transitions.tolist()
        # Per position: score of the best path ending in true minus that of the best path ending in false.
        margins = self.weights[features].sum(axis=1).tolist()
        labels = [False] * len(margins)
        for start, end in pairwise(offsets.tolist()):
            for i in range(start + 1, end):
                margins[i] += max(margins[i - 1] + stay_true, to_true) - max(
                    margins[i - 1] + to_false, stay_false
                )
            threshold = 0.0
            for i in reversed(range(start, end)):
                labels[i] = margins[i] >= threshold
                threshold = to_true - stay_true if labels[i] else stay_false - to_false
        return np.array(labels, bool)


@dataclass(frozen=True)
class Examples:
    """Non-empty labelled training sequences, with one sample weight per sequence in ``importance``."""

    features: np.ndarray
    labels: np.ndarray
    offsets: np.ndarray
    importance: np.ndarray


def fit_crf(examples: Examples, feature_count: int, l2: float = 1.0) -> Crf:
    """Fit a CRF by maximizing the L2-regularized conditional likelihood. Without examples, all weights are 0."""
    parameters = np.zeros(feature_count + 4)
    if len(examples.labels):
        parameters = _minimize_lbfgs(partial(penalised_loss, examples, l2), parameters)
    return Crf(parameters[:-4], parameters[-4:].reshape(2, 2))


def penalised_loss(
    examples: Examples, l2: float, parameters: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute the regularized negative log-likelihood and its gradient with the forward-backward algorithm.

    The last four entries of ``parameters`` are the transition weights.
    """
    transitions = parameters[-4:].reshape(2, 2)
    labels = examples.labels
    lengths = np.diff(examples.offsets)
    emissions = np.outer(parameters[examples.features].sum(axis=1), [0, 1])
    # Vectorize across sequences, so the iteration count is bounded by the longest sequence.
    time_steps = [
        examples.offsets[:-1][lengths > step] + step for step in range(1, lengths.max())
    ]
    forward = emissions.copy()
    backward = emissions.copy()
    for pos in time_steps:
        forward[pos] += np.logaddexp(
            forward[pos - 1, :1] + transitions[0], forward[pos - 1, 1:] + transitions[1]
        )
    for pos in reversed(time_steps):
        backward[pos - 1] += np.logaddexp(
            backward[pos, :1] + transitions.T[0], backward[pos, 1:] + transitions.T[1]
        )
    sequence_log_z = np.logaddexp(*forward[examples.offsets[1:] - 1].T)

    sample_weights = np.repeat(examples.importance, lengths)
    log_z = np.repeat(sequence_log_z, lengths)
    residuals = sample_weights * (
        np.exp((forward + backward - emissions)[:, 1] - log_z) - labels
    )
    gradient = sum(
        np.bincount(column, residuals, len(parameters))
        for column in examples.features.T
    )

    next_pos = ranges(examples.offsets[:-1] + 1, lengths - 1)
    pair_marginals = np.exp(
        forward[next_pos - 1, :, None]
        + transitions
        + (backward[next_pos] - log_z[next_pos, None])[:, None, :]
    )
    observed_counts = np.bincount(
        2 * labels[next_pos - 1] + labels[next_pos], sample_weights[next_pos], 4
    )
    gradient[-4:] = (
        sample_weights[next_pos] @ pair_marginals.reshape(-1, 4) - observed_counts
    )

    loss = (
        examples.importance @ sequence_log_z
        - (sample_weights * labels) @ emissions[:, 1]
        - observed_counts @ parameters[-4:]
    )
    return loss + l2 / 2 * parameters @ parameters, gradient + l2 * parameters


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray
) -> np.ndarray:
    """Run L-BFGS with backtracking line search on a strictly convex objective that returns its value and gradient."""
    (value, gradient), history = objective(x), deque(maxlen=_LBFGS_HISTORY_SIZE)
    while True:
        step = -_lbfgs_direction(gradient, history)
        while (trial := objective(x + step))[0] > value + 1e-4 * gradient @ step:
            step /= 2
        if value - trial[0] <= _TOLERANCE * value:
            return x + step
        history.append((step, trial[1] - gradient))
        x, (value, gradient) = x + step, trial


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian approximated from ``history``, using the two-loop recursion."""
    if not history:
        return gradient / (1 + np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
