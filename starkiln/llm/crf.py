"""A linear-chain conditional random field (CRF) with binary labels, 0 and 1.

Sequences are processed in batches. They are concatenated with one feature row per item, and
``offsets`` marks the start of each sequence.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from starkiln.llm.arrays import offsets_to_parent_indices

_MAX_STEPS = 100
_REMEMBERED_STEPS = 10
_TOLERANCE = 1e-5


@dataclass(frozen=True)
class ChainModel:
    """CRF parameters. ``weights`` and ``bias`` score label 1; ``transitions[a, b]`` scores a -> b."""

    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each item's marginal probability of label 1, given its full sequence."""
        pair_probs, _ = forward_backward(
            features @ self.weights + self.bias, self.transitions, offsets
        )
        return pair_probs[:, 1].sum(axis=0).clip(0, 1)


def fit_chain_model(
    features: np.ndarray, labels: np.ndarray, offsets: np.ndarray, penalty: float
) -> ChainModel:
    """Fit a CRF by maximizing the log-likelihood minus ``penalty / 2`` times the squared L2 norm."""
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 0.05)
    design_matrix = np.column_stack([(features - mean) / scale, np.ones(len(features))])
    transition_idx = np.flatnonzero(_chain_positions(offsets) > 0)
    observed_counts = np.bincount(
        2 * labels[transition_idx - 1] + labels[transition_idx], minlength=4
    )

    def compute_loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, transitions = params[:-4], params[-4:]
        scores = design_matrix @ weights
        pair_probs, log_partition = forward_backward(
            scores, transitions.reshape(2, 2), offsets
        )
        errors = pair_probs[:, 1].sum(axis=0) - labels
        grad = np.append(
            errors @ design_matrix,
            pair_probs[..., transition_idx].sum(axis=2).ravel() - observed_counts,
        )
        loss = log_partition - scores @ labels - transitions @ observed_counts
        return loss + penalty / 2 * params @ params, grad + penalty * params

    params = _minimise_lbfgs(
        compute_loss_and_grad, np.zeros(design_matrix.shape[1] + 4)
    )
    weights = params[:-5] / scale
    return ChainModel(weights, params[-5] - mean @ weights, params[-4:].reshape(2, 2))


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the pairwise marginals and the log partition function summed over all sequences.

    Marginal [a, b, i] is the probability that item i has label b and its predecessor has label a.
    ``scores`` are the per-item log odds of label 1. Each sequence starts from an implicit label 0,
    with no transition score for its first item.
    """
    positions = _chain_positions(offsets)
    remaining = np.diff(offsets)[offsets_to_parent_indices(offsets)] - positions - 1
    shift = np.maximum(scores, 0)
    emissions = np.exp(np.stack([-shift, scores - shift]))
    potentials = np.where(positions > 0, np.exp(transitions)[..., None], 1) * emissions

    forward = np.roll(_scan_messages(potentials, positions), 1, axis=1)
    forward[:, positions == 0] = [[1], [0]]
    backward_potentials = np.where(
        remaining > 0, np.roll(potentials, -1, axis=2).swapaxes(0, 1), 1
    )
    backward = _scan_messages(backward_potentials[..., ::-1], remaining[::-1])[:, ::-1]

    forward_pairs = forward[:, None] * potentials
    joint = forward_pairs * backward
    return (
        joint / joint.sum(axis=(0, 1)),
        np.log(forward_pairs.sum(axis=(0, 1))).sum() + shift.sum(),
    )


def _chain_positions(offsets: np.ndarray) -> np.ndarray:
    return np.arange(offsets[-1]) - offsets[offsets_to_parent_indices(offsets)]


def _scan_messages(potentials: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Compute the normalized message after each step by prefix scan, in log n passes for n items."""
    products, stride = potentials.copy(), 1
    while (rows := np.flatnonzero(positions >= stride)).size:
        left = products.take(rows - stride, axis=2)
        right = products.take(rows, axis=2)
        combined = left[:, :1] * right[0] + left[:, 1:] * right[1]
        products[..., rows], stride = combined / combined.sum(axis=(0, 1)), 2 * stride
    return products[0] / products[0].sum(axis=0)


def _minimise_lbfgs(loss_fn: Callable, params: np.ndarray) -> np.ndarray:
    """Minimize a strictly convex loss using L-BFGS with backtracking line search."""
    loss, grad = loss_fn(params)
    history = deque(maxlen=_REMEMBERED_STEPS)
    for _ in range(_MAX_STEPS):
        step = -_newton_direction(grad, history)
        step /= max(1.0, np.abs(step).max())
        while (trial := loss_fn(params + step))[
            0
        ] > loss + 1e-4 * grad @ step and step.any():
            step /= 2
        if loss - trial[0] <= _TOLERANCE * abs(loss):
            break
        history.append((step, trial[1] - grad))
        params, (loss, grad) = params + step, trial
    return params


def _newton_direction(grad: np.ndarray, history: deque) -> np.ndarray:
    direction, alphas = grad.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
