"""A linear-chain conditional random field (CRF) with binary labels.

All sequences are concatenated, and `bounds[i]:bounds[i + 1]` selects the steps of sequence i.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np


@dataclass(frozen=True)
class ChainModel:
    """A CRF that scores `features @ weights` at each step labelled 1, plus `transitions[a, b]` between steps."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the highest-scoring labels for each sequence using Viterbi decoding. Ties resolve to label 1."""
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        scores = (features * self.weights).sum(axis=1).tolist()
        labels = []
        for start, end in pairwise(np.unique(bounds).tolist()):
            best_0 = 0.0
            best_1 = scores[start]
            backpointers = []
            for score in scores[start + 1 : end]:
                backpointers.append(
                    (
                        best_1 + trans_10 >= best_0 + trans_00,
                        best_1 + trans_11 >= best_0 + trans_01,
                    )
                )
                best_0, best_1 = (
                    max(best_0 + trans_00, best_1 + trans_10),
                    max(best_0 + trans_01, best_1 + trans_11) + score,
                )
            path = [best_1 >= best_0]
            for backpointer in reversed(backpointers):
                path.append(backpointer[path[-1]])
            labels.extend(reversed(path))
        return np.array(labels, bool)

    def expectations(
        self, features: np.ndarray, bounds: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Compute the log partition function and its gradient w.r.t. weights and transitions by forward-backward."""
        bounds = np.unique(bounds)
        lengths = np.diff(bounds)
        step_indices = [
            bounds[:-1][lengths > step] + step
            for step in range(1, lengths.max(initial=0))
        ]
        scores = np.column_stack([np.zeros(len(features)), features @ self.weights])
        forward = scores.copy()
        backward = np.zeros_like(scores)
        for idx in step_indices:
            forward[idx] += np.logaddexp.reduce(
                forward[idx - 1, :, None] + self.transitions, axis=1
            )
        for idx in reversed(step_indices):
            backward[idx - 1] = np.logaddexp.reduce(
                self.transitions + (scores[idx] + backward[idx])[:, None], axis=2
            )
        log_z = np.logaddexp.reduce(forward[bounds[1:] - 1], axis=1)
        backward -= np.repeat(log_z, lengths)[:, None]
        non_initial = _non_initial_steps(bounds)
        pair_probs = np.exp(
            forward[non_initial - 1, :, None]
            + self.transitions
            + (scores + backward)[non_initial, None]
        )
        return (
            log_z.sum(),
            np.r_[
                np.exp(forward[:, 1] + backward[:, 1]) @ features,
                pair_probs.sum(axis=0).ravel(),
            ],
        )

    def refitted(
        self,
        features: np.ndarray,
        bounds: np.ndarray,
        labels: np.ndarray,
        penalty: float,
    ) -> "ChainModel":
        """Fit the maximum a posteriori model to labelled sequences, with a Gaussian prior centred on this model."""
        non_initial = _non_initial_steps(bounds)
        observed = np.r_[
            labels @ features,
            np.bincount(2 * labels[non_initial - 1] + labels[non_initial], minlength=4),
        ]
        prior = np.r_[self.weights, self.transitions.ravel()]

        def build_model(params: np.ndarray) -> ChainModel:
            return ChainModel(params[:-4], params[-4:].reshape(2, 2))

        def compute_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
            log_z, expected = build_model(params).expectations(features, bounds)
            penalty_grad = penalty * (params - prior)
            return (
                log_z - observed @ params + penalty_grad @ (params - prior) / 2,
                expected - observed + penalty_grad,
            )

        return build_model(_minimise(compute_loss, prior))


def _non_initial_steps(bounds: np.ndarray) -> np.ndarray:
    return np.setdiff1d(np.arange(bounds[-1]), bounds)


def _minimise(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex loss using BFGS with backtracking. `loss_fn` returns the loss and its gradient."""
    loss, gradient = loss_fn(params)
    inv_hessian = np.eye(len(params)) / max(np.linalg.norm(gradient), 1.0)
    while (decrease := gradient @ inv_hessian @ gradient) > 1e-8 * max(loss, 1.0):
        step = -inv_hessian @ gradient
        while (trial := loss_fn(params + step))[0] > loss - 1e-4 * decrease:
            step, decrease = step / 2, decrease / 2
        grad_delta = trial[1] - gradient
        projection = np.eye(len(params)) - np.outer(step, grad_delta) / (
            step @ grad_delta
        )
        inv_hessian = projection @ inv_hessian @ projection.T + np.outer(step, step) / (
            step @ grad_delta
        )
        params, (loss, gradient) = params + step, trial
    return params
