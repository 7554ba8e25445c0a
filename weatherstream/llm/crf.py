"""A linear-chain conditional random field with two tags (Lafferty, McCallum and Pereira, 2001).

Sequences are concatenated into a batch, and forward-backward runs as a parallel prefix scan over
it. This takes a logarithmic number of array operations, even if a single sequence is very long.
"""

from dataclasses import dataclass

import numpy as np

FEATURE_SLOTS = 2**20

_START = 2
_LEARNING_RATE = 1.0
# Damps AdaGrad updates so that rare features don't take steps as large as frequent ones.
_STEP_DAMPING = 2.0


@dataclass(frozen=True)
class SequenceBatch:
    """A batch of concatenated token sequences.

    `features` has one row of feature indices per distinct token, `tokens` maps each position to
    its row in `features`, and `lengths` holds the length of each sequence.
    """

    features: np.ndarray
    tokens: np.ndarray
    lengths: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each non-empty sequence."""
        return (np.cumsum(self.lengths) - self.lengths)[self.lengths > 0]


@dataclass(frozen=True)
class Crf:
    """A binary linear-chain CRF.

    `weights` holds each feature's emission score for tag 1. `transitions` scores each tag given
    the previous state: tag 0, tag 1 or the start of the sequence.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, batch: SequenceBatch, tags: np.ndarray, steps: int = 30, l2: float = 0.1
    ) -> "Crf":
        """Maximise the L2-regularised log-likelihood of `tags` with full-batch AdaGrad."""
        prev_tags = np.roll(tags, 1)
        prev_tags[batch.starts] = _START
        observed = np.bincount(2 * prev_tags + tags, minlength=6).reshape(3, 2)
        log_prior = np.log(
            (np.bincount(tags, minlength=2) + [1, 1e-9]) / (len(tags) + 1)
        )
        model = cls(np.zeros(FEATURE_SLOTS, np.float32), np.tile(log_prior, (3, 1)))
        parameters = model.weights, model.transitions
        sq_grad_sums = [np.zeros(parameter.shape) for parameter in parameters]
        for _ in range(steps if tags.any() else 0):
            edges = model._edge_marginals(batch)
            errors = np.bincount(
                batch.tokens, tags - edges[:, 1].sum(axis=0), len(batch.features)
            )
            feature_errors = np.repeat(errors, batch.features.shape[1])
            weight_gradient = np.bincount(
                batch.features.ravel(), feature_errors, FEATURE_SLOTS
            )
            start_counts = edges[:, :, batch.starts].sum(axis=2)
            expected = np.vstack(
                [edges.sum(axis=2) - start_counts, start_counts.sum(axis=0)]
            )
            gradients = weight_gradient - l2 * model.weights, observed - expected
            for parameter, sq_grad_sum, gradient in zip(
                parameters, sq_grad_sums, gradients
            ):
                sq_grad_sum += gradient**2
                parameter += (
                    _LEARNING_RATE * gradient / (np.sqrt(sq_grad_sum) + _STEP_DAMPING)
                )
        return model

    def marginals(self, batch: SequenceBatch) -> np.ndarray:
        """Return the marginal probability of tag 1 at each position, given its full sequence."""
        return self._edge_marginals(batch)[:, 1].sum(axis=0)

    def _edge_marginals(self, batch: SequenceBatch) -> np.ndarray:
        """Return pairwise marginals indexed by (previous tag, tag, position)."""
        factors = np.empty((2, 2, len(batch.tokens)))
        factors[:] = np.exp(self.transitions[:_START, :, None])
        # Start factors ignore the previous tag, which keeps the sequences independent.
        factors[:, :, batch.starts] = np.exp(self.transitions[_START, :, None])
        emission_scores = self.weights[batch.features].sum(axis=1, dtype=np.float64)
        factors[:, 1] *= np.exp(emission_scores)[batch.tokens]
        forward, backward = _forward_backward(factors)
        factors *= forward[:, None]
        factors *= backward
        return _normalise(factors)


def _forward_backward(factors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute the forward message before each factor and the backward message after it.

    Multiplies adjacent factors in pairs, recurses on the resulting half-length chain, then
    propagates its messages one step into each pair.
    """
    n_factors = factors.shape[2]
    forward, backward = np.ones((2, 2, n_factors))
    if n_factors <= 1:
        return forward, backward
    n_paired = n_factors - n_factors % 2
    left = factors[:, :, 0:n_paired:2]
    right = factors[:, :, 1::2]
    products = _normalise(left[:, :1] * right[0] + left[:, 1:] * right[1])
    alpha, beta = _forward_backward(
        np.concatenate([products, factors[:, :, n_paired:]], axis=2)
    )
    forward[:, 0::2] = alpha
    alpha = alpha[:, : n_paired // 2]
    beta = beta[:, : n_paired // 2]
    forward[:, 1::2] = _normalise(alpha[0] * left[0] + alpha[1] * left[1])
    backward[:, 1::2] = beta
    backward[:, 0:n_paired:2] = _normalise(
        right[:, 0] * beta[0] + right[:, 1] * beta[1]
    )
    return forward, backward


def _normalise(values: np.ndarray) -> np.ndarray:
    values /= values.sum(axis=tuple(range(values.ndim - 1)))
    return values
