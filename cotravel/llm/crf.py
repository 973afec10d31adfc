"""A linear-chain conditional random field with binary tags.

A tag sequence's score is the sum of the scores of tokens tagged 1, plus the transition weight
``bond`` for each 1-to-1 transition. With two tags, a full transition matrix is no more expressive
in the interior of a sequence. Sequences are concatenated into one array, and ``is_start`` marks the
first token of each.
"""

from typing import NamedTuple

import numpy as np

from cotravel.llm.optimize import minimize

_MAX_SCORE = 30.0
_TOLERANCE = 1e-9


class CrfModel(NamedTuple):
    """CRF parameters. A token's score is ``bias`` plus the ``weights`` of its features."""

    weights: np.ndarray
    bias: float
    bond: float


class Posterior(NamedTuple):
    """Per-token probability of tag 1, expected 1-to-1 transitions, and the log partition function."""

    marginals: np.ndarray
    n_bonds: float
    log_partition: float


def forward_backward(
    scores: np.ndarray, is_start: np.ndarray, transition_weight: float
) -> Posterior:
    """Compute the posterior by marginalizing over all tag assignments of every sequence."""
    odds = np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE))
    transition_factor = np.exp(np.clip(transition_weight, -_MAX_SCORE, _MAX_SCORE))
    is_end = np.roll(is_start, -1)
    forward = odds * _propagate_messages(odds, is_end, transition_factor)
    posterior_odds = (
        forward
        * _propagate_messages(odds[::-1], is_start[::-1], transition_factor)[::-1]
    )
    marginals = posterior_odds / (1 + posterior_odds)
    prob_given_next = forward * transition_factor / (1 + forward * transition_factor)
    n_transitions = (prob_given_next * np.roll(marginals, -1)).sum(where=~is_end)
    return Posterior(marginals, n_transitions, np.log1p(forward).sum())


def fit(
    features: np.ndarray,
    slots: np.ndarray,
    is_start: np.ndarray,
    tags: np.ndarray,
    l2_penalty: float = 0.1,
    max_passes: int = 50,
) -> CrfModel:
    """Maximize the likelihood of ``tags`` under a Gaussian prior (L2 regularization).

    Row ``slots[i]`` of ``features`` holds the zero-based feature ids of token ``i``.
    """
    n_features = features.max(initial=-1) + 1
    n_transitions = np.sum(tags[1:] & tags[:-1] & ~is_start[1:])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias, transition_weight = params[:-2], *params[-2:]
        scores = (weights[features].sum(axis=1) + bias)[slots]
        posterior = forward_backward(scores, is_start, transition_weight)
        loss = (
            posterior.log_partition
            - scores[tags].clip(max=_MAX_SCORE).sum()
            - transition_weight * n_transitions
        )
        residuals = np.bincount(slots, posterior.marginals - tags, len(features))
        weight_grad = np.bincount(
            features.ravel(), np.repeat(residuals, features.shape[1]), n_features
        )
        gradient = np.append(
            weight_grad, [residuals.sum(), posterior.n_bonds - n_transitions]
        )
        return loss + l2_penalty * params @ params / 2, gradient + l2_penalty * params

    best_params = minimize(objective, n_features + 2, max_passes)
    return CrfModel(best_params[:-2], *best_params[-2:])


def _propagate_messages(
    odds: np.ndarray, is_end: np.ndarray, transition_factor: float
) -> np.ndarray:
    """Return the factor by which the earlier tokens in its sequence scale each token's odds.

    All tokens send messages in parallel, and resend while their incoming message still changes.
    Influence decays along a sequence, so this converges to the sequential result in a few iterations.
    """
    messages = np.ones(len(odds))
    senders = np.flatnonzero(~is_end)
    while len(senders):
        forward = odds[senders] * messages[senders]
        receivers = senders + 1
        new_messages = (1 + forward * transition_factor) / (1 + forward)
        changed = np.abs(new_messages - messages[receivers]) > _TOLERANCE * new_messages
        messages[receivers] = new_messages
        senders = receivers[changed & ~is_end[receivers]]
    return messages
