"""Linear-chain conditional random field (CRF) for BIO sequence tagging."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from loanloom.llm.descent import minimize_adam

OUTSIDE, BEGIN, INSIDE = range(3)
_NUM_TAGS = 3


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF parameterized by `weights[tag, feature]` and `transitions[tag, next_tag]`.

    Tokens are passed as a matrix of feature indices with one row per feature type, and `offsets`
    marks the sequence boundaries. Every sequence is implicitly padded with `OUTSIDE` at both ends.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        tags: np.ndarray,
        offsets: np.ndarray,
        num_features: int,
        l2_penalty: float = 0.5,
        num_steps: int = 60,
    ) -> Self:
        """Maximize the L2-regularized log-likelihood of `tags`. Sequences should be short."""
        active_features, feature_ids = np.unique(features, return_inverse=True)
        one_hot_tags = np.eye(_NUM_TAGS)[:, tags]
        padded_tags = np.insert(tags, np.unique(offsets), OUTSIDE)
        observed_counts = np.bincount(
            padded_tags[:-1] * _NUM_TAGS + padded_tags[1:], minlength=_NUM_TAGS**2
        )

        def build_model(weights: np.ndarray) -> Self:
            return cls(weights[:, _NUM_TAGS:], weights[:, :_NUM_TAGS])

        def compute_gradient(weights: np.ndarray) -> np.ndarray:
            model = build_model(weights)
            marginals, expected_counts = model.expectations(
                model.scores(feature_ids), offsets
            )
            feature_grad = [
                np.bincount(
                    feature_ids.ravel(),
                    np.tile(residual, len(feature_ids)),
                    len(active_features),
                )
                for residual in marginals - one_hot_tags
            ]
            transition_grad = expected_counts - observed_counts.reshape(
                _NUM_TAGS, _NUM_TAGS
            )
            return np.hstack([transition_grad, feature_grad]) + l2_penalty * weights

        fitted = build_model(
            minimize_adam(
                compute_gradient,
                np.zeros((_NUM_TAGS, _NUM_TAGS + len(active_features))),
                num_steps,
                rate=0.25,
            )
        )
        weights = np.zeros((_NUM_TAGS, num_features), np.float32)
        weights[:, active_features] = fitted.weights
        return cls(weights, fitted.transitions)

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the emission score of each tag for each token, relative to `OUTSIDE`."""
        scores = np.zeros((_NUM_TAGS, features.shape[1]))
        for tag in (BEGIN, INSIDE):
            scores[tag] = (
                (self.weights[tag] - self.weights[OUTSIDE]).take(features).sum(axis=0)
            )
        return scores

    def expectations(
        self, scores: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-token tag marginals and expected transition counts using forward-backward."""
        starts, lengths = offsets[:-1], np.diff(offsets)
        starts = starts[lengths > 0]
        lengths = lengths[lengths > 0]
        emissions = np.exp(scores - scores.max(axis=0))
        transitions = np.exp(self.transitions)
        boundary = np.eye(_NUM_TAGS)[:, [OUTSIDE]]
        forward = np.empty_like(emissions)
        backward = np.empty_like(emissions)
        forward[:, starts] = backward[:, starts + lengths - 1] = boundary
        for step in range(1, lengths.max(initial=0)):
            idx = starts[lengths > step] + step
            forward[:, idx] = _normalize(
                emissions[:, idx - 1] * (transitions.T @ forward[:, idx - 1])
            )
            idx = (starts + lengths - 1)[lengths > step] - step
            backward[:, idx] = _normalize(
                emissions[:, idx + 1] * (transitions @ backward[:, idx + 1])
            )

        outgoing = emissions * (transitions @ backward)
        incoming = transitions.T @ forward
        outgoing /= (incoming * outgoing).sum(axis=0)
        marginals = incoming * outgoing
        counts = transitions * (forward @ outgoing.T)
        counts[:, OUTSIDE] += marginals[:, starts + lengths - 1].sum(axis=1)
        return marginals, counts

    def decode(self, scores: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most likely tags for each sequence using the Viterbi algorithm.

        A token must be `OUTSIDE` on the best path if its other tags trail by more than its two
        transitions could make up. Pruning these tokens splits the sequences into short segments,
        which are decoded together in vectorized steps.
        """
        is_candidate = scores[BEGIN:].max(axis=0) - scores[OUTSIDE] >= -2 * np.ptp(
            self.transitions
        )
        tokens = np.flatnonzero(is_candidate)
        starts = np.flatnonzero(
            (np.diff(tokens, prepend=-2) > 1) | np.isin(tokens, offsets)
        )
        lengths = np.diff(starts, append=len(tokens))
        best_scores = scores[:, tokens]
        backpointers = np.zeros(best_scores.shape, np.int8)
        best_scores[:, starts] += self.transitions[OUTSIDE, :, None]
        for step in range(1, lengths.max(initial=0)):
            idx = starts[lengths > step] + step
            path_scores = best_scores[:, None, idx - 1] + self.transitions[:, :, None]
            backpointers[:, idx] = path_scores.argmax(axis=0)
            best_scores[:, idx] += path_scores.max(axis=0)

        path = np.zeros(len(tokens), np.int8)
        ends = starts + lengths - 1
        path[ends] = (best_scores[:, ends] + self.transitions[:, OUTSIDE, None]).argmax(
            axis=0
        )
        for step in reversed(range(1, lengths.max(initial=0))):
            idx = starts[lengths > step] + step
            path[idx - 1] = backpointers[path[idx], idx]
        tags = np.full(len(is_candidate), OUTSIDE, np.int8)
        tags[tokens] = path
        return tags


def _normalize(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=0)
