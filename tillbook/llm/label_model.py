"""A generative label model that combines noisy, correlated labeling functions into soft labels.

The true class is latent. Given the class, each labeling function (LF) fires with its own
probability, which may also depend on one other LF. These dependencies form the maximum spanning
forest over conditional mutual information (Friedman et al., "Bayesian Network Classifiers", 1997),
so correlated LFs are not double-counted. Expectation-maximization (EM) fits the probabilities and
the forest jointly. See also Ratner et al., "Data Programming" (2016).

Fitting needs only a count per vote pattern, so its input does not grow with the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_NO_PARENT = -1


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model.

    Attributes:
        prior: The prior probability of the positive class.
        parents: The index of the LF that each LF depends on, or -1 if there is none.
        chances: The probability that an LF fires, indexed by class, LF and parent vote.
        precisions: The estimated precision of each LF.
        recalls: The estimated recall of each LF.
        dependence: The mutual information of each pair of LFs given the class, in nats.
    """

    prior: float
    parents: np.ndarray
    chances: np.ndarray
    precisions: np.ndarray
    recalls: np.ndarray
    dependence: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        initial_probs: np.ndarray,
        labels: np.ndarray,
        max_iter: int = 500,
    ) -> LabelModel:
        """Fit the model to `votes` (one binary row per pattern) with frequencies `counts`.

        Args:
            initial_probs: The initial positive-class probability of each pattern. Determines
                which of the two latent classes is treated as positive.
            labels: The known class of each pattern, or NaN if it is unlabeled.
            max_iter: The maximum iterations per EM run. A run stops early once the soft labels
                converge.
        """
        unlabeled = np.isnan(labels)
        penalty = _bic_penalty(counts.sum())

        def run_em(
            probs: np.ndarray, edge_mask: np.ndarray
        ) -> tuple[float, LabelModel]:
            for _ in range(max_iter):
                probs = np.where(unlabeled, probs, labels)
                model = cls._most_likely(
                    votes, np.stack([1 - probs, probs]) * counts, edge_mask
                )
                prev_probs, probs = probs, model.posterior(votes)
                if np.abs(probs - prev_probs)[unlabeled].max(initial=0) < 1e-5:
                    break
            log_neg, log_pos = model._log_chances(votes)
            log_labeled = np.where(labels == 1, log_pos, log_neg)
            log_lik = counts @ np.where(
                unlabeled, np.logaddexp(log_neg, log_pos), log_labeled
            )
            return log_lik - penalty * (model.parents != _NO_PARENT).sum(), model

        edge_mask = np.ones((votes.shape[1],) * 2, bool)
        best_score, model = run_em(initial_probs, edge_mask)
        # An edge learned while the soft labels are still poor can become a lasting proxy for the
        # latent class. Refit without each edge once, and drop it unless the score clearly falls.
        # An edge that overrides both of its LFs is dropped regardless of the score.
        tested_edges = set()
        while pending_edges := sorted(
            (model._dependencies() - tested_edges) | model._overruling()
        ):
            i, j = pending_edges[0]
            tested_edges.add((i, j))
            pruned_mask = edge_mask.copy()
            pruned_mask[i, j] = pruned_mask[j, i] = False
            score, pruned_model = run_em(model.posterior(votes), pruned_mask)
            if score > best_score - penalty / 2 or (i, j) in model._overruling():
                best_score, model, edge_mask = score, pruned_model, pruned_mask
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the positive class for each vote pattern."""
        log_neg, log_pos = self._log_chances(votes)
        return sigmoid(log_pos - log_neg)

    def _log_chances(self, votes: np.ndarray) -> np.ndarray:
        p_fire = self.chances[
            :, np.arange(len(self.parents)), _parent_votes(votes, self.parents)
        ]
        log_lik = np.log(np.where(votes, p_fire, 1 - p_fire)).sum(axis=2)
        return log_lik + np.log([[1 - self.prior], [self.prior]])

    def _dependencies(self) -> set[tuple[int, int]]:
        edges = enumerate(self.parents.tolist())
        return {tuple(sorted(edge)) for edge in edges if edge[1] != _NO_PARENT}

    def _overruling(self) -> set[tuple[int, int]]:
        """Return the dependent LF pairs that predict positive individually but not together."""

        def flips_prediction(edge: tuple[int, int]) -> bool:
            votes = np.zeros((3, len(self.parents)), np.int64)
            votes[:, edge] = [[1, 0], [0, 1], [1, 1]]
            p_first, p_second, p_both = self.posterior(votes)
            return p_both < 0.5 <= min(p_first, p_second)

        return set(filter(flips_prediction, self._dependencies()))

    @classmethod
    def _most_likely(
        cls, votes: np.ndarray, weights: np.ndarray, edge_mask: np.ndarray
    ) -> LabelModel:
        """Run the M-step, given the expected pattern counts `weights[c]` for each class c."""
        states = np.stack([1 - votes, votes]).astype(float)
        # Axes: class, vote of LF i, vote of LF j, i, j.
        joint = (
            np.einsum("cp,api,bpj->cabij", weights, states, states, optimize=True)
            + 1e-12
        )
        independent = joint.sum(1, keepdims=True) * joint.sum(2, keepdims=True)
        independent /= joint.sum((1, 2), keepdims=True)
        gains = (joint * np.log(joint / independent)).sum((0, 1, 2))
        total = weights.sum()
        parents = _maximum_spanning_forest(gains * edge_mask - _bic_penalty(total))

        parent_votes = _parent_votes(votes, parents)
        parent_states = np.stack([1 - parent_votes, parent_votes], axis=2)
        state_counts = np.einsum("cp,pia->cia", weights, parent_states)
        fire_counts = np.einsum(
            "cp,pia->cia", weights, parent_states * votes[:, :, None]
        )
        # Shrink toward the rate pooled over both classes, so an LF with no evidence stays neutral.
        pooled_rates = (fire_counts.sum(0) + 0.5) / (state_counts.sum(0) + 1)
        hits = fire_counts.sum(2)
        return cls(
            prior=(weights[1].sum() + 0.5) / (total + 2),
            parents=parents,
            chances=(fire_counts + pooled_rates) / (state_counts + 1),
            precisions=hits[1] / np.maximum(hits.sum(0), 1e-9),
            recalls=hits[1] / max(weights[1].sum(), 1e-9),
            dependence=gains / max(total, 1),
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def _bic_penalty(n_samples: float) -> float:
    """Return the BIC log-likelihood penalty for two additional parameters."""
    return np.log(n_samples + 2)


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return np.where(parents == _NO_PARENT, 0, votes[:, parents])


def _maximum_spanning_forest(gains: np.ndarray) -> np.ndarray:
    """Run Prim's algorithm on the edges with positive gain and return each node's parent."""
    parents = np.full(len(gains), _NO_PARENT)
    best_gains = np.zeros(len(gains))
    unvisited = np.ones(len(gains), bool)
    while unvisited.any():
        node = np.where(unvisited, best_gains, -1).argmax()
        unvisited[node] = False
        improved = unvisited & (gains[node] > best_gains)
        parents[improved], best_gains[improved] = node, gains[node, improved]
    return parents
