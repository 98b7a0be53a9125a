"""Generative label model that estimates the probability of a latent binary label from noisy labelling functions.

Each labelling function (LF) fires or abstains. Given the label, it may depend on one other LF. These dependencies form
the tree that explains most of their correlation (Chow and Liu, 1968), so redundant LFs are not double-counted.
Firing rates and the tree are fitted by expectation maximisation on the counts of each vote pattern.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

ITERATIONS = 30

# Prior firing rates of an LF on its target label and on the opposite label.
PRIOR_RATES = (0.3, 0.01)

# Cap the total weight of unlabelled rows at the larger of this and the labelled row count, so they don't dominate.
UNLABELLED_WEIGHT = 10_000


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


@dataclass(frozen=True)
class LabelModel:
    # Fraction of rows with label 1.
    prior: float
    # Parent of each LF in the dependency tree, or -1 for the root.
    parents: np.ndarray
    # Firing rates, indexed by [label, parent fired, LF].
    rates: np.ndarray
    # Accuracy of each LF when it fires.
    accuracies: np.ndarray
    # Pairwise LF correlations, conditional on the label.
    correlations: np.ndarray

    def posterior(self, fired: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of a boolean matrix with one column per LF."""
        parent_fired = fired[:, self.parents] & (self.parents >= 0)
        rates = self.rates[:, parent_fired.astype(int), np.arange(fired.shape[1])]
        log_likelihood_0, log_likelihood_1 = np.log(
            np.where(fired, rates, 1 - rates)
        ).sum(axis=2)
        return sigmoid(
            np.log(self.prior / (1 - self.prior)) + log_likelihood_1 - log_likelihood_0
        )


def fit_label_model(
    fired: np.ndarray, counts: np.ndarray, labels: np.ndarray, lf_labels: np.ndarray
) -> LabelModel:
    """Fit the model to vote patterns that occur `counts` times. `labels` are 0, 1 or NaN (unknown); all may be NaN.

    `lf_labels` holds the label that each LF votes for when it fires.
    """
    is_labelled = ~np.isnan(labels)
    unlabelled_scale = min(
        1,
        max(counts[is_labelled].sum(), UNLABELLED_WEIGHT)
        / max(counts[~is_labelled].sum(), 1),
    )
    weights = np.where(is_labelled, counts, counts * unlabelled_scale)
    posteriors = sigmoid(fired @ np.where(lf_labels == 1, 2.0, -4.0) - 2)
    for _ in range(ITERATIONS):
        posteriors = np.where(is_labelled, labels, posteriors)
        model = _maximization_step(
            fired, np.stack([1 - posteriors, posteriors]) * weights, lf_labels
        )
        posteriors = model.posterior(fired)
    return model


def _maximization_step(
    fired: np.ndarray, weights: np.ndarray, lf_labels: np.ndarray
) -> LabelModel:
    """Estimate the model parameters, where `weights[label]` holds each vote pattern's weight under that label."""
    lf_indices = np.arange(len(lf_labels))
    states = np.stack([~fired, fired]).astype(float)
    # Joint weights, indexed by [label, state of LF i, state of LF j, i, j].
    joint = np.einsum("lp,api,bpj->labij", weights, states, states, optimize=True)
    marginals = joint.sum(axis=2)[:, :, :, 0]
    totals = weights.sum(axis=1)
    independent_joint = np.einsum(
        "lai,lbj,l->labij", marginals, marginals, 1 / np.maximum(totals, 1e-12)
    )
    parents = _maximum_spanning_tree(
        (joint * np.log((joint + 1e-12) / (independent_joint + 1e-12))).sum(
            axis=(0, 1, 2)
        )
    )

    parent_joint = joint[:, :, :, parents, lf_indices]
    parent_joint[:, :, :, 0] = marginals[:, None, :, 0]
    prior_rates = np.where(np.arange(2)[:, None] == lf_labels, *PRIOR_RATES)
    covariances = (joint - independent_joint)[:, 1, 1].sum(axis=0)
    std_devs = np.sqrt(np.maximum(covariances.diagonal(), 1e-6))
    return LabelModel(
        prior=(totals[1] + 0.5) / (totals.sum() + 2),
        parents=parents,
        rates=(parent_joint[:, :, 1] + prior_rates[:, None])
        / (parent_joint.sum(axis=2) + 1),
        accuracies=(marginals[lf_labels, 1, lf_indices] + PRIOR_RATES[0])
        / (marginals[:, 1].sum(axis=0) + sum(PRIOR_RATES)),
        correlations=covariances / np.outer(std_devs, std_devs),
    )


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree rooted at node 0, using Prim's algorithm."""
    parents = np.full(len(weights), -1)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(np.outer(in_tree, ~in_tree), weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
