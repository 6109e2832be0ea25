"""Estimate the accuracy of heuristic labellers from their agreement (Dawid and Skene, 1979)."""

from dataclasses import dataclass

import numpy as np

from starmart.llm.arrays import sigmoid

BAD, ABSTAIN, GOOD = -1, 0, 1

# Pseudocounts that keep estimates away from 0 and 1 and prevent label switching.
# Rows are the true classes (bad, good); columns are the votes BAD, ABSTAIN and GOOD.
_PRIOR_COUNTS = np.array([[0.5, 1.0, 0.05], [0.05, 1.0, 0.5]])


@dataclass(frozen=True)
class LabelModel:
    """Class priors and per-labeller confusion matrices.

    ``shares`` holds the proportions of bad and good documents. ``chances`` holds
    P(vote | true class), indexed as ``[labeller, true_class, vote + 1]``.
    """

    shares: np.ndarray
    chances: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a document is good, for each row of votes."""
        weights = np.log(self.chances[:, 1] / self.chances[:, 0])
        log_likelihood_ratio = weights[np.arange(len(weights)), votes + 1].sum(axis=1)
        return sigmoid(np.log(self.shares[1] / self.shares[0]) + log_likelihood_ratio)

    def accuracies(self) -> np.ndarray:
        """Return each labeller's estimated accuracy, excluding abstentions."""
        joint = self.chances * self.shares[:, None]
        p_correct = joint[:, 0, BAD + 1] + joint[:, 1, GOOD + 1]
        return p_correct / (1 - joint[:, :, ABSTAIN + 1].sum(axis=1))


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, tolerance: float = 1e-9
) -> LabelModel:
    """Fit the model by expectation-maximisation on distinct vote rows and their document counts.

    Starts from a soft majority vote and stops when the mean absolute change in the documents'
    posteriors is at most ``tolerance``.
    """
    one_hot_votes = votes[:, :, None] == np.array([BAD, ABSTAIN, GOOD])
    p_good = sigmoid(2.0 * votes.sum(axis=1))
    while True:
        expected_counts = np.stack([1 - p_good, p_good]) * counts
        vote_counts = (
            np.einsum("tr,rlv->ltv", expected_counts, one_hot_votes) + _PRIOR_COUNTS
        )
        class_totals = expected_counts.sum(axis=1) + 1
        model = LabelModel(
            class_totals / class_totals.sum(),
            vote_counts / vote_counts.sum(axis=2, keepdims=True),
        )
        p_good, prev_p_good = model.posterior(votes), p_good
        if counts @ np.abs(p_good - prev_p_good) <= tolerance * counts.sum():
            return model
