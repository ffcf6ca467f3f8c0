"""Estimate the accuracy of labelling functions without ground-truth labels.

Each labelling function either votes for its fixed label or abstains. The functions are assumed to
be conditionally independent given the document's class (good or bad), each with its own vote rates.
Expectation-maximisation estimates those rates from how the votes overlap (Dawid and Skene, 1979).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from chainring.llm.learning import sigmoid

# Priors, as (bad, good) pairs: the vote rates of negative labelling functions, the vote rates of
# positive labelling functions, and the class balance.
_FAULT_RATES = (0.4, 0.002)
_MERIT_RATES = (0.3, 0.8)
_CLASS_SHARES = (0.2, 0.8)
# Prior strength as a fraction of the corpus size. The priors determine which class is the good one
# and prevent a corpus with no bad documents from being forced into two classes.
_PRIOR_WEIGHT = 0.02


@dataclass(frozen=True)
class LabelModel:
    """A generative model of labelling function votes and document classes.

    Attributes:
        says_good: Whether each labelling function votes for the good class.
        rates: Each function's vote rate on bad documents (row 0) and good documents (row 1).
        class_shares: The proportions of bad and good documents.
    """

    says_good: np.ndarray
    rates: np.ndarray
    class_shares: np.ndarray

    @classmethod
    def fit(
        cls,
        is_positive: np.ndarray,
        patterns: np.ndarray,
        counts: np.ndarray,
        n_iter: int = 200,
    ) -> LabelModel:
        """Fit the model to document counts per vote pattern (1 = voted, 0 = abstained)."""
        prior_rates = np.where(is_positive[:, None], _MERIT_RATES, _FAULT_RATES).T
        prior_balance = np.array(_CLASS_SHARES)
        pseudocount = _PRIOR_WEIGHT * counts.sum() + 2
        model = cls(is_positive, prior_rates, prior_balance)
        for _ in range(n_iter):
            p_good = model.posterior(patterns)
            soft_counts = np.stack([1 - p_good, p_good]) * counts
            class_counts = soft_counts.sum(axis=1)
            rates = (soft_counts @ patterns + pseudocount * prior_rates) / (
                class_counts[:, None] + pseudocount
            )
            class_balance = (class_counts + pseudocount * prior_balance) / (
                class_counts.sum() + pseudocount
            )
            model = cls(is_positive, rates, class_balance)
        return model

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each vote pattern."""
        log_likelihood = (
            patterns @ np.log(self.rates).T + (1 - patterns) @ np.log1p(-self.rates).T
        )
        log_joint_bad, log_joint_good = (log_likelihood + np.log(self.class_shares)).T
        return sigmoid(log_joint_good - log_joint_bad)

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each labelling function when it does not abstain."""
        joint_bad, joint_good = self.rates * self.class_shares[:, None]
        return np.where(self.says_good, joint_good, joint_bad) / (
            joint_bad + joint_good
        )
