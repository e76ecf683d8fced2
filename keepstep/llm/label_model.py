"""Weak supervision label model, fitted without ground truth from distinct labeler vote patterns and their counts."""

import numpy as np

AGAINST, ABSTAINS, FOR = -1, 0, 1

# Prior vote probabilities for every labeler. Rows are false and true spans; columns are AGAINST, ABSTAINS and FOR.
_PRIOR_VOTE_PROBABILITIES = np.array([[0.30, 0.67, 0.03], [0.03, 0.42, 0.55]])


def fit_reliabilities(
    votes: np.ndarray,
    groups: np.ndarray,
    counts: np.ndarray,
    known_true: np.ndarray,
    iterations: int = 50,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate labeler reliabilities by expectation-maximization (Dawid and Skene, 1979).

    `votes` has one row per pattern and one column per labeler, with NaN where a labeler does not apply.
    Each group of patterns has its own class prior. Returns the posterior probability that each pattern is
    true, and each labeler's confusion matrix: its three vote probabilities on false and on true spans.
    Estimates are shrunk slightly towards the prior to prevent label switching and stabilize rare votes.
    """
    one_hot_votes = (votes[:, :, None] == np.array([AGAINST, ABSTAINS, FOR])).astype(
        float
    )
    reliabilities = np.broadcast_to(_PRIOR_VOTE_PROBABILITIES, (votes.shape[1], 2, 3))
    class_prior = np.full(len(votes), 0.5)
    for _ in range(iterations):
        log_likelihood_ratio = np.einsum(
            "plv,lv->p",
            one_hot_votes,
            np.log(reliabilities[:, 1] / reliabilities[:, 0]),
        )
        posteriors = np.where(
            known_true,
            1.0,
            _sigmoid(log_likelihood_ratio + np.log(class_prior / (1 - class_prior))),
        )
        expected_counts = (
            np.stack([1 - posteriors, posteriors], axis=1) * counts[:, None]
        )
        reliabilities = _shrink_to_prior(
            np.einsum("pc,plv->lcv", expected_counts, one_hot_votes),
            _PRIOR_VOTE_PROBABILITIES,
        )
        group_counts = np.stack(
            [np.bincount(groups, column) for column in expected_counts.T], axis=1
        )
        class_prior = _shrink_to_prior(group_counts, np.array([0.5, 0.5]))[groups, 1]
    return posteriors, reliabilities


def fit_logistic(
    features: np.ndarray,
    soft_labels: np.ndarray,
    weights: np.ndarray,
    ridge: float = 0.01,
) -> np.ndarray:
    """Fit logistic regression coefficients to soft labels using a damped Newton's method (step size 0.5)."""
    coefficients = np.zeros(features.shape[1])
    for _ in range(60):
        predicted = _sigmoid(features @ coefficients)
        gradient = (
            features.T @ (weights * (predicted - soft_labels)) + ridge * coefficients
        )
        hessian = (features.T * (weights * predicted * (1 - predicted))) @ features
        coefficients -= 0.5 * np.linalg.solve(
            hessian + ridge * np.eye(len(coefficients)), gradient
        )
    return coefficients


def _shrink_to_prior(counts: np.ndarray, prior: np.ndarray) -> np.ndarray:
    total = counts.sum(axis=-1, keepdims=True)
    prior_strength = 10 + 0.1 * total
    return (counts + prior_strength * prior) / (total + prior_strength)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
