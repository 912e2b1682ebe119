"""Multiple-instance logistic regression: a bag is positive if any of its instances is."""

from dataclasses import dataclass

import numpy as np

INITIAL_BIAS = -8.0
MIN_BIAS = -16.0
# A small penalty pushes the bias down, so instances default to negative without evidence.
BIAS_PENALTY = 0.1
STEPS = 400
LEARNING_RATE = 0.2


@dataclass(frozen=True)
class Bags:
    """Labelled bags. Instances with no features are stored only as counts, in ``n_plain``.

    Features use sparse coordinate format: instance ``instances[i]`` has feature ``features[i]``.
    ``bag_of`` maps each of those instances to its bag.
    """

    labels: np.ndarray
    n_plain: np.ndarray
    bag_of: np.ndarray
    instances: np.ndarray
    features: np.ndarray


def hazard(logits: np.ndarray) -> np.ndarray:
    """Return ``-log(1 - p)`` for each instance. Noisy-OR sums these values over a bag."""
    return np.logaddexp(0, logits)


def probability(hazards: np.ndarray) -> np.ndarray:
    """Convert instance or bag hazards to positive-class probabilities."""
    return -np.expm1(-np.asarray(hazards, np.float64))


def fit(bags: Bags, penalties: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias by maximum likelihood, with a per-feature L2 penalty.

    Uses full-batch Adam, projecting the parameters onto their lower bounds after each step.
    """
    parameters = np.append(np.zeros(len(penalties)), INITIAL_BIAS)
    lower_bounds = np.append(np.zeros(len(penalties)), MIN_BIAS)
    mean = np.zeros_like(parameters)
    variance = np.zeros_like(parameters)
    for step in range(1, STEPS + 1):
        weights, bias = parameters[:-1], parameters[-1]
        gradient = _gradient(bags, weights, bias) + np.append(
            penalties * weights, BIAS_PENALTY
        )
        mean += 0.1 * (gradient - mean)
        variance += 0.05 * (gradient**2 - variance)
        scale = np.sqrt(variance / (1 - 0.95**step)) + 1e-8
        lr = LEARNING_RATE * min(1, 4 * (1 - step / STEPS))
        parameters = np.maximum(
            parameters - lr * mean / (1 - 0.9**step) / scale, lower_bounds
        )
    return parameters[:-1], float(parameters[-1])


def _gradient(bags: Bags, weights: np.ndarray, bias: float) -> np.ndarray:
    logits = bias + np.bincount(
        bags.instances, weights[bags.features], len(bags.bag_of)
    )
    hazards = hazard(logits)
    baseline_hazard = hazard(bias)
    bag_hazards = (
        np.bincount(bags.bag_of, hazards, len(bags.labels))
        + bags.n_plain * baseline_hazard
    )
    grad_bag_hazards = 1 - bags.labels / np.maximum(probability(bag_hazards), 1e-12)
    grad_logits = grad_bag_hazards[bags.bag_of] * probability(hazards)
    grad_weights = np.bincount(bags.features, grad_logits[bags.instances], len(weights))
    grad_bias = grad_logits.sum() + grad_bag_hazards @ bags.n_plain * probability(
        baseline_hazard
    )
    return np.append(grad_weights, grad_bias)
