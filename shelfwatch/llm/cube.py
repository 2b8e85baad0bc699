"""The cube method of balanced sampling (Deville and Tillé, Biometrika 2004), for one block.

Each unit has an inclusion probability and two balancing variables, tokens and documents. The flight
phase randomly moves the probabilities towards 0 and 1, preserving both expected totals and each
probability's expected value. The landing phase rounds the few remaining fractional probabilities.
"""

import numpy as np

LANDING_UNITS = 14
# In the landing phase, an error of one in the document total costs as much as this fraction of
# the median document's tokens.
DOCUMENT_WEIGHT = 0.05
_ROUNDING_TOLERANCE = 1e-9


def run_flight_phase(
    probs: np.ndarray,
    tokens: np.ndarray,
    documents: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Move all but at most `LANDING_UNITS` probabilities to 0 or 1, preserving expected totals.

    Two constraints on three units leave one free direction, their cross product. Each vectorised
    step moves disjoint triples along their directions until one unit in each reaches 0 or 1.
    """
    probs = probs.copy()
    while len(fractional := _fractional_indices(probs)) > LANDING_UNITS:
        num_triples = min(len(fractional) // 3, len(fractional) - LANDING_UNITS)
        triples = fractional[: 3 * num_triples].reshape(num_triples, 3)
        direction = np.cross(tokens[triples], documents[triples])
        is_collinear = ~direction.any(axis=1)
        direction[is_collinear] = np.cross(
            documents[triples[is_collinear]], [0.0, 0.0, 1.0]
        )
        current = probs[triples]
        forward = _max_step_size(current, direction)
        backward = _max_step_size(current, -direction)
        step = np.where(
            rng.random(num_triples) * (forward + backward) < backward,
            forward,
            -backward,
        )
        updated = current + step[:, None] * direction
        probs[triples] = np.where(
            np.abs(updated - 0.5) > 0.5 - _ROUNDING_TOLERANCE, updated > 0.5, updated
        )
    return probs


def landing(probs: np.ndarray, tokens: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """Round the remaining probabilities by exhaustive search, minimising error in the totals."""
    probs, fractional = probs.copy(), _fractional_indices(probs)
    if len(fractional):
        roundings = (
            np.arange(1 << len(fractional))[:, None] >> np.arange(len(fractional)) & 1
        )
        deltas = roundings - probs[fractional]
        median_tokens = max(np.median(tokens[fractional] / documents[fractional]), 1)
        cost = np.abs(deltas @ tokens[fractional])
        cost += DOCUMENT_WEIGHT * median_tokens * np.abs(deltas @ documents[fractional])
        probs[fractional] = roundings[cost.round(6).argmin()]
    return probs


def _fractional_indices(probs: np.ndarray) -> np.ndarray:
    return np.flatnonzero((probs > 0) & (probs < 1))


def _max_step_size(probs: np.ndarray, direction: np.ndarray) -> np.ndarray:
    """Return the largest step along each row's direction that stays within the unit cube."""
    distance = np.where(direction > 0, 1 - probs, probs)
    max_steps = np.full_like(distance, np.inf)
    return np.divide(
        distance, np.abs(direction), out=max_steps, where=direction != 0
    ).min(axis=1)
