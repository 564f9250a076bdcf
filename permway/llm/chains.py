"""Forward-backward messages of two-label chains, many chains at once.

With two labels a message is one number: the odds of the second label. Chains
lie one after the other in flat arrays; those with a next place take a step
together.
"""

from __future__ import annotations

import numpy as np


def messages(evidence: np.ndarray, stay: np.ndarray, firsts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Odds of the second label at each place from the places up to it, and from those after it.

    ``evidence`` is the logarithm of the odds that a place itself gives, and
    ``stay[a, b]`` the factor for label ``b`` after label ``a``. Chain ``k`` has
    ``counts[k]`` places, from ``firsts[k]`` on.
    """
    e, order = np.exp(evidence), np.argsort(-counts, kind="stable")
    firsts, counts = firsts[order], counts[order]
    longer = np.searchsorted(-counts, -np.arange(counts.max(initial=0)), "left")  # chains with more than k places
    ahead, behind = e.copy(), np.ones_like(e)
    for k in range(1, len(longer)):
        at = firsts[: longer[k]] + k
        r = ahead[at - 1]
        ahead[at] = e[at] * (stay[1, 1] * r + stay[0, 1]) / (stay[1, 0] * r + stay[0, 0])
    for k in range(len(longer) - 1, 0, -1):
        at = firsts[: longer[k]] + k
        r = behind[at] * e[at]
        behind[at - 1] = (stay[1, 1] * r + stay[1, 0]) / (stay[0, 1] * r + stay[0, 0])
    return ahead, behind


def expected_moves(
    evidence: np.ndarray, stay: np.ndarray, ahead: np.ndarray, behind: np.ndarray, second: np.ndarray, weight: np.ndarray | float = 1.0
) -> np.ndarray:
    """How often each label follows each other one, summed over the places ``second`` that have one before them."""
    r, s = ahead[second - 1], behind[second] * np.exp(evidence[second])
    joint = np.stack([np.ones_like(r), s, r, r * s]) * stay.reshape(4, 1)
    return (joint * (weight / joint.sum(0))).sum(1).reshape(2, 2)
