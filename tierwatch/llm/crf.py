"""A linear-chain conditional random field (CRF) with two tags: outside and inside a span.

A tag sequence's score is the sum of the emission scores of its inside words, plus a coupling weight
for each adjacent pair of them (Lafferty, McCallum and Pereira, "Conditional random fields", 2001).
With two tags, any transition matrix reduces to this form.
"""

from dataclasses import dataclass

import numpy as np

_MAX_EMISSION = 30.0


@dataclass(frozen=True)
class Marginals:
    """Per-word marginals: P(word is inside) and P(word and previous word are both inside)."""

    inside: np.ndarray
    continues: np.ndarray


def forward_backward(
    emissions: np.ndarray, coupling: float, is_first: np.ndarray
) -> Marginals:
    """Compute exact marginals for concatenated sequences. `is_first` marks the start of each."""
    if not len(emissions):
        return Marginals(emissions, emissions)
    emission_odds = np.exp(np.clip(emissions, -_MAX_EMISSION, _MAX_EMISSION))
    prev_transition = np.where(is_first, 1.0, np.exp(coupling))
    next_transition = np.append(prev_transition[1:], 1.0)
    ones = np.ones(len(emission_odds))
    forward = _scan_odds(emission_odds * prev_transition, emission_odds, ones)
    backward = _scan_odds(
        (emission_odds * next_transition)[::-1], emission_odds[::-1], ones
    )[::-1]
    odds = forward * backward / emission_odds
    prev_forward = np.roll(forward, 1)
    pair_weight = np.where(is_first, 0.0, prev_transition * prev_forward * backward)
    return Marginals(
        odds / (1 + odds), pair_weight / (1 + prev_forward + backward + pair_weight)
    )


def _scan_odds(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve `r[t] = (a[t] r[t-1] + b[t]) / (c[t] r[t-1] + 1)` for all `t`, with initial state 0.

    This is the forward recursion on the odds of the two tags. Two steps compose into one of the
    same form, so a prefix scan can solve it by recursive halving with vectorised operations.
    """
    odds = np.empty(len(a))
    odds[0] = b[0]
    if len(a) > 1:
        even = slice(0, len(a) - 1, 2)
        odd = slice(1, None, 2)
        scale = 1 / (c[odd] * b[even] + 1)
        odds[odd] = _scan_odds(
            (a[odd] * a[even] + b[odd] * c[even]) * scale,
            (a[odd] * b[even] + b[odd]) * scale,
            (c[odd] * a[even] + c[even]) * scale,
        )
        prev_odds = odds[1:-1:2]
        odds[2::2] = (a[2::2] * prev_odds + b[2::2]) / (c[2::2] * prev_odds + 1)
    return odds
