"""Tail probabilities (p-values) for the test statistics in model summaries."""

from __future__ import annotations

import math

# Smaller probabilities lose precision as doubles and are reported as 0.
MIN_TAIL_PROBABILITY = 1e-300


def chi_squared_tail(statistic: float, dof: int = 1) -> float:
    """Compute the chi-squared upper tail probability using the finite series for integer degrees of freedom."""
    if statistic <= 0:
        return 1.0
    half_statistic = statistic / 2
    p_value = math.erfc(math.sqrt(half_statistic)) if dof % 2 else 0.0
    for term_dof in range(dof % 2, dof, 2):
        power = term_dof / 2
        p_value += math.exp(
            power * math.log(half_statistic) - half_statistic - math.lgamma(power + 1)
        )
    return min(p_value, 1.0) if p_value >= MIN_TAIL_PROBABILITY else 0.0


def two_sided_normal_tail(z: float) -> float:
    """Return the two-sided p-value of `z` under the standard normal distribution."""
    return chi_squared_tail(z * z)
