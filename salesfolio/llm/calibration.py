"""Collision count thresholds that true pairs reach with high probability."""

from math import comb


def binomial_lower_bound(trials: int, success_prob: float, max_miss_prob: float) -> int:
    """Return the largest k with P(X < k) <= ``max_miss_prob`` for a binomial X. The result is at least 1."""
    cdf = 0.0
    for k in range(trials):
        cdf += comb(trials, k) * success_prob**k * (1 - success_prob) ** (trials - k)
        if cdf > max_miss_prob:
            return max(k, 1)
    return trials
