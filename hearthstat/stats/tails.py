"""Tail probabilities (p-values) of test statistics. An undefined (NaN) statistic yields a NaN probability."""

from __future__ import annotations

import math
from functools import cache

import numpy as np

# Smaller probabilities are reported as 0.
MIN_P_VALUE = 1e-12
# Above this many degrees of freedom, a distribution is indistinguishable from its limit in double precision.
_ASYMPTOTIC_DF = 1e8
_MAX_FRACTION_TERMS = 200_000
_MAX_RANGE_WIDTH = 16.0


def _clamp_p_value(p_value: float) -> float:
    return 0.0 if p_value < MIN_P_VALUE else min(p_value, 1.0)


def normal_two_sided(z: float) -> float:
    return _clamp_p_value(math.erfc(abs(z) / math.sqrt(2)))


def student_two_sided(t: float, dof: float) -> float:
    return f_upper_tail(t * t, 1, dof)


def f_upper_tail(f: float, dof_between: float, dof_within: float) -> float:
    if not (f >= 0 and dof_between > 0 and dof_within > 0):
        return math.nan
    dof_within = min(dof_within, _ASYMPTOTIC_DF)
    odds = dof_between * f / dof_within
    if odds in (0, math.inf):
        return float(odds == 0)
    return _clamp_p_value(
        _incomplete_beta(
            1 / (1 + odds), odds / (1 + odds), dof_within / 2, dof_between / 2
        )
    )


def _incomplete_beta(x: float, one_minus_x: float, a: float, b: float) -> float:
    """Evaluate the regularised incomplete beta function at ``x`` using its continued fraction (DLMF 8.17.22)."""
    use_symmetry = x > (a + 1) / (a + b + 2)
    if use_symmetry:
        x, one_minus_x, a, b = one_minus_x, x, b, a
    fraction, lentz_c, lentz_d = 1.0, 1.0, 0.0
    for term in range(1, _MAX_FRACTION_TERMS):
        m = term // 2
        numerator = -(a + m) * (a + b + m) if term % 2 else m * (b - m)
        coefficient = numerator * x / ((a + term - 1) * (a + term))
        lentz_d = 1 / (1 + coefficient * lentz_d or 1e-300)
        lentz_c = 1 + coefficient / lentz_c or 1e-300
        fraction *= lentz_c * lentz_d
        if term % 2 and abs(lentz_c * lentz_d - 1) < 1e-15:
            break
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    value = math.exp(a * math.log(x) + b * math.log(one_minus_x) - log_beta) / (
        a * fraction
    )
    return 1 - value if use_symmetry else value


@cache
def _tabulate_range_cdf(groups: int) -> tuple[np.ndarray, np.ndarray]:
    """Tabulate the CDF of the range of ``groups`` standard normal variables."""
    step = 0.004
    widths = np.arange(0, _MAX_RANGE_WIDTH, step)
    z = np.arange(-8, 8 + _MAX_RANGE_WIDTH + 1, step)
    normal_cdf = np.array([math.erfc(-value / math.sqrt(2)) / 2 for value in z])
    min_idx = np.flatnonzero(z <= 8)[::25]
    prob_within_width = (
        normal_cdf[min_idx + np.arange(len(widths))[:, None]] - normal_cdf[min_idx]
    ) ** (groups - 1)
    density = np.exp(-(z[min_idx] ** 2) / 2)
    return widths, groups * prob_within_width @ (density / density.sum())


def studentized_range_upper_tail(q: float, groups: int, dof: float) -> float:
    """Return the probability that the studentized range of ``groups`` means exceeds ``q``, accurate to about 1e-6."""
    if not (q >= 0 and groups > 1 and dof > 0):
        return math.nan
    dof = min(dof, _ASYMPTOTIC_DF)
    log_scale = np.linspace(
        -(20 / dof + 7 / math.sqrt(dof)), min(2.5, 7 / math.sqrt(dof)), 1_500
    )
    weights = np.exp(dof * (log_scale - np.expm1(2 * log_scale) / 2))
    range_cdf = np.interp(
        q * np.exp(log_scale), *_tabulate_range_cdf(groups), right=1.0
    )
    return _clamp_p_value(float(1 - np.average(range_cdf, weights=weights)))


def studentized_range_critical(alpha: float, groups: int, dof: float) -> float:
    """Return the critical value of the studentized range at significance level ``alpha``."""
    if not (groups > 1 and dof > 0):
        return math.nan
    low, high = 1e-3, 1e4
    while high / low > 1 + 1e-9:
        middle = math.sqrt(low * high)
        low, high = (
            (middle, high)
            if studentized_range_upper_tail(middle, groups, dof) > alpha
            else (low, middle)
        )
    return high
