"""Exact binomial confidence intervals and tail probabilities, which Spark SQL lacks.

These run as Python UDFs, so apply them to pre-aggregated counts.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from playcast.shipping import distribute_package

NEGLIGIBLE_P_VALUE = 1e-12


def clopper_pearson(
    successes: Column, trials: Column, confidence: float = 0.95
) -> tuple[Column, Column]:
    """Return exact two-sided confidence bounds for a proportion, or nulls for zero trials."""
    lower_bound = _null_safe_udf(_invert_binomial_tail)
    tail = F.lit((1 - confidence) / 2)
    trials = F.nullif(trials, F.lit(0))
    return lower_bound(successes, trials, tail), 1 - lower_bound(
        trials - successes, trials, tail
    )


def binomial_p_value(successes: Column, trials: Column, rate: Column) -> Column:
    """Return ``P(X >= successes)`` for ``X ~ Binomial(trials, rate)``."""
    return _zero_if_negligible(_null_safe_udf(_binomial_tail)(successes, trials, rate))


def sign_test_p_value(wins: Column, losses: Column) -> Column:
    """Return the p-value of the exact two-sided sign test."""
    tail = _null_safe_udf(_binomial_tail)(
        F.greatest(wins, losses), wins + losses, F.lit(0.5)
    )
    return _zero_if_negligible(F.least(2 * tail, F.lit(1.0)))


def chi_square_p_value(statistic: Column, degrees_of_freedom: int) -> Column:
    """Return the upper-tail p-value of a chi-square statistic."""
    tail_udf = _null_safe_udf(_chi_square_tail)
    return _zero_if_negligible(tail_udf(statistic, F.lit(degrees_of_freedom)))


def _zero_if_negligible(p_value: Column) -> Column:
    return F.when(p_value < NEGLIGIBLE_P_VALUE, 0.0).otherwise(p_value)


def _null_safe_udf(func: Callable[..., float]) -> Callable[..., Column]:
    def evaluate(*args):
        return None if None in args else func(*args)

    distribute_package(SparkSession.active())
    return F.udf(evaluate, "double", useArrow=True)


def _invert_binomial_tail(successes: int, trials: int, tail: float) -> float:
    """Find the success rate at which ``P(X >= successes)`` equals ``tail``, using bisection."""
    low, high = 0.0, successes / trials
    while high - low > 1e-15 * high:
        midpoint = (low + high) / 2
        if _binomial_tail(successes, trials, midpoint) < tail:
            low = midpoint
        else:
            high = midpoint
    return high


def _binomial_tail(successes: int, trials: int, rate: float) -> float:
    if successes <= 0 or rate >= 1:
        return 1.0
    if rate <= 0:
        return 0.0
    a, b = successes, trials - successes + 1
    if rate < (a + 1) / (a + b + 2):
        return _incomplete_beta(rate, a, b)
    return 1 - _incomplete_beta(1 - rate, b, a)


def _incomplete_beta(x: float, a: int, b: int) -> float:
    """Evaluate the regularized incomplete beta function for ``x`` below the mean.

    Uses Lentz's method on the continued fraction in DLMF 8.17.22.
    """
    fraction, c, d = 1.0, 1.0, 0.0
    for step in count(1):
        m = step // 2
        numerator = -(a + m) * (a + b + m) if step % 2 else m * (b - m)
        term = x * numerator / ((a + step - 1) * (a + step))
        c = 1 + term / c or sys.float_info.min
        d = 1 / (1 + term * d or sys.float_info.min)
        fraction *= c * d
        if step % 2 and abs(c * d - 1) < 1e-14:
            return math.exp(_log_beta_kernel(x, a, b)) / (a * fraction)


def _log_beta_kernel(x: float, a: int, b: int) -> float:
    """Compute ``ln(x^a (1-x)^b / B(a, b))``, numerically stable for trillions of trials."""
    n = a + b
    return (
        math.log(a * b / (2 * math.pi * n)) / 2
        + _stirling_error(n)
        - _stirling_error(a)
        - _stirling_error(b)
        - _poisson_divergence(a, n * x)
        - _poisson_divergence(b, n * (1 - x))
    )


def _stirling_error(n: int) -> float:
    if n > 100:
        return 1 / (12 * n) - 1 / (360 * n**3)
    return math.lgamma(n) - (n - 0.5) * math.log(n) + n - math.log(2 * math.pi) / 2


def _poisson_divergence(observed: int, expected: float) -> float:
    ratio = expected / observed
    return observed * (ratio - 1 - math.log(ratio))


def _chi_square_tail(statistic: float, degrees_of_freedom: int) -> float:
    """Compute the survival function using the finite series for integer degrees of freedom."""
    if statistic <= 0:
        return 1.0
    x = statistic / 2
    n_terms, is_odd = divmod(degrees_of_freedom, 2)
    powers = (term + is_odd / 2 for term in range(n_terms))
    series = sum(math.exp(k * math.log(x) - x - math.lgamma(k + 1)) for k in powers)
    return series + is_odd * math.erfc(math.sqrt(x))
