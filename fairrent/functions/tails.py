"""Upper tails of the distributions behind the drift tests, as built-in expressions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_P_VALUE = 1e-9


def _steps(first: int, last: int) -> Column:
    return F.expr(f"sequence({first}, {last})")


def _erfc(x: Column) -> Column:
    """The complementary error function for x >= 0: a series below 2, a continued fraction above."""
    square = x * x
    weight = F.exp(-square) / math.sqrt(math.pi)
    series = F.aggregate(
        _steps(40, 1), F.lit(1.0), lambda rest, k: 1 + rest * square / (k + 0.5)
    )
    fraction = F.aggregate(_steps(80, 1), x, lambda rest, k: x + k / (2 * rest))
    return F.when(x < 2, 1 - 2 * x * weight * series).otherwise(weight / fraction)


def normal_tails(z: Column) -> Column:
    """The chance that a standard normal value lies further from 0 than ``z``."""
    return _erfc(F.abs(z) / math.sqrt(2))


def kolmogorov_tail(x: Column) -> Column:
    """The upper tail of the limiting Kolmogorov distribution, by the faster of its two series."""
    square = x * x
    near = F.aggregate(
        _steps(1, 5),
        F.lit(0.0),
        lambda total, k: total + F.exp(-(((k - 0.5) * math.pi) ** 2) / (2 * square)),
    )
    far = F.aggregate(
        _steps(6, 1), F.lit(0.0), lambda rest, k: F.exp(-2 * k * k * square) - rest
    )
    return (
        F.when(x < 0.1, 1.0)
        .when(x < 1, 1 - math.sqrt(2 * math.pi) * near / x)
        .otherwise(2 * far)
    )


def chi_square_tail(statistic: Column, degrees: Column) -> Column:
    """The upper tail of the chi-square distribution; 1 without degrees of freedom.

    For whole degrees of freedom it is a finite sum. The terms are carried as logarithms, because
    the first ones underflow when there are thousands of categories.
    """
    half = statistic / 2
    odd = degrees % 2
    log_first = odd * (F.log(half) / 2 - math.lgamma(1.5)) - half

    def add_term(state: Column, k: Column) -> Column:
        log_next = state["log_term"] + F.log(half / (k + odd / 2))
        total = state["total"] + F.exp(state["log_term"])
        return F.struct(total.alias("total"), log_next.alias("log_term"))

    terms = F.aggregate(
        F.sequence(F.lit(1), F.floor(degrees / 2)),
        F.struct(F.lit(0.0).alias("total"), log_first.alias("log_term")),
        add_term,
    )["total"]
    tail = F.when(degrees > 1, terms).otherwise(0.0) + odd * _erfc(F.sqrt(half))
    return F.when((degrees < 1) | (statistic <= 0), 1.0).otherwise(tail)


def zero_small_p_value(p_value: Column) -> Column:
    """A p-value as reports show it: 0 once it is too small to mean anything."""
    floored = F.transform(
        F.array(p_value), lambda p: F.when(p < MIN_P_VALUE, 0.0).otherwise(p)
    )
    return floored[0]
