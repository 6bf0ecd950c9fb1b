"""Student t probabilities without SciPy.

For whole degrees of freedom the two-sided probability is a finite series
(Abramowitz and Stegun 26.7.3 and 26.7.4). With ``theta = atan(|t|/sqrt(df))``
and ``c = cos(theta)``, ``A = P(|T| <= |t|)`` is

- df = 1:      ``2 theta / pi``
- df odd > 1:  ``2/pi * (theta + sin(theta) c (1 + 2/3 c^2 + 2*4/(3*5) c^4 + ...))``
  with terms up to ``c^(df-3)`` inside the bracket
- df even:     ``sin(theta) (1 + 1/2 c^2 + 1*3/(2*4) c^4 + ...)``
  with terms up to ``c^(df-2)``

and the two-sided p-value is ``1 - A``. The column form is unrolled for a
degree of freedom fixed when the plan is built; the Python form serves
quantiles, which are plan-time constants.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _coefficients(df: int) -> list[float]:
    """Series coefficients of the bracket, lowest power of c^2 first."""
    coeffs = [1.0]
    if df % 2 == 1:
        for k in range(1, (df - 3) // 2 + 1):
            coeffs.append(coeffs[-1] * (2 * k) / (2 * k + 1))
    else:
        for k in range(1, (df - 2) // 2 + 1):
            coeffs.append(coeffs[-1] * (2 * k - 1) / (2 * k))
    return coeffs


def t_within(t: float, df: int) -> float:
    """``P(|T| <= |t|)`` for Student's t with ``df`` whole degrees of freedom."""
    if df < 1:
        raise ValueError("degrees of freedom must be at least 1")
    theta = math.atan(abs(t) / math.sqrt(df))
    c2 = math.cos(theta) ** 2
    if df == 1:
        return 2.0 * theta / math.pi
    poly = 0.0
    for a in reversed(_coefficients(df)):
        poly = poly * c2 + a
    if df % 2 == 1:
        return 2.0 / math.pi * (theta + math.sin(theta) * math.cos(theta) * poly)
    return math.sin(theta) * poly


def _tail_terms(df: int) -> tuple[float, list[float]]:
    """Factor and power-series terms of both tails in x = df / (df + t^2), for x up to 1/4."""
    a = df / 2.0
    terms = [1.0]
    for n in range(40):
        terms.append(terms[-1] * (a + 0.5 + n) / (a + 1.0 + n))
    beta = math.exp(math.lgamma(a) + math.lgamma(0.5) - math.lgamma(a + 0.5))
    return 1.0 / (a * beta), terms


def t_two_sided_p(t: float, df: int) -> float:
    """Two-sided p-value of ``t`` with ``df`` degrees of freedom; far tails are summed directly and keep their digits."""
    if t * t < 3.0 * df:
        return 1.0 - t_within(t, df)
    factor, terms = _tail_terms(df)
    x = df / (df + t * t)
    return factor * x ** (df / 2.0) * math.sqrt(1.0 - x) * sum(c * x**n for n, c in enumerate(terms))


def t_quantile(prob: float, df: int) -> float:
    """The ``prob`` quantile (prob > 0.5) of Student's t, by bisection."""
    if not 0.5 < prob < 1.0:
        raise ValueError("prob must lie in (0.5, 1)")
    target = 2.0 * prob - 1.0
    lo, hi = 0.0, 1.0
    while t_within(hi, df) < target:
        hi *= 2.0
    for _ in range(200):
        mid = (lo + hi) / 2.0
        if t_within(mid, df) < target:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2.0


def t_two_sided_p_col(t: Column, df: int) -> Column:
    """Column form of :func:`t_two_sided_p` for a fixed ``df``; NULL in, NULL out."""
    if df < 1:
        return F.lit(None).cast("double")
    theta = F.atan(F.abs(t) / F.lit(math.sqrt(df)))
    cos_t = F.cos(theta)
    c2 = cos_t * cos_t
    if df == 1:
        within = F.lit(2.0 / math.pi) * theta
    else:
        poly = F.lit(0.0)
        for a in reversed(_coefficients(df)):
            poly = poly * c2 + F.lit(a)
        if df % 2 == 1:
            within = F.lit(2.0 / math.pi) * (theta + F.sin(theta) * cos_t * poly)
        else:
            within = F.sin(theta) * poly
    factor, terms = _tail_terms(df)
    x = F.lit(float(df)) / (F.lit(float(df)) + t * t)
    total = F.lit(0.0)
    for c in reversed(terms):
        total = total * x + F.lit(c)
    tail = F.lit(factor) * F.pow(x, F.lit(df / 2.0)) * F.sqrt(F.lit(1.0) - x) * total
    return F.when(t * t < F.lit(3.0 * df), F.lit(1.0) - within).otherwise(tail)
