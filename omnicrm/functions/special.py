"""Log-gamma, digamma and trigamma as plain Spark column arithmetic.

Spark SQL has none of these functions.  All are evaluated with the recurrence
``f(z) = f(z + 8) - shift(z)`` followed by the asymptotic (Stirling) series
at ``z + 8``, which is accurate to about 1e-14 for every ``z > 0``.  Being
built from ``log``, ``+`` and ``/`` only, the expressions run inside
whole-stage generated code like any other column.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_SHIFT = 8
_HALF_LOG_2PI = 0.5 * math.log(2.0 * math.pi)


def _col(z) -> Column:
    return z if isinstance(z, Column) else F.lit(float(z))


def log_gamma(z) -> Column:
    """ln Gamma(z) for z > 0."""
    z = _col(z)
    w = z + F.lit(float(_SHIFT))
    inv = F.lit(1.0) / w
    inv2 = inv * inv
    # Stirling series coefficients B_2k / (2k (2k - 1)) for k = 1..6.
    series = inv * (
        F.lit(1.0 / 12.0)
        + inv2 * (F.lit(-1.0 / 360.0)
        + inv2 * (F.lit(1.0 / 1260.0)
        + inv2 * (F.lit(-1.0 / 1680.0)
        + inv2 * (F.lit(1.0 / 1188.0)
        + inv2 * F.lit(-691.0 / 360360.0)))))
    )
    stirling = (w - F.lit(0.5)) * F.log(w) - w + F.lit(_HALF_LOG_2PI) + series
    shift = F.log(z)
    for k in range(1, _SHIFT):
        shift = shift + F.log(z + F.lit(float(k)))
    return stirling - shift


def digamma(z) -> Column:
    """psi(z) = d/dz ln Gamma(z) for z > 0."""
    z = _col(z)
    w = z + F.lit(float(_SHIFT))
    inv = F.lit(1.0) / w
    inv2 = inv * inv
    # Asymptotic series coefficients B_2k / (2k) for k = 1..6.
    series = inv2 * (
        F.lit(1.0 / 12.0)
        + inv2 * (F.lit(-1.0 / 120.0)
        + inv2 * (F.lit(1.0 / 252.0)
        + inv2 * (F.lit(-1.0 / 240.0)
        + inv2 * (F.lit(1.0 / 132.0)
        + inv2 * F.lit(-691.0 / 32760.0)))))
    )
    asym = F.log(w) - F.lit(0.5) * inv - series
    shift = F.lit(1.0) / z
    for k in range(1, _SHIFT):
        shift = shift + F.lit(1.0) / (z + F.lit(float(k)))
    return asym - shift


def trigamma(z) -> Column:
    """psi'(z), the second derivative of ln Gamma(z), for z > 0."""
    z = _col(z)
    w = z + F.lit(float(_SHIFT))
    inv = F.lit(1.0) / w
    inv2 = inv * inv
    # Asymptotic series coefficients B_2k for k = 1..6.
    series = inv * inv2 * (
        F.lit(1.0 / 6.0)
        + inv2 * (F.lit(-1.0 / 30.0)
        + inv2 * (F.lit(1.0 / 42.0)
        + inv2 * (F.lit(-1.0 / 30.0)
        + inv2 * (F.lit(5.0 / 66.0)
        + inv2 * F.lit(-691.0 / 2730.0)))))
    )
    total = inv + F.lit(0.5) * inv2 + series
    for k in range(_SHIFT):
        total = total + F.lit(1.0) / ((z + F.lit(float(k))) * (z + F.lit(float(k))))
    return total
