"""Ratios, rounding and banding used by the claim measures and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(numerator, denominator, default: float | None = 0.0) -> Column:
    """numerator / denominator as a double, ``default`` when the denominator is 0 or null."""
    ratio = F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))
    if default is None:
        return ratio
    return F.coalesce(ratio, F.lit(float(default)))


def round_half_even(c, decimals: int = 3) -> Column:
    """Round to ``decimals`` places with halves to even: rint(x * 10^d) / 10^d."""
    scale = float(10 ** decimals)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


# Risk bands of a claim-level skip probability; both bounds are strict.
HIGH_RISK_ABOVE = 0.7
MODERATE_RISK_ABOVE = 0.3


def risk_band(c) -> Column:
    """'High risk' above 0.7, 'Moderate risk' above 0.3, otherwise 'Low risk'."""
    risk = _col(c)
    return (
        F.when(risk > F.lit(HIGH_RISK_ABOVE), F.lit("High risk"))
        .when(risk > F.lit(MODERATE_RISK_ABOVE), F.lit("Moderate risk"))
        .otherwise(F.lit("Low risk"))
    )
