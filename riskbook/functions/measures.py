"""Aggregate measures shared by every summary and report.

``loans`` counts non-NULL loan ids, ``defaults`` sums the default flag,
``rate_pct`` divides and rounds half up exactly, and ``exact_avg`` averages in
decimal so that the rounded result does not depend on partitioning or on
floating-point summation order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskbook.schema import HIGH_RISK, LOW_RISK, MEDIUM_RISK

# Decimal type used to average money, rates and scores exactly, and the size up to which
# it takes a value; a double of that size has no cents left to lose.
EXACT_DECIMAL = "decimal(28,10)"
EXACT_BELOW = 1e15


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def loans(id_col: str = "loan_id") -> Column:
    """N: the number of rows with a non-NULL loan id."""
    return F.count(_c(id_col))


def defaults(flag_col: str = "default_flag") -> Column:
    """DEF: the sum of the default flag (NULL over no rows)."""
    return F.sum(_c(flag_col)).cast("bigint")


def exact_parts(col: Column | str) -> tuple[Column, Column]:
    """A value as a decimal plus a double, one of which is zero.

    Values below EXACT_BELOW are decimals, so their sums do not depend on the order of
    rows; larger ones (only absurd inputs that still pass the rules) are doubles.
    """
    value = _c(col).cast("double")
    exact = F.when(F.abs(value) >= EXACT_BELOW, F.lit(0)).otherwise(value.try_cast(EXACT_DECIMAL)).cast(EXACT_DECIMAL)
    return exact, F.when(F.abs(value) < EXACT_BELOW, F.lit(0.0)).otherwise(value)


def exact_avg(col: Column | str, places: int = 2) -> Column:
    """Average of the values' two parts (see exact_parts), rounded half up, as a double."""
    exact, large = exact_parts(col)
    return F.round(F.round(F.avg(exact), places).cast("double") + F.avg(large), places)


def ratio_pct(numerator: Column | str, denominator: Column | str) -> Column:
    """round(100 x numerator / denominator, 2), half up and exact; NULL if the
    denominator is 0 or NULL.

    Both sides are non-negative counts, so integer arithmetic gives the exactly
    rounded value: floor((200 x 100 x num + den) / (2 x den)) / 100.
    """
    num = _c(numerator).cast("bigint")
    den = _c(denominator).cast("bigint")
    scaled = num * F.lit(20000) + den
    twice = den * F.lit(2)
    # Exact integer quotient: (a - a mod b) is a multiple of b, so the double
    # division lands within rounding noise of an integer that round() recovers.
    hundredths = F.round((scaled - scaled % twice) / twice, 0)
    return F.when(den > 0, hundredths / F.lit(100.0))


def category_count(label: str, col: str = "risk_category") -> Column:
    """Rows whose category equals ``label`` (NULL over no rows)."""
    return F.sum(F.when(F.col(col) == F.lit(label), F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def risk_counts() -> list[Column]:
    """high_risk_count, medium_risk_count and low_risk_count columns."""
    return [
        category_count(HIGH_RISK).alias("high_risk_count"),
        category_count(MEDIUM_RISK).alias("medium_risk_count"),
        category_count(LOW_RISK).alias("low_risk_count"),
    ]
