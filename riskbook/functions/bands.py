"""CASE expressions that put loans into named bands.

Each band table in :mod:`riskbook.schema` becomes one ``when`` chain, so the
label and its display order are computed in the same projection as the data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskbook.schema import AGE_GROUPS, CREDIT_BANDS, INTEREST_BANDS, RISK_BANDS


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _band(col: Column, bands, inclusive: bool, pick: int) -> Column:
    expr = None
    fallback = None
    for band in bands:
        bound = band[2]
        value = F.lit(band[pick])
        if bound is None:
            fallback = value
            continue
        cond = col <= F.lit(bound) if inclusive else col < F.lit(bound)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(fallback) if fallback is not None else expr


def risk_category(score: Column | str = "risk_score") -> Column:
    """<= 40 'Low Risk', <= 70 'Medium Risk', otherwise (NULL included) 'High Risk'."""
    return _band(_c(score), RISK_BANDS, inclusive=True, pick=0)


def risk_band_order(category: Column | str = "risk_category") -> Column:
    """1 for Low, 2 for Medium, 3 for High Risk; NULL for any other label."""
    c = _c(category)
    expr = None
    for label, order, _ in RISK_BANDS:
        expr = F.when(c == label, F.lit(order)) if expr is None else expr.when(c == label, F.lit(order))
    return expr


def credit_band(credit_score: Column | str = "credit_score") -> Column:
    """'300-499', '500-599', '600-699', '700-799', otherwise '800-850'."""
    return _band(_c(credit_score), CREDIT_BANDS, inclusive=False, pick=0)


def credit_band_order(credit_score: Column | str = "credit_score") -> Column:
    return _band(_c(credit_score), CREDIT_BANDS, inclusive=False, pick=1)


def interest_band(rate: Column | str = "interest_rate") -> Column:
    """[0,5) '0-5', [5,10) '5-10', [10,15) '10-15', [15,20) '15-20', else '20+'."""
    return _band(_c(rate), INTEREST_BANDS, inclusive=False, pick=0)


def interest_band_order(rate: Column | str = "interest_rate") -> Column:
    return _band(_c(rate), INTEREST_BANDS, inclusive=False, pick=1)


def age_group(age: Column | str = "age") -> Column:
    """18-25, 26-35, 36-45, 46-55, 56-65, otherwise 66+."""
    return _band(_c(age), AGE_GROUPS, inclusive=True, pick=0)


def age_group_order(age: Column | str = "age") -> Column:
    return _band(_c(age), AGE_GROUPS, inclusive=True, pick=1)
