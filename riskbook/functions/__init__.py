"""Column-level building blocks: parsing, bands and aggregate measures."""

from riskbook.functions.bands import (
    age_group,
    age_group_order,
    credit_band,
    credit_band_order,
    interest_band,
    interest_band_order,
    risk_band_order,
    risk_category,
)
from riskbook.functions.measures import (
    category_count,
    defaults,
    exact_avg,
    loans,
    ratio_pct,
    risk_counts,
)
from riskbook.functions.parsing import (
    is_finite,
    parse_integer,
    parse_number,
    parse_typed,
    trim_spaces,
)

__all__ = [
    "age_group", "age_group_order", "category_count", "credit_band", "credit_band_order",
    "defaults", "exact_avg", "interest_band", "interest_band_order", "is_finite", "loans",
    "parse_integer", "parse_number", "parse_typed", "ratio_pct", "risk_band_order",
    "risk_category", "risk_counts", "trim_spaces",
]
