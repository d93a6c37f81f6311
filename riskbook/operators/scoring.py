"""Risk scoring: batch feature bounds, min-max normalisation, the weighted
0-100 score and its category.

The bounds are one global aggregate of the batch.  They reach the per-loan
projection as a scalar subquery, so the plan stays lazy and declarative: no
driver round trip, no join.  Spark plans the subquery's scan and shuffle
alongside the main query and reuses an identical exchange between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskbook.functions.bands import risk_category
from riskbook.schema import FEATURES, MIN_RANGE, SCORE_FACTORS, Factor

BOUND_COLUMNS = tuple(f"{f}_{end}" for f in FEATURES for end in ("min", "max"))


def feature_bounds(silver: DataFrame, features=FEATURES) -> DataFrame:
    """One row: ``<feature>_min`` and ``<feature>_max`` over the whole batch."""
    aggs = []
    for f in features:
        aggs += [F.min(f).alias(f"{f}_min"), F.max(f).alias(f"{f}_max")]
    return silver.agg(*aggs)


def bounds_lookup(bounds: DataFrame) -> Column:
    """The one-row bounds as a struct-valued scalar subquery."""
    return bounds.select(F.struct(*bounds.columns).alias("b")).scalar()


def normalized(feature: str, bounds: Column) -> Column:
    """n(x) = (x - min) / max(max - min, 1e-9)."""
    lo = bounds[f"{feature}_min"].cast("double")
    hi = bounds[f"{feature}_max"].cast("double")
    x = F.col(feature).cast("double")
    return (x - lo) / F.greatest(hi - lo, F.lit(MIN_RANGE))


def clamped(value: Column) -> Column:
    """Clamp a normalised value to [0, 1]."""
    return F.least(F.greatest(value, F.lit(0.0)), F.lit(1.0))


def weighted_terms(norms: dict[str, Column], factors=SCORE_FACTORS) -> Column:
    """Sum of the weighted terms, added in factor order."""
    total = None
    for factor in factors:
        n = norms[factor.column]
        term = (n if factor.higher_is_riskier else (F.lit(1) - n)) * F.lit(float(factor.weight))
        total = term if total is None else total + term
    return total


def raw_score(bounds: Column, factors=SCORE_FACTORS) -> Column:
    """The unrounded weighted score against the given bounds."""
    return weighted_terms({f.column: normalized(f.column, bounds) for f in factors}, factors)


def score_loans(silver: DataFrame, bounds: DataFrame | None = None) -> DataFrame:
    """Every silver column plus ``risk_score`` (2 places, half up) and
    ``risk_category`` (from the rounded score).  Bounds default to the batch's own.
    """
    b = bounds_lookup(bounds if bounds is not None else feature_bounds(silver))
    score = F.round(raw_score(b), 2)
    return silver.withColumn("risk_score", score).withColumn("risk_category", risk_category("risk_score"))


def normalized_features(silver: DataFrame, bounds: DataFrame | None = None) -> DataFrame:
    """loan_id and ``n_<feature>`` in [0, 1] for the six scoring features."""
    b = bounds_lookup(bounds if bounds is not None else feature_bounds(silver))
    return silver.select("loan_id", *[normalized(f, b).alias(f"n_{f}") for f in FEATURES])


def rescaled_scores(silver: DataFrame) -> DataFrame:
    """Scores divided by the batch's highest raw score, times 100, then categorised.

    The highest raw score is a second scalar subquery over the scored batch.
    """
    b = bounds_lookup(feature_bounds(silver))
    raw = silver.select("loan_id", raw_score(b).alias("raw_score"))
    top = raw.agg(F.max("raw_score").alias("m")).scalar()
    score = F.when(top == 0, F.lit(0.0)).otherwise(F.round(F.lit(100.0) * F.col("raw_score") / top, 2))
    return raw.withColumn("risk_score", score).withColumn("risk_category", risk_category("risk_score"))


def fixed_bound_score(rows: DataFrame, bounds: dict[str, tuple[float, float]]) -> DataFrame:
    """Score against fixed (min, max) per feature, clamping n to [0, 1].

    Used for streams, where the batch's own range is not known in advance.
    """
    norms = {}
    for f in FEATURES:
        lo, hi = bounds[f]
        x = F.col(f).cast("double")
        norms[f] = clamped((x - F.lit(float(lo))) / F.greatest(F.lit(float(hi)) - F.lit(float(lo)), F.lit(MIN_RANGE)))
    score = F.round(weighted_terms(norms), 2)
    return rows.withColumn("risk_score", score).withColumn("risk_category", risk_category("risk_score"))


def configured_factors(factor_rows) -> tuple[Factor, ...]:
    """Factors from configuration rows (factor_name, term_order, weight_points,
    higher_is_riskier), in term order."""
    ordered = sorted(factor_rows, key=lambda r: r["term_order"])
    return tuple(Factor(r["factor_name"], float(r["weight_points"]), bool(r["higher_is_riskier"])) for r in ordered)


def configured_category(score: Column, band_rows) -> Column:
    """The band with the smallest order whose max_score >= score, else the open band."""
    ordered = sorted(band_rows, key=lambda r: r["band_order"])
    expr = None
    fallback = None
    for r in ordered:
        label = F.lit(r["risk_category"])
        if r["max_score"] is None:
            if fallback is None:
                fallback = label
            continue
        cond = score <= F.lit(float(r["max_score"]))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    if expr is None:
        return fallback if fallback is not None else F.lit(None).cast("string")
    return expr.otherwise(fallback) if fallback is not None else expr


def score_with_configuration(silver: DataFrame, factors: DataFrame, bands: DataFrame) -> DataFrame:
    """Score with weights and cut-offs read from the configuration tables.

    The configuration tables are a handful of rows; they are read once to
    build the scoring expression, which then runs on the executors.
    """
    factor_rows = factors.select("factor_name", "term_order", "weight_points", "higher_is_riskier").collect()
    band_rows = bands.select("risk_category", "band_order", "max_score").collect()
    chosen = configured_factors(factor_rows)
    b = bounds_lookup(feature_bounds(silver, tuple(dict.fromkeys(f.column for f in chosen))))
    score = F.round(weighted_terms({f.column: normalized(f.column, b) for f in chosen}, chosen), 2)
    scored = silver.select("loan_id", score.alias("risk_score"))
    return scored.withColumn("risk_category", configured_category(F.col("risk_score"), band_rows))
