"""Views that support credit policy: cut-offs, movements between risk categories, score explanations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskbook.functions.bands import risk_category
from riskbook.functions.measures import exact_avg, exact_parts, ratio_pct
from riskbook.operators.scoring import bounds_lookup, feature_bounds, normalized, raw_score, weighted_terms
from riskbook.schema import HIGH_RISK, LOW_RISK, MEDIUM_RISK, SCORE_FACTORS

#: Credit scores that are tried as the least one to approve: first, last and step.
CUT_OFFS = (300, 850, 10)


def approval_thresholds(loans: DataFrame) -> DataFrame:
    """What approving only loans from each minimum credit score on does to volume and defaults.

    Loans are first counted by the highest cut-off that approves them; the running
    totals then only pass over one row per cut-off.
    """
    first, last, step = CUT_OFFS
    cut_off = (F.floor((F.col("credit_score") - first) / step) * step + first).cast("int")
    exact, large = exact_parts("loan_amount")
    counted = loans.groupBy(cut_off.alias("min_credit_score")).agg(
        F.count("*").alias("n"),
        F.sum("default_flag").alias("bad"),
        F.sum(exact).alias("exact"),
        F.sum(large).alias("large"),
    )
    grid = loans.sparkSession.range(first, last + 1, step).select(F.col("id").cast("int").alias("min_credit_score"))
    filled = grid.join(counted, "min_credit_score", "left").na.fill(0)
    everything = Window.orderBy("min_credit_score").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    from_here = Window.orderBy("min_credit_score").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    totals = filled.select(
        "min_credit_score",
        F.sum("n").over(from_here).alias("approved_loans"),
        F.sum("bad").over(from_here).alias("approved_defaults"),
        (F.sum("exact").over(from_here).cast("double") + F.sum("large").over(from_here)).alias("approved_amount"),
        F.sum("n").over(everything).alias("loans"),
        F.sum("bad").over(everything).alias("defaults"),
    )
    avoided = F.col("defaults") - F.col("approved_defaults")
    return totals.select(
        "min_credit_score",
        "approved_loans",
        ratio_pct("approved_loans", "loans").alias("approval_pct"),
        "approved_amount",
        "approved_defaults",
        ratio_pct("approved_defaults", "approved_loans").alias("default_rate_pct"),
        avoided.alias("avoided_defaults"),
        (F.col("loans") - F.col("approved_loans") - avoided).alias("lost_good_loans"),
    )


def risk_migration_matrix(snapshots: DataFrame) -> DataFrame:
    """Moves of loans between risk categories from one published snapshot to their next.

    One row per pair of categories, also without moves.  Snapshots in no known category
    are passed over.
    """
    categories = [LOW_RISK, MEDIUM_RISK, HIGH_RISK]
    history = Window.partitionBy("loan_id").orderBy("processed_date", "id")
    moves = (
        snapshots.where(F.col("risk_category").isin(categories))
        .select(
            F.lag("risk_category").over(history).alias("from_category"),
            F.col("risk_category").alias("to_category"),
            (F.col("risk_score") - F.lag("risk_score").over(history)).alias("change"),
        )
        .where("from_category is not null")
        .groupBy("from_category", "to_category")
        .agg(F.count("*").alias("moves"), exact_avg("change").alias("avg_score_change"))
    )
    pairs = snapshots.sparkSession.createDataFrame(
        [(a, b) for a in categories for b in categories], "from_category string, to_category string"
    )
    filled = pairs.join(moves, ["from_category", "to_category"], "left").na.fill(0, ["moves"])
    leaving = F.sum("moves").over(Window.partitionBy("from_category"))
    return filled.withColumn("leaving", leaving).select(
        "from_category", "to_category", "moves", ratio_pct("moves", "leaving").alias("share_pct"), "avg_score_change"
    )


def score_explanations(silver: DataFrame, keep: tuple = ()) -> DataFrame:
    """Each loan's score, and the points each factor adds to or takes from the average loan's,
    with the silver columns ``keep`` beside them.

    ``main_factor`` names the factor that adds most; of equal ones, the first in the formula.
    """
    bounds = bounds_lookup(feature_bounds(silver))
    names = [f.column for f in SCORE_FACTORS]
    terms = silver.select(
        "loan_id",
        *[F.col(c).alias(f"kept_{c}") for c in keep],
        raw_score(bounds).alias("raw"),
        *[weighted_terms({f.column: normalized(f.column, bounds)}, (f,)).alias(f.column) for f in SCORE_FACTORS],
    )
    means = terms.agg(F.struct(*[F.avg(c).alias(c) for c in ["raw", *names]])).scalar()
    explained = terms.select(
        "loan_id",
        *[f"kept_{c}" for c in keep],
        F.round("raw", 2).alias("risk_score"),
        F.round(means["raw"], 4).alias("base_score"),
        *[F.round(F.col(c) - means[c], 4).alias(f"c_{c}") for c in names],
    )
    most = F.greatest(*[f"c_{c}" for c in names])
    main = F.coalesce(*[F.when(F.col(f"c_{c}") == most, F.lit(c)) for c in names])
    return explained.select(
        "loan_id",
        "risk_score",
        risk_category("risk_score").alias("risk_category"),
        "base_score",
        *[f"c_{c}" for c in names],
        main.alias("main_factor"),
        *[F.col(f"kept_{c}").alias(c) for c in keep],
    )
