"""The six gold summaries of the scored portfolio.

Each is one grouped aggregate over a handful of low-cardinality keys, so
Spark aggregates partially on every map task and shuffles only one row per
group per task.  All share the measures of :mod:`riskbook.functions.measures`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskbook.functions.bands import credit_band
from riskbook.functions.measures import defaults, exact_avg, loans, ratio_pct, risk_counts


def kpi_summary(scored: DataFrame) -> DataFrame:
    """One portfolio row: loans, defaults, rate, four averages and the category counts.

    Over no rows it is one row with total_customers 0 and NULL elsewhere.
    """
    totals = scored.agg(
        loans().alias("total_customers"),
        defaults().alias("total_defaults"),
        exact_avg("loan_amount").alias("avg_loan_amount"),
        exact_avg("credit_score").alias("avg_credit_score"),
        exact_avg("interest_rate").alias("avg_interest_rate"),
        exact_avg("risk_score").alias("avg_risk_score"),
        *risk_counts(),
    )
    return totals.select(
        "total_customers",
        "total_defaults",
        ratio_pct("total_defaults", "total_customers").alias("default_rate_pct"),
        "avg_loan_amount",
        "avg_credit_score",
        "avg_interest_rate",
        "avg_risk_score",
        "high_risk_count",
        "medium_risk_count",
        "low_risk_count",
    )


def _rate_after(df: DataFrame, count_col: str, default_col: str, columns: list) -> DataFrame:
    return df.select(*columns[: columns.index("default_rate_pct")],
                     ratio_pct(default_col, count_col).alias("default_rate_pct"),
                     *columns[columns.index("default_rate_pct") + 1:])


def loan_default_summary(scored: DataFrame) -> DataFrame:
    """Per loan purpose: loans, defaults, default rate, average amount and rate."""
    grouped = scored.groupBy("loan_purpose").agg(
        loans().alias("total_loans"),
        defaults().alias("total_defaults"),
        exact_avg("loan_amount").alias("avg_loan_amount"),
        exact_avg("interest_rate").alias("avg_interest_rate"),
    )
    return _rate_after(
        grouped, "total_loans", "total_defaults",
        ["loan_purpose", "total_loans", "total_defaults", "default_rate_pct", "avg_loan_amount", "avg_interest_rate"],
    )


def loan_purpose_risk(scored: DataFrame) -> DataFrame:
    """Per (loan purpose, risk category): loans, average score, defaults."""
    return scored.groupBy("loan_purpose", "risk_category").agg(
        loans().alias("customer_count"),
        exact_avg("risk_score").alias("avg_risk_score"),
        defaults().alias("defaults"),
    )


def employment_risk_summary(scored: DataFrame) -> DataFrame:
    """Per employment type: loans, defaults, rate, average score and income."""
    grouped = scored.groupBy("employment_type").agg(
        loans().alias("total_customers"),
        defaults().alias("total_defaults"),
        exact_avg("risk_score").alias("avg_risk_score"),
        exact_avg("income").alias("avg_income"),
    )
    return _rate_after(
        grouped, "total_customers", "total_defaults",
        ["employment_type", "total_customers", "total_defaults", "default_rate_pct", "avg_risk_score", "avg_income"],
    )


def credit_score_risk_summary(scored: DataFrame) -> DataFrame:
    """Per (credit score band, risk category): loans, defaults, average score."""
    return (
        scored.withColumn("credit_score_range", credit_band("credit_score"))
        .groupBy("credit_score_range", "risk_category")
        .agg(
            loans().alias("customer_count"),
            defaults().alias("total_defaults"),
            exact_avg("risk_score").alias("avg_risk_score"),
        )
    )


def financial_risk_summary(scored: DataFrame) -> DataFrame:
    """Per risk category: average amount, rate, DTI (4 places), income; loans,
    defaults and default rate."""
    grouped = scored.groupBy("risk_category").agg(
        exact_avg("loan_amount").alias("avg_loan_amount"),
        exact_avg("interest_rate").alias("avg_interest_rate"),
        exact_avg("dti_ratio", 4).alias("avg_dti_ratio"),
        exact_avg("income").alias("avg_income"),
        loans().alias("customer_count"),
        defaults().alias("total_defaults"),
    )
    return grouped.select("*", ratio_pct("total_defaults", "customer_count").alias("default_rate_pct"))


GOLD_SUMMARIES = {
    "kpi_summary": kpi_summary,
    "loan_default_summary": loan_default_summary,
    "loan_purpose_risk": loan_purpose_risk,
    "employment_risk_summary": employment_risk_summary,
    "credit_score_risk_summary": credit_score_risk_summary,
    "financial_risk_summary": financial_risk_summary,
}
