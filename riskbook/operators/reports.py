"""Datasets behind the dashboard's charts and the report's quoted figures.

Every dataset is an aggregate of the scored portfolio.  Totals that a share
is divided by are scalar subqueries over the already-aggregated rows, and
rankings run over a bounded set of distinct values, so no step funnels
loan-level rows through a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskbook.functions.bands import (
    age_group,
    age_group_order,
    credit_band,
    credit_band_order,
    interest_band,
    interest_band_order,
    risk_band_order,
)
from riskbook.functions.measures import category_count, defaults, exact_avg, loans, ratio_pct
from riskbook.operators.quantiles import box_from_quartiles, exact_quartiles, approx_quartiles
from riskbook.operators.summaries import financial_risk_summary, loan_default_summary
from riskbook.schema import AGE_GROUPS, CREDIT_BANDS, HIGH_RISK, LOW_RISK, MEDIUM_RISK


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


def _stack(df: DataFrame, rows: list[tuple[str, int, str]], names=("metric", "card_order", "value")) -> DataFrame:
    """Unpivot one wide row into (label, order, value) rows."""
    body = ", ".join(f"'{label}', {order}, CAST({expr} AS DOUBLE)" for label, order, expr in rows)
    return df.selectExpr(f"stack({len(rows)}, {body}) AS ({', '.join(names)})")


def kpi_cards(scored: DataFrame) -> DataFrame:
    """The nine executive-summary cards as (metric, card_order, value)."""
    wide = scored.agg(
        loans().alias("n"),
        defaults().alias("d"),
        exact_avg("loan_amount").alias("amt"),
        exact_avg("credit_score").alias("cs"),
        exact_avg("interest_rate").alias("ir"),
        category_count(HIGH_RISK).alias("hi"),
        exact_avg("risk_score").alias("rs"),
        exact_avg("dti_ratio", 4).alias("dti"),
    ).select("*", ratio_pct("d", "n").alias("rate"))
    cards = [
        ("total_customers", 1, "n"), ("total_defaults", 2, "d"), ("default_rate_pct", 3, "rate"),
        ("avg_loan_amount", 4, "amt"), ("avg_credit_score", 5, "cs"), ("avg_interest_rate", 6, "ir"),
        ("high_risk_count", 7, "hi"), ("avg_risk_score", 8, "rs"), ("avg_dti_ratio", 9, "dti"),
    ]
    return _stack(wide, cards).select("metric", F.col("card_order").cast("int"), "value")


def _with_share(grouped: DataFrame, count_col: str, total: Column, out: str = "share_pct") -> DataFrame:
    return grouped.withColumn(out, ratio_pct(count_col, total))


def risk_distribution(scored: DataFrame) -> DataFrame:
    """Loans and percentage share per risk category (NULL ids included)."""
    grouped = scored.groupBy("risk_category").agg(F.count(F.lit(1)).alias("loans"))
    total = grouped.agg(F.sum("loans")).scalar()
    return _with_share(grouped, "loans", total).select(
        "risk_category", risk_band_order("risk_category").cast("int").alias("band_order"), "loans", "share_pct"
    )


def default_overview(scored: DataFrame) -> DataFrame:
    """Count and share of defaulted and performing loans."""
    grouped = scored.groupBy("default_flag").agg(F.count(F.lit(1)).alias("loans"))
    total = grouped.agg(F.sum("loans")).scalar()
    status = F.when(F.col("default_flag") == 0, "Performing").when(F.col("default_flag") == 1, "Defaulted")
    return _with_share(grouped, "loans", total).select("default_flag", status.alias("status"), "loans", "share_pct")


def loan_amount_box(scored: DataFrame) -> DataFrame:
    """Box-plot figures of loan amount per default flag with exact quartiles."""
    return box_from_quartiles(scored, exact_quartiles(scored, "default_flag", "loan_amount"), "default_flag", "loan_amount")


def loan_amount_box_approx(scored: DataFrame, accuracy: int = 1000) -> DataFrame:
    """As :func:`loan_amount_box`, with quartiles from a bounded-memory sketch
    whose rank error is at most ``loans / accuracy``."""
    quartiles = approx_quartiles(scored, "default_flag", "loan_amount", accuracy)
    return box_from_quartiles(scored, quartiles, "default_flag", "loan_amount")


def _rate_table(grouped_by: list, scored: DataFrame, extra: list | None = None) -> DataFrame:
    grouped = scored.groupBy(*grouped_by).agg(loans().alias("total_loans"), defaults().alias("total_defaults"))
    return grouped.select(
        *grouped_by, *(extra or []), "total_loans", "total_defaults",
        ratio_pct("total_defaults", "total_loans").alias("default_rate_pct"),
    )


def default_by_interest_band(scored: DataFrame) -> DataFrame:
    """Loans, defaults and default rate per interest-rate band."""
    banded = scored.select(
        interest_band("interest_rate").alias("interest_band"),
        interest_band_order("interest_rate").cast("int").alias("band_order"),
        "loan_id", "default_flag",
    )
    return _rate_table(["interest_band", "band_order"], banded)


def top_risk_loans(scored: DataFrame, k: int = 10) -> DataFrame:
    """The k highest scores; ties by loan id (binary order), NULL ids last."""
    order = [F.col("risk_score").desc_nulls_last(), F.col("loan_id").asc_nulls_last()]
    top = scored.select(
        "loan_id", "risk_score", "risk_category", "credit_score", "income", "loan_amount",
        "dti_ratio", "interest_rate", "loan_purpose",
    ).orderBy(*order).limit(k)
    # The window runs over at most k rows that survived the top-k.
    position = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(position.alias("position"), *top.columns)


def _matrix(scored: DataFrame, label: Column, order: Column, labels, name: str, order_name: str) -> DataFrame:
    counts = (
        scored.select(label.alias(name), F.col("risk_category"))
        .groupBy(name)
        .agg(
            category_count(LOW_RISK).alias("low_risk"),
            category_count(MEDIUM_RISK).alias("medium_risk"),
            category_count(HIGH_RISK).alias("high_risk"),
        )
    )
    # The fixed band list (a few rows) guarantees a row for every band.
    frame = _spark(scored).createDataFrame([(b[0], b[1]) for b in labels], f"{name} string, {order_name} int")
    joined = frame.join(F.broadcast(counts), name, "left")
    cells = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("low_risk", "medium_risk", "high_risk")]
    out = joined.select(name, order_name, *cells)
    return out.withColumn("total", F.col("low_risk") + F.col("medium_risk") + F.col("high_risk"))


def age_risk_matrix(scored: DataFrame) -> DataFrame:
    """Loans by age group and risk category; always six rows, empty cells 0."""
    return _matrix(scored, age_group("age"), age_group_order("age"), AGE_GROUPS, "age_group", "group_order")


def credit_risk_matrix(scored: DataFrame) -> DataFrame:
    """Loans by credit score band and risk category; always five rows."""
    return _matrix(
        scored, credit_band("credit_score"), credit_band_order("credit_score"), CREDIT_BANDS,
        "credit_score_range", "band_order",
    )


def default_by_education(scored: DataFrame) -> DataFrame:
    """Loans, defaults and default rate per education level."""
    return _rate_table(["education"], scored)


def default_by_marital_status(scored: DataFrame) -> DataFrame:
    """Loans, defaults, default rate and share of all defaults per status."""
    table = _rate_table(["marital_status"], scored)
    all_defaults = table.agg(F.sum("total_defaults")).scalar()
    return table.withColumn("default_share_pct", ratio_pct("total_defaults", all_defaults))


def mortgage_cosigner_impact(scored: DataFrame) -> DataFrame:
    """Default figures by mortgage, by co-signer and by both, in one pass
    (grouping sets), told apart by ``grouping``."""
    sets = scored.groupingSets(
        [["has_mortgage"], ["has_cosigner"], ["has_mortgage", "has_cosigner"]], "has_mortgage", "has_cosigner"
    ).agg(loans().alias("total_loans"), defaults().alias("total_defaults"), F.grouping_id().alias("_gid"))
    grouping = F.when(F.col("_gid") == 1, "mortgage").when(F.col("_gid") == 2, "cosigner").otherwise("both")
    return sets.select(
        grouping.alias("grouping"), "has_mortgage", "has_cosigner", "total_loans", "total_defaults",
        ratio_pct("total_defaults", "total_loans").alias("default_rate_pct"),
    )


def score_statistics(scored: DataFrame) -> DataFrame:
    """Rows, mean, sample standard deviation, minimum and maximum of the score."""
    return scored.agg(
        F.count(F.lit(1)).alias("loans"),
        F.avg("risk_score").alias("mean_score"),
        F.stddev_samp("risk_score").alias("stddev_score"),
        F.min("risk_score").alias("min_score"),
        F.max("risk_score").alias("max_score"),
    )


def high_vs_low_risk(scored: DataFrame) -> DataFrame:
    """High Risk versus Low Risk averages of amount, rate and income, in percent."""
    fin = financial_risk_summary(scored)
    metrics = ("avg_loan_amount", "avg_interest_rate", "avg_income")
    aggs = []
    for m in metrics:
        aggs.append(F.max(F.when(F.col("risk_category") == HIGH_RISK, F.col(m))).alias(f"h_{m}"))
        aggs.append(F.max(F.when(F.col("risk_category") == LOW_RISK, F.col(m))).alias(f"l_{m}"))
    wide = fin.agg(*aggs)
    body = ", ".join(f"'{m}', h_{m}, l_{m}" for m in metrics)
    rows = wide.selectExpr(f"stack({len(metrics)}, {body}) AS (metric, high_value, low_value)")
    pct = F.when(
        F.col("low_value") != 0, F.round((F.col("high_value") / F.col("low_value") - 1) * 100, 2)
    )
    return rows.select("metric", "high_value", "low_value", pct.alias("pct_difference"))


def purpose_default_ranking(scored: DataFrame) -> DataFrame:
    """Loan purposes ranked by default rate, flagging the highest and lowest.

    Ranks are computed over distinct rates (at most 10,001 values, as rates
    have two decimals in [0, 100]) and joined back, so the ranking never
    gathers all purposes in one task however many free-text purposes exist.
    """
    summary = loan_default_summary(scored).select("loan_purpose", "total_loans", "default_rate_pct")
    rates = summary.groupBy(F.col("default_rate_pct").alias("_rate")).agg(F.count(F.lit(1)).alias("_n"))
    ahead = F.sum("_n").over(
        Window.orderBy(F.col("_rate").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = rates.select("_rate", (F.coalesce(ahead, F.lit(0)) + 1).cast("int").alias("default_rank"))
    lowest = summary.agg(F.min("default_rate_pct")).scalar()
    joined = summary.join(F.broadcast(ranks), F.col("default_rate_pct").eqNullSafe(F.col("_rate")))
    rate = F.col("default_rate_pct")
    return joined.select(
        "loan_purpose", "total_loans", rate, "default_rank",
        ((F.col("default_rank") == 1) & rate.isNotNull()).alias("is_highest"),
        F.coalesce(rate == lowest, F.lit(False)).alias("is_lowest"),
    )


def default_by_loan_term(scored: DataFrame) -> DataFrame:
    """Loans, defaults and default rate per loan term (months)."""
    return _rate_table(["loan_term"], scored)
