"""Properties over generated loans: scores stay in [0, 100], a riskier
feature never lowers a score, cleaning is idempotent, deduplication ignores
partitioning, and every grouped summary adds up to the KPI row.

The generated loans are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskbook.operators import cleaning, scoring, summaries
from riskbook.schema import BRONZE_SCHEMA
from tests.test_units import T0, raw_row

FEATURES_SCHEMA = ("loan_id string, credit_score int, income double, loan_amount double, dti_ratio double, "
                   "interest_rate double, months_employed int")

feature_rows = st.lists(
    st.tuples(
        st.integers(300, 850),
        st.floats(1, 1e7, allow_nan=False, allow_infinity=False),
        st.floats(1, 1e7, allow_nan=False, allow_infinity=False),
        st.floats(0, 5, allow_nan=False, allow_infinity=False),
        st.floats(0, 100, allow_nan=False, allow_infinity=False),
        st.integers(0, 600),
    ),
    min_size=1, max_size=30,
)

SLOW = settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(feature_rows)
def test_scores_stay_in_range(spark, rows):
    df = spark.createDataFrame([(f"L{i}", *r) for i, r in enumerate(rows)], FEATURES_SCHEMA)
    scores = [r["risk_score"] for r in scoring.score_loans(df).collect()]
    assert all(0 <= s <= 100 for s in scores)


@SLOW
@given(feature_rows, st.integers(0, 29))
def test_higher_rate_never_lowers_score(spark, rows, pick):
    i = pick % len(rows)
    base = [(f"L{k}", *r) for k, r in enumerate(rows)]
    df = spark.createDataFrame(base, FEATURES_SCHEMA)
    bounds = scoring.feature_bounds(df)
    before = {r["loan_id"]: r["risk_score"] for r in scoring.score_loans(df, bounds).collect()}
    bumped = df.withColumn(
        "interest_rate", F.when(F.col("loan_id") == f"L{i}", F.col("interest_rate") + 1).otherwise(F.col("interest_rate"))
    )
    # Fixed bounds: only the feature moves.
    after = {r["loan_id"]: r["risk_score"] for r in scoring.score_loans(bumped, bounds).collect()}
    assert after[f"L{i}"] >= before[f"L{i}"]


def _landed(rows):
    out = []
    for i, (loan, age, day, line) in enumerate(rows):
        out.append(raw_row(f"ID{loan}", age=str(age), income=str(1000 + i), submitted=T0 + dt.timedelta(days=day),
                           source=f"landing/dt=2026-03-0{1 + day % 9}/f.csv", line=line))
    return out


landed_rows = st.lists(
    st.tuples(st.integers(0, 5), st.sampled_from(["17", "30", "abc", "100", "36.7"]), st.integers(0, 8),
              st.integers(1, 6)),
    min_size=1, max_size=25,
)


@SLOW
@given(landed_rows, st.integers(1, 5))
def test_cleaning_ignores_partitioning_and_is_idempotent(spark, rows, parts):
    df = spark.createDataFrame(_landed(rows), BRONZE_SCHEMA)
    at = F.lit(dt.datetime(2026, 4, 1))
    one = cleaning.clean_loans(cleaning.stamp_ingestion(df.coalesce(1)), at)
    many = cleaning.clean_loans(cleaning.stamp_ingestion(df.repartition(parts)), at)
    assert sorted(one.collect()) == sorted(many.collect())
    # Silver rows landed again (as text) clean to themselves.
    again = one.select(
        F.col("loan_id").alias("LoanID"), *[F.col(c).cast("string").alias(r) for c, r in [
            ("age", "Age"), ("income", "Income"), ("loan_amount", "LoanAmount"), ("credit_score", "CreditScore"),
            ("months_employed", "MonthsEmployed"), ("num_credit_lines", "NumCreditLines"),
            ("interest_rate", "InterestRate"), ("loan_term", "LoanTerm"), ("dti_ratio", "DTIRatio")]],
        F.col("education").alias("Education"), F.col("employment_type").alias("EmploymentType"),
        F.col("marital_status").alias("MaritalStatus"), F.col("has_mortgage").alias("HasMortgage"),
        F.col("has_dependents").alias("HasDependents"), F.col("loan_purpose").alias("LoanPurpose"),
        F.col("has_cosigner").alias("HasCoSigner"), F.col("default_flag").cast("string").alias("Default"),
        "submitted_at", "source_file", "line_no",
    )
    twice = cleaning.clean_loans(cleaning.stamp_ingestion(again), at)
    assert sorted(twice.collect()) == sorted(one.collect())


@SLOW
@given(landed_rows)
def test_summaries_add_up_to_kpi(spark, rows):
    scored = scoring.score_loans(cleaning.clean_loans(cleaning.stamp_ingestion(
        spark.createDataFrame(_landed(rows), BRONZE_SCHEMA))))
    kpi = summaries.kpi_summary(scored).first()
    for build, n_col, d_col in [
        (summaries.loan_default_summary, "total_loans", "total_defaults"),
        (summaries.loan_purpose_risk, "customer_count", "defaults"),
        (summaries.employment_risk_summary, "total_customers", "total_defaults"),
        (summaries.credit_score_risk_summary, "customer_count", "total_defaults"),
        (summaries.financial_risk_summary, "customer_count", "total_defaults"),
    ]:
        totals = build(scored).agg(F.sum(n_col), F.sum(d_col)).first()
        assert (totals[0] or 0) == kpi["total_customers"]
        assert totals[1] == kpi["total_defaults"]
