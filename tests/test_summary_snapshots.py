"""The stored summary tables merge spellings, leave out refused keys and keep other dates;
the model of default learns from past loans.  All loans are made up."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal

from pyspark.sql import functions as F

from riskbook.operators import snapshots
from riskbook.operators.default_model import fit_default_model, predict_default
from riskbook.operators.serving import SERVING_SCORE_COLUMNS
from riskbook.plans.default_model import AUC_TABLE, train_and_predict
from riskbook.plans.summary_snapshots import REFUSED_GROUPS_TABLE, publish_summary_snapshots
from riskbook.sources import serving_tables
from tests.test_jobs import store_for

SCORED = ("loan_id string, loan_purpose string, employment_type string, risk_category string, credit_score int, "
          "loan_amount double, interest_rate double, dti_ratio double, income double, risk_score double, "
          "default_flag int, processed_date date")
MARCH, APRIL = dt.date(2026, 3, 1), dt.date(2026, 4, 1)


def loan(i, purpose, day=MARCH, category="Low Risk", score=10.0, default=0, amount=1000.0, credit=700):
    return (f"L{i}", purpose, "Full-time", category, credit, amount, 5.0, 0.3, 50000.0, score, default, day)


LOANS = [
    loan(1, "Café", amount=1000.0), loan(2, "cafe", amount=1000.01, default=1), loan(3, "Café", category="High Risk"),
    loan(4, None), loan(5, "x" * 51), loan(6, "Auto", day=APRIL, credit=None),
]


def test_snapshots_merge_spellings_and_replace_only_their_dates(spark):
    store = store_for(spark)
    rows = publish_summary_snapshots(spark.createDataFrame(LOANS, SCORED), store).collect()
    purposes = [r for r in rows if r.table_name == "loan_default_analytics"]
    march, april = sorted(purposes, key=lambda r: r.run_date)
    assert (march.loan_purpose, march.total_loans, march.total_defaults) == ("Café", 3, 1)
    assert (march.default_rate_pct, march.avg_loan_amount) == (Decimal("33.33"), Decimal("1000.00"))
    assert (april.loan_purpose, april.total_loans) == ("Auto", 1)
    by_category = {(r.loan_purpose, r.risk_category): r.customer_count for r in rows
                   if r.table_name == "loan_purpose_risk" and r.run_date == MARCH}
    assert by_category == {("Café", "Low Risk"): 2, ("Café", "High Risk"): 1}
    assert [r.credit_score_range for r in rows
            if r.table_name == "credit_score_risk_summary" and r.run_date == APRIL] == ["800-850"]
    [kpi] = [r for r in rows if r.table_name == "kpi_summary" and r.run_date == APRIL]
    assert (kpi.total_customers, kpi.low_risk_count, kpi.avg_credit_score) == (1, 1, Decimal("0.00"))
    assert store.table(REFUSED_GROUPS_TABLE).count() == 4

    changed = spark.createDataFrame([loan(9, "Home", day=APRIL)], SCORED)
    after = publish_summary_snapshots(changed, store).collect()
    assert [r for r in after if r.run_date == MARCH] and len([r for r in after if r.run_date == MARCH]) == len(
        [r for r in rows if r.run_date == MARCH])
    assert {r.loan_purpose for r in after if r.table_name == "loan_default_analytics" and r.run_date == APRIL} == {"Home"}
    assert {r.run_date for r in publish_summary_snapshots(changed, store, recreate=True).collect()} == {APRIL}


def test_export_sends_nothing_for_a_date_that_is_held(spark):
    scored = spark.createDataFrame(LOANS, SCORED)
    rows = scored.select(
        *[(F.col(c) if c in scored.columns else F.lit(None)).cast(t).alias(c) for c, t in SERVING_SCORE_COLUMNS],
        F.lit(APRIL).alias("processed_date"),
    )
    held = {"customer_risk_score": spark.createDataFrame([(40, MARCH)], "id bigint, processed_date date"),
            "kpi_summary": spark.createDataFrame([(3, APRIL)], "id bigint, run_date date")}
    sent = snapshots.export_rows(scored, rows, APRIL, held).collect()
    assert not [r for r in sent if r.table_name == "kpi_summary"]
    loans = [r for r in sent if r.table_name == "customer_risk_score"]
    assert len(loans) == 6 and len({r.id for r in loans}) == 6 and min(r.id for r in loans) > 40
    purposes = {r.loan_purpose: r.total_loans for r in sent if r.table_name == "loan_default_analytics"}
    assert purposes == {"Café": 3, "Auto": 1}
    assert {r.run_date for r in sent} == {APRIL}


def test_key_violations(spark):
    found = snapshots.summary_key_violations(spark.createDataFrame(LOANS[:5], SCORED)).collect()
    purpose = {(r.group_value, r.problem, r.loans) for r in found if r.summary == "loan_default_summary"}
    assert purpose == {("Café", "duplicate_key", 2), ("cafe", "duplicate_key", 1), (None, "null_key", 1),
                       ("x" * 51, "too_long", 1)}
    by_category = {(r.group_value, r.risk_category, r.problem) for r in found if r.summary == "loan_purpose_risk"}
    assert ("Café", "High Risk", "duplicate_key") not in by_category
    assert ("Café", "Low Risk", "duplicate_key") in by_category


def test_appended_rows_take_the_table_defaults(spark):
    store = store_for(spark)
    serving_tables.create_serving_tables(spark, store.database, store.root)
    row = spark.createDataFrame([(5, MARCH)], "total_customers int, run_date date")
    serving_tables.append_rows(serving_tables.to_serving_table(row, "kpi_summary"), store.qualified("kpi_summary"))
    [stored] = store.table("kpi_summary").collect()
    assert (stored.total_customers, stored.total_defaults, stored.avg_loan_amount) == (5, 0, Decimal("0.00"))
    assert stored.created_at is not None


def applications(spark, n=4000):
    """Made-up loans whose chance of default falls with the credit score."""
    rng = random.Random(5)
    rows = []
    for i in range(n):
        credit = rng.randint(300, 850)
        default = int(rng.random() < 1 / (1 + math.exp((credit - 500) / 60)))
        rows.append((f"L{i}", credit, default, dt.datetime(2026, 2 + i % 2, 3), rng.choice(["PhD", None, f"new {i}"])))
    columns = ("age", "income", "loan_amount", "months_employed", "num_credit_lines", "interest_rate", "loan_term",
               "dti_ratio")
    texts = ("employment_type", "marital_status", "has_mortgage", "has_dependents", "loan_purpose", "has_cosigner")
    return spark.createDataFrame(
        rows, "loan_id string, credit_score int, default_flag int, submitted_at timestamp, education string"
    ).select("*", *[F.lit(30.0).alias(c) for c in columns], *[F.lit("Yes").alias(c) for c in texts])


def test_later_loans_are_predicted_better_than_by_the_base_rate(spark):
    store = store_for(spark)
    loans = applications(spark)
    later = train_and_predict(loans, MARCH, store).collect()
    past = loans.where(F.col("submitted_at") < F.lit(MARCH)).agg(F.avg("default_flag")).first()[0]

    def loss(chance, default):
        return -math.log(chance if default else 1 - chance)

    assert len(later) == 2000
    assert sum(loss(r.default_probability, r.default_flag) for r in later) < 0.9 * sum(
        loss(past, r.default_flag) for r in later)
    assert store.table(AUC_TABLE).where("score = 'default_probability'").first().auc > 0.7


def test_equal_applications_get_equal_chances(spark):
    loans = applications(spark, 400)
    model = fit_default_model(loans)
    twins = loans.limit(1).withColumn("loan_id", F.explode(F.array(F.lit("A"), F.lit("B"))))
    assert len({r.default_probability for r in predict_default(model, twins).collect()}) == 1
