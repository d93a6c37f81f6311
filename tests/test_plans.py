"""Plan checks: analytics run as built-in expressions, with no Cartesian
products or nested-loop joins, and scans read only the columns they need."""

from __future__ import annotations

import contextlib
import io

import pytest

from riskbook import queries as q
from tests.conftest import data_dir

ANALYTICS = [
    q.kpi_summary, q.loan_default_summary, q.loan_purpose_risk, q.employment_risk_summary,
    q.credit_score_risk_summary, q.financial_risk_summary, q.kpi_cards, q.risk_distribution,
    q.default_overview, q.loan_amount_box, q.loan_amount_box_approx, q.default_by_interest_band,
    q.top_risk_loans, q.age_risk_matrix, q.credit_risk_matrix, q.default_by_education,
    q.default_by_marital_status, q.mortgage_cosigner_impact, q.score_statistics, q.high_vs_low_risk,
    q.purpose_default_ranking, q.feature_bounds, q.normalized_features, q.rescaled_scores,
    q.rejected_applications, q.rule_failure_counts, q.raw_column_profile, q.duplicate_loan_ids,
    q.categorical_value_counts, q.late_arrivals, q.score_history_kpi, q.risk_distribution_by_date,
    q.kpi_history_latest, q.serving_row_counts,
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("query", ANALYTICS, ids=lambda f: f.__name__)
def test_no_python_and_no_cartesian(spark, query):
    plan = plan_text(query(spark, data_dir("sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{bad} in plan of {query.__name__}"


def test_report_scan_skips_unused_categories(spark):
    df = q.silver(spark, data_dir("sf0.001"), ("loan_purpose",))
    plan = plan_text(df)
    assert "LoanPurpose" in plan
    assert "Education" not in plan and "MaritalStatus" not in plan


def test_dedup_combines_hot_ids_before_the_shuffle(spark):
    # One made-up id carries a third of all lines.
    from riskbook.operators import cleaning
    from riskbook.schema import BRONZE_SCHEMA
    from tests.test_units import raw_row

    rows = [raw_row("HOT", income=str(100 + i), line=i) for i in range(60)]
    rows += [raw_row(f"K{i}", line=1000 + i) for i in range(120)]
    bronze = cleaning.stamp_ingestion(spark.createDataFrame(rows, BRONZE_SCHEMA))
    silver = cleaning.clean_loans(bronze)
    plan = plan_text(silver)
    assert "partial_max" in plan
    hot = silver.filter("loan_id = 'HOT'").collect()
    assert len(hot) == 1 and hot[0]["income"] == 159.0
