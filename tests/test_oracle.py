"""Every query that has a SQL statement of its result is compared, row for
row, with DuckDB running that statement over the same tables."""

from __future__ import annotations

import pytest

from riskbook import queries as q
from riskbook.operators import duckdb_sql as sql
from tests.conftest import assert_same_rows, data_dir, duckdb_rows

CASES = {
    "kpi_summary": (q.kpi_summary, sql.KPI_SUMMARY_SQL),
    "loan_default_summary": (q.loan_default_summary, sql.LOAN_DEFAULT_SUMMARY_SQL),
    "loan_purpose_risk": (q.loan_purpose_risk, sql.LOAN_PURPOSE_RISK_SQL),
    "employment_risk_summary": (q.employment_risk_summary, sql.EMPLOYMENT_RISK_SUMMARY_SQL),
    "credit_score_risk_summary": (q.credit_score_risk_summary, sql.CREDIT_SCORE_RISK_SUMMARY_SQL),
    "financial_risk_summary": (q.financial_risk_summary, sql.FINANCIAL_RISK_SUMMARY_SQL),
    "kpi_cards": (q.kpi_cards, sql.KPI_CARDS_SQL),
    "risk_distribution": (q.risk_distribution, sql.RISK_DISTRIBUTION_SQL),
    "default_overview": (q.default_overview, sql.DEFAULT_OVERVIEW_SQL),
    "loan_amount_box": (q.loan_amount_box, sql.LOAN_AMOUNT_BOX_SQL),
    "default_by_interest_band": (q.default_by_interest_band, sql.DEFAULT_BY_INTEREST_BAND_SQL),
    "top_risk_loans": (q.top_risk_loans, sql.TOP_RISK_LOANS_SQL),
    "age_risk_matrix": (q.age_risk_matrix, sql.AGE_RISK_MATRIX_SQL),
    "credit_risk_matrix": (q.credit_risk_matrix, sql.CREDIT_RISK_MATRIX_SQL),
    "default_by_education": (q.default_by_education, sql.DEFAULT_BY_EDUCATION_SQL),
    "default_by_marital_status": (q.default_by_marital_status, sql.DEFAULT_BY_MARITAL_STATUS_SQL),
    "mortgage_cosigner_impact": (q.mortgage_cosigner_impact, sql.MORTGAGE_COSIGNER_IMPACT_SQL),
    "score_statistics": (q.score_statistics, sql.SCORE_STATISTICS_SQL),
    "high_vs_low_risk": (q.high_vs_low_risk, sql.HIGH_VS_LOW_RISK_SQL),
    "purpose_default_ranking": (q.purpose_default_ranking, sql.PURPOSE_DEFAULT_RANKING_SQL),
    "feature_bounds": (q.feature_bounds, sql.FEATURE_BOUNDS_SQL),
    "normalized_features": (q.normalized_features, sql.NORMALIZED_FEATURES_SQL),
    "rescaled_scores": (q.rescaled_scores, sql.RESCALED_SCORES_SQL),
    "score_with_configured_factors": (q.score_with_configured_factors, sql.SCORE_WITH_CONFIGURED_FACTORS_SQL),
    "rule_failure_counts": (q.rule_failure_counts, sql.RULE_FAILURE_COUNTS_SQL),
    "layer_row_counts": (q.layer_row_counts, sql.LAYER_ROW_COUNTS_SQL),
    "raw_column_profile": (q.raw_column_profile, sql.RAW_COLUMN_PROFILE_SQL),
    "categorical_value_counts": (q.categorical_value_counts, sql.CATEGORICAL_VALUE_COUNTS_SQL),
    "duplicate_loan_ids": (q.duplicate_loan_ids, sql.DUPLICATE_LOAN_IDS_SQL),
    "late_arrivals": (q.late_arrivals, sql.LATE_ARRIVALS_SQL),
    "rejected_applications": (q.rejected_applications, sql.REJECTED_APPLICATIONS_SQL),
    "score_history_kpi": (q.score_history_kpi, sql.SCORE_HISTORY_KPI_SQL),
    "risk_distribution_by_date": (q.risk_distribution_by_date, sql.RISK_DISTRIBUTION_BY_DATE_SQL),
    "kpi_history_latest": (q.kpi_history_latest, sql.KPI_HISTORY_LATEST_SQL),
    "serving_row_counts": (q.serving_row_counts, sql.SERVING_ROW_COUNTS_SQL),
    "table_row_counts": (q.table_row_counts, sql.TABLE_ROW_COUNTS_SQL),
    "score_drift_by_date": (q.score_drift_by_date, sql.SCORE_DRIFT_BY_DATE_SQL),
    "default_by_loan_term": (q.default_by_loan_term, sql.DEFAULT_BY_LOAN_TERM_SQL),
    "approval_thresholds": (q.approval_thresholds, sql.APPROVAL_THRESHOLDS_SQL),
    "risk_migration_matrix": (q.risk_migration_matrix, sql.RISK_MIGRATION_MATRIX_SQL),
    "score_explanations": (q.score_explanations, sql.SCORE_EXPLANATIONS_SQL),
    "category_corrections": (q.category_corrections, sql.CATEGORY_CORRECTIONS_SQL),
    "high_risk_alerts": (q.high_risk_alerts, sql.HIGH_RISK_ALERTS_SQL),
    "portfolio_turnover": (q.portfolio_turnover, sql.PORTFOLIO_TURNOVER_SQL),
    "point_in_time_features": (q.point_in_time_features, sql.POINT_IN_TIME_FEATURES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, name, folder):
    query, statement = CASES[name]
    where = data_dir(folder)
    actual = query(spark, where).collect()
    expected = duckdb_rows(where, statement)
    assert_same_rows(actual, expected)
