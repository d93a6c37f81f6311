"""Ready-to-run queries over a folder of tables.

Each function takes a session and the folder holding the tables
(``loan_applications.parquet``, ``served_loan_scores.parquet``, ...) and
returns a lazy DataFrame.  Analytics queries derive bronze, silver and the
scored portfolio from the landed lines on the fly; the job queries write
their tables under a fresh folder of the session's shared checkpoint
location, so repeated runs never overwrite one another.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.operators import (
    checks,
    cleaning,
    corrections,
    drift,
    history,
    policy,
    pricing,
    profiling,
    reports,
    scoring,
    serving,
    snapshots,
    summaries,
)
from riskbook.plans import csv_landing, daily, default_model, layers, monitoring, summary_snapshots
from riskbook.sources.landing import landing_date, read_landed_lines, read_table
from riskbook.sources import serving_tables
from riskbook.sources.store import TableStore, materialize, new_version, shared_root


def landed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The landed application lines."""
    return read_landed_lines(spark, f"{sf_dir.rstrip('/')}/loan_applications.parquet")


def bronze(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Landed lines stamped with this run's ingestion time (not written)."""
    return cleaning.stamp_ingestion(landed(spark, sf_dir))


def silver(spark: SparkSession, sf_dir: str, categories=None) -> DataFrame:
    """Silver rows; ``categories`` narrows the category columns carried."""
    return cleaning.clean_loans(bronze(spark, sf_dir), categories=categories)


def scored(spark: SparkSession, sf_dir: str, categories=None) -> DataFrame:
    """The scored portfolio.  Silver is checkpointed first: the batch bounds and
    the per-loan scores both read it, so cleaning runs once.  Reports pass the
    category columns they group by, and only those are read and shuffled."""
    return scoring.score_loans(materialize(silver(spark, sf_dir, categories)))


def run_store(spark: SparkSession, buckets: dict | None = None) -> TableStore:
    """A table store in a new folder under the shared checkpoint location, with
    its own catalog database, so that runs never touch one another's tables."""
    version = new_version()
    return TableStore(spark, f"{shared_root(spark)}/riskbook/{version}", f"riskbook_{version.replace('-', '_')}",
                      buckets=buckets)


# Gold summaries -------------------------------------------------------------

def kpi_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One portfolio row: loans, defaults, default rate, four averages, loans per category."""
    return summaries.kpi_summary(scored(spark, sf_dir, ()))


def loan_default_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per loan purpose: loans, defaults, default rate, average amount and rate."""
    return summaries.loan_default_summary(scored(spark, sf_dir, ("loan_purpose",)))


def loan_purpose_risk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per loan purpose and risk category: loans, average score and defaults."""
    return summaries.loan_purpose_risk(scored(spark, sf_dir, ("loan_purpose",)))


def employment_risk_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per employment type: loans, defaults, default rate, average score and income."""
    return summaries.employment_risk_summary(scored(spark, sf_dir, ("employment_type",)))


def credit_score_risk_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per credit score band and risk category: loans, defaults and average score."""
    return summaries.credit_score_risk_summary(scored(spark, sf_dir, ()))


def financial_risk_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per risk category: average amount, rate, debt-to-income and income; loans, defaults, rate."""
    return summaries.financial_risk_summary(scored(spark, sf_dir, ()))


# Dashboard datasets ---------------------------------------------------------

def kpi_cards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The nine executive-summary cards as (metric, card_order, value)."""
    return reports.kpi_cards(scored(spark, sf_dir, ()))


def risk_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Loans and share per risk category."""
    return reports.risk_distribution(scored(spark, sf_dir, ()))


def default_overview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count and share of defaulted and performing loans."""
    return reports.default_overview(scored(spark, sf_dir, ()))


def loan_amount_box(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Loan-amount box plot per default flag, with exact quartiles."""
    return reports.loan_amount_box(scored(spark, sf_dir, ()))


def loan_amount_box_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Loan-amount box plot per default flag, quartiles from a bounded-memory sketch."""
    return reports.loan_amount_box_approx(scored(spark, sf_dir, ()))


def default_by_interest_band(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Loans, defaults and default rate per interest-rate band."""
    return reports.default_by_interest_band(scored(spark, sf_dir, ()))


def top_risk_loans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten highest-scoring loans."""
    return reports.top_risk_loans(scored(spark, sf_dir, ("loan_purpose",)))


def age_risk_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Loans by age group and risk category; six rows, empty cells 0."""
    return reports.age_risk_matrix(scored(spark, sf_dir, ()))


def credit_risk_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Loans by credit score band and risk category; five rows, empty cells 0."""
    return reports.credit_risk_matrix(scored(spark, sf_dir, ()))


def default_by_education(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Loans, defaults and default rate per education level."""
    return reports.default_by_education(scored(spark, sf_dir, ("education",)))


def default_by_marital_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Loans, defaults, default rate and share of all defaults per marital status."""
    return reports.default_by_marital_status(scored(spark, sf_dir, ("marital_status",)))


def mortgage_cosigner_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Default figures by mortgage, by co-signer and by both."""
    return reports.mortgage_cosigner_impact(scored(spark, sf_dir, ("has_mortgage", "has_cosigner")))


def score_statistics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows, mean, sample standard deviation and range of the score."""
    return reports.score_statistics(scored(spark, sf_dir, ()))


def high_vs_low_risk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """High versus Low Risk averages of amount, rate and income, in percent."""
    return reports.high_vs_low_risk(scored(spark, sf_dir, ()))


def purpose_default_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Loan purposes ranked by default rate, highest and lowest flagged."""
    return reports.purpose_default_ranking(scored(spark, sf_dir, ("loan_purpose",)))


# Scoring --------------------------------------------------------------------

def feature_bounds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Minimum and maximum of the six scoring features over silver."""
    return scoring.feature_bounds(silver(spark, sf_dir, ()))


def normalized_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each silver loan's six features scaled to 0-1 against the batch bounds."""
    return scoring.normalized_features(silver(spark, sf_dir, ()))


def rescaled_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores divided by the batch's highest raw score, times 100, then categorised."""
    return scoring.rescaled_scores(silver(spark, sf_dir, ()))


def score_with_configured_factors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores and categories from the weight and band configuration tables."""
    return scoring.score_with_configuration(
        silver(spark, sf_dir, ()), read_table(spark, sf_dir, "score_factors"), read_table(spark, sf_dir, "risk_bands")
    )


# Cleaning and profiling -----------------------------------------------------

def rejected_applications(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every landed line that does not reach silver, with the first reason; written as the
    quarantine table alongside silver."""
    store = run_store(spark)
    layers.silver_clean(bronze(spark, sf_dir), store, quarantine=True)
    return store.table(layers.QUARANTINE_TABLE)


def rule_failure_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per value rule, how many deduplicated loans break it."""
    return cleaning.rule_failure_counts(cleaning.deduplicated_loans(bronze(spark, sf_dir)))


def raw_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per raw field: NULLs, blanks, parseable numbers, distinct values, longest value."""
    return profiling.raw_column_profile(landed(spark, sf_dir))


def duplicate_loan_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ids landed on two or more lines, with versions, files and time spread."""
    return profiling.duplicate_loan_ids(landed(spark, sf_dir))


def categorical_value_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows per raw value of the seven category fields, with the trimmed form."""
    return profiling.categorical_value_counts(landed(spark, sf_dir))


def late_arrivals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per landing date: rows, late rows, largest lag and late share."""
    return profiling.late_arrivals(landed(spark, sf_dir))


def layer_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows in bronze, silver and the scored table."""
    b = bronze(spark, sf_dir)
    s = cleaning.clean_loans(b)
    return checks.layer_row_counts(b, s, scoring.score_loans(s))


def validate_bronze(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Checks of the bronze layer against the landed lines."""
    return checks.validate_bronze(landed(spark, sf_dir), bronze(spark, sf_dir))


def validate_silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Checks of the silver layer: NULLs, unique ids, rules, finite values, schema."""
    return checks.validate_silver(silver(spark, sf_dir))


# Layer jobs (write and register tables) --------------------------------------

def bronze_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and register bronze; the table as written."""
    return layers.bronze_ingest(landed(spark, sf_dir), run_store(spark)).drop("ingest_batch")


def silver_clean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and register bronze and silver; the silver table as written."""
    store = run_store(spark)
    b = layers.bronze_ingest(landed(spark, sf_dir), store)
    return layers.silver_clean(b, store)


def gold_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and register bronze, silver and the seven gold tables; the scored table."""
    store = run_store(spark)
    b = layers.bronze_ingest(landed(spark, sf_dir), store)
    s = layers.silver_clean(b, store)
    return layers.gold_scoring(s, store)["customer_risk_score"]


def validate_gold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the gold layer, then check it: tables exist, summaries add up to the KPI row."""
    store = run_store(spark)
    b = layers.bronze_ingest(landed(spark, sf_dir), store)
    s = layers.silver_clean(b, store)
    layers.gold_scoring(s, store)
    return checks.validate_gold(spark, layers.gold_tables(store))


# Serving ---------------------------------------------------------------------

def run_date(spark: SparkSession, sf_dir: str):
    """The run date of a batch: its latest landing date (one aggregated value)."""
    return landed(spark, sf_dir).agg(F.max(landing_date("source_file"))).first()[0]


def served_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stored serving history of scored loans."""
    return read_table(spark, sf_dir, "served_loan_scores")


def served_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stored history of published KPI rows."""
    return read_table(spark, sf_dir, "served_kpi_summary")


def serving_scored_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scored loans in serving shape and types for the run date."""
    return serving.serving_scored_rows(scored(spark, sf_dir), run_date(spark, sf_dir))


def constraint_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scored loans the serving constraints would reject, one row per broken constraint."""
    return serving.constraint_violations(scored(spark, sf_dir))


def unique_key_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Batch rows whose case- and accent-blind serving key collides."""
    day = run_date(spark, sf_dir)
    batch = serving.serving_scored_rows(scored(spark, sf_dir), day)
    return serving.unique_key_violations(batch, served_scores(spark, sf_dir), day)


def assign_row_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Surrogate ids for the run's serving rows, continuing after the largest stored id."""
    day = run_date(spark, sf_dir)
    batch = serving.serving_scored_rows(scored(spark, sf_dir), day).filter(F.col("loan_id").isNotNull())
    with_ids = serving.new_serving_rows(batch.select("loan_id", "processed_date"), served_scores(spark, sf_dir))
    return with_ids.select("id", "loan_id", "processed_date")


def _seeded_store(spark: SparkSession, sf_dir: str, buckets: int = 0) -> tuple[TableStore, DataFrame]:
    """A run store whose serving table starts as the stored serving history, in ``buckets`` by loan."""
    store = run_store(spark, {daily.SERVING_SCORES_TABLE: ("loan_id", buckets)} if buckets else None)
    return store, daily.seed_serving_scores(served_scores(spark, sf_dir), store)


def publish_score_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The serving table after publishing this batch as the latest landing
    date's snapshot (violations quarantined, that date replaced)."""
    day = run_date(spark, sf_dir)
    store, existing = _seeded_store(spark, sf_dir)
    table = daily.publish_score_snapshot(scored(spark, sf_dir), existing, store, day)
    return table.select(*serving.SERVING_OUTPUT_COLUMNS)


def serving_score_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The serving table after merging this batch into the latest landing date."""
    day = run_date(spark, sf_dir)
    store, _ = _seeded_store(spark, sf_dir, buckets=8)
    return daily.upsert_scores(scored(spark, sf_dir), store, day).select(*serving.SERVING_OUTPUT_COLUMNS)


def append_kpi_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The KPI history with this run's row appended."""
    return serving.append_kpi_snapshot(
        summaries.kpi_summary(scored(spark, sf_dir, ())), served_kpis(spark, sf_dir), run_date(spark, sf_dir)
    )


def kpi_history_latest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The last published KPI row per run date, with its re-run count."""
    return serving.kpi_history_latest(served_kpis(spark, sf_dir))


def score_history_kpi(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Portfolio KPIs for every published snapshot date."""
    return serving.score_history_kpi(served_scores(spark, sf_dir))


def risk_distribution_by_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Loans and share per risk category for every snapshot date."""
    return serving.risk_distribution_by_date(served_scores(spark, sf_dir))


def serving_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows of the stored serving tables per snapshot date."""
    return serving.serving_row_counts(served_scores(spark, sf_dir), served_kpis(spark, sf_dir))


# Daily runs, backfills and refreshes -------------------------------------------

def daily_risk_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole daily job for the latest landing date, publishing on success."""
    store, existing = _seeded_store(spark, sf_dir)
    return daily.daily_risk_run(
        spark, landed(spark, sf_dir), store, run_date(spark, sf_dir), existing_scores=existing, publish=True
    )


def dashboard_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store every dashboard dataset as the latest landing date's snapshot; rows written per dataset."""
    store = run_store(spark)
    portfolio = materialize(scored(spark, sf_dir))
    return daily.dashboard_refresh(spark, portfolio, store, run_date(spark, sf_dir))


def backfill_daily_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every landing date cleaned and scored as its own batch, one snapshot per date."""
    table = daily.backfill_daily_runs(bronze(spark, sf_dir), run_store(spark))
    return table.select(*[c for c in table.columns if c != "processed_date"], "processed_date")


def backfill_daily_kpi(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The KPI row of every landing date, each scored as its own batch."""
    table = daily.backfill_daily_kpi(bronze(spark, sf_dir), run_store(spark))
    return table.select("processed_date", *[c for c in table.columns if c != "processed_date"])


def incremental_bronze_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Two incremental runs over the landing files: the second finds every file
    already ingested and adds nothing, so the table ends as one full load."""
    store = run_store(spark)
    daily.incremental_bronze_ingest(landed(spark, sf_dir), store)
    table = daily.incremental_bronze_ingest(landed(spark, sf_dir), store)
    return table.select(*landed(spark, sf_dir).columns, "ingestion_timestamp")


# Streams -----------------------------------------------------------------------


def _stream_store(spark: SparkSession) -> tuple[TableStore, str]:
    store = run_store(spark)
    return store, f"{store.root}/_checkpoints"


# Catalog and serving-table reports ---------------------------------------------

def catalog_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build bronze, silver and gold for the folder, then list the run's tables
    with format, row count and comment."""
    store = run_store(spark)
    b = layers.bronze_ingest(landed(spark, sf_dir), store)
    layers.gold_scoring(layers.silver_clean(b, store), store)
    return serving_tables.catalog_report(spark, store.database)


def table_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Row count of each of the seven serving tables, once the summaries of all served loans are published."""
    store = run_store(spark)
    summary_snapshots.publish_summary_snapshots(served_scores(spark, sf_dir), store)
    given = {"customer_risk_score": served_scores(spark, sf_dir), "kpi_summary": served_kpis(spark, sf_dir)}
    return serving_tables.table_row_counts({
        name: given[name] if name in given else store.table(name) for name in serving_tables.SERVING_SOURCES
    })


# Further portfolio views -------------------------------------------------------

def score_drift_by_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per snapshot date, average score and High Risk share and their change since the previous date."""
    return serving.score_drift_by_date(served_scores(spark, sf_dir))


def default_by_loan_term(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Loans, defaults and default rate per loan term."""
    return reports.default_by_loan_term(scored(spark, sf_dir, ()))


def approval_thresholds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per minimum credit score, approved loans and amount, and defaults taken and avoided."""
    return policy.approval_thresholds(silver(spark, sf_dir, ()))


def risk_migration_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Moves between risk categories from one published snapshot of a loan to its next."""
    return policy.risk_migration_matrix(served_scores(spark, sf_dir))


def score_explanations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every loan's score with the points each factor adds compared with the average loan."""
    return policy.score_explanations(materialize(silver(spark, sf_dir, ())))


# CSV landing ---------------------------------------------------------------------

def csv_landing_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bronze after loading the landed CSV files; malformed records are quarantined."""
    table = csv_landing.load_csv_files(read_table(spark, sf_dir, "landing_files"), run_store(spark))
    return table.drop("ingest_batch")


def csv_catch_up_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The serving table after loading the landed CSV files and publishing each of their dates."""
    store, _ = _seeded_store(spark, sf_dir)
    table = csv_landing.catch_up(read_table(spark, sf_dir, "landing_files"), store)
    return table.select(*serving.SERVING_OUTPUT_COLUMNS)


# Summary tables of the serving store ----------------------------------------------

def publish_summary_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The six summary tables for every date with served loans, stacked."""
    return summary_snapshots.publish_summary_snapshots(served_scores(spark, sf_dir), run_store(spark))


def serving_export_rows(spark: SparkSession, sf_dir: str, day: dt.date = dt.date(2026, 4, 1)) -> DataFrame:
    """The rows that an export for ``day`` sends to the seven serving tables."""
    portfolio = materialize(scored(spark, sf_dir))
    sound = serving.without_violations(portfolio)
    held = {"customer_risk_score": served_scores(spark, sf_dir), "kpi_summary": served_kpis(spark, sf_dir)}
    return snapshots.export_rows(portfolio, serving.serving_scored_rows(sound, day), day, held)


def summary_key_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows of the grouped summaries that the serving tables' keys would refuse."""
    return snapshots.summary_key_violations(scored(spark, sf_dir, ("loan_purpose", "employment_type")))


# Prediction ------------------------------------------------------------------------

def default_prediction_model(spark: SparkSession, sf_dir: str, split: dt.date = dt.date(2026, 3, 1)) -> DataFrame:
    """Chance of default of loans submitted from ``split`` on, learnt from earlier ones."""
    return default_model.train_and_predict(materialize(silver(spark, sf_dir)), split, run_store(spark))


def default_chance_by_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per risk score, a chance of default that never falls as the score rises."""
    return pricing.default_chance_by_score(scored(spark, sf_dir, ()))


# Watching the portfolio --------------------------------------------------------------

def category_corrections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Category values that are probably misspelt, each with the value it was meant to be."""
    return corrections.category_corrections(landed(spark, sf_dir))


def load_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far each feature's and the score's distribution moved from one landing day to the next."""
    return drift.load_drift(materialize(daily.daily_batches(bronze(spark, sf_dir)).where("processed_date IS NOT NULL")))


def high_risk_alerts(spark: SparkSession, sf_dir: str, day: dt.date = dt.date(2026, 4, 1)) -> DataFrame:
    """Loans that have newly become High Risk, with their previous standing and the main reason."""
    portfolio = materialize(silver(spark, sf_dir, ()))
    return monitoring.raise_high_risk_alerts(portfolio, served_scores(spark, sf_dir), run_store(spark), day)


def restate_kpi_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The published KPI history with a corrected row for every date that was missing or wrong."""
    store = run_store(spark)
    monitoring.load_kpi_history(served_kpis(spark, sf_dir), store)
    return monitoring.restate_kpis(served_scores(spark, sf_dir), store)


def loan_amount_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Box-plot figures of loan amounts over the last 7, 30 and 90 days, for every snapshot date."""
    store = run_store(spark)
    monitoring.summarise_dates(served_scores(spark, sf_dir), store)
    return monitoring.loan_amount_trend(store)


def portfolio_turnover(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Loans that stayed, left and entered between any two snapshot dates."""
    store = run_store(spark)
    monitoring.summarise_dates(served_scores(spark, sf_dir), store)
    return monitoring.portfolio_turnover(store)


def point_in_time_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every published score with the application as known on its date and the outcome learnt later."""
    return history.point_in_time_features(served_scores(spark, sf_dir), landed(spark, sf_dir))


def portfolio_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All loans scored together after newly landed CSV files joined the fully loaded bronze table."""
    return csv_landing.refresh_portfolio(landed(spark, sf_dir), read_table(spark, sf_dir, "landing_files"), run_store(spark))
