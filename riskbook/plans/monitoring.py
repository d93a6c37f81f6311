"""Jobs that watch the published portfolio: alerts, corrected KPIs, and summaries per date."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskbook.operators import trends
from riskbook.operators.policy import score_explanations
from riskbook.operators.serving import KPI_HISTORY_COLUMNS, KPI_HISTORY_TYPES, kpi_history_latest, score_history_kpi
from riskbook.schema import HIGH_RISK
from riskbook.sources.serving_tables import append_rows, create_serving_tables
from riskbook.sources.store import TableStore, materialize

ALERTS_TABLE = "high_risk_alerts"
KPI_TABLE = "kpi_summary"
AMOUNT_SUMMARIES_TABLE = "daily_amount_summaries"
LOAN_SETS_TABLE = "daily_loan_sets"


def new_high_risk_loans(silver: DataFrame, served: DataFrame, run_date: _dt.date) -> DataFrame:
    """Loans that score High Risk now and did not in their last snapshot before ``run_date``, or had none."""
    day = F.lit(run_date).cast("date")
    latest = served.where(F.col("processed_date") < day).groupBy("loan_id").agg(
        F.max(F.struct("processed_date", "id", "risk_category", "risk_score")).alias("previous"))
    current = score_explanations(silver, keep=("loan_amount",)).where(
        (F.col("risk_category") == HIGH_RISK) & F.col("loan_id").isNotNull())
    change = F.round(F.col("risk_score") - F.col("previous.risk_score").cast("double"), 2)
    return current.join(latest, "loan_id", "left").where(~F.col("previous.risk_category").eqNullSafe(HIGH_RISK)).select(
        "loan_id", "loan_amount", "risk_score",
        F.col("previous.processed_date").alias("previous_date"),
        F.col("previous.risk_category").alias("previous_category"),
        F.col("previous.risk_score").alias("previous_score"),
        change.alias("score_change"), "main_factor",
    )


def raise_high_risk_alerts(silver: DataFrame, served: DataFrame, store: TableStore, run_date: _dt.date) -> DataFrame:
    """Store the alerts of ``run_date`` in place of those of an earlier run of that date, and return them."""
    alerts = new_high_risk_loans(silver, served, run_date).withColumn("run_date", F.lit(run_date).cast("date"))
    table = store.replace_partition(alerts, ALERTS_TABLE, "run_date", run_date)
    return table.where(F.col("run_date") == F.lit(run_date).cast("date")).drop("run_date")


def restate_kpis(served: DataFrame, store: TableStore) -> DataFrame:
    """Append a right row to the stored KPI history for every date whose last one is missing or wrong.

    Rows are appended by column name: those columns that a restated row does not bring
    take the table's defaults.  Returns the history, with ``restated`` true for the new rows.
    """
    history = store.table(KPI_TABLE)
    names = [name for name, _ in KPI_HISTORY_TYPES]
    # The store's types round half up; a measure without a value, or too large for its type, is 0.
    true = score_history_kpi(served).where("processed_date IS NOT NULL").select(
        F.col("processed_date").alias("run_date"),
        *[F.coalesce(F.col(name).try_cast(kind), F.lit(0).cast(kind)).alias(name) for name, kind in KPI_HISTORY_TYPES])
    published = kpi_history_latest(history).select("run_date", F.struct(*names).alias("published"))
    wrong = true.join(published, "run_date", "left").where(~F.struct(*names).eqNullSafe(F.col("published")))
    last = history.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    # One row per date.
    restated = materialize(wrong.select((F.row_number().over(Window.orderBy("run_date")) + F.lit(last)).alias("id"), *names, "run_date"))
    append_rows(restated, store.qualified(KPI_TABLE))
    return store.table(KPI_TABLE).select(*KPI_HISTORY_COLUMNS, (F.col("id") > F.lit(last)).alias("restated"))


def load_kpi_history(history: DataFrame, store: TableStore) -> DataFrame:
    """Take an existing KPI history into the store's own table."""
    create_serving_tables(store.spark, store.database, store.root)
    return store.replace_partitions(history, KPI_TABLE, "run_date")


def summarise_dates(served: DataFrame, store: TableStore) -> None:
    """Store the summaries of every date in ``served``; those of other dates stay."""
    days = [row.processed_date for row in served.select("processed_date").distinct().collect()]
    store.replace_partitions(trends.amount_summaries(served), AMOUNT_SUMMARIES_TABLE, "processed_date", replaced=days)
    store.replace_partitions(trends.loan_sets(served), LOAN_SETS_TABLE, "processed_date", replaced=days)


def loan_amount_trend(store: TableStore) -> DataFrame:
    """Box-plot figures over the last 7, 30 and 90 days before each date, from the stored summaries."""
    return trends.amount_trend(store.table(AMOUNT_SUMMARIES_TABLE))


def portfolio_turnover(store: TableStore) -> DataFrame:
    """Loans that stayed, left and entered between any two dates, from the stored summaries."""
    return trends.turnover(store.table(LOAN_SETS_TABLE))
