"""The daily run, its backfill, the dashboard refresh and incremental ingest.

Every job is a fixed sequence of Spark writes.  Checks between layers are a
few rows each, so deciding whether to continue costs one small action per
layer.  The backfill scores every landing date in one plan: deduplication
and bounds are keyed by date, never looped over dates on the driver.
"""

from __future__ import annotations

import datetime as _dt
import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.functions.bands import risk_category
from riskbook.functions.measures import defaults, exact_avg, loans, ratio_pct, risk_counts
from riskbook.operators import checks, reports, serving
from riskbook.operators.cleaning import (
    apply_rules,
    complete,
    latest_per_loan,
    parse_loans,
    stamp_ingestion,
)
from riskbook.operators.scoring import raw_score
from riskbook.plans import layers
from riskbook.schema import FEATURES, SILVER_FIELDS
from riskbook.sources.landing import landing_date
from riskbook.sources.store import TableStore

log = logging.getLogger(__name__)

CHECK_COLUMNS = "layer string, check string, expected string, actual string, passed boolean"
SERVING_SCORES_TABLE = "serving_customer_risk_score"
SERVING_QUARANTINE_TABLE = "serving_rejected_scores"
LOADED_FILES_TABLE = "bronze_loaded_files"


def _checked(spark: SparkSession, layer: str, rows: DataFrame, so_far: list) -> bool:
    collected = rows.collect()
    so_far.extend((layer, r["check"], r["expected"], r["actual"], bool(r["passed"])) for r in collected)
    ok = all(r["passed"] for r in collected)
    log.info("%s checks %s", layer, "passed" if ok else "FAILED")
    return ok


def publish_score_snapshot(scored: DataFrame, existing: DataFrame, store: TableStore,
                           run_date: _dt.date) -> DataFrame:
    """Publish ``scored`` as run_date's serving snapshot: violating rows go to a
    quarantine, the rest get ids after the largest existing id, and run_date's
    partition of the serving table is replaced (an empty batch clears it)."""
    violations = serving.constraint_violations(scored)
    store.replace_partition(
        violations.withColumn("processed_date", F.lit(run_date).cast("date")),
        SERVING_QUARANTINE_TABLE, "processed_date", run_date,
    )
    batch = serving.serving_scored_rows(serving.without_violations(scored), run_date)
    new_rows = serving.new_serving_rows(batch, existing)
    return store.replace_partition(new_rows.select(*serving.SERVING_OUTPUT_COLUMNS), SERVING_SCORES_TABLE,
                                   "processed_date", run_date)


def seed_serving_scores(history: DataFrame, store: TableStore) -> DataFrame:
    """Load an existing serving history into the store's serving table, one
    partition per processing date, in a single write."""
    return store.replace_partitions(history.select(*serving.SERVING_OUTPUT_COLUMNS), SERVING_SCORES_TABLE,
                                    "processed_date")


def upsert_scores(scored: DataFrame, store: TableStore, run_date: _dt.date) -> DataFrame:
    """Merge ``scored`` into the serving table by (loan_id, processed_date).

    Violating rows go to the quarantine.  Only run_date's partition can
    change, so the merged rows of that date are written as one new version
    of that partition: updates and inserts become visible together.
    """
    violations = serving.constraint_violations(scored)
    store.replace_partition(
        violations.withColumn("processed_date", F.lit(run_date).cast("date")),
        SERVING_QUARANTINE_TABLE, "processed_date", run_date,
    )
    batch = serving.serving_scored_rows(serving.without_violations(scored), run_date)
    existing = store.table(SERVING_SCORES_TABLE)
    merged = serving.merge_scores(existing, batch, run_date)
    day_rows = merged.filter(F.col("processed_date") == F.lit(run_date).cast("date"))
    return store.replace_partition(day_rows, SERVING_SCORES_TABLE, "processed_date", run_date)


def daily_risk_run(spark: SparkSession, landed: DataFrame, store: TableStore, run_date: _dt.date,
                   existing_scores: DataFrame | None = None, publish: bool = False) -> DataFrame:
    """Bronze, silver and gold for one run date, validating after each layer
    and stopping at the first failed one.  Returns every check row that ran.
    With ``publish``, a fully passing run publishes run_date's snapshot; its ids follow
    those of ``existing_scores``, by default the stored serving table with all its dates."""
    results: list = []
    bronze = layers.bronze_ingest(landed, store)
    if _checked(spark, "bronze", checks.validate_bronze(landed, bronze), results):
        silver = layers.silver_clean(bronze, store)
        if _checked(spark, "silver", checks.validate_silver(silver), results):
            gold = layers.gold_scoring(silver, store)
            passed = _checked(spark, "gold", checks.validate_gold(spark, layers.gold_tables(store)), results)
            if passed and publish:
                existing = existing_scores
                if existing is None:
                    stored = store.exists(SERVING_SCORES_TABLE)
                    existing = store.table(SERVING_SCORES_TABLE) if stored else gold["customer_risk_score"].limit(0)
                publish_score_snapshot(gold["customer_risk_score"], existing, store, run_date)
    return spark.createDataFrame(results, CHECK_COLUMNS)


# The dashboard datasets, each built from the scored portfolio.
DASHBOARD_DATASETS = {
    "kpi_cards": reports.kpi_cards,
    "risk_distribution": reports.risk_distribution,
    "default_overview": reports.default_overview,
    "loan_amount_box": reports.loan_amount_box,
    "default_by_interest_band": reports.default_by_interest_band,
    "top_risk_loans": reports.top_risk_loans,
    "age_risk_matrix": reports.age_risk_matrix,
    "credit_risk_matrix": reports.credit_risk_matrix,
    "default_by_education": reports.default_by_education,
    "default_by_marital_status": reports.default_by_marital_status,
    "mortgage_cosigner_impact": reports.mortgage_cosigner_impact,
    "score_statistics": reports.score_statistics,
    "high_vs_low_risk": reports.high_vs_low_risk,
    "purpose_default_ranking": reports.purpose_default_ranking,
}


def dashboard_refresh(spark: SparkSession, scored: DataFrame, store: TableStore, run_date: _dt.date,
                      workers: int = 4) -> DataFrame:
    """Store every dashboard dataset as run_date's partition of its own table
    (other dates kept) and report (dataset, run_date, rows).

    The datasets are independent small jobs over the same scored rows, so a
    few are written at a time."""
    day = F.lit(run_date).cast("date")

    def write(name: str) -> tuple:
        build = DASHBOARD_DATASETS[name]
        table = store.replace_partition(build(scored).withColumn("run_date", day), f"dashboard_{name}",
                                        "run_date", run_date)
        return name, run_date, table.where(F.col("run_date") == day).count()

    with ThreadPoolExecutor(max_workers=workers) as pool:
        written = list(pool.map(write, DASHBOARD_DATASETS))
    return spark.createDataFrame(written, "dataset string, run_date date, rows bigint")


def daily_batches(bronze: DataFrame) -> DataFrame:
    """Every landing date cleaned and scored as its own batch, in one plan.

    Deduplication is keyed by (landing date, loan id) and the feature bounds
    are one row per landing date, joined back by date.
    """
    parsed = parse_loans(bronze).withColumn("processed_date", landing_date("source_file"))
    deduped = latest_per_loan(parsed, eligible=complete(), group=("processed_date",))
    silver = apply_rules(deduped)
    aggs = []
    for f in FEATURES:
        aggs += [F.min(f).alias(f"{f}_min"), F.max(f).alias(f"{f}_max")]
    # One row per landing date: bounded by the calendar, so broadcast.
    bounds = silver.groupBy("processed_date").agg(F.struct(*aggs).alias("_bounds"))
    joined = silver.join(F.broadcast(bounds), "processed_date")
    score = F.round(raw_score(F.col("_bounds")), 2)
    scored = joined.withColumn("risk_score", score).withColumn("risk_category", risk_category("risk_score"))
    silver_cols = [c for c in SILVER_FIELDS if c != "processed_timestamp"]
    return scored.select(*silver_cols, "risk_score", "risk_category", "processed_date")


def landing_dates(bronze: DataFrame) -> list:
    """The landing dates of a batch, a few hundred a year."""
    dates = bronze.select(landing_date("source_file").alias("day")).where("day is not null").distinct()
    return [row.day for row in dates.collect()]


def backfill_daily_runs(bronze: DataFrame, store: TableStore) -> DataFrame:
    """Score every landing date as its own batch and write one snapshot per date
    (a date's partition is replaced; other dates are kept)."""
    return store.replace_partitions(daily_batches(bronze), "backfill_scores", "processed_date",
                                    replaced=landing_dates(bronze))


def daily_kpis(daily_scored: DataFrame) -> DataFrame:
    """The portfolio KPI row of every processed date."""
    grouped = daily_scored.groupBy("processed_date").agg(
        loans().alias("total_customers"),
        defaults().alias("total_defaults"),
        exact_avg("loan_amount").alias("avg_loan_amount"),
        exact_avg("credit_score").alias("avg_credit_score"),
        exact_avg("interest_rate").alias("avg_interest_rate"),
        exact_avg("risk_score").alias("avg_risk_score"),
        *risk_counts(),
    )
    return grouped.select(
        "processed_date", "total_customers", "total_defaults",
        ratio_pct("total_defaults", "total_customers").alias("default_rate_pct"),
        "avg_loan_amount", "avg_credit_score", "avg_interest_rate", "avg_risk_score",
        "high_risk_count", "medium_risk_count", "low_risk_count",
    )


def backfill_daily_kpi(bronze: DataFrame, store: TableStore) -> DataFrame:
    """One KPI row per landing date, each date scored as its own batch."""
    return store.replace_partitions(daily_kpis(daily_batches(bronze)), "backfill_kpi", "processed_date",
                                    replaced=landing_dates(bronze))


def not_yet_loaded(rows: DataFrame, store: TableStore) -> DataFrame:
    """Rows of files that no finished ingest has loaded.

    The list of loaded files is written before the bronze partition of the same batch, so an
    entry counts once that partition exists; a stopped run leaves nothing that counts.  The
    files of a full load are read from its lines.
    """
    if not store.exists(layers.BRONZE_TABLE):
        return rows
    bronze = store.table(layers.BRONZE_TABLE)
    loaded = bronze.where(F.col("ingest_batch") == layers.FULL_LOAD).select("source_file").distinct()
    if store.exists(LOADED_FILES_TABLE):
        finished = store.partition_values(layers.BRONZE_TABLE, "ingest_batch")
        listed = store.table(LOADED_FILES_TABLE).join(finished, "ingest_batch", "left_semi")
        loaded = loaded.union(listed.select("source_file"))
    return rows.join(loaded, "source_file", "left_anti").select(*rows.columns)


def append_to_bronze(lines: DataFrame, files: DataFrame, store: TableStore, at: Column | None = None,
                     beside: dict[str, DataFrame] | None = None) -> DataFrame:
    """Add ``lines`` to bronze as one batch and remember their ``files`` (source_file).

    Tables ``beside`` it get their rows of the batch first; the bronze partition comes last and
    makes the batch count.
    """
    batch_id = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")

    def write(df: DataFrame, name: str) -> DataFrame:
        return store.replace_partition(df.withColumn("ingest_batch", F.lit(batch_id)), name, "ingest_batch", batch_id)

    for name, df in (beside or {}).items():
        write(df, name)
    write(files.distinct(), LOADED_FILES_TABLE)
    return write(stamp_ingestion(lines, at), layers.BRONZE_TABLE)


def incremental_bronze_ingest(landed: DataFrame, store: TableStore, at: Column | None = None) -> DataFrame:
    """Append every landing file not ingested before, whole, as one commit.

    A file is the set of lines sharing ``source_file``.  A run stopped midway leaves nothing
    visible in bronze, and its files are ingested by the next run.
    """
    new_lines = not_yet_loaded(landed, store)
    return append_to_bronze(new_lines, new_lines.select("source_file"), store, at)
