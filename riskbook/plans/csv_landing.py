"""Loading landed CSV files into bronze, and catching up on the days they belong to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskbook.operators import serving
from riskbook.operators.cleaning import rejected_rows
from riskbook.plans import layers
from riskbook.plans.daily import (
    SERVING_QUARANTINE_TABLE,
    SERVING_SCORES_TABLE,
    append_to_bronze,
    daily_batches,
    landing_dates,
    not_yet_loaded,
)
from riskbook.schema import LINEAGE_FIELDS, RAW_FIELDS, SILVER_FIELDS
from riskbook.sources.csv_files import parse_csv_files
from riskbook.sources.landing import landing_date
from riskbook.sources.store import TableStore, materialize

MALFORMED_TABLE = "bronze_malformed_records"
SCORES_TABLE = "daily_scored_loans"


def load_csv_files(files: DataFrame, store: TableStore, at: Column | None = None) -> DataFrame:
    """Append the records of every file (source_file, content) not loaded before to bronze.

    Malformed records go to a quarantine table with file, line and raw text.
    """
    new = not_yet_loaded(files, store)
    records = materialize(parse_csv_files(new))
    malformed = records.where("malformed IS NOT NULL").select("source_file", "line_no", "malformed")
    lines = records.where("malformed IS NULL").select(*RAW_FIELDS, *LINEAGE_FIELDS)
    return append_to_bronze(lines, new.select("source_file"), store, at, {MALFORMED_TABLE: malformed})


def publish_landing_dates(bronze: DataFrame, store: TableStore, days: list) -> DataFrame:
    """Clean, score and publish each landing date among ``days`` as its own run.

    All dates are one plan, keyed by date.  Each date is replaced in every table, also
    when none of its loans passes; rejected applications and loans that break a serving
    constraint go to quarantine tables.  Lines of files without a landing date stay in bronze.
    """
    def write(df: DataFrame, name: str) -> DataFrame:
        return store.replace_partitions(df, name, "processed_date", replaced=days)

    dated = bronze.withColumn("processed_date", landing_date("source_file")).where(F.col("processed_date").isin(days))
    write(rejected_rows(dated, group=("processed_date",)), layers.QUARANTINE_TABLE)
    scored = write(daily_batches(dated), SCORES_TABLE).where(F.col("processed_date").isin(days))
    silver = scored.select(*[c for c in SILVER_FIELDS if c in scored.columns], "processed_date")
    write(silver, layers.SILVER_TABLE)

    violations = serving.constraint_violations(scored)
    write(violations.withColumn("processed_date", landing_date("source_file")), SERVING_QUARANTINE_TABLE)
    batch = serving.serving_scored_rows(serving.without_violations(scored), F.col("processed_date"))
    existing = store.table(SERVING_SCORES_TABLE) if store.exists(SERVING_SCORES_TABLE) else batch
    return write(serving.new_serving_rows(batch, existing), SERVING_SCORES_TABLE)


def refresh_portfolio(landed: DataFrame, files: DataFrame, store: TableStore) -> DataFrame:
    """Score the whole portfolio anew: all of ``landed`` and every CSV file that is not among it.

    Both loads share the bronze table, so a later application replaces an earlier one of
    the same loan, whichever way it landed.  Returns the scored table.
    """
    layers.bronze_ingest(landed, store)
    bronze = load_csv_files(files, store)
    return layers.gold_scoring(layers.silver_clean(bronze, store), store)["customer_risk_score"]


def catch_up(files: DataFrame, store: TableStore) -> DataFrame:
    """Load landed CSV files and publish every date they landed on; the serving table after it."""
    bronze = load_csv_files(files, store)
    return publish_landing_dates(bronze, store, landing_dates(files))
