"""The three layer jobs: bronze, silver and gold.

Each job reads its input, builds one declarative plan, writes the result as
a new table version and registers it.  Gold aggregates from the stored scored
table rather than re-deriving it, so the six summaries scan one narrow
columnar table instead of replaying cleaning and scoring six times.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskbook.operators.cleaning import clean_loans, rejected_rows, stamp_ingestion
from riskbook.operators.scoring import score_loans
from riskbook.operators.summaries import GOLD_SUMMARIES
from riskbook.sources.store import TableStore

log = logging.getLogger(__name__)

BRONZE_TABLE = "bronze_loan_applications"
# Bronze is kept in one partition per load; a full load is always this one.
FULL_LOAD = "full"
SILVER_TABLE = "silver_loans"
QUARANTINE_TABLE = "silver_rejected_applications"


def gold_table_name(name: str) -> str:
    return f"gold_{name}"


def bronze_ingest(landed: DataFrame, store: TableStore, at: Column | None = None) -> DataFrame:
    """Land raw lines as bronze: every line kept as text, with one ingestion time.

    Replaces all that bronze held, and logs the rows ingested.  Later files can be added to
    the same table; ``ingest_batch`` tells the loads apart."""
    earlier = store.partition_values(BRONZE_TABLE, "ingest_batch").collect() if store.exists(BRONZE_TABLE) else []
    rows = stamp_ingestion(landed, at).withColumn("ingest_batch", F.lit(FULL_LOAD))
    store.replace_partition(rows, BRONZE_TABLE, "ingest_batch", FULL_LOAD, count_rows=True)
    log.info("bronze: %s rows ingested", store.last_count)
    return store.drop_partitions(BRONZE_TABLE, "ingest_batch", [r[0] for r in earlier if r[0] != FULL_LOAD])


def silver_clean(bronze: DataFrame, store: TableStore, at: Column | None = None,
                 quarantine: bool = False) -> DataFrame:
    """Clean bronze into silver and register it; optionally write the rejected
    rows, with their reasons, to a quarantine table alongside (bronze must then be
    read from Parquet files)."""
    table = store.replace(clean_loans(bronze, at), SILVER_TABLE, count_rows=True)
    log.info("silver: %s rows survive cleaning", store.last_count)
    if quarantine:
        store.replace(rejected_rows(bronze, in_files=True), QUARANTINE_TABLE, count_rows=True)
    return table


def write_all(store: TableStore, frames: dict[str, DataFrame], workers: int = 4) -> dict[str, DataFrame]:
    """Write independent tables concurrently.  Each is a small job on its own,
    so running a few at once keeps the cluster busy instead of waiting on
    one job's scheduling and commit at a time."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = {name: pool.submit(store.replace, df, name) for name, df in frames.items()}
        return {name: future.result() for name, future in futures.items()}


def gold_scoring(silver: DataFrame, store: TableStore) -> dict[str, DataFrame]:
    """Score silver against its own bounds, write the scored table, then the six
    summaries from the stored scored table; all seven are registered."""
    scored = store.replace(score_loans(silver), gold_table_name("customer_risk_score"))
    written = write_all(store, {gold_table_name(n): build(scored) for n, build in GOLD_SUMMARIES.items()})
    tables = {"customer_risk_score": scored}
    tables.update({name: written[gold_table_name(name)] for name in GOLD_SUMMARIES})
    return tables


def gold_tables(store: TableStore) -> dict[str, DataFrame | None]:
    """The registered gold tables by short name; None where one is missing."""
    names = ["customer_risk_score", *GOLD_SUMMARIES]
    return {n: (store.table(gold_table_name(n)) if store.exists(gold_table_name(n)) else None) for n in names}
