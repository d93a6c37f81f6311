"""Publishing the six summary tables as dated snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskbook.operators.snapshots import (
    GROUP_KEYS,
    SNAPSHOT_COLUMNS,
    SUMMARY_TABLES,
    all_summaries,
    stacked,
    with_new_ids,
)
from riskbook.sources.serving_tables import create_serving_tables
from riskbook.sources.store import TableStore

REFUSED_GROUPS_TABLE = "serving_refused_groups"


def publish_summary_snapshots(served: DataFrame, store: TableStore, recreate: bool = False) -> DataFrame:
    """Summarise the served loans of each processed_date and store it as that date's snapshot.

    Missing tables are created; existing ones are made anew only with ``recreate``.  Only the
    dates in ``served`` are replaced.  Groups whose key the store refuses go to a quarantine
    table.  Returns the stored rows of all six tables, stacked.
    """
    create_serving_tables(store.spark, store.database, store.root, recreate=recreate)
    dated = served.where("processed_date IS NOT NULL").withColumnRenamed("processed_date", "run_date")
    days = [row.run_date for row in dated.select("run_date").distinct().collect()]
    tables = all_summaries(dated, ("run_date",))
    for name, rows in tables.items():
        taken = with_new_ids(rows.where("_taken"), store.table(name))
        store.replace_partitions(taken, name, "run_date", replaced=days)
    refused = stacked({name: rows.where("NOT _taken") for name, rows in tables.items()},
                      ("table_name", *GROUP_KEYS, "total_customers", "total_loans", "customer_count", "run_date"))
    store.replace_partitions(refused, REFUSED_GROUPS_TABLE, "run_date", replaced=days)
    return stacked({name: store.table(name) for name in SUMMARY_TABLES}, SNAPSHOT_COLUMNS)
