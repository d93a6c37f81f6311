"""The serving store's tables: typed definitions, appends by column name,
catalog reports and the export to a relational database over JDBC.

The seven serving tables are declared once here, with their narrowed types
and comments, and created as date-partitioned catalog tables so that a
snapshot date maps to one partition.
"""

from __future__ import annotations

import datetime as _dt
import logging
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

_SUMMARY_DATE = ("run_date", "date")

# Serving tables: (name, comment, columns as (name, type), partition column).
SERVING_TABLES = (
    ("kpi_summary", "Portfolio KPIs, one row per run (re-runs add rows)", (
        ("id", "bigint"), ("total_customers", "bigint"), ("total_defaults", "bigint"),
        ("default_rate_pct", "decimal(6,2)"), ("avg_loan_amount", "decimal(15,2)"),
        ("avg_credit_score", "decimal(8,2)"), ("avg_interest_rate", "decimal(6,2)"),
        ("avg_risk_score", "decimal(6,2)"), ("high_risk_count", "bigint"), ("medium_risk_count", "bigint"),
        ("low_risk_count", "bigint"), ("created_at", "timestamp"), _SUMMARY_DATE,
    ), "run_date"),
    ("customer_risk_score", "Scored loans, one snapshot per processing date", (
        ("id", "bigint"), ("loan_id", "string"), ("age", "smallint"), ("income", "decimal(12,2)"),
        ("loan_amount", "decimal(12,2)"), ("credit_score", "int"), ("months_employed", "int"),
        ("num_credit_lines", "smallint"), ("interest_rate", "decimal(5,2)"), ("loan_term", "int"),
        ("dti_ratio", "decimal(6,4)"), ("education", "string"), ("employment_type", "string"),
        ("marital_status", "string"), ("has_mortgage", "string"), ("has_dependents", "string"),
        ("loan_purpose", "string"), ("has_cosigner", "string"), ("default_flag", "tinyint"),
        ("risk_score", "decimal(6,2)"), ("risk_category", "string"), ("created_at", "timestamp"),
        ("processed_date", "date"),
    ), "processed_date"),
    ("loan_default_analytics", "Default figures per loan purpose", (
        ("id", "bigint"), ("loan_purpose", "string"), ("total_loans", "bigint"), ("total_defaults", "bigint"),
        ("default_rate_pct", "decimal(6,2)"), ("avg_loan_amount", "decimal(15,2)"),
        ("avg_interest_rate", "decimal(6,2)"), ("created_at", "timestamp"), _SUMMARY_DATE,
    ), "run_date"),
    ("loan_purpose_risk", "Loans, average score and defaults per purpose and risk category", (
        ("id", "bigint"), ("loan_purpose", "string"), ("risk_category", "string"), ("customer_count", "bigint"),
        ("avg_risk_score", "decimal(6,2)"), ("defaults", "bigint"), ("created_at", "timestamp"), _SUMMARY_DATE,
    ), "run_date"),
    ("employment_risk_summary", "Default figures, average score and income per employment type", (
        ("id", "bigint"), ("employment_type", "string"), ("total_customers", "bigint"),
        ("total_defaults", "bigint"), ("default_rate_pct", "decimal(6,2)"), ("avg_risk_score", "decimal(6,2)"),
        ("avg_income", "decimal(12,2)"), ("created_at", "timestamp"), _SUMMARY_DATE,
    ), "run_date"),
    ("credit_score_risk_summary", "Loans, defaults and average score per credit band and risk category", (
        ("id", "bigint"), ("credit_score_range", "string"), ("risk_category", "string"),
        ("customer_count", "bigint"), ("total_defaults", "bigint"), ("avg_risk_score", "decimal(6,2)"),
        ("created_at", "timestamp"), _SUMMARY_DATE,
    ), "run_date"),
    ("financial_risk_summary", "Averages and default figures per risk category", (
        ("id", "bigint"), ("risk_category", "string"), ("avg_loan_amount", "decimal(15,2)"),
        ("avg_interest_rate", "decimal(6,2)"), ("avg_dti_ratio", "decimal(8,4)"), ("avg_income", "decimal(12,2)"),
        ("customer_count", "bigint"), ("total_defaults", "bigint"), ("default_rate_pct", "decimal(6,2)"),
        ("created_at", "timestamp"), _SUMMARY_DATE,
    ), "run_date"),
)

# Gold table feeding each serving table (the purpose summary is renamed).
SERVING_SOURCES = {
    "kpi_summary": "kpi_summary",
    "customer_risk_score": "customer_risk_score",
    "loan_default_analytics": "loan_default_summary",
    "loan_purpose_risk": "loan_purpose_risk",
    "employment_risk_summary": "employment_risk_summary",
    "credit_score_risk_summary": "credit_score_risk_summary",
    "financial_risk_summary": "financial_risk_summary",
}


def column_default(name: str, kind: str) -> str:
    """The DEFAULT clause of a serving column: summary measures are 0, created_at is now."""
    if name == "created_at":
        return " DEFAULT current_timestamp()"
    measure = name.startswith(("avg_", "total_")) or name.endswith(("_count", "_pct")) or name == "defaults"
    return f" DEFAULT CAST(0 AS {kind})" if measure else ""


def create_serving_tables(spark: SparkSession, database: str, root: str, recreate: bool = False) -> list[str]:
    """Create the seven typed, date-partitioned serving tables that do not exist yet.

    Existing tables are left as they are, or with ``recreate`` registered anew without rows;
    their files stay.  Returns the created names."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    created = []
    for name, comment, columns, part in SERVING_TABLES:
        if spark.catalog.tableExists(f"{database}.{name}"):
            if not recreate:
                continue
            spark.sql(f"DROP TABLE `{database}`.`{name}`")
        ddl = ", ".join(f"`{c}` {t}{column_default(c, t)}" for c, t in columns)
        spark.sql(
            f"CREATE TABLE `{database}`.`{name}` ({ddl}) USING parquet PARTITIONED BY (`{part}`) "
            f"LOCATION '{root.rstrip('/')}/{name}' COMMENT '{comment}'"
        )
        created.append(name)
    return created


def to_serving_table(df: DataFrame, name: str) -> DataFrame:
    """``df`` in the column order and types of serving table ``name``; columns it
    lacks are left out, so that the table's defaults apply on insertion."""
    columns = {n: cols for n, _, cols, _ in SERVING_TABLES}[name]
    return df.select(*[F.col(c).try_cast(t).alias(c) for c, t in columns if c in df.columns])


def append_rows(df: DataFrame, table: str) -> None:
    """Append ``df`` to a catalog table by column name (``INSERT INTO ... BY NAME``)."""
    view = f"_append_{abs(hash(table))}"
    df.createOrReplaceTempView(view)
    df.sparkSession.sql(f"INSERT INTO {table} BY NAME SELECT * FROM {view}")
    df.sparkSession.catalog.dropTempView(view)


def catalog_report(spark: SparkSession, database: str) -> DataFrame:
    """Table name, format, row count and comment of every table in ``database``,
    sorted by name.  One count per table; the union is a handful of rows."""
    rows = []
    for table in spark.catalog.listTables(database):
        if table.isTemporary:
            continue
        detail = {r[0]: r[1] for r in spark.sql(f"DESCRIBE TABLE EXTENDED `{database}`.`{table.name}`").collect()}
        counted = spark.table(f"`{database}`.`{table.name}`").agg(F.count(F.lit(1)).alias("rows"))
        rows.append(counted.select(
            F.lit(table.name).alias("table_name"), F.lit(detail.get("Provider")).alias("format"), "rows",
            F.lit(detail.get("Comment")).alias("comment"),
        ))
    if not rows:
        return spark.createDataFrame([], "table_name string, format string, rows bigint, comment string")
    return reduce(DataFrame.unionByName, rows).orderBy("table_name")


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One labelled row count per table, stacked as (tbl, rows)."""
    frames = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("tbl"), "rows") for n, df in tables.items()]
    return reduce(DataFrame.unionByName, frames)


def export_jdbc(spark: SparkSession, tables: dict[str, DataFrame], url: str, properties: dict,
                run_date: _dt.date, batch_size: int = 10000, partitions: int = 8) -> DataFrame:
    """Send each gold table for ``run_date`` to its serving table over JDBC.

    A target that already holds rows for the date is refused and nothing is
    sent to it (Spark's JDBC writer appends and has no upsert).  Rows are
    written in batches of ``batch_size`` from at most ``partitions``
    concurrent connections.  Returns (table_name, run_date, refused, rows_sent).
    """
    report = []
    for target, source in SERVING_SOURCES.items():
        date_col = "processed_date" if target == "customer_risk_score" else "run_date"
        probe = f"(SELECT COUNT(*) AS n FROM {target} WHERE {date_col} = DATE '{run_date.isoformat()}') held"
        held = spark.read.jdbc(url, probe, properties=properties).first()[0]
        if held:
            report.append((target, run_date, True, 0))
            continue
        rows = tables[source].withColumn(date_col, F.lit(run_date).cast("date"))
        counted = Observation(f"export_{target}")
        typed = to_serving_table(rows.drop("id"), target).observe(counted, F.count(F.lit(1)).alias("rows"))
        (typed.repartition(partitions).write.option("batchsize", batch_size)
         .jdbc(url, target, mode="append", properties=properties))
        sent = counted.get["rows"]
        log.info("exported %s rows to %s", sent, target)
        report.append((target, run_date, False, sent))
    return spark.createDataFrame(report, "table_name string, run_date date, refused boolean, rows_sent bigint")
