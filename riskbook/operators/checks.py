"""Data checks run between layers: (check, expected, actual, passed) rows.

Each check table is built from one or two global aggregates of the layer,
combined through scalar subqueries, so a check costs one scan of the columns
it needs and returns a few rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.functions.parsing import is_finite
from riskbook.operators.cleaning import passes_all_rules
from riskbook.schema import NUMERIC_FIELDS, SILVER_COLUMNS

CHECK_SCHEMA = "check string, expected string, actual string, passed boolean"


def _num(col: Column) -> Column:
    """A number in plain decimal, NULL written as 'null'."""
    return F.coalesce(col.cast("bigint").cast("string"), F.lit("null"))


def _stack(one_row: DataFrame, checks: list[tuple]) -> DataFrame:
    """Unpivot (name, expected, actual[, passed]) SQL expressions of a one-row
    frame; ``passed`` defaults to expected = actual."""
    body = ", ".join(
        f"'{c[0]}', {c[1]}, {c[2]}, {c[3] if len(c) > 3 else f'({c[1]}) = ({c[2]})'}" for c in checks
    )
    return one_row.selectExpr(f"stack({len(checks)}, {body}) AS (`check`, expected, actual, passed)")


def validate_bronze(source: DataFrame, bronze: DataFrame) -> DataFrame:
    """non_empty, row_count_matches_source, lineage_filled."""
    src = source.agg(F.count(F.lit(1)).alias("n")).scalar()
    stats = bronze.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("ingestion_timestamp").isNull() | F.col("source_file").isNull()).alias("no_lineage"),
    ).select(
        _num(F.col("rows")).alias("rows"), _num(src).alias("src"), _num(F.col("no_lineage")).alias("no_lineage"),
        (F.col("rows") > 0).alias("non_empty"),
    )
    # '>0' is a condition, not a value: it passes when the count is positive.
    return _stack(stats, [
        ("non_empty", "'>0'", "rows", "non_empty"),
        ("row_count_matches_source", "src", "rows"),
        ("lineage_filled", "'0'", "no_lineage"),
    ])


def silver_schema_text(df: DataFrame) -> str:
    return ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in df.schema.fields)


DECLARED_SILVER_SCHEMA = ",".join(f"{n}:{t}" for n, t in SILVER_COLUMNS)


def validate_silver(silver: DataFrame) -> DataFrame:
    """no_null_numeric, unique_loan_id, rules_hold, finite_values, schema."""
    present = [c for c in NUMERIC_FIELDS if c in silver.columns]
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in present])
    finite_cols = [c for c in ("income", "loan_amount", "interest_rate", "dti_ratio") if c in silver.columns]
    not_finite = reduce(lambda a, b: a | b, [~F.coalesce(is_finite(c), F.lit(True)) for c in finite_cols])
    stats = silver.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(any_null).alias("nulls"),
        (F.count_distinct("loan_id") + F.max(F.col("loan_id").isNull().cast("int"))).alias("ids"),
        F.count_if(~F.coalesce(passes_all_rules(), F.lit(False))).alias("broken"),
        F.count_if(not_finite).alias("not_finite"),
    ).select(
        _num(F.col("nulls")).alias("nulls"),
        _num(F.col("rows") - F.coalesce(F.col("ids"), F.lit(0))).alias("dups"),
        _num(F.col("broken")).alias("broken"),
        _num(F.col("not_finite")).alias("not_finite"),
        F.lit(DECLARED_SILVER_SCHEMA).alias("declared"),
        F.lit(silver_schema_text(silver)).alias("actual_schema"),
    )
    return _stack(stats, [
        ("no_null_numeric", "'0'", "nulls"),
        ("unique_loan_id", "'0'", "dups"),
        ("rules_hold", "'0'", "broken"),
        ("finite_values", "'0'", "not_finite"),
        ("schema", "declared", "actual_schema"),
    ])


# Grouped gold summaries and their (loans, defaults) columns.
SUMMARY_TOTALS = (
    ("loan_default_summary", "total_loans", "total_defaults"),
    ("loan_purpose_risk", "customer_count", "defaults"),
    ("employment_risk_summary", "total_customers", "total_defaults"),
    ("credit_score_risk_summary", "customer_count", "total_defaults"),
    ("financial_risk_summary", "customer_count", "total_defaults"),
)
GOLD_CHECK_TABLES = (
    "customer_risk_score", "kpi_summary", "loan_default_summary", "loan_purpose_risk",
    "employment_risk_summary", "credit_score_risk_summary", "financial_risk_summary",
)


def validate_gold(spark: SparkSession, tables: dict[str, DataFrame | None]) -> DataFrame:
    """exists:T for the seven gold tables; loans_total:S and defaults_total:S
    comparing each grouped summary's totals with the KPI row.

    ``tables`` maps a gold table name to its DataFrame, or None when missing.
    """
    exists = [(f"exists:{t}", "true", "true" if tables.get(t) is not None else "false") for t in GOLD_CHECK_TABLES]
    frames = [spark.createDataFrame(exists, "check string, expected string, actual string")]
    kpi = tables.get("kpi_summary")
    if kpi is not None:
        kpi_row = kpi.select(_num(F.col("total_customers")).alias("n"), _num(F.col("total_defaults")).alias("d"))
        exp_n = kpi_row.select("n").scalar()
        exp_d = kpi_row.select("d").scalar()
    else:
        exp_n = exp_d = F.lit("null")
    for name, n_col, d_col in SUMMARY_TOTALS:
        df = tables.get(name)
        if df is None:
            act_n = act_d = F.lit("null")
            base = spark.range(1)
        else:
            base = df.agg(F.sum(n_col).alias("n"), F.sum(d_col).alias("d"))
            act_n, act_d = _num(F.col("n")), _num(F.col("d"))
        frames.append(base.select(
            F.lit(f"loans_total:{name}").alias("check"), exp_n.alias("expected"), act_n.alias("actual")))
        frames.append(base.select(
            F.lit(f"defaults_total:{name}").alias("check"), exp_d.alias("expected"), act_d.alias("actual")))
    rows = reduce(DataFrame.unionByName, frames)
    return rows.select("check", "expected", "actual", (F.col("expected") == F.col("actual")).alias("passed"))


def layer_row_counts(bronze: DataFrame, silver: DataFrame, scored: DataFrame) -> DataFrame:
    """Rows per layer: bronze, silver and scored."""
    frames = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("layer"), "rows")
        for name, df in (("bronze", bronze), ("silver", silver), ("scored", scored))
    ]
    return reduce(DataFrame.unionByName, frames)
