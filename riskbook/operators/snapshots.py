"""The serving store's six summary tables, for one run date or for every stored date.

The store compares text keys without case, accents and trailing spaces, so spellings that a
summary keeps apart are one row there.  One pass over the loans makes partial totals per
combination of the grouping columns; spellings are merged and all summaries are built from them.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskbook.functions.bands import credit_band
from riskbook.functions.measures import defaults, exact_parts, loans, ratio_pct
from riskbook.operators.serving import fold_key, max_id
from riskbook.schema import HIGH_RISK, LOW_RISK, MEDIUM_RISK, RISK_LABELS
from riskbook.sources.serving_tables import SERVING_TABLES
from riskbook.sources.store import materialize

GROUP_KEYS = ("loan_purpose", "employment_type", "credit_score_range", "risk_category")
TEXT_KEYS = ("loan_purpose", "employment_type")
AVERAGED = ("loan_amount", "credit_score", "interest_rate", "dti_ratio", "income", "risk_score")
COUNTED_CATEGORIES = {
    "high_risk_count": HIGH_RISK, "medium_risk_count": MEDIUM_RISK, "low_risk_count": LOW_RISK,
}
# Longest text key the store takes.
KEY_LENGTH = 50

SUMMARY_TABLES = {name: dict(columns) for name, _, columns, part in SERVING_TABLES if part == "run_date"}
SNAPSHOT_COLUMNS = (
    "table_name", "run_date", *GROUP_KEYS, "total_customers", "total_loans", "customer_count", "total_defaults",
    "defaults", "default_rate_pct", "avg_loan_amount", "avg_credit_score", "avg_interest_rate", "avg_dti_ratio",
    "avg_income", "avg_risk_score", "high_risk_count", "medium_risk_count", "low_risk_count",
)
EXPORT_COLUMNS = (
    "table_name", "run_date", "id", "loan_id", *GROUP_KEYS, "age", "income", "loan_amount", "credit_score",
    "months_employed", "num_credit_lines", "interest_rate", "loan_term", "dti_ratio", "education", "marital_status",
    "has_mortgage", "has_dependents", "has_cosigner", "default_flag", "risk_score", *SNAPSHOT_COLUMNS[6:],
    "created_at",
)

# Summaries whose rows the store keys by their grouping columns: (name, text or band column, by category).
KEYED_SUMMARIES = (
    ("loan_default_summary", "loan_purpose", False),
    ("loan_purpose_risk", "loan_purpose", True),
    ("employment_risk_summary", "employment_type", False),
    ("credit_score_risk_summary", "credit_score_range", True),
    ("financial_risk_summary", None, True),
)


def loan_totals(scored: DataFrame, by: tuple = ()) -> DataFrame:
    """Counts and sums per combination of the grouping columns (and ``by``)."""
    sums = []
    for name in AVERAGED:
        exact, large = exact_parts(name)
        sums += [F.sum(exact).alias(f"{name}_exact"), F.sum(large).alias(f"{name}_large"),
                 F.count(name).alias(f"{name}_count")]
    banded = scored.withColumn("credit_score_range", credit_band("credit_score"))
    return banded.groupBy(*by, *GROUP_KEYS).agg(
        F.count(F.lit(1)).alias("rows"), loans().alias("loans"), defaults().alias("defaults"), *sums
    )


def merge_spellings(totals: DataFrame, key: str, by: tuple = ()) -> DataFrame:
    """``key`` in the most frequent spelling of all that the store takes for equal (ties: the
    least in binary order)."""
    spellings = totals.where(F.col(key).isNotNull()).groupBy(*by, key).agg(F.sum("rows").alias("_rows"))
    equal = Window.partitionBy(*by, "_folded").orderBy(F.col("_rows").desc(), F.col(key))
    chosen = spellings.withColumn("_folded", fold_key(key)).select(*by, key, F.first(key).over(equal).alias("_chosen"))
    return totals.join(chosen, [*by, key], "left").withColumn(key, F.col("_chosen")).drop("_chosen")


def measure(name: str) -> Column:
    """A summary column computed from the partial totals."""
    if name in COUNTED_CATEGORIES:
        return F.sum(F.when(F.col("risk_category") == COUNTED_CATEGORIES[name], F.col("rows")).otherwise(0))
    if name == "default_rate_pct":
        return ratio_pct(F.sum("defaults"), F.sum("loans"))
    if name.startswith("avg_"):
        source, places = name.removeprefix("avg_"), 4 if name == "avg_dti_ratio" else 2
        # A count of 13 digits leaves the quotient enough decimals to round correctly.
        count = F.nullif(F.sum(f"{source}_count").cast("decimal(13,0)"), F.lit(0))
        exact = F.round(F.sum(f"{source}_exact") / count, places).cast("double")
        return F.round(exact + F.sum(f"{source}_large") / count.cast("double"), places)
    return F.sum("defaults" if name in ("total_defaults", "defaults") else "loans")


def summary_rows(totals: DataFrame, table: str, by: tuple = ()) -> DataFrame:
    """The rows of one summary table in the store's types, and whether the store takes their key.
    A measure without a value is 0; one that does not fit its type is NULL."""
    types = SUMMARY_TABLES[table]
    keys = [k for k in GROUP_KEYS if k in types]
    measures = [c for c in types if c in SNAPSHOT_COLUMNS and c not in (*keys, "run_date")]
    grouped = totals.groupBy(*by, *keys).agg(*[measure(c).alias(c) for c in measures])
    taken = F.lit(True)
    for key in keys:
        fits = F.col(key).isin(*RISK_LABELS) if key == "risk_category" else F.char_length(key) <= KEY_LENGTH
        taken = taken & F.coalesce(fits, F.lit(False))
    typed = [F.coalesce(F.col(c), F.lit(0)).try_cast(types[c]).alias(c) for c in measures]
    return grouped.select(*by, *keys, *typed, taken.alias("_taken"))


def all_summaries(scored: DataFrame, by: tuple = ()) -> dict[str, DataFrame]:
    """Every summary table's rows (see summary_rows), from one pass over the loans."""
    totals = materialize(loan_totals(scored, by))
    for key in TEXT_KEYS:
        totals = merge_spellings(totals, key, by)
    totals = materialize(totals)
    return {table: summary_rows(totals, table, by) for table in SUMMARY_TABLES}


def stacked(tables: dict[str, DataFrame], columns: tuple) -> DataFrame:
    """The rows of several tables in one; columns that a table lacks are NULL."""
    named = [df.withColumn("table_name", F.lit(name)) for name, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named).select(*columns)


def with_new_ids(rows: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Rows with distinct ids above all existing ones, not contiguous, and their time of creation."""
    start = max_id(existing) if existing is not None else F.lit(0)
    return rows.withColumn("id", start + F.monotonically_increasing_id() + 1).withColumn(
        "created_at", F.current_timestamp())


def export_rows(scored: DataFrame, serving_rows: DataFrame, run_date: _dt.date,
                held: dict[str, DataFrame]) -> DataFrame:
    """The rows to send to each of the seven serving tables for ``run_date``.

    ``serving_rows`` are the scored loans that pass the store's constraints, in its types.
    ``held`` has the rows of tables that are not empty; a table that already holds the date
    gets none.
    """
    day = F.lit(run_date).cast("date")
    tables = {"customer_risk_score": serving_rows.withColumnRenamed("processed_date", "run_date")}
    for name, df in all_summaries(scored).items():
        tables[name] = df.where("_taken").withColumn("run_date", day)
    for name, existing in held.items():
        date_column = "processed_date" if name == "customer_risk_score" else "run_date"
        same_day = existing.where(F.col(date_column) == day).agg(F.count(F.lit(1))).scalar()
        tables[name] = tables[name].where(same_day == 0)
    return stacked({name: with_new_ids(df, held.get(name)) for name, df in tables.items()}, EXPORT_COLUMNS)


def summary_key_violations(scored: DataFrame) -> DataFrame:
    """Summary rows whose key the store would refuse, one row per problem, with their loans.

    ``null_key``: a key column is NULL; ``too_long``: a text key is over KEY_LENGTH characters;
    ``duplicate_key``: another row of the summary has a key that the store takes for equal.
    """
    totals = materialize(loan_totals(scored))
    frames = []
    for summary, key, by_category in KEYED_SUMMARIES:
        keys = [*([key] if key else []), *(["risk_category"] if by_category else [])]
        nothing = F.lit(None).cast("string")
        frames.append(totals.groupBy(*keys).agg(F.sum("loans").alias("loans")).select(
            F.lit(summary).alias("summary"),
            (F.col(key) if key else nothing).alias("group_value"),
            (F.col("risk_category") if by_category else nothing).alias("risk_category"),
            reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys]).alias("_null_key"),
            "loans",
        ))
    rows = reduce(DataFrame.unionByName, frames).withColumn("_folded", fold_key("group_value"))
    equal = F.count(F.lit(1)).over(Window.partitionBy("summary", "_folded", "risk_category", "_null_key"))
    problems = F.array_compact(F.array(
        F.when(F.col("_null_key"), "null_key"),
        F.when(F.char_length("group_value") > KEY_LENGTH, "too_long"),
        F.when(~F.col("_null_key") & (F.col("_equal") > 1), "duplicate_key"),
    ))
    return rows.withColumn("_equal", equal).select(
        "summary", "group_value", "risk_category", F.explode(problems).alias("problem"), "loans")
