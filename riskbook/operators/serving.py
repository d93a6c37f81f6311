"""The serving store's rules: typed snapshot rows, constraint and key
checks, surrogate ids, and the history of published snapshots.

Row ids are assigned like a distributed ``zipWithIndex``: rows are range
sorted by key and checkpointed, each partition's size is counted, and a row's
id is its partition's offset plus its position inside the partition.  No
window ever spans all rows.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from riskbook.functions.measures import defaults, exact_avg, ratio_pct, risk_counts
from riskbook.functions.bands import risk_band_order
from riskbook.schema import RISK_LABELS
from riskbook.sources.store import materialize

# Serving columns of a scored loan and their narrowed types, in table order.
SERVING_SCORE_COLUMNS = (
    ("loan_id", "string"), ("age", "smallint"), ("income", "decimal(12,2)"),
    ("loan_amount", "decimal(12,2)"), ("credit_score", "int"), ("months_employed", "int"),
    ("num_credit_lines", "smallint"), ("interest_rate", "decimal(5,2)"), ("loan_term", "int"),
    ("dti_ratio", "decimal(6,4)"), ("education", "string"), ("employment_type", "string"),
    ("marital_status", "string"), ("has_mortgage", "string"), ("has_dependents", "string"),
    ("loan_purpose", "string"), ("has_cosigner", "string"), ("default_flag", "tinyint"),
    ("risk_score", "decimal(6,2)"), ("risk_category", "string"),
)

# KPI history columns and their stored types.
KPI_HISTORY_TYPES = (
    ("total_customers", "bigint"), ("total_defaults", "bigint"), ("default_rate_pct", "decimal(6,2)"),
    ("avg_loan_amount", "decimal(15,2)"), ("avg_credit_score", "decimal(8,2)"),
    ("avg_interest_rate", "decimal(6,2)"), ("avg_risk_score", "decimal(6,2)"),
    ("high_risk_count", "bigint"), ("medium_risk_count", "bigint"), ("low_risk_count", "bigint"),
)


def serving_scored_rows(scored: DataFrame, run_date: _dt.date | Column, at: Column | None = None) -> DataFrame:
    """Scored loans in serving shape: lineage dropped, doubles narrowed to
    decimals (half up), out-of-range values NULL, processed_date and created_at."""
    cols = [F.col(name).try_cast(kind).alias(name) for name, kind in SERVING_SCORE_COLUMNS]
    return scored.select(
        *cols,
        F.lit(run_date).cast("date").alias("processed_date"),
        (at if at is not None else F.current_timestamp()).alias("created_at"),
    )


def _too_long(col: str, limit: int):
    return col, f"{col}_length", F.char_length(F.col(col)) > limit, F.col(col)


def _out_of_range(col: str, high: int):
    return col, f"{col}_range", ~F.col(col).between(0, high), F.col(col).cast("string")


def _too_wide(col: str, places: int, bound: float):
    rounded = F.abs(F.round(F.col(col), places))
    return col, f"{col}_precision", rounded >= F.lit(bound), F.col(col).cast("string")


def serving_constraints() -> tuple:
    """(column, constraint name, broken-when condition, offending value as text),
    in checking order."""
    return (
        ("loan_id", "loan_id_not_null", F.col("loan_id").isNull(), F.lit(None).cast("string")),
        _too_long("loan_id", 20),
        _out_of_range("age", 255),
        _out_of_range("credit_score", 65535),
        _out_of_range("months_employed", 65535),
        _out_of_range("loan_term", 65535),
        _out_of_range("num_credit_lines", 255),
        _too_wide("income", 2, 1e10),
        _too_wide("loan_amount", 2, 1e10),
        _too_wide("interest_rate", 2, 1e3),
        _too_wide("dti_ratio", 4, 1e2),
        _too_long("education", 50),
        _too_long("employment_type", 50),
        _too_long("loan_purpose", 50),
        _too_long("marital_status", 30),
        _too_long("has_mortgage", 5),
        _too_long("has_dependents", 5),
        _too_long("has_cosigner", 5),
        ("risk_category", "risk_category_enum",
         ~F.coalesce(F.col("risk_category").isin(*RISK_LABELS), F.lit(False)), F.col("risk_category")),
    )


def constraint_violations(scored: DataFrame) -> DataFrame:
    """One row per (scored row, broken serving constraint), checked before
    narrowing: loan_id, source_file, line_no, constraint_name, value."""
    broken = F.array_compact(F.array(*[
        F.when(cond, F.struct(F.lit(name).alias("constraint_name"), value.alias("value")))
        for _, name, cond, value in serving_constraints()
    ]))
    return (
        scored.select("loan_id", "source_file", "line_no", F.explode(broken).alias("v"))
        .select("loan_id", "source_file", "line_no", "v.constraint_name", "v.value")
    )


def without_violations(scored: DataFrame, violations: DataFrame | None = None) -> DataFrame:
    """Scored rows no constraint rejects.  Each row is judged by itself, without a join; where
    ``violations`` are given, the rows they name by file and line are left out instead."""
    if violations is None:
        broken = [F.coalesce(cond, F.lit(False)) for _, _, cond, _ in serving_constraints()]
        return scored.filter(~reduce(lambda a, b: a | b, broken))
    bad = violations.select("source_file", "line_no").distinct()
    return scored.join(bad, ["source_file", "line_no"], "left_anti")


def _fold_key_udf():
    """A vectorised UDF giving the case- and accent-blind form of a key: Unicode
    case folding, canonical decomposition with combining marks dropped, and
    trailing spaces removed.  Spark has no built-in for the folded text itself
    (its collations compare under such rules but return the original), so
    this small helper runs per Arrow batch; it is self-contained so that
    executors need nothing but the standard library to run it."""

    def fold(texts: pd.Series) -> pd.Series:
        import unicodedata

        def one(text):
            decomposed = unicodedata.normalize("NFD", text.casefold())
            return "".join(ch for ch in decomposed if not unicodedata.combining(ch)).rstrip(" ")

        return texts.map(one, na_action="ignore")

    return F.pandas_udf(fold, T.StringType())


def fold_key(col: str) -> Column:
    """The compared form of a serving key.  ASCII keys, which have as many bytes as characters,
    are folded by Spark itself; only the text of others is sent to :func:`_fold_key_udf`."""
    key = F.col(col)
    ascii_only = F.octet_length(key) == F.char_length(key)
    return F.when(ascii_only, F.lower(F.rtrim(key))).otherwise(_fold_key_udf()(F.when(~ascii_only, key)))


def unique_key_violations(batch: DataFrame, existing: DataFrame, run_date: _dt.date) -> DataFrame:
    """Batch rows whose (folded loan_id, processed_date) collides within the
    batch ('within_batch') or, failing that, with a stored row ('existing').

    One grouping counts the batch's and the stored rows of every key, combined on the map
    side; only the keys that collide are joined back to the batch.
    """
    key = ["folded_key", "processed_date"]
    day = F.col("processed_date") == F.lit(run_date).cast("date")
    keyed, stored = (
        rows.filter(F.col("loan_id").isNotNull()).select("loan_id", "processed_date", fold_key("loan_id").alias("folded_key"))
        for rows in (batch, existing.filter(day))
    )
    every = keyed.select(*key, F.lit(1).alias("new")).unionByName(stored.select(*key, F.lit(0).alias("new")))
    colliding = every.groupBy(*key).agg(F.sum("new").alias("new"), F.count(F.lit(1)).alias("held")).filter("new > 0 AND held > 1")
    conflict = F.when(F.col("new") > 1, "within_batch").otherwise("existing")
    return keyed.join(colliding, key).select("loan_id", "processed_date", "folded_key", conflict.alias("conflict"))


def assign_row_ids(rows: DataFrame, order_col: str, start_after: Column) -> DataFrame:
    """Add ``id`` = start_after + the row's 1-based position in ascending
    ``order_col`` order; ids are contiguous.

    Rows are range sorted and checkpointed (so partition contents and order
    are fixed even if a task is retried), each partition is counted, and the
    small table of partition offsets is broadcast back.  A row's position in
    its partition comes from ``monotonically_increasing_id``, whose low 33
    bits are exactly that position.
    """
    ordered = materialize(rows.orderBy(F.col(order_col).asc_nulls_last()))
    with_pos = ordered.select(
        "*",
        F.spark_partition_id().alias("_pid"),
        (F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)).alias("_pos"),
    )
    sizes = with_pos.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"),
    )
    # One row per partition: bounded by the partition count, safe to broadcast.
    joined = with_pos.join(F.broadcast(offsets), "_pid")
    ident = (start_after.cast("bigint") + F.col("_offset") + F.col("_pos") + F.lit(1)).alias("id")
    return joined.select(*rows.columns, ident)


def max_id(existing: DataFrame) -> Column:
    """The largest stored id, 0 when there is none (a scalar subquery)."""
    if "id" not in existing.columns:
        return F.lit(0).cast("bigint")
    return existing.agg(F.coalesce(F.max("id"), F.lit(0)).cast("bigint")).scalar()


def new_serving_rows(batch: DataFrame, existing: DataFrame) -> DataFrame:
    """Batch rows with ids continuing after the largest stored id."""
    return assign_row_ids(batch, "loan_id", max_id(existing))


SERVING_OUTPUT_COLUMNS = [name for name, _ in SERVING_SCORE_COLUMNS] + ["processed_date", "created_at", "id"]


def replace_snapshot(existing: DataFrame, new_rows: DataFrame, run_date: _dt.date) -> DataFrame:
    """The serving table after replacing run_date's snapshot with ``new_rows``."""
    kept = existing.filter(
        F.col("processed_date").isNull() | (F.col("processed_date") != F.lit(run_date).cast("date"))
    )
    return kept.select(*SERVING_OUTPUT_COLUMNS).unionByName(new_rows.select(*SERVING_OUTPUT_COLUMNS))


def merge_scores(existing: DataFrame, batch: DataFrame, run_date: _dt.date, at: Column | None = None) -> DataFrame:
    """The serving table after merging ``batch`` by (loan_id, processed_date):
    matches take the batch values but keep their id; new keys are inserted
    with fresh ids; everything else is unchanged.

    Only stored rows of run_date can match, so only that date is joined, by loan_id; where
    the stored table is bucketed by loan_id, its rows are not shuffled.
    """
    day = F.lit(run_date).cast("date")
    stamp = at if at is not None else F.current_timestamp()
    same_day = existing.filter(F.col("processed_date") == day)
    other_days = existing.filter(F.col("processed_date").isNull() | (F.col("processed_date") != day))
    updated = batch.join(same_day.select("loan_id", "id"), "loan_id", "inner").withColumn("created_at", stamp)
    untouched = same_day.join(batch.select("loan_id"), "loan_id", "left_anti")
    inserted = new_serving_rows(batch.join(same_day.select("loan_id"), "loan_id", "left_anti"), existing)
    inserted = inserted.withColumn("created_at", stamp)
    cols = SERVING_OUTPUT_COLUMNS
    return (
        other_days.select(*cols)
        .unionByName(untouched.select(*cols))
        .unionByName(updated.select(*cols))
        .unionByName(inserted.select(*cols))
    )


def kpi_history_row(kpi: DataFrame, history: DataFrame, run_date: _dt.date, at: Column | None = None) -> DataFrame:
    """The run's KPI row in the history's types, with the next id."""
    measures = [F.col(name).cast(kind).alias(name) for name, kind in KPI_HISTORY_TYPES]
    next_id = (max_id(history) + F.lit(1)).alias("id")
    return kpi.select(
        next_id, *measures, F.lit(run_date).cast("date").alias("run_date"),
        (at if at is not None else F.current_timestamp()).alias("created_at"),
    )


KPI_HISTORY_COLUMNS = ["id"] + [n for n, _ in KPI_HISTORY_TYPES] + ["run_date", "created_at"]


def append_kpi_snapshot(kpi: DataFrame, history: DataFrame, run_date: _dt.date, at: Column | None = None) -> DataFrame:
    """The KPI history with the run's row appended (no key: a re-run adds a row)."""
    return history.select(*KPI_HISTORY_COLUMNS).unionByName(kpi_history_row(kpi, history, run_date, at))


def kpi_history_latest(history: DataFrame) -> DataFrame:
    """The last published KPI row per run date (greatest created_at, NULL
    lowest, then greatest id) and how many re-runs that date had.

    A grouped max over a struct led by the ordering keys, so a date with many
    re-runs is combined map-side like any other.
    """
    rest = [c for c in history.columns if c not in ("created_at", "id", "run_date")]
    best = F.max(F.struct("created_at", "id", *rest)).alias("_b")
    grouped = history.groupBy("run_date").agg(best, (F.count(F.lit(1)) - 1).alias("reruns"))
    cols = ["id", "run_date"] + [n for n, _ in KPI_HISTORY_TYPES] + ["created_at"]
    return grouped.select(*[F.col(f"_b.{c}").alias(c) if c != "run_date" else F.col("run_date") for c in cols],
                          "reruns")


def score_history_kpi(served: DataFrame) -> DataFrame:
    """Portfolio KPIs for every published snapshot date."""
    grouped = served.groupBy("processed_date").agg(
        F.count(F.lit(1)).alias("total_customers"),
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


def risk_distribution_by_date(served: DataFrame) -> DataFrame:
    """Loans and share per risk category for each snapshot date."""
    grouped = served.groupBy("processed_date", "risk_category").agg(F.count(F.lit(1)).alias("loans"))
    # At most a few categories per date: the window spans aggregated rows only.
    day_total = F.sum("loans").over(Window.partitionBy("processed_date"))
    return grouped.select(
        "processed_date", "risk_category", risk_band_order("risk_category").cast("int").alias("band_order"),
        "loans", ratio_pct(F.col("loans"), day_total).alias("share_pct"),
    )


def serving_row_counts(served_scores: DataFrame, served_kpi: DataFrame) -> DataFrame:
    """Rows per stored serving table and snapshot date."""
    scores = served_scores.groupBy(F.col("processed_date").alias("snapshot_date")).agg(
        F.count(F.lit(1)).alias("rows")).select(F.lit("customer_risk_score").alias("table_name"), "snapshot_date", "rows")
    kpi = served_kpi.groupBy(F.col("run_date").alias("snapshot_date")).agg(
        F.count(F.lit(1)).alias("rows")).select(F.lit("kpi_summary").alias("table_name"), "snapshot_date", "rows")
    return scores.unionByName(kpi)


def score_drift_by_date(served: DataFrame) -> DataFrame:
    """Per snapshot date: loans, average score and High Risk share, and how each
    moved since the previous published date (NULL for the first date).

    The per-date rows are aggregated first; the window that looks back one
    date runs over one row per calendar day.
    """
    daily = served.groupBy("processed_date").agg(
        F.count(F.lit(1)).alias("loans"),
        exact_avg("risk_score").alias("avg_risk_score"),
        F.count_if(F.col("risk_category") == "High Risk").alias("_high"),
    ).select("processed_date", "loans", "avg_risk_score", ratio_pct("_high", "loans").alias("high_risk_share_pct"))
    by_date = Window.orderBy("processed_date")
    return daily.select(
        "*",
        F.round(F.col("avg_risk_score") - F.lag("avg_risk_score").over(by_date), 2).alias("avg_score_change"),
        F.round(F.col("high_risk_share_pct") - F.lag("high_risk_share_pct").over(by_date), 2)
        .alias("high_share_change"),
    )
