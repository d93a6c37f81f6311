"""Profiles of the raw landed lines: what the cleaning step is up against.

Per-field profiles unpivot the fields into (field, value) pairs and count
distinct values first, so every later measure is computed once per distinct
value, with map-side combining absorbing hot values such as a placeholder id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskbook.functions.measures import ratio_pct
from riskbook.functions.parsing import parse_integer, parse_number, trim_spaces
from riskbook.schema import RAW_CATEGORY_FIELDS, RAW_FIELDS, RAW_NUMERIC_FIELDS, RAW_NUMERIC_TYPES
from riskbook.sources.landing import landing_date


def _field_values(raw: DataFrame, fields) -> DataFrame:
    """(column_name, raw_value, rows) for every distinct value of each field."""
    long = raw.select(*fields).unpivot([], list(fields), "column_name", "raw_value")
    return long.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))


def raw_column_profile(raw: DataFrame) -> DataFrame:
    """Per raw field: rows, NULLs, blanks, parseable numbers, distinct values,
    longest value (in characters)."""
    # A row of count zero for each field, so that an empty landing still lists them all.
    fields = raw.sparkSession.range(1).select(
        F.explode(F.array(*map(F.lit, RAW_FIELDS))).alias("column_name"),
        F.lit(None).cast("string").alias("raw_value"),
        F.lit(0).cast("bigint").alias("rows"),
    )
    values = _field_values(raw, RAW_FIELDS).unionByName(fields)
    v = F.col("raw_value")
    n = F.col("rows")
    is_numeric = F.col("column_name").isin(*RAW_NUMERIC_FIELDS)
    # Parse each value as its field's silver type (an int field must fit an int).
    int_fields = [f for f in RAW_NUMERIC_FIELDS if RAW_NUMERIC_TYPES[f] == "int"]
    parsed = F.when(F.col("column_name").isin(*int_fields), parse_integer(v)).otherwise(parse_number(v))
    profile = values.groupBy("column_name").agg(
        F.sum(n).alias("rows"),
        F.sum(F.when(v.isNull(), n).otherwise(0)).alias("null_count"),
        F.sum(F.when(v.isNotNull() & (trim_spaces(v) == ""), n).otherwise(0)).alias("blank_count"),
        F.sum(F.when(parsed.isNotNull(), n).otherwise(0)).alias("_parsed"),
        F.count(v).alias("distinct_count"),
        F.max(F.char_length(v)).alias("max_length"),
        F.max(is_numeric).alias("_numeric"),
    )
    order = F.array_position(F.array(*[F.lit(f) for f in RAW_FIELDS]), F.col("column_name"))
    return profile.select(
        "column_name",
        F.col("rows").cast("bigint"),
        F.col("null_count").cast("bigint"),
        F.col("blank_count").cast("bigint"),
        F.when(F.col("_numeric"), F.col("_parsed")).cast("bigint").alias("numeric_count"),
        F.col("distinct_count").cast("bigint"),
        F.col("max_length").cast("int"),
    ).orderBy(order)


def categorical_value_counts(raw: DataFrame) -> DataFrame:
    """Rows per raw value of the seven category fields, with the trimmed form."""
    values = _field_values(raw, RAW_CATEGORY_FIELDS)
    return values.select(
        "column_name", "raw_value", trim_spaces("raw_value").alias("cleaned_value"), F.col("rows").cast("bigint")
    )


def duplicate_loan_ids(raw: DataFrame) -> DataFrame:
    """Ids on two or more landed lines: rows, distinct versions, files, time spread.

    Versions are told apart by 128 bits of hashes, so that the shuffle does not carry every text.
    """
    # A hash passes over NULLs, so it is also told where they are.
    parts = [part for f in RAW_FIELDS for part in (F.col(f), F.col(f).isNull())]
    version = F.struct(F.xxhash64(*parts), F.xxhash64(*reversed(parts)))
    lines = raw.select(F.col("LoanID").alias("loan_id"), version.alias("version"), "source_file", "submitted_at")
    grouped = lines.groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("version").alias("distinct_rows"),
        F.count_distinct("source_file").alias("files"),
        F.min("submitted_at").alias("first_submitted_at"),
        F.max("submitted_at").alias("last_submitted_at"),
    )
    return grouped.filter(F.col("rows") >= 2)


def late_arrivals(raw: DataFrame) -> DataFrame:
    """Per landing date: rows, rows submitted two or more days before the file,
    the largest lag in days, and the late share."""
    lag = F.datediff(landing_date("source_file"), F.to_date("submitted_at"))
    per_day = raw.select(landing_date("source_file").alias("file_date"), lag.alias("lag")).groupBy("file_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("lag") >= 2).alias("late_rows"),
        F.max("lag").cast("int").alias("max_lag_days"),
    )
    return per_day.select("*", ratio_pct("late_rows", "rows").alias("late_pct"))
