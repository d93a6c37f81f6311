"""Reading landed application lines.

Landing data is read with a declared all-text schema: nothing is inferred, so
a junk value in one file can never change a column's type for every file,
and no extra pass over the data is spent on inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.schema import BRONZE_SCHEMA, LINEAGE_FIELDS, RAW_FIELDS
from riskbook.sources.csv_splits import read_csv_splits


def read_landed_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landed lines already carrying their file and line number (18 text fields,
    ``submitted_at``, ``source_file``, ``line_no``), as a columnar table."""
    df = spark.read.format(fmt).load(path)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in BRONZE_SCHEMA.fields])


def read_landing_files(spark: SparkSession, path: str) -> DataFrame:
    """The files of a landing folder, one a row: source_file and its whole text as content."""
    files = spark.read.text(path, wholetext=True)
    return files.select(F.col("_metadata.file_path").alias("source_file"), F.col("value").alias("content"))


def read_landing_csv(spark: SparkSession, path: str) -> DataFrame:
    """The well-formed records of headed CSV files, every field as text, with file and line.

    White space, case and quotes inside values are kept; an unquoted empty field is NULL.
    Many tasks share a large file.
    """
    records = read_csv_splits(spark, path)
    return records.where("malformed IS NULL").select(*RAW_FIELDS, *LINEAGE_FIELDS)


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """A table stored as ``<folder>/<name>.parquet``; wall-clock timestamps are
    read as timestamps in the session time zone (UTC for this library)."""
    df = spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")
    return df.select(*[
        F.col(f.name).cast("timestamp").alias(f.name) if f.dataType.typeName() == "timestamp_ntz" else F.col(f.name)
        for f in df.schema.fields
    ])


def landing_date(source_file_col: str = "source_file"):
    """The file date after ``dt=`` in a landing path, as a date."""
    text = F.regexp_extract(F.col(source_file_col), r"dt=(\d{4}-\d{2}-\d{2})", 1)
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast("date")


__all__ = ["LINEAGE_FIELDS", "landing_date", "read_landed_lines", "read_landing_csv", "read_landing_files",
           "read_table"]
