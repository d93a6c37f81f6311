"""Writing layers as catalog tables without deleting anything.

Every write goes to a fresh, versioned directory.  A table is then pointed at
the new directory (full replace) or one partition is pointed at it (replace
one run date), through ordinary Spark SQL DDL.  Readers see the old or the new
version, never a half-written one, and nothing a caller passed in is removed:
earlier versions stay on storage until a retention job of the operator's
choosing removes them.
"""

from __future__ import annotations

import datetime as _dt
import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate data: ``spark.checkpoint.dir``,
    else the context's checkpoint directory, else the SQL warehouse."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    ctx = spark.sparkContext.getCheckpointDir()
    if ctx:
        return ctx.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in the
    session's checkpoint directory (set from :func:`shared_root` only when the
    session has none), so that several later plans read it instead of
    recomputing it, and a lost executor costs a re-read, not a recomputation.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/riskbook-checkpoints")
    return df.checkpoint(eager=True)


def read_layer(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A stored layer read by path."""
    return spark.read.format(fmt).load(path)


def new_version() -> str:
    """A sortable, unique version tag."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def _same_columns(a: DataFrame, b: DataFrame) -> bool:
    """Equal names and types in order; files do not keep whether a column may be NULL."""
    return a.dtypes == b.dtypes


def _ddl(df: DataFrame, skip: tuple = ()) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields if f.name not in skip)


def _sql_literal(value) -> str:
    if isinstance(value, (_dt.date, _dt.datetime)):
        return f"'{value.isoformat()}'"
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    return str(value)


class TableStore:
    """Versioned tables under ``root``, registered in catalog database ``database``.

    Partitioned tables named in ``buckets`` keep their rows in so many files by a hash of a
    column, ``{table: (column, count)}``; joins on that column then read them in place.
    """

    def __init__(self, spark: SparkSession, root: str, database: str = "riskbook", fmt: str = "parquet",
                 buckets: dict[str, tuple[str, int]] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self.fmt = fmt
        self.buckets = buckets or {}
        self.last_count = None
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def partition_values(self, name: str, part_col: str) -> DataFrame:
        """The values of a table's partition column as text, from the catalog alone."""
        listed = self.spark.sql(f"SHOW PARTITIONS {self.qualified(name)}")
        return listed.select(F.substring_index("partition", "=", -1).alias(part_col))

    def replace(self, df: DataFrame, name: str, count_rows: bool = False) -> DataFrame:
        """Write ``df`` as a new version and point table ``name`` at it (data and
        schema replaced).  With ``count_rows`` the row count is observed during
        the write, not by a second pass, and logged."""
        location = f"{self.root}/{name}/_v={new_version()}"
        self._save(df, name, location, count_rows)
        if self.exists(name) and _same_columns(self.table(name), df):
            # Same schema: one catalog operation swaps the table to the new files.
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET LOCATION '{location}'")
            self.spark.catalog.refreshTable(f"{self.database}.{name}")
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
            self.spark.sql(f"CREATE TABLE {self.qualified(name)} USING {self.fmt} LOCATION '{location}'")
        return self.table(name)

    def _bucket_clause(self, name: str) -> str:
        if name not in self.buckets:
            return ""
        column, count = self.buckets[name]
        return f"CLUSTERED BY (`{column}`) SORTED BY (`{column}`) INTO {count} BUCKETS"

    def _save(self, df: DataFrame, name: str, location: str, count_rows: bool = False, part_col: str | None = None) -> None:
        """Write ``df`` to a new folder; with ``count_rows``, count its rows on the way."""
        if count_rows:
            observed = Observation(f"{name}_rows")
            df = df.observe(observed, F.count(F.lit(1)).alias("rows"))
        if name in self.buckets:
            column, count = self.buckets[name]
            # One task per bucket, so that a bucket of a partition is one file.
            writer = df.repartition(count, column).write.format(self.fmt).bucketBy(count, column).sortBy(column)
            # Only a table can be written in buckets; the folder outlives this one's name.
            written = f"`{self.database}`.`written_{uuid.uuid4().hex}`"
            (writer.partitionBy(part_col) if part_col else writer).option("path", location).saveAsTable(written)
            self.spark.sql(f"DROP TABLE {written}")
        else:
            writer = df.write.format(self.fmt)
            (writer.partitionBy(part_col) if part_col else writer).save(location)
        if count_rows:
            self.last_count = observed.get["rows"]
            log.info("%s: %s rows written", name, self.last_count)

    def _ensure_partitioned(self, df: DataFrame, name: str, part_col: str) -> None:
        if self.exists(name):
            return
        part_type = df.schema[part_col].dataType.simpleString()
        self.spark.sql(
            f"CREATE TABLE {self.qualified(name)} ({_ddl(df, (part_col,))}, `{part_col}` {part_type}) "
            f"USING {self.fmt} PARTITIONED BY (`{part_col}`) {self._bucket_clause(name)} LOCATION '{self.root}/{name}'"
        )

    def replace_partition(self, df: DataFrame, name: str, part_col: str, value, count_rows: bool = False) -> DataFrame:
        """Write ``df``'s rows as the new content of partition ``part_col = value``,
        keeping every other partition.  An empty ``df`` clears the partition."""
        self._ensure_partitioned(df, name, part_col)
        location = f"{self.root}/{name}/_parts/{part_col}={value}/_v={new_version()}"
        columns = [f.name for f in self.table(name).schema.fields if f.name != part_col]
        self._save(df.select(*columns), name, location, count_rows)
        spec = f"PARTITION (`{part_col}` = {_sql_literal(value)})"
        self.spark.sql(f"ALTER TABLE {self.qualified(name)} ADD IF NOT EXISTS {spec} LOCATION '{location}'")
        self.spark.sql(f"ALTER TABLE {self.qualified(name)} {spec} SET LOCATION '{location}'")
        self.spark.catalog.refreshTable(f"{self.database}.{name}")
        return self.table(name)

    def replace_partitions(self, df: DataFrame, name: str, part_col: str, replaced: list = ()) -> DataFrame:
        """Write ``df`` partitioned by ``part_col`` in one job and point each
        written partition of table ``name`` at its new files; partitions
        absent from ``df`` are kept.  One write, then one catalog update per
        partition value (a date: a few hundred per year at most).  A table
        that does not exist yet is created over the written folder and its
        partitions are discovered in one catalog operation.

        Partitions named in ``replaced`` that ``df`` has no rows for are emptied: a re-run
        may leave nothing of what an earlier run wrote.  Rows are gathered by partition
        first, so a partition gets a few files and a large one is still split.  New partitions
        appear together in one catalog operation."""
        if name not in self.buckets:  # rows in buckets are gathered by those
            df = df.hint("rebalance", part_col)
        if not self.exists(name):
            location = f"{self.root}/{name}/_v={new_version()}"
            columns = [c for c in df.columns if c != part_col]
            self._save(df.select(*columns, part_col), name, location, part_col=part_col)
            part_type = df.schema[part_col].dataType.simpleString()
            self.spark.sql(
                f"CREATE TABLE {self.qualified(name)} ({_ddl(df.select(*columns))}, `{part_col}` {part_type}) "
                f"USING {self.fmt} PARTITIONED BY (`{part_col}`) {self._bucket_clause(name)} LOCATION '{location}'"
            )
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} RECOVER PARTITIONS")
            return self.table(name)
        location = f"{self.root}/{name}/_parts/_v={new_version()}"
        columns = [f.name for f in self.table(name).schema.fields if f.name != part_col]
        self._save(df.select(*columns, part_col), name, location, part_col=part_col)
        schema = self.table(name).select(*columns, part_col).schema
        written = self.spark.read.format(self.fmt).schema(schema).load(location).select(part_col).distinct().collect()
        spec = {row[0]: f"PARTITION (`{part_col}` = {_sql_literal(row[0])})" for row in written}
        place = {value: f"LOCATION '{location}/{part_col}={value}'" for value in spec}
        held = {row[0] for row in self.partition_values(name, part_col).collect()}
        added = [f"{spec[value]} {place[value]}" for value in spec if str(value) not in held]
        if added:
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} ADD {' '.join(added)}")
        for value in spec:
            if str(value) in held:
                self.spark.sql(f"ALTER TABLE {self.qualified(name)} {spec[value]} SET {place[value]}")
        return self.drop_partitions(name, part_col, set(replaced) - {row[0] for row in written})

    def drop_partitions(self, name: str, part_col: str, values) -> DataFrame:
        """Empty these partitions.  The table lies outside the catalog's care, so the old files stay."""
        for value in values:
            self.spark.sql(
                f"ALTER TABLE {self.qualified(name)} DROP IF EXISTS PARTITION (`{part_col}` = {_sql_literal(value)})"
            )
        self.spark.catalog.refreshTable(f"{self.database}.{name}")
        return self.table(name)
