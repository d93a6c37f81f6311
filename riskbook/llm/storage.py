"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from riskbook.sources.store import shared_root


class SharedTables:
    """Writes intermediate results once, so that later plans read them back.

    A table outlives the executors that wrote it: losing one costs a re-read.
    Each instance owns one new folder below the shared root, and
    :meth:`drop` removes only tables that this instance wrote.
    """

    def __init__(self, spark):
        self.spark = spark
        self.folder = f"{shared_root(spark)}/corpus-{uuid.uuid4().hex}"
        self.paths: dict[int, str] = {}

    def new_path(self) -> str:
        """An unused path of this instance's folder."""
        self.paths[len(self.paths)] = path = f"{self.folder}/{len(self.paths)}"
        return path

    def write(self, df: DataFrame) -> DataFrame:
        path = self.new_path()
        df.write.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        table.shared_path = path
        return table

    def drop(self, table: DataFrame) -> None:
        """Delete a table written by this instance once nothing reads it any more."""
        path = getattr(table, "shared_path", None)
        if path in self.paths.values():
            target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
