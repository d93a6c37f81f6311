"""Reading large CSV files in splits, many tasks to a file.

Spark cuts a text file at line breaks, but a CSV record may hold line breaks inside quotes.
Whether a line begins inside a quoted field, and its number, depend on all lines before it.
So the first pass finds what each split does to either case, a few values per split are
chained along each file, and the second pass parses every split from its true beginning.
Records that run on into later splits are put together from their pieces.
"""

from __future__ import annotations

import re
import sys

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskbook.sources.csv_files import BATCH_RECORDS, TEXT_FIELDS, csv_records
from riskbook.sources.store import materialize

# The parser travels with its tasks, so that executors need not have this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The rest of a quoted field up to its closing quote.
CLOSING = re.compile(r'[^"]*(?:""[^"]*)*"(?!")')
BYTE_ORDER_MARK = "﻿"


def ends_open(line: str, is_open: bool) -> bool:
    """Whether a line ends inside a quoted field, given whether it begins inside one."""
    if '"' not in line:
        return is_open
    pos = 0
    while True:
        if is_open or line.startswith('"', pos):
            closing = CLOSING.match(line, pos if is_open else pos + 1)
            if closing is None:
                return True
            pos, is_open = closing.end(), False
        comma = line.find(",", pos)
        if comma < 0:
            return False
        pos = comma + 1


def split_summaries(lines: DataFrame) -> DataFrame:
    """Per split of a file: its lines, and how it ends if it begins outside or inside a quoted field.
    The split at a file's beginning also brings the first record that is not empty, as the header."""
    schema = pa.schema([("source_file", pa.string()), ("split", pa.int64()), ("lines", pa.int64()), ("outside", pa.bool_()),
                        ("inside", pa.bool_()), ("header", pa.list_(pa.string())), ("header_line", pa.int64())])

    def summarise(batches):
        now = None
        for batch in batches:
            for file, split, line in zip(*(batch.column(c).to_pylist() for c in ("source_file", "split", "value"))):
                if now is None or (now["source_file"], now["split"]) != (file, split):
                    if now:
                        yield pa.RecordBatch.from_pylist([now], schema)
                    now, first = dict(source_file=file, split=split, lines=0, outside=False, inside=True), []
                if split == 0 and "header_line" not in now:
                    first.append(line.removeprefix(BYTE_ORDER_MARK) if now["lines"] == 0 else line)
                now["lines"] += 1
                now["outside"], now["inside"] = ends_open(first[-1] if first else line, now["outside"]), ends_open(line, now["inside"])
                if first and not now["outside"]:
                    for _, fields, _ in csv_records("\n".join(first) + "\n"):
                        now |= {"header": fields or [], "header_line": now["lines"] - len(first) + 1}
                    first = []
        if now:
            yield pa.RecordBatch.from_pylist([now], schema)

    return lines.mapInArrow(summarise, "source_file string, split long, lines long, outside boolean, inside boolean, "
                                       "header array<string>, header_line long")


def split_starts(summaries: DataFrame) -> DataFrame:
    """Per split: the number of its first line, and whether it begins inside a quoted field."""

    def chain(splits: pd.DataFrame) -> pd.DataFrame:
        splits, line, is_open, starts = splits.sort_values("split"), 1, False, []
        for row in splits.itertuples():
            starts.append((row.source_file, row.split, line, is_open))
            line, is_open = line + row.lines, row.inside if is_open else row.outside
        return pd.DataFrame(starts, columns=["source_file", "split", "first_line", "begins_open"])

    schema = "source_file string, split long, first_line long, begins_open boolean"
    return summaries.select("source_file", "split", "lines", "outside", "inside").groupBy("source_file").applyInPandas(chain, schema)


def read_csv_splits(spark: SparkSession, path: str) -> DataFrame:
    """The records of headed CSV files under ``path``, as ``parse_csv_files`` gives them for whole texts.

    Files may be of any size; a split is as large as ``spark.sql.files.maxPartitionBytes``.
    A header with line breaks inside must lie within the first split.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    lines = text.select(F.col("_metadata.file_path").alias("source_file"), F.col("_metadata.file_block_start").alias("split"), "value")
    summaries = materialize(split_summaries(lines))
    # One row per split, that is, per 128 MB of input by default.
    placed = lines.join(F.broadcast(split_starts(summaries)), ["source_file", "split"])
    schema = pa.schema([("source_file", pa.string()), ("split", pa.int64()), ("line_no", pa.int64()), ("fields", pa.list_(pa.string())),
                        ("raw", pa.string()), ("piece", pa.int32())])

    def parse(batches):
        """Whole records with their fields; pieces of others: 0 ends or continues an earlier one, 1 begins one."""
        rows, now, held, start, is_open = [], None, [], None, False

        def record(last_of_split: bool):
            raw = "\n".join(held)
            if start is None or last_of_split:
                return [dict(source_file=now[0], split=now[1], line_no=start, raw=raw, piece=int(start is not None))]
            return [dict(source_file=now[0], split=now[1], line_no=start, fields=fields, raw=text) for _, fields, text in csv_records(raw + "\n")]

        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("source_file", "split", "value", "first_line", "begins_open"))
            for file, split, line, first_line, begins_open in zip(*columns):
                if now != (file, split):
                    if held:
                        rows += record(True)
                    now, number, held, is_open = (file, split), first_line, [], begins_open
                    start = None if begins_open else number
                    if first_line == 1:
                        line = line.removeprefix(BYTE_ORDER_MARK)
                held.append(line)
                number += 1
                is_open = ends_open(line, is_open)
                if not is_open:
                    rows += record(False)
                    held, start = [], number
                if len(rows) >= BATCH_RECORDS:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows = []
        if held:
            rows += record(True)
        yield pa.RecordBatch.from_pylist(rows, schema)

    ordered = placed.select("source_file", "split", "value", "first_line", "begins_open")
    parsed = ordered.mapInArrow(parse, "source_file string, split long, line_no long, fields array<string>, raw string, piece int")
    records = parsed.where("piece IS NULL").select("source_file", "line_no", "fields", "raw").unionByName(_joined(parsed.where("piece IS NOT NULL")))
    return _named(records, summaries.where("header_line IS NOT NULL").select("source_file", "header", "header_line"))


def _joined(pieces: DataFrame) -> DataFrame:
    """Records put together from their pieces, at most two pieces a split."""

    @F.pandas_udf("array<struct<fields: array<string>, raw: string>>")
    def parse(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"fields": f, "raw": raw} for _, f, raw in csv_records(t + "\n")] for t in texts], dtype=object)

    order = Window.partitionBy("source_file").orderBy("split", "piece")
    begun = pieces.withColumn("line_no", F.last("line_no", ignorenulls=True).over(order))
    whole = begun.groupBy("source_file", "line_no").agg(F.sort_array(F.collect_list(F.struct("split", "piece", "raw"))).alias("parts"))
    return whole.select("source_file", "line_no", F.inline(parse(F.array_join("parts.raw", "\n"))))


def _named(records: DataFrame, headers: DataFrame) -> DataFrame:
    """Fields by the names of their file's header; malformed records with their raw text only."""
    sound = F.coalesce(F.size("fields") == F.size("header"), F.lit(False)) & F.col("fields").isNotNull()

    def field(name: str):
        place = F.array_position(F.reverse("header"), name)
        return F.when(sound & (place > 0), F.get("fields", (F.size("header") - place).cast("int"))).alias(name)

    rows = records.join(headers, "source_file").where((F.col("line_no") != F.col("header_line")) | (F.size("header") == 0))
    named = rows.select(*[field(n) for n in TEXT_FIELDS], "source_file", F.when(~sound, F.col("raw")).alias("malformed"), "line_no")
    return named.withColumn("submitted_at", F.expr("try_cast(submitted_at AS timestamp)"))
