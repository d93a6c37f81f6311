"""Reading CSV files held as text, one file a row.

Spark's own reader takes a folder whose files share one column order.  Landed files differ in
line ends, quoting and columns, and a record must keep the line it started on, so each file is
read by a small parser inside the task that holds it.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskbook.schema import RAW_FIELDS

# The parser travels with its tasks, so that executors need not have this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A quoted field up to its closing quote; two quotes inside mean one.
QUOTED = re.compile(r'"([^"]*(?:""[^"]*)*)"(?!")')
FIELD_END = re.compile(r"[,\n]")

TEXT_FIELDS = (*RAW_FIELDS, "submitted_at")
# Records handed back to Spark at a time.
BATCH_RECORDS = 5000


def csv_records(text: str) -> Iterator[tuple[int, list | None, str]]:
    """The records of a CSV text as (first line, fields, raw text), empty lines skipped.

    An unquoted empty field is None.  Fields are None as a whole when quoting is broken: text
    follows a closing quote, or a quote is never closed and takes the rest of the file.
    """
    pos, line = 0, 1
    while pos < len(text):
        start, fields, sound, more = pos, [], True, True
        while more:
            value = None
            if text.startswith('"', pos):
                quoted = QUOTED.match(text, pos)
                value = quoted[1].replace('""', '"') if quoted else ""
                sound = sound and quoted is not None
                pos = quoted.end() if quoted else len(text)
            stop = FIELD_END.search(text, pos)
            end = stop.start() if stop else len(text)
            rest = text[pos:end]
            if stop and stop[0] == "\n":
                rest = rest.removesuffix("\r")
            if value is None:
                value = rest or None
            elif rest:
                sound = False
            fields.append(value)
            more = stop is not None and stop[0] == ","
            pos = end + 1
        raw = text[start:end]
        if stop:
            raw = raw.removesuffix("\r")
        if raw:
            yield line, fields if sound else None, raw
        line += text.count("\n", start, pos)


def file_rows(source_file: str, content: str) -> Iterator[dict]:
    """A file's records by field name; malformed ones carry only their raw text."""
    names = None
    for line, fields, raw in csv_records(content.removeprefix("﻿")):
        row = {"source_file": source_file, "line_no": line}
        if names is None:
            names = fields or []
            if not fields:
                yield row | {"malformed": raw}
        elif fields is None or len(fields) != len(names):
            yield row | {"malformed": raw}
        else:
            yield row | {name: value for name, value in zip(names, fields) if name in TEXT_FIELDS}


def parse_csv_files(files: DataFrame) -> DataFrame:
    """One row per record of ``files`` (source_file, content): the application fields as text,
    submitted_at as a timestamp (NULL if unreadable), source_file, line_no, and for a record with
    broken quoting or another number of fields than the header, its raw text in ``malformed``.
    A file without text has no records."""
    columns = (*TEXT_FIELDS, "source_file", "malformed")
    schema = pa.schema([(name, pa.string()) for name in columns] + [("line_no", pa.int64())])

    def parse(batches):
        rows = []
        for batch in batches:
            for file in batch.to_pylist():
                for row in file_rows(file["source_file"], file["content"] or ""):
                    rows.append(row)
                    if len(rows) == BATCH_RECORDS:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
        yield pa.RecordBatch.from_pylist(rows, schema)

    ddl = ", ".join(f"`{name}` string" for name in columns) + ", line_no bigint"
    parsed = files.select("source_file", "content").mapInArrow(parse, ddl)
    return parsed.withColumn("submitted_at", F.expr("try_cast(submitted_at AS timestamp)"))
