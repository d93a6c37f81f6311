"""CSV files of any form land in bronze, and each of their dates is published.
All applications are made up, some of them deliberately malformed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from riskbook.operators import serving
from riskbook.plans import csv_landing, daily
from riskbook.schema import RAW_FIELDS
from riskbook.sources.csv_files import csv_records, parse_csv_files
from tests.test_jobs import store_for

FIELDS = [*RAW_FIELDS, "submitted_at"]
VALUES = ["L1", "36", "50000", "9000", "700", "12", "2", "5.5", "36", "0.3", "PhD", "Full-time", "Single", "Yes",
          "No", "Auto", "No", "0", "2026-04-01 10:00:00"]


def record(**changed) -> list[str]:
    return [changed.get(name, value) for name, value in zip(FIELDS, VALUES)]


def file(name: str, content: str) -> tuple[str, str]:
    return f"landing/dt={name}.csv", content


def csv(*rows, end="\n") -> str:
    return "".join(",".join(row) + end for row in rows)


def test_records_keep_lines_and_quotes():
    text = 'a,b\r\n\n"x, ""y""\nz",\r\n"",w"v\n"p"q,r\nlast,one'
    assert list(csv_records(text)) == [
        (1, ["a", "b"], "a,b"),
        (3, ['x, "y"\nz', None], '"x, ""y""\nz",'),
        (5, ["", 'w"v'], '"",w"v'),
        (6, None, '"p"q,r'),
        (7, ["last", "one"], "last,one"),
    ]
    assert list(csv_records("")) == []
    assert [r[1] for r in csv_records('a\n"never ""closed\nb')] == [["a"], None]


def test_forms_of_a_file_give_the_same_row(spark):
    turned = [f'"{v}"' for v in reversed(VALUES)]
    files = [
        file("2026-04-01/lf", csv(FIELDS, VALUES)),
        file("2026-04-01/crlf", csv(FIELDS, VALUES, end="\r\n").removesuffix("\r\n")),
        file("2026-04-01/turned", "﻿" + csv([f'"{f}"' for f in reversed(FIELDS)], turned)),
        file("2026-04-01/wider", csv([*FIELDS, "Channel"], [*VALUES, "web"])),
        file("2026-04-01/header", csv(FIELDS)),
        file("2026-04-01/empty", ""),
        file("2026-04-01/nothing", None),
    ]
    rows = parse_csv_files(spark.createDataFrame(files, "source_file string, content string")).collect()
    assert len(rows) == 4
    assert {tuple(r[f] for f in RAW_FIELDS) for r in rows} == {tuple(VALUES[:-1])}
    assert {(r.submitted_at, r.line_no, r.malformed) for r in rows} == {(dt.datetime(2026, 4, 1, 10), 2, None)}


def test_files_load_once_and_malformed_records_are_set_aside(spark):
    store = store_for(spark)
    first = file("2026-04-01/a", csv(FIELDS, VALUES, VALUES, VALUES[:-1], record(submitted_at="soon")))
    files = spark.createDataFrame([first], "source_file string, content string")
    assert csv_landing.load_csv_files(files, store).count() == 3
    both = spark.createDataFrame([first, file("2026-04-02/b", csv(FIELDS, VALUES))], files.schema)
    table = csv_landing.load_csv_files(both, store)
    assert table.count() == 4
    assert table.where("submitted_at IS NULL").count() == 1
    malformed = store.table(csv_landing.MALFORMED_TABLE).select("source_file", "line_no", "malformed").collect()
    assert [tuple(r) for r in malformed] == [(first[0], 4, ",".join(VALUES[:-1]))]


def test_each_landing_date_is_its_own_run(spark):
    store = store_for(spark)
    kept, replaced = dt.date(2026, 3, 1), dt.date(2026, 4, 2)
    columns = dict(serving.SERVING_SCORE_COLUMNS)
    history = spark.createDataFrame([("OLD", kept, 7), ("OLD", replaced, 9)], "loan_id string, processed_date date, id bigint")
    history = history.select(
        *[F.col(c) if c == "loan_id" else F.lit(None).cast(t).alias(c) for c, t in columns.items()],
        "processed_date", F.lit(dt.datetime(2026, 3, 1)).alias("created_at"), "id",
    )
    daily.seed_serving_scores(history, store)
    files = spark.createDataFrame([
        file("2026-04-01/a", csv(FIELDS, VALUES, record(LoanID="L2", CreditScore="400"), record(LoanID="L3", Age="x"))),
        file("2026-04-02/a", csv(FIELDS, record(Age="7"))),
        file("2026-04-03/a", csv(FIELDS, record(Income="60000"), record(LoanID="L" * 21))),
        ("landing/undated.csv", csv(FIELDS, VALUES)),
    ], "source_file string, content string")
    rows = csv_landing.catch_up(files, store).collect()
    found = {(r.loan_id, str(r.processed_date)) for r in rows}
    assert found == {("OLD", "2026-03-01"), ("L1", "2026-04-01"), ("L2", "2026-04-01"), ("L1", "2026-04-03")}
    assert len({r.id for r in rows}) == 4 and min(r.id for r in rows if r.loan_id != "OLD") > 9
    # Nothing new has landed: the same dates are run again and end alike.
    again = csv_landing.catch_up(files, store).collect()
    assert {(r.loan_id, str(r.processed_date)) for r in again} == found and len(again) == 4
    reasons = store.table("silver_rejected_applications").select("LoanID", "reason").collect()
    assert sorted(map(tuple, reasons)) == [("L1", "rule_failed"), ("L3", "unparsable_numeric")]
