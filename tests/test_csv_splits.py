"""CSV files read in splits give the same records as files read whole.
All applications are made up, some of them deliberately malformed."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from riskbook.sources.csv_files import parse_csv_files
from riskbook.sources.csv_splits import ends_open, read_csv_splits
from riskbook.sources.landing import read_landing_files
from tests.test_csv_landing import FIELDS, VALUES, csv, record


def test_state_at_the_end_of_a_line():
    cases = {'a,b': False, 'a,"b': True, '"a ""b"",': True, '"a","b"': False, 'a"b,c': False, '"a"x"y,"': True, '""': False, '"""': True}
    assert {line: ends_open(line, False) for line in cases} == cases
    assert [ends_open(line, True) for line in ("a,b", 'a"', 'a""', 'a","b', '",b"')] == [True, False, True, True, False]


def odd_files(seed: int) -> dict[str, str]:
    """Made-up files: quoted line breaks, long fields, empty lines, stray quotes, records of other lengths."""
    rng = random.Random(seed)
    noise = ['"two\nlines"', '"a ""b"",\n\nc"', 'st"ray', "", '""', '"x"y', '"' + "long\n" * 60 + '"', "plain"]
    files = {}
    for k in range(4):
        rows = [record(LoanID=f"L{i}", Education=rng.choice(noise), LoanPurpose=rng.choice(noise)) for i in range(60)]
        rows[rng.randrange(60)].pop()
        files[f"f{k}.csv"] = csv(FIELDS, *rows, end=rng.choice(["\n", "\r\n"])).replace("L7,", "\nL7,", 1)
    files["mark.csv"] = "﻿\n" + csv([*FIELDS[::-1], "Channel"], [*VALUES[::-1], "web"])
    files["open.csv"] = csv(FIELDS, VALUES, record(Education='"never closed'), VALUES)
    files["broken.csv"] = csv(['"a"b', "c"], VALUES)
    return files | {"header.csv": csv(FIELDS), "empty.csv": ""}


@pytest.mark.parametrize("size", ["300", "2000", "128m"])
def test_splits_give_the_records_of_whole_files(spark, tmp_path, size):
    for name, text in odd_files(len(size)).items():
        with open(os.path.join(tmp_path, name), "w", encoding="utf-8", newline="") as out:
            out.write(text)
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    columns = [*FIELDS, "source_file", "line_no", "malformed"]
    whole = sorted(parse_csv_files(read_landing_files(spark, str(tmp_path))).select(columns).collect(), key=str)
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        split = read_csv_splits(spark, str(tmp_path)).select(columns)
        assert sorted(split.collect(), key=str) == whole
        if size == "300":
            tasks = spark.read.text(str(tmp_path)).select("_metadata.file_path", F.spark_partition_id().alias("task")).distinct()
            assert max(r["count"] for r in tasks.groupBy("file_path").count().collect()) > 20
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
