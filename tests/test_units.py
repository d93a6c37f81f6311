"""Hand-computed cases: parsing, rule edges, scores and categories, bands,
deduplication order, rejected-row reasons and the serving helpers.

All loans here are made up for the tests.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re

import pytest
from pyspark.sql import functions as F

from riskbook.functions.measures import ratio_pct
from riskbook.operators import cleaning, profiling, quantiles, scoring, serving
from riskbook.schema import BRONZE_SCHEMA, RAW_FIELDS

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def raw_row(loan_id="L1", age="30", income="50000", amount="10000", credit="600", months="12",
            lines="2", rate="10", term="36", dti="0.5", education="PhD", employment="Full-time",
            marital="Single", mortgage="Yes", dependents="No", purpose="Auto", cosigner="No",
            default="0", submitted=T0, source="landing/dt=2026-03-01/a.csv", line=2):
    return (loan_id, age, income, amount, credit, months, lines, rate, term, dti, education, employment,
            marital, mortgage, dependents, purpose, cosigner, default, submitted, source, line)


def bronze(spark, rows):
    return cleaning.stamp_ingestion(spark.createDataFrame(rows, BRONZE_SCHEMA))


@pytest.mark.parametrize(
    "text, as_int, as_double",
    [
        ("36", 36, 36.0), (" 36 ", 36, 36.0), ("36.7", 36, 36.7), ("-36.7", -36, -36.7), ("1e2", 100, 100.0),
        ("abc", None, None), ("", None, None), ("NaN", None, None), ("Infinity", None, None),
        ("36d", None, None), ("#VALUE!", None, None), ("n/a", None, None), ("?", None, None),
        ("\t36", None, None), ("1e400", None, None), ("3000000000", None, 3e9), (None, None, None),
    ],
)
def test_parse_numbers(spark, text, as_int, as_double):
    from riskbook.functions.parsing import parse_integer, parse_number

    row = spark.createDataFrame([(text,)], "t string").select(
        parse_integer("t").alias("i"), parse_number("t").alias("d")).first()
    assert row["i"] == as_int
    assert row["d"] == as_double


def test_rule_edges_and_cleaning_order(spark):
    rows = [
        raw_row("K1", age="18", credit="300", rate="0", dti="0", months="0", line=2),
        raw_row("K2", age="100", credit="850", rate="100", dti="5", line=3),
        raw_row("D1", age="17", line=4), raw_row("D2", age="101", line=5), raw_row("D3", credit="299", line=6),
        raw_row("D4", credit="851", line=7), raw_row("D5", income="0", line=8), raw_row("D6", amount="0", line=9),
        raw_row("D7", months="-1", line=10), raw_row("D8", rate="100.01", line=11), raw_row("D9", dti="5.01", line=12),
        raw_row("D10", default="2", line=13), raw_row("D11", term=None, line=14), raw_row("D12", age="abc", line=15),
        # A newer failing copy displaces an older valid one: the id is dropped, not replaced.
        raw_row("R1", line=16), raw_row("R1", age="17", submitted=T0 + dt.timedelta(days=1), line=17),
        raw_row("P1", purpose="  Auto ", line=18), raw_row("P2", purpose="Auto\t", line=19),
    ]
    silver = cleaning.clean_loans(bronze(spark, rows))
    kept = {r["loan_id"]: r for r in silver.collect()}
    assert set(kept) == {"K1", "K2", "P1", "P2"}
    assert kept["P1"]["loan_purpose"] == "Auto"
    assert kept["P2"]["loan_purpose"] == "Auto\t"


def test_survivor_order_and_null_ids(spark):
    rows = [
        raw_row("A", income="1", submitted=T0, source="f/b.csv", line=5),
        raw_row("A", income="2", submitted=T0, source="f/c.csv", line=1),
        raw_row("A", income="3", submitted=T0, source="f/c.csv", line=3),
        raw_row("B", income="4", submitted=T0 + dt.timedelta(seconds=1), source="f/a.csv", line=1),
        raw_row("B", income="5", submitted=T0, source="f/z.csv", line=9),
        raw_row(None, income="6", line=20), raw_row(None, income="7", line=21),
        raw_row("A ", income="8", line=22),
    ]
    silver = cleaning.clean_loans(bronze(spark, rows))
    got = {r["loan_id"]: r["income"] for r in silver.collect()}
    assert got == {"A": 3.0, "B": 4.0, None: 7.0, "A ": 8.0}


def test_rejected_reasons_partition_bronze(spark):
    rows = [
        raw_row("X", line=2), raw_row("X", line=2),  # an exact copy of the survivor
        raw_row("X", line=1),
        raw_row("Y", age="abc", income="", line=3),
        raw_row("Z", age="17", rate="101", line=4),
    ]
    b = bronze(spark, rows)
    rejected = cleaning.rejected_rows(b).collect()
    reasons = sorted((r["LoanID"], r["line_no"], r["reason"], tuple(r["detail"])) for r in rejected)
    assert reasons == [
        ("X", 1, "duplicate_id", ()),
        ("X", 2, "duplicate_id", ()),
        ("Y", 3, "unparsable_numeric", ("Age", "Income")),
        ("Z", 4, "rule_failed", ("age", "interest_rate")),
    ]
    assert cleaning.clean_loans(b).count() + len(rejected) == len(rows)


def _scored(spark, features):
    cols = "loan_id string, credit_score int, income double, loan_amount double, dti_ratio double, " \
           "interest_rate double, months_employed int"
    return scoring.score_loans(spark.createDataFrame(features, cols))


def test_hand_computed_scores(spark):
    rows = [
        ("T1", 850, 110000.0, 1000.0, 0.0, 0.0, 100),
        ("T2", 300, 10000.0, 101000.0, 1.0, 20.0, 0),
        ("T3", 575, 60000.0, 51000.0, 0.5, 10.0, 50),
        ("T4", 850, 10000.0, 1000.0, 1.0, 0.0, 100),
        ("T5", 850, 10000.0, 1000.0, 1.0, 0.008, 100),
        ("T6", 850, 10000.0, 1000.0, 1.0, 0.02, 100),
        ("T7", 300, 10000.0, 1000.0, 1.0, 0.0, 100),
        ("T8", 300, 10000.0, 1000.0, 1.0, 0.02, 100),
    ]
    got = {r["loan_id"]: (r["risk_score"], r["risk_category"]) for r in _scored(spark, rows).collect()}
    assert got == {
        "T1": (0.0, "Low Risk"), "T2": (100.0, "High Risk"), "T3": (50.0, "Medium Risk"),
        "T4": (40.0, "Low Risk"), "T5": (40.0, "Low Risk"), "T6": (40.01, "Medium Risk"),
        "T7": (70.0, "Medium Risk"), "T8": (70.01, "High Risk"),
    }


def test_one_row_batch_scores_55(spark):
    row = _scored(spark, [("S", 500, 1.0, 1.0, 0.1, 5.0, 3)]).first()
    assert (row["risk_score"], row["risk_category"]) == (55.0, "Medium Risk")


def test_ratio_pct_rounds_half_up_exactly(spark):
    df = spark.createDataFrame([(1, 800), (3, 800), (0, 0), (1, 3), (2, 3)], "d long, n long")
    got = [r[0] for r in df.select(ratio_pct("d", "n")).collect()]
    assert got == [0.13, 0.38, None, 33.33, 66.67]


def test_exact_quartiles_match_brute_force(spark):
    import random

    rng = random.Random(7)
    values = [(g, float(rng.choice([rng.randint(1, 50), rng.randint(1, 5) * 1000]))) for g in (0, 1) for _ in range(301)]
    values += [(2, 5.0)]  # a one-row group
    df = spark.createDataFrame(values, "g int, v double")
    got = {r["g"]: (r["loans"], r["q1"], r["median"], r["q3"]) for r in quantiles.exact_quartiles(df, "g", "v").collect()}

    def brute(xs, p):
        xs = sorted(xs)
        pos = (len(xs) - 1) * p
        lo = int(pos)
        hi = min(lo + 1, len(xs) - 1)
        return xs[lo] + (xs[hi] - xs[lo]) * (pos - lo)

    for g in (0, 1, 2):
        xs = [v for k, v in values if k == g]
        assert got[g][0] == len(xs)
        for i, p in enumerate((0.25, 0.5, 0.75)):
            assert got[g][i + 1] == pytest.approx(brute(xs, p))


def test_assign_row_ids_contiguous_after_max(spark):
    rows = spark.createDataFrame([(f"id{i:04d}",) for i in range(997, -1, -1)], "loan_id string").repartition(7)
    ids = serving.assign_row_ids(rows, "loan_id", F.lit(41)).collect()
    by_key = {r["loan_id"]: r["id"] for r in ids}
    assert sorted(by_key.values()) == list(range(42, 42 + 998))
    assert [by_key[k] for k in sorted(by_key)] == list(range(42, 42 + 998))


def test_unique_key_violations_folding(spark):
    day = dt.date(2026, 3, 31)
    batch = spark.createDataFrame(
        [("Élan", day), ("elan ", day), ("Solo", day), ("Kept", day), (None, day)],
        "loan_id string, processed_date date",
    )
    existing = spark.createDataFrame(
        [("SOLO", day, 1), ("kept", dt.date(2026, 3, 30), 2)], "loan_id string, processed_date date, id long"
    )
    got = sorted((r["loan_id"], r["folded_key"], r["conflict"])
                 for r in serving.unique_key_violations(batch, existing, day).collect())
    assert got == [("Solo", "solo", "existing"), ("elan ", "elan", "within_batch"), ("Élan", "elan", "within_batch")]


def test_keys_are_folded_alike_by_spark_and_by_python(spark):
    keys = ["AB 1  ", "ab\t", "", " ", "Straße", "STRASSE", "Å1 ", "a1", None, "\u212b1"]
    rows = spark.createDataFrame([(k,) for k in keys], "k string")
    folded = {r.k: r.f for r in rows.select("k", serving.fold_key("k").alias("f")).collect()}
    assert folded == {"AB 1  ": "ab 1", "ab\t": "ab\t", "": "", " ": "", "Straße": "strasse", "STRASSE": "strasse",
                      "Å1 ": "a1", "a1": "a1", None: None, "\u212b1": "a1"}


def test_rejects_are_the_same_when_rows_are_known_by_their_place_in_files(spark, tmp_path):
    rows = [raw_row("X", line=2)] * 3 + [raw_row("X", line=1), raw_row("Y", age="abc", line=3), raw_row("Z", age="17", line=4)]
    bronze(spark, rows).repartition(3).write.parquet(str(tmp_path / "bronze"))
    stored = spark.read.parquet(str(tmp_path / "bronze"))
    by_place, numbered = cleaning.rejected_rows(stored, in_files=True), cleaning.rejected_rows(stored)
    assert sorted(by_place.collect(), key=str) == sorted(numbered.collect(), key=str)
    assert by_place.count() == 5


def test_kpi_history_latest_prefers_created_then_id(spark):
    hist = spark.createDataFrame(
        [(1, dt.date(2026, 1, 1), dt.datetime(2026, 1, 1, 3)), (2, dt.date(2026, 1, 1), None),
         (3, dt.date(2026, 1, 1), dt.datetime(2026, 1, 1, 3)), (4, dt.date(2026, 1, 2), None)],
        "id long, run_date date, created_at timestamp",
    )
    for name, _ in serving.KPI_HISTORY_TYPES:
        hist = hist.withColumn(name, F.lit(None).cast("bigint"))
    got = {r["run_date"]: (r["id"], r["reruns"]) for r in serving.kpi_history_latest(hist).collect()}
    assert got == {dt.date(2026, 1, 1): (3, 2), dt.date(2026, 1, 2): (4, 0)}


def test_raw_headers_cover_bronze():
    assert [f.name for f in BRONZE_SCHEMA.fields][:18] == list(RAW_FIELDS)


def test_exact_average_is_exact_and_survives_huge_values(spark):
    from riskbook.functions.measures import exact_avg

    # Three values whose double sum is inexact: the decimal average is 0.015 -> 0.02.
    df = spark.createDataFrame([("a", 0.005), ("a", 0.015), ("a", 0.025), ("b", 1e30), ("b", 1.0)], "g string, x double")
    got = {r["g"]: r["m"] for r in df.groupBy("g").agg(exact_avg("x").alias("m")).collect()}
    assert got["a"] == 0.02
    assert got["b"] == 5e29


def _scored_row(**over):
    base = dict(loan_id="S1", age=30, income=50000.0, loan_amount=10000.0, credit_score=600, months_employed=12,
                num_credit_lines=2, interest_rate=10.0, loan_term=36, dti_ratio=0.5, education="PhD",
                employment_type="Full-time", marital_status="Single", has_mortgage="Yes", has_dependents="No",
                loan_purpose="Auto", has_cosigner="No", default_flag=0, submitted_at=T0, source_file="f.csv",
                line_no=1, processed_timestamp=T0, risk_score=50.0, risk_category="Medium Risk")
    base.update(over)
    return base


SCORED_SCHEMA = ("loan_id string, age int, income double, loan_amount double, credit_score int, "
                 "months_employed int, num_credit_lines int, interest_rate double, loan_term int, dti_ratio double, "
                 "education string, employment_type string, marital_status string, has_mortgage string, "
                 "has_dependents string, loan_purpose string, has_cosigner string, default_flag int, "
                 "submitted_at timestamp, source_file string, line_no bigint, processed_timestamp timestamp, "
                 "risk_score double, risk_category string")


def test_constraint_violations_one_row_per_broken_constraint(spark):
    # Deliberately out-of-contract scored rows, made up for the test.
    rows = [
        _scored_row(line_no=1),
        _scored_row(line_no=2, loan_id=None, age=300, loan_term=-1),
        _scored_row(line_no=3, loan_id="X" * 21, income=1e10, dti_ratio=99.99995, marital_status="M" * 31),
        _scored_row(line_no=4, has_cosigner="Maybe!", risk_category="Severe", interest_rate=999.995),
    ]
    df = spark.createDataFrame([tuple(r.values()) for r in rows], SCORED_SCHEMA)
    got = sorted((r["line_no"], r["constraint_name"]) for r in serving.constraint_violations(df).collect())
    assert got == [
        (2, "age_range"), (2, "loan_id_not_null"), (2, "loan_term_range"),
        (3, "dti_ratio_precision"), (3, "income_precision"), (3, "loan_id_length"), (3, "marital_status_length"),
        (4, "has_cosigner_length"), (4, "interest_rate_precision"), (4, "risk_category_enum"),
    ]


def test_serving_rows_narrow_types_half_up(spark):
    rows = [_scored_row(income=1234.565, dti_ratio=0.12345, risk_score=40.005, age=40000)]
    df = spark.createDataFrame([tuple(r.values()) for r in rows], SCORED_SCHEMA)
    out = serving.serving_scored_rows(df, dt.date(2026, 3, 31)).first()
    assert float(out["income"]) == 1234.57
    assert float(out["dti_ratio"]) == 0.1235
    assert float(out["risk_score"]) == 40.01
    assert out["age"] is None
    assert out["processed_date"] == dt.date(2026, 3, 31)


def test_empty_batch_outputs(spark):
    from riskbook.operators import reports, summaries

    empty = cleaning.stamp_ingestion(spark.createDataFrame([], BRONZE_SCHEMA))
    silver = cleaning.clean_loans(empty)
    scored = scoring.score_loans(silver)
    assert scored.count() == 0
    kpi = summaries.kpi_summary(scored).collect()
    assert len(kpi) == 1 and kpi[0]["total_customers"] == 0 and kpi[0]["avg_risk_score"] is None
    matrix = reports.age_risk_matrix(scored).collect()
    assert len(matrix) == 6 and all(r["total"] == 0 for r in matrix)
    stats = reports.score_statistics(scored).first()
    assert stats["loans"] == 0 and stats["mean_score"] is None
    bounds = scoring.feature_bounds(silver).collect()
    assert len(bounds) == 1 and bounds[0]["income_min"] is None
    rules = cleaning.rule_failure_counts(cleaning.deduplicated_loans(empty)).collect()
    assert len(rules) == 8 and all(r["failed"] == 0 and r["checked"] == 0 for r in rules)


def test_configured_factors_and_bands(spark):
    rows = [("A", 300, 10.0, 1.0, 0.1, 5.0, 0), ("B", 850, 30.0, 3.0, 0.3, 7.0, 10), ("C", 575, 20.0, 2.0, 0.2, 6.0, 5)]
    silver = spark.createDataFrame(rows, FEATURES_SCHEMA_UNITS)
    factors = spark.createDataFrame([("income", 2, 60.0, True), ("credit_score", 1, 40.0, False)],
                                    "factor_name string, term_order int, weight_points double, higher_is_riskier boolean")
    bands = spark.createDataFrame([("Top", 3, None), ("Mid", 2, 50.0), ("Low", 1, 20.0)],
                                  "risk_category string, band_order int, max_score double")
    got = {r["loan_id"]: (r["risk_score"], r["risk_category"])
           for r in scoring.score_with_configuration(silver, factors, bands).collect()}
    # credit term first: (1 - n_credit) x 40, then n_income x 60.
    assert got == {"A": (40.0, "Mid"), "B": (60.0, "Top"), "C": (50.0, "Mid")}


FEATURES_SCHEMA_UNITS = ("loan_id string, credit_score int, income double, loan_amount double, dti_ratio double, "
                         "interest_rate double, months_employed int")


def test_a_line_break_after_a_number_is_junk(spark):
    from riskbook.functions.parsing import parse_integer, parse_number

    rows = spark.createDataFrame([("36\n",), ("0\r",), ("36",)], "v string")
    found = rows.select(parse_integer("v"), parse_number("v")).collect()
    assert [tuple(r) for r in found] == [(None, None), (None, None), (36, 36.0)]


def test_column_profile_of_an_empty_landing_lists_every_field(spark):
    from riskbook.operators.profiling import raw_column_profile
    from riskbook.schema import BRONZE_SCHEMA, RAW_FIELDS

    found = raw_column_profile(spark.createDataFrame([], BRONZE_SCHEMA)).collect()
    assert [r.column_name for r in found] == list(RAW_FIELDS)
    assert {(r.rows, r.null_count, r.distinct_count) for r in found} == {(0, 0, 0)}


def shuffled_columns(df) -> list:
    """The columns that each shuffle of the query carries, as the plan lists them."""
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return re.findall(r"\) Exchange\s*\nInput \[\d+\]: \[(.*?)\]\n", plan.getvalue())


def test_rejected_lines_are_not_shuffled(spark, tmp_path):
    """However large the tables, only ids and places of lines are."""
    rows = [raw_row(f"L{i % 5000}", age="x" if i % 7 == 0 else "40", line=i) for i in range(9000)]
    spark.createDataFrame(rows, BRONZE_SCHEMA).coalesce(2).write.parquet(f"{tmp_path}/lines")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rejected = cleaning.rejected_rows(spark.read.parquet(f"{tmp_path}/lines"), in_files=True)
        assert shuffled_columns(rejected) and not any("Education" in columns for columns in shuffled_columns(rejected))
        reasons = {r.reason: r["count"] for r in rejected.groupBy("reason").count().collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    complete = [i % 5000 for i in range(9000) if i % 7]
    assert reasons == {"unparsable_numeric": 9000 - len(complete), "duplicate_id": len(complete) - len(set(complete))}


def test_versions_of_an_id_are_counted_without_shuffling_their_texts(spark):
    """A NULL moved from one field to the next makes another version."""
    row = dict(zip(BRONZE_SCHEMA.names, raw_row("L1")))
    versions = [row | {"Education": None, "EmploymentType": "x"}, row | {"Education": "x", "EmploymentType": None}, row]
    landed = spark.createDataFrame([tuple(v.values()) for v in [*versions, row]], BRONZE_SCHEMA)
    found = profiling.duplicate_loan_ids(landed)
    assert [(r.rows, r.distinct_rows, r.files) for r in found.collect()] == [(4, 3, 1)]
    assert not any("Education" in columns for columns in shuffled_columns(found))


def test_rows_that_break_no_constraint_are_found_without_a_shuffle(spark):
    columns = "loan_id string, age int, credit_score int, months_employed int, loan_term int, num_credit_lines int, income double, " \
        "loan_amount double, interest_rate double, dti_ratio double, education string, employment_type string, loan_purpose string, " \
        "marital_status string, has_mortgage string, has_dependents string, has_cosigner string, risk_category string, " \
        "source_file string, line_no long"
    row = ("L1", 40, 700, 12, 36, 2, 5e4, 1e4, 5.0, 0.3, None, "x", "x", "x", "No", "No", "No", "Low Risk", "f", 1)
    scored = spark.createDataFrame([row, (None, *row[1:-1], 2), ("L3", 300, *row[2:-1], 3), ("L4", *row[1:-1], 4)], columns)
    kept = serving.without_violations(scored)
    assert sorted(r.loan_id for r in kept.collect()) == ["L1", "L4"] and not shuffled_columns(kept)
    named = serving.without_violations(scored, serving.constraint_violations(scored))
    assert kept.exceptAll(named.select(*kept.columns)).count() == 0
