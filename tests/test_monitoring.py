"""Jobs that watch the portfolio, against plain computations.  All loans are made up."""

from __future__ import annotations

import datetime as dt
import random
import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from riskbook import queries as q
from riskbook.operators import cleaning, trends
from riskbook.operators.corrections import category_corrections
from riskbook.operators.drift import load_drift
from riskbook.operators.pricing import default_chance_by_score
from riskbook.plans import csv_landing, layers, monitoring
from riskbook.schema import BRONZE_SCHEMA, RAW_FIELDS
from tests.conftest import data_dir
from tests.test_csv_landing import FIELDS, VALUES, csv, file, record
from tests.test_jobs import store_for
from tests.test_units import T0, raw_row


def test_chance_of_default_never_falls_and_fits_best(spark):
    """Against the highest of the lowest average rates over all runs of neighbouring scores."""
    rng = random.Random(4)
    loans = [(rng.randrange(30) / 4, int(rng.random() < 0.3)) for _ in range(160)]
    found = default_chance_by_score(spark.createDataFrame(loans, "risk_score double, default_flag int")).orderBy("risk_score").collect()
    scores = sorted({s for s, _ in loans})
    counts = [(sum(s == x for s, _ in loans), sum(d for s, d in loans if s == x)) for x in scores]

    def rate(i, j):
        return sum(d for _, d in counts[i : j + 1]) / sum(n for n, _ in counts[i : j + 1])

    fit = [max(min(rate(i, j) for j in range(k, len(scores))) for i in range(k + 1)) for k in range(len(scores))]
    assert [(r.risk_score, r.loans, r.defaults) for r in found] == [(s, *c) for s, c in zip(scores, counts)]
    assert [r.default_chance for r in found] == fit
    assert default_chance_by_score(spark.createDataFrame([], "risk_score double, default_flag int")).collect() == []


def test_drift_is_the_largest_difference_of_shares(spark):
    rng = random.Random(5)
    days = [dt.date(2026, 1, 1), dt.date(2026, 1, 2), dt.date(2026, 1, 9)]
    rows = [(d, float(rng.choice([-3, 0, 1.5, 2, 700, rng.random()])), 1.0) for d in days for _ in range(rng.randrange(20, 50))]
    rows += [(dt.date(2026, 1, 10), *r[1:]) for r in rows if r[0] == days[-1]] * 2
    found = load_drift(spark.createDataFrame(rows, "processed_date date, income double, age double"), ("income", "age")).collect()
    days.append(dt.date(2026, 1, 10))
    assert len(found) == 6
    for r in found:
        column = 1 if r.feature == "income" else 2
        now, before = ([x[column] for x in rows if x[0] == d] for d in (r.processed_date, r.previous_date))
        gaps = [abs(sum(v <= x for v in now) / len(now) - sum(v <= x for v in before) / len(before)) for x in now + before]
        assert (r.loans, r.previous_loans) == (len(now), len(before)) and r.ks_distance == pytest.approx(max(gaps), abs=1e-12)
        assert days.index(r.previous_date) == days.index(r.processed_date) - 1
        assert r.ks_distance == 0 or (r.feature, r.processed_date) != ("income", days[-1])


def test_amount_trend_over_any_window(spark):
    """Ranks of the approximate quartiles, on the given snapshots."""
    served = q.served_scores(spark, data_dir("sf0.01"))
    rows = [r for r in served.select("processed_date", "default_flag", "loan_amount").collect() if r.loan_amount is not None]
    found = q.loan_amount_trend(spark, data_dir("sf0.01")).collect()
    keys = {(d, w, f) for d in {r.processed_date for r in rows} for w in (7, 30, 90) for f in (0, 1)
            if any(r.default_flag == f and 0 <= (d - r.processed_date).days < w for r in rows)}
    assert {(r.processed_date, r.window_days, r.default_flag) for r in found} == keys and len(found) == len(keys)
    for r in found[::17]:
        amounts = [x.loan_amount for x in rows if x.default_flag == r.default_flag and 0 <= (r.processed_date - x.processed_date).days < r.window_days]
        assert (r.loans, r.min_amount, r.max_amount) == (len(amounts), min(amounts), max(amounts))
        for p, value in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert value in amounts
            assert sum(a <= value for a in amounts) >= (p - 0.02) * len(amounts)
            assert sum(a >= value for a in amounts) >= (1 - p - 0.02) * len(amounts)


def test_turnover_of_large_snapshots_is_nearly_right(spark):
    """Two dates with more loans than a set sketch holds exactly."""
    loans = spark.range(300_000).select(F.expr("date'2026-01-01' + cast(id % 2 as int)").alias("processed_date"),
                                        F.expr("cast(id div 2 + (id % 2) * 50000 as string)").alias("loan_id"))
    row = trends.turnover(trends.loan_sets(loans)).first()
    for found, true in ((row.stayed, 100_000), (row.left, 50_000), (row.entered, 50_000)):
        assert abs(found - true) <= 0.02 * 200_000


def test_restated_history_is_right_and_stays(spark):
    store = store_for(spark)
    served = spark.createDataFrame(
        [(d, f"L{i}", Decimal(1000 + i), 600 + i, Decimal("5.25"), i % 2, Decimal("41.5"), "Medium Risk") for d in (dt.date(2026, 1, 1), dt.date(2026, 1, 2)) for i in range(3)],
        "processed_date date, loan_id string, loan_amount decimal(12,2), credit_score int, interest_rate decimal(5,2), default_flag int, risk_score decimal(6,2), risk_category string")
    names = [n for n, _ in monitoring.KPI_HISTORY_TYPES]
    right = (3, 1, Decimal("33.33"), Decimal("1001.00"), Decimal("601.00"), Decimal("5.25"), Decimal("41.50"), 0, 3, 0)
    old = dt.datetime(2026, 1, 5)
    history = [(4, *right, dt.date(2026, 1, 1), old), (7, *right[:-1], 9, dt.date(2026, 1, 3), old)]
    types = ", ".join(f"{n} {t}" for n, t in monitoring.KPI_HISTORY_TYPES)
    monitoring.load_kpi_history(spark.createDataFrame(history, f"id bigint, {types}, run_date date, created_at timestamp"), store)
    rows = sorted(monitoring.restate_kpis(served, store).collect())
    assert [tuple(r[:-2]) for r in rows[:2]] == [h[:-1] for h in history] and [r.restated for r in rows] == [False, False, True]
    assert (rows[2].id, rows[2].run_date, tuple(rows[2][n] for n in names)) == (8, dt.date(2026, 1, 2), right)
    assert rows[2].created_at is not None
    again = monitoring.restate_kpis(served, store).collect()
    assert len(again) == 3 and not any(r.restated for r in again)


def test_alerts_of_a_date_are_stored_once(spark):
    store, day = store_for(spark), dt.date(2026, 3, 9)
    rows = [raw_row("HIGH", income="1", amount="90000", credit="300", dti="1"), raw_row("LOW", income="90000", amount="1", credit="850")]
    silver = layers.silver_clean(cleaning.stamp_ingestion(spark.createDataFrame(rows, BRONZE_SCHEMA)), store)
    served = spark.createDataFrame([(1, "HIGH", dt.date(2026, 3, 1), "Low Risk", Decimal("7.25")), (2, "HIGH", day, "High Risk", Decimal("80"))],
                                   "id bigint, loan_id string, processed_date date, risk_category string, risk_score decimal(6,2)")
    for _ in range(2):
        alerts = monitoring.raise_high_risk_alerts(silver, served, store, day).collect()
        assert [(a.loan_id, a.previous_category, a.score_change) for a in alerts] == [("HIGH", "Low Risk", round(alerts[0].risk_score - 7.25, 2))]
    assert store.table(monitoring.ALERTS_TABLE).count() == 1


def test_full_and_incremental_loads_share_one_table(spark):
    store = store_for(spark)
    landed = spark.createDataFrame([
        raw_row("L1", income="10000", submitted=T0, source="landing/dt=2026-03-01/a.csv", line=2),
        raw_row("L9", income="20000", submitted=T0, source="landing/dt=2026-03-01/a.csv", line=3),
    ], BRONZE_SCHEMA)
    known = ("landing/dt=2026-03-01/a.csv", csv(FIELDS, record(LoanID="TWICE")))
    files = spark.createDataFrame([known, file("2026-04-01/b", csv(FIELDS, VALUES, record(LoanID="L2"), VALUES[:-1]))], "source_file string, content string")
    scored = csv_landing.refresh_portfolio(landed, files, store)
    assert {r.loan_id: r.income for r in scored.collect()} == {"L1": 50000.0, "L9": 20000.0, "L2": 50000.0}
    assert store.table(csv_landing.MALFORMED_TABLE).count() == 1
    # Files that were loaded before add nothing; a new full load replaces all.
    assert csv_landing.load_csv_files(files, store).count() == 4
    assert layers.bronze_ingest(landed, store).count() == 2
    assert csv_landing.load_csv_files(files, store).count() == 4


def test_corrections_of_made_up_values(spark):
    """Values one edit apart, with accents, repeated letters, and chains that are not followed."""
    values = ["Auto"] * 5 + ["auto "] * 2 + ["Autoo", "Ato", "Äuto", "Bauto", "Home", "Hom", "Ho", None, "", "  "]
    landed = spark.createDataFrame([(v,) for v in values], "LoanPurpose string").select(*[F.col("LoanPurpose").alias(f) for f in RAW_FIELDS])
    found = {r.value: (r.rows, r.suggested_value, r.suggested_rows) for r in category_corrections(landed, ("LoanPurpose",)).collect()}
    assert found == {"auto": (2, "Auto", 5), **{v: (1, "Auto", 5) for v in ("Autoo", "Ato", "Äuto", "Bauto")}, "Hom": (1, "Ho", 1), "Home": (1, "Hom", 1)}


def test_corrections_among_long_free_texts(spark):
    """Many long made-up texts in a category field; only near copies of one another get a suggestion."""
    rng = random.Random(5)
    texts = ["".join(rng.choices("abcdefgh ", k=1500)).strip() for _ in range(3000)]
    long = texts[0]
    edited = [long[:1] + long[2:], long[:-2] + long[-1:], long[:700] + "X" + long[700:], long[:751] + "X" + long[752:]]
    landed = spark.createDataFrame([(v,) for v in texts + [long] + edited], "LoanPurpose string")
    started = time.monotonic()
    found = {r.value: r.suggested_value for r in category_corrections(landed, ("LoanPurpose",)).collect()}
    assert found == dict.fromkeys(edited, long)
    # Comparing every text character by character takes several minutes.
    assert time.monotonic() - started < 60
