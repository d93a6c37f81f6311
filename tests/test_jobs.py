"""Layer jobs, the daily run, publishing, merging, backfills and streams,
on small landing data built by each test.  All loans are made up."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

from pyspark.sql import functions as F

from riskbook import queries as q
from riskbook.operators import checks, cleaning, serving
from riskbook.plans import daily, layers
from riskbook.schema import BRONZE_SCHEMA
from riskbook.sources.store import TableStore, new_version
from tests.test_units import T0, raw_row


def store_for(spark) -> TableStore:
    root = tempfile.mkdtemp(prefix="riskbook-store-")
    return TableStore(spark, root, f"t_{new_version().replace('-', '_')}")


def landed_rows():
    rows = []
    for i in range(40):
        day = 1 + i % 3
        rows.append(raw_row(f"L{i:03d}", income=str(20000 + 997 * i), amount=str(5000 + 1231 * i),
                            credit=str(300 + 13 * i), default=str(i % 5 == 0 and 1 or 0),
                            submitted=T0 + dt.timedelta(days=day, minutes=i),
                            source=f"landing/dt=2026-03-0{day + 1}/f{i % 2}.csv", line=i + 2))
    rows.append(raw_row("L001", income="99999", submitted=T0 + dt.timedelta(days=9),
                        source="landing/dt=2026-03-10/f0.csv", line=2))
    rows.append(raw_row("BAD", age="abc", source="landing/dt=2026-03-02/f0.csv", line=99))
    rows.append(raw_row("BAD", age="abc", source="landing/dt=2026-03-02/f0.csv", line=99))
    return rows


def test_daily_run_stops_and_publishes(spark):
    store = store_for(spark)
    landed = spark.createDataFrame(landed_rows(), BRONZE_SCHEMA)
    day = dt.date(2026, 3, 10)
    result = daily.daily_risk_run(spark, landed, store, day, publish=True)
    rows = result.collect()
    assert len(rows) == 25 and all(r["passed"] for r in rows)
    published = store.table(daily.SERVING_SCORES_TABLE).collect()
    assert {r["processed_date"] for r in published} == {day}
    assert len(published) == store.table(layers.SILVER_TABLE).count()
    # A second run of the same date replaces the snapshot instead of adding to it.
    daily.daily_risk_run(spark, landed, store, day, publish=True)
    assert store.table(daily.SERVING_SCORES_TABLE).count() == len(published)


def test_daily_run_stops_at_failed_layer(spark):
    store = store_for(spark)
    empty = spark.createDataFrame([], BRONZE_SCHEMA)
    rows = daily.daily_risk_run(spark, empty, store, dt.date(2026, 3, 10), publish=True).collect()
    assert {r["layer"] for r in rows} == {"bronze"}
    assert not store.exists(layers.SILVER_TABLE)
    assert not store.exists(daily.SERVING_SCORES_TABLE)


def test_validate_silver_flags_corrupted_rows(spark):
    # Deliberately corrupted silver rows, made up for the test.
    good = cleaning.clean_loans(cleaning.stamp_ingestion(spark.createDataFrame(landed_rows(), BRONZE_SCHEMA)))
    bad = good.limit(2).withColumn("age", F.lit(None).cast("int")).unionByName(good.limit(1))
    result = {r["check"]: r for r in checks.validate_silver(good.unionByName(bad)).collect()}
    assert not result["no_null_numeric"]["passed"]
    assert not result["unique_loan_id"]["passed"]
    assert result["schema"]["passed"]


def test_publish_replaces_only_run_date(spark):
    store = store_for(spark)
    scored = layers.gold_scoring(
        cleaning.clean_loans(cleaning.stamp_ingestion(spark.createDataFrame(landed_rows(), BRONZE_SCHEMA))),
        store)["customer_risk_score"]
    d1, d2 = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    empty = scored.limit(0)
    first = daily.publish_score_snapshot(scored, empty, store, d1)
    second = daily.publish_score_snapshot(scored, first, store, d2)
    n = scored.count()
    assert second.count() == 2 * n
    ids = [r["id"] for r in second.collect()]
    assert len(set(ids)) == len(ids)
    cleared = daily.publish_score_snapshot(scored.limit(0), second, store, d1)
    assert cleared.filter(F.col("processed_date") == d1).count() == 0
    assert cleared.filter(F.col("processed_date") == d2).count() == n


def test_merge_scores_keeps_ids_and_inserts(spark):
    day = dt.date(2026, 3, 31)
    cols = serving.SERVING_OUTPUT_COLUMNS
    base = {c: None for c in cols}

    def row(loan_id, date, ident, score):
        r = dict(base, loan_id=loan_id, processed_date=date, id=ident, risk_score=decimal.Decimal(score))
        return tuple(r[c] for c in cols)

    schema = ", ".join(f"{n} {t}" for n, t in serving.SERVING_SCORE_COLUMNS) + \
        ", processed_date date, created_at timestamp, id bigint"
    existing = spark.createDataFrame([row("A", day, 1, 10), row("B", day, 2, 20), row("A", dt.date(2026, 3, 30), 3, 30)],
                                     schema)
    batch = spark.createDataFrame([row("A", day, None, 11), row("C", day, None, 40)], schema).drop("id")
    merged = {(r["loan_id"], r["processed_date"]): (r["id"], float(r["risk_score"]))
              for r in serving.merge_scores(existing, batch, day).collect()}
    assert merged == {("A", day): (1, 11.0), ("B", day): (2, 20.0), ("A", dt.date(2026, 3, 30)): (3, 30.0),
                      ("C", day): (4, 40.0)}


def test_backfill_scores_each_day_alone(spark):
    store = store_for(spark)
    b = cleaning.stamp_ingestion(spark.createDataFrame(landed_rows(), BRONZE_SCHEMA))
    table = daily.backfill_daily_runs(b, store)
    per_day = {r[0]: r[1] for r in table.groupBy("processed_date").count().collect()}
    assert per_day[dt.date(2026, 3, 10)] == 1
    lone = table.filter(F.col("processed_date") == dt.date(2026, 3, 10)).first()
    assert (lone["risk_score"], lone["risk_category"]) == (55.0, "Medium Risk")
    kpi = daily.backfill_daily_kpi(b, store)
    assert kpi.count() == len(per_day)


def test_incremental_ingest_is_idempotent(spark):
    store = store_for(spark)
    rows = landed_rows()
    landed = spark.createDataFrame(rows, BRONZE_SCHEMA)
    first_files = landed.filter(F.col("source_file").contains("dt=2026-03-02"))
    daily.incremental_bronze_ingest(first_files, store)
    daily.incremental_bronze_ingest(first_files, store)
    table = daily.incremental_bronze_ingest(landed, store)
    assert table.count() == len(rows)
    stamps = table.groupBy("source_file").agg(F.countDistinct("ingestion_timestamp").alias("n"))
    assert stamps.filter("n > 1").count() == 0


def test_serving_tables_created_and_appended_by_name(spark):
    from riskbook.sources import serving_tables

    database = f"s_{new_version().replace('-', '_')}"
    root = tempfile.mkdtemp(prefix="riskbook-serving-")
    created = serving_tables.create_serving_tables(spark, database, root)
    assert len(created) == 7
    assert serving_tables.create_serving_tables(spark, database, root) == []
    kpi = spark.createDataFrame([(5, 1, dt.date(2026, 3, 1))], "total_customers long, total_defaults long, run_date date")
    serving_tables.append_rows(serving_tables.to_serving_table(kpi, "kpi_summary"), f"{database}.kpi_summary")
    serving_tables.append_rows(serving_tables.to_serving_table(kpi, "kpi_summary"), f"{database}.kpi_summary")
    assert spark.table(f"{database}.kpi_summary").count() == 2
    report = {r["table_name"]: r["rows"] for r in serving_tables.catalog_report(spark, database).collect()}
    assert report["kpi_summary"] == 2 and report["financial_risk_summary"] == 0


def test_landing_csv_round_trip_keeps_text(spark):
    from riskbook.schema import RAW_FIELDS
    from riskbook.sources.landing import read_landing_csv

    rows = [raw_row("Q1", education="Bachelor's", purpose="  Auto "), raw_row("Q2", education="Master’s", age=" 36 "),
            raw_row("Q3", income="", employment=None)]
    df = spark.createDataFrame(rows, BRONZE_SCHEMA).select(*RAW_FIELDS, "submitted_at")
    folder = os.path.join(tempfile.mkdtemp(prefix="riskbook-csv-"), "landing")
    (df.write.option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(folder))
    back = read_landing_csv(spark, folder)
    assert back.filter(F.col("source_file").isNull()).count() == 0
    got = sorted(back.select(*RAW_FIELDS).collect())
    assert got == sorted(df.select(*RAW_FIELDS).collect())
    # Each part of the written folder has a header on its first line.
    assert back.select("source_file", "line_no").distinct().count() == 3 and back.agg(F.min("line_no")).first()[0] == 2


def test_validate_bronze_and_gold_flag_corruption(spark):
    # Deliberately corrupted layers, made up for the test.
    landed = spark.createDataFrame(landed_rows(), BRONZE_SCHEMA)
    bronze = cleaning.stamp_ingestion(landed).limit(5).withColumn("source_file", F.lit(None).cast("string"))
    result = {r["check"]: r for r in checks.validate_bronze(landed, bronze).collect()}
    assert result["non_empty"]["passed"]
    assert not result["row_count_matches_source"]["passed"]
    assert result["lineage_filled"]["actual"] == "5" and not result["lineage_filled"]["passed"]

    store = store_for(spark)
    silver = cleaning.clean_loans(cleaning.stamp_ingestion(landed))
    gold = layers.gold_scoring(silver, store)
    good = {r["check"]: r["passed"] for r in checks.validate_gold(spark, gold).collect()}
    assert len(good) == 17 and all(good.values())
    broken = dict(gold)
    broken["loan_purpose_risk"] = None
    broken["loan_default_summary"] = gold["loan_default_summary"].withColumn("total_loans", F.col("total_loans") + 1)
    bad = {r["check"]: r for r in checks.validate_gold(spark, broken).collect()}
    assert bad["exists:loan_purpose_risk"]["actual"] == "false"
    assert bad["loans_total:loan_purpose_risk"]["actual"] == "null"
    assert not bad["loans_total:loan_default_summary"]["passed"]


def test_publish_matches_lazy_snapshot_replace(spark):
    store = store_for(spark)
    landed = spark.createDataFrame(landed_rows(), BRONZE_SCHEMA)
    scored = layers.gold_scoring(cleaning.clean_loans(cleaning.stamp_ingestion(landed)), store)["customer_risk_score"]
    day = dt.date(2026, 3, 10)
    serving_store = store_for(spark)
    history = daily.seed_serving_scores(daily.publish_score_snapshot(scored, scored.limit(0), store, dt.date(2026, 3, 9)),
                                        serving_store)
    preview = serving.replace_snapshot(
        history,
        serving.new_serving_rows(serving.serving_scored_rows(
            serving.without_violations(scored, serving.constraint_violations(scored)), day), history),
        day,
    )
    expected = preview.select([c for c in serving.SERVING_OUTPUT_COLUMNS if c != "created_at"]).collect()
    published = daily.publish_score_snapshot(scored, history, serving_store, day)
    cols = [c for c in serving.SERVING_OUTPUT_COLUMNS if c != "created_at"]
    assert sorted(published.select(cols).collect()) == sorted(expected)


def test_approximate_box_within_rank_error(spark):
    from riskbook import queries as q
    from tests.conftest import data_dir

    where = data_dir("sf0.01")
    approx = {r["default_flag"]: r for r in q.loan_amount_box_approx(spark, where).collect()}
    exact = {r["default_flag"]: r for r in q.loan_amount_box(spark, where).collect()}
    amounts = q.scored(spark, where, ()).select("default_flag", "loan_amount").collect()
    for flag, row in approx.items():
        values = sorted(a["loan_amount"] for a in amounts if a["default_flag"] == flag)
        n = len(values)
        assert row["loans"] == n == exact[flag]["loans"]
        assert (row["min_amount"], row["max_amount"]) == (values[0], values[-1])
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            v = row[name]
            assert v in values
            lo = values.index(v)
            hi = n - 1 - values[::-1].index(v)
            target = p * n
            assert min(abs(r - target) for r in range(lo, hi + 1)) <= 0.01 * n + 1


def test_daily_runs_of_two_dates_share_one_id_sequence(spark):
    store = store_for(spark)
    landed = spark.createDataFrame(landed_rows(), BRONZE_SCHEMA)
    first, second = dt.date(2026, 3, 10), dt.date(2026, 3, 11)
    for day in (first, second):
        daily.daily_risk_run(spark, landed, store, day, publish=True)
    table = store.table(daily.SERVING_SCORES_TABLE)
    later = sorted(r.id for r in table.where(F.col("processed_date") == second).collect())
    daily.daily_risk_run(spark, landed, store, first, publish=True)
    rows = store.table(daily.SERVING_SCORES_TABLE).collect()
    assert {r.processed_date for r in rows} == {first, second}
    assert len({r.id for r in rows}) == len(rows)
    assert sorted(r.id for r in rows if r.processed_date == second) == later


def test_backfill_clears_a_date_whose_loans_all_fail_now(spark):
    store = store_for(spark)
    landed = spark.createDataFrame(landed_rows(), BRONZE_SCHEMA)
    bad = landed.withColumn("Age", F.when(F.col("source_file").contains("dt=2026-03-03"), "abc").otherwise(F.col("Age")))
    day = F.col("processed_date") == dt.date(2026, 3, 3)
    for run in (daily.backfill_daily_runs, daily.backfill_daily_kpi):
        before = run(landed, store)
        others = before.where(~day).count()
        assert before.where(day).count() > 0
        after = run(bad, store)
        assert after.where(day).count() == 0 and after.where(~day).count() == others


def test_merge_into_bucketed_table_shuffles_only_the_batch(spark):
    buckets = {daily.SERVING_SCORES_TABLE: ("loan_id", 8)}
    store = TableStore(spark, tempfile.mkdtemp(prefix="riskbook-store-"), f"t_{new_version().replace('-', '_')}", buckets=buckets)
    plain, day = store_for(spark), dt.date(2026, 3, 10)
    landed = spark.createDataFrame(landed_rows(), BRONZE_SCHEMA)
    scored = layers.gold_scoring(layers.silver_clean(cleaning.stamp_ingestion(landed), plain), plain)["customer_risk_score"]
    history = serving.serving_scored_rows(scored.where("loan_id < 'L020'"), day).withColumn("id", F.monotonically_increasing_id() + 1)
    columns = [c for c in serving.SERVING_OUTPUT_COLUMNS if c != "created_at"]
    results = []
    for target in (store, plain):
        daily.seed_serving_scores(history.unionByName(history.withColumn("processed_date", F.lit(dt.date(2026, 3, 1)))), target)
        daily.upsert_scores(scored.where("loan_id > 'L010'"), target, day)
        results.append(sorted(target.table(daily.SERVING_SCORES_TABLE).select(columns).collect(), key=str))
    assert results[0] == results[1] and len(results[0]) > 40
    stored = store.table(daily.SERVING_SCORES_TABLE).where(F.col("processed_date") == F.lit(day))
    joined = stored.join(scored.select("loan_id").hint("merge"), "loan_id")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in plan


def folder_of_files(spark, rows) -> str:
    """A folder of tables in which the landed lines are a folder of several files."""
    folder = tempfile.mkdtemp(prefix="riskbook-tables-")
    spark.createDataFrame(rows, BRONZE_SCHEMA).repartition(3).write.parquet(f"{folder}/loan_applications.parquet")
    return folder
