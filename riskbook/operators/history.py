"""Applications as they were known on a date, and how score bounds moved from day to day.

Landed lines are first reduced to one candidate per loan and landing date.  Whatever the
number of lines that share an id, everything after that handles at most one row per loan
and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskbook.operators.cleaning import SURVIVOR_ORDER, complete, parse_loans, passes_all_rules
from riskbook.schema import FEATURES, LOAN_FIELDS
from riskbook.sources.landing import landing_date

# Columns that describe the application behind a published score.
KNOWN_FIELDS = ("submitted_at", *[f for f in LOAN_FIELDS if f not in ("loan_id", "default_flag")])


def daily_candidates(landed: DataFrame, fields: tuple) -> DataFrame:
    """Per loan and landing date, the line that would survive among those of the date, as ``best``
    (NULL if none is complete).  Lines of files without a date are ignored."""
    parsed = parse_loans(landed).withColumn("landed_on", landing_date("source_file")).where("landed_on IS NOT NULL")
    sound = F.coalesce(passes_all_rules(), F.lit(False)).alias("sound")
    rest = [f for f in fields if f not in SURVIVOR_ORDER]
    candidate = F.when(complete(), F.struct(*SURVIVOR_ORDER, "landed_on", sound, *rest))
    return parsed.groupBy("loan_id", "landed_on").agg(F.max(candidate).alias("best"))


def point_in_time_features(served: DataFrame, landed: DataFrame) -> DataFrame:
    """Every published score with the loan's application as known on that date, and the outcome learnt later.

    ``applications_so_far`` counts the loan's lines landed by then, repeated ones once.
    ``later_default`` is the default flag of the loan's present application, if that
    landed after the score was published.
    """
    best = daily_candidates(landed, (*KNOWN_FIELDS, "default_flag"))
    dated = landed.withColumn("landed_on", landing_date("source_file")).where("landed_on IS NOT NULL")
    lines = dated.groupBy(F.col("LoanID").alias("loan_id"), "landed_on", "source_file", "line_no").agg(F.lit(1).alias("one"))
    counted = lines.groupBy("loan_id", "landed_on").agg(F.count("one").alias("lines"))
    scores = served.select("loan_id", F.col("processed_date").alias("landed_on"), F.struct("id", "risk_score").alias("served"))
    # Days on which a loan's applications landed, and days on which it was scored, in one line of time.
    days = best.join(counted, ["loan_id", "landed_on"]).where("loan_id IS NOT NULL")
    events = days.unionByName(scores, allowMissingColumns=True)
    so_far = Window.partitionBy("loan_id").orderBy("landed_on").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = events.select(
        "loan_id", "landed_on", "served",
        F.max("best").over(so_far).alias("then"), F.coalesce(F.sum("lines").over(so_far), F.lit(0)).alias("applications_so_far"),
        F.max("best").over(Window.partitionBy("loan_id")).alias("now"),
    ).where("served IS NOT NULL")
    later = F.when(F.col("now.sound") & (F.col("now.landed_on") > F.col("landed_on")), F.col("now.default_flag"))
    return known.select(
        "served.id", "loan_id", F.col("landed_on").alias("processed_date"), "served.risk_score",
        *[F.when(F.col("then.sound"), F.col(f"then.{f}")).alias(f) for f in KNOWN_FIELDS],
        "applications_so_far", later.alias("later_default"),
    )


def _periods(first: Column, after: Column, levels: int) -> Column:
    """Days ``first`` to ``after`` (excluded) as few aligned periods of 1, 2, 4, ... days: (level, number)."""
    parts = []
    for level in range(levels):
        size = 1 << level
        # Rounded inwards at each level; what the next level cannot cover is left to this one.
        low, high = F.ceil(first / size), F.floor(after / size)
        upper = size * 2
        inner_low, inner_high = F.ceil(first / upper), F.floor(after / upper)
        covered = inner_low < inner_high
        left = F.when((low < high) & (~covered | (low < inner_low * 2)), F.struct(F.lit(level).alias("level"), low.alias("number")))
        right = F.when((low < high) & (~covered | (high > inner_high * 2)), F.struct(F.lit(level).alias("level"), (high - 1).alias("number")))
        parts += [left, right]
    return F.array_distinct(F.array_compact(F.array(*parts)))


def bounds_by_landing_date(candidates: DataFrame) -> DataFrame:
    """Per landing date: loans, and the extremes of the scoring features, over all applications landed by then.

    ``candidates`` are daily_candidates' rows.  A loan's survivor counts from the date it
    landed until another takes its place.  Such a stretch of days is cut into a few
    periods of 1, 2, 4, ... days; extremes are combined per period, and a date takes those
    of the periods around it.  So bounds narrow again without going back over the loans.
    """
    origin = F.lit("1970-01-01").cast("date")
    by_day = Window.partitionBy("loan_id").orderBy("landed_on")
    standing = candidates.select("loan_id", "landed_on", F.max("best").over(by_day).alias("best"))
    changed = ~F.coalesce(F.lag("best").over(by_day).eqNullSafe(F.col("best")), F.lit(False))
    turns = standing.withColumn("changed", changed).where("changed")
    end = F.coalesce(F.lead("landed_on").over(by_day), F.lit("9999-12-31").cast("date"))
    stretches = turns.select("best", F.date_diff("landed_on", origin).alias("first"), end.alias("end")).where("best.sound")
    # One row per date.
    dates = candidates.select(F.col("landed_on").alias("landing_date")).distinct().withColumn("day", F.date_diff("landing_date", origin))
    last = dates.agg(F.max("day") + 1).scalar()
    levels = 15  # periods of up to 16,384 days
    clipped = stretches.select("best", "first", F.least(F.date_diff("end", origin), last).alias("after"))
    extremes = [f(F.col(f"best.{c}")).alias(f"{c}_{n}") for c in FEATURES for f, n in ((F.min, "min"), (F.max, "max"))]
    periods = clipped.select("best", F.inline(_periods(F.col("first"), F.col("after"), levels))).groupBy("level", "number").agg(
        F.count(F.lit(1)).alias("loans"), *extremes)
    around = F.inline(F.array(*[F.struct(F.lit(k).alias("level"), F.floor(F.col("day") / (1 << k)).alias("number")) for k in range(levels)]))
    met = dates.select("landing_date", around).join(periods, ["level", "number"], "left")
    return met.groupBy("landing_date").agg(
        F.coalesce(F.sum("loans"), F.lit(0)).alias("loans"),
        *[f(f"{c}_{n}").alias(f"{c}_{n}") for c in FEATURES for f, n in ((F.min, "min"), (F.max, "max"))],
    )
