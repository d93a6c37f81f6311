"""Comparing published snapshots through small summaries kept per date.

A date's loans are summarised once, by sketches of bounded size.  Any range of dates, or
any two dates, is then answered from the summaries, without reading loans again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskbook.operators.quantiles import QUARTILES

# Size of a quantile sketch: a rank is off by about half a percent of the loans.
QUANTILE_SIZE = 512
# Base-2 logarithm of the loans that a set sketch holds exactly; beyond, counts are off by about 0.4 %.
SET_SIZE_LOG2 = 16

TREND_DAYS = (7, 30, 90)


def amount_summaries(served: DataFrame) -> DataFrame:
    """Per date and default flag: loans with an amount, extremes and a quantile sketch of the amounts."""
    return served.where("loan_amount IS NOT NULL").groupBy("processed_date", "default_flag").agg(
        F.count(F.lit(1)).alias("loans"),
        F.min("loan_amount").alias("min_amount"),
        F.max("loan_amount").alias("max_amount"),
        F.kll_sketch_agg_double(F.col("loan_amount").cast("double"), QUANTILE_SIZE).alias("amounts"),
    )


def amount_trend(summaries: DataFrame, days: tuple = TREND_DAYS) -> DataFrame:
    """Box-plot figures over the last 7, 30 and 90 days before each summarised date, from amount_summaries' rows.

    Loans and extremes are exact; the quartiles are amounts whose rank is nearly right.
    """
    dates = summaries.select("processed_date").distinct()
    window = F.explode(F.array(*map(F.lit, days))).alias("window_days")
    reached = F.explode(F.expr("sequence(day, date_add(day, window_days - 1))")).alias("processed_date")
    spread = summaries.withColumnRenamed("processed_date", "day").select("*", window).select("*", reached)
    merged = spread.join(dates, "processed_date").groupBy("processed_date", "window_days", "default_flag").agg(
        F.sum("loans").alias("loans"), F.min("min_amount").alias("min_amount"), F.max("max_amount").alias("max_amount"),
        F.kll_merge_agg_double("amounts").alias("amounts"),
    )
    kind = dict(summaries.dtypes)["min_amount"]
    quartile = [F.kll_sketch_get_quantile_double("amounts", F.lit(p)).cast(kind).alias(name) for name, p in QUARTILES]
    return merged.select("processed_date", "window_days", "default_flag", "loans", "min_amount", *quartile, "max_amount")


def loan_sets(served: DataFrame) -> DataFrame:
    """Per date, a sketch of the set of its loan ids."""
    return served.where("loan_id IS NOT NULL").groupBy("processed_date").agg(
        F.theta_sketch_agg("loan_id", SET_SIZE_LOG2).alias("loans"))


def turnover(sets: DataFrame) -> DataFrame:
    """For any two dates, how many loans stayed, left and entered between them, from loan_sets' rows."""
    dates = sets.select("processed_date").distinct()
    later = F.col("to_date") > F.col("from_date")
    # One row per two dates; the sketches join by date afterwards.
    pairs = dates.toDF("from_date").join(dates.toDF("to_date"), later)
    earlier = sets.select(F.col("processed_date").alias("from_date"), F.col("loans").alias("a"))
    both = pairs.join(earlier, "from_date").join(earlier.toDF("to_date", "b"), "to_date")

    def size(sketch):
        return F.theta_sketch_estimate(sketch).cast("bigint")

    return both.select(
        "from_date", "to_date",
        size(F.theta_intersection("a", "b")).alias("stayed"),
        size(F.theta_difference("a", "b")).alias("left"),
        size(F.theta_difference("b", "a")).alias("entered"),
    )
