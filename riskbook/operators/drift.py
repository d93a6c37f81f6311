"""How far distributions move from one load to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskbook.operators.quantiles import value_bucket

DRIFT_FEATURES = (
    "age", "income", "loan_amount", "credit_score", "months_employed", "num_credit_lines", "interest_rate",
    "loan_term", "dti_ratio", "risk_score",
)


def load_drift(loads: DataFrame, features: tuple = DRIFT_FEATURES) -> DataFrame:
    """Per load but the first, and feature: the Kolmogorov-Smirnov distance from the load before.

    A load is the rows of one processed_date.  Equal values are counted before they are
    sorted.  Shares up to a value are prefix sums in two steps, over ranges of values and
    within each range, so no task sorts all values of a load.
    """
    by_date = Window.orderBy("processed_date")
    # One row per date.
    sizes = loads.groupBy("processed_date").agg(F.count(F.lit(1)).alias("loans"))
    pairs = sizes.select(
        "processed_date", "loans", F.lag("processed_date").over(by_date).alias("previous_date"),
        F.lag("loans").over(by_date).alias("previous_loans"), F.lead("processed_date").over(by_date).alias("next_date"),
    )
    each = F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features]))
    counts = loads.select("processed_date", each).groupBy("processed_date", "feature", "value").agg(
        F.count(F.lit(1)).alias("n"))
    # A load's values count for itself and, as the ones before, for the next load.
    nothing = F.lit(0).cast("bigint")
    roles = F.inline(F.array(
        F.struct(F.col("processed_date").alias("load"), F.col("n").alias("now"), nothing.alias("before")),
        F.struct(F.col("next_date").alias("load"), nothing.alias("now"), F.col("n").alias("before")),
    ))
    values = (
        counts.join(F.broadcast(pairs.select("processed_date", "next_date")), "processed_date")
        .select("feature", "value", roles).where("load IS NOT NULL")
        .groupBy("load", "feature", "value").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
        .withColumn("range", value_bucket(F.col("value")))
    )
    totals = values.groupBy("load", "feature", "range").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    lower = Window.partitionBy("load", "feature").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("load", "feature", "range", *[
        F.coalesce(F.sum(c).over(lower), F.lit(0)).alias(f"{c}_below") for c in ("now", "before")])
    up_to = Window.partitionBy("load", "feature", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    placed = values.join(starts, ["load", "feature", "range"]).select(
        "load", "feature", *[(F.col(f"{c}_below") + F.sum(c).over(up_to)).alias(c) for c in ("now", "before")])
    compared = placed.join(F.broadcast(pairs.where("previous_date IS NOT NULL")), F.col("load") == F.col("processed_date"))
    distance = F.max(F.abs(F.col("now") / F.col("loans") - F.col("before") / F.col("previous_loans")))
    return compared.groupBy("processed_date", "feature", "previous_date", "loans", "previous_loans").agg(
        distance.alias("ks_distance"))
