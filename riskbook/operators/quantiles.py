"""Quartiles and box-plot figures that scale to very large groups.

Exact quartiles (linear interpolation at position (n - 1) x p) are found by
counting, not by gathering a group's values:

1. distinct (group, value) pairs with their multiplicity (map-side combined);
2. every value falls in a log-spaced bucket -- a monotone key, so buckets are
   contiguous value ranges -- and bucket totals give each bucket's first rank;
3. only the few buckets that hold a target rank are ranked value by value.

A bucket spans a relative width of about 2^(1/4096) - 1 (0.017 %), so the
values ranked in step 3 are a tiny slice of the group.  The approximate
variant uses Spark's bounded-memory percentile sketch instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

QUARTILES = (("q1", 0.25), ("median", 0.5), ("q3", 0.75))

# Buckets per doubling of the value: the resolution of the rank search.
BUCKETS_PER_OCTAVE = 4096


def value_bucket(value: Column) -> Column:
    """A monotone (non-decreasing) integer key of a double value."""
    scaled = F.log2(F.abs(value)) * F.lit(BUCKETS_PER_OCTAVE)
    return (
        F.when(value > 0, F.floor(scaled) + F.lit(1 << 40))
        .when(value == 0, F.lit(0).cast("bigint"))
        .otherwise(F.lit(-(1 << 40)) - F.floor(scaled))
    )


def exact_quartiles(rows: DataFrame, group: str, value: str) -> DataFrame:
    """Per group: loans, q1, median, q3 (exact, linearly interpolated)."""
    vals = rows.select(group, F.col(value).cast("double").alias("v")).filter(F.col("v").isNotNull())
    counts = vals.groupBy(group, "v").agg(F.count(F.lit(1)).alias("c")).withColumn("b", value_bucket(F.col("v")))
    per_bucket = counts.groupBy(group, "b").agg(F.sum("c").alias("bc"))
    # Buckets are few (bounded by the value range, not the row count).
    bucket_start = per_bucket.select(
        group, "b", "bc",
        F.coalesce(
            F.sum("bc").over(Window.partitionBy(group).orderBy("b").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("start"),
    )
    # Group sizes from the bucket totals: no further pass over the values.
    sizes = per_bucket.groupBy(group).agg(F.sum("bc").alias("n"))
    # Target 0-based ranks: floor(pos) and the next one, for each quartile.
    targets = sizes.select(
        group, "n",
        F.explode(F.array(*[
            F.struct(F.lit(name).alias("q"), ((F.col("n") - 1).cast("double") * F.lit(p)).alias("pos"))
            for name, p in QUARTILES
        ])).alias("t"),
    ).select(group, "n", "t.q", "t.pos")
    targets = targets.select(
        group, "n", "q", "pos",
        F.explode(F.array(
            F.floor("pos").cast("bigint"),
            F.least(F.floor("pos").cast("bigint") + 1, F.col("n") - 1),
        )).alias("rank"),
    )
    wanted = bucket_start.join(F.broadcast(targets), group).filter(
        (F.col("rank") >= F.col("start")) & (F.col("rank") < F.col("start") + F.col("bc"))
    ).select(group, "b", "start", "rank")
    hot = wanted.select(group, "b", "start").distinct()
    # Rank values only inside the target buckets (each a narrow value range).
    in_hot = counts.join(F.broadcast(hot), [group, "b"])
    w = Window.partitionBy(group, "b").orderBy("v")
    before = F.coalesce(F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranked = in_hot.select(group, "b", "v", (F.col("start") + before).alias("lo"), "c")
    # The value at a rank: lo <= rank < lo + c.
    picked = ranked.join(F.broadcast(wanted.select(group, "b", "rank")), [group, "b"]).filter(
        (F.col("rank") >= F.col("lo")) & (F.col("rank") < F.col("lo") + F.col("c"))
    ).select(group, "rank", "v")
    at_rank = targets.join(picked, [group, "rank"])
    per_q = at_rank.groupBy(group, "n", "q", "pos").agg(
        F.min_by("v", "rank").alias("v0"), F.max_by("v", "rank").alias("v1")
    )
    frac = F.col("pos") - F.floor("pos")
    per_q = per_q.select(group, "n", "q", (F.col("v0") + (F.col("v1") - F.col("v0")) * frac).alias("qv"))
    wide = per_q.groupBy(group, "n").agg(
        *[F.max(F.when(F.col("q") == name, F.col("qv"))).alias(name) for name, _ in QUARTILES]
    )
    return wide.select(group, F.col("n").alias("loans"), *[name for name, _ in QUARTILES])


def approx_quartiles(rows: DataFrame, group: str, value: str, accuracy: int = 1000) -> DataFrame:
    """Per group: loans, q1, median, q3 from ``percentile_approx`` (actual values,
    rank error at most loans / accuracy)."""
    q = F.percentile_approx(F.col(value).cast("double"), [p for _, p in QUARTILES], accuracy)
    agg = rows.filter(F.col(value).isNotNull()).groupBy(group).agg(F.count(F.lit(1)).alias("loans"), q.alias("_q"))
    return agg.select(group, "loans", *[F.col("_q")[i].alias(name) for i, (name, _) in enumerate(QUARTILES)])


def box_from_quartiles(rows: DataFrame, quartiles: DataFrame, group: str, value: str) -> DataFrame:
    """Extremes, 1.5 x IQR whiskers and outlier count given per-group quartiles.

    ``quartiles`` has one row per group (a handful of rows), so it is broadcast
    to a single grouped aggregate over the rows.
    """
    fences = quartiles.select(
        group, "loans", "q1", "median", "q3",
        (F.col("q1") - (F.col("q3") - F.col("q1")) * 1.5).alias("_lo"),
        (F.col("q3") + (F.col("q3") - F.col("q1")) * 1.5).alias("_hi"),
    )
    v = F.col(value).cast("double")
    joined = rows.filter(F.col(value).isNotNull()).select(group, v.alias("_v")).join(F.broadcast(fences), group)
    x = F.col("_v")
    stats = joined.groupBy(group, "loans", "q1", "median", "q3").agg(
        F.min(x).alias("min_amount"),
        F.max(x).alias("max_amount"),
        F.min(F.when(x >= F.col("_lo"), x)).alias("lower_whisker"),
        F.max(F.when(x <= F.col("_hi"), x)).alias("upper_whisker"),
        F.sum(F.when((x < F.col("_lo")) | (x > F.col("_hi")), 1).otherwise(0)).cast("bigint").alias("outliers"),
    )
    return stats.select(
        group, "loans", "min_amount", "q1", "median", "q3", "max_amount", "lower_whisker", "upper_whisker", "outliers"
    )
