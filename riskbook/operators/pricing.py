"""From risk scores to chances of default."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def default_chance_by_score(scored: DataFrame) -> DataFrame:
    """Per score: loans, defaults, and a chance of default that never falls as the score rises.

    The chances are the least-squares fit among all that never fall.  Neighbouring scores
    whose default rates fall are pooled, and share their common rate.  Scores have two
    decimals, so what is fitted has at most 10,001 rows, whatever the number of loans.
    """
    counts = scored.groupBy("risk_score").agg(
        F.count(F.lit(1)).alias("loans"), F.count_if(F.col("default_flag") == 1).alias("defaults"))
    if counts.isEmpty():
        return counts.withColumn("default_chance", F.lit(None).cast("double"))
    rated = counts.withColumn("rate", F.col("defaults") / F.col("loans")).withColumn("weight", F.col("loans").cast("double"))
    rows = VectorAssembler(inputCols=["risk_score"], outputCol="score").transform(rated)
    fitted = IsotonicRegression(featuresCol="score", labelCol="rate", weightCol="weight", predictionCol="pool").fit(rows).transform(rows)
    # The pools' rates are divided anew, free of the fit's rounding.
    pool = Window.partitionBy("pool")
    chance = F.sum("defaults").over(pool) / F.sum("loans").over(pool)
    return fitted.select("risk_score", "loans", "defaults", chance.alias("default_chance"))
