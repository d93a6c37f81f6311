"""Sampling documents so that soft domains reach target shares of all tokens."""

from __future__ import annotations

import json

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskbook.llm.storage import SharedTables

#: Labelled documents that the classifier learns from, on average, if there are so many.
SAMPLE_ROWS = 8_000
#: Letters of a word that count, and hashed features.
STEM, FEATURES = 5, 1 << 14


def _words(text: Column) -> Column:
    return F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+")


def with_features(rows: DataFrame, text: Column) -> DataFrame:
    """Add ``tokens_`` (the number of words of ``text``) and ``x_``, which word stems occur."""
    words = rows.withColumn("words_", _words(text))
    stems = words.withColumn("tokens_", F.size("words_")).withColumn(
        "words_", F.array_distinct(F.transform("words_", lambda w: F.substring(w, 1, STEM)))
    )
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="words_", outputCol="x_").transform(stems).drop("words_")


def domain_posteriors(docs: DataFrame, labelled: DataFrame, domains: list[str], tables: SharedTables) -> DataFrame:
    """``row_`` (a whole row of ``docs``), ``tokens_`` and ``p_``, the probability of each of ``domains``.

    ``labelled`` has ``doc_id`` and ``domain``.  About :data:`SAMPLE_ROWS` ids are learnt
    from, drawn by hash; unknown domains and null ids are passed over.
    """
    number = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1
    known = labelled.withColumn("y_", number.cast("double")).where("doc_id is not null and y_ >= 0").groupBy("doc_id").agg(F.max("y_").alias("y_"))
    share = min(1.0, SAMPLE_ROWS / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    # The draw has a fixed expected size, so it may be broadcast.
    sample = with_features(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"), F.col("text")).select("doc_id", "x_", "y_")
    # The sample is small, and every training step visits all its partitions.
    sample = sample.dropDuplicates(["doc_id"]).coalesce(4).cache()
    featured = with_features(docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row_")), F.col("row_.text"))
    try:
        seen = {int(r.y_) for r in sample.select("y_").distinct().collect()}
        if len(seen) < 2:
            certain = [float(i in seen) if seen else 1 / len(domains) for i in range(len(domains))]
            return featured.withColumn("p_", F.array(*map(F.lit, certain))).drop("x_")
        regression = LogisticRegression(
            featuresCol="x_", labelCol="y_", probabilityCol="p_", family="multinomial", regParam=0.002, maxIter=40
        )
        # Read back, a model leaves behind its training summary, which holds on to the session.
        path = tables.new_path()
        regression.fit(sample).write().save(path)
        model = LogisticRegressionModel.load(path)
    finally:
        sample.unpersist()
    scored = model.transform(featured).withColumn("p_", vector_to_array("p_"))
    missing = [F.lit(0.0)] * (len(domains) - model.numClasses)
    return scored.select("row_", "tokens_", F.concat("p_", F.array(*missing).cast("array<double>")).alias("p_"))


def fit_rates(members: DataFrame, targets: list[float], once: int, steps: int = 40, tolerance: float = 0.002) -> Column:
    """Nonnegative document rates whose expected domain totals match ``targets``, as a column.

    ``members`` has ``tokens_`` and ``p_``.  The sample's size is such that domain number
    ``once`` keeps its present total, so its documents are used about once.  Projected gradient descent on the squared
    misses, each divided by its domain's present share, starts with a rate of 1 for all.
    A step needs only the domains' totals under the present rates, summed by Spark; a
    document works out its own rate from the steps taken so far, so no rates are stored.
    The steps reach the executors as one text value: the plan is the same for any number of them.
    """
    count = len(targets)

    def rates(taken: list[list[float]]) -> Column:
        moves = F.from_json(F.lit(json.dumps(taken)), "array<array<double>>")
        move = lambda m: F.aggregate(F.zip_with(m, "p_", lambda x, p: x * p), F.lit(0.0), lambda a, b: a + b)
        return F.aggregate(moves, F.lit(1.0), lambda r, m: F.greatest(F.lit(0.0), r - move(m)))

    def totals(taken: list[list[float]]) -> np.ndarray:
        used = members.select("p_", (F.col("tokens_") * rates(taken)).alias("used"))
        row = used.agg(*[F.sum(F.col("used") * F.col("p_")[k]) for k in range(count)]).first()
        return np.array([float(x or 0) for x in row])

    taken: list[list[float]] = []
    now = totals(taken)
    wanted = np.array(targets, float) / sum(targets)
    if not now[once] or not wanted[once]:
        return F.lit(1.0)
    everything = now.sum()
    present = now / everything
    budget = now[once] / wanted[once]
    for _ in range(steps):
        miss = now / budget - wanted
        miss[~(present > 0)] = 0
        if np.abs(miss).max() <= tolerance:
            break
        taken.append((miss * budget / everything / np.maximum(present, 1e-9)).tolist())
        now = totals(taken)
    return rates(taken)


def mix_to_targets(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], once: str) -> DataFrame:
    """``docs`` sampled so that domains reach their ``targets``, as shares of all words.

    Documents of the domain ``once`` are used about once, those of others as often as it takes.
    A document belongs to every domain to the degree that the classifier says.  One with
    rate 2.3 is returned twice, and with a chance of 0.3, fixed by a hash of its id and
    text, once more.  Equal documents have equal rates, and each repeated row is a document
    of its own.  Null and empty texts have no words and count as any other short one; an
    empty table gives an empty one.  All columns are kept, whatever their names.
    """
    tables = SharedTables(docs.sparkSession)
    domains = list(targets)
    members = tables.write(domain_posteriors(docs, labelled, domains, tables))
    rate = fit_rates(members, [targets[d] for d in domains], domains.index(once))
    chance = F.pmod(F.xxhash64("row_.doc_id", "row_.text", F.lit("mix")), F.lit(1_000_003)) / 1_000_003
    copies = F.floor(rate + chance).cast("int")
    return members.select("row_", F.explode(F.array_repeat(F.lit(1), copies)).alias("copy_")).select("row_.*")
