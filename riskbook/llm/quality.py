"""A quality classifier of sparse rules: tree paths over text statistics, weighted by lasso regression."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that a fit reads, on average, if there are so many.
SAMPLE_ROWS = 20_000
TREES, DEPTH = 10, 3
LASSO = 0.0003

STATISTICS = (
    "characters", "words", "mean_word", "longest_word", "upper", "digits", "spaces", "marks", "symbols",
    "repeated_words", "distinct_words", "mean_line", "repeated_lines",
)


def _octets(characters: bytes) -> np.ndarray:
    found = np.zeros(256)
    found[list(characters)] = 1
    return found


_CLASSES = np.stack(
    [
        _octets(bytes(range(ord("0"), ord("9") + 1))),
        _octets(b" \t\n\r\x0b\x0c"),
        _octets(b".,;:!?'\"()-"),
        _octets(b"#$%&*+/<=>@[\\]^_`{|}~"),
    ]
)


def text_statistics(text: str | None) -> tuple:
    """The values of :data:`STATISTICS` for one whole text; shares lie between 0 and 1."""
    text = text or ""
    words, lines = text.split(), text.split("\n")
    n, characters = max(1, len(words)), max(1, len(text))
    octets = np.bincount(np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8), minlength=256)
    digits, spaces, marks, symbols = (_CLASSES @ octets).tolist()
    # Long texts repeat words anyway, so distinct words are counted per stretch of 100.
    fresh = sum(len(set(words[i : i + 100])) for i in range(0, len(words), 100))
    same = sum(a == b for a, b in zip(words, words[1:]))
    upper = sum(map(str.isupper, words))
    return (
        float(len(text)), float(len(words)), sum(map(len, words)) / n, float(max(map(len, words), default=0)), upper / n,
        digits / characters, spaces / characters, marks / characters, symbols / characters,
        same / n, fresh / n, len(text) / len(lines), 1 - len(set(lines)) / len(lines),
    )


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with one double column per statistic, prefixed ``stat_``, in a single pass over the texts."""

    @F.pandas_udf(", ".join(f"{s} double" for s in STATISTICS))
    def measure(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_statistics(t) for t in texts], columns=list(STATISTICS), dtype="float64")

    return docs.withColumn("stats_", measure(text_col)).select(
        *docs.columns, *[F.col(f"stats_.{s}").alias(f"stat_{s}") for s in STATISTICS]
    )


def tree_rules(description: str, names: list[str]) -> list[str]:
    """The SQL condition of every path from a tree's root, read from a fitted forest's description."""
    rules, path = [], []
    for line in description.splitlines():
        if re.match(r"\s*Tree \d+", line):
            path = []
        found = re.match(r"(\s*)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            depth = len(found[1])
            path = [(d, c) for d, c in path if d < depth] + [(depth, f"{names[int(found[2])]} {found[3]} {float(found[4])!r}D")]
            rules.append(" AND ".join(c for _, c in path))
    return list(dict.fromkeys(rules))


def fit_rules(measured: DataFrame, label: str, seed: int = 7) -> Column:
    """Fit on rows with ``stat_`` columns and a 0/1 ``label``; returns the probability of label 1 as a column.

    Rules come from the paths of a small random forest; lasso logistic regression keeps
    those that matter.  Without both classes there is nothing to tell apart: the mean
    label, or a half without rows, is the score of all.
    """
    names = [f"stat_{s}" for s in STATISTICS]
    # The sample is small, and every training step visits all its partitions.
    sample = measured.select(*names, F.col(label).cast("double").alias("y")).coalesce(4).cache()
    try:
        mean = sample.agg(F.avg("y")).first()[0]
        if mean in (None, 0.0, 1.0):
            return F.lit(0.5 if mean is None else mean)
        vectors = VectorAssembler(inputCols=names, outputCol="x").transform(sample)
        forest = RandomForestClassifier(
            featuresCol="x", labelCol="y", numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="onethird", seed=seed
        ).fit(vectors)
        rules = tree_rules(forest.toDebugString, names)
        if not rules:
            return F.lit(mean)
        flags = sample.select("y", F.array(*[F.expr(r).cast("double") for r in rules]).alias("rules"))
        lasso = LogisticRegression(
            featuresCol="x", labelCol="y", regParam=LASSO, elasticNetParam=1.0, standardization=False, maxIter=40
        ).fit(flags.select("y", array_to_vector("rules").alias("x")))
    finally:
        sample.unpersist()
    margin = F.lit(float(lasso.intercept))
    for rule, weight in zip(rules, lasso.coefficients.toArray().tolist()):
        if weight:
            margin = margin + F.when(F.expr(rule), weight).otherwise(0.0)
    return 1 / (1 + F.exp(-margin))


def fit_quality(docs: DataFrame, labels: DataFrame) -> Column:
    """Learn from ``labels`` (``doc_id``, ``quality`` 0 or 1) what marks a good text.

    Returns the score as a column over ``stat_`` columns.  About :data:`SAMPLE_ROWS`
    labelled ids are learnt from, drawn by hash; other labels and null ids are passed
    over, contradicting labels of one id are averaged, and of repeated documents one counts.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.round(F.avg("quality")).alias("quality_"))
    share = min(1.0, SAMPLE_ROWS / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    # The draw has a fixed expected size, so it may be broadcast.
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    return fit_rules(with_statistics(texts).dropDuplicates(["doc_id"]), "quality_")


def score_documents(docs: DataFrame, score: Column) -> DataFrame:
    """``docs`` with ``score``, from one pass over the whole texts.  A null text is scored as an empty one."""
    return with_statistics(docs).withColumn("score", score).drop(*[f"stat_{s}" for s in STATISTICS])
