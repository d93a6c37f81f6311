"""A model of default, trained on past applications and applied to later ones."""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskbook.schema import CATEGORY_FIELDS
from riskbook.sources.store import new_version, shared_root

# Fields without an upper bound are compressed, so that an absurd value cannot rule the fit.
UNBOUNDED = ("income", "loan_amount", "months_employed", "num_credit_lines", "loan_term")
BOUNDED = ("age", "credit_score", "interest_rate", "dti_ratio")
# Debt beyond half of the income weighs more than debt below it.
HIGH_DTI = 0.5
# Categories are hashed: no list of values is gathered, and an unseen value has weight 0.
HASHED_FEATURES = 1 << 14


def with_inputs(loans: DataFrame) -> DataFrame:
    """Loans with the model's inputs, columns ``x_...``."""
    numbers = {f"x_{c}": F.asinh(F.col(c).cast("double")) for c in UNBOUNDED}
    numbers |= {f"x_{c}": F.col(c).cast("double") for c in BOUNDED}
    texts = {f"x_{c}": F.lower(F.trim(F.coalesce(F.col(c), F.lit("")))) for c in CATEGORY_FIELDS}
    return loans.withColumns(numbers | texts | {
        "x_dti_excess": F.greatest(F.col("dti_ratio") - HIGH_DTI, F.lit(0.0)),
        "x_dti_high": (F.col("dti_ratio") > HIGH_DTI).cast("double"),
    })


def fit_default_model(loans: DataFrame, path: str | None = None) -> PipelineModel:
    """Logistic regression of default_flag on all other application fields of at least one loan.

    The model is saved under ``path``, by default in the session's shared folder, and read
    back: a freshly fitted one holds on to its session through the training summary.
    """
    inputs = with_inputs(loans)
    hasher = FeatureHasher(inputCols=[c for c in inputs.columns if c.startswith("x_")], outputCol="features",
                           numFeatures=HASHED_FEATURES)
    regression = LogisticRegression(labelCol="default_flag", maxIter=50, regParam=0.001)
    path = path or f"{shared_root(loans.sparkSession)}/riskbook/default_model/{new_version()}"
    Pipeline(stages=[hasher, regression]).fit(inputs).write().save(path)
    return PipelineModel.load(path)


def predict_default(model: PipelineModel, loans: DataFrame) -> DataFrame:
    """loan_id, default_flag and default_probability of every loan."""
    chance = vector_to_array("probability")[1]
    return model.transform(with_inputs(loans)).select("loan_id", "default_flag", chance.alias("default_probability"))


def split_by_submission(silver: DataFrame, split: _dt.date) -> tuple[DataFrame, DataFrame]:
    """Loans submitted before ``split``, and later ones; those without a time are in neither."""
    start = F.lit(split).cast("timestamp")
    return silver.where(F.col("submitted_at") < start), silver.where(F.col("submitted_at") >= start)


def auc(rows: DataFrame, score: str) -> float:
    """Area under the ROC curve of a score column against default_flag."""
    return BinaryClassificationEvaluator(rawPredictionCol=score, labelCol="default_flag").evaluate(rows)
