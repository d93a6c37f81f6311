"""Training, saving and applying the model of default."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskbook.operators import default_model as model_of
from riskbook.operators.scoring import score_loans
from riskbook.sources.store import TableStore, new_version

AUC_TABLE = "default_model_auc"


def train_and_predict(silver: DataFrame, split: _dt.date, store: TableStore) -> DataFrame:
    """Train on loans submitted before ``split`` and predict the later ones.

    The fitted model is saved under the store's folder, and a table compares its test AUC with
    that of the risk score.  Without training loans nothing is known: every chance is 0.5.
    """
    past, later = model_of.split_by_submission(silver, split)
    if past.isEmpty():
        return later.select("loan_id", "default_flag", F.lit(0.5).alias("default_probability"))
    path = f"{store.root}/default_model/_v={new_version()}"
    model = model_of.fit_default_model(past, path)
    predicted = model_of.predict_default(model, later)
    if not later.isEmpty():
        scored = model_of.split_by_submission(score_loans(silver), split)[1]
        report = [("default_probability", model_of.auc(predicted, "default_probability"), path),
                  ("risk_score", model_of.auc(scored, "risk_score"), None)]
        store.replace(store.spark.createDataFrame(report, "score string, auc double, model string"), AUC_TABLE)
    return predicted
