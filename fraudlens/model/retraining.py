"""Retrain the fraud model with live payments and keep the better model."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.model.training import CATEGORY_COLUMNS, area_under_roc, fit, predictions, training_frame
from fraudlens.operators.ranking import running_totals

log = logging.getLogger(__name__)

TEST_ONE_IN = 5


def split_newest(payments: DataFrame, order: list[str], work_dir: str) -> DataFrame:
    """``payments`` with ``newest``, true for the last fifth of them (rounded down) by ``order``, which tells them apart."""
    ranked = running_totals(payments.withColumn("_row", F.lit(1)), [], order, ["_row"], f"{work_dir}/ordered")
    newest = F.expr(f"all__row - up_to__row < all__row div {TEST_ONE_IN}")
    ranked.select(*payments.columns, newest.alias("newest")).write.mode("overwrite").parquet(f"{work_dir}/split")
    return payments.sparkSession.read.parquet(f"{work_dir}/split")


def _area(model: PipelineModel, test: DataFrame) -> float:
    """Area under the ROC curve; a model that has seen one label only cannot tell payments apart."""
    return area_under_roc(predictions(model, test)) if model.stages[-1].numClasses > 1 else 0.5


def retrain(archive: DataFrame, payments: DataFrame, order: list[str], model_path: str, work_dir: str) -> dict:
    """Fit a candidate on the archive and all but the newest live payments, and compare it on these with the model at ``model_path``.

    The candidate replaces that model only if its area under the ROC curve is no smaller. If the newest payments hold a single
    label, no model can be judged on them: both areas are None and the current model stays. The candidate sees amounts
    through a logarithm, because a topic may hold absurd ones.
    """
    used = ["amount", *CATEGORY_COLUMNS, "label"]
    live = training_frame(payments.withColumn("amount", F.col("amount").cast("double"))).select(*order, *used)
    split = split_newest(live, order, work_dir)
    test = split.where("newest").select(*used)
    train = training_frame(archive).select(*used).unionByName(split.where("NOT newest").select(*used))
    labels = {r["label"]: r["count"] for r in test.groupBy("label").count().collect()}
    result = {"train_rows": train.count(), "test_rows": sum(labels.values()), "current_auc": None, "candidate_auc": None, "promoted": False}
    if len(labels) == 2:
        candidate = fit(train, log_amount=True)
        result["current_auc"] = _area(PipelineModel.load(model_path), test)
        result["candidate_auc"] = _area(candidate, test)
        result["promoted"] = result["candidate_auc"] >= result["current_auc"]
        if result["promoted"]:
            # Replacing a model is not atomic: if the job dies while it does so, a whole copy is left here.
            candidate.write().overwrite().save(f"{work_dir}/candidate")
            candidate.write().overwrite().save(model_path)
    log.info("retraining: %s", result)
    return result
