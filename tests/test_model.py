"""The late-delivery risk model: stored, reused, and better than chance on later batches."""

import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from parcelflow.operators import risk_model
from parcelflow.plans import tables as jobs
from parcelflow.sources.tables import read_batch_log


def test_held_out_auc_and_stored_model(spark, sf001, workdir):
    path = f"{workdir}/model"
    scores = jobs.late_delivery_risk_model(spark, sf001, path)
    assert os.path.isdir(path.replace("file:", ""))
    events = jobs.batched_events(spark, sf001)
    test = risk_model.held_out(events, read_batch_log(spark, sf001))
    assert scores.count() == test.count()
    assert scores.where((F.col("late_probability") < 0) | (F.col("late_probability") > 1)).count() == 0
    labelled = scores.join(test.select("partition", "offset", F.col("late_delivery_risk").cast("double")
                                       .alias("label")), ["partition", "offset"])
    auc = BinaryClassificationEvaluator(rawPredictionCol="late_probability").evaluate(labelled)
    assert auc >= 0.60
    # The stored model scores again without retraining and gives the same answer.
    again = risk_model.score(test, path)
    assert scores.exceptAll(again).count() == 0


def test_forbidden_fields_are_never_features():
    used = set(risk_model.CATEGORICAL) | set(risk_model.NUMERIC)
    assert not used & risk_model.FORBIDDEN
