"""Late-delivery risk learned from order features with Spark ML.

Training and scoring are distributed Spark ML stages: categorical fields
are hashed into a fixed number of columns, numbers are imputed, and a logistic
regression gives the probability of a late delivery.  Fields that reveal
the outcome (the late flag, the delivery status and its copy, the real
shipping days) are never features.  The fitted pipeline is stored so
later batches are scored without retraining.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Mode, category and destination country carry the signal; state and
# customer country add thousands of sparse columns that only overfit.
CATEGORICAL = ["shipping_mode", "category_name", "order_country"]
NUMERIC = ["days_for_shipment_scheduled", "product_price", "order_item_quantity", "sales",
           "order_item_discount", "order_item_profit_ratio"]
FORBIDDEN = {"late_delivery_risk", "delivery_status", "delivery_date", "days_for_shipping_real"}
FIELDS = [*CATEGORICAL, *NUMERIC, "late_delivery_risk"]
TRAIN_SHARE = 0.8
# Columns for the categorical values: far more than there are values, and no list of these is ever gathered.
HASHED_COLUMNS = 1 << 14


def features(events: DataFrame) -> DataFrame:
    """Model inputs of each event, numbers as doubles and the label (when known)."""
    cols = [F.col(c).cast("double").alias(c) for c in NUMERIC] + [F.col(c) for c in CATEGORICAL]
    return events.select("partition", "offset", "batch_id", *cols,
                         F.col("late_delivery_risk").cast("double").alias("label"))


def pipeline() -> Pipeline:
    assert not FORBIDDEN & set(CATEGORICAL + NUMERIC)
    hashed = FeatureHasher(inputCols=CATEGORICAL, outputCol="categories", numFeatures=HASHED_COLUMNS)
    imp = Imputer(inputCols=NUMERIC, outputCols=[f"{c}_imp" for c in NUMERIC], strategy="median")
    vec = VectorAssembler(inputCols=[f"{c}_imp" for c in NUMERIC] + ["categories"],
                          outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[hashed, imp, vec, lr])


def split_point(batch_log: DataFrame) -> F.Column:
    """The first batch id held out for testing (floor of 0.8 x batches), as a scalar subquery."""
    return batch_log.agg(F.floor(F.count_distinct("batch_id") * F.lit(TRAIN_SHARE))).scalar()


def labelled(events: DataFrame) -> DataFrame:
    return events.where(F.col("late_delivery_risk").isin(0, 1))


def _with_split(events: DataFrame, batch_log: DataFrame) -> DataFrame:
    return features(labelled(events)).withColumn("split", split_point(batch_log))


def train(events: DataFrame, batch_log: DataFrame, model_path: str) -> PipelineModel:
    """Fit on labelled events of the earlier batches and store the model."""
    # Iterative training reads its input many times: keep it materialised.
    train_rows = _with_split(events, batch_log).where(F.col("batch_id") < F.col("split")).persist()
    try:
        model = pipeline().fit(train_rows)
    finally:
        train_rows.unpersist()
    model.write().overwrite().save(model_path)
    return model


def score(events: DataFrame, model_path: str) -> DataFrame:
    """Late probability of each event, using the stored model."""
    model = PipelineModel.load(model_path)
    return model.transform(features(events)).select(
        "partition", "offset", vector_to_array("probability")[1].alias("late_probability"))


def held_out(events: DataFrame, batch_log: DataFrame) -> DataFrame:
    """Labelled events of the later batches (the test set)."""
    return labelled(events).where(F.col("batch_id") >= split_point(batch_log))
