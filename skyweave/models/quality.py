"""Predict from photometry whether volunteers would call a source a good
disk candidate.

Training labels come from the subjects' consensus (a source is positive
when the consensus of its lowest labelled subject is 'good'); features are
the infrared colours and magnitudes of the stored source.  Training and
scoring use Spark ML, so both run distributed over the full tables.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["w1mpro", "w4mpro", "k_m_2mass", "w1_w2", "w2_w3", "w3_w4", "w1_w4", "k_w1"]
GOOD_LABEL = "good"


def feature_frame(sources: DataFrame) -> DataFrame:
    c = F.col
    return sources.select(
        "designation", "w1mpro", "w4mpro", "k_m_2mass",
        (c("w1mpro") - c("w2mpro")).alias("w1_w2"), (c("w2mpro") - c("w3mpro")).alias("w2_w3"),
        (c("w3mpro") - c("w4mpro")).alias("w3_w4"), (c("w1mpro") - c("w4mpro")).alias("w1_w4"),
        (c("k_m_2mass") - c("w1mpro")).alias("k_w1"))


def training_labels(subjects: DataFrame, consensus: DataFrame) -> DataFrame:
    """(designation, label 0/1) from the consensus of each source's subjects:
    positive when any of its subjects reaches a 'good' consensus."""
    s = subjects.where(F.col("wise_id").isNotNull()).select(
        F.col("wise_id").alias("designation"), "ddid").distinct()
    j = s.join(consensus.select("ddid", "label"), "ddid")
    return j.groupBy("designation").agg(
        F.max((F.col("label") == GOOD_LABEL).cast("double")).alias("label"))


def build_pipeline() -> Pipeline:
    imputed = [f"{c}_i" for c in FEATURES]
    return Pipeline(stages=[
        Imputer(inputCols=FEATURES, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=imputed, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def train_and_score(sources: DataFrame, labels: DataFrame, seed: int = 7):
    """Fit on all labelled sources and score the unlabelled ones.

    Returns (model, scores, held-out area under ROC) where scores holds
    (designation, p_good, predicted) for every source without votes.  The
    area comes from a model fitted on four fifths of the labelled sources.
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    feats = feature_frame(sources)
    labelled = feats.join(labels, "designation")
    train, test = labelled.randomSplit([0.8, 0.2], seed=seed)
    auc = None
    if not train.isEmpty() and not test.isEmpty():
        auc = BinaryClassificationEvaluator(labelCol="label").evaluate(build_pipeline().fit(train).transform(test))
    model = build_pipeline().fit(labelled)
    unvoted = feats.join(labels.select("designation"), "designation", "left_anti")
    scored = model.transform(unvoted).select(
        "designation", F.get(vector_to_array("probability"), 1).alias("p_good"),
        F.col("prediction").cast("int").alias("predicted"))
    return model, scored, auc
