"""Jobs that learn from the first 200 principal component scores."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lensfold.jobs.features import clean_features
from lensfold.operators.learning import held_out, kmeans_clusters as cluster, predict_labels, train_label_classifier
from lensfold.operators.pca import pca_fit, pca_project
from lensfold.session import job_folder, stable

# Smallest number of clean rows a class needs to be learned.
MIN_CLASS_ROWS = 20
SCORES = 200


def scored_features(spark: SparkSession, folder: str, k: int = SCORES) -> DataFrame:
    """Clean rows with their first ``k`` scores from a full-width fit."""
    clean = stable(clean_features(spark, folder))
    fit = pca_fit(clean)
    return stable(pca_project(clean.select("path", "label", "features"), fit, "features", "scores", min(k, fit.k)))


def kmeans_clusters(spark: SparkSession, folder: str, k: int | None = None) -> DataFrame:
    """Clusters of similar images by k-means over their first 200 scores:
    ``(path, label, cluster, distance)``; ``k`` defaults to the number of
    stored classes."""
    scored = scored_features(spark, folder)
    if k is None:
        classes = scored.where(F.col("label").isNotNull()).select("label").distinct().count()
        k = max(2, classes)
    return cluster(scored, "scores", k).select("path", "label", "cluster", "distance")


def _classes(scored: DataFrame) -> DataFrame:
    return (
        scored.where(F.col("label").isNotNull())
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= MIN_CLASS_ROWS)
        .select("label")
    )


def train_classifier(spark: SparkSession, folder: str, target: str | None = None):
    """Train on the non-held-out rows of learnable classes and save the model.

    Returns ``(model path, scored rows, learnable classes)``; the model path
    is None when no class has enough training rows.
    """
    scored = scored_features(spark, folder)
    classes = stable(_classes(scored))
    train = scored.join(classes, "label", "left_semi").where(~held_out())
    if train.limit(1).count() == 0:
        return None, scored, classes
    target = target or job_folder(spark, "label-classifier")
    train_label_classifier(train, "scores").write().save(target)
    return target, scored, classes


def label_classifier_train(spark: SparkSession, folder: str) -> DataFrame:
    """Per learnable class: held-out rows, correct predictions, accuracy."""
    target, scored, classes = train_classifier(spark, folder)
    test = scored.join(classes, "label", "left_semi").where(held_out())
    if target is None:
        pred = test.withColumn("predicted", F.lit(None).cast("string"))
    else:
        pred = predict_labels(PipelineModel.load(target), test, "scores")
    per_class = pred.groupBy("label").agg(
        F.count(F.lit(1)).alias("support"),
        F.sum((F.col("predicted") == F.col("label")).cast("long")).alias("correct"),
    )
    return (
        classes.join(per_class, "label", "left")
        .select(
            "label",
            F.coalesce("support", F.lit(0)).cast("long").alias("support"),
            F.coalesce("correct", F.lit(0)).cast("long").alias("correct"),
        )
        .withColumn("accuracy", F.when(F.col("support") > 0, F.col("correct") / F.col("support")))
    )


def label_classifier_predict(spark: SparkSession, folder: str) -> DataFrame:
    """A predicted class and its probability for every clean image (null
    when no class had enough rows to learn)."""
    target, scored, _ = train_classifier(spark, folder)
    if target is None:
        return scored.select(
            "path", "label", F.lit(None).cast("string").alias("predicted"), F.lit(None).cast("double").alias("probability")
        )
    pred = predict_labels(PipelineModel.load(target), scored, "scores")
    return pred.select("path", "label", "predicted", "probability")
