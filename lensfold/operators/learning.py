"""Models over principal component scores: clustering and class prediction.

Both train with MLlib estimators, which aggregate their statistics over the
partitions (k-means||, L-BFGS on distributed gradients), so the training
table is never gathered in one place.
"""

from __future__ import annotations

from itertools import islice

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lensfold.functions.vectors import to_vector


def held_out(path: str = "path", prefixes=("0", "1", "2")):
    """Rows held out for evaluation: SHA-256 of the path starts with one of
    ``prefixes`` (a stable, content-free split)."""
    return F.substring(F.sha2(F.col(path), 256), 1, 1).isin(*prefixes)


def kmeans_clusters(df: DataFrame, column: str, k: int, seed: int = 3, max_iter: int = 40) -> DataFrame:
    """Add ``cluster`` and ``distance`` (to the cluster centre) by k-means."""
    vec = df.withColumn("_v", to_vector(column))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="_v", predictionCol="cluster").fit(vec)
    bc = df.sparkSession.sparkContext.broadcast(np.stack(model.clusterCenters()))

    @F.pandas_udf("double")
    def distance(x: pd.Series, c: pd.Series) -> pd.Series:
        centres = bc.value
        if len(x) == 0:
            return pd.Series([], dtype=np.float64)
        pts = np.stack(x.to_numpy())
        diff = pts - centres[c.to_numpy()]
        return pd.Series(np.sqrt((diff * diff).sum(axis=1)))

    out = model.transform(vec)
    return out.withColumn("cluster", F.col("cluster").cast("int")).withColumn(
        "distance", distance(F.col(column), F.col("cluster"))
    ).drop("_v")


def nearest_class(df: DataFrame, classes: DataFrame, column: str = "features", block: int = 4096) -> DataFrame:
    """Add ``nearest``: a struct of the ``distance`` to the closest class centre
    and that class's ``label``; null if there is no class.

    ``classes`` has ``label, centre``.  The centres are broadcast in blocks, so
    neither the driver nor a task holds more than ``block`` of them at once.
    """
    best = F.lit(None).cast("struct<distance:double,label:string>")
    numbered = iter(classes.select("label", "centre").orderBy("label").toLocalIterator())
    while rows := list(islice(numbered, block)):
        bc = df.sparkSession.sparkContext.broadcast(([r["label"] for r in rows], np.array([r["centre"] for r in rows])))
        best = F.least(best, _nearest_udf(bc)(F.col(column)))
    return df.withColumn("nearest", best)


def _nearest_udf(bc):
    @F.pandas_udf("distance double, label string")
    def nearest(features: pd.Series) -> pd.DataFrame:
        labels, centres = bc.value
        found = []
        for x in features:
            distance = np.sqrt(((centres - np.asarray(x, dtype=np.float64)) ** 2).sum(axis=1))
            i = int(distance.argmin())
            found.append((distance[i], labels[i]))
        return pd.DataFrame(found, columns=["distance", "label"])

    return nearest


def train_label_classifier(train: DataFrame, column: str, label: str = "label", max_iter: int = 200) -> PipelineModel:
    """Multinomial logistic regression from a score vector to a class name.

    The saved model maps ``column`` to ``prediction``, ``probability`` and
    ``predicted`` (the class name), and needs no label at prediction time.
    """
    indexer = StringIndexer(inputCol=label, outputCol="_y", stringOrderType="alphabetAsc").fit(train)
    data = indexer.transform(train).withColumn("_x", to_vector(column))
    lr = LogisticRegression(featuresCol="_x", labelCol="_y", maxIter=max_iter, regParam=1e-4, family="multinomial")
    names = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)
    return Pipeline(stages=[lr, names]).fit(data)


def predict_labels(model: PipelineModel, df: DataFrame, column: str) -> DataFrame:
    """Add ``predicted`` and its ``probability`` from a trained classifier."""
    out = model.transform(df.withColumn("_x", to_vector(column)))
    return out.withColumn(
        "probability", F.element_at(vector_to_array("probability"), F.col("prediction").cast("int") + 1)
    ).drop("_x", "rawPrediction", "prediction")
