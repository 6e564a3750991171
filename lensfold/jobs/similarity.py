"""Similarity jobs over the clean stored features (cosine, in double)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lensfold.jobs.features import CLEAN_FEATURES_SQL, clean_features, features_table
from lensfold.operators import neighbours as nn
from lensfold.operators.features import valid_features
from lensfold.session import stable

# Similarity at which two images count as near copies.
NEAR_DUPLICATE_SIMILARITY = 0.995


def _units(spark: SparkSession, folder: str) -> DataFrame:
    return nn.unit_vectors(clean_features(spark, folder))


def nearest_neighbours(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` most similar other images of every image, exactly."""
    rows = valid_features(features_table(spark, folder))
    return nn.nearest_neighbours(rows.select("path", F.col("features").alias("u"), F.unix_micros("extracted_at").alias("at")), k)


def approx_nearest_neighbours(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """About the ``k`` most similar other images, through a k-means index."""
    return nn.approx_nearest_neighbours(stable(_units(spark, folder)), k)


def near_duplicate_features(spark: SparkSession, folder: str, threshold: float = NEAR_DUPLICATE_SIMILARITY) -> DataFrame:
    """Pairs of distinct images with cosine similarity at least ``threshold``."""
    return nn.similar_pairs(_units(spark, folder), threshold)


_UNITS_SQL = f"""
SELECT path, features::DOUBLE[] AS x FROM ({CLEAN_FEATURES_SQL})
WHERE list_sum(list_transform(features, lambda v: v::DOUBLE * v::DOUBLE)) > 0
"""

NEAREST_NEIGHBOURS_SQL = f"""
WITH c AS ({_UNITS_SQL}),
p AS (SELECT a.path, b.path AS neighbour, list_cosine_similarity(a.x, b.x) AS similarity
      FROM c a JOIN c b ON a.path <> b.path),
r AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY round(similarity, 12) DESC, neighbour) AS rank FROM p)
SELECT path, rank::INTEGER AS rank, neighbour, similarity FROM r WHERE rank <= 5
"""

NEAR_DUPLICATE_FEATURES_SQL = f"""
WITH c AS ({_UNITS_SQL})
SELECT a.path AS path_a, b.path AS path_b, list_cosine_similarity(a.x, b.x) AS similarity
FROM c a JOIN c b ON a.path < b.path
WHERE list_cosine_similarity(a.x, b.x) >= 0.995
"""
