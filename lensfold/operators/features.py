"""Operators over stored feature tables (``path, label, features, extracted_at``).

Extraction runs append rows, retried writes duplicate them and some rows are
broken.  These operators decide which rows are fit for use and reduce the
table to one current row per image.  The reduction has a partial (map-side)
step, so a path repeated many times, or one hot
class, never lands whole on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lensfold.functions.vectors import is_finite_vector

FEATURE_WIDTH = 1280


def valid_features(df: DataFrame, column: str = "features", width: int = FEATURE_WIDTH) -> DataFrame:
    """Rows whose features are non-null, ``width`` long and all finite."""
    return df.where(is_finite_vector(column, width))


def latest_per_key(df: DataFrame, key: str = "path", order: str = "extracted_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order``.

    ``max_by`` over a struct is aggregated partially on each map task, so the
    shuffle carries at most one row per key and task.
    """
    others = [c for c in df.columns if c != key]
    return (
        df.groupBy(key)
        .agg(F.max_by(F.struct(*others), F.col(order)).alias("_row"))
        .select(key, *[F.col(f"_row.{c}").alias(c) for c in others])
    )


def current_features(
    df: DataFrame, column: str = "features", width: int = FEATURE_WIDTH
) -> DataFrame:
    """The clean feature table: latest valid extraction per path."""
    return latest_per_key(valid_features(df, column, width))


def quarantine_features(df: DataFrame, width: int = FEATURE_WIDTH) -> DataFrame:
    """Extractions unfit for fitting, one row each with the first reason.

    An extraction is a ``(path, extracted_at)`` pair; its copies are counted
    in ``rows``.  Reasons, first that applies: ``null_features``,
    ``wrong_width``, ``non_finite``, ``null_label``, then ``duplicate`` when
    the only problem is that the extraction is stored more than once.
    """
    f = F.col("features")
    reason = (
        F.when(f.isNull(), "null_features")
        .when(F.array_size(f) != width, "wrong_width")
        .when(~is_finite_vector(f), "non_finite")
        .when(F.col("label").isNull(), "null_label")
    )
    per_row = df.select("path", "extracted_at", reason.alias("reason"))
    grouped = per_row.groupBy("path", "extracted_at").agg(
        F.count(F.lit(1)).alias("rows"), F.max("reason").alias("reason")
    )
    return grouped.select(
        "path",
        "extracted_at",
        F.coalesce("reason", F.when(F.col("rows") > 1, F.lit("duplicate"))).alias("reason"),
        "rows",
    ).where(F.col("reason").isNotNull())
