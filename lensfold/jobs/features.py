"""Jobs over the stored feature table (``image_features``).

Earlier extraction runs left ``path, label, features, extracted_at`` rows:
some repeated by retried writes, some broken, some older than a later
extraction of the same path.  The *clean* table keeps valid rows (1,280
finite values) and, per path, only the latest extraction.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from lensfold.functions.paths import label_from_path
from lensfold.functions.vectors import (
    as_doubles,
    to_array,
    to_vector,
    vector_element,
    vector_head,
    vector_size,
)
from lensfold.operators.features import current_features, quarantine_features
from lensfold.operators.tables import lookup_row, project_columns, table_shape
from lensfold.session import job_folder, read_table, stable
from lensfold.sources.files import image_files
from lensfold.sources.storage import (
    read_parquet,
    read_parquet_indexed,
    write_parquet,
    write_parquet_legacy,
)

# DuckDB: the clean feature table (latest valid extraction per path).
CLEAN_FEATURES_SQL = """
SELECT path, label, features, extracted_at FROM (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY extracted_at DESC) AS rn
  FROM image_features
  WHERE features IS NOT NULL AND len(features) = 1280
    AND len(list_filter(features, lambda x: x IS NULL OR NOT isfinite(x))) = 0
) WHERE rn = 1
"""


def features_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "image_features")


def clean_features(spark: SparkSession, folder: str) -> DataFrame:
    return current_features(features_table(spark, folder))


def dedupe_features(spark: SparkSession, folder: str) -> DataFrame:
    """The current feature table: one row per path, its latest valid row."""
    return clean_features(spark, folder).select("path", "label", "features", "extracted_at")


DEDUPE_FEATURES_SQL = CLEAN_FEATURES_SQL


def validate_features(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Extractions unfit for fitting, with the first reason and copy count.

    They are stored as ``quarantine`` and the sound extractions, one copy each,
    as ``valid``, both below ``target``.
    """
    target = target or job_folder(spark, "validated-features")
    stored = features_table(spark, folder)
    write_parquet(quarantine_features(stored), f"{target}/quarantine")
    quarantine = read_parquet(spark, f"{target}/quarantine")
    unfit = quarantine.where("reason != 'duplicate'")
    sound = stored.join(unfit, ["path", "extracted_at"], "left_anti")
    write_parquet(sound.dropDuplicates(["path", "extracted_at"]), f"{target}/valid")
    return quarantine


VALIDATE_FEATURES_SQL = """
SELECT path, extracted_at, reason, rows FROM (
  SELECT path, extracted_at, count(*) AS rows,
    CASE WHEN bool_or(features IS NULL) THEN 'null_features'
         WHEN bool_or(len(features) <> 1280) THEN 'wrong_width'
         WHEN bool_or(len(list_filter(features, lambda x: x IS NULL OR NOT isfinite(x))) > 0) THEN 'non_finite'
         WHEN bool_or(label IS NULL) THEN 'null_label'
         WHEN count(*) > 1 THEN 'duplicate' END AS reason
  FROM image_features GROUP BY path, extracted_at
) WHERE reason IS NOT NULL
"""


def feature_table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Row count (every stored row) and column count of the feature table."""
    return table_shape(features_table(spark, folder))


FEATURE_TABLE_SHAPE_SQL = "SELECT count(*) AS rows, 4 AS columns FROM image_features"


def feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Features turned into dense vectors and back into double arrays."""
    df = features_table(spark, folder)
    return df.select("path", "extracted_at", to_array(to_vector("features")).alias("values"))


FEATURE_VECTORS_SQL = """
SELECT path, extracted_at, list_transform(features, lambda x: x::DOUBLE) AS values FROM image_features
"""


def feature_head(spark: SparkSession, folder: str, n: int = 200) -> DataFrame:
    """The first ``n`` values of every stored vector, or all when shorter."""
    df = features_table(spark, folder)
    return df.select("path", "extracted_at", vector_head("features", n).alias("head"))


FEATURE_HEAD_SQL = """
SELECT path, extracted_at, list_transform(features[1:200], lambda x: x::DOUBLE) AS head FROM image_features
"""


def feature_widths(spark: SparkSession, folder: str) -> DataFrame:
    """Width of every stored vector, to find rows breaking the common width."""
    df = features_table(spark, folder)
    return df.select("path", "extracted_at", vector_size("features").alias("width"))


FEATURE_WIDTHS_SQL = "SELECT path, extracted_at, len(features)::INTEGER AS width FROM image_features"


def feature_element(spark: SparkSession, folder: str) -> DataFrame:
    """Elements 0 and -1 of every stored vector, null when out of range."""
    df = features_table(spark, folder)
    return df.select(
        "path",
        "extracted_at",
        vector_element("features", 0).alias("first"),
        vector_element("features", -1).alias("last"),
    )


FEATURE_ELEMENT_SQL = """
SELECT path, extracted_at, features[1]::DOUBLE AS first, features[-1]::DOUBLE AS last FROM image_features
"""


def project_feature_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Renamed and derived columns: path, stored class, path class, embedding."""
    return project_columns(
        features_table(spark, folder),
        image_path="path",
        stored_label="label",
        path_label=label_from_path("path"),
        embedding="features",
    )


PROJECT_FEATURE_COLUMNS_SQL = """
SELECT path AS image_path, label AS stored_label, string_split(path, '/')[-2] AS path_label,
       features AS embedding
FROM image_features
"""


def lookup_feature_row(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Every stored row of one path; by default the smallest stored path.

    With no path given the key is found by a one-row aggregate joined back,
    so the lookup stays one plan with no value passed through the driver.
    """
    df = features_table(spark, folder)
    if path is not None:
        return lookup_row(df, "path", path)
    key = df.agg(F.min("path").alias("path"))
    return df.join(F.broadcast(key), "path").select("path", "label", "features", "extracted_at")


LOOKUP_FEATURE_ROW_SQL = """
SELECT * FROM image_features WHERE path = (SELECT min(path) FROM image_features)
"""


def indexed_feature_view(spark: SparkSession, folder: str) -> DataFrame:
    """Pandas-style view of the stored features indexed by path, as a table.

    The view is read from the stored Parquet with ``path`` as index; turning
    it back into a table puts the index back as the ``path`` column.
    """
    view = read_parquet_indexed(f"{folder.rstrip('/')}/image_features.parquet", index_col="path")
    return view.to_spark(index_col="path").select("path", "label", "features", "extracted_at")


INDEXED_FEATURE_VIEW_SQL = "SELECT path, label, features, extracted_at FROM image_features"


def store_features_parquet(spark: SparkSession, folder: str, mode: str = "errorifexists") -> DataFrame:
    """Write the feature table as Parquet and read it back."""
    target = job_folder(spark, "features-parquet")
    write_parquet(features_table(spark, folder), target, mode)
    return read_parquet(spark, target)


STORE_FEATURES_PARQUET_SQL = INDEXED_FEATURE_VIEW_SQL


def store_features_legacy_parquet(spark: SparkSession, folder: str, mode: str = "errorifexists") -> DataFrame:
    """Same round trip, writing arrays in the legacy Parquet list layout."""
    target = job_folder(spark, "features-legacy-parquet")
    # The layout is a session setting: a session of its own keeps other writes as they are.
    write_parquet_legacy(features_table(spark.newSession(), folder), target, mode)
    return read_parquet(spark, target)


STORE_FEATURES_LEGACY_PARQUET_SQL = INDEXED_FEATURE_VIEW_SQL


def write_features_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Store the clean table partitioned by class and read it back.

    The read declares ``label`` a string, so class names that look like
    numbers or dates are never reinterpreted; escaped folder names are
    decoded back to the exact label, and a null label reads back null.  An
    empty label shares the folder of null, so the rows say which it is.
    """
    clean = dedupe_features(spark, folder).withColumn("unnamed", F.col("label") == "")
    target = job_folder(spark, "features-by-label")
    write_parquet(clean, target, "errorifexists", partition_by="label")
    schema = StructType(
        [f for f in clean.schema.fields if f.name != "label"] + [StructField("label", StringType(), True)]
    )
    label = F.when(F.col("unnamed"), "").otherwise(F.col("label")).alias("label")
    return spark.read.schema(schema).parquet(target).select("path", label, "features", "extracted_at")


WRITE_FEATURES_BY_LABEL_SQL = CLEAN_FEATURES_SQL


def class_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Element-wise mean feature vector per stored class (null is a class).

    ``Summarizer`` aggregates vectors partially on each task, so a class is
    never gathered in one place.
    """
    clean = clean_features(spark, folder).select("label", to_vector("features").alias("v"))
    return clean.groupBy("label").agg(
        F.count(F.lit(1)).alias("images"), to_array(Summarizer.mean(F.col("v"))).alias("centroid")
    )


CLASS_CENTROIDS_SQL = f"""
WITH c AS ({CLEAN_FEATURES_SQL}),
e AS (SELECT label, unnest(features)::DOUBLE AS v, generate_subscripts(features, 1) AS pos FROM c),
a AS (SELECT label, pos, avg(v) AS m, count(*) AS n FROM e GROUP BY label, pos)
SELECT label, max(n) AS images, list(m ORDER BY pos) AS centroid FROM a GROUP BY label
"""


def feature_component_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, sample std, min and max of every feature position."""
    clean = clean_features(spark, folder).select(to_vector("features").alias("v"))
    s = clean.agg(
        Summarizer.metrics("count", "mean", "variance", "min", "max").summary(F.col("v")).alias("s")
    )
    z = s.select(
        F.col("s.count").alias("rows"),
        F.posexplode(
            F.arrays_zip(
                to_array("s.mean").alias("mean"),
                to_array("s.variance").alias("var"),
                to_array("s.min").alias("min"),
                to_array("s.max").alias("max"),
            )
        ).alias("position", "z"),
    )
    return z.select(
        F.col("position").cast("int").alias("position"),
        F.col("rows").cast("long").alias("rows"),
        F.col("z.mean").alias("mean"),
        F.when(F.col("rows") >= 2, F.sqrt(F.greatest(F.col("z.var"), F.lit(0.0)))).alias("std"),
        F.col("z.min").alias("min"),
        F.col("z.max").alias("max"),
    )


FEATURE_COMPONENT_STATS_SQL = f"""
WITH c AS ({CLEAN_FEATURES_SQL}),
e AS (SELECT unnest(features)::DOUBLE AS v, generate_subscripts(features, 1) - 1 AS position FROM c)
SELECT position::INTEGER AS position, count(*) AS rows, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, max(v) AS max
FROM e GROUP BY position
"""


@F.pandas_udf(DoubleType())
def _distance(x: pd.Series, c: pd.Series) -> pd.Series:
    """Euclidean distance between two array columns, one vectorized pass."""
    if len(x) == 0:
        return pd.Series([], dtype=np.float64)
    a = np.stack(x.to_numpy()).astype(np.float64)
    b = np.stack(c.to_numpy()).astype(np.float64)
    d = a - b
    return pd.Series(np.sqrt(np.einsum("ij,ij->i", d, d)))


# Relative margin under which a distance counts as equal to its threshold.
TIE_TOLERANCE = 1e-12


def outlier_images(spark: SparkSession, folder: str, sigmas: float = 3.0) -> DataFrame:
    """Images farther from their class centroid than the class's mean
    distance plus ``sigmas`` sample standard deviations."""
    labelled = clean_features(spark, folder).where(F.col("label").isNotNull())
    clean = stable(labelled.select("path", "label", "features")).withColumn("x", as_doubles("features"))
    centroids = (
        clean.select("label", to_vector("x").alias("v"))
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("n"), to_array(Summarizer.mean(F.col("v"))).alias("centroid"))
        .where(F.col("n") >= 2)
    )
    # The narrow distances are stored: both uses below read them, and a class
    # with most of the rows is not kept in one task by the join before them.
    dist = stable(
        clean.join(centroids, "label").select(
            "path", "label", _distance(F.col("x"), F.col("centroid")).alias("distance")
        )
    )
    limits = dist.groupBy("label").agg(
        (F.avg("distance") + F.lit(sigmas) * F.stddev_samp("distance")).alias("threshold")
    )
    # Distances within a relative 1e-12 of the threshold are rounding noise
    # (a class of two rows puts both exactly on it) and do not count.
    beyond = F.col("distance") - F.col("threshold") > F.lit(TIE_TOLERANCE) * F.abs(F.col("threshold"))
    return dist.join(limits, "label").where(beyond).select("path", "label", "distance", "threshold")


OUTLIER_IMAGES_SQL = f"""
WITH c AS ({CLEAN_FEATURES_SQL}),
k AS (SELECT label FROM c WHERE label IS NOT NULL GROUP BY label HAVING count(*) >= 2),
e AS (SELECT path, label, unnest(features)::DOUBLE AS v, generate_subscripts(features, 1) AS pos
      FROM c WHERE label IN (SELECT label FROM k)),
m AS (SELECT label, pos, avg(v) AS mu FROM e GROUP BY label, pos),
d AS (SELECT e.path, e.label, sqrt(sum((e.v - m.mu) * (e.v - m.mu))) AS distance
      FROM e JOIN m ON e.label = m.label AND e.pos = m.pos GROUP BY e.path, e.label),
t AS (SELECT label, avg(distance) + 3 * stddev_samp(distance) AS threshold FROM d GROUP BY label)
SELECT path, label, distance, threshold FROM d JOIN t USING (label)
WHERE distance - threshold > 1e-12 * abs(threshold)
"""


def _files_and_clean(spark: SparkSession, folder: str):
    files = image_files(read_table(spark, folder, "image_files")).select("path", "label", "modificationTime")
    return files, clean_features(spark, folder)


def missing_features(spark: SparkSession, folder: str) -> DataFrame:
    """Image files with no clean stored features yet."""
    files, clean = _files_and_clean(spark, folder)
    return files.join(clean.select("path"), "path", "left_anti")


MISSING_FEATURES_SQL = f"""
WITH f AS (SELECT path, string_split(path, '/')[-2] AS label, modificationTime FROM image_files
           WHERE length > 0 AND NOT starts_with(string_split(path, '/')[-1], '_')
             AND NOT starts_with(string_split(path, '/')[-1], '.')
             AND suffix(string_split(path, '/')[-1], '.jpg')),
c AS ({CLEAN_FEATURES_SQL})
SELECT path, label, modificationTime FROM f WHERE path NOT IN (SELECT path FROM c)
"""


def stale_features(spark: SparkSession, folder: str) -> DataFrame:
    """Image files modified after their clean features were extracted."""
    files, clean = _files_and_clean(spark, folder)
    return (
        files.join(clean.select("path", "extracted_at"), "path")
        .where(F.col("extracted_at") < F.col("modificationTime"))
        .select("path", "label", "modificationTime", "extracted_at")
    )


STALE_FEATURES_SQL = f"""
WITH f AS (SELECT path, string_split(path, '/')[-2] AS label, modificationTime FROM image_files
           WHERE length > 0 AND NOT starts_with(string_split(path, '/')[-1], '_')
             AND NOT starts_with(string_split(path, '/')[-1], '.')
             AND suffix(string_split(path, '/')[-1], '.jpg')),
c AS ({CLEAN_FEATURES_SQL})
SELECT f.path, f.label, f.modificationTime, c.extracted_at FROM f JOIN c USING (path)
WHERE c.extracted_at < f.modificationTime
"""


def orphan_features(spark: SparkSession, folder: str) -> DataFrame:
    """Stored feature paths whose file no longer exists in the listing."""
    feats = features_table(spark, folder)
    files = read_table(spark, folder, "image_files").select("path")
    per_path = feats.groupBy("path").agg(
        F.count(F.lit(1)).alias("rows"), F.max("extracted_at").alias("last_extracted_at")
    )
    return per_path.join(files, "path", "left_anti")


ORPHAN_FEATURES_SQL = """
SELECT path, count(*) AS rows, max(extracted_at) AS last_extracted_at FROM image_features
WHERE path NOT IN (SELECT path FROM image_files) GROUP BY path
"""


def label_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Extractions whose stored class differs from the class their path gives."""
    feats = features_table(spark, folder)
    per_extraction = feats.groupBy("path", "extracted_at").agg(F.first("label").alias("stored_label"))
    return per_extraction.select(
        "path", "extracted_at", "stored_label", label_from_path("path").alias("path_label")
    ).where(~F.col("stored_label").eqNullSafe(F.col("path_label")))


LABEL_DRIFT_SQL = """
SELECT DISTINCT path, extracted_at, label AS stored_label, string_split(path, '/')[-2] AS path_label
FROM image_features WHERE label IS DISTINCT FROM string_split(path, '/')[-2]
"""
