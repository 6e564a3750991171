"""Image jobs over the landing-folder listing and the model table.

Pixels are decoded, resized and scaled inside Arrow-batched pandas UDFs on
the executors; only the numbers a job reports leave the Python workers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lensfold.functions.images import decode, decode_resized, image_stats, normalize_pixels as scale_pixels
from lensfold.operators.inference import embed_images as embed, load_layers, load_network
from lensfold.plans.featurize import featurize_files, store_features
from lensfold.session import job_folder, read_table
from lensfold.sources.files import image_files
from lensfold.sources.jpegs import decodable

# Model ids in the model table: the 1,280-output backbone and the compact
# 64-output network.
BACKBONE_MODEL = 1
COMPACT_MODEL = 2


def _images(spark: SparkSession, folder: str) -> DataFrame:
    return image_files(read_table(spark, folder, "image_files"))


def models_path(folder: str) -> str:
    return f"{folder.rstrip('/')}/models.parquet"


def decode_images(spark: SparkSession, folder: str) -> DataFrame:
    """RGB pixels, height and width of every image file; null pixels and
    the problem for files that do not decode."""
    files = decodable(_images(spark, folder).select("path", "label", "content"))
    d = files.select("path", "label", decode("content").alias("d"))
    return d.select(
        "path", "label", "d.height", "d.width", "d.channels", "d.data", "d.error"
    )


def image_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Per class: files, decodable files, and their height and width ranges."""
    files = decodable(_images(spark, folder).select("label", "content"))
    s = files.select("label", image_stats("content").alias("s"))
    return s.groupBy("label").agg(
        F.count(F.lit(1)).alias("files"),
        F.count("s.height").alias("decoded"),
        F.min("s.height").alias("min_height"),
        F.max("s.height").alias("max_height"),
        F.avg("s.height").alias("mean_height"),
        F.min("s.width").alias("min_width"),
        F.max("s.width").alias("max_width"),
        F.avg("s.width").alias("mean_width"),
    )


def pixel_channel_means(spark: SparkSession, folder: str) -> DataFrame:
    """Per class, mean red, green and blue over every pixel of decodable images."""
    files = decodable(_images(spark, folder).select("label", "content"))
    s = files.select("label", image_stats("content").alias("s")).where(F.col("s.height").isNotNull())
    agg = s.groupBy("label").agg(
        F.count(F.lit(1)).alias("images"),
        F.sum(F.col("s.height").cast("long") * F.col("s.width")).alias("pixels"),
        F.sum("s.sum_r").alias("r"),
        F.sum("s.sum_g").alias("g"),
        F.sum("s.sum_b").alias("b"),
    )
    return agg.select(
        "label",
        "images",
        "pixels",
        (F.col("r") / F.col("pixels")).alias("mean_r"),
        (F.col("g") / F.col("pixels")).alias("mean_g"),
        (F.col("b") / F.col("pixels")).alias("mean_b"),
    )


def resize_images(spark: SparkSession, folder: str, height: int = 224, width: int = 224) -> DataFrame:
    """Every decodable image file stretched to ``height x width`` RGB bytes."""
    files = decodable(_images(spark, folder).select("path", "content"))
    r = files.select("path", decode_resized("content", height, width).alias("r"))
    return r.where(F.col("r.error").isNull()).select(
        "path", F.lit(height).alias("height"), F.lit(width).alias("width"), F.col("r.data").alias("data")
    )


def normalize_pixels(spark: SparkSession, folder: str, scale: float = 127.5, offset: float = -1.0) -> DataFrame:
    """Resized pixels as float32 ``value / scale + offset``, (row, column, channel)."""
    resized = resize_images(spark, folder)
    return resized.select("path", scale_pixels("data", scale, offset).alias("tensor"))


def embed_images(spark: SparkSession, folder: str, model_id: int = COMPACT_MODEL) -> DataFrame:
    """Embeddings of every decodable image file from the chosen network."""
    net = load_network(spark, models_path(folder), model_id)
    files = decodable(_images(spark, folder).select("path", "content"))
    e = embed(files, net, "content", "e")
    return e.where(F.col("e.error").isNull()).select("path", F.col("e.features").alias("embedding"))


def embed_inner_layer(spark: SparkSession, folder: str, layer: str | None = None) -> DataFrame:
    """Transfer learning: the output of an inner layer, by default the one below
    the classifier, for every decodable image file."""
    net = load_layers(spark, models_path(folder), COMPACT_MODEL, f"{folder.rstrip('/')}/network_layers.parquet", layer)
    embedded = featurize_files(_images(spark, folder), net)
    return embedded.where(F.col("error").isNull()).select("path", "label", "features")


def featurize_folder(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The landing folder to a stored ``(path, label, features)`` table from
    the backbone network; undecodable files are quarantined with a reason."""
    net = load_network(spark, models_path(folder), BACKBONE_MODEL)
    work = job_folder(spark, "featurize-folder")
    embedded = featurize_files(_images(spark, folder), net)
    return store_features(
        embedded, target or f"{work}/features", f"{work}/quarantine", f"{work}/staging", mode="overwrite"
    ).select("path", "label", "features")
