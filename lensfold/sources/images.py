"""Image files decoded by Spark's own ``image`` data source.

The JVM decoder reads JPEG and PNG files straight from storage, so folder
trees of photos can be decoded without any Python imaging library.  The
source yields BGR (or BGRA, or one gray channel) bytes and URL-encoded
paths; this module turns them into the library's layout: RGB bytes, and the
path spelled as the binary-file source spells it, so the two sources join
on ``path``.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from lensfold.functions.images import rgb_pixels
from lensfold.functions.paths import label_from_path
from lensfold.operators.pixels import _apply_policy


def plain_path(origin) -> Column:
    """``file:///a/Red%20Pear/x.jpg`` to ``file:/a/Red Pear/x.jpg``.

    ``+`` is escaped before decoding, or it would turn into a space.
    """
    o = F.col(origin) if isinstance(origin, str) else origin
    decoded = F.url_decode(F.replace(o, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(decoded, r"^file:///", "file:/")


@F.pandas_udf(BinaryType())
def _rgb(data: pd.Series, channels: pd.Series, height: pd.Series, width: pd.Series) -> pd.Series:
    out = []
    for blob, c, h, w in zip(data, channels, height, width):
        if blob is None or h is None or h < 0:
            out.append(None)
            continue
        out.append(rgb_pixels(blob, int(h), int(w), int(c)).tobytes())
    return pd.Series(out, dtype=object)


def read_images(
    spark: SparkSession, root: str, glob: str | None = "*.jpg", recursive: bool = True, on_error: str = "null"
) -> DataFrame:
    """Decode every matching file under ``root``: ``path, label, height,
    width, channels, data, error`` with RGB bytes, rows top down.

    ``on_error`` is ``"fail"``, ``"skip"`` or ``"null"`` for files that do
    not decode.
    """
    reader = spark.read.format("image").option("dropInvalid", False)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    img = reader.load(root).select(
        plain_path("image.origin").alias("path"),
        F.col("image.height").alias("h"),
        F.col("image.width").alias("w"),
        F.col("image.nChannels").alias("c"),
        F.col("image.data").alias("raw"),
    )
    ok = F.col("h") >= 0
    out = img.select(
        "path",
        label_from_path("path").alias("label"),
        F.when(ok, F.col("h")).alias("height"),
        F.when(ok, F.col("w")).alias("width"),
        F.when(ok, F.lit(3)).alias("channels"),
        F.when(ok, _rgb("raw", "c", "h", "w")).alias("data"),
        F.when(~ok, F.lit("not a decodable image")).alias("error"),
    )
    return _apply_policy(out, on_error, "path")
