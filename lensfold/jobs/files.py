"""Jobs over the landing folder listing (``image_files``).

``image_files`` holds every file under the landing folder as a binary-file
scan returns it.  The image files are those a recursive ``*.jpg`` scan
keeps: not empty, not hidden (``_`` or ``.``), name ending ``.jpg`` exactly.
The class of a file is its parent folder, spelled as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lensfold.functions.images import decode_status
from lensfold.functions.paths import file_name, is_hidden_name, parent_folder
from lensfold.operators.tables import preview_rows, rebalance
from lensfold.session import job_folder, read_table, stable
from lensfold.sources.jpegs import decodable
from lensfold.sources.files import content_hash, image_files, inventory
from lensfold.sources.storage import read_parquet, write_parquet

# Where the photos live, as their listing spells it.
LANDING_ROOT = "file:/mnt/landing/produce/Test"

# Trial-run share of the project: 330 images out of 22,819.
TRIAL_FRACTION = 330 / 22819
# Parts in which the sample candidates of one class are ranked.
SAMPLE_PARTS = 64

# DuckDB: image files of the listing, with their label.
IMAGE_FILES_SQL = """
SELECT *, string_split(path, '/')[-2] AS label
FROM image_files
WHERE length > 0
  AND NOT starts_with(string_split(path, '/')[-1], '_')
  AND NOT starts_with(string_split(path, '/')[-1], '.')
  AND suffix(string_split(path, '/')[-1], '.jpg')
"""


def _images(spark: SparkSession, folder: str) -> DataFrame:
    return image_files(read_table(spark, folder, "image_files"))


def scan_binary_files(spark: SparkSession, folder: str) -> DataFrame:
    """Image files at any depth with metadata, bytes and parent-folder label."""
    return _images(spark, folder).select("path", "modificationTime", "length", "content", "label")


SCAN_BINARY_FILES_SQL = f"""
SELECT path, modificationTime, length, content, label FROM ({IMAGE_FILES_SQL})
"""


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory of every listed file, without reading contents."""
    return inventory(read_table(spark, folder, "image_files").select("path", "length", "modificationTime"))


LIST_FILES_SQL = """
SELECT path,
       string_split(path, '/')[-1] AS name,
       regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder,
       length, modificationTime
FROM image_files
WHERE length > 0
  AND NOT starts_with(string_split(path, '/')[-1], '_')
  AND NOT starts_with(string_split(path, '/')[-1], '.')
"""


def label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Images per class and their share of all image files."""
    counts = _images(spark, folder).groupBy("label").agg(F.count(F.lit(1)).alias("images"))
    # One row per class reaches the window, so the single-partition total is cheap.
    total = F.sum("images").over(Window.partitionBy())
    return counts.select("label", "images", (F.col("images") / total).alias("share"))


LABEL_COUNTS_SQL = f"""
SELECT label, count(*) AS images, count(*) / sum(count(*)) OVER () AS share
FROM ({IMAGE_FILES_SQL}) GROUP BY label
"""


def preview_images(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first ``n`` image files in path (code-point) order."""
    return preview_rows(_images(spark, folder).select("path", "label", "length"), n, "path")


PREVIEW_IMAGES_SQL = f"""
SELECT path, label, length FROM ({IMAGE_FILES_SQL}) ORDER BY path LIMIT 5
"""


def rebalance_files(spark: SparkSession, folder: str, partitions: int = 20) -> DataFrame:
    """Image files spread round-robin over ``partitions`` partitions."""
    return rebalance(
        _images(spark, folder).select("path", "modificationTime", "length", "content", "label"),
        partitions,
    )


REBALANCE_FILES_SQL = SCAN_BINARY_FILES_SQL


def _hash_fraction(h):
    """The first 13 hex digits of a hex digest as a number in [0, 1)."""
    return F.conv(F.substring(h, 1, 13), 16, 10).cast("double") / float(16**13)


def stratified_sample(spark: SparkSession, folder: str, fraction: float = TRIAL_FRACTION) -> DataFrame:
    """A repeatable sample keeping each class's share.

    Per class of ``m`` files, keep the ``ceil(fraction * m)`` files whose
    SHA-256 of the path is smallest.  Hashes are uniform, so the wanted rows
    lie below a known share of the hash range: rows are first cut to that
    range with a generous margin (a filter, no shuffle), and only the
    candidates are ranked.  Classes whose candidates fall short are ranked
    in full, so the result is exact for any class size.
    """
    files = _images(spark, folder).select(
        "path",
        "label",
        F.sha2(F.col("path"), 256).alias("h"),
        # A null label is its own class: key on (label or "", is null).
        F.coalesce(F.col("label"), F.lit("")).alias("lk"),
        F.col("label").isNull().alias("ln"),
    )
    keys = ["lk", "ln"]
    sizes = (
        files.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("m"))
        .withColumn("k", F.ceil(F.col("m") * F.lit(fraction)).cast("long"))
    )
    cut = F.least(
        F.lit(1.0),
        (F.col("k") + F.lit(4.0) * F.sqrt(F.col("k")) + F.lit(16.0)) / F.col("m"),
    )
    sized = files.join(sizes, keys)
    cand = sized.where(_hash_fraction(F.col("h")) <= cut)
    enough = (
        cand.groupBy(*keys, "k")
        .agg(F.count(F.lit(1)).alias("c"))
        .where(F.col("c") >= F.col("k"))
        .select(*keys)
    )
    short = sizes.select(*keys).join(enough, keys, "left_anti")
    pool = cand.join(enough, keys, "left_semi").unionByName(sized.join(short, keys, "left_semi"))
    # Hash ranges of a class are ranked side by side and shifted by the sizes of those before them.
    pool = pool.withColumn("part", F.floor(_hash_fraction(F.col("h")) / cut * SAMPLE_PARTS))
    parts = pool.groupBy(*keys, "part").agg(F.count(F.lit(1)).alias("n"))
    earlier = F.sum("n").over(Window.partitionBy(*keys).orderBy("part")) - F.col("n")
    rank = F.row_number().over(Window.partitionBy(*keys, "part").orderBy("h"))
    ranked = pool.withColumn("r", rank).join(parts.select(*keys, "part", earlier.alias("before")), [*keys, "part"])
    return ranked.where(F.col("r") + F.col("before") <= F.col("k")).select("path", "label")


STRATIFIED_SAMPLE_SQL = f"""
WITH f AS (SELECT path, label, sha256(path) AS h FROM ({IMAGE_FILES_SQL})),
r AS (SELECT path, label,
             row_number() OVER (PARTITION BY label ORDER BY h) AS rn,
             count(*) OVER (PARTITION BY label) AS m
      FROM f)
SELECT path, label FROM r WHERE rn <= ceil(m * (330.0 / 22819.0))
"""


def duplicate_images(spark: SparkSession, folder: str) -> DataFrame:
    """Image files whose bytes equal another image file's, by SHA-256.

    Bytes are read and hashed once, next to the scan, into a small
    checkpointed table of hashes and paths that both the count and the join
    reuse.  Counting per hash is partially aggregated, and the join back
    lets adaptive execution split a hot hash.
    """
    files = stable(
        _images(spark, folder).select(content_hash("content").alias("content_sha256"), "path", "label")
    )
    copies = files.groupBy("content_sha256").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    return files.join(copies, "content_sha256").select("content_sha256", "path", "label", "copies")


DUPLICATE_IMAGES_SQL = f"""
WITH f AS (SELECT sha256(content) AS content_sha256, path, label FROM ({IMAGE_FILES_SQL})),
c AS (SELECT content_sha256, count(*) AS copies FROM f GROUP BY 1 HAVING count(*) > 1)
SELECT content_sha256, path, label, copies FROM f JOIN c USING (content_sha256)
"""


def label_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Identical contents filed under two or more different classes."""
    files = _images(spark, folder).select(content_hash("content").alias("content_sha256"), "label")
    return (
        files.groupBy("content_sha256")
        .agg(F.array_sort(F.collect_set("label")).alias("labels"), F.count(F.lit(1)).alias("files"))
        .where(F.size("labels") >= 2)
    )


LABEL_CONFLICTS_SQL = f"""
SELECT sha256(content) AS content_sha256,
       list_sort(list_distinct(list(label))) AS labels,
       count(*) AS files
FROM ({IMAGE_FILES_SQL}) GROUP BY 1
HAVING count(DISTINCT label) >= 2
"""


def approx_distinct_contents(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Per class, the file count and a HyperLogLog estimate of distinct contents.

    The sketch is merged across tasks, so no class is ever gathered whole.
    """
    out = _images(spark, folder).groupBy("label").agg(
        F.count(F.lit(1)).alias("files"),
        F.approx_count_distinct(F.xxhash64("content"), rsd).alias("approx_distinct"),
    )
    return out.select(
        "label", "files", F.least("approx_distinct", "files").cast("long").alias("approx_distinct")
    )


def validate_image_files(spark: SparkSession, folder: str, root: str = LANDING_ROOT, target: str | None = None) -> DataFrame:
    """Files that cannot serve as labelled images, with the first failed check.

    Checks in order: ``empty``, ``hidden``, ``extension``, ``no_class``
    (directly in ``root``), ``undecodable``.  Only files passing the cheap
    checks are decoded.  The failures are stored as ``quarantine`` and the paths
    of the other files as ``valid``, both below ``target``.
    """
    target = target or job_folder(spark, "validated-files")
    files = read_table(spark, folder, "image_files").select("path", "length", "content")
    name = file_name("path")
    cheap = (
        F.when(F.col("length") <= 0, "empty")
        .when(is_hidden_name(name), "hidden")
        .when(~name.endswith(".jpg"), "extension")
        .when(parent_folder("path") == F.lit(root.rstrip("/")), "no_class")
    )
    checked = files.select("path", "content", cheap.alias("reason"))
    decoded = decodable(checked.where(F.col("reason").isNull()).select("path", "content")).select(
        "path", F.when(decode_status(F.col("content")).isNotNull(), F.lit("undecodable")).alias("reason")
    )
    report = checked.where(F.col("reason").isNotNull()).select("path", "reason").unionByName(decoded)
    write_parquet(report, f"{target}/checked")
    report = read_parquet(spark, f"{target}/checked")
    write_parquet(report.where(F.col("reason").isNull()).select("path"), f"{target}/valid")
    write_parquet(report.where(F.col("reason").isNotNull()), f"{target}/quarantine")
    return read_parquet(spark, f"{target}/quarantine")

