"""File sources: recursive binary scans and file inventories.

A folder tree of photos is read with Spark's ``binaryFile`` source, one row
per file with ``path, modificationTime, length, content``.  The same rules
also apply to a listing that is already a table with those columns (for
example one saved by an earlier scan), so jobs can run on either.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lensfold.functions.paths import (
    file_name,
    image_file,
    label_from_path,
    listed_file,
    name_matches,
    parent_folder,
    place_below,
)
from lensfold.session import stable
from lensfold.sources.remote import file_system

FILE_COLUMNS = ["path", "modificationTime", "length", "content"]
#: Entries of a folder that a task hands over at once.
ENTRIES_AT_ONCE = 10_000


def scan_binary_files(
    spark: SparkSession, root: str, glob: str = "*.jpg", recursive: bool = True
) -> DataFrame:
    """Every file under ``root`` whose name matches ``glob``, at any depth,
    with its bytes and the parent folder as ``label``.

    The glob is applied while listing, so other files are never opened.
    """
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return label_files(reader.load(root))


def list_files(
    spark: SparkSession, root: str, glob: str | None = None, recursive: bool = True, below: bool = False, by_tasks: bool = False
) -> DataFrame:
    """Inventory of a location: path, name, folder, size and time.

    With ``below``, paths and folders start below ``root``; the folder of a
    file directly in it is empty.

    ``content`` is never selected, so the scan prunes it and only reads
    file metadata.  Such a scan still gathers the names of all files on the driver.
    ``by_tasks`` leaves them on the executors, for trees of many millions of files; ``root``
    is then one folder on a storage that Arrow knows (see :func:`walk_files`).
    """
    if by_tasks:
        files = inventory(walk_files(spark, root, recursive), glob)
    else:
        reader = spark.read.format("binaryFile")
        if glob:
            reader = reader.option("pathGlobFilter", glob)
        if recursive:
            reader = reader.option("recursiveFileLookup", "true")
        files = inventory(reader.load(root))
    if not below:
        return files
    place = place_below(root)
    folder = F.when(F.contains(place, F.lit("/")), parent_folder(place)).otherwise("")
    return files.select(place.alias("path"), "name", folder.alias("folder"), "length", "modificationTime")


def _passed_over(name: str) -> bool:
    """Names of files and folders that Spark's file scans skip."""
    if name.startswith(("_metadata", "_common_metadata")):
        return False
    return name.startswith(".") or (name.startswith("_") and "=" not in name) or name.endswith("._COPYING_")


def _list_folders(batches):
    """The entries of each folder in ``path``, without those that file scans skip."""
    for batch in batches:
        for folder in batch["path"]:
            storage, place = file_system(folder)
            entries = storage.get_file_info(fs.FileSelector(place))
            for start in range(0, len(entries), ENTRIES_AT_ONCE):
                kept = [
                    (f"{folder}/{e.base_name}", e.type == fs.FileType.Directory, e.size or 0, (e.mtime_ns or 0) // 1_000_000)
                    for e in entries[start : start + ENTRIES_AT_ONCE]
                    if e.type in (fs.FileType.File, fs.FileType.Directory) and not _passed_over(e.base_name)
                ]
                yield pd.DataFrame(kept, columns=["path", "is_folder", "length", "time"])


def walk_files(spark: SparkSession, root: str, recursive: bool = True) -> DataFrame:
    """``path, length, modificationTime`` of the files below the folder ``root``.

    Tasks list the folders, one level of the tree after the other, and each level is
    stored, so the driver never holds the names.  One folder is listed by one task.
    """
    storage, place = file_system(root)
    start = f"file:{place}" if isinstance(storage, fs.LocalFileSystem) else root
    folders, levels = spark.createDataFrame([(start.rstrip("/"),)], "path string"), []
    while not levels or (recursive and not folders.isEmpty()):
        spread = folders.repartition(4 * spark.sparkContext.defaultParallelism)
        level = stable(spread.mapInPandas(_list_folders, "path string, is_folder boolean, length long, time long"))
        levels.append(level.where(~F.col("is_folder")))
        folders = level.where("is_folder").select("path")
    return reduce(DataFrame.unionByName, levels).select("path", "length", F.timestamp_millis("time").alias("modificationTime"))


def label_files(files: DataFrame, path: str = "path") -> DataFrame:
    """Add ``label``: the parent folder of each file, unchanged."""
    return files.withColumn("label", label_from_path(path))


def select_image_files(listing: DataFrame, glob: str = "*.jpg") -> DataFrame:
    """Rows of a file listing that a recursive ``glob`` scan returns:
    not empty, not hidden, name matching ``glob`` case-sensitively."""
    return listing.where(image_file("path", "length", glob))


def image_files(listing: DataFrame, glob: str = "*.jpg") -> DataFrame:
    """Labelled image files of a listing, as :func:`scan_binary_files` gives."""
    return label_files(select_image_files(listing, glob))


def inventory(listing: DataFrame, glob: str | None = None) -> DataFrame:
    """path, name, folder, length and modificationTime of listed files."""
    return listing.where(listed_file("path", "length") & name_matches(file_name("path"), glob)).select(
        "path",
        file_name("path").alias("name"),
        parent_folder("path").alias("folder"),
        "length",
        "modificationTime",
    )


def content_hash(content: str = "content"):
    """SHA-256 of a binary column as lower-case hex."""
    return F.sha2(F.col(content), 256)
