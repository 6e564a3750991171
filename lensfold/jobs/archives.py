"""Jobs over ZIP uploads (``image_archives``).

Only names ending ``.zip`` (case-sensitive) are unpacked; interrupted
``.zip.part`` uploads and ``.ZIP`` names wait.  Archives that do not open
are quarantined with the reason and never stop a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lensfold.jobs.files import LANDING_ROOT
from lensfold.operators.inference import spread_for_inference
from lensfold.session import job_folder, read_table
from lensfold.sources.archives import archive_directory, archive_inventory as inventory, extract_members, unpack_into, unsafe_members
from lensfold.sources.storage import write_parquet

def _archives(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "image_archives")


def zip_uploads(archives: DataFrame) -> DataFrame:
    """Uploads ready to unpack: paths ending ``.zip`` exactly."""
    return archives.where(F.col("path").endswith(".zip"))


def unpack(archives: DataFrame, work: str, member_glob: str = "*", dest: str | None = None) -> DataFrame:
    """Extract members once into a staged table under ``work``; write the
    quarantine (archives that do not open, members damaged or not written) beside it
    and return the member table read back."""
    spark = archives.sparkSession
    staged = f"{work}/staged-members"
    write_parquet(extract_members(spread_for_inference(archives), member_glob, dest), staged)
    rows = spark.read.parquet(staged)
    write_parquet(
        rows.where(F.col("problem").isNotNull()).select("archive", "member", F.col("problem").alias("reason")),
        f"{work}/quarantine",
    )
    return rows.where(F.col("content").isNotNull()).select("archive", "member", "length", "content")


def extract_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file entry of every ZIP upload, also written out as files
    under a fresh folder (names escaping it are rejected)."""
    work = job_folder(spark, "extract-archives")
    return unpack(zip_uploads(_archives(spark, folder)), work, dest=f"{work}/unpacked")


def unpack_into_folder(spark: SparkSession, folder: str, root: str = LANDING_ROOT) -> DataFrame:
    """The landing folder once all ZIP uploads are unpacked into it.

    Archives that do not open and members with an empty, ``.`` or ``..`` name
    segment are quarantined.
    """
    work = job_folder(spark, "unpack-into-folder")
    archives = zip_uploads(_archives(spark, folder))
    members = unpack(archives, f"{work}/unpack")
    rejected = F.arrays_overlap(F.split("member", "/"), F.array(F.lit(""), F.lit("."), F.lit("..")))
    write_parquet(
        members.where(rejected).select("archive", "member", F.lit("unsafe member name").alias("reason")), f"{work}/rejected"
    )
    return unpack_into(read_table(spark, folder, "image_files"), archives, members.where(~rejected), root)


def unsafe_archive_members(spark: SparkSession, folder: str) -> DataFrame:
    """Member names that would escape the unpack folder or collide."""
    directory = archive_directory(_archives(spark, folder))
    return unsafe_members(directory.where(F.col("opens")))


def archive_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Per upload: whether it opens and its members by kind."""
    return inventory(archive_directory(_archives(spark, folder)))
