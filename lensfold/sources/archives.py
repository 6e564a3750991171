"""ZIP archives as tables.

An upload table has one row per archive (``path, modificationTime, length,
content``).  Python's ``zipfile`` runs inside ``mapInPandas`` on the
executors for the one thing Spark cannot do, reading an archive's
directory and members; counting, classifying and deduplicating member names
are Spark expressions over the result.

An archive does not split: each is read by one task, and parallelism comes
from having many archives.  Members are emitted in bounded batches, so a
task holds one archive plus one batch of members at a time.
"""

from __future__ import annotations

import fnmatch
import io
import os
import re
import uuid
import zipfile

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIRECTORY_SCHEMA = (
    "archive string, opens boolean, problem string, entry int, name string, file_size long"
)
MEMBER_SCHEMA = "archive string, member string, length long, content binary, problem string"
MEMBER_BATCH = 64


def _open(content):
    try:
        return zipfile.ZipFile(io.BytesIO(bytes(content))), None
    except (zipfile.BadZipFile, zipfile.LargeZipFile, NotImplementedError, OSError, ValueError, EOFError) as exc:
        return None, f"not a readable ZIP archive: {exc}"


def is_unsafe_name(name) -> Column:
    """Member names that would escape an unpack folder: a ``..`` segment or
    a leading ``/``."""
    n = F.col(name) if isinstance(name, str) else name
    return n.startswith("/") | F.array_contains(F.split(n, "/"), "..")


def _unsafe(name: str) -> bool:
    return name.startswith("/") or ".." in name.split("/")


def archive_directory(archives: DataFrame) -> DataFrame:
    """One row per directory entry of every archive, in stored order.

    Each archive also gets one header row (``entry`` null) saying whether it
    opens and, if not, why; so archives with no entries or no directory
    still appear.
    """

    def listing(batches):
        for pdf in batches:
            out = []
            for path, content in zip(pdf["path"], pdf["content"]):
                z, problem = _open(content)
                out.append((path, z is not None, problem, None, None, None))
                if z is not None:
                    for i, info in enumerate(z.infolist()):
                        out.append((path, True, None, i, info.filename, int(info.file_size)))
            yield pd.DataFrame(out, columns=["archive", "opens", "problem", "entry", "name", "file_size"]).astype(
                {"entry": "Int32", "file_size": "Int64"}
            )

    return archives.select("path", "content").mapInPandas(listing, DIRECTORY_SCHEMA)


def extract_members(
    archives: DataFrame,
    member_glob: str = "*",
    dest: str | None = None,
) -> DataFrame:
    """``(archive, member, length, content, problem)`` for archive members.

    One row per file entry (folder entries give none); a name stored twice
    gives its later entry.  ``member_glob`` filters full member names.  An
    archive that does not open gives one row with null member and the
    problem.  With ``dest`` (a folder on a file system every executor
    mounts), members are also written to ``dest/<archive path>/<member>``, so
    uploads of one name from different folders stay apart.  Files appear
    through a temporary name and an atomic rename; names that would escape
    the folder are never written and come back with a problem instead.
    """
    glob = None if member_glob in (None, "*") else member_glob
    dest = dest and _local_path(dest)

    def members(batches):
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                z, problem = _open(content)
                if z is None:
                    yield pd.DataFrame([(path, None, None, None, problem)], columns=["archive", "member", "length", "content", "problem"])
                    continue
                last = {}
                for info in z.infolist():
                    last[info.filename] = info
                rows = []
                for name, info in last.items():
                    if name.endswith("/") or (glob is not None and not fnmatch.fnmatchcase(name, glob)):
                        continue
                    try:
                        data = z.read(info)
                        issue = None
                    except Exception as exc:
                        data, issue = None, f"unreadable member: {exc}"
                    if dest is not None and issue is None:
                        issue = _write_member(dest, path, name, data)
                    rows.append((path, name, None if data is None else len(data), data, issue))
                    if len(rows) >= MEMBER_BATCH:
                        yield pd.DataFrame(rows, columns=["archive", "member", "length", "content", "problem"])
                        rows = []
                if rows:
                    yield pd.DataFrame(rows, columns=["archive", "member", "length", "content", "problem"])

    return archives.select("path", "content").mapInPandas(members, MEMBER_SCHEMA)


def _local_path(folder: str) -> str:
    path = re.sub("^file:/*", "/", folder)
    if not path.startswith("/"):
        raise ValueError(f"members can only be written to an absolute path on a mounted file system, not to {folder}")
    return path


def _write_member(dest: str, archive: str, name: str, data: bytes):
    if _unsafe(name):
        return "unsafe member name escapes the target folder"
    below = re.sub("^[A-Za-z][A-Za-z0-9+.-]*:", "", archive).strip("/")
    root = os.path.realpath(os.path.join(dest, below))
    if not root.startswith(os.path.realpath(dest) + os.sep):
        return "unsafe archive path escapes the target folder"
    target = os.path.realpath(os.path.join(root, name))
    if not target.startswith(root + os.sep):
        return "unsafe member name escapes the target folder"
    os.makedirs(os.path.dirname(target), exist_ok=True)
    tmp = f"{target}.{uuid.uuid4().hex}.part"
    with open(tmp, "wb") as fh:
        fh.write(data)
    os.replace(tmp, target)
    return None


def archive_inventory(directory: DataFrame) -> DataFrame:
    """Per archive: whether it opens and how many entries of each kind.

    ``members`` counts every directory entry, ``unsafe`` names escaping an
    unpack folder, ``folders`` other names ending ``/``, ``images`` the other
    entries whose last segment is a visible ``*.jpg``, ``other`` the rest;
    ``total_length`` sums declared decompressed sizes.  All are null for an
    archive that does not open.
    """
    name = F.col("name")
    last = F.substring_index(name, "/", -1)
    unsafe = is_unsafe_name(name)
    folder = name.endswith("/") & ~unsafe
    image = ~folder & ~unsafe & last.endswith(".jpg") & ~last.startswith("_") & ~last.startswith(".")
    entries = F.col("entry").isNotNull()

    def count_if(cond):
        return F.sum(F.when(entries & cond, 1).otherwise(0)).cast("long")

    agg = directory.groupBy("archive").agg(
        F.bool_and("opens").alias("opens"),
        count_if(F.lit(True)).alias("members"),
        count_if(folder).alias("folders"),
        count_if(unsafe).alias("unsafe"),
        count_if(image).alias("images"),
        F.sum(F.when(entries, F.col("file_size")).otherwise(0)).cast("long").alias("total_length"),
    )
    opened = F.col("opens")
    return agg.select(
        "archive",
        "opens",
        *[F.when(opened, F.col(c)).alias(c) for c in ["members", "folders", "unsafe", "images"]],
        F.when(opened, F.col("members") - F.col("folders") - F.col("unsafe") - F.col("images")).alias("other"),
        F.when(opened, F.col("total_length")).alias("total_length"),
    )


def unsafe_members(directory: DataFrame) -> DataFrame:
    """Member names that escape the unpack folder or are stored more than
    once: ``(archive, member, reason, entries)``; escaping wins."""
    named = directory.where(F.col("entry").isNotNull())
    per_name = named.groupBy("archive", F.col("name").alias("member")).agg(F.count(F.lit(1)).alias("entries"))
    reason = F.when(is_unsafe_name("member"), "escapes").when(F.col("entries") > 1, "repeated")
    return per_name.select("archive", "member", reason.alias("reason"), "entries").where(F.col("reason").isNotNull())


def unpack_into(files: DataFrame, archives: DataFrame, members: DataFrame, root: str) -> DataFrame:
    """The folder ``root`` after unpacking: ``(path, archive, length, content)``.

    ``files`` is its listing with contents, ``members`` what
    :func:`extract_members` gave for ``archives``.  A member replaces a file at
    its path; of several members with one path, the archive modified last
    wins, then the last archive path.  The winners are chosen on names and
    times alone, and contents join them afterwards.  Members with an empty,
    ``.`` or ``..`` segment in their name must have been removed.
    """
    target = F.concat(F.lit(root.rstrip("/") + "/"), F.col("member"))
    times = archives.select(F.col("path").alias("archive"), "modificationTime")
    winners = (
        members.select("archive", target.alias("path"))
        .join(times, "archive")
        .groupBy("path")
        .agg(F.max(F.struct("modificationTime", "archive"))["archive"].alias("archive"))
    )
    unpacked = members.withColumn("path", target).join(winners, ["path", "archive"], "left_semi")
    kept = files.join(winners, "path", "left_anti").withColumn("archive", F.lit(None).cast("string"))
    columns = ["path", "archive", "length", "content"]
    return kept.select(columns).unionByName(unpacked.select(columns))
