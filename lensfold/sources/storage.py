"""Parquet and CSV storage of feature tables.

Writers take the target and the save mode from the caller; the default
mode refuses an existing target, so a rerun never silently replaces a
published table.  Results belong in sibling folders: overwriting one
target never touches another.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LEGACY_FORMAT_KEY = "spark.sql.parquet.writeLegacyFormat"


def write_parquet(
    df: DataFrame, path: str, mode: str = "errorifexists", partition_by=None
) -> None:
    """Store ``df`` as Parquet, arrays and vectors included."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    writer.parquet(path)


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str):
    """Set a session setting for the duration of a block, then restore it."""
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def write_parquet_legacy(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store ``df`` with the older Parquet list layout for arrays.

    Spark only honours the layout as a session setting, not as a writer
    option, so the setting is switched on for this write and restored after.
    """
    with session_setting(df.sparkSession, LEGACY_FORMAT_KEY, "true"):
        write_parquet(df, path, mode)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read stored results back; vector columns keep their ML type."""
    return spark.read.parquet(path)


def read_parquet_indexed(path: str, index_col: str = "path"):
    """Distributed pandas-style view of a Parquet table, indexed by a column."""
    import pyspark.pandas as ps

    return ps.read_parquet(path, index_col=index_col)


def escaped(text) -> Column:
    """Text on one line: backslash, line feed and carriage return as ``\\\\``,
    ``\\n`` and ``\\r``, so that a CSV file can still be split at line ends."""
    c = F.replace(F.col(text), F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(c, F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r")).alias(text)


def unescaped(text) -> Column:
    """The inverse of :func:`escaped` (text without NUL characters)."""
    c = F.replace(F.col(text), F.lit("\\\\"), F.lit("\0"))
    c = F.replace(F.replace(c, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r"))
    return F.replace(c, F.lit("\0"), F.lit("\\")).alias(text)


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "errorifexists", null: str = "") -> None:
    """Write a flat table as delimited text with a header and no index.

    Quotes inside values are doubled.  A ``null`` other than the empty text
    keeps null and empty values apart.
    """
    writer = df.write.mode(mode).option("header", str(header).lower()).option("nullValue", null).option("escape", '"')
    # Spark's writer trims strings unless told otherwise.
    writer.option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path)


def read_csv(
    spark: SparkSession, path: str, sep: str = ",", header: bool = True, schema=None, null: str = ""
) -> DataFrame:
    """Read delimited text, inferring column types when no schema is given."""
    reader = spark.read.option("sep", sep).option("header", str(header).lower()).option("nullValue", null).option("escape", '"')
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    return reader.csv(path)
