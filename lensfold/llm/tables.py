"""Small helpers that several operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lensfold.session import job_folder

# Space, tab, line feed, vertical tab, form feed and carriage return.
ASCII_SPACES = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """``text`` with only A-Z lower-cased; other letters keep their case."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, where ``value`` is computed once per row.

    Spark may copy an expression into the functions that are called for each
    element of an array, and would then compute it for each element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint folder and read it back.

    Later stages start from the files, so a lost executor costs no earlier
    work, and Spark knows the table's size when it plans a join.
    """
    spark = df.sparkSession
    path = job_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows.

    Larger tables stay as they are, and Spark joins them by a shuffle.  The
    joined rows are the same either way.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def number_rows(df: DataFrame, group: str, order: list[str], name: str, buckets: int) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, as column ``name``.

    Each group is split into hash buckets that are numbered side by side and
    then shifted by the sizes of the buckets before them, so even a group with
    most rows is spread over many tasks.  ``df`` must not hold the columns
    ``bucket``, ``n_rows`` and ``before``.
    """
    spread = df.withColumn("bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    sizes = spread.groupBy(group, "bucket").agg(F.count("*").alias("n_rows"))
    earlier = Window.partitionBy(group).orderBy("bucket")
    starts = sizes.select(group, "bucket", (F.sum("n_rows").over(earlier) - F.col("n_rows")).alias("before"))
    within = F.row_number().over(Window.partitionBy(group, "bucket").orderBy(*order)) - 1
    numbered = spread.withColumn(name, within.cast("long"))
    joined = numbered.join(starts, [group, "bucket"])
    return joined.withColumn(name, F.col(name) + F.col("before")).drop("bucket", "before")
