"""Generic table operators: projection, lookup, preview, rebalancing, shape."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def project_columns(df: DataFrame, *keep, **derive) -> DataFrame:
    """Keep columns (names or Columns) and add named ones.

    ``derive`` maps an output name to a column name or a Column expression,
    which covers renames (``image_path="path"``) and derived values.
    """
    cols = [F.col(k) if isinstance(k, str) else k for k in keep]
    for name, expr in derive.items():
        cols.append((F.col(expr) if isinstance(expr, str) else expr).alias(name))
    return df.select(*cols)


def lookup_row(df: DataFrame, key_col: str, value, columns=None) -> DataFrame:
    """Every row whose key equals ``value`` exactly.

    The equality is pushed to the Parquet scan, where row-group statistics
    skip data that cannot match.
    """
    out = df.where(F.col(key_col) == F.lit(value))
    return out.select(*columns) if columns else out


def preview_rows(df: DataFrame, n: int = 5, order_by=None) -> DataFrame:
    """The first ``n`` rows; with ``order_by`` the preview is repeatable.

    An ordered limit is planned as a top-k: each task keeps its own ``n``
    best rows and only those are merged.
    """
    if order_by is None:
        return df.limit(n)
    keys = [order_by] if isinstance(order_by, (str, Column)) else list(order_by)
    return df.orderBy(*keys).limit(n)


def rebalance(df: DataFrame, partitions: int = 20) -> DataFrame:
    """Spread rows round-robin over ``partitions`` partitions.

    Round-robin ignores the values, so a hot class is spread like any other;
    output partitions differ in size by at most the number of input
    partitions.  Rows are unchanged.
    """
    return df.repartition(partitions)


def rebalance_by_size(df: DataFrame, partitions: int = 20, size: str = "length", key: str = "path") -> DataFrame:
    """Spread rows over ``partitions`` partitions of about equal total ``size``, unchanged.

    Rows are laid end to end by size and cut into equal stretches, so a partition is off by less than
    one row, however large some rows are.  Only ``key``, which must be unique and not null, and ``size`` are
    sorted, in parts whose totals are then added up.  Sizes that are null or negative count as 0.
    """
    own = F.greatest(F.coalesce(F.col(size), F.lit(0)), F.lit(0)).cast("long")
    parts = F.pmod(F.xxhash64(key), F.lit(4 * partitions))
    narrow = df.select(F.col(key), own.alias("size"), parts.alias("part"))
    totals = narrow.groupBy("part").agg(F.sum("size").alias("total"))
    in_order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("part", F.coalesce(F.sum("total").over(in_order), F.lit(0)).alias("start"))
    whole = totals.agg(F.sum("total")).head()[0] or 1
    within = Window.partitionBy("part").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("start") + F.coalesce(F.sum("size").over(within), F.lit(0))
    place = F.least((before * F.lit(partitions) / F.lit(whole)).cast("int"), F.lit(partitions - 1))
    places = narrow.join(starts, "part").select(F.col(key), place.alias("_place"))
    return df.join(places, key).repartitionById(partitions, F.col("_place")).select(df.columns)


def table_shape(df: DataFrame) -> DataFrame:
    """One row: the row count and the number of top-level columns."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows", F.lit(len(df.columns)).cast("int").alias("columns")
    )
