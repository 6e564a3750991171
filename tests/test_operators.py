"""Storage save modes, legacy layout, vector helpers and decode policies."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
import numpy as np
import pandas as pd

from lensfold.functions import images
from lensfold.operators import linalg
from lensfold.functions.vectors import to_vector, vector_element, vector_head, vector_size, widen_array
from lensfold.operators.tables import preview_rows, rebalance, rebalance_by_size, table_shape
from lensfold.sources.storage import LEGACY_FORMAT_KEY, read_parquet, write_parquet, write_parquet_legacy


@pytest.fixture()
def small(spark):
    return spark.createDataFrame(
        [("a", [1.0, 2.0, 3.0]), ("b", [4.0]), ("c", None)], "path string, features array<float>"
    )


def test_save_modes(spark, small, scratch_dir):
    target = os.path.join(scratch_dir, "features")
    sibling = os.path.join(scratch_dir, "reduced")
    write_parquet(small, target)
    write_parquet(small.limit(1), sibling)
    with pytest.raises(AnalysisException):
        write_parquet(small, target)
    assert read_parquet(spark, target).count() == 3
    write_parquet(small.where("path = 'a'"), target, "overwrite")
    assert read_parquet(spark, target).count() == 1
    assert read_parquet(spark, sibling).count() == 1


def test_legacy_layout_and_setting_restored(spark, small, scratch_dir):
    target = os.path.join(scratch_dir, "legacy")
    before = spark.conf.get(LEGACY_FORMAT_KEY, None)
    write_parquet_legacy(small, target)
    assert spark.conf.get(LEGACY_FORMAT_KEY, None) == before
    part = next(f for f in os.listdir(target) if f.endswith(".parquet"))
    schema = pq.read_schema(os.path.join(target, part)).to_string()
    assert "array" in schema.split("features")[1] and "element" not in schema.split("features")[1]
    got = {r["path"]: r["features"] for r in read_parquet(spark, target).collect()}
    assert got == {"a": [1.0, 2.0, 3.0], "b": [4.0], "c": None}


def test_vector_helpers(spark, small):
    out = {
        r["path"]: r
        for r in small.select(
            "path",
            vector_head("features", 2).alias("h"),
            vector_size("features").alias("n"),
            vector_element("features", 0).alias("first"),
            vector_element("features", -1).alias("last"),
            vector_element("features", 5).alias("far"),
        ).collect()
    }
    assert out["a"]["h"] == [1.0, 2.0] and out["b"]["h"] == [4.0] and out["c"]["h"] is None
    assert (out["a"]["n"], out["b"]["n"], out["c"]["n"]) == (3, 1, None)
    assert (out["a"]["first"], out["a"]["last"], out["a"]["far"]) == (1.0, 3.0, None)
    wide = widen_array(small, "features", width=3).where("path = 'b'").collect()[0]
    assert (wide["col0"], wide["col1"]) == (4.0, None)


def test_tables(spark, small):
    assert table_shape(small).collect()[0].asDict() == {"rows": 3, "columns": 2}
    assert [r["path"] for r in preview_rows(small, 2, "path").collect()] == ["a", "b"]
    spread = rebalance(small, 5)
    assert spread.rdd.getNumPartitions() == 5 and spread.count() == 3


def test_partitions_of_equal_size(spark):
    """A few huge rows among many small ones."""
    sizes = [5_000_000, 3_000_000, None] + [900 + n % 300 for n in range(20_000)]
    df = spark.createDataFrame([(f"p{n}", size, "x") for n, size in enumerate(sizes)], "path string, length long, part string")
    spread = rebalance_by_size(df, 6)
    assert spread.exceptAll(df).isEmpty() and spread.count() == len(sizes)
    totals = [r[1] for r in spread.groupBy(F.spark_partition_id()).agg(F.sum("length")).collect()]
    even = sum(size or 0 for size in sizes) / 6
    assert all(total <= even + 5_000_000 for total in totals) and max(totals) >= 5_000_000
    small = spark.createDataFrame([(f"p{n}", 900 + n % 300) for n in range(5000)], "path string, length long")
    totals = [r[1] for r in rebalance_by_size(small, 7).groupBy(F.spark_partition_id()).agg(F.sum("length")).collect()]
    assert len(totals) == 7 and max(totals) - min(totals) <= 2 * 1200
    assert rebalance_by_size(small.limit(0), 3).count() == 0


def test_arrays_and_vectors_alike(spark, small):
    for df in (small, small.withColumn("features", to_vector("features"))):
        columns = [vector_head("features", 2, df), vector_size("features", df), vector_element("features", -1, df)]
        assert [tuple(r) for r in df.select(*columns).collect()] == [([1.0, 2.0], 3, 3.0), ([4.0], 1, 4.0), (None, None, None)]


def test_embedding_and_fits_take_large_batches_in_portions():
    batch = pd.DataFrame({"x": [[1.0, 2.0]] * 5000})
    assert [len(column) for column, in images.portions([batch["x"]], 2048)] == [2048, 2048, 904]
    parts = list(linalg.centred_rows([batch], "x", np.array([1.0, 1.0])))
    assert max(map(len, parts)) <= linalg.ROWS_AT_ONCE and np.vstack(parts).sum(axis=0).tolist() == [0.0, 5000.0]
