"""Column functions over feature arrays and ML vectors.

Feature tables store ``array<float>``; MLlib works on ``VectorUDT``.  These
helpers convert between the two and slice, measure and index either, using
built-in expressions only (no row-at-a-time Python).
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from lensfold.functions.paths import _col


def as_doubles(array) -> Column:
    """A numeric array as ``array<double>``; each float keeps its exact value."""
    return _col(array).cast(ArrayType(DoubleType()))


def to_vector(array) -> Column:
    """Float or double array to a dense ML vector; a null array gives null."""
    a = _col(array)
    return F.when(a.isNotNull(), array_to_vector(a))


def to_array(vector) -> Column:
    """ML vector (dense or sparse) back to ``array<double>``; null stays null."""
    v = _col(vector)
    return F.when(v.isNotNull(), vector_to_array(v, "float64"))


def _elements(values, df: DataFrame | None) -> Column:
    """``values`` as an array column.  ML vectors can only be told apart from arrays by the schema of ``df``."""
    column = _col(values)
    is_vector = df is not None and isinstance(df.select(column).schema[0].dataType, VectorUDT)
    return to_array(column) if is_vector else column


def vector_head(array, n: int = 200, df: DataFrame | None = None) -> Column:
    """The first ``n`` elements as doubles, or all of them when there are fewer.

    With the table ``df`` given, the column may also hold ML vectors.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    return F.slice(as_doubles(_elements(array, df)), 1, n)


def vector_size(array, df: DataFrame | None = None) -> Column:
    """Number of elements of an array (NaN included); null for a null array.

    With the table ``df`` given, the column may also hold ML vectors.
    """
    return F.array_size(_elements(array, df))


def vector_element(array, index: int, df: DataFrame | None = None) -> Column:
    """Element by zero-based index as a double; negative counts from the end.

    Out-of-range indexes and null arrays give null, never an error.  With the
    table ``df`` given, the column may also hold ML vectors.
    """
    pos = index + 1 if index >= 0 else index
    return F.try_element_at(as_doubles(_elements(array, df)), F.lit(pos))


def is_finite_vector(array, width: int | None = None) -> Column:
    """Non-null array, of ``width`` elements when given, with no null, NaN or
    infinite element.

    Built from code-generated array functions rather than a per-element
    lambda: NaN orders above every number, so the maximum is NaN or +inf
    exactly when some element is, the minimum catches -inf, and dropping
    nulls must not shorten the array.  An empty array counts as finite.
    """
    a = _col(array)
    hi, lo = F.array_max(a), F.array_min(a)
    ok = (
        a.isNotNull()
        & (F.array_size(F.array_compact(a)) == F.array_size(a))
        & (hi.isNull() | (~F.isnan(hi) & (hi < F.lit(float("inf"))) & (lo > F.lit(float("-inf")))))
    )
    if width is not None:
        ok = ok & (F.array_size(a) == F.lit(width))
    return ok


def widen_array(
    df: DataFrame, column: str, prefix: str = "col", width: int = 1280, keep=None
) -> DataFrame:
    """One double column per element (``col0`` ...), keeping ``keep`` columns.

    The width is a parameter, not read from a row, so every row is spread the
    same way; a shorter array gives nulls, and a longer one stops the job.
    """
    keep = [c for c in df.columns if c != column] if keep is None else list(keep)
    arr = as_doubles(column)
    columns = [F.try_element_at(arr, F.lit(i + 1)) for i in range(width)]
    # One column checks the length, which keeps the plan of the others small.
    too_long = F.raise_error(F.lit(f"{column} holds more than {width} values")).cast("double")
    columns[:1] = [F.when(F.size(column) > width, too_long).otherwise(first) for first in columns[:1]]
    return df.select(*keep, *[c.alias(f"{prefix}{i}") for i, c in enumerate(columns)])


def assemble_features(
    df: DataFrame, columns: list[str], output: str = "features"
) -> DataFrame:
    """Pack numeric columns into one vector, in the given order."""
    return VectorAssembler(inputCols=list(columns), outputCol=output, handleInvalid="keep").transform(df)
