"""Embedding vectors as whole numbers, which sum and compare exactly."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector is there and every component of it is a finite number."""
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return vector.isNotNull() & ~bad


def whole_numbers(vector: Column, scale: int, bound: int) -> Column:
    """``floor(scale * component)`` for every component, as longs; what lies beyond ``bound`` counts as ``bound``."""
    def whole(c: Column) -> Column:
        return F.floor(F.greatest(F.least(c.cast("double") * scale, F.lit(float(bound))), F.lit(float(-bound)))).cast("long")

    return F.transform(vector, whole)


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """The equally long lists of an Arrow column as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)
