"""Whitening: vectors along the directions in which they vary most, each scaled to variance one.

The leading eigenvalues of the covariance are found by slicing its spectrum. The pivots of a symmetric factorisation of
``shift - covariance`` tell how many eigenvalues lie above a shift. Halving an interval by such counts isolates one
eigenvalue, Rayleigh quotient iteration finds it to full precision, and two more counts certify its number.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenlake.llm.vectors import matrix, usable, whole_numbers
from tokenlake.workspace import run_folder

#: Components are cut to this size, below which doubles hold whole numbers exactly.
BOUND = 2**53


def negative_pivots(matrix: np.ndarray) -> int:
    """How many eigenvalues of a symmetric matrix are negative, from the pivots of its LDL' factorisation.

    The largest entry left is the next pivot: alone if on the diagonal, else as a block of two rows, which has one
    negative eigenvalue.
    """
    a, negative = matrix.copy(), 0
    while a.any():
        size = np.abs(a)
        alone = int(size.diagonal().argmax())
        pair = np.unravel_index(np.triu(size, 1).argmax(), a.shape)
        rows = [alone] if size[alone, alone] >= 0.64 * size[pair] else list(pair)
        negative += len(rows) == 2 or a[alone, alone] < 0
        rest = np.delete(np.arange(len(a)), rows)
        side = a[np.ix_(rest, rows)]
        a = a[np.ix_(rest, rest)] - side @ np.linalg.solve(a[np.ix_(rows, rows)], side.T)
        a = (a + a.T) / 2
    return int(negative)


def leading_eigenpairs(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues in falling order and their unit eigenvectors, as columns.

    Of equal eigenvalues, the vectors are some orthonormal ones of their common space.
    """
    n = len(covariance)
    unit = np.eye(n)
    top = np.abs(covariance).sum(axis=1).max(initial=0.0)
    grain = 8 * n * np.finfo(float).eps * top  # what rounding can move an eigenvalue by
    above = lambda shift: negative_pivots(shift * unit - covariance)
    values, vectors = np.zeros(0), np.zeros((n, 0))
    for number in range(1, min(count, n) + 1):
        low, high = -grain, top + grain
        n_low, n_high = n, 0
        while True:
            middle = (low + high) / 2
            if n_low - n_high == 1 or high - low <= grain:
                value, vector = _rayleigh(covariance, middle, vectors, grain)
                certified = above(value - 2 * grain) >= number > above(value + 2 * grain)
                if certified or high - low <= grain:
                    break
            n_middle = above(middle)
            if n_middle >= number:
                low, n_low = middle, n_middle
            else:
                high, n_high = middle, n_middle
        values, vectors = np.append(values, value), np.column_stack([vectors, vector])
    return values, vectors


def _rayleigh(matrix: np.ndarray, shift: float, found: np.ndarray, grain: float) -> tuple[float, np.ndarray]:
    """The eigenpair near ``shift`` that is orthogonal to the vectors ``found``."""
    n = len(matrix)
    vector = np.random.default_rng(n).standard_normal(n)
    for step in range(20):
        for _ in range(2):  # the second time takes away what rounding left
            vector = vector - found @ (found.T @ vector)
        vector = vector / np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        if np.linalg.norm(matrix @ vector - value * vector) <= grain / 8:
            break
        if step > 2:  # by now the vector leans towards the eigenvector that the interval holds
            shift = value
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(n), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            vector = np.linalg.solve(matrix - (shift + grain) * np.eye(n), vector)
    return value, vector


def whiten(rows: DataFrame, components: int = 4, key: str = "vec_id", vector: str = "embedding", scale: int = 256) -> DataFrame:
    """(key, component, n, deviation, whitened, explained, identity_error) of every usable vector and leading component.

    Usable vectors have finite components only; each becomes ``floor(scale * component)``, and shorter vectors are filled
    up with zeros. The covariance is that of the ``n`` different vectors, so copies weigh nothing. ``deviation`` is the
    exact squared distance from their mean, times n squared, or null if too large for a long. ``whitened`` is the vector's
    place on the component, ``explained`` the component's share of the variance, and ``identity_error`` how far the
    covariance of the whitened vectors is from the identity. A direction without variance, and so every one of a single
    vector, has null in the last three. Repeated rows and null keys are kept. Without usable vectors there are no rows.
    """
    spark = rows.sparkSession
    folder = run_folder(spark, "whitening")
    good = rows.where(usable(F.col(vector)))
    width = good.agg(F.max(F.size(vector))).first()[0] or 0
    if not width:
        return spark.createDataFrame([], _schema(key, rows.schema[key].dataType.simpleString()))
    x = F.concat(whole_numbers(F.col(vector), scale, BOUND), F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size(vector)))
    whole = good.select(F.col(key).alias("key"), x.alias("x"))
    whole.select("x").distinct().write.parquet(f"{folder}/different")
    different = spark.read.parquet(f"{folder}/different")

    n = different.count()
    totals = different.select(F.posexplode("x")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)")))
    sums = [int(total) for _, total in sorted(map(tuple, totals.collect()))]
    mean = np.array([total / n for total in sums])
    covariance = _product_sum(different, lambda column: matrix(column, width) - mean, width) / n
    values, vectors = leading_eigenpairs(covariance, components)
    trace = covariance.trace()
    varied = values > 1e-12 * max(trace, np.finfo(float).tiny)
    turn = vectors[:, varied] / np.sqrt(values[varied])
    identity = _product_sum(different, lambda column: (matrix(column, width) - mean) @ turn, int(varied.sum())) / n
    error = float(np.abs(identity - np.eye(len(identity))).max()) if len(identity) else None
    table = [(i + 1, float(v / trace) if ok else None, error if ok else None) for i, (v, ok) in enumerate(zip(values, varied))]

    def placed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            x = matrix(part.column(1), width)
            places = np.full((len(x), len(values)), np.nan)
            places[:, varied] = (x - mean) @ turn
            flat = pa.array(places.ravel(), from_pandas=True)  # no number where nothing varies
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * len(values), pa.int32()), flat)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(deviations(x, n, sums), pa.int64()), lists], ["key", "deviation", "places"])

    kind = whole.schema["key"].dataType.simpleString()
    found = whole.mapInArrow(placed, f"key {kind}, deviation long, places array<double>")
    shares = F.broadcast(spark.createDataFrame(table, "component int, explained double, identity_error double"))
    found = found.select("key", "deviation", F.posexplode("places").alias("component", "whitened"))
    found = found.withColumn("component", F.col("component") + 1).join(shares, "component")
    return found.select(
        F.col("key").alias(key), "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", "explained", "identity_error"
    )


def _schema(key: str, kind: str) -> str:
    return f"`{key}` {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"


def deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """The sum of ``(n * x - sums) ** 2`` over every row, exactly; null beyond a long."""
    reach = float(n) * np.abs(x).max(initial=0) + max(map(abs, sums))
    exact = np.int64 if x.shape[1] * reach**2 < 2**63 else object  # Python's own numbers never overflow
    apart = n * x.astype(exact) - np.array(sums, dtype=exact)
    return [int(d) if d < 2**63 else None for d in (apart * apart).sum(axis=1)]


def _product_sum(different: DataFrame, prepare: Callable[[pa.Array], np.ndarray], width: int) -> np.ndarray:
    """The sum over all rows of the products of their ``width`` prepared numbers with each other.

    Every task adds up its own rows; a matrix, not rows, reaches Spark's driver.
    """
    def product(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for part in parts:
            rows = prepare(part.column(0))
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "total"])

    cells = different.mapInArrow(product, "cell long, total double").groupBy("cell").agg(F.sum("total")).collect()
    result = np.zeros(width * width)
    for at, total in cells:
        result[at] = total
    return result.reshape(width, width)
