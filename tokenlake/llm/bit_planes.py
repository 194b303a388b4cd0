"""Clusters of vectors around centroids, by exact distances from bit planes.

The 64 components of a vector are whole numbers. Bit i of all of them makes one 64-bit word, the vector's i-th plane, so
a dot product is a weighted sum of the numbers of ones that the planes of both vectors have in common. Nothing is rounded:
clusters, ties and distances are the same on every run and however the rows are dealt out.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenlake.llm.vectors import matrix, usable, whole_numbers
from tokenlake.workspace import run_folder

WIDTH = 64
#: Components are cut to this size, so that any squared distance fits a long.
BOUND = 2**27
#: Vectors compared with all centroids at once.
SLICE = 2048


def pack(values: np.ndarray, planes: int) -> np.ndarray:
    """The planes of every row: bit d of plane i is bit i of component d, in two's complement."""
    bits = (values[:, None, :] >> np.arange(planes)[:, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=-1, bitorder="little").view("<u8")[..., 0]


def plane_weights(planes: int) -> list[int]:
    """What a one in each plane is worth; the highest plane holds the signs."""
    return [2**i for i in range(planes - 1)] + [-(2 ** (planes - 1))]


def unpack(packed: np.ndarray) -> np.ndarray:
    """The components that ``pack`` was given."""
    n, planes = packed.shape
    bits = np.unpackbits(np.ascontiguousarray(packed).view(np.uint8).reshape(n, planes, 8), axis=-1, bitorder="little")
    return sum(weight * bits[:, i].astype(np.int64) for i, weight in enumerate(plane_weights(planes)))


def dot_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact dot products of rows whose planes are ``a`` and ``b``, which broadcast against each other."""
    weights = plane_weights(a.shape[-1])
    total = 0
    for i, high in enumerate(weights):
        common = sum(low * np.bitwise_count(a[..., i] & b[..., j]).astype(np.int64) for j, low in enumerate(weights))
        total = total + high * common
    return total


def nearest(packed: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of every row, the first of equally near ones, and its squared distance."""
    norms = dot_products(centroids, centroids)
    found, distances = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for start in range(0, len(packed), SLICE):
        rows = packed[start : start + SLICE]
        apart = dot_products(rows, rows)[:, None] + norms - 2 * dot_products(rows[:, None], centroids[None])
        found.append(apart.argmin(axis=1))
        distances.append(apart.min(axis=1))
    return np.concatenate(found), np.concatenate(distances)


def cluster(
    rows: DataFrame, clusters: int = 40, rounds: int = 5, key: str = "vec_id", vector: str = "embedding",
    scale: int = 256, seed: int = 2,
) -> DataFrame:
    """(key, cluster, distance, cluster_inertia, inertia, centroid_sha256) of every row with a usable vector.

    Usable vectors have exactly 64 components, all finite; each becomes ``floor(scale * component)``. The first centroids
    are the vectors whose keys have the smallest SHA-256 after ``seed``; vectors of equal keys follow by their components,
    and a null key counts as empty text. Every round assigns all vectors and moves each centroid to the floor of their
    mean; a cluster without vectors stays where it is. Repeated rows count each. With fewer vectors than ``clusters``
    each starts a cluster of its own. Without usable vectors there are no rows. Sums too large for a long are null.
    """
    spark = rows.sparkSession
    folder = run_folder(spark, "clusters")
    whole = rows.where(usable(F.col(vector)) & (F.size(vector) == WIDTH)).select(
        F.col(key).alias("key"), whole_numbers(F.col(vector), scale, BOUND).alias("x")
    )
    largest = whole.agg(F.max(F.greatest(F.array_max("x"), -F.array_min("x")))).first()[0]
    planes = int(largest or 0).bit_length() + 1
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256)
    first = whole.orderBy(hashed, "x").limit(clusters).select("x").collect()
    centroids = np.array([r.x for r in first], dtype=np.int64).reshape(-1, WIDTH)

    def packed_rows(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            words = pack(matrix(part.column(1), WIDTH), planes).astype("<u8").tobytes()
            size = 8 * planes
            cut = [words[at : at + size] for at in range(0, len(words), size)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(cut, pa.binary())], ["key", "planes"])

    kind = whole.schema["key"].dataType.simpleString()
    whole.mapInArrow(packed_rows, f"key {kind}, planes binary").write.parquet(f"{folder}/planes")
    packed = spark.read.parquet(f"{folder}/planes")
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(packed, centroids, planes)

    places = pack(centroids, planes)

    def assigned(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found, distances = nearest(_words(part.column(1), planes), places)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.int32()), pa.array(distances)], ["key", "cluster", "distance"])

    packed.mapInArrow(assigned, f"key {kind}, cluster int, distance long").write.parquet(f"{folder}/assigned")
    result = spark.read.parquet(f"{folder}/assigned")
    sums = {r[0]: int(r[1]) for r in result.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect()}
    fits = lambda total: total if total < 2**63 else None
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    table = [(at, fits(total), fits(sum(sums.values())), digests[at]) for at, total in sums.items()]
    summary = spark.createDataFrame(table, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return result.join(F.broadcast(summary), "cluster").select(
        F.col("key").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def _words(column: pa.Array, planes: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype="<u8").reshape(-1, planes)


def _moved(packed: DataFrame, centroids: np.ndarray, planes: int) -> np.ndarray:
    """Every centroid at the floor of the mean of its vectors. Each task adds up its own; one row per component returns."""
    places = pack(centroids, planes)

    def summed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for part in parts:
            rows = _words(part.column(1), planes)
            found = nearest(rows, places)[0]
            order = found.argsort(kind="stable")
            present, starts = np.unique(found[order], return_index=True)
            if len(rows):
                sums[present] += np.add.reduceat(unpack(rows)[order], starts)
            counts += np.bincount(found, minlength=len(centroids))
        n = pa.array(np.repeat(counts, WIDTH))
        at, component = np.divmod(np.arange(sums.size), WIDTH)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(component), pa.array(sums.ravel()), n], ["cluster", "component", "total", "n"])

    parts = packed.mapInArrow(summed, "cluster long, component long, total long, n long")
    exact = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("total", "n")]
    moved = centroids.copy()
    for at, component, total, n in parts.groupBy("cluster", "component").agg(*exact).where("n > 0").collect():
        moved[at, component] = int(total) // int(n)
    return moved
