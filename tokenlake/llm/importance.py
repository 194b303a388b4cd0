"""Selection of documents like a trusted target by importance resampling.

Two generative models over hashed word unigrams and bigrams, one of trusted and one of all texts, give every document
its importance weight: the ratio of its probabilities. Adding Gumbel noise to the logarithms and taking the k largest
draws k documents without replacement in proportion to their weights.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenlake.workspace import checkpoint_root

BUCKETS = 10_000
SEED = 11
PRIOR = 5
#: Most trusted documents that the target model is fitted on; their ids are broadcast.
MAX_TARGET = 50_000
#: Weights are compared in steps of this size.
GRAIN = 1e-6


def features(text: bytes, buckets: int) -> np.ndarray:
    """The buckets of the words of a text and of its pairs of neighbouring words."""
    tokens = pd.util.hash_array(np.array(text.split(), dtype=object), categorize=False)
    pairs = tokens[:-1] * np.uint64(0x9E3779B97F4A7C15) + tokens[1:]
    return (np.concatenate([tokens, pairs ^ (pairs >> np.uint64(31))]) % np.uint64(buckets)).astype(np.int64)


def log_ratios(docs: DataFrame, target: DataFrame, key: str, text: str, buckets: int = BUCKETS) -> np.ndarray:
    """log P(bucket | target) - log P(bucket | all) for every bucket; zeros without any target.

    The target model is drawn towards that of the corpus by ``PRIOR`` features in each bucket.

    ``target`` holds keys in its first column, of which at most ``MAX_TARGET`` are used.
    """
    ids = target.toDF("target").where("target is not null").distinct().orderBy(F.xxhash64("target"), "target").limit(MAX_TARGET)
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text")).join(F.broadcast(ids), F.col("key") == F.col("target"), "left")

    def counted(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, buckets), dtype=np.int64)
        for part in parts:
            for body, good in zip(part.column("text"), part.column("target")):
                found = np.bincount(features(body.as_py() or b"", buckets), minlength=buckets)
                counts[0] += found
                if good.is_valid:
                    counts[1] += found
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(counts[0]), pa.array(counts[1])], ["bucket", "n", "good"])

    sums = rows.mapInArrow(counted, "bucket long, n long, good long").groupBy("bucket").agg(F.sum("n"), F.sum("good")).collect()
    n = np.zeros((2, buckets))
    for at, every, good in sums:
        n[:, at] = every, good
    return np.log((n[1] + PRIOR) / (n[0] * n[1].sum() / max(1, n[0].sum()) + PRIOR))


def _kth_largest(values: DataFrame, k: int) -> int:
    """The k-th largest of a column of longs, found by counting in ever narrower ranges."""
    low, high = values.agg(F.min("value"), F.max("value")).first()
    above = 0
    while low < high:
        width = (high - low) // 4096 + 1
        part = F.floor((F.col("value") - low) / width).alias("part")
        counts = dict(map(tuple, values.where(F.col("value").between(low, high)).groupBy(part).count().collect()))
        for at in sorted(counts, reverse=True):
            if above + counts[at] >= k:
                low, high = low + at * width, min(high, low + (at + 1) * width - 1)
                break
            above += counts[at]
    return low


def resample(docs: DataFrame, target: DataFrame, share: float, key: str = "doc_id", text: str = "text", buckets: int = BUCKETS) -> DataFrame:
    """(key, log_weight, kept) for every row; ``kept`` marks the drawn ones, ``share`` of all rows rounded to the nearest.

    The noise comes from a hash of the key, so that a second run draws the same rows. Rows that tie with the last one
    drawn, such as repeated rows, are all kept. Null and empty texts have weight 1. An empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    ratios = log_ratios(docs, target, key, text, buckets)

    def weighed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            sums = [float(ratios[features(t.as_py() or b"", buckets)].sum()) for t in part.column(1)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sums, pa.float64())], ["key", "log_weight"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    rows = rows.mapInArrow(weighed, f"key {rows.schema['key'].dataType.simpleString()}, log_weight double")
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(SEED), "key"), 11) + 0.5) / 2.0**53
    rows = rows.withColumn("value", F.floor((F.col("log_weight") - F.log(-F.log(uniform))) / GRAIN)).checkpoint()
    k = round(share * rows.count())
    least = _kth_largest(rows, k) if k else None
    return rows.select(F.col("key").alias(key), "log_weight", (F.col("value") >= least if k else F.lit(False)).alias("kept"))
