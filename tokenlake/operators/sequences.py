"""Neighbours in long ordered sequences without one task per group.

A window partitioned only by a series id (an asset, a chain) sends the whole
series to one task, and series grow without bound. Here each series is cut
into buckets of ``bucket_width`` along the ordering column: ``lead`` runs
inside (series, bucket), and the first element of the next non-empty bucket
comes from a per-bucket summary, which holds one row per bucket and so stays
small however dense the series is.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_next(df: DataFrame, part: str, order: str, bucket_width: int, out: str = "next") -> DataFrame:
    """Add ``out``: the next greater ``order`` value within the same ``part``.

    ``order`` values must be distinct within a ``part``. The last element of
    a series gets null.
    """
    bucketed = df.withColumn("_bucket", F.floor(F.col(order) / F.lit(bucket_width)).cast("long"))
    inner = Window.partitionBy(part, "_bucket").orderBy(order)
    bucketed = bucketed.withColumn("_next_in", F.lead(order).over(inner))
    firsts = bucketed.groupBy(part, "_bucket").agg(F.min(order).alias("_first"))
    across = Window.partitionBy(part).orderBy("_bucket")
    firsts = firsts.select(part, "_bucket", F.lead("_first").over(across).alias("_next_first"))
    return (
        bucketed.join(firsts, [part, "_bucket"], "left")
        .withColumn(out, F.coalesce("_next_in", "_next_first"))
        .drop("_bucket", "_next_in", "_next_first")
    )
