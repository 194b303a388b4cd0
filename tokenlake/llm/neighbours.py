"""The next row of a large table in the order of a key."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task puts in order, while there are no more ranges than ``MAX_RANGES``.
RUN = 5_000
MAX_RANGES = 10_000


def with_next(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` for every one of ``columns``: its value in the row that follows by ``key``.

    The last row gets the values of the first. Rows are shuffled once, by ranges of the key; the first row of every
    range is handed to the range before. Null keys come first, and rows with equal keys are in the order of ``columns``.
    """
    n = min(rows.count() // RUN + 1, MAX_RANGES)
    parts = [i / n for i in range(1, n)]
    bounds = sorted(set(rows.approxQuantile(key, parts, 0.1 / n))) if parts else []
    of = F.size(F.filter(F.array(*map(F.lit, bounds)).cast("array<double>"), lambda b: b <= F.col(key)))
    ranged = rows.withColumn("_range", F.when(F.col(key).isNull(), 0).otherwise(of))
    order = Window.partitionBy("_range").orderBy(F.col(key).asc_nulls_first(), *columns)
    known = F.struct(F.col(key).isNotNull().alias("known"), F.col(key).alias("key"))  # puts a null key first
    least = ranged.groupBy("_range").agg(F.min(known).alias("_least"))
    firsts = ranged.join(F.broadcast(least), "_range").where(known == F.col("_least")).groupBy("_range").agg(F.min(F.struct(*columns)).alias("_first"))
    ranges = Window.orderBy("_range")  # over one row for each range
    starts = firsts.select("_range", F.coalesce(F.lead("_first").over(ranges), F.first("_first").over(ranges)).alias("_start"))
    # Plain columns are led one by one: an expression over them would go through the shuffle beside them.
    ahead = ranged.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns} | {"_last": F.lead(F.lit(False), 1, True).over(order)})
    filled = {f"next_{c}": F.when(F.col("_last"), F.col("_start")[c]).otherwise(F.col(f"next_{c}")) for c in columns}
    return ahead.join(starts, "_range").withColumns(filled).drop("_range", "_last", "_start")
