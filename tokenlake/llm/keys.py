"""Joins, numbering and running totals that stay even when one key holds most rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task numbers or adds up together.
RUN = 100_000


def lookup(rows: DataFrame, table: DataFrame, key: str, count: str) -> DataFrame:
    """Inner join of ``rows`` with a table that has one row per key and says in ``count`` how many rows hold it.

    A key held by more than one row in a thousand is joined by broadcast: there can be at most a thousand
    of them at any size. The others are shuffled and none of them is large. ``rows`` is read twice.
    """
    total = table.agg(F.sum(count)).first()[0] or 0
    often = F.col(count) * 1000 > F.lit(total)
    hot, rest = table.where(often).drop(count), table.where(~often).drop(count)
    return (
        rows.join(F.broadcast(hot), key)
        .unionByName(rows.join(F.broadcast(hot.select(key)), key, "left_anti").join(rest, key))
    )


def running_total(rows: DataFrame, group: str, order: Column, value: Column, name: str, sizes: DataFrame) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same group that come earlier.

    Rows are put in the order of ``order``, a number from 0 up to but not including 1 that is spread evenly,
    such as a scaled hash; ties may fall either way. ``sizes`` has the column ``group`` and the number of its
    rows as ``n_rows``. A group is cut by ``order`` into runs of about ``RUN`` rows; the totals of the runs are
    added up apart, so no task holds a whole large group.
    """
    placed = rows.join(F.broadcast(sizes), group).withColumn("_order", order).withColumn("_value", value)
    placed = placed.withColumn("_run", F.floor(F.col("_order") * F.ceil(F.col("n_rows") / RUN))).drop("n_rows")
    before = Window.partitionBy(group).orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    runs = placed.groupBy(group, "_run").agg(F.sum("_value").alias("_sum"))
    runs = runs.select(group, "_run", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(group, "_run").orderBy("_order").rowsBetween(Window.unboundedPreceding, -1)
    inner = F.coalesce(F.sum("_value").over(within), F.lit(0))
    return placed.withColumn("_inner", inner).join(runs, [group, "_run"]).withColumn(name, F.col("_before") + F.col("_inner")).drop("_run", "_order", "_value", "_inner", "_before")
