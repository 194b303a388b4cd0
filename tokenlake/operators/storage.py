"""Append-only keyed tables on Parquet.

Parquet has no MERGE, so keyed writes append only rows whose key is not
stored yet (an anti join against the stored keys). With one writer per
table, writing data first and the cursor second makes every replay
harmless: a repeated batch finds its keys stored and adds nothing. Only the
stored partitions that the written rows touch are read, by literal filters.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Rows of one partition that one task writes.
ROWS_PER_FILE = 4_000_000


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The stored table, or an empty frame when nothing was written yet."""
    if path_exists(spark, path):
        # Partition columns come back last; restore the declared order.
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    # Known to be empty, so Spark leaves out the joins with it.
    return spark.range(1).filter("false").select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema])


def null_safe_key(left: DataFrame, right: DataFrame, key: list[str]):
    cond = None
    for k in key:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def new_keys(df: DataFrame, stored: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``df`` whose key (null equal to null) is not in ``stored``,
    one row per key."""
    stored_keys = stored.select(*[F.col(k).alias(f"_s_{k}") for k in key])
    cond = None
    for k in key:
        c = F.col(k).eqNullSafe(F.col(f"_s_{k}"))
        cond = c if cond is None else cond & c
    return df.dropDuplicates(key).join(stored_keys, cond, "left_anti")


def gathered(rows: DataFrame, partition_by: list[str]) -> DataFrame:
    """``rows`` dealt out for writing: a partition goes to one task, a large one to several, and all tasks take part."""
    pieces = F.ceil(F.col("count") / ROWS_PER_FILE)
    large = rows.groupBy(*[F.col(c).alias(f"_{c}") for c in partition_by]).count().withColumn("_pieces", pieces).drop("count")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in partition_by]
    columns = rows.columns
    rows = rows.join(F.broadcast(large), same).withColumn("_piece", F.pmod(F.xxhash64(*columns), F.col("_pieces")))
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(tasks, *partition_by, "_piece").drop("_piece", "_pieces", *[f"_{c}" for c in partition_by])


def append_new_keys(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    key: list[str],
    schema: StructType,
    partition_by: list[str] | None = None,
) -> None:
    """Append the rows of ``df`` whose key is not stored at ``path`` yet."""
    partition_by = partition_by or []
    stored = read_stored(spark, path, schema)
    df = df.select(*schema.fieldNames()).persist()
    fresh = new_keys(df, touched_partitions(stored, df, partition_by), key)
    try:
        if partition_by:
            fresh.persist()
            gathered(fresh, partition_by).write.mode("append").partitionBy(*partition_by).parquet(path)
        else:
            fresh.write.mode("append").parquet(path)
    finally:
        fresh.unpersist()
        df.unpersist()


def touched_partitions(stored: DataFrame, df: DataFrame, partition_by: list[str]) -> DataFrame:
    """The stored partitions that can hold keys of ``df``, picked by literals so that the others are not read.

    Days are taken one wider on both sides: a row fetched again may have moved past midnight.
    """
    for name in partition_by:
        if dict(df.dtypes)[name] == "date":
            # Day numbers, since a date beyond the year 9999 has no Python value.
            first, last = df.agg(F.min(F.unix_date(name)), F.max(F.unix_date(name))).first()
            bounds = (F.date_from_unix_date(F.lit(day).cast("int")) for day in (first, last))
            between = F.col(name).between(F.date_sub(next(bounds), 1), F.date_add(next(bounds), 1))
            stored = stored.filter(between | F.col(name).isNull())
        else:
            stored = stored.filter(F.col(name).isin([r[0] for r in df.select(name).distinct().collect()]))
    return stored


def append_missing_copies(spark: SparkSession, df: DataFrame, path: str, schema: StructType) -> None:
    """Append what ``path`` lacks of ``df``, which has no key: rows that look alike are kept as often as ``df`` has them."""
    df = df.select(*schema.fieldNames())
    if path_exists(spark, path):
        df = df.exceptAll(read_stored(spark, path, schema))
    df.write.mode("append").parquet(path)


def append_rows(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def rewrite_partitions(
    spark: SparkSession,
    path: str,
    replacement: DataFrame,
    changed_keys: DataFrame,
    key: list[str],
    partition_by: list[str],
    schema: StructType,
) -> int:
    """Replace stored rows by ``replacement`` in the partitions touched by
    ``changed_keys`` only; every other partition file stays as it is.

    The new content of the touched partitions is checkpointed first, so the
    overwrite does not read the files it replaces; the write then uses
    dynamic partition overwrite. Returns the number of rewritten partitions.
    """
    stored = read_stored(spark, path, schema)
    parts = (
        stored.join(changed_keys.select(*key), null_safe_key(stored, changed_keys.select(*key), key), "left_semi")
        .select(*partition_by)
        .distinct()
    )
    new_rows = (
        replacement.select(*schema.fieldNames())
        .join(parts, partition_by, "left_semi")
        .checkpoint(eager=True)
    )
    n_parts = new_rows.select(*partition_by).distinct().count()
    if n_parts:
        previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        try:
            new_rows.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
        finally:
            spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    return n_parts
