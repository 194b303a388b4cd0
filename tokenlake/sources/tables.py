"""Landed tables: declared-schema reads and latest-copy selection.

A landed table lives at ``<tables_dir>/<name>.parquet`` (a file or a folder of
files). Crawlers land the same block or receipt more than once; only the copy
with the latest ``fetched_at`` counts.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tokenlake import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def table_pattern(tables_dir: str, name: str) -> str:
    """A pattern that matches exactly the table's path: file streams accept a single file only by pattern."""
    return f"{table_path(tables_dir, name)[:-1]}[t]"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a landed table with its declared schema."""
    return spark.read.schema(schemas.LANDED[name]).parquet(table_path(tables_dir, name))


def latest_copy(df: DataFrame, key: list[str], order_col: str = "fetched_at") -> DataFrame:
    """Keep, per key, the row with the greatest ``order_col``.

    Written as ``row_number() = 1`` so Spark plans a partial WindowGroupLimit
    before the shuffle: repeated landings collapse map-side and only one copy
    per key and input partition crosses the network. The output stays
    hash-partitioned by ``key``, which later joins on the same key reuse.
    """
    w = Window.partitionBy(*key).orderBy(F.col(order_col).desc())
    return df.withColumn("_copy", F.row_number().over(w)).filter("_copy = 1").drop("_copy")


def latest_blocks(blocks: DataFrame) -> DataFrame:
    return latest_copy(blocks, ["chain_id", "block_number"])


def latest_receipts(receipts: DataFrame) -> DataFrame:
    return latest_copy(receipts, ["chain_id", "tx_hash"])


class Tables:
    """Lazy access to the landed tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.LANDED:
            return read_table(self.spark, self.dir, name)
        raise AttributeError(name)

    def path(self, name: str) -> str:
        return table_path(self.dir, name)
