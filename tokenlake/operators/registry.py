"""Token dimension built from the landed token list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ATTRS = ["name", "symbol", "decimals", "asset_id", "is_native"]


def token_registry(token_list: DataFrame, assets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per (chain_id, lower-case token_address).

    Rows of one key that agree on every other column collapse into one; a key
    whose rows disagree is refused entirely and returned in the second frame
    with the number of distinct listings. ``is_tracked`` tells whether the
    price feed is among the tracked assets.
    """
    lists = token_list.withColumn("token_address", F.lower("token_address"))
    distinct = lists.select("chain_id", "token_address", *_ATTRS).distinct()
    counted = distinct.groupBy("chain_id", "token_address").agg(
        F.count("*").alias("n_listings"),
        *[F.first(c).alias(c) for c in _ATTRS],
    )
    tracked = assets.select(F.col("asset_id").alias("_tracked_id")).distinct()
    registry = (
        counted.filter("n_listings = 1")
        .join(tracked, F.col("asset_id") == F.col("_tracked_id"), "left")
        .select(
            "chain_id",
            "token_address",
            *_ATTRS[:-1],
            "is_native",
            F.col("_tracked_id").isNotNull().alias("is_tracked"),
        )
    )
    refused = counted.filter("n_listings > 1").select("chain_id", "token_address", "n_listings")
    return registry, refused


def native_rows(registry: DataFrame) -> DataFrame:
    return registry.filter("is_native").select(
        "chain_id", F.col("decimals").alias("native_decimals"), F.col("asset_id").alias("native_asset_id")
    )


def token_rows(registry: DataFrame) -> DataFrame:
    return registry.filter("NOT is_native")
