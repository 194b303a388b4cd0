"""Backward as-of price lookup and USD valuation.

``asof_price`` attaches to each row the latest price of its asset at or
before the row's time: inclusive, with no age limit, 0.0 and a null
``price_ts`` when there is none.

Plan: prices become validity intervals ``[ts, next_ts)`` (the last one open),
each exploded into the time buckets it touches. Rows look up their bucket,
clamped to the asset's last price bucket so the open interval still matches,
and an equi-join on (asset_id, bucket) with the range test as an extra
condition finds the single covering interval. No inequality join and no
window over the fact rows: the fact side is streamed through a broadcast
hash join when the interval table is provably small, otherwise both sides
are shuffled on (asset_id, bucket) and adaptive skew handling may split a
hot asset's buckets.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenlake.operators.sequences import with_next
from tokenlake.workspace import run_folder

DAY = 86400


def price_intervals(prices: DataFrame, bucket_seconds: int = DAY) -> DataFrame:
    """(asset_id, p_ts, price, next_ts, bucket): one row per interval and bucket.

    ``prices`` has asset_id, ts and value, unique per (asset_id, ts).
    """
    iv = with_next(prices.select("asset_id", "ts", "value"), "asset_id", "ts", bucket_seconds, "next_ts")
    w = F.lit(bucket_seconds)
    return iv.select(
        "asset_id",
        F.col("ts").alias("p_ts"),
        F.col("value").alias("price"),
        "next_ts",
        F.explode(
            F.sequence(
                F.floor(F.col("ts") / w).cast("long"),
                F.floor((F.coalesce("next_ts", F.col("ts") + 1) - 1) / w).cast("long"),
            )
        ).alias("bucket"),
    )


def write_intervals(prices: DataFrame, path: str, bucket_seconds: int = DAY) -> DataFrame:
    """``price_intervals`` as a table at ``path``, so that Spark knows its size when it picks a join."""
    price_intervals(prices, bucket_seconds).write.parquet(path)
    return prices.sparkSession.read.parquet(path)


def asof_price(rows: DataFrame, prices: DataFrame, ts_col: str = "ts", bucket_seconds: int = DAY) -> DataFrame:
    """``rows`` (with asset_id and ``ts_col``) plus ``price`` and ``price_ts``, by intervals written for this join alone."""
    path = f"{run_folder(rows.sparkSession, 'price-intervals')}/table"
    return price_within(rows, write_intervals(prices, path, bucket_seconds), ts_col, bucket_seconds)


def price_within(rows: DataFrame, intervals: DataFrame, ts_col: str = "ts", bucket_seconds: int = DAY) -> DataFrame:
    """``rows`` plus ``price`` and ``price_ts`` from a stored table of ``price_intervals``.

    Rows with a null asset_id get null price and price_ts. Rows after an asset's last price take it from a table of one
    row for each asset; they and rows without an asset are spread evenly, should the join shuffle.
    """
    last = intervals.filter("next_ts IS NULL").select("asset_id", F.col("p_ts").alias("_l_ts"), F.col("price").alias("_l_price"))
    spread = F.concat(F.lit("\n"), F.pmod(F.hash(*[c for c, t in rows.dtypes if t in ("string", "bigint", "int")]), F.lit(10_000)))
    late = F.coalesce(F.col(ts_col) >= F.col("_l_ts"), F.lit(False))
    keyed = rows.join(F.broadcast(last), "asset_id", "left").withColumn("_late", late)
    keyed = keyed.withColumns({
        "_asset": F.when(F.col("_late") | F.col("asset_id").isNull(), spread).otherwise(F.col("asset_id")),
        "_bucket": F.floor(F.col(ts_col) / F.lit(bucket_seconds)).cast("long"),
    })
    closed = intervals.filter("next_ts IS NOT NULL").select(
        F.col("asset_id").alias("_asset"), F.col("bucket").alias("_bucket"), "p_ts", "next_ts", F.col("price").alias("_p_price")
    )
    inside = (keyed[ts_col] >= closed["p_ts"]) & (keyed[ts_col] < closed["next_ts"])
    joined = keyed.join(closed, (keyed["_asset"] == closed["_asset"]) & (keyed["_bucket"] == closed["_bucket"]) & inside, "left")
    price = F.when(F.col("_late"), F.col("_l_price")).otherwise(F.coalesce("_p_price", F.lit(0.0)))
    return joined.select(
        *[keyed[c] for c in rows.columns],
        F.when(keyed["asset_id"].isNotNull(), price).alias("price"),
        F.when(F.col("_late"), F.col("_l_ts")).otherwise(F.col("p_ts")).alias("price_ts"),
    )


def usd_value(kind_native: str = "is_native_row") -> F.Column:
    """USD value: double(value) x price for native rows, and for tokens
    double(value) x 10^(18 - decimals) x price, multiplied left to right.
    Null when the row has no price feed or its value is no number."""
    v = F.col("value").try_cast("double")
    native = v * F.col("price")
    token = v * F.pow(F.lit(10.0), F.lit(18) - F.col("decimals")) * F.col("price")
    return F.when(F.col("asset_id").isNull(), F.lit(None).cast("double")).when(
        F.col(kind_native), native
    ).otherwise(token)


def price_at(assets: DataFrame, prices: DataFrame, at: int) -> DataFrame:
    """Latest price of every tracked asset at or before ``at``; 0.0 without one."""
    latest = (
        prices.filter(F.col("ts") <= F.lit(at))
        .groupBy("asset_id")
        .agg(F.max_by("value", "ts").alias("price"), F.max("ts").alias("price_ts"))
    )
    return (
        assets.select("asset_id")
        .join(latest, "asset_id", "left")
        .select("asset_id", F.coalesce("price", F.lit(0.0)).alias("price"), "price_ts")
    )


def market_snapshot(assets: DataFrame, series: DataFrame, at: int) -> DataFrame:
    """Latest price, market cap and volume at or before ``at``, each with its own time."""
    s = series.filter(F.col("ts") <= F.lit(at))
    aggs = []
    for metric, name in (("price", "price"), ("market_cap", "market_cap"), ("total_volume", "total_volume")):
        hit = F.col("metric") == F.lit(metric)
        aggs.append(F.max_by(F.when(hit, F.col("value")), F.when(hit, F.col("ts"))).alias(name))
        aggs.append(F.max(F.when(hit, F.col("ts"))).alias(f"{name}_ts"))
    latest = s.groupBy("asset_id").agg(*aggs)
    return assets.select("asset_id").join(latest, "asset_id", "left").select(
        "asset_id", "price", "price_ts", "market_cap", "market_cap_ts", "total_volume", "total_volume_ts"
    )
