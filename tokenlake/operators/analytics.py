"""Reports over valued transfers: volumes, net flows, top-k, activity, quantiles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tokenlake.functions.addresses import ZERO_ADDRESS, utc_day
from tokenlake.functions.amounts import SUM_LIMBS, limb_sums_to_text, sum_limb_exprs
from tokenlake.functions.fields import missing_reason
from tokenlake.operators.pricing import asof_price
from tokenlake.operators.registry import native_rows, token_rows
from tokenlake.workspace import checked_broadcast


def _limb_sums(raw_col: str, sign: str = "1") -> list:
    return [F.sum(c).alias(f"_l{i}") for i, c in enumerate(sum_limb_exprs(raw_col, sign))]


_LIMB_NAMES = [f"_l{i}" for i in range(SUM_LIMBS)]


def daily_token_volume(valued: DataFrame) -> DataFrame:
    """Counts, exact raw totals and USD volume per chain, token and day.

    Exact totals are per-limb bigint sums, so the aggregate is a plain hash
    aggregate with a map-side partial step even for a hot token.
    """
    agg = valued.groupBy("chain_id", "token_address", "day").agg(
        F.count("*").alias("n_transfers"),
        F.count("price_ts").alias("n_priced"),
        F.sum("value_usd").alias("usd_volume"),
        *_limb_sums("raw_amount"),
    )
    return agg.select(
        "chain_id", "token_address", "day", "n_transfers", "n_priced", "usd_volume",
        limb_sums_to_text(_LIMB_NAMES).alias("raw_total"),
    )


def _legs(transfers: DataFrame, *more: str) -> DataFrame:
    """An inflow row (unless the recipient is '') and an outflow row for each transfer."""
    legs = transfers.select(
        "chain_id",
        "token_address",
        *more,
        F.explode(
            F.array(
                F.struct(F.col("to_address").alias("address"), F.lit(1).alias("sign")),
                F.struct(F.col("from_address").alias("address"), F.lit(-1).alias("sign")),
            )
        ).alias("leg"),
        "raw_amount",
    ).select("chain_id", "token_address", *more, "leg.address", "leg.sign", "raw_amount")
    return legs.filter(~((F.col("sign") == 1) & (F.col("address") == "")))


def address_net_flows(transfers: DataFrame) -> DataFrame:
    """Exact net received minus sent per chain, token and address, by signed sums of the amounts' limbs."""
    agg = _legs(transfers).groupBy("chain_id", "token_address", "address").agg(
        F.sum(F.when(F.col("sign") == 1, 1).otherwise(0)).cast("long").alias("n_in"),
        F.sum(F.when(F.col("sign") == -1, 1).otherwise(0)).cast("long").alias("n_out"),
        *_limb_sums("raw_amount", "sign"),
    )
    return agg.select(
        "chain_id", "token_address", "address", limb_sums_to_text(_LIMB_NAMES).alias("net_raw"), "n_in", "n_out"
    )


def holdings_history(transfers: DataFrame, registry: DataFrame, prices: DataFrame) -> DataFrame:
    """Holdings of each address and token at the end of every UTC day on which they moved, exact and in USD.

    Amounts are summed for each day before anything is ordered, so the running total of a busy address covers its
    days, not its transfers. The price is the latest one by the end of the day; without any, ``balance_usd`` is 0.0.
    """
    owner = ["chain_id", "token_address", "address"]
    daily = _legs(transfers.withColumn("day", utc_day("ts")), "day").groupBy(*owner, "day").agg(*_limb_sums("raw_amount", "sign"))
    so_far = Window.partitionBy(*owner).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = daily.withColumns({name: F.sum(name).over(so_far) for name in _LIMB_NAMES}).select(
        *owner, "day", limb_sums_to_text(_LIMB_NAMES).alias("balance_raw"),
        (F.unix_date("day").cast("long") * 86400 + 86399).alias("day_end"),
    )
    natives = native_rows(registry).select(
        "chain_id", F.lit(ZERO_ADDRESS).alias("token_address"), F.col("native_decimals").alias("decimals"),
        F.col("native_asset_id").alias("asset_id"),
    )
    tokens = token_rows(registry).select(natives.columns).filter(F.col("token_address") != ZERO_ADDRESS)
    listed = checked_broadcast(natives.unionByName(tokens))
    priced = asof_price(held.join(listed, ["chain_id", "token_address"], "left"), prices, "day_end")
    usd = F.col("balance_raw").cast("double") / F.pow(F.lit(10.0), "decimals") * F.col("price")
    return priced.select(
        *owner, "day", "balance_raw", "price_ts",
        F.when(F.col("asset_id").isNotNull(), F.when(F.col("price_ts").isNull(), 0.0).otherwise(usd)).alias("balance_usd"),
    )


def top_transfers_usd(valued: DataFrame, k: int = 10) -> DataFrame:
    """The k largest transfers by USD value per day.

    ``row_number() <= k`` lets Spark insert a partial WindowGroupLimit before
    the shuffle, so at most k rows per day and input partition move, and a
    busy day never lands whole in one task.
    """
    w = Window.partitionBy("day").orderBy(
        F.col("value_usd").desc(), F.col("chain_id").asc(), F.col("tx_hash").asc(), F.col("log_index").asc_nulls_first()
    )
    return (
        valued.filter(F.col("value_usd").isNotNull())
        .select("day", "chain_id", "tx_hash", "log_index", "token_address", "value_usd")
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("day", "rank", "chain_id", "tx_hash", "log_index", "token_address", "value_usd")
    )


def unlisted_token_activity(enriched: DataFrame) -> DataFrame:
    """Activity of token contracts that are not listed."""
    return (
        enriched.filter(~F.col("is_listed"))
        .groupBy("chain_id", "token_address")
        .agg(
            F.count("*").alias("n_transfers"),
            F.count_distinct("from_address").alias("n_senders"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def approx_active_addresses(transfers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct active addresses per chain and day."""
    sides = transfers.select(
        "chain_id", "day", F.explode(F.array(F.lower("from_address"), F.lower("to_address"))).alias("address")
    )
    active = F.when(~F.col("address").isin("", ZERO_ADDRESS), F.col("address"))
    return sides.groupBy("chain_id", "day").agg(F.approx_count_distinct(active, rsd).alias("n_addresses"))


def transfer_usd_quantiles(valued: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of positive USD values per chain."""
    q = F.percentile_approx("value_usd", [0.5, 0.9, 0.99], accuracy)
    return (
        valued.filter(F.col("value_usd") > 0)
        .groupBy("chain_id")
        .agg(F.count("*").alias("n"), q.alias("_q"))
        .select("chain_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def stale_price_transfers(valued: DataFrame, max_age: int = 86400) -> DataFrame:
    """Priced-feed transfers whose price is missing or older than ``max_age``."""
    age = F.col("ts") - F.col("price_ts")
    return valued.filter(
        F.col("asset_id").isNotNull() & (F.col("price_ts").isNull() | (age > F.lit(max_age)))
    ).select("chain_id", "tx_hash", "log_index", "asset_id", "ts", "price_ts", age.alias("age_seconds"))


def transfer_required_fields(transfers: DataFrame) -> DataFrame:
    """``transfers`` with an accepted flag and 'missing:...' reason for each transfer row before storage."""
    required = ["tx_hash", "chain_id", "token_address", "block_number", "ts", "from_address", "to_address", "value"]
    reason = missing_reason(required, ["tx_hash", "token_address", "from_address", "value"])
    return transfers.withColumn("reject_reason", reason).withColumn("accepted", F.col("reject_reason").isNull())


def revaluation_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Transfers whose price_ts or value_usd differs between two valuations."""
    key = ["chain_id", "tx_hash", "log_index"]
    o = old.filter("asset_id IS NOT NULL").select(
        *key, F.col("price_ts").alias("old_price_ts"), F.col("value_usd").alias("old_value_usd")
    )
    n = new.filter("asset_id IS NOT NULL").select(
        *[F.col(k).alias(f"_n_{k}") for k in key], F.col("price_ts").alias("new_price_ts"),
        F.col("value_usd").alias("new_value_usd"),
    )
    cond = None
    for k in key:
        c = F.col(k).eqNullSafe(F.col(f"_n_{k}"))
        cond = c if cond is None else cond & c
    return (
        o.join(n, cond, "inner")
        .filter(
            ~F.col("old_price_ts").eqNullSafe(F.col("new_price_ts"))
            | ~F.col("old_value_usd").eqNullSafe(F.col("new_value_usd"))
        )
        .select(*key, "old_price_ts", "new_price_ts", "old_value_usd", "new_value_usd")
    )
