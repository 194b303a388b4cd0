"""Landed market-chart responses -> price, market-cap and volume series.

A response holds three parallel lists of ``[epoch ms, value]`` pairs. Only
``prices`` fixes the times and the number of points; companion lists are
read by position, and entries beyond the length of ``prices`` are ignored.
Refused responses and refused rows are kept with a reason (quarantine)
instead of failing the job.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenlake import schemas
from tokenlake.functions.addresses import utc_day
from tokenlake.functions.fields import missing_reason
from tokenlake.operators.sequences import with_next
from tokenlake.operators.storage import append_new_keys

METRICS = ["price", "market_cap", "total_volume"]
RESPONSE_COLUMNS = ["asset_id", "range_from", "range_to", "fetched_at"]


def _reject_reason() -> F.Column:
    return (
        F.when(F.col("prices").isNull(), "missing_prices")
        .when(F.col("market_caps").isNull(), "missing_market_caps")
        .when(F.col("total_volumes").isNull(), "missing_total_volumes")
        .when(F.size("prices") == 0, "empty_prices")
        .when(F.size("market_caps") < F.size("prices"), "short_market_caps")
        .when(F.size("total_volumes") < F.size("prices"), "short_total_volumes")
    )


def chart_validate(charts: DataFrame) -> DataFrame:
    """Every response with its number of price points and reject reason."""
    return charts.select(
        *RESPONSE_COLUMNS,
        F.size("prices").cast("int").alias("n_points"),
        _reject_reason().alias("reject_reason"),
    )


def accepted_charts(charts: DataFrame) -> DataFrame:
    """Responses that ``chart_validate`` accepts, columns unchanged."""
    return charts.filter(_reject_reason().isNull())


def _whole_second(ms: str) -> F.Column:
    # Round milliseconds to the nearest second, halves up, exactly.
    return F.expr(f"({ms} + 500 - pmod({ms} + 500, 1000)) div 1000")


def series_keys(charts: DataFrame) -> DataFrame:
    """Every price pair's whole-second time and series id (no validation)."""
    pts = charts.filter(F.col("prices").isNotNull()).select(
        *RESPONSE_COLUMNS, F.posexplode("prices").alias("pos", "pair")
    )
    return (
        pts.withColumn("ms", F.expr("cast(get(pair, 0) AS bigint)"))
        .filter("ms IS NOT NULL")
        .withColumn("ts", _whole_second("ms"))
        .select(
            *RESPONSE_COLUMNS,
            F.col("pos").cast("int").alias("pos"),
            "ms",
            "ts",
            F.concat_ws("_", "asset_id", F.col("ts").cast("string")).alias("series_id"),
        )
    )


def chart_explode(accepted: DataFrame) -> DataFrame:
    """One point row per price pair, companions paired by position."""
    return accepted.select(
        *RESPONSE_COLUMNS, "market_caps", "total_volumes", F.posexplode("prices").alias("pos", "pair")
    ).select(
        *RESPONSE_COLUMNS,
        F.col("pos").cast("int").alias("pos"),
        F.expr("cast(get(pair, 0) AS bigint)").alias("ms"),
        F.expr("get(pair, 1)").alias("price"),
        F.expr("get(get(market_caps, pos), 1)").alias("market_cap"),
        F.expr("get(get(total_volumes, pos), 1)").alias("total_volume"),
    )


def series_split(points: DataFrame) -> DataFrame:
    """Three rows per point: price, market_cap and total_volume."""
    keyed = points.withColumn("ts", _whole_second("ms")).withColumn(
        "series_id", F.when(F.col("ts").isNotNull(), F.concat_ws("_", "asset_id", F.col("ts").cast("string")))
    )
    return keyed.unpivot(
        [*RESPONSE_COLUMNS, "pos", "ts", "series_id"], METRICS, "metric", "value"
    ).select("metric", *RESPONSE_COLUMNS, "pos", "ts", "series_id", "value")


def required_fields(rows: DataFrame) -> DataFrame:
    """Series rows with ``accepted`` and a 'missing:...' reason when refused."""
    reason = missing_reason(["metric", "asset_id", "ts", "value"], ["asset_id"])
    return rows.withColumn("reject_reason", reason).withColumn("accepted", F.col("reject_reason").isNull())


def series_candidates(charts: DataFrame) -> DataFrame:
    """Accepted series rows of accepted responses: the write candidates."""
    rows = required_fields(series_split(chart_explode(accepted_charts(charts))))
    return rows.filter("accepted").drop("accepted", "reject_reason")


def insert_once(candidates: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """New series rows: per (metric, asset_id, ts) the first write wins.

    First means earliest fetched_at, then earliest range_from, then lowest
    pos. Keys already in ``stored`` are refused (anti join), so writing the
    same input twice adds nothing. The aggregate is a hash aggregate with a
    map-side partial step.
    """
    order = F.struct("fetched_at", "range_from", "pos")
    firsts = candidates.groupBy("metric", "asset_id", "ts").agg(F.min_by("value", order).alias("value"))
    if stored is not None:
        firsts = firsts.join(stored.select("metric", "asset_id", "ts"), ["metric", "asset_id", "ts"], "left_anti")
    return firsts.select(
        "metric",
        "asset_id",
        "ts",
        F.concat_ws("_", "asset_id", F.col("ts").cast("string")).alias("series_id"),
        "value",
        utc_day("ts").alias("day"),
    )


def append_series(candidates: DataFrame, path: str) -> None:
    """Append the candidates whose key the series table at ``path`` does not hold yet, the first write winning."""
    append_new_keys(
        candidates.sparkSession, insert_once(candidates), path, schemas.SERIES_KEY, schemas.MARKET_SERIES, ["day"]
    )


def stored_prices(series: DataFrame) -> DataFrame:
    return series.filter(F.col("metric") == "price").select("asset_id", "ts", "value")


def series_conflicts(candidates: DataFrame) -> DataFrame:
    """Keys whose candidates carry at least two distinct values, and the kept one."""
    order = F.struct("fetched_at", "range_from", "pos")
    return (
        candidates.groupBy("metric", "asset_id", "ts")
        .agg(
            F.count("*").alias("n_candidates"),
            F.count_distinct("value").alias("n_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.min_by("value", order).alias("kept_value"),
        )
        .filter("n_values >= 2")
    )


def daily_ohlc(prices: DataFrame) -> DataFrame:
    """Open, high, low, close and point count per asset and UTC day."""
    return (
        prices.withColumn("day", utc_day("ts"))
        .groupBy("asset_id", "day")
        .agg(
            F.min_by("value", "ts").alias("open"),
            F.max("value").alias("high"),
            F.min("value").alias("low"),
            F.max_by("value", "ts").alias("close"),
            F.count("*").alias("n_points"),
        )
    )


def series_gaps(prices: DataFrame, max_gap: int, bucket_seconds: int = 86400) -> DataFrame:
    """Consecutive price rows of one asset more than ``max_gap`` seconds apart."""
    nxt = with_next(prices.select("asset_id", "ts"), "asset_id", "ts", bucket_seconds, "next_ts")
    return nxt.filter(F.col("next_ts") - F.col("ts") > F.lit(max_gap)).select(
        "asset_id",
        F.col("ts").alias("gap_from"),
        F.col("next_ts").alias("gap_to"),
        (F.col("next_ts") - F.col("ts")).alias("gap_seconds"),
    )
