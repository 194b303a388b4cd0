"""Market-series queries over landed chart responses."""

from pyspark.sql import DataFrame, SparkSession

from tokenlake import schemas
from tokenlake.operators import market as M
from tokenlake.operators import pricing
from tokenlake.operators.storage import read_stored
from tokenlake.plans.context import Landed
from tokenlake.workspace import run_folder

DEFAULT_AT = 1743465600  # 2025-04-01 00:00 UTC


def series_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.series_keys(Landed(spark, tables_dir).charts)


def chart_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.chart_validate(Landed(spark, tables_dir).charts)


def chart_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.chart_explode(M.accepted_charts(Landed(spark, tables_dir).charts))


def series_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.series_split(M.chart_explode(M.accepted_charts(Landed(spark, tables_dir).charts)))


def required_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = M.series_split(M.chart_explode(M.accepted_charts(Landed(spark, tables_dir).charts)))
    return M.required_fields(rows).select(
        "metric", "asset_id", "range_from", "range_to", "fetched_at", "pos", "ts", "value", "accepted",
        "reject_reason",
    )


def series_insert_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the series of all accepted responses, the first write winning; returns the stored rows."""
    path = f"{run_folder(spark, 'market-series')}/market_series"
    M.append_series(Landed(spark, tables_dir).series_candidates, path)
    return read_stored(spark, path, schemas.MARKET_SERIES)


def price_at(spark: SparkSession, tables_dir: str, at: int = DEFAULT_AT) -> DataFrame:
    L = Landed(spark, tables_dir)
    return pricing.price_at(L.tables.assets, L.prices, at)


def market_snapshot(spark: SparkSession, tables_dir: str, at: int = DEFAULT_AT) -> DataFrame:
    L = Landed(spark, tables_dir)
    return pricing.market_snapshot(L.tables.assets, L.series, at)


def daily_ohlc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.daily_ohlc(Landed(spark, tables_dir).prices)


def series_gaps(spark: SparkSession, tables_dir: str, max_gap: int = 21600) -> DataFrame:
    return M.series_gaps(Landed(spark, tables_dir).prices, max_gap)


def series_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.series_conflicts(Landed(spark, tables_dir).series_candidates)
