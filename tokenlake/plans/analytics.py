"""Report queries over valued transfers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenlake import schemas
from tokenlake.functions.addresses import utc_day
from tokenlake.operators import analytics as A
from tokenlake.operators.storage import rewrite_partitions
from tokenlake.operators import transfers as T
from tokenlake.operators.tracing import busiest_sender, fund_moves
from tokenlake.operators.tracing import fund_trace as trace
from tokenlake.plans.context import Landed
from tokenlake.workspace import run_folder

REVALUATION_CUTOFF = 1740787200  # 2025-03-01 00:00 UTC, epoch seconds


def daily_token_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.daily_token_volume(Landed(spark, tables_dir).valued_transfers)


def address_net_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.address_net_flows(Landed(spark, tables_dir).all_transfers)


def holdings_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    L = Landed(spark, tables_dir)
    return A.holdings_history(L.all_transfers, L.registry, L.prices)


def fund_trace(spark: SparkSession, tables_dir: str, source: str | None = None) -> DataFrame:
    """Addresses that funds of ``source`` (by default the busiest sender) can have reached, and when first."""
    moves = fund_moves(Landed(spark, tables_dir).all_transfers)
    return trace(moves, source or busiest_sender(moves) or "")


def top_transfers_usd(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return A.top_transfers_usd(Landed(spark, tables_dir).valued_transfers, k)


def unlisted_token_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    L = Landed(spark, tables_dir)
    return A.unlisted_token_activity(T.token_enrich(L.token_transfers, L.registry))


def approx_active_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_active_addresses(Landed(spark, tables_dir).all_transfers.withColumn("day", utc_day("ts")))


def transfer_usd_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.transfer_usd_quantiles(Landed(spark, tables_dir).valued_transfers)


def stale_price_transfers(spark: SparkSession, tables_dir: str, max_age: int = 86400) -> DataFrame:
    return A.stale_price_transfers(Landed(spark, tables_dir).valued, max_age)


def transfer_required_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every transfer and store it whole: accepted rows for the table, refused ones as the quarantine."""
    path = f"{run_folder(spark, 'transfer-check')}/transfers"
    judged = A.transfer_required_fields(Landed(spark, tables_dir).all_transfers)
    judged.write.partitionBy("accepted").parquet(path)
    return spark.read.schema(judged.schema).parquet(path).select(
        "chain_id", "tx_hash", "log_index", "accepted", "reject_reason"
    )


def transfer_revaluation(spark: SparkSession, tables_dir: str, cutoff: int = REVALUATION_CUTOFF) -> DataFrame:
    """Transfers whose valuation changed between the prices landed before
    ``cutoff`` (epoch seconds) and all landed prices. The stored transfer
    table of the run is rewritten only in the partitions holding a change."""
    return revalue_stored_transfers(spark, tables_dir, f"{run_folder(spark, 'revaluation')}/transfers", cutoff)


def revalue_stored_transfers(
    spark: SparkSession, tables_dir: str, table_path: str, cutoff: int = REVALUATION_CUTOFF
) -> DataFrame:
    """Store transfers valued with prices landed before ``cutoff``, then revalue
    the table with all prices, rewriting only the (chain_id, day) partitions
    that hold a changed row. Returns the changes."""
    new = Landed(spark, tables_dir)
    before = new.charts.filter(F.col("fetched_at") < F.timestamp_seconds(F.lit(cutoff)))
    old = Landed(spark, tables_dir, charts=before)
    old.valued_transfers.write.mode("overwrite").partitionBy("chain_id", "day").parquet(table_path)
    changes = A.revaluation_changes(old.valued, new.valued).checkpoint(eager=True)
    rewrite_partitions(
        spark, table_path, new.valued_transfers, changes, schemas.TRANSFER_KEY, ["chain_id", "day"], schemas.TRANSFERS
    )
    return changes
