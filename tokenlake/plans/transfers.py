"""Transfer queries: blocks and receipts to valued transfer rows."""

from pyspark.sql import DataFrame, SparkSession

from tokenlake import schemas
from tokenlake.operators import transfers as T
from tokenlake.operators.refusals import refused_items
from tokenlake.operators.storage import append_missing_copies, read_stored
from tokenlake.plans.context import Landed
from tokenlake.sources.tables import latest_blocks
from tokenlake.workspace import run_folder


def valued_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every native and token transfer with exact amounts and USD value at block time.

    Unlisted tokens stay with a null value_usd; a feed without a price yet
    gives 0.0 and a null price_ts. Undecodable amounts give no row.
    """
    return Landed(spark, tables_dir).valued_transfers


def block_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Landed(spark, tables_dir).txs


def decode_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.decode_amounts(Landed(spark, tables_dir).txs)


def native_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Landed(spark, tables_dir).native_transfers


def receipt_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Landed(spark, tables_dir).logs.select(*T.LOG_COLUMNS)


def transfer_log_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Landed(spark, tables_dir).transfer_logs.select(*T.LOG_COLUMNS)


def decode_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.decode_addresses(Landed(spark, tables_dir).transfer_logs)


def token_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Landed(spark, tables_dir).token_transfers


def tx_receipt_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    L = Landed(spark, tables_dir)
    return T.tx_receipt_join(L.txs, L.receipts)


def amount_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    L = Landed(spark, tables_dir)
    return T.amount_rejects(L.txs, L.transfer_logs)


def token_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Landed(spark, tables_dir).registry


def token_registry_refused(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of the token list refused because their listings disagree."""
    return Landed(spark, tables_dir).registry_and_refused[1]


def native_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    L = Landed(spark, tables_dir)
    return T.native_enrich(L.txs, L.registry)


def token_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    L = Landed(spark, tables_dir)
    return T.token_enrich(L.token_transfers, L.registry).select(
        "chain_id", "tx_hash", "log_index", "token_address", "is_listed", "decimals", "asset_id"
    )


def token_allowlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    L = Landed(spark, tables_dir)
    return T.token_allowlist(L.token_transfers, L.registry)


def all_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Landed(spark, tables_dir).all_transfers


def price_asof_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        Landed(spark, tables_dir)
        .priced.filter("asset_id IS NOT NULL")
        .select("chain_id", "tx_hash", "log_index", "asset_id", "ts", "price_ts", "price")
    )


def native_usd(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        Landed(spark, tables_dir)
        .valued.filter("is_native_row")
        .select("chain_id", "tx_hash", "value", "price", "value_usd")
    )


def token_usd(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        Landed(spark, tables_dir)
        .valued.filter("NOT is_native_row AND asset_id IS NOT NULL")
        .select("chain_id", "tx_hash", "log_index", "value", "decimals", "price", "value_usd")
    )


def reverted_native_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Native transfers counted although their transaction reverted (status 0)."""
    L = Landed(spark, tables_dir)
    reverted = L.receipts.filter("status = 0").select("chain_id", "tx_hash")
    return (
        L.valued.filter("is_native_row")
        .join(reverted, ["chain_id", "tx_hash"], "left_semi")
        .select("chain_id", "tx_hash", "block_number", "value", "value_usd")
    )


def transfer_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everything in the blocks of both providers that should have become a stored transfer but did not, and why."""
    path = f"{run_folder(spark, 'transfer-quarantine')}/items"
    store_refused_items(spark, tables_dir, path)
    return read_stored(spark, path, schemas.REFUSED_ITEMS)


def store_refused_items(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Add what the table at ``path`` lacks of the refused items, look-alikes included; the same input adds nothing again."""
    L = Landed(spark, tables_dir)
    blocks = latest_blocks(L.tables.chain_blocks.unionByName(L.tables.backup_blocks))
    append_missing_copies(spark, refused_items(blocks, L.receipts, L.registry), path, schemas.REFUSED_ITEMS)
