"""Declared schemas of every landed input, message and stored table.

Schemas are always declared, never inferred, so a landed file with a drifted
layout fails loudly instead of silently changing types.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


NETWORKS = _s(
    ("chain_id", LongType()),
    ("chain_name", StringType()),
    ("seconds_per_block", IntegerType()),
    ("batch_size", IntegerType()),
    ("init_block", LongType()),
)

ASSETS = _s(
    ("asset_id", StringType()),
    ("display_name", StringType()),
    ("added_at", TimestampType()),
)

TOKEN_LIST = _s(
    ("chain_id", LongType()),
    ("token_address", StringType()),
    ("name", StringType()),
    ("symbol", StringType()),
    ("decimals", IntegerType()),
    ("asset_id", StringType()),
    ("is_native", BooleanType()),
)

CHAIN_HEADS = _s(
    ("chain_id", LongType()),
    ("observed_at", TimestampType()),
    ("head_block", LongType()),
)

SYNC_CURSORS = _s(
    ("kind", StringType()),
    ("key", StringType()),
    ("position", LongType()),
    ("version", LongType()),
    ("updated_at", TimestampType()),
)

CHART_POINTS = ArrayType(ArrayType(DoubleType()))

MARKET_CHARTS = _s(
    ("asset_id", StringType()),
    ("range_from", LongType()),
    ("range_to", LongType()),
    ("fetched_at", TimestampType()),
    ("prices", CHART_POINTS),
    ("market_caps", CHART_POINTS),
    ("total_volumes", CHART_POINTS),
)

BLOCK_TX = _s(
    ("tx_hash", StringType()),
    ("from_address", StringType()),
    ("to_address", StringType()),
    ("value_hex", StringType()),
)

CHAIN_BLOCKS = _s(
    ("chain_id", LongType()),
    ("block_number", LongType()),
    ("ts", LongType()),
    ("fetched_at", TimestampType()),
    ("transactions", ArrayType(BLOCK_TX)),
)

RECEIPT_LOG = _s(
    ("address", StringType()),
    ("topics", ArrayType(StringType())),
    ("data", StringType()),
    ("tx_hash", StringType()),
    ("tx_index", IntegerType()),
    ("log_index", IntegerType()),
    ("block_number", LongType()),
)

TX_RECEIPTS = _s(
    ("chain_id", LongType()),
    ("tx_hash", StringType()),
    ("block_number", LongType()),
    ("tx_index", IntegerType()),
    ("from_address", StringType()),
    ("to_address", StringType()),
    ("contract_address", StringType()),
    ("status", IntegerType()),
    ("gas_used", LongType()),
    ("logs", ArrayType(RECEIPT_LOG)),
    ("fetched_at", TimestampType()),
)

# Kafka's record columns, also used for topics landed as files.
TOPIC_MESSAGES = _s(
    ("key", BinaryType()),
    ("value", BinaryType()),
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("timestamp", TimestampType()),
    ("timestampType", IntegerType()),
)

# A transfer message on the wire, in wire field order.
TRANSFER_MESSAGE = _s(
    ("txHash", StringType()),
    ("txIndex", IntegerType()),
    ("logIndex", IntegerType()),
    ("chainId", LongType()),
    ("tokenAddress", StringType()),
    ("blockNumber", LongType()),
    ("timestamp", LongType()),
    ("from", StringType()),
    ("to", StringType()),
    ("value", StringType()),
)

# Wire field -> table column, in wire order.
WIRE_TO_COLUMN = [
    ("txHash", "tx_hash"),
    ("txIndex", "tx_index"),
    ("logIndex", "log_index"),
    ("chainId", "chain_id"),
    ("tokenAddress", "token_address"),
    ("blockNumber", "block_number"),
    ("timestamp", "ts"),
    ("from", "from_address"),
    ("to", "to_address"),
    ("value", "value"),
]

TRANSFERS = _s(
    ("chain_id", LongType()),
    ("tx_hash", StringType()),
    ("tx_index", IntegerType()),
    ("log_index", IntegerType()),
    ("token_address", StringType()),
    ("block_number", LongType()),
    ("ts", LongType()),
    ("from_address", StringType()),
    ("to_address", StringType()),
    ("raw_amount", StringType()),
    ("value", StringType()),
    ("price_ts", LongType()),
    ("value_usd", DoubleType()),
    ("day", DateType()),
)

MARKET_SERIES = _s(
    ("metric", StringType()),
    ("asset_id", StringType()),
    ("ts", LongType()),
    ("series_id", StringType()),
    ("value", DoubleType()),
    ("day", DateType()),
)

CURSOR_LOG = SYNC_CURSORS

# Chart responses ('response') and series rows ('row') refused by the price sync.
SERIES_QUARANTINE = _s(
    ("level", StringType()),
    ("asset_id", StringType()),
    ("range_from", LongType()),
    ("range_to", LongType()),
    ("fetched_at", TimestampType()),
    ("metric", StringType()),
    ("pos", IntegerType()),
    ("reject_reason", StringType()),
)

# Assets that a run of the price sync stopped for.
SYNC_REPORT = _s(
    ("run", IntegerType()),
    ("asset_id", StringType()),
    ("reason", StringType()),
    ("range_from", LongType()),
    ("range_to", LongType()),
    ("n_refused", LongType()),
    ("position", LongType()),
)

# Transactions and logs whose amount cannot be decoded.
AMOUNT_REJECTS = _s(
    ("source", StringType()),
    ("chain_id", LongType()),
    ("tx_hash", StringType()),
    ("log_index", IntegerType()),
    ("raw", StringType()),
    ("reason", StringType()),
)

REFUSED_ITEMS = _s(
    ("source", StringType()),
    ("stage", StringType()),
    ("reason", StringType()),
    ("chain_id", LongType()),
    ("tx_hash", StringType()),
    ("log_index", IntegerType()),
    ("raw", StringType()),
)

FETCH_ANSWERS = _s(
    ("source", StringType()),
    ("key", StringType()),
    ("range_from", LongType()),
    ("range_to", LongType()),
    ("provider", IntegerType()),
    ("n_items", LongType()),
)

LANDED = {
    "networks": NETWORKS,
    "assets": ASSETS,
    "token_list": TOKEN_LIST,
    "chain_heads": CHAIN_HEADS,
    "sync_cursors": SYNC_CURSORS,
    "market_charts": MARKET_CHARTS,
    "chain_blocks": CHAIN_BLOCKS,
    "tx_receipts": TX_RECEIPTS,
    "later_receipts": TX_RECEIPTS,
    "later_blocks": CHAIN_BLOCKS,
    "backup_blocks": CHAIN_BLOCKS,
    "topic_messages": TOPIC_MESSAGES,
    "later_messages": TOPIC_MESSAGES,
}

TRANSFER_KEY = ["chain_id", "tx_hash", "log_index"]
SERIES_KEY = ["metric", "asset_id", "ts"]
