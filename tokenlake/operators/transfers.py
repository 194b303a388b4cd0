"""Blocks and receipts -> native and ERC-20 transfer rows.

Native transfers come from the top-level value of every transaction of the
latest copy of each block; reverted transactions count, because receipts are
not consulted for them. Token transfers come from receipt logs that are
ERC-20 ``Transfer`` events with exactly three topics; their block time comes
from the block holding the transaction.

Every amount is exact decimal text. ``value`` is scaled by 18 decimals for
every token (the wire format); ``raw_amount`` keeps the exact integer.
Amounts that cannot be decoded never become rows; ``amount_rejects`` lists
them with the reason.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenlake.functions.addresses import TRANSFER_SIGNATURE, ZERO_ADDRESS, topic_address
from tokenlake.functions.amounts import amount_reject_reason, hex_to_decimal_text, scale_decimal_text
from tokenlake.operators.registry import native_rows, token_rows
from tokenlake.workspace import checked_broadcast

WIRE_DECIMALS = 18

TRANSFER_COLUMNS = [
    "chain_id",
    "tx_hash",
    "tx_index",
    "log_index",
    "token_address",
    "block_number",
    "ts",
    "from_address",
    "to_address",
    "raw_amount",
    "value",
]


def block_transactions(latest_blocks: DataFrame) -> DataFrame:
    """One row per transaction of each block, with its zero-based position."""
    return latest_blocks.select(
        "chain_id", "block_number", "ts", F.posexplode("transactions").alias("tx_index", "tx")
    ).select(
        "chain_id",
        "block_number",
        "ts",
        F.col("tx_index").cast("int").alias("tx_index"),
        "tx.tx_hash",
        "tx.from_address",
        "tx.to_address",
        "tx.value_hex",
    )


def decode_amounts(txs: DataFrame) -> DataFrame:
    """Exact integer and 18-decimal text of every transaction's hex value."""
    return (
        txs.select("chain_id", "tx_hash", "value_hex")
        .withColumn("raw_amount", hex_to_decimal_text("value_hex"))
        .withColumn("valid", F.col("raw_amount").isNotNull())
        .withColumn("value", scale_decimal_text("raw_amount", WIRE_DECIMALS))
        .select("chain_id", "tx_hash", "value_hex", "valid", "raw_amount", "value")
    )


def native_enrich(txs: DataFrame, registry: DataFrame) -> DataFrame:
    """Inner match of each transaction with its chain's native coin.

    The native rows are one per chain, a dimension bounded by the number of
    networks, so the join is planned as a broadcast hash join.
    """
    natives = F.broadcast(native_rows(registry))
    return txs.join(natives, "chain_id").select(
        "chain_id",
        "tx_hash",
        F.col("native_decimals").alias("decimals"),
        F.col("native_asset_id").alias("asset_id"),
    )


def native_transfers(txs: DataFrame, registry: DataFrame, with_asset: bool = False) -> DataFrame:
    """Transactions moving a valid, non-zero native amount, as transfer rows.

    A null recipient (contract creation) becomes ''. Both indexes are null.
    With ``with_asset`` the native coin's ``asset_id`` and ``decimals`` are
    kept for valuation.
    """
    natives = F.broadcast(native_rows(registry))
    out = (
        txs.join(natives, "chain_id")
        .withColumn("raw_amount", hex_to_decimal_text("value_hex"))
        .filter("raw_amount IS NOT NULL AND raw_amount <> '0'")
        .withColumn("value", scale_decimal_text("raw_amount", "native_decimals"))
        .select(
            "chain_id",
            "tx_hash",
            F.lit(None).cast("int").alias("tx_index"),
            F.lit(None).cast("int").alias("log_index"),
            F.lit(ZERO_ADDRESS).alias("token_address"),
            "block_number",
            "ts",
            F.lower("from_address").alias("from_address"),
            F.coalesce(F.lower("to_address"), F.lit("")).alias("to_address"),
            "raw_amount",
            "value",
            F.col("native_asset_id").alias("asset_id"),
            F.col("native_decimals").alias("decimals"),
        )
    )
    return out if with_asset else out.select(*TRANSFER_COLUMNS)


LOG_COLUMNS = ["chain_id", "tx_hash", "log_index", "tx_index", "block_number", "status", "address", "topics", "data"]


def receipt_logs(latest_receipts: DataFrame) -> DataFrame:
    """One row per log of each receipt; receipts without logs give none.

    ``receipt_tx_hash`` keeps the receipt's own hash: joining on it (rather
    than on the log's copy) lets the join reuse the hash partitioning of the
    latest-copy selection, so the receipt side is shuffled only once.
    """
    return latest_receipts.select(
        "chain_id", "status", F.col("tx_hash").alias("receipt_tx_hash"), F.explode("logs").alias("log")
    ).select(
        "chain_id",
        "log.tx_hash",
        "log.log_index",
        "log.tx_index",
        "log.block_number",
        "status",
        "log.address",
        "log.topics",
        "log.data",
        "receipt_tx_hash",
    )


def transfer_log_filter(logs: DataFrame) -> DataFrame:
    """ERC-20 Transfer logs: three topics, the first being the signature.

    ``get`` is used instead of ``[]`` so an empty topics list is a miss, not
    an error, whatever order the filter conjuncts run in.
    """
    return logs.filter(_is_transfer_log(F.struct("topics")))


def _is_transfer_log(log: F.Column) -> F.Column:
    return (F.size(log["topics"]) == 3) & (F.lower(F.get(log["topics"], F.lit(0))) == F.lit(TRANSFER_SIGNATURE))


def decode_addresses(transfer_logs: DataFrame) -> DataFrame:
    return transfer_logs.select(
        "chain_id",
        "tx_hash",
        "log_index",
        F.lower("address").alias("token_address"),
        topic_address("topics", 1).alias("from_address"),
        topic_address("topics", 2).alias("to_address"),
    )


def token_transfers(transfer_logs: DataFrame, txs: DataFrame) -> DataFrame:
    """Transfer rows from Transfer logs, with the block time of their transaction.

    Logs whose data is not '0x' plus 1 to 64 hex digits are left out (see
    ``amount_rejects``); zero amounts are kept. The join to transactions is on
    (chain_id, tx_hash): the receipt side arrives hash-partitioned on that key
    from its latest-copy selection, so only the narrow transaction side moves.
    """
    tx_time = txs.select("chain_id", F.col("tx_hash").alias("receipt_tx_hash"), F.col("ts"))
    return (
        transfer_logs.withColumn("raw_amount", hex_to_decimal_text("data"))
        .filter("raw_amount IS NOT NULL")
        .join(tx_time, ["chain_id", "receipt_tx_hash"])
        .select(
            "chain_id",
            "tx_hash",
            "tx_index",
            "log_index",
            F.lower("address").alias("token_address"),
            "block_number",
            "ts",
            topic_address("topics", 1).alias("from_address"),
            topic_address("topics", 2).alias("to_address"),
            "raw_amount",
            scale_decimal_text("raw_amount", WIRE_DECIMALS).alias("value"),
        )
    )


def tx_receipt_join(txs: DataFrame, latest_receipts: DataFrame) -> DataFrame:
    """Every transaction left-matched with its receipt on exact (chain_id, tx_hash)."""
    r = latest_receipts.select(
        "chain_id", "tx_hash", F.col("status").alias("r_status"), F.size("logs").alias("r_n_logs"),
        F.lit(True).alias("_has"),
    )
    return txs.join(r, ["chain_id", "tx_hash"], "left").select(
        "chain_id",
        "tx_hash",
        "block_number",
        "ts",
        "tx_index",
        F.coalesce("_has", F.lit(False)).alias("has_receipt"),
        F.col("r_status").alias("status"),
        F.col("r_n_logs").cast("int").alias("n_logs"),
    )


def token_enrich(transfers: DataFrame, registry: DataFrame) -> DataFrame:
    """Left match with the non-native registry on chain and lower-case address."""
    listed = checked_broadcast(
        token_rows(registry).select(
            "chain_id", "token_address", F.col("decimals").alias("_dec"), F.col("asset_id").alias("_asset"),
            F.lit(True).alias("_listed"),
        )
    )
    return transfers.join(listed, ["chain_id", "token_address"], "left").select(
        *transfers.columns,
        F.coalesce("_listed", F.lit(False)).alias("is_listed"),
        F.col("_dec").alias("decimals"),
        F.col("_asset").alias("asset_id"),
    )


def token_allowlist(transfers: DataFrame, registry: DataFrame) -> DataFrame:
    """Transfers of listed tokens only (semi join), columns unchanged."""
    listed = checked_broadcast(token_rows(registry).select("chain_id", "token_address"))
    return transfers.join(listed, ["chain_id", "token_address"], "left_semi")


def all_transfers(native: DataFrame, token: DataFrame) -> DataFrame:
    return native.unionByName(token, allowMissingColumns=True)


def block_transfers(latest_blocks: DataFrame, latest_receipts: DataFrame, registry: DataFrame) -> DataFrame:
    """The native and token transfers of blocks, in one pass over their transactions.

    Gives the rows of ``native_transfers`` and ``token_transfers`` with ``is_native_row``, the block that holds the
    transaction as ``tx_block``, and the native coin's decimals and price feed. Every transaction meets its receipt
    once, and gives its own amount and those of the Transfer logs as candidates.
    """
    txs = latest_blocks.select("chain_id", F.col("block_number").alias("tx_block"), "ts", F.explode("transactions").alias("tx"))
    logs = latest_receipts.select("chain_id", F.col("tx_hash").alias("_hash"), F.filter("logs", _is_transfer_log).alias("logs"))
    own = F.struct(
        F.lit(True).alias("is_native_row"), F.col("_hash").alias("tx_hash"), F.lit(None).cast("int").alias("tx_index"),
        F.lit(None).cast("int").alias("log_index"), F.lit(ZERO_ADDRESS).alias("token_address"),
        F.col("tx_block").alias("block_number"), F.col("tx.value_hex").alias("amount_hex"),
        F.array("tx.from_address", F.coalesce("tx.to_address", F.lit(""))).alias("ends"),
    )

    def of_log(log: F.Column) -> F.Column:
        ends = F.array(*[F.concat(F.lit("0x"), F.right(F.get(log["topics"], F.lit(i)), F.lit(40))) for i in (1, 2)])
        return F.struct(
            F.lit(False).alias("is_native_row"), log["tx_hash"].alias("tx_hash"), log["tx_index"].alias("tx_index"),
            log["log_index"].alias("log_index"), log["address"].alias("token_address"),
            log["block_number"].alias("block_number"), log["data"].alias("amount_hex"), ends.alias("ends"),
        )

    moves = txs.withColumn("_hash", F.col("tx.tx_hash")).join(logs, ["chain_id", "_hash"], "left").select(
        "chain_id", "tx_block", "ts",
        F.inline(F.concat(F.array(own), F.coalesce(F.transform("logs", of_log), F.array()))),
    )
    listed = F.col("native_decimals").isNotNull()
    return (
        moves.join(F.broadcast(native_rows(registry)), "chain_id", "left")
        .withColumns({
            "raw_amount": hex_to_decimal_text("amount_hex"),
            "scale": F.when(F.col("is_native_row"), F.col("native_decimals")).otherwise(WIRE_DECIMALS),
        })
        .filter(F.col("raw_amount").isNotNull() & (~F.col("is_native_row") | (listed & (F.col("raw_amount") != "0"))))
        .withColumns({
            "token_address": F.lower("token_address"),
            "from_address": F.lower(F.get("ends", F.lit(0))),
            "to_address": F.lower(F.get("ends", F.lit(1))),
            "value": scale_decimal_text("raw_amount", "scale"),
        })
        .select(*TRANSFER_COLUMNS, "is_native_row", "tx_block", "native_decimals", "native_asset_id")
    )


def with_asset(moves: DataFrame, registry: DataFrame) -> DataFrame:
    """``block_transfers`` with the decimals and the price feed of every token, and whether it is listed."""
    native = F.col("is_native_row")
    return token_enrich(moves, registry).select(
        *TRANSFER_COLUMNS, "is_native_row", "tx_block", (native | F.col("is_listed")).alias("is_listed"),
        F.when(native, F.col("native_decimals")).otherwise(F.col("decimals")).alias("decimals"),
        F.when(native, F.col("native_asset_id")).otherwise(F.col("asset_id")).alias("asset_id"),
    )


def amount_rejects(txs: DataFrame, transfer_logs: DataFrame) -> DataFrame:
    """Transactions and Transfer logs whose amount cannot be decoded."""
    tx = txs.select(
        F.lit("tx").alias("source"),
        "chain_id",
        "tx_hash",
        F.lit(None).cast("int").alias("log_index"),
        F.col("value_hex").alias("raw"),
        amount_reject_reason("value_hex").alias("reason"),
    )
    lg = transfer_logs.select(
        F.lit("log").alias("source"),
        "chain_id",
        "tx_hash",
        "log_index",
        F.col("data").alias("raw"),
        amount_reject_reason("data").alias("reason"),
    )
    return tx.unionByName(lg).filter("reason IS NOT NULL")
