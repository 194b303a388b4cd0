"""Amounts that should have become a stored transfer but did not, with the reason."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenlake import schemas
from tokenlake.functions.addresses import ZERO_ADDRESS, topic_address
from tokenlake.functions.amounts import amount_reject_reason, hex_to_decimal_text
from tokenlake.operators import transfers as T
from tokenlake.operators.analytics import transfer_required_fields
from tokenlake.operators.registry import native_rows


def refused_items(latest_blocks: DataFrame, latest_receipts: DataFrame, registry: DataFrame) -> DataFrame:
    """One row for every non-zero transaction and every Transfer log that gives no transfer fit for storage.

    ``stage`` and ``reason`` name the first thing that stands in the way: the amount, a chain without a native coin or a
    log whose transaction is in no block, or missing fields. Every item is judged by itself, so look-alikes all count.
    """
    txs = T.block_transactions(latest_blocks)
    listed = F.broadcast(native_rows(registry).select("chain_id", F.lit(True).alias("matched")))
    own = txs.join(listed, "chain_id", "left").withColumns({
        "source": F.lit("tx"), "log_index": F.lit(None).cast("int"), "raw": F.col("value_hex"), "unmatched": F.lit("no_native_listing"),
        "token_address": F.lit(ZERO_ADDRESS), "to_address": F.coalesce("to_address", F.lit("")),
    }).where(~hex_to_decimal_text("value_hex").eqNullSafe(F.lit("0")))
    hashes = txs.select("chain_id", F.col("tx_hash").alias("receipt_tx_hash"), "ts", F.lit(True).alias("matched"))
    logs = T.transfer_log_filter(T.receipt_logs(latest_receipts)).join(
        hashes.dropDuplicates(["chain_id", "receipt_tx_hash"]), ["chain_id", "receipt_tx_hash"], "left"
    ).withColumns({
        "source": F.lit("log"), "raw": F.col("data"), "unmatched": F.lit("no_landed_block"), "token_address": F.col("address"),
        "from_address": topic_address("topics", 1), "to_address": topic_address("topics", 2),
    })
    columns = [
        "source", "chain_id", "tx_hash", "log_index", "raw", "matched", "unmatched", "block_number", "ts", "token_address",
        "from_address", "to_address",
    ]
    items = own.select(*columns).unionByName(logs.select(*columns)).withColumns({"amount": amount_reject_reason("raw"), "value": F.col("raw")})
    stage = F.when(F.col("amount").isNotNull(), "amount").when(F.col("matched").isNull(), "unmatched").when(~F.col("accepted"), "fields")
    reason = F.when(F.col("stage") == "amount", F.col("amount")).when(F.col("stage") == "unmatched", F.col("unmatched")).otherwise(F.col("reject_reason"))
    judged = transfer_required_fields(items).withColumn("stage", stage).where("stage IS NOT NULL").withColumn("reason", reason)
    return judged.select(*schemas.REFUSED_ITEMS.fieldNames())
