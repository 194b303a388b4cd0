"""Scans of landed data restricted to wanted ids (blocks, receipts, chart ranges).

The wanted ids are small frames (a crawl window, a list of backfill ranges),
so each scan is a semi join that keeps unwanted rows out of the following
latest-copy shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenlake.sources.tables import latest_blocks, latest_receipts


def block_scan(chain_blocks: DataFrame, wanted: DataFrame) -> DataFrame:
    """Latest copy of every wanted (chain_id, block_number) that is landed."""
    hits = chain_blocks.join(wanted.select("chain_id", "block_number"), ["chain_id", "block_number"], "left_semi")
    return latest_blocks(hits).select("chain_id", "block_number", "ts", "fetched_at", "transactions")


def receipt_scan(tx_receipts: DataFrame, blocks: DataFrame) -> DataFrame:
    """Latest receipt of every transaction of ``blocks``, whatever its value."""
    wanted = blocks.select("chain_id", F.explode("transactions.tx_hash").alias("tx_hash"))
    hits = tx_receipts.join(wanted, ["chain_id", "tx_hash"], "left_semi")
    return latest_receipts(hits).select(
        "chain_id", "tx_hash", "block_number", "tx_index", "status", "logs", "fetched_at"
    )


def receipts_near(tx_receipts: DataFrame, blocks: DataFrame) -> DataFrame:
    """``tx_receipts`` cut to the block ranges that hold any copy of a receipt of ``blocks``.

    A transaction mined again carries another block number on its receipt, so the ranges are looked up by
    transaction, in a scan of three narrow columns. The wide columns are then read from those ranges only.
    """
    wanted = blocks.select("chain_id", F.explode("transactions.tx_hash").alias("tx_hash"))
    places = (
        tx_receipts.select("chain_id", "tx_hash", "block_number")
        .join(wanted, ["chain_id", "tx_hash"], "left_semi")
        .groupBy("chain_id")
        .agg(F.min("block_number"), F.max("block_number"))
    )
    return tx_receipts.filter(block_range_filter([tuple(r) for r in places.collect()]))


def market_chart_scan(market_charts: DataFrame, ranges: DataFrame) -> DataFrame:
    """Landed responses answering a requested (asset, range_from, range_to)."""
    r = ranges.select("asset_id", "range_from", "range_to", "seq")
    return market_charts.join(r, ["asset_id", "range_from", "range_to"], "inner").select(
        "asset_id", "range_from", "range_to", "fetched_at", "seq", "prices", "market_caps", "total_volumes"
    )


def block_range_filter(ranges: list[tuple[int, int, int]]) -> F.Column:
    """Literal predicate ``(chain_id = c AND block_number BETWEEN lo AND hi) OR ...``.

    ``ranges`` is a small control list (one entry per chain), collected on
    the driver. Unlike a join, literal bounds reach the Parquet scan as
    pushed filters, so row groups outside the ranges are skipped by their
    min/max statistics.
    """
    cond = F.lit(False)
    for chain_id, lo, hi in ranges:
        cond = cond | ((F.col("chain_id") == F.lit(chain_id)) & F.col("block_number").between(lo, hi))
    return cond
