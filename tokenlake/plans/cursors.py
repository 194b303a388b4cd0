"""Cursor, crawl-window and block-bookkeeping queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenlake.operators import chain as CH
from tokenlake.operators import cursors as C
from tokenlake.operators import transfers as T
from tokenlake.operators.cursor_log import CursorLog
from tokenlake.plans.context import Landed
from tokenlake.plans.jobs import crawl
from tokenlake.sources import scans
from tokenlake.workspace import run_folder


def _defaults(L: Landed) -> DataFrame:
    return C.cursor_defaults(L.tables.assets, L.tables.networks)


def cursor_seed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed default cursors for keys without one and append them to the log."""
    L = Landed(spark, tables_dir)
    log = CursorLog(spark, L.tables.sync_cursors, f"{run_folder(spark, 'cursor-seed')}/cursor_log")
    state, appended = C.cursor_seed(log.read(), _defaults(L))
    log.append(lambda _: appended)
    return C.current_cursors(log.read()).join(
        state.select("kind", "key", "seeded"), ["kind", "key"]
    ).select("kind", "key", "position", "seeded")


def cursor_upsert(spark: SparkSession, store: DataFrame, updates: DataFrame) -> DataFrame:
    """Append versioned updates to the log that starts with ``store``; returns every current cursor.

    The write of the highest version wins, even when it moves a cursor backwards.
    """
    log = CursorLog(spark, store, f"{run_folder(spark, 'cursor-upsert')}/cursor_log")
    log.append(lambda _: updates.dropDuplicates(["kind", "key", "version"]))
    return C.current_cursors(log.read())


def cursor_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    L = Landed(spark, tables_dir)
    return C.cursor_lookup(L.tables.sync_cursors, _defaults(L))


def _block_cursors(L: Landed) -> DataFrame:
    return C.block_cursors(L.tables.sync_cursors, L.tables.networks)


def _windows(L: Landed) -> DataFrame:
    return C.crawl_windows(_block_cursors(L), L.tables.chain_heads)


def pending_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.pending_blocks(_windows(Landed(spark, tables_dir)))


def backfill_ranges(
    spark: SparkSession, tables_dir: str, now: int = 1746576000, max_span: int = C.MAX_SPAN,
    min_span: int = C.MIN_SPAN, seed: int = C.TIME_SEED,
) -> DataFrame:
    L = Landed(spark, tables_dir)
    return C.backfill_ranges(L.tables.sync_cursors, L.tables.assets, now, max_span, min_span, seed)


def chain_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    L = Landed(spark, tables_dir)
    return C.chain_lag(_block_cursors(L), L.tables.chain_heads)


def block_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CH.block_gaps(Landed(spark, tables_dir).tables.chain_blocks)


def incomplete_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    L = Landed(spark, tables_dir)
    return CH.incomplete_blocks(T.tx_receipt_join(L.txs, L.receipts))


def block_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    L = Landed(spark, tables_dir)
    return scans.block_scan(L.tables.chain_blocks, C.pending_blocks(_windows(L)))


def receipt_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    L = Landed(spark, tables_dir)
    blocks = scans.block_scan(L.tables.chain_blocks, C.pending_blocks(_windows(L)))
    return scans.receipt_scan(L.tables.tx_receipts, blocks)


def block_cursor_advance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One crawl round: store the transfers of the contiguous complete blocks pending, then move each cursor past them."""
    L = Landed(spark, tables_dir)
    root = run_folder(spark, "block-cursor-advance")
    log = CursorLog(spark, L.tables.sync_cursors, f"{root}/cursor_log")
    return crawl(spark, L, log, f"{root}/transfers", _windows(L)).drop("rounds")


def _ranges(L: Landed) -> DataFrame:
    return C.backfill_ranges(L.tables.sync_cursors, L.tables.assets, 1746576000)


def market_chart_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed chart responses answering the requested backfill ranges."""
    L = Landed(spark, tables_dir)
    return scans.market_chart_scan(L.charts, _ranges(L))


def missing_chart_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested ranges without an accepted landed response; the lowest one
    per asset is where the price sync stops."""
    from tokenlake.operators import market as M

    L = Landed(spark, tables_dir)
    ranges = _ranges(L)
    landed = (
        M.chart_validate(L.charts)
        .join(ranges.select("asset_id", "range_from", "range_to"), ["asset_id", "range_from", "range_to"], "left_semi")
        .groupBy("asset_id", "range_from", "range_to")
        .agg(
            F.count("*").alias("n_landed"),
            F.count(F.when(F.col("reject_reason").isNull(), 1)).alias("_n_ok"),
            F.min_by("reject_reason", "fetched_at").alias("first_reason"),
        )
    )
    missing = (
        ranges.join(landed, ["asset_id", "range_from", "range_to"], "left")
        .filter(F.coalesce("_n_ok", F.lit(0)) == 0)
        .withColumn("n_landed", F.coalesce("n_landed", F.lit(0)).cast("long"))
    )
    first = missing.groupBy("asset_id").agg(F.min("seq").alias("_first_seq"))
    return missing.join(first, "asset_id").select(
        "asset_id", "seq", "range_from", "range_to", "n_landed", "first_reason",
        (F.col("seq") == F.col("_first_seq")).alias("blocks_asset"),
    )
