"""Stateful batch jobs: price backfill and block crawl catch-up.

Both keep progress in an append-only cursor log and write data before the
cursor, so a job stopped at any point resumes without loss or duplicates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenlake import schemas
from tokenlake.functions.addresses import utc_day
from tokenlake.operators import chain as CH
from tokenlake.operators import cursors as C
from tokenlake.operators import market as M
from tokenlake.operators import transfers as T
from tokenlake.operators.cursor_log import CursorLog
from tokenlake.operators.storage import append_new_keys, read_stored
from tokenlake.plans.context import Landed
from tokenlake.sources import scans
from tokenlake.sources.tables import latest_blocks
from tokenlake.workspace import checkpoint_root, run_folder

SYNC_NOW = 1746576000  # 2025-05-07 00:00 UTC


def served_ranges(ranges: DataFrame, charts: DataFrame) -> DataFrame:
    """Ranges taken in seq order until the first without an accepted response.

    Returns (asset_id, seq, range_from, range_to, served, stop_seq); a range is
    written only if served and before the asset's first unserved range.
    """
    answered = (
        scans.market_chart_scan(M.accepted_charts(charts), ranges)
        .select("asset_id", "seq")
        .distinct()
        .withColumn("_answered", F.lit(True))
    )
    marked = ranges.join(answered, ["asset_id", "seq"], "left").withColumn(
        "_answered", F.coalesce("_answered", F.lit(False))
    )
    stops = marked.filter(~F.col("_answered")).groupBy("asset_id").agg(F.min("seq").alias("stop_seq"))
    return (
        marked.join(stops, "asset_id", "left")
        .withColumn("served", F.col("stop_seq").isNull() | (F.col("seq") < F.col("stop_seq")))
        .drop("_answered")
    )


def price_sync_run(
    spark: SparkSession,
    L: Landed,
    folder: str,
    run: int = 1,
    seed_missing: bool = True,
    now: int = SYNC_NOW,
    max_span: int = C.MAX_SPAN,
    min_span: int = C.MIN_SPAN,
    seed: int = C.TIME_SEED,
) -> None:
    """One sync pass over the tables that ``folder`` keeps from run to run.

    These are market_series, quarantine (refused responses and rows), report (the assets that a run stopped for,
    and why) and cursor_log, which continues the landed cursors. The cursors are written last, and the other
    tables by key, so a pass that stopped midway can simply run again.
    """
    log = CursorLog(spark, L.tables.sync_cursors, f"{folder}/cursor_log")
    defaults = C.cursor_defaults(L.tables.assets, L.tables.networks, seed)
    if seed_missing:
        log.append(lambda current: C.cursor_seed(current, defaults)[1])
    cursors = C.cursor_lookup(log.read(), defaults).filter("kind = 'time'").withColumnRenamed("key", "asset_id")
    ranges = C.backfill_ranges(log.read(), L.tables.assets, now, max_span, min_span, seed).join(
        cursors.filter("reject_reason IS NULL"), "asset_id", "left_semi"
    )
    # A few rows per asset, written since every step below uses them.
    plan_path = f"{run_folder(spark, 'sync-plan')}/ranges"
    served_ranges(ranges, L.charts).write.parquet(plan_path)
    plan = spark.read.parquet(plan_path)
    served, stops = plan.filter("served"), plan.filter("seq = stop_seq")

    responses = scans.market_chart_scan(L.charts, served.unionByName(stops))
    refused = M.chart_validate(responses).withColumn("level", F.lit("response"))
    # The rows feed both the quarantine and the series.
    rows = M.required_fields(M.series_split(M.chart_explode(M.accepted_charts(responses)))).persist()
    quarantine = refused.drop("n_points").unionByName(
        rows.select(F.lit("row").alias("level"), *M.RESPONSE_COLUMNS, "metric", "pos", "reject_reason"),
        allowMissingColumns=True,
    ).filter("reject_reason IS NOT NULL")
    fields = schemas.SERIES_QUARANTINE
    append_new_keys(spark, quarantine, f"{folder}/quarantine", fields.fieldNames(), fields)
    M.append_series(rows.filter("accepted").drop("accepted", "reject_reason"), f"{folder}/market_series")
    rows.unpersist()

    report = _sync_report(cursors, stops, L.charts).withColumn("run", F.lit(run))
    append_new_keys(spark, report, f"{folder}/report", ["run", "asset_id"], schemas.SYNC_REPORT)
    # A cursor moves to the requested end of the last served range, not to its last point.
    moved = served.groupBy(F.lit("time").alias("kind"), F.col("asset_id").alias("key")).agg(F.max("range_to").alias("position"))
    log.append(lambda current: C.versioned(moved, current))


def _sync_report(cursors: DataFrame, stops: DataFrame, charts: DataFrame) -> DataFrame:
    """Assets with a missing or zero cursor, and those whose range no accepted response answers."""
    exact = ["asset_id", "range_from", "range_to"]
    refused = charts.join(stops, exact, "left_semi").groupBy(*exact).agg(F.count("*").alias("n_refused"))
    unanswered = stops.join(refused, exact, "left").select(
        *exact, F.coalesce("n_refused", F.lit(0)).alias("n_refused"), F.col("range_from").alias("position"),
        F.lit("unanswered_range").alias("reason"),
    )
    broken = cursors.filter("reject_reason IS NOT NULL").select(
        "asset_id", "position", F.concat("reject_reason", F.lit("_cursor")).alias("reason")
    )
    return unanswered.unionByName(broken, allowMissingColumns=True)


def price_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the price, market-cap and volume series of every tracked asset
    up to date from its cursor using landed chart responses; returns the
    stored series."""
    folder = run_folder(spark, "price-sync")
    price_sync_run(spark, Landed(spark, tables_dir), folder)
    return read_stored(spark, f"{folder}/market_series", schemas.MARKET_SERIES)


def crawl_transfers(blocks: DataFrame, receipts: DataFrame, registry: DataFrame) -> DataFrame:
    """Unvalued native and listed-token transfers of ``blocks`` (latest copies),
    with their UTC day, as published and stored by the crawler."""
    txs = T.block_transactions(blocks)
    native = T.native_transfers(txs, registry)
    logs = T.transfer_log_filter(T.receipt_logs(receipts))
    token = T.token_allowlist(T.token_transfers(logs, txs), registry)
    return T.all_transfers(native, token).withColumn("day", utc_day("ts"))


CRAWL_SCHEMA = schemas.TRANSFERS.__class__(
    [f for f in schemas.TRANSFERS.fields if f.name not in ("price_ts", "value_usd")]
)


def crawl(spark: SparkSession, L: Landed, log: CursorLog, table: str, windows: DataFrame) -> DataFrame:
    """Store the transfers of the complete blocks that follow each block cursor, then move the cursors.

    ``windows`` gives (chain_id, lo, hi), the blocks to consider from each cursor on. Returns one row per network:
    chain_id, old_position, new_position, blocks_done and rounds, the number of crawl batches these blocks fill.
    The log gets the position after each batch. One row per network reaches Spark's driver, to read blocks by
    literal ranges, which Parquet prunes. Completeness needs the keys of the receipts only.
    """
    checkpoint_root(spark)
    blocks = _blocks_between(L, windows.select("chain_id", "lo", "hi"))
    matched = T.tx_receipt_join(T.block_transactions(blocks), scans.receipt_scan(L.tables.tx_receipts, blocks))
    cursors = C.block_cursors(log.read(), L.tables.networks)
    moved = (
        C.cursor_advance(cursors, windows, CH.complete_blocks(blocks, matched))
        .join(L.tables.networks.select("chain_id", "batch_size"), "chain_id")
        .withColumn("rounds", F.ceil(F.col("blocks_done") / F.col("batch_size")).cast("int"))
        .checkpoint()
    )
    passed = _blocks_between(L, moved.filter("rounds > 0").selectExpr("chain_id", "old_position", "new_position - 1"))
    receipts = scans.receipt_scan(scans.receipts_near(L.tables.tx_receipts, passed), passed)
    rows = crawl_transfers(passed, receipts, L.registry)
    append_new_keys(spark, rows, table, schemas.TRANSFER_KEY, CRAWL_SCHEMA, ["chain_id", "day"])
    steps = moved.filter("rounds > 0").withColumn("round", F.explode(F.sequence(F.lit(1), "rounds"))).select(
        F.lit("block").alias("kind"), F.col("chain_id").cast("string").alias("key"),
        F.least("new_position", F.col("old_position") + F.col("round") * F.col("batch_size")).alias("position"),
    )
    log.append(lambda current: C.versioned(steps, current))
    return moved.drop("batch_size")


def _blocks_between(L: Landed, ranges: DataFrame) -> DataFrame:
    bounds = [tuple(r) for r in ranges.collect()]
    return latest_blocks(L.tables.chain_blocks.filter(scans.block_range_filter(bounds)))


def block_catchup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crawl every chain from its cursor up to its head, as far as blocks are landed and complete."""
    L = Landed(spark, tables_dir)
    root = run_folder(spark, "block-catchup")
    log = CursorLog(spark, L.tables.sync_cursors, f"{root}/cursor_log")
    to_head = (
        C.block_cursors(log.read(), L.tables.networks)
        .join(C.chain_heads(L.tables.chain_heads), "chain_id")
        .select("chain_id", F.col("cursor").alias("lo"), F.col("head").alias("hi"))
        .filter("lo <= hi")
    )
    return crawl(spark, L, log, f"{root}/transfers", to_head).select(
        "chain_id", F.col("old_position").alias("start_position"), F.col("new_position").alias("final_position"), "rounds"
    )
