"""Streams that keep a stored transfer table up to date while blocks, receipts and prices land.

A micro-batch only says what has landed; ``Ledger`` reads the rest from the landed tables. The table is written first,
then the messages, the quarantine and the block cursors follow from what it took, so a batch that runs again after a stop
repeats none of them.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from tokenlake import schemas
from tokenlake.operators import chain as CH
from tokenlake.operators import cursors as C
from tokenlake.operators import messages as MS
from tokenlake.operators import transfers as T
from tokenlake.operators.cursor_log import CursorLog
from tokenlake.operators.ledger import Ledger, stored_table
from tokenlake.operators.ledger import transfer_changes as changed_transfers
from tokenlake.operators.refusals import refused_items
from tokenlake.operators.storage import append_missing_copies, append_new_keys, append_rows
from tokenlake.plans.context import VALUED_COLUMNS, Landed
from tokenlake.plans.jobs import CRAWL_SCHEMA
from tokenlake.sources import scans
from tokenlake.sources.tables import table_pattern
from tokenlake.streaming import sources as SS
from tokenlake.streaming.runner import run_available_now
from tokenlake.workspace import run_folder

BLOCK_STATUS = StructType([
    StructField("chain_id", LongType()), StructField("block_number", LongType()), StructField("complete", BooleanType()),
    StructField("landing", LongType()),
])


def landings(spark: SparkSession, tables_dir: str, valued: bool, max_files_per_trigger: int | None = None) -> DataFrame:
    """One stream of the keys of landed blocks and receipts, and of one row for each price response."""
    def landed(name: str, **columns: F.Column) -> DataFrame:
        stream = SS.landed_stream(spark, table_pattern(tables_dir, name), schemas.LANDED[name], max_files_per_trigger)
        return stream.select(F.lit(name).alias("landed"), *[c.alias(n) for n, c in columns.items()])

    chain, number = F.col("chain_id"), F.col("block_number")
    streams = landed("chain_blocks", chain_id=chain, block_number=number).unionByName(
        landed("tx_receipts", chain_id=chain, block_number=number, tx_hash=F.col("tx_hash")), allowMissingColumns=True
    )
    return streams.unionByName(landed("market_charts"), allowMissingColumns=True) if valued else streams


def ledger_query(
    spark: SparkSession, stream: DataFrame, tables_dir: str, table: str, sink: str | dict, topic: str, log: CursorLog,
    state: str, valued: bool,
):
    """Writer that stores and publishes the transfers of ``landings``; started again, it continues.

    ``table`` gets every transfer once, ``sink`` (a folder, or options of Kafka's writer) one message on ``topic`` for each
    and for each later change of it, and ``log`` the block cursors. ``state`` belongs to this stream alone: its checkpoint,
    the ``quarantine`` of refused items with their reasons, and which blocks are complete. Registry and prices are read
    afresh in every micro-batch.
    """
    if not topic:
        raise ValueError("a topic is required")

    def write(batch: DataFrame, batch_id: int) -> None:
        L = Landed(spark, tables_dir)
        batch.persist()
        ledger = Ledger(
            spark, table, state, L.tables.chain_blocks, L.tables.tx_receipts, L.registry, L.prices if valued else None
        )
        new = {name: batch.where(F.col("landed") == name) for name in ("chain_blocks", "tx_receipts", "market_charts")}
        changes, blocks, receipts = ledger.follow(
            batch_id, new["chain_blocks"], new["tx_receipts"], valued and not new["market_charts"].isEmpty()
        )
        publish(changed_transfers(changes), sink, topic, batch_id)
        append_missing_copies(spark, refused_items(blocks, receipts, L.registry), f"{state}/quarantine", schemas.REFUSED_ITEMS)

        complete = CH.complete_blocks(blocks, T.tx_receipt_join(T.block_transactions(blocks), receipts))
        status = blocks.select("chain_id", "block_number").join(
            complete.withColumn("complete", F.lit(True)), ["chain_id", "block_number"], "left"
        )
        append_rows(
            status.select("chain_id", "block_number", F.coalesce("complete", F.lit(False)).alias("complete"), F.lit(batch_id).cast("long").alias("landing")),
            f"{state}/blocks",
        )
        advance_cursors(spark, L, log, f"{state}/blocks")
        for frame in (blocks, receipts, batch):
            frame.unpersist()

    return stream.writeStream.foreachBatch(write).option("checkpointLocation", f"{state}/checkpoint")


def advance_cursors(spark: SparkSession, L: Landed, log: CursorLog, status_path: str) -> None:
    """Move each block cursor past the complete blocks that follow it without a gap."""
    cursors = C.block_cursors(log.read(), L.tables.networks)
    windows = cursors.select("chain_id", F.col("cursor").alias("lo"), F.lit(2**62).alias("hi"))
    ahead = scans.block_range_filter([tuple(r) for r in windows.collect()])
    status = spark.read.schema(BLOCK_STATUS).parquet(status_path).filter(ahead)
    complete = status.groupBy("chain_id", "block_number").agg(F.max_by("complete", "landing").alias("complete")).filter("complete")
    moved = C.cursor_advance(cursors, windows, complete).filter("blocks_done > 0").select(
        F.lit("block").alias("kind"), F.col("chain_id").cast("string").alias("key"), F.col("new_position").alias("position")
    )
    log.append(lambda current: C.versioned(moved, current))


def publish(changes: DataFrame, sink: str | dict, topic: str, batch_id: int) -> None:
    """Publish changed transfers as unkeyed JSON records, to Kafka (at least once) or to files with the broker's columns.

    Files of a batch are written once: what its folder already holds is left out when the batch runs again.
    """
    records = MS.to_records(changes, topic)
    if isinstance(sink, dict):
        records.write.format("kafka").options(**sink).save()
        return
    rows_per_task = 2**33  # monotonically_increasing_id numbers the rows of a task from a multiple of this
    records = records.withColumns({
        "partition": F.spark_partition_id(),
        "offset": F.monotonically_increasing_id() % rows_per_task + batch_id * rows_per_task,
        "timestamp": F.current_timestamp(),
        "timestampType": F.lit(0),
    })
    append_new_keys(changes.sparkSession, records, f"{sink}/batch={batch_id}", ["value"], schemas.TOPIC_MESSAGES)


def ledger_run(
    spark: SparkSession, tables_dir: str, folder: str, topic: str = "transfers_out", valued: bool = False,
    max_files_per_trigger: int | None = None,
) -> None:
    """Take what has landed since the last run over ``folder``, which holds transfers, topic, cursor_log and state."""
    log = CursorLog(spark, Landed(spark, tables_dir).tables.sync_cursors, f"{folder}/cursor_log")
    stream = landings(spark, tables_dir, valued, max_files_per_trigger)
    run_available_now(ledger_query(
        spark, stream, tables_dir, f"{folder}/transfers", f"{folder}/topic", topic, log, f"{folder}/state", valued
    ))


def stored_transfers(spark: SparkSession, folder: str, valued: bool = False) -> DataFrame:
    """The transfers that ``ledger_run`` keeps in ``folder``."""
    return stored_table(spark, f"{folder}/transfers", valued).read().select(*(VALUED_COLUMNS if valued else CRAWL_SCHEMA.fieldNames()))


def transfer_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All transfers with their value in USD, from a table that follows landed blocks, receipts and prices."""
    folder = run_folder(spark, "transfer-ledger")
    ledger_run(spark, tables_dir, folder, valued=True)
    return stored_transfers(spark, folder, valued=True)


def transfer_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored native and listed-token transfers of all landed blocks."""
    folder = run_folder(spark, "transfer-stream")
    ledger_run(spark, tables_dir, folder)
    return stored_transfers(spark, folder)


def topic_publish(spark: SparkSession, tables_dir: str, topic: str = "transfers_out") -> DataFrame:
    """The messages that ``transfer_stream`` publishes on ``topic``."""
    folder = run_folder(spark, "topic-publish")
    ledger_run(spark, tables_dir, folder, topic)
    return spark.read.schema(schemas.TOPIC_MESSAGES).parquet(f"{folder}/topic").select("key", "value", "topic")


def transfer_changes(spark: SparkSession, tables_dir: str, topic: str = "transfer_changes") -> DataFrame:
    """What the later crawl adds to, withdraws from and changes in the stored transfers of the first one."""
    folder = run_folder(spark, "transfer-changes")
    apply_crawl(spark, tables_dir, folder, 0, ["chain_blocks"], ["tx_receipts"])
    return apply_crawl(spark, tables_dir, folder, 1, ["chain_blocks", "later_blocks"], ["tx_receipts", "later_receipts"], topic)


def apply_crawl(
    spark: SparkSession, tables_dir: str, folder: str, number: int, blocks: list[str], receipts: list[str], topic: str | None = None
) -> DataFrame:
    """Bring the transfers stored in ``folder`` up to date with crawl ``number`` and publish the changes, which are returned.

    ``blocks`` and ``receipts`` name the landed tables so far, the new ones last. A crawl that the table already holds
    changes and publishes nothing more.
    """
    L = Landed(spark, tables_dir)
    tables = [[getattr(L.tables, name) for name in names] for names in (blocks, receipts)]
    ledger = Ledger(spark, f"{folder}/transfers", f"{folder}/state", *[reduce(DataFrame.unionByName, t) for t in tables], L.registry, unlisted=True)
    changes = changed_transfers(ledger.follow(number, tables[0][-1], tables[1][-1])[0])
    if topic:
        publish(changes, f"{folder}/topic", topic, number)
    return changes
