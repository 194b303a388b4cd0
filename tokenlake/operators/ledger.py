"""A stored transfer table that follows what lands.

Blocks and receipts land more than once and in any order, and prices land late. ``Ledger.follow`` is told what has just
landed, finds the blocks that it concerns, derives their transfers anew from the latest copies, and stores only what
differs from the table. So a receipt that lands after its block adds transfers, a newer copy replaces those of the older
one, and the table ends the same however the landings are cut up.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tokenlake import schemas
from tokenlake.functions.addresses import utc_day
from tokenlake.operators import pricing
from tokenlake.operators import transfers as T
from tokenlake.operators.analytics import transfer_required_fields
from tokenlake.operators.file_table import FileTable
from tokenlake.operators.storage import append_rows, path_exists, read_stored
from tokenlake.sources.scans import block_range_filter
from tokenlake.sources.tables import latest_blocks, latest_receipts

PARTITIONS = ["chain_id", "day"]
#: A transaction can be in two blocks until both have landed again, so its transfers are stored for each.
STORED_KEY = [*schemas.TRANSFER_KEY, "tx_block"]
BLOCK, TX = ["chain_id", "block_number"], ["chain_id", "tx_hash"]
RECEIPT_PLACES = StructType([schemas.TX_RECEIPTS[c] for c in ("chain_id", "tx_hash", "block_number")])
_UNVALUED = [f for f in schemas.TRANSFERS.fields if f.name not in ("price_ts", "value_usd")]
#: The stored columns: those of a transfer, and the block that holds its transaction.
CRAWLED = StructType([*_UNVALUED, StructField("tx_block", LongType())])
VALUED = StructType([*schemas.TRANSFERS.fields, CRAWLED["tx_block"], schemas.TOKEN_LIST["decimals"], schemas.TOKEN_LIST["asset_id"]])


def differences(before: DataFrame, after: DataFrame, key: list[str], accepted: F.Column | None = None) -> DataFrame:
    """What turns ``before`` into ``after``: the ``old`` and the ``new`` row of every key that differs, null equal to null.

    ``old`` is null for a row that is new, and ``new`` for one that is gone. Rows of ``after`` that are not ``accepted``
    count as missing. They are left out here rather than by a filter on ``after``, which Spark would move below the columns
    it tests and so compute these anew for every mention.
    """
    row = F.struct(*before.columns)
    new = row if accepted is None else F.when(accepted, row)
    sides = before.select(*key, row.alias("old")).unionByName(after.select(*key, new.alias("new")), allowMissingColumns=True)
    return sides.groupBy(*key).agg(F.max("old").alias("old"), F.max("new").alias("new")).where(~F.col("old").eqNullSafe(F.col("new"))).select("old", "new")


def transfer_changes(changes: DataFrame) -> DataFrame:
    """``differences`` of stored transfers as ``change`` ('added', 'withdrawn' or 'changed') and the columns of a transfer.

    A withdrawn transfer keeps its old columns. One that moved to another block, or got another price, has changed only if
    one of these columns has.
    """
    sides = [_stored_rows(changes, side).select(*T.TRANSFER_COLUMNS) for side in ("old", "new")]
    found = differences(*sides, schemas.TRANSFER_KEY)
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "withdrawn").otherwise("changed")
    return found.select(change.alias("change"), F.coalesce("new", "old").alias("row")).select("change", "row.*")


def near_blocks(wanted: DataFrame, width: int = 10_000, most: int = 500) -> F.Column:
    """A literal filter for the stretches of ``width`` blocks that hold a wanted (chain_id, block_number), which Parquet prunes.

    Beyond ``most`` stretches it is one range for each chain.
    """
    def spans(stretch: F.Column) -> DataFrame:
        return wanted.groupBy("chain_id", stretch.alias("stretch")).agg(F.min("block_number"), F.max("block_number"))

    found = spans(F.floor(F.col("block_number") / width)).limit(most + 1).collect()
    if len(found) > most:
        found = spans(F.lit(0)).collect()
    return block_range_filter([(r[0], r[2], r[3]) for r in found])


def stored_table(spark: SparkSession, path: str, valued: bool) -> FileTable:
    return FileTable(spark, path, VALUED if valued else CRAWLED, PARTITIONS)


class Ledger:
    """The transfers of ``blocks`` and ``receipts`` (all landed copies), stored at ``table``.

    With ``prices`` (asset_id, ts, value) all transfers are stored, valued in USD. Without, those of listed tokens are, and
    the others only if ``unlisted`` is true.
    ``state`` belongs to this ledger alone.
    """

    def __init__(
        self, spark: SparkSession, table: str, state: str, blocks: DataFrame, receipts: DataFrame, registry: DataFrame,
        prices: DataFrame | None = None, unlisted: bool = False,
    ):
        self.unlisted = unlisted
        self.spark, self.state, self.landed_blocks, self.landed_receipts = spark, state, blocks, receipts
        self.registry, self.prices = registry, prices
        self.table = stored_table(spark, table, valued=prices is not None)

    def mark(self) -> dict:
        """The number of the last landing that the table holds, its changes, and the price intervals it was valued with."""
        return self.table.marks().get(self.state, {"number": -1, "changes": None, "prices": None})

    def follow(self, number: int, new_blocks: DataFrame, new_receipts: DataFrame, new_prices: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Bring the table up to date with landing ``number``, and give its changes and the blocks and receipts concerned.

        ``new_blocks`` has chain_id and block_number of landed blocks, ``new_receipts`` also tx_hash. A landing that runs
        again after the table has taken it gives the same changes and does nothing else.
        """
        blocks, receipts, copies = self._concerned(new_blocks, new_receipts)
        mark = self.mark()
        if mark["number"] < number:
            intervals, before, stale = mark["prices"], self._stored(copies), None
            if self.prices is not None and (new_prices or not intervals):
                intervals = f"{self.state}/prices/{uuid.uuid4().hex}"
                pricing.write_intervals(self.prices, intervals)
                stale = self._priced_anew(mark["prices"], intervals).join(
                    copies.select("chain_id", F.col("block_number").alias("tx_block")), ["chain_id", "tx_block"], "left_anti"
                )
                before = before.unionByName(stale)
            after = self._derive(blocks, receipts, intervals, stale)
            path = f"{self.state}/changes/{uuid.uuid4().hex}"
            differences(before, after, STORED_KEY, F.col("accepted")).write.parquet(path)
            changes = self.spark.read.parquet(path)
            mark = {"number": number, "changes": path, "prices": intervals}
            self.table.merge(changes, STORED_KEY, _partitions(_stored_rows(changes, "old")), {self.state: mark})
        return self.spark.read.parquet(mark["changes"]), blocks, receipts

    def _concerned(self, new_blocks: DataFrame, new_receipts: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """The latest copies of all blocks that a landing concerns and of their receipts, and all landed copies of these blocks.

        A receipt is looked up in the block that it names, and so are the receipts of a block. Those that name another block,
        as when a transaction was mined again, are noted down when found; only they cost a look at all transaction hashes.
        """
        elsewhere_path = f"{self.state}/receipts_elsewhere"
        wanted = new_blocks.select(*BLOCK).unionByName(new_receipts.select(*BLOCK)).distinct().persist()
        near = near_blocks(wanted)
        copies = self.landed_blocks.where(near).join(wanted, BLOCK, "left_semi")
        blocks = latest_blocks(copies).persist()
        named = self.landed_receipts.where(near).select(*RECEIPT_PLACES.fieldNames()).join(wanted, BLOCK, "left_semi")
        elsewhere = named.join(_hashes(blocks), [*BLOCK, "tx_hash"], "left_anti").distinct().persist()
        if not elsewhere.isEmpty():
            append_rows(elsewhere, elsewhere_path)
            holding = _hashes(self.landed_blocks).join(elsewhere.select(*TX), TX, "left_semi").select(*BLOCK)
            others = holding.join(wanted, BLOCK, "left_anti").distinct().persist()
            if not others.isEmpty():
                wanted = wanted.unionByName(others)
                near = near_blocks(wanted)
                copies = self.landed_blocks.where(near).join(wanted, BLOCK, "left_semi")
                blocks = latest_blocks(copies).persist()
        receipts = self.landed_receipts.where(near)
        if path_exists(self.spark, elsewhere_path):
            places = read_stored(self.spark, elsewhere_path, RECEIPT_PLACES).join(_hashes(blocks), TX, "left_semi").select(*BLOCK)
            receipts = self.landed_receipts.where(near | near_blocks(places))
        return blocks, latest_receipts(receipts.join(_hashes(blocks).select(*TX), TX, "left_semi")).persist(), copies

    def _stored(self, copies: DataFrame) -> DataFrame:
        """The stored transfers of blocks, from the days that any landed copy of them names."""
        stored = self.table.read()
        if not self.table.files():
            return stored
        wanted = copies.select("chain_id", F.col("block_number").alias("tx_block"))
        return stored.where(_partitions(copies.select("chain_id", utc_day("ts").alias("day")))).join(wanted, ["chain_id", "tx_block"], "left_semi")

    def _derive(self, blocks: DataFrame, receipts: DataFrame, intervals: str | None, stale: DataFrame | None) -> DataFrame:
        """The transfers of ``blocks``, and ``stale`` ones with new prices; ``accepted`` tells which are fit for storage."""
        stored = [*self.table.schema.fieldNames(), "accepted"]
        rows = T.with_asset(T.block_transfers(blocks, receipts, self.registry), self.registry).withColumn("day", utc_day("ts"))
        if self.prices is None:
            return rows.where(F.col("is_listed") | F.lit(self.unlisted)).withColumn("accepted", F.lit(True)).select(*stored)
        columns = [c for c in stored if c not in ("price_ts", "value_usd")]
        rows = transfer_required_fields(rows).select(*columns)
        if stale is not None:
            rows = rows.unionByName(stale.withColumn("accepted", F.lit(True)).select(*columns))
        priced = pricing.price_within(rows.withColumn("is_native_row", F.col("log_index").isNull()), self.spark.read.parquet(intervals))
        return priced.withColumn("value_usd", pricing.usd_value()).select(*stored)

    def _priced_anew(self, old: str | None, new: str) -> DataFrame:
        """The stored transfers from the time of a new price on, up to the price that follows it."""
        stored = self.table.read()
        if not self.table.files():
            return stored
        point = ["asset_id", "p_ts", "price"]
        points = self.spark.read.parquet(new)
        if old:
            points = points.join(self.spark.read.parquet(old), point, "left_anti")
        reach = points.groupBy("asset_id").agg(F.min("p_ts").alias("first"), F.max(F.coalesce("next_ts", F.lit(2**62))).alias("end"))
        first, end = reach.agg(F.min("first"), F.max("end")).first()
        if first is None:
            return stored.where("false")
        days = F.col("day").between(*[F.date_from_unix_date(F.lit(min(at // 86400, 10**8)).cast("int")) for at in (first, end)])
        return stored.where(days | F.col("day").isNull()).join(F.broadcast(reach), "asset_id").where("ts >= first AND ts < end").select(*self.table.schema.fieldNames())


def _stored_rows(changes: DataFrame, side: str) -> DataFrame:
    """The ``old`` or ``new`` rows of ``differences`` between stored transfers.

    Each of them names its block. Asking for that, not for the row, lets Parquet skip stretches without such rows, as the
    ``old`` ones of a landing that only adds transfers.
    """
    return changes.where(F.col(side)["tx_block"].isNotNull()).select(f"{side}.*")


def _hashes(blocks: DataFrame) -> DataFrame:
    return blocks.select(*BLOCK, F.explode("transactions.tx_hash").alias("tx_hash"))


def _partitions(rows: DataFrame) -> F.Column:
    """A literal filter for the partitions from the first to the last day in ``rows``, on their chains."""
    spans = rows.groupBy("chain_id").agg(F.min(F.unix_date("day")), F.max(F.unix_date("day"))).collect()
    found = F.lit(False)
    for chain, first, last in spans:
        between = F.col("day").between(*[F.date_from_unix_date(F.lit(at).cast("int")) for at in (first, last)])
        found = found | ((F.col("chain_id") == chain) & (between | F.col("day").isNull()))
    return found

