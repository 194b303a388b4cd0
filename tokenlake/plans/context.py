"""Frames shared by many queries, derived lazily from one folder of landed tables."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tokenlake.functions.addresses import utc_day
from tokenlake.operators import market, pricing, registry, transfers
from tokenlake.sources.tables import Tables, latest_blocks, latest_receipts

VALUED_COLUMNS = [*transfers.TRANSFER_COLUMNS, "price_ts", "value_usd", "day"]


class Landed:
    """Lazy DataFrames over the landed tables of ``tables_dir``."""

    def __init__(self, spark: SparkSession, tables_dir: str, charts: DataFrame | None = None):
        self.spark = spark
        self.tables = Tables(spark, tables_dir)
        self._charts = charts

    # dimensions
    @cached_property
    def registry_and_refused(self):
        return registry.token_registry(self.tables.token_list, self.tables.assets)

    @property
    def registry(self) -> DataFrame:
        return self.registry_and_refused[0]

    # chain data
    @cached_property
    def blocks(self) -> DataFrame:
        return latest_blocks(self.tables.chain_blocks)

    @cached_property
    def txs(self) -> DataFrame:
        return transfers.block_transactions(self.blocks)

    @cached_property
    def receipts(self) -> DataFrame:
        return latest_receipts(self.tables.tx_receipts)

    @cached_property
    def logs(self) -> DataFrame:
        return transfers.receipt_logs(self.receipts)

    @cached_property
    def transfer_logs(self) -> DataFrame:
        return transfers.transfer_log_filter(self.logs)

    @cached_property
    def token_transfers(self) -> DataFrame:
        return transfers.token_transfers(self.transfer_logs, self.txs)

    @cached_property
    def native_transfers(self) -> DataFrame:
        return transfers.native_transfers(self.txs, self.registry)

    @cached_property
    def all_transfers(self) -> DataFrame:
        moves = transfers.block_transfers(self.blocks, self.receipts, self.registry)
        return moves.select(*transfers.TRANSFER_COLUMNS)

    # market data
    @property
    def charts(self) -> DataFrame:
        return self._charts if self._charts is not None else self.tables.market_charts

    @cached_property
    def series_candidates(self) -> DataFrame:
        return market.series_candidates(self.charts)

    @cached_property
    def series(self) -> DataFrame:
        return market.insert_once(self.series_candidates)

    @cached_property
    def prices(self) -> DataFrame:
        return market.stored_prices(self.series)

    # valuation
    @cached_property
    def transfers_with_asset(self) -> DataFrame:
        """All transfers with asset_id, decimals and a native flag."""
        moves = transfers.block_transfers(self.blocks, self.receipts, self.registry)
        return transfers.with_asset(moves, self.registry).drop("is_listed", "tx_block")

    @cached_property
    def priced(self) -> DataFrame:
        return pricing.asof_price(self.transfers_with_asset, self.prices)

    @cached_property
    def valued(self) -> DataFrame:
        """valued_transfers plus asset_id, decimals, price and the native flag."""
        return self.priced.withColumn("value_usd", pricing.usd_value()).withColumn("day", utc_day("ts"))

    @cached_property
    def valued_transfers(self) -> DataFrame:
        return self.valued.select(*VALUED_COLUMNS)
