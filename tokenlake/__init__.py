"""tokenlake: token-transfer and market-price tables on Spark.

The package turns landed EVM blocks and receipts into native-coin and ERC-20
transfer rows with exact 256-bit amounts, keeps price, market-cap and volume
series up to date from landed price-API responses, values every transfer in
USD with an as-of join, and moves transfers through JSON message topics into
Parquet tables. Batch jobs and Structured Streaming share the same
DataFrame -> DataFrame transforms.

Layout:
  sources/    readers for landed tables, topics and wanted-id scans
  functions/  column expressions (hex amounts, exact sums, addresses, JSON)
  operators/  DataFrame transforms (transfers, pricing, series, cursors, ...)
  plans/      end-to-end queries taking (spark, tables_dir)
  streaming/  Structured Streaming jobs and sinks
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
