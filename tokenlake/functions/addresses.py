"""Address and time helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ZERO_ADDRESS = "0x" + "0" * 40

# keccak256("Transfer(address,address,uint256)"), the ERC-20 Transfer event
# signature carried as the first log topic.
TRANSFER_SIGNATURE = "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef"


def topic_address(topics: str, index: int) -> Column:
    """'0x' plus the last 40 characters of topic ``index``, lower case."""
    return F.concat(F.lit("0x"), F.lower(F.expr(f"right(get({topics}, {index}), 40)")))


def utc_day(ts_col: str) -> Column:
    """UTC calendar date of epoch seconds, independent of the session time zone; null beyond the range of dates."""
    return F.expr(f"date_from_unix_date(try_cast(floor({ts_col} / 86400) AS int))")
