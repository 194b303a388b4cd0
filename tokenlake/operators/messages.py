"""Message topics: routing, parsing, quarantine and transfer extraction.

Messages carry Kafka's record columns (key, value, topic, partition, offset,
timestamp, timestampType), whether read from a broker or from topic files
landed with the same columns.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenlake.functions.addresses import utc_day
from tokenlake.functions.messages import CORRUPT, encode_change, encode_transfer, flat_columns, parse_transfer, payload_text
from tokenlake.operators.sequences import with_next

TRANSFER_TOPIC = "token"
REQUIRED_WIRE = ["tx_hash", "chain_id", "token_address", "block_number", "ts", "from_address", "to_address", "value"]
MESSAGE_TRANSFER_COLUMNS = [
    "chain_id", "tx_hash", "tx_index", "log_index", "token_address", "block_number", "ts", "from_address",
    "to_address", "value", "day",
]


def topic_route(messages: DataFrame) -> DataFrame:
    """Route by exact topic name and give the payload text ('{}' when empty)."""
    text = payload_text()
    return messages.select(
        "topic",
        "partition",
        "offset",
        F.when(F.col("topic") == "token", "token").when(F.col("topic") == "tx", "tx").otherwise("unknown").alias("route"),
        F.when(text.isNull() | (text == ""), F.lit("{}")).otherwise(text).alias("payload"),
    )


def parse_messages(messages: DataFrame, flat: bool = True) -> DataFrame:
    """Parse values against the transfer message schema (flat or one struct)."""
    parsed = messages.select("topic", "partition", "offset", parse_transfer(payload_text()).alias("data"))
    if not flat:
        return parsed
    return parsed.select("topic", "partition", "offset", *flat_columns("data"))


def _is_transfer() -> F.Column:
    ok = None
    for c in REQUIRED_WIRE:
        cond = F.col(c).isNotNull()
        ok = cond if ok is None else ok & cond
    return ok


def judged_messages(messages: DataFrame) -> DataFrame:
    """Parsed messages with their ``raw`` text, and as ``reason`` why one is no transfer: 'empty', 'malformed' or 'missing_fields'."""
    parsed = messages.select(
        "topic", "partition", "offset", payload_text().alias("raw"), parse_transfer(payload_text()).alias("data")
    ).select("topic", "partition", "offset", "raw", *flat_columns("data"))
    reason = (
        F.when(F.col("raw").isNull() | (F.col("raw") == ""), "empty")
        .when(F.col(CORRUPT).isNotNull(), "malformed")
        .when(~_is_transfer(), "missing_fields")
    )
    return parsed.withColumn("reason", reason)


def message_quarantine(messages: DataFrame) -> DataFrame:
    """Messages that are not transfers, with the reason."""
    return refused_messages(judged_messages(messages))


def refused_messages(judged: DataFrame) -> DataFrame:
    return judged.filter("reason IS NOT NULL").select("topic", "partition", "offset", "reason", "raw")


def message_transfer_rows(parsed: DataFrame) -> DataFrame:
    """Typed transfer rows from parsed messages; addresses in lower case."""
    return parsed.filter(_is_transfer() & F.col(CORRUPT).isNull()).select(
        "chain_id",
        "tx_hash",
        "tx_index",
        "log_index",
        F.lower("token_address").alias("token_address"),
        "block_number",
        "ts",
        F.lower("from_address").alias("from_address"),
        F.lower("to_address").alias("to_address"),
        "value",
        utc_day("ts").alias("day"),
    )


def encode_messages(transfers: DataFrame) -> DataFrame:
    return transfers.select("chain_id", "tx_hash", "log_index", encode_transfer().alias("message"))


def to_records(changes: DataFrame, topic: str) -> DataFrame:
    """Unkeyed broker records (key, value, topic) of changed transfers."""
    return changes.select(
        F.lit(None).cast("binary").alias("key"), F.encode(encode_change(), "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
    )


def message_count(messages: DataFrame, topic: str = TRANSFER_TOPIC) -> DataFrame:
    """Messages held in ``topic`` across partitions; nothing is parsed."""
    return messages.filter(F.col("topic") == topic).agg(F.count("*").alias("n_messages")).select(
        F.lit(topic).alias("topic"), "n_messages"
    )


def lost_offsets(held: DataFrame, bucket: int = 1_000_000) -> DataFrame:
    """Unbroken ranges of offsets that no landing holds, between the lowest and highest held ones of a partition."""
    offsets = held.select(F.struct("topic", "partition").alias("log"), "offset").distinct()
    return with_next(offsets, "log", "offset", bucket, "next_offset").filter("next_offset - offset > 1").select(
        "log.topic", "log.partition", (F.col("offset") + 1).alias("first_offset"),
        (F.col("next_offset") - 1).alias("last_offset"), (F.col("next_offset") - F.col("offset") - 1).alias("n_lost"),
    )


def offsets_between(messages: DataFrame, start: int, end: int) -> tuple[dict, dict]:
    """Starting and ending offsets that hold the broker times from ``start`` to ``end`` (epoch seconds).

    As in Kafka, a bound is the lowest offset whose time is not before it. One row per partition is collected.
    A partition without such a start gets an offset that none of its messages reaches.
    """
    def first(at):
        return F.min(F.when(F.col("timestamp") >= F.timestamp_seconds(F.lit(at)), F.col("offset")))

    bounds = messages.groupBy("topic", "partition").agg(first(start).alias("lo"), first(end).alias("hi")).collect()
    starting = {(r.topic, r.partition): 2**63 - 1 if r.lo is None else r.lo for r in bounds}
    return starting, {(r.topic, r.partition): r.hi for r in bounds if r.hi is not None}


def topic_batch_scan(messages: DataFrame, topics: list[str], starting: dict | None = None, ending: dict | None = None) -> DataFrame:
    """Rows of ``topics`` with starting (inclusive) and ending (exclusive) offsets.

    ``starting``/``ending`` map (topic, partition) to an offset; absent
    partitions read from the earliest to the latest offset.
    """
    out = messages.filter(F.col("topic").isin(topics))
    for bounds, op in ((starting or {}, "ge"), (ending or {}, "lt")):
        for (t, p), off in bounds.items():
            here = (F.col("topic") == t) & (F.col("partition") == p)
            keep = F.col("offset") >= off if op == "ge" else F.col("offset") < off
            out = out.filter(~here | keep)
    return out
