"""Sync cursors: an append-only log where the highest version per key is current.

Two kinds of cursor exist: ``time`` cursors (key = asset id, position = next
start in epoch seconds) and ``block`` cursors (key = chain id as decimal text,
position = next block number to read). Writes only append rows with higher
versions, so a replayed write is harmless and history is kept.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TIME_SEED = 1735689600  # 2025-01-01 00:00 UTC
MAX_SPAN = 60 * 86400
MIN_SPAN = 5 * 86400


def current_cursors(log: DataFrame) -> DataFrame:
    """(kind, key, position, version) of the highest version per key."""
    return log.groupBy("kind", "key").agg(
        F.max_by("position", "version").alias("position"), F.max("version").alias("version")
    )


def cursor_defaults(assets: DataFrame, networks: DataFrame, time_seed: int = TIME_SEED) -> DataFrame:
    t = assets.select(F.lit("time").alias("kind"), F.col("asset_id").alias("key"), F.lit(time_seed).cast("long").alias("position"))
    b = networks.select(
        F.lit("block").alias("kind"), F.col("chain_id").cast("string").alias("key"), F.col("init_block").alias("position")
    )
    return t.unionByName(b)


def cursor_seed(log: DataFrame, defaults: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cursor state after seeding, and the seeded rows to append to the log.

    Existing cursors are untouched (even 0 or moved backwards); keys without
    one take their default. Keys with a cursor but no default are kept.
    """
    cur = current_cursors(log)
    new = defaults.join(cur.select("kind", "key"), ["kind", "key"], "left_anti")
    state = cur.select("kind", "key", "position", F.lit(False).alias("seeded")).unionByName(
        new.select("kind", "key", "position", F.lit(True).alias("seeded"))
    )
    return state, versioned(new, log)


def versioned(moves: DataFrame, log: DataFrame) -> DataFrame:
    """Give cursor writes versions above every version in ``log``.

    ``moves`` holds one row per asset, or per chain and crawl round, so
    numbering them in one ordered window is cheap. Of several moves of one key
    the furthest gets the highest version.
    """
    top = log.agg(F.coalesce(F.max("version"), F.lit(0)).alias("_top"))
    order = Window.orderBy("kind", "key", "position")
    return (
        moves.crossJoin(F.broadcast(top))
        .withColumn("version", F.col("_top") + F.row_number().over(order))
        .select("kind", "key", F.col("position").cast("long"), F.col("version").cast("long"),
                F.current_timestamp().alias("updated_at"))
    )


def cursor_lookup(log: DataFrame, defaults: DataFrame) -> DataFrame:
    """Current cursor of every tracked key, with 'missing' or 'zero' errors."""
    cur = current_cursors(log).select("kind", "key", F.col("position").alias("_pos"))
    return defaults.select("kind", "key").join(cur, ["kind", "key"], "left").select(
        "kind",
        "key",
        F.col("_pos").alias("position"),
        F.when(F.col("_pos").isNull(), "missing")
        .when((F.col("kind") == "time") & (F.col("_pos") == 0), "zero")
        .alias("reject_reason"),
    )


def backfill_ranges(
    log: DataFrame,
    assets: DataFrame,
    now: int,
    max_span: int = MAX_SPAN,
    min_span: int = MIN_SPAN,
    seed: int = TIME_SEED,
) -> DataFrame:
    """Missing ranges per tracked asset, in ``max_span`` pieces sharing endpoints.

    From cursor c: while now - c > max_span emit [c, c + max_span] and move
    on; then emit [c, now] only when now - c > min_span. A cursor of 0 gives
    nothing. Requires min_span < max_span.
    """
    cur = current_cursors(log.filter(F.col("kind") == "time")).select(
        F.col("key").alias("asset_id"), F.col("position").alias("_cursor")
    )
    c = F.col("cursor")
    n_full = F.when(c <= F.lit(now - max_span - 1), F.floor((F.lit(now - max_span - 1) - c) / max_span) + 1).otherwise(0)
    base = (
        assets.select("asset_id")
        .join(cur, "asset_id", "left")
        .select("asset_id", F.coalesce("_cursor", F.lit(seed)).alias("cursor"))
        .filter(c != 0)
        .withColumn("n_full", n_full.cast("int"))
    )
    ranges = base.select("asset_id", "cursor", "n_full", F.explode(F.sequence(F.lit(0), F.col("n_full"))).alias("seq"))
    start = F.col("cursor") + F.col("seq").cast("long") * max_span
    return (
        ranges.withColumn("range_from", start)
        .withColumn("range_to", F.when(F.col("seq") < F.col("n_full"), start + max_span).otherwise(F.lit(now)))
        .filter((F.col("seq") < F.col("n_full")) | (F.lit(now) - F.col("range_from") > min_span))
        .select("asset_id", F.col("seq").cast("int").alias("seq"), "range_from", F.col("range_to").cast("long"))
    )


def chain_heads(heads: DataFrame) -> DataFrame:
    """Per chain, the head of the latest observation with a non-null head."""
    return (
        heads.filter(F.col("head_block").isNotNull())
        .groupBy("chain_id")
        .agg(F.max_by("head_block", "observed_at").alias("head"), F.max("observed_at").alias("head_observed_at"))
    )


def block_cursors(log: DataFrame, networks: DataFrame) -> DataFrame:
    """Each network's block cursor (or init_block without one) and crawl settings."""
    cur = current_cursors(log.filter(F.col("kind") == "block")).select(
        F.col("key").alias("_key"), F.col("position").alias("_pos")
    )
    return networks.join(cur, F.col("chain_id").cast("string") == F.col("_key"), "left").select(
        "chain_id",
        F.coalesce("_pos", "init_block").alias("cursor"),
        "batch_size",
        "seconds_per_block",
    )


def crawl_windows(cursors: DataFrame, heads: DataFrame) -> DataFrame:
    """Per chain the block window [lo, hi] of the next crawl round.

    hi = min(head, cursor + batch_size - 1); a cursor past the head, or no
    head at all, gives no window (never a descending range).
    """
    return (
        cursors.join(chain_heads(heads), "chain_id", "inner")
        .select(
            "chain_id",
            F.col("cursor").alias("lo"),
            F.least("head", F.col("cursor") + F.col("batch_size") - 1).alias("hi"),
        )
        .filter(F.col("lo") <= F.col("hi"))
    )


def pending_blocks(windows: DataFrame) -> DataFrame:
    return windows.select("chain_id", F.explode(F.sequence("lo", "hi")).alias("block_number"))


def cursor_advance(cursors: DataFrame, windows: DataFrame, complete: DataFrame) -> DataFrame:
    """Move each cursor past the unbroken run of complete blocks starting at it.

    ``complete`` lists (chain_id, block_number) of complete blocks. The run
    end is the smallest n + 1 with n complete, n + 1 not complete and
    n >= cursor, found with an anti join instead of a window over the chain.
    """
    inside = complete.join(F.broadcast(windows), "chain_id").filter(
        (F.col("block_number") >= F.col("lo")) & (F.col("block_number") <= F.col("hi"))
    ).select("chain_id", "block_number", "lo")
    ends = (
        inside.select("chain_id", (F.col("block_number") + 1).alias("block_number"), "lo")
        .join(inside.select("chain_id", "block_number"), ["chain_id", "block_number"], "left_anti")
        .groupBy("chain_id")
        .agg(F.min("block_number").alias("_end"))
    )
    starts = inside.filter(F.col("block_number") == F.col("lo")).select("chain_id", F.lit(True).alias("_has_start"))
    return (
        cursors.select("chain_id", F.col("cursor").alias("old_position"))
        .join(ends, "chain_id", "left")
        .join(starts, "chain_id", "left")
        .select(
            "chain_id",
            "old_position",
            F.when(F.col("_has_start"), F.col("_end")).otherwise(F.col("old_position")).alias("new_position"),
        )
        .withColumn("blocks_done", F.col("new_position") - F.col("old_position"))
    )


def chain_lag(cursors: DataFrame, heads: DataFrame) -> DataFrame:
    behind = F.when(F.col("head").isNull(), F.lit(None)).otherwise(
        F.greatest(F.col("head") - F.col("cursor") + 1, F.lit(0))
    )
    return (
        cursors.join(chain_heads(heads), "chain_id", "left")
        .withColumn("blocks_behind", behind.cast("long"))
        .select(
            "chain_id",
            "head",
            "head_observed_at",
            "cursor",
            "blocks_behind",
            (F.col("blocks_behind") * F.col("seconds_per_block")).cast("long").alias("seconds_behind"),
        )
    )
