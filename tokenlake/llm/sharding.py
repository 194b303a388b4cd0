"""Packing of documents into shards of near equal size by best fit decreasing.

Documents with the same text are one indivisible group. The groups, largest first, enter the shard with the least
room that still takes them. That choice only looks at sizes, and equal sizes follow one another, so the packing runs
over the histogram of group sizes, whose length is bounded; which group goes where then follows from its number
among the groups of its size.
"""

from bisect import bisect_left, insort

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenlake.llm.keys import lookup, running_total
from tokenlake.workspace import checkpoint_root

#: Group sizes keep so many leading bits and are rounded up below them: at most about 100,000 different sizes, each
#: exact up to 4,096 bytes and within 0.05 % above.
SIZE_BITS = 12


def pack(sizes: list[tuple[int, int]], shards: int) -> list[tuple[int, int, int, int]]:
    """Put groups, given as (size, how many), into ``shards`` shards; the result lists (size, shard, first, end).

    The groups of a size numbered from ``first`` up to but not including ``end`` go to that shard. The capacity is an
    equal share of everything. A group above it gets a shard of its own, and the others share out the rest. What the
    last groups lack in room goes to the emptiest shard.
    """
    left, free, placed, taken = sum(s * n for s, n in sizes), list(range(shards)), [], {}
    order = sorted(sizes, reverse=True)
    for size, n in order:
        alone = 0
        while alone < n and len(free) > 1 and size * len(free) > left:
            placed.append((size, free.pop(), alone, alone + 1))
            left, alone = left - size, alone + 1
        taken[size] = alone
        if alone < n:
            break
    capacity = -(-left // len(free))
    room = [(capacity, s) for s in free]  # sorted: a balanced tree would do the same for more shards
    for size, n in order:
        at = taken.get(size, 0)
        while at < n:
            fits = bisect_left(room, (size, -1))
            space, shard = room.pop(fits if fits < len(room) else -1)
            many = min(n - at, max(1, space // size))
            placed.append((size, shard, at, at + many))
            insort(room, (space - many * size, shard))
            at += many
    return placed


def shard_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", shards: int = 16) -> DataFrame:
    """(key, size, text_crc32, shard, slot) for every row of ``docs``.

    ``size`` is the length of the text in UTF-8 bytes plus one, and the shards' total sizes come out near equal. Rows
    with equal texts share a shard, even if they are more than its share. ``slot`` numbers the rows of a shard from 0
    without gaps. A null text counts as an empty one; null keys and repeated rows are rows like any other. An empty
    table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).alias("key"), (F.octet_length(body) + 1).cast("long").alias("size"), F.crc32(body.cast("binary")).alias("text_crc32"), F.unhex(F.md5(body.cast("binary"))).alias("body")).checkpoint()
    groups = rows.groupBy("body").agg(F.count("*").alias("n_copies"), F.sum("size").alias("sum"))
    unit = F.pow(F.lit(2.0), F.greatest(F.length(F.bin("sum")) - SIZE_BITS, F.lit(0))).cast("long")
    groups = groups.select("body", "n_copies", (F.ceil(F.col("sum") / unit) * unit).alias("class")).checkpoint()
    sizes = groups.groupBy("class").agg(F.count("*").alias("n_rows"))
    plan = pack([tuple(r) for r in sizes.collect()], shards)
    ranges = docs.sparkSession.createDataFrame(plan, "class long, shard int, first long, end long")
    spread = lambda *c: F.xxhash64(*c) / 2.0**64 + 0.5
    ranked = running_total(groups, "class", spread("body"), F.lit(1), "number", sizes)
    placed = ranked.join(F.broadcast(ranges), "class").where("number >= first and number < end").select("body", "shard", "n_copies")
    found = lookup(rows, placed.checkpoint(), "body", "n_copies").drop("body").checkpoint()
    filled = found.groupBy("shard").agg(F.count("*").alias("n_rows"))
    return running_total(found, "shard", spread("key", "size"), F.lit(1), "slot", filled).select(F.col("key").alias(key), "size", "text_crc32", "shard", "slot")
