"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join.

The 64-bit fingerprints are the leaves of a binary trie. Joined with itself, the trie is walked from pairs of
nodes to pairs of their children; each pair carries the number of bits in which its two paths differ and is
dropped as soon as that exceeds the budget. A level of the walk is an equi-join on the node, a node stands in a
bounded number of pairs, and so neither a large group of near copies nor a common prefix lands in one task.

Two fingerprints that differ in at most k bits agree in one of k + 1 blocks of bits. The trie is therefore built
k + 1 times, each time with another block at the top, and each walk starts below that block at the pairs of a
node with itself: its upper levels, where almost all pairs of nodes are still within budget, are never walked.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenlake.llm.components import connected_components
from tokenlake.llm.keys import lookup
from tokenlake.workspace import checkpoint_root

SHINGLE = 3
MAX_DISTANCE = 2
SEED = 42
#: Bits that one level of the walk descends.
STEP = 9


def simhash(text: bytes, shingle: int = SHINGLE) -> int:
    """The fingerprint of one UTF-8 text: the majority, bit by bit, of the XXH64 hashes of its word shingles.

    A-Z count as lower case. A text with fewer words than a shingle is one shingle; one without words gives 0.
    """
    tokens = text.lower().split()
    if not tokens:
        return 0
    parts = map(b" ".join, zip(*(tokens[i:] for i in range(shingle)))) if len(tokens) >= shingle else [b" ".join(tokens)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(p, SEED) for p in parts), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, key: str, text: str, shingle: int = SHINGLE) -> DataFrame:
    """(key, fingerprint) for every row; the fingerprint is a long whose bits are those of the unsigned number."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            made = np.array([simhash(t.as_py() or b"", shingle) for t in part.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(made.view(np.int64))], ["key", "fingerprint"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(batches, f"key {rows.schema['key'].dataType.simpleString()}, fingerprint long")


def _turned(bits: Column, by: int) -> Column:
    """The 64 bits turned left, so that the bit at ``by`` from the top becomes the top one."""
    by %= 64
    return F.shiftleft(bits, by).bitwiseOR(F.shiftrightunsigned(bits, 64 - by)) if by else bits


def close_pairs(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Every pair (a, b) of different fingerprints that differ in at most ``max_distance`` bits, once or more.

    ``prints`` has one column of distinct longs.
    """
    checkpoint_root(prints.sparkSession)
    blocks = max_distance + 1
    top = 64 // blocks
    turned = F.array(*[F.struct(F.lit(k).alias("trie"), _turned(F.col("p"), k * top).alias("leaf")) for k in range(blocks)])
    leaves = prints.toDF("p").select(F.inline(turned))

    def node(depth: int) -> Column:
        return F.shiftrightunsigned("leaf", 64 - depth) if depth < 64 else F.col("leaf")

    shared = leaves.groupBy("trie", node(top).alias("a")).count().where("count > 1").drop("count")
    leaves = leaves.join(shared, (leaves.trie == shared.trie) & (node(top) == shared.a), "left_semi").checkpoint()
    pairs = leaves.select("trie", node(top).alias("a"), node(top).alias("b"), F.lit(0).alias("bits")).distinct()
    depth = top
    while depth < 64:
        below = min(64, depth + STEP)
        children = leaves.select("trie", node(depth).alias("node"), node(below).alias("child")).distinct()
        left, right = children.toDF("trie", "a", "a2"), children.toDF("trie", "b", "b2")
        bits = (F.col("bits") + F.bit_count(F.col("a2").bitwiseXOR(F.col("b2")).bitwiseAND((1 << (below - depth)) - 1))).alias("bits")
        pairs = pairs.join(left, ["trie", "a"]).join(right, ["trie", "b"]).where("a < b or a2 <= b2")
        pairs = pairs.select("trie", F.col("a2").alias("a"), F.col("b2").alias("b"), bits).where(F.col("bits") <= max_distance)
        depth = below
    back = lambda c: F.coalesce(*[F.when(F.col("trie") == k, _turned(F.col(c), 64 - k * top)) for k in range(blocks)]).alias(c)
    return pairs.where("a <> b").select(back("a"), back("b"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(key, fingerprint, component) for every row of ``docs``; the component is the least key reachable by links.

    Two rows are linked when their fingerprints differ in at most ``max_distance`` bits. Documents with equal
    fingerprints count as one in the search. A null text counts as an empty one, and all texts without words are
    linked. Repeated rows come back as often as they came. Rows with a null key take part, but never name a
    component; one that has no other rows is null. An empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    rows = fingerprints(docs, key, text, shingle).checkpoint()
    classes = rows.groupBy("fingerprint").agg(F.min("key").alias("least"), F.count("*").alias("n_rows")).checkpoint()
    linked = connected_components(close_pairs(classes.select("fingerprint"), max_distance)).toDF("fingerprint", "root")
    rooted = classes.join(linked, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")).checkpoint()
    least = rooted.groupBy("root").agg(F.min("least").alias("component"), F.count("*").alias("n_prints"))
    named = lookup(rooted.select("root", "fingerprint", "n_rows"), least, "root", "n_prints").checkpoint()
    return lookup(rows, named.drop("root"), "fingerprint", "n_rows").select(F.col("key").alias(key), "fingerprint", "component")
