"""Removal of passages that a corpus has already had, by rolling hashes of word windows.

Every window of 20 words gets a Rabin-Karp hash. Sending all of them through a shuffle would move more bytes than
the texts have, so only windows that can repeat are compared: of the 8-word hashes inside a window the least one is
its anchor, equal windows have equal anchors, and neighbouring windows mostly share theirs. Anchors, about one for
seven words, are counted over the whole corpus; windows whose anchor occurs once cannot occur twice.

The windows of one anchor make a stretch of words, which has a hash of its own. A stretch that an earlier place has word
for word repeats with all its windows. Only where an anchor has stretches that differ are the windows of their first
copies compared one by one. All but the first of equal windows are marked, and what is marked merges into maximal
removal intervals. Equal means that two hashes of 64 bits agree, that of the anchor and that of the stretch or window.

Anchors are counted first and kept as a table. Then the texts are shuffled once, by document; all three readings of
them use that one exchange.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tokenlake.llm.words import free_name
from tokenlake.workspace import checkpoint_root

WINDOW = 20
ANCHOR = 8
#: Odd multiplier of the rolling hash, which is taken modulo 2**64, and its inverse.
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
#: A place in a document is one number: its tie, and from this bit down the word.
TIE_BIT = 44
#: Columns that the texts carry through the work; those of the input with such a name are put aside.
HELPERS = {"_key", "_tie", "_shared", "_whole", "_gaps"}
#: Windows with an anchor found more often than this are compared in ``SALTS`` parts first, then part against part.
COMMON = 10_000
SALTS = 64
#: The commonest anchors, whose counts are broadcast.
BROADCAST = 1000


def _rolled(values: np.ndarray, width: int) -> np.ndarray:
    """The polynomial hash of every ``width`` neighbouring values, put together from hashes of half the width."""
    if width == 1:
        return values
    half = width // 2
    left, power = _rolled(values, half), np.uint64(pow(int(BASE), width - half, 1 << 64))
    right = left if width == 2 * half else _rolled(values, width - half)
    n = max(0, len(values) - width + 1)
    return left[:n] * power + right[half : half + n]


def _stretches(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The hash of every stretch ``values[start:end]``, whatever its length."""
    falling = np.cumprod(np.append(np.uint64(1), np.full(len(values), INVERSE)))
    sums = np.append(np.uint64(0), np.cumsum(values * falling[:-1]))
    rising = np.cumprod(np.append(np.uint64(1), np.full(len(values), BASE)))
    return (sums[end] - sums[start]) * rising[start]


def _hashed(text: bytes) -> np.ndarray:
    return pd.util.hash_array(np.array(text.split(), dtype=object), categorize=False)


def _anchor_of_windows(grams: np.ndarray, window: int) -> np.ndarray:
    """For every window of a text, the word at which its anchor starts."""
    inside = sliding_window_view(grams, window - ANCHOR + 1)
    return inside.argmin(axis=1) + np.arange(len(inside))


def _per_document(made: Callable, text: str, names: list[str]) -> Callable:
    """For mapInArrow: ``made(text, shared)`` gives a tuple of equally long arrays for a document, or None.

    The document's key and tie are put before them. ``shared`` is a column that only some inputs have.
    """

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            columns = [part.column(c) for c in ("_key", "_tie", text, *(["_shared"] if "_shared" in part.schema.names else []))]
            found = []
            for key, tie, body, *shared in zip(*columns):
                arrays = made((body.as_py() or "").encode(), *(x.as_py() for x in shared))
                if arrays is not None:
                    found.append((np.full(len(arrays[0]), key.as_py()), np.full(len(arrays[0]), tie.as_py(), dtype=np.int32), *arrays))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["key", "tie", *names])

    return batches


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` with repeated passages cut from the text, and the columns ``n_words``, ``n_removed`` and ``removed``.

    A word goes if a window of ``window`` words over it also starts earlier: in a document with a smaller key, or
    before in the same one. Windows are those of the input, not of what is left. A text that loses words keeps the
    others joined by single spaces; any other text stays as it is, white space included. ``removed`` lists the
    intervals cut, as first word and word after the last. Documents are never dropped: one may end up empty.

    ``key`` is an integer column. A null key comes before all others, a null text has no words and stays null.
    Repeated rows are one document, which comes back as often as it came; different texts under one key are
    ordered by a hash. If ``docs`` has a column of one of the new names, the new one gets an underscore.
    """
    checkpoint_root(docs.sparkSession)
    aside = {c: free_name(docs, f"{c}_of_input") for c in docs.columns if c.lower() in HELPERS}
    if aside:
        found = remove_repeated_passages(docs.withColumnsRenamed(aside), aside.get(key, key), aside.get(text, text), window)
        return found.withColumnsRenamed({new: old for old, new in aside.items()})
    keyed = docs.withColumn("_key", F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63)))).withColumn("_tie", F.hash(text).bitwiseAND(0xFFFF))
    # All three readings take every column, so that they can share one exchange.
    spread = keyed.repartition("_key", "_tie")

    def anchors(body: bytes):
        hashes = _hashed(body)
        if len(hashes) < window:
            return None
        grams = _rolled(hashes, ANCHOR)
        # The windows of an anchor follow each other: ``many`` of them, from the one at ``first`` on.
        at, first, many = np.unique(_anchor_of_windows(grams, window), return_index=True, return_counts=True)
        stretch = _stretches(hashes, first, first + many - 1 + window)
        return grams[at].view(np.int64), stretch.view(np.int64), (at * window + at - first) * window + many - 1

    def windows(body: bytes, shared: list[int]):
        hashes, shared = _hashed(body), np.array(shared)
        grams = _rolled(hashes, ANCHOR)
        at, first, many = np.unique(_anchor_of_windows(grams, window), return_index=True, return_counts=True)
        common = np.isin(at, -1 - shared[shared < 0])
        told = common | np.isin(at, shared)
        rolled = _rolled(hashes, window).tobytes()
        cut = [rolled[8 * start : 8 * (start + n)] for start, n in zip(first[told], many[told])]
        return (grams[at[told]].view(np.int64), first[told], common[told], np.array(cut, dtype=object)) if cut else None

    def anchored(rows: DataFrame) -> DataFrame:
        return rows.mapInArrow(_per_document(anchors, text, ["gram", "stretch", "spot"]), "key long, tie int, gram long, stretch long, spot long")

    place = F.shiftleft(F.col("tie").cast("long"), TIE_BIT)
    tie, below = F.shiftright("place", TIE_BIT).cast("int"), F.col("place").bitwiseAND((1 << TIE_BIT) - 1)
    twice = anchored(keyed.select("_key", "_tie", text)).groupBy("gram").count().where("count > 1").checkpoint()
    # The rows of the commonest anchors need no count and get a random key instead, which spreads them; their windows are
    # all compared. Any other anchor has less than one row in ``BROADCAST``.
    often = twice.orderBy(F.desc("count"), "gram").limit(BROADCAST).where(F.col("count") > COMMON).select("gram", F.lit(True).alias("often"))
    placed = anchored(spread).join(F.broadcast(often), "gram", "left").select("gram", "stretch", "key", (place + F.col("spot")).alias("place"), "often")
    rest = placed.where("often is null").drop("often").join(twice, "gram")
    copies, same = Window.partitionBy("gram", "stretch"), Window.partitionBy("gram")
    least = F.min(F.struct("key", "place")).over(copies)
    rest = rest.withColumn("first", least == F.struct("key", "place")).withColumn("differ", F.min("stretch").over(same) != F.max("stretch").over(same))
    spots = placed.where("often").select("key", "place", F.lit(True).alias("common"), F.lit(True).alias("first")).unionByName(
        rest.where("differ or not first").select("key", "place", (F.col("count") > COMMON).alias("common"), "first")
    )
    at, left, more = F.floor(below / window**2).cast("int"), F.floor(below / window) % window, below % window
    # What a document is told: the anchors whose windows to compare, and as gaps the windows that go, as runs of starts.
    shared = F.when(F.col("first"), F.when(F.col("common"), -1 - at).otherwise(at))
    whole = F.when(~F.col("first"), (at - left) * window + more)
    told = spots.groupBy(F.col("key").alias("_key"), tie.alias("_tie")).agg(F.collect_set(shared).alias("_shared"), F.collect_set(whole).alias("_whole")).checkpoint()

    again = spread.join(told.where(F.size("_shared") > 0).drop("_whole"), ["_key", "_tie"])
    again = again.mapInArrow(_per_document(windows, text, ["gram", "start", "common", "hashes"]), "key long, tie int, gram long, start long, common boolean, hashes binary")
    part = F.when(F.col("common"), F.pmod(F.hash("key"), F.lit(SALTS))).otherwise(F.lit(-1))
    # The windows of an anchor go through the shuffle as one row, and apart behind it.
    again = again.select("gram", "key", (place + F.col("start")).alias("place"), part.alias("part"), "hashes").repartition("gram", "part")
    each = F.transform(F.sequence(F.lit(0), (F.length("hashes") / 8 - 1).cast("int")), lambda i: F.substring("hashes", (i * 8 + 1).cast("int"), F.lit(8)))
    again = again.select("gram", "key", "place", "part", F.posexplode(each).alias("more", "hash")).withColumn("place", F.col("place") + F.col("more"))
    ranked = again.withColumn("rank", F.rank().over(Window.partitionBy("hash", "gram", "part").orderBy("key", "place")))
    firsts = ranked.where("rank = 1 and part >= 0").withColumn("rank", F.rank().over(Window.partitionBy("hash", "gram").orderBy("key", "place")))
    marked = ranked.where("rank > 1").unionByName(firsts.where("rank > 1"))
    gaps = marked.groupBy(F.col("key").alias("_key"), tie.alias("_tie")).agg(F.collect_set(below * window).alias("_gaps"))
    gaps = gaps.join(told.where(F.size("_whole") > 0).drop("_shared"), ["_key", "_tie"], "full")
    gaps = gaps.select("_key", "_tie", F.concat(*[F.coalesce(c, F.array().cast("array<long>")) for c in ("_gaps", "_whole")]).alias("_gaps"))
    return _cut(spread.join(gaps, ["_key", "_tie"], "left"), text, window)


def _cut(docs: DataFrame, text: str, window: int) -> DataFrame:
    """Cut the windows listed in ``_gaps`` out of every text: each number is a start times ``window``, plus how many
    more windows follow it."""
    docs = docs.drop("_key", "_tie")
    names = [c for c in docs.columns if c != "_gaps"]
    schema = docs.drop("_gaps").withColumns({free_name(docs, "n_words"): F.lit(0).cast("long"), free_name(docs, "n_removed"): F.lit(0).cast("long"), free_name(docs, "removed"): F.array(F.struct(F.lit(0).alias("start"), F.lit(0).alias("end")))}).schema

    def one(body: str | None, starts: list[int] | None) -> tuple:
        tokens = (body or "").encode().split()
        if not starts:
            return body, len(tokens), 0, []
        starts, more = np.divmod(np.array(starts), window)
        edge = np.zeros(len(tokens) + 1, dtype=np.int64)
        np.add.at(edge, starts, 1)
        np.add.at(edge, starts + more + window, -1)
        gone = np.cumsum(edge)[:-1] > 0
        turns = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]))).reshape(-1, 2)
        left = b" ".join(tokens[i] for i in np.flatnonzero(~gone)).decode()
        return left, len(tokens), int(gone.sum()), [{"start": int(a), "end": int(b)} for a, b in turns]

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            made = list(zip(*(one(t.as_py(), g.as_py()) for t, g in zip(part.column(text), part.column("_gaps"))))) or [[]] * 4
            spans = pa.array(made[3], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
            old = [pa.array(made[0], pa.string()) if n == text else part.column(n) for n in names]
            yield pa.RecordBatch.from_arrays([*old, pa.array(made[1], pa.int64()), pa.array(made[2], pa.int64()), spans], schema.names)

    return docs.mapInArrow(batches, schema)
