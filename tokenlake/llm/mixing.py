"""Mixing of sources to target weights by temperature.

The share of every source in the tokens of the corpus is raised to one exponent between 0 and 1 and normalised. The
smaller the exponent, the flatter the mix and the more often a small source repeats; bisection finds the smallest one
that keeps within the repetition limit, or the one that meets a target entropy. The weights become whole passes over
a source, each a permutation of its documents, and one partial pass that stops at the token budget.

The corpus is read twice and its texts are never shuffled.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenlake.llm.words import free_name, words

MAX_PASSES = 2.0
SEED = 7
#: A partial pass ends at one of so many equal cuts of the permutation.
SLICES = 4096


def tempered(tokens: dict[str, int], exponent: float) -> dict[str, float]:
    """The weight of every source when the shares of its tokens are raised to ``exponent``."""
    total = sum(tokens.values())
    raised = {s: (n / total) ** exponent for s, n in tokens.items()}
    return {s: r / sum(raised.values()) for s, r in raised.items()}


def passes(tokens: dict[str, int], weights: dict[str, float], budget: float | None = None) -> dict[str, float]:
    """How often every source is read; without a budget, as little as reads every source at least once."""
    often = {s: weights[s] / n for s, n in tokens.items()}
    return {s: o * (budget or 1 / min(often.values())) for s, o in often.items()}


def _bisect(holds: Callable[[float], bool]) -> float:
    """The smallest exponent from 0 to 1 for which ``holds``, which stays true once it is."""
    low, high = 0.0, 1.0
    if holds(low):
        return low
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (low, middle) if holds(middle) else (middle, high)
    return high


def exponent_for(tokens: dict[str, int], max_passes: float = MAX_PASSES, entropy: float | None = None, budget: float | None = None) -> float:
    """The exponent that meets ``entropy`` (in nats) if given, else the flattest mix within ``max_passes``.

    An entropy above that of equal weights gives equal weights; one below that of the corpus leaves it as it is.
    """
    if entropy is not None:
        return _bisect(lambda a: -sum(w * math.log(w) for w in tempered(tokens, a).values()) <= entropy)
    return _bisect(lambda a: max(passes(tokens, tempered(tokens, a), budget).values()) <= max_passes * (1 + 1e-12))


def mix_sources(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", max_passes: float = MAX_PASSES, entropy: float | None = None, budget: float | None = None) -> DataFrame:
    """The rows of ``docs``, each as often as the mix reads it, with the columns ``weight``, ``pass`` and ``place``.

    ``weight`` is the share of the source in the mix, ``pass`` counts its readings from 0 and ``place``, from 0 to 1,
    orders the rows of a pass. Without ``budget`` (in tokens) every document is read at least once, so none is lost.
    A document's tokens are its words and an end. A null source is the source ``''``; a null text has no words.
    Repeated rows are read like any other. An empty table gives no rows. A name that ``docs`` already has gets an
    underscore. The totals of sources, a few numbers each, are gathered on the driver.
    """
    spark = docs.sparkSession
    name = F.coalesce(F.col(source).cast("string"), F.lit(""))
    place = lambda turn: F.xxhash64(F.lit(SEED), turn, F.col(key), F.col(text)) / 2.0**64 + 0.5
    parts = docs.select(name.alias("source"), (F.size(words(F.col(text))) + 1).alias("n"), place(F.lit(-1)).alias("cut"))
    cuts = parts.groupBy("source", F.floor(F.col("cut") * SLICES).alias("slice")).agg(F.sum("n").alias("n")).collect()
    tokens: dict[str, int] = {}
    for r in cuts:
        tokens[r.source] = tokens.get(r.source, 0) + r.n
    if not tokens:
        weights, often = {}, {}
    else:
        weights = tempered(tokens, exponent_for(tokens, max_passes, entropy, budget))
        often = passes(tokens, weights, budget)
    ends, filled = dict.fromkeys(tokens, 0.0), dict.fromkeys(tokens, 0)
    for r in sorted(cuts, key=lambda r: r.slice):
        filled[r.source] += r.n
        if filled[r.source] <= (often[r.source] % 1) * tokens[r.source] + r.n / 2:
            ends[r.source] = (r.slice + 1) / SLICES
    plan = spark.createDataFrame([(s, weights[s], int(often[s] + 1e-9), ends[s] if often[s] % 1 < 1 - 1e-9 else 0.0) for s in tokens], "_mixed string, _weight double, _whole int, _end double")
    read = F.col("_whole") + (place(F.lit(-1)) < F.col("_end")).cast("int")
    rows = docs.join(F.broadcast(plan), name == F.col("_mixed")).withColumn("_pass", F.explode(F.when(read > 0, F.sequence(F.lit(0), read - 1))))
    rows = rows.withColumn(free_name(docs, "weight"), F.col("_weight")).withColumn(free_name(docs, "pass"), F.col("_pass"))
    return rows.withColumn(free_name(docs, "place"), place(F.col("_pass"))).drop("_mixed", "_weight", "_whole", "_end", "_pass")
