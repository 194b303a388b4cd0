"""Rule-based quality decisions with a hashed n-gram likelihood ratio.

Every text gets plain statistics (words, symbols, repeated lines and repeated
word windows) and a score: the mean, over its words and its pairs of neighbouring
words, of log P(n-gram | trusted texts) / P(n-gram | all texts), both multinomials
over hash buckets. Pairs find texts whose words are common but whose order is not,
such as those that say every word several times. One fixed threshold decides for
every text alike.

Everything is a built-in column function. The corpus is read twice, once for
the bucket counts and once for the decisions, and its texts are never shuffled.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenlake.llm.words import free_name, let, words

BUCKETS = 1 << 18
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MIN_SCORE = -0.11
PRIOR = 5
#: Most trusted documents that the target model is fitted on; their ids are broadcast.
MAX_TRUSTED = 50_000


def bucket(hash: Column, buckets: int) -> Column:
    return hash.bitwiseAND(F.lit(buckets - 1))


def doubled(hashes: Column, width: int) -> Column:
    """Hashes of windows of twice the ``width``, from those of all windows of ``width`` words."""
    reach = F.slice(hashes, 1, F.greatest(F.size(hashes) - width, F.lit(0)))
    return F.transform(reach, lambda x, i: F.xxhash64(x, F.get(hashes, i + width)))


def repeated_words(pairs: Column) -> Column:
    """How many words lie in an 8-word window that the text holds twice or more; ``pairs`` has one hash per pair of words.

    Window hashes are built by doubling: fours, then eights. Eights are only built for a text
    that repeats some four words, and sorted only if it repeats some eight.
    """

    def repeats(h: Column) -> Column:
        return F.size(F.array_distinct(h)) < F.size(h)

    def covered(h: Column) -> Column:
        def positions(order: Column) -> Column:
            same = lambda p, k: F.coalesce(F.get(order, k)["h"] == p["h"], F.lit(False))
            return F.array_sort(F.transform(F.filter(order, lambda p, k: same(p, k - 1) | same(p, k + 1)), lambda p: p["i"]))

        return F.aggregate(
            let(F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i")))), positions),
            F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda s, i: F.struct((s["n"] + i + 8 - F.greatest(s["end"], i)).alias("n"), (i + 8).alias("end")),
            lambda s: s["n"],
        )

    eights = lambda fours: let(doubled(fours, 4), lambda h: F.when(repeats(h), covered(h)).otherwise(0))
    return let(doubled(pairs, 2), lambda h: F.when(repeats(h), eights(h)).otherwise(0)).cast("long")


def bucket_log_ratios(docs: DataFrame, trusted: DataFrame, text: str, key: str, buckets: int) -> np.ndarray:
    """log P(bucket | trusted) - log P(bucket | all) for every bucket.

    The trusted model is drawn towards that of the corpus by ``PRIOR`` n-grams in each bucket, so that those which
    the few trusted texts merely happen to lack say nothing.

    ``trusted`` holds the keys of trusted documents in its first column, at most ``MAX_TRUSTED`` of which
    are used (those with the smallest hash). Without any, all ratios are zero.
    """
    ids = trusted.select(F.col(trusted.columns[0]).alias("_id")).where("_id is not null").distinct()
    ids = ids.orderBy(F.xxhash64("_id"), "_id").limit(MAX_TRUSTED)
    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(F.broadcast(ids), F.col("_key") == F.col("_id"), "left")
    ngrams = let(F.transform(words(F.col("_text")), lambda w: F.xxhash64(w)), lambda h: F.concat(h, doubled(h, 1)))
    counts = (
        rows.select(F.col("_id").isNotNull().cast("int").alias("good"), F.explode(ngrams).alias("hash"))
        .select("good", bucket(F.col("hash"), buckets).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("*").alias("n"), F.sum("good").alias("good"))
        .toArrow()
    )
    n, good = (counts.column(c).to_numpy().astype(float) for c in ("n", "good"))
    ratios = np.zeros(buckets)
    if good.any():
        ratios[counts.column("bucket").to_numpy()] = np.log((good + PRIOR) / (n * good.sum() / n.sum() + PRIOR))
    return ratios


def quality_rules(
    docs: DataFrame,
    trusted: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    buckets: int = BUCKETS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """``docs`` with one more column ``quality``: a struct of the statistics, the score and the decision.

    Its fields are n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, score and kept.
    A null text counts as a text without words. Such a text and an empty one have score 0 and fail the rule
    on the number of words. Repeated rows are judged alike, each on its own. An empty table gives no rows.
    An existing column of the name ``quality`` is kept; the new one is then called ``quality_``.
    """
    ratios = np.array([float(f"{r:.6g}") for r in bucket_log_ratios(docs, trusted, text, key, buckets)])
    # A subquery stands in the plan by its name. A literal would be written out in every description of the plan, hundreds
    # of megabytes in all. Spark takes no subquery within ``transform``, so it is a column first.
    table = docs.sparkSession.createDataFrame(pa.table({"ratios": pa.array([ratios])})).scalar()
    t = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(t, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def measured(table: Column, plain: Column, hashed: Column, pairs: Column) -> Column:
        ratios = F.aggregate(F.concat(hashed, pairs), F.lit(0.0), lambda s, h: s + F.get(table, bucket(h, buckets)))
        return F.struct(
            F.size(hashed).cast("long").alias("n_words"),
            F.length(F.array_join(plain, "")).cast("long").alias("word_chars"),
            F.regexp_count(t, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(pairs).alias("n_repeat_words"),
            F.when(F.size(hashed) > 0, ratios / (F.size(hashed) + F.size(pairs))).otherwise(0.0).alias("score"),
        )

    def decided(m: Column) -> Column:
        failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])
        fields = [m[f].alias(f) for f in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
        return F.struct(*fields, failed.alias("base_failed"), m["score"].alias("score"), (~failed & (m["score"] >= min_score)).alias("kept"))

    judged = lambda table, plain: let(F.transform(plain, lambda w: F.xxhash64(w)), lambda hashed: let(doubled(hashed, 1), lambda pairs: measured(table, plain, hashed, pairs)))
    held = free_name(docs, "_ratios")
    found = let(F.col(held), lambda ratios: let(words(F.col(text)), lambda plain: judged(ratios, plain)))
    return docs.withColumn(held, table).withColumn(free_name(docs, "quality"), let(found, decided)).drop(held)
