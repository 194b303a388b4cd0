"""Corpus jobs over a folder of tables, each a function of (spark, tables_dir)."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenlake.llm.bit_planes import cluster
from tokenlake.llm.context_mixing import score_texts
from tokenlake.llm.credentials import PATTERNS, find_credentials
from tokenlake.llm.importance import resample
from tokenlake.llm.mixing import mix_sources
from tokenlake.llm.neighbours import with_next
from tokenlake.llm.pieces import Pieces, decode_documents, encode_documents
from tokenlake.llm.quality_rules import quality_rules
from tokenlake.llm.repeated_passages import remove_repeated_passages
from tokenlake.llm.sharding import shard_documents
from tokenlake.llm.simhash import near_duplicates
from tokenlake.llm.sketches import as_text, containment, sketch
from tokenlake.llm.whitening import whiten
from tokenlake.llm.words import words


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def trusted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of the documents that people labelled as good."""
    return table(spark, tables_dir, "labels").where("quality = 1").select("doc_id")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    found = near_duplicates(table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words every document loses as repeated passages, and a digest of what it keeps."""
    cut = remove_repeated_passages(table(spark, tables_dir, "documents"))
    kept = F.sha2(F.array_join(words(F.col("text")), " "), 256)
    return cut.select("doc_id", "n_words", "n_removed", kept.alias("kept_sha256"), "removed")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The statistics, the score and the verdict of the quality rules for every document."""
    return quality_rules(table(spark, tables_dir, "documents"), trusted_documents(spark, tables_dir)).select("doc_id", "quality.*")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document and its place there, the 16 shards being equally large in bytes."""
    placed = shard_documents(table(spark, tables_dir, "documents"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def selected_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The importance weight of every document and whether it is drawn.

    As large a share of the corpus is drawn as people found good among the documents they labelled.
    """
    labelled = table(spark, tables_dir, "labels").agg(F.avg((F.col("quality") == 1).cast("int"))).first()[0]
    return resample(table(spark, tables_dir, "documents"), trusted_documents(spark, tables_dir), labelled or 0.0)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading of every document in the mix of sources, with its place in the pass."""
    return mix_sources(table(spark, tables_dir, "documents").select("doc_id", "text", "source")).drop("text")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sketch of every document, and how like it is to the next document and to an edited copy of itself.

    The edited copy ends with the beginning of the next document in place of its own last quarter.
    """
    docs = table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = with_next(docs.withColumn("own", sketch(F.col("text"))), "doc_id", ["text", "own"])
    docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - quarter), F.substring("next_text", F.lit(1), quarter))
    docs = docs.withColumn("edited", edited).withColumn("edited_sketch", sketch(F.col("edited")))
    return docs.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        containment(F.col("own"), F.col("edited_sketch")).alias("near_edited"),
        containment(F.col("own"), F.col("next_own")).alias("near_next"),
    )


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability of every document by the language model, which learns from six in seven of them."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 2
    scores = score_texts(table(spark, tables_dir, "documents"), ~held_out)
    bits = (-F.col("score") * F.log2(F.lit(10.0)) / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte")
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", bits)


def tokenizer_pieces() -> Pieces:
    """The piece table of the tokenizer model in the folder that ``TOKENIZER_DIR`` names."""
    return Pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The piece ids of every document, and whether decoding them gives the text back."""
    pieces = tokenizer_pieces()
    docs = encode_documents(table(spark, tables_dir, "documents").select("doc_id", "text"), pieces)
    decoded = decode_documents(docs, pieces)
    return decoded.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", F.col("decoded").eqNullSafe(F.col("text")).alias("restored"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the four directions in which the different embeddings vary most."""
    return whiten(table(spark, tables_dir, "embeddings"), components=4)


def document_credentials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The credentials in every document: how many of each pattern, and where they and those of learnt formats are."""
    found = find_credentials(table(spark, tables_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    return found.select(
        "doc_id", *counts, F.sha2(listed(of(*PATTERNS)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )


def clustered_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding after five rounds around 40 centroids, and how tight the clusters are."""
    return cluster(table(spark, tables_dir, "embeddings"), clusters=40, rounds=5)
