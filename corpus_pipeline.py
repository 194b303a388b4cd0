"""The preparation of a corpus of documents for training, stage by stage.

Every stage takes the documents that the one before kept, and all but the last return the columns they were given.
``run`` writes what each stage returns as Parquet and reads it again, so a failure costs one stage at most.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenlake.llm.mixing import mix_sources
from tokenlake.llm.pieces import encode_documents
from tokenlake.llm.quality_rules import quality_rules
from tokenlake.llm.queries import table, tokenizer_pieces, trusted_documents
from tokenlake.llm.repeated_passages import remove_repeated_passages
from tokenlake.llm.simhash import near_duplicates
from tokenlake.workspace import checkpoint_root


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules accept."""
    judged = quality_rules(docs, trusted_documents(spark, sf_dir))
    return judged.where(F.col(judged.columns[-1])["kept"]).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near copies; all documents without an id."""
    first = near_duplicates(docs).where("doc_id = component").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where("doc_id is null")).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier one has."""
    cut = remove_repeated_passages(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document once at least, those of small sources up to twice."""
    return mix_sources(docs).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with the ids of their pieces."""
    return encode_documents(docs, tokenizer_pieces())


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; the result is read from the last stage's files."""
    folder = f"{checkpoint_root(spark).rstrip('/')}/corpus-{uuid.uuid4().hex[:12]}"
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
