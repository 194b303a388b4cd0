"""Where the funds of an address can have gone, through transfers that follow each other in time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenlake.functions.addresses import ZERO_ADDRESS
from tokenlake.workspace import run_folder

OWNER = ["chain_id", "address"]


def fund_moves(transfers: DataFrame) -> DataFrame:
    """(chain_id, sender, recipient, ts) of transfers that move an amount from one real address to another."""
    real = [F.coalesce(~F.col(c).isin("", ZERO_ADDRESS), F.lit(False)) for c in ("from_address", "to_address")]
    return transfers.filter((F.col("raw_amount") != "0") & real[0] & real[1]).select(
        "chain_id", F.col("from_address").alias("sender"), F.col("to_address").alias("recipient"), "ts"
    )


def busiest_sender(moves: DataFrame) -> str | None:
    """The address that sent most often over all chains; of equals the lowest text."""
    top = moves.groupBy("sender").count().orderBy(F.desc("count"), "sender").first()
    return top and top.sender


def fund_trace(moves: DataFrame, source: str) -> DataFrame:
    """Addresses that funds of ``source`` can have reached on each chain, and when first.

    A transfer passes funds on if its sender had been reached by then. Each pass follows only the addresses reached
    for the first time, or earlier than known, in the pass before, until there are none. Every pass writes its
    reached addresses as a table, which ends the lineage.
    """
    spark = moves.sparkSession
    folder = run_folder(spark, "fund-trace")
    moves.distinct().write.parquet(f"{folder}/moves")
    moves = spark.read.parquet(f"{folder}/moves")
    first = moves.filter(F.col("sender") == source)
    reached, number = None, 0
    while True:
        arrivals = first.filter(F.col("recipient") != source).groupBy("chain_id", F.col("recipient").alias("address")).agg(
            F.min("ts").alias("first_ts")
        )
        if reached is None:
            now = arrivals.withColumn("changed", F.lit(True))
        else:
            known = reached.select(*OWNER, F.col("first_ts").alias("known_ts"))
            now = known.join(arrivals, OWNER, "full").select(
                *OWNER, F.least("known_ts", "first_ts").alias("first_ts"),
                F.coalesce(F.col("first_ts") < F.col("known_ts"), F.col("known_ts").isNull()).alias("changed"),
            )
        now.write.parquet(f"{folder}/reached-{number}")
        reached = spark.read.parquet(f"{folder}/reached-{number}")
        frontier = reached.filter("changed")
        if frontier.isEmpty():
            return reached.drop("changed")
        first = moves.join(frontier.withColumnRenamed("address", "sender"), ["chain_id", "sender"]).filter("ts >= first_ts")
        number += 1
