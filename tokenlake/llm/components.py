"""Connected components of a graph given as a table of links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenlake.workspace import checkpoint_root

#: The rows of a node with many links are spread over so many tasks.
SALTS = 16


def _with_least(links: DataFrame) -> DataFrame:
    """``links`` (u, v) with ``m``: the least node among u and all the nodes it is linked to."""
    least = links.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    least = least.select("u", "m", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    return links.withColumn("salt", F.pmod(F.hash("v"), F.lit(SALTS))).join(least, ["u", "salt"])


def _links_of(rows: DataFrame, *pairs: tuple[str, str]) -> DataFrame:
    """Every row of ``rows`` once for each of ``pairs``, two of its columns that become u and v.

    A union would hold the plan of ``rows`` once for each pair, and every union after it would double that again.
    """
    return rows.select(F.inline(F.array(*[F.struct(F.col(u).alias("u"), F.col(v).alias("v")) for u, v in pairs])))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links``, whose two columns hold the linked nodes.

    The component is its least node. Rounds alternate between linking the larger neighbours of every node to
    its least one and linking the smaller ones so, until nothing changes; their number grows with the logarithm
    of the largest component. Every round is checkpointed, so that a lost executor costs one round at most.
    Repeated links and links of a node to itself do no harm; null nodes are left out.
    """
    checkpoint_root(links.sparkSession)
    a, b = links.columns
    now = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(f"`{a}` is not null and `{b}` is not null and u > v").distinct().checkpoint()
    state = None
    while True:
        both = _links_of(now, ("u", "v"), ("v", "u"))
        large = _with_least(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        now = _links_of(_with_least(large), ("v", "m"), ("u", "m")).where("u > v").distinct().checkpoint()
        last, state = state, now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == last:
            return now.union(now.select("v", "v").distinct()).toDF("node", "component")
