"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitspark.llm.tables import stored


def _pull_up(links: DataFrame, larger_only: bool) -> DataFrame:
    """Tie neighbours of each node to the smallest of them.

    Minima are aggregated before the join, so a node with very many
    neighbours never gathers them in one task.
    """
    both = links if larger_only else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("_m")).withColumn("_m", F.least("a", "_m"))
    joined = both.join(least, "a")
    if larger_only:     # a > b everywhere: smaller neighbours and the node itself hang on the smallest
        out = joined.select(F.col("b").alias("a"), F.col("_m").alias("b")).unionByName(
            least.select("a", F.col("_m").alias("b")))
    else:               # larger neighbours hang on the smallest
        out = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("_m").alias("b"))
    return out.where("a > b").distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Return ``node`` and ``component`` (its smallest node) for every linked node.

    Links may repeat and come in either direction; links with a null end or
    from a node to itself say nothing and are ignored.  Alternates between
    hanging larger and smaller neighbours on the smallest one until each
    component is a star, which takes a few rounds even for long chains.
    """
    links = stored(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                   .where((F.col(a) != F.col(b))).distinct(), "links")
    state = None
    while True:
        links = stored(_pull_up(_pull_up(links, larger_only=False), larger_only=True), "links")
        now = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
