"""Connected components of a graph given as rows of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """Label every node that has a link with the smallest node it can reach.

    Takes two BIGINT columns ``a`` and ``b`` and returns ``node`` and
    ``component``.  Links to itself or with a null end are ignored.

    Each round hangs a node's larger neighbours, then its smaller ones, under
    the smallest neighbour (large-star and small-star), so long chains shrink
    in a logarithmic number of rounds and no node's links are ever gathered
    in one place.  The rounds end when the links no longer change.
    """
    edges = stored(_downward(links))
    state = _summary(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        smallest = both.groupBy("high").agg(F.min("low").alias("least")).select("high", F.least("high", "least").alias("least"))
        hung = both.join(smallest, "high").where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low")).distinct()
        lowest = hung.groupBy("high").agg(F.min("low").alias("least"))
        flat = hung.join(lowest, "high").select(
            F.explode(F.array(F.struct("high", F.col("least").alias("low")), F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("link")
        )
        edges = stored(flat.select("link.*").where("high <> low").distinct())
        before, state = state, _summary(edges)
        if state == before:
            nodes = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
            return nodes.unionByName(edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()


def _summary(edges: DataFrame) -> tuple:
    """A count and a hash that change whenever the set of links does."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low")), F.bit_xor(F.xxhash64("low", "high"))).first())
