"""Connected components of a large graph, by alternating star contractions.

Each step only needs a node's smallest neighbour, which is aggregated before
the shuffle, so a node with very many neighbours is no burden. Every step is
written to the shared folder, which keeps plans short and work safe when
executors are lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dbpulse.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """(node, root) of every linked node: root is the smallest node of its component.

    ``links`` has two long columns, ``a`` and ``b``. Loops, nulls and repeated links
    change nothing. Roots are listed too.
    """
    known = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    stars, state = stored(known.distinct(), "stars"), None
    while state != (state := stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()):
        stars = stored(small_star(large_star(stars)), "stars")
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(stars.select("b", "b").distinct())


def large_star(stars: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to its smallest neighbour, or itself."""
    both = stars.union(stars.select("b", "a"))
    smallest = both.groupBy("a").agg(F.min("b").alias("_least")).select("a", F.least("a", "_least").alias("_least"))
    return both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("_least").alias("b")).distinct()


def small_star(stars: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    smallest = stars.groupBy("a").agg(F.min("b").alias("_least"))
    others = stars.join(smallest, "a").where("b <> _least").select(F.col("b").alias("a"), F.col("_least").alias("b"))
    return others.union(smallest).distinct()
