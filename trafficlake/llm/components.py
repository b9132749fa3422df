"""Connected components of links between numbered nodes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlake.llm.storage import materialise


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for each node
    of ``links``, a table of two columns of whole numbers.

    Alternating star steps: first every node hands its smallest neighbour to
    its larger ones, then to its smaller ones.  Each step keeps at most the
    links it got, and the number of steps grows with the logarithm of the
    longest path.  Links from a node to itself and nulls are ignored.
    """
    a, b = (F.col(f"`{name}`").cast("long") for name in links.columns)
    edges = materialise(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                        .where("a != b").distinct(), "links")
    before = None
    while before != (state := _state(edges)):
        before = state
        edges = _small_star(_large_star(edges))
    found = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found.unionByName(found.select(F.col("component").alias("node"), "component").distinct())


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = materialise(both.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "least")
    larger = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    return materialise(larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                       .distinct(), "links")


def _small_star(edges: DataFrame) -> DataFrame:
    least = materialise(edges.groupBy("a").agg(F.min("b").alias("least")), "least")
    moved = edges.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return materialise(moved.unionByName(least.toDF("a", "b")).distinct(), "links")
