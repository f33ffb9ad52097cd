"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepulse.llm.corpus import stored


def _hang_on_least(links: DataFrame) -> DataFrame:
    """Link each node's greater neighbours, and then each node's lesser ones, to the least among them.

    ``links`` holds (a, b) with a > b. Both steps keep the components; in the
    end every node is linked to its component's least node only.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    greater = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    least = greater.groupBy("a").agg(F.min("b").alias("least"))
    lesser = greater.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a > b")
    return lesser.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every linked node: ``component`` is the least node reachable, itself included.

    ``links`` has two columns of longs, in any order and with repeats. The
    number of rounds grows with the logarithm of the longest chain. Only a
    count and a checksum per round come to the driver.
    """
    a, b = links.columns
    current = stored(
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    )
    state = None
    while True:
        row = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(row) == state:
            break
        state = tuple(row)
        current = stored(_hang_on_least(current))
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
