"""Connected components of a link table, as repeated joins and minimums.

The rounds alternate two steps that keep connectivity (Kiveris et al., 2014):
every node hands its smallest neighbour first to its larger neighbours, then to
its smaller ones, until each component is a star around its smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slowship.llm.storage import written


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b) that isn't its component's smallest.

    Each round is written to the shared folder, so a lost executor costs one
    round at most, and the joins read plain tables whose hot keys Spark can split.
    """
    stars = written(links.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "components")
    before = _state(stars)
    while True:
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        larger = (stars.select(F.col("root").alias("node"), F.col("node").alias("other"))
                  .join(least, "node").select(F.col("other").alias("node"), F.least("node", "least").alias("root")).distinct())
        larger = written(larger, "components")
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = (larger.join(least, "node").where(F.col("root") != F.col("least"))
                   .select(F.col("root").alias("node"), F.col("least").alias("root")))
        stars = written(smaller.unionByName(least.withColumnRenamed("least", "root")).distinct(), "components")
        after = _state(stars)
        if after == before:
            return stars
        before = after
