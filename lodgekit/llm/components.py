"""Connected components of a link table, by alternating star contractions.

Each round hangs every node's larger neighbours on its smallest one, then its
smaller neighbours likewise, until every node points straight at the smallest
node of its component. The number of rounds grows with the logarithm of the
longest chain. Links stay in Spark; each round is cut off by ``checkpoint()``
in the cluster's shared folder, so lost executors cost one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgekit.session import work_dir


def _larger_to_smallest(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _smaller_to_smallest(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    others = links.join(least, "a").filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return others.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for every linked node but the roots.

    ``links`` has two number columns ``a`` and ``b``; repeated links, links in
    both directions and links of a node to itself are allowed, nulls are not.
    """
    work_dir(links.sparkSession)
    state = None
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct().checkpoint()
    while True:
        links = _smaller_to_smallest(_larger_to_smallest(links)).checkpoint()
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
