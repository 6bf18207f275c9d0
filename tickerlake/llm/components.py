"""Connected components of a table of links, without collecting it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.session import new_work_dir


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, of links (a, b) between long ids.

    Every round moves the links of each node to its smallest neighbour, first
    those to larger nodes and then those to smaller ones, until each node has
    one link, to its component.  The number of rounds grows with the logarithm
    of the longest chain; each round's links are written to the shared folder.
    """
    spark = links.sparkSession
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        path = new_work_dir(spark, "links")
        links.write.parquet(path)
        links = spark.read.parquet(path)
        state = links.agg(F.count("*"), F.sum("b"), F.sum("a")).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        moved = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = moved.groupBy("a").agg(F.min("b").alias("m"))
        pairs = moved.join(least, "a")
        links = pairs.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least).distinct()
